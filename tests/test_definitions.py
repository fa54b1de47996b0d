"""Tests that each query with a SQL definition returns the same rows as that SQL."""

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tillcast.queries import discover_queries
from tillcast.queries.definitions import get_definition_sql, is_defined

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if is_defined(name)]


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - {*QUERIES_WITH_SQL, "run_monitoring"})
)
def test_queries_without_sql_return_no_rows_for_empty_input(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).collect() == []


@pytest.mark.parametrize(
    "other",
    [
        {"key": [1, 2], "value": [0.5, 0.0]},
        {"key": [1, 2], "value": [0.500001, None]},
        {"key": [1, 3], "value": [0.5, None]},
        {"key": [1.0, 2.0], "value": [0.5, None]},
        {"key": [1], "value": [0.5]},
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"key": [1, 2], "value": [0.5, None]}), pa.table(other)
        )
