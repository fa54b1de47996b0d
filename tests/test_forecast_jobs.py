"""Tests for forecast jobs: stored inputs, point-in-time runs, price calendars and reconciliation."""

from dataclasses import replace
from datetime import date

import pyarrow as pa
import pytest
from pytest import approx
from tests.tables import create_df, make_clean_tables, write_tables
from tillcast.cli import main
from tillcast.jobs import reconcile
from tillcast.queries import DEFAULT_CONFIG
from tillcast.queries.definitions import get_definition_sql

AS_OF = ["--as-of", "2026-10-10"]


def test_scheduled_price_changes_compound_scaled_by_realized_share(output, tmp_path):
    input_dir = write_tables(tmp_path / "inputs", **make_clean_tables())
    price_changes = [
        "1,2026-08-31,9",
        "1,2026-10-01,0.2",
        "1,2026-11-16,0.4",
        "1,2026-12-20,9",
        "2,soon,9",
    ]
    (tmp_path / "changes.csv").write_text(
        "\n".join(["loc_num,effective,inc", *price_changes, price_changes[1]])
    )
    (tmp_path / "plan.toml").write_text(
        "horizon_months = 4\n[price_change]\nrealized_share = 0.5\n"
    )
    options = [
        "--price-calendar",
        tmp_path / "changes.csv",
        "--assumptions",
        tmp_path / "plan.toml",
    ]
    assert (
        main(["forecast", input_dir, output.root.uri, *AS_OF, *map(str, options)]) == 0
    )

    # The August change is already in the actuals and the December change isn't announced yet.
    # 13 of November's 25 selling days fall on or after the 16th.
    rows = output.read("forecast").orderBy("loc_num", "month").collect()
    expected_multipliers = [1, 1.1, 1.1 * (1 + 0.2 * 13 / 25), 1.1 * 1.2, 1, 1, 1, 1]
    assert [row.price_multiplier for row in rows] == approx(expected_multipliers)
    assert rows[3].inflation_factor == approx(1.32 * rows[7].inflation_factor)
    assert output.read("forecast_quarantine").select("reason").collect() == [
        ("no_effective",)
    ]
    with pytest.raises(ValueError, match="realized_share"):
        replace(DEFAULT_CONFIG.price_change, realized_share=1.5)


def test_reconciliation_reports_unmatched_rows_and_value_differences(spark, output):
    day = date(2026, 1, 1)

    def create_forecast_df(*rows):
        schema = "loc_num string, days int, gocf double, age_group string"
        return create_df(spark, rows, schema).selectExpr(
            "*",
            *(f"date '{day}' as {name}" for name in ("date_forecast", "month")),
            *(
                f"1d as {name}"
                for name in ("inflation_factor", "reinvestment_factor", "age_years")
            ),
            *(f"'STD' as {name}" for name in ("concept_code", "location_type_code")),
            "12 as age",
        )

    old_df = create_forecast_df(
        ("a", 26, 0.1, "<1"),
        ("b", None, None, "x"),
        ("c", 20, 0.0, None),
        ("d", 1, 0.0, ""),
    )
    new_df = create_forecast_df(
        ("a", 23, 0.1 + 1e-12, "<1"), ("b", None, 0.0, "X"), ("c", 21, 0.0, None)
    )
    counts = {
        row[1]: row[2:]
        for row in reconcile.reconcile(old_df, new_df, output).written.collect()
    }
    expected_diffs = {"days": (2, 3), "gocf": (1, None), "age_group": (1, None)}
    assert len(counts) == 9
    assert all(
        actual == (3, 1, 0, *expected_diffs.get(name, (0, None)))
        for name, actual in counts.items()
    )
    assert output.read(reconcile.UNMATCHED_ROWS).collect() == [("d", day, day, "old")]
    diffs_df = output.read(reconcile.DIFFERING_VALUES).drop("date_forecast", "month")
    assert sorted(diffs_df.collect()) == [
        ("a", "days", "26", "23", 3),
        ("b", "age_group", "x", "X", None),
        ("b", "gocf", None, "0.0", None),
        ("c", "days", "20", "21", 1),
    ]
