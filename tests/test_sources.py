"""Tests for file loading, type inference and delivery line parsing."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.tables import HEADER, create_df, create_raw_df
from tillcast.sources.deliveries import FIELDS, parse_lines
from tillcast.sources.files import load_file, save_file
from tillcast.sources.inference import infer_column_types
from tillcast.sources.inputs import InputFolder


@pytest.mark.parametrize("extension", ["csv", "PARQUET", "Json", "orc"])
def test_edge_case_values_round_trip_in_every_format(spark, tmp_path, extension):
    tables = {
        "sales_monthly": [
            (
                " 007",
                "TBD",
                -1,
                "TBD\nask owner",
                math.nan,
                datetime(2026, 9, 6, 0, 30, 0, 123456),
            ),
            ("#1", "2026-01-01", None, "null", -math.inf, datetime(2000, 1, 1)),
        ],
        "sales_days_future": [
            ("1", "x", "y", None, "港区", 'was "T07", \\ and\na new line', 6)
        ],
    }
    for table, rows in tables.items():
        raw_df = create_raw_df(spark, table, rows)
        save_file(raw_df, tmp_path.as_uri(), f"{table}.{extension}")
        assert_same_rows(
            InputFolder(spark, f"{tmp_path.as_uri()}/").read(table), raw_df
        )


def test_infers_csv_schema_when_not_provided(spark, tmp_path):
    (tmp_path / "t.csv").write_text("n,day,share\n7,2024-07-01,0.5\n")
    assert load_file(spark, str(tmp_path), "t.csv").collect() == [
        (7, date(2024, 7, 1), 0.5)
    ]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        '"",inflation_factor_ending,open_date,note,days,month,loc_num\n'
        "1,1.5,a,b,null,2024-07-01,007\n"
    )
    inputs = InputFolder(spark, str(tmp_path), {"sales_monthly": "export.csv"})
    assert inputs.read("sales_monthly").collect() == [
        ("007", "2024-07-01", None, "a", 1.5, None)
    ]


def test_load_errors_have_descriptive_messages(spark, tmp_path):
    (tmp_path / "price_changes.csv").write_text("loc_num\n1\n")
    for name in ("cannibalization.csv", "cannibalization.json"):
        (tmp_path / name).touch()
    inputs = InputFolder(spark, str(tmp_path))
    with pytest.raises(ValueError, match=r"history\.xlsx"):
        load_file(spark, str(tmp_path), "history.xlsx")
    with pytest.raises(FileNotFoundError, match=r"history\.orc"):
        load_file(spark, str(tmp_path), "history.orc")
    with pytest.raises(FileNotFoundError, match="sales_monthly"):
        inputs.read("sales_monthly")
    with pytest.raises(ValueError, match=r"price_changes\.csv lacks .* inc"):
        inputs.read("price_changes")
    with pytest.raises(ValueError, match="Several files"):
        inputs.read("cannibalization")


def test_single_nonconforming_value_changes_inferred_type(spark):
    columns = {
        "padded": (["007", "-3", None], "integer", 2),
        "too.large": (["1", "9223372036854775808", ""], "double", 2),
        "not_a_number": (["1", "NaN", "2.5"], "double", 3),
        "dates": (["2024-02-29", None, None], "date", 1),
        "false_date": (["2024-02-29", "2023-02-29", None], "string", 2),
        "mixed": (["2024-02-29", "1", None], "string", 2),
        "spelled_null": (["1", "null", "2"], "string", 3),
        "blank": ([None, "", None], "string", 0),
    }
    rows = list(zip(*(values for values, _, _ in columns.values())))
    string_df = create_df(
        spark, rows, ", ".join(f"`{name}` string" for name in columns)
    )
    expected = [
        (name, dtype, non_empty) for name, (_, dtype, non_empty) in columns.items()
    ]
    assert infer_column_types(string_df).collect() == expected


def test_parse_lines_returns_outcome_and_fields_per_line(spark):
    july, all_null = date(2026, 7, 1), (None,) * 5
    key_only = ("00007", july, None, None, None)
    # The malformed lines are synthetic test data.
    cases = [
        ("a.csv", 1, "7,2026-07-01,26,,1.5", "skipped", all_null),
        (
            "a.CSV",
            2,
            ' "7" , 2026-07-09 ,-1,TBD,NaN',
            "loaded",
            ("00007", july, -1, None, None),
        ),
        (
            "a.csv",
            2,
            '"7,8",2026-07-01,null,,2',
            "loaded",
            ("007,8", july, None, None, 2.0),
        ),
        ("a.csv", 2, "7,07/2026,26,,1.5", "keyless", ("00007", None, 26, None, 1.5)),
        ("a.csv", 2, "7,2026-07-01,26,,1.5,", "malformed", all_null),
        ("a.csv", 2, "7,2026-07-01,26,", "malformed", all_null),
        ("a.csv", 2, "7,2026-07-01,\t26,,", "malformed", all_null),
        ("a.csv", 2, "7,\t2026-07-01,,,", "keyless", ("00007", *all_null[1:])),
        ("a.csv", 2, '7,2026-07-01,26,,"1,5"', "malformed", all_null),
        ("a.csv", 2, '7,2026-07-01,26,,"1', "malformed", all_null),
        ("a.csv", 2, '"7"8,2026-07-01,26,,1.5', "malformed", all_null),
        ("a.csv", 2, '"7""8",2026-07-01,,,', "loaded", ('007"8', *key_only[1:])),
        ("a.csv", 2, "," * 30_000, "malformed", all_null),
        ("a.csv", 2, '7,2026-07-01,,"' + ',""' * 30_000 + '",', "loaded", key_only),
        ("a.csv", 2, HEADER, "malformed", all_null),
        ("a.csv", 2, "  ", "skipped", all_null),
        ("a.Json", 1, '{"month":"2026-07-01","loc_num":7}', "loaded", key_only),
        (
            "a.json",
            2,
            '{"Loc_Num":7,"inflation_factor_ending":1e999}',
            "keyless",
            all_null,
        ),
        ("a.json", 2, '{"days":"26"}', "malformed", all_null),
        ("a.json", 2, '{"days":26.0}', "malformed", all_null),
        ("a.json", 2, '{"inflation_factor_ending":"NaN"}', "malformed", all_null),
        ("a.json", 2, '{"days":1}{"days":2}', "malformed", all_null),
        ("a.json", 2, '{"days":1}]', "malformed", all_null),
        ("a.json", 2, '[{"days":1}]', "malformed", all_null),
        ("a.json", 2, '{"a":' * 30_000, "malformed", all_null),
        ("a.json", 2, "null", "malformed", all_null),
        ("a.json", 2, None, "skipped", all_null),
        ("a.csv.bak", 2, None, "unsupported", all_null),
    ]
    rows = [
        (n, case[0], datetime(2026, 11, 1), *case[1:3]) for n, case in enumerate(cases)
    ]
    parsed_df = parse_lines(create_raw_df(spark, "delivery_lines", rows)).select(
        "outcome", F.struct(*FIELDS)
    )
    assert parsed_df.collect() == [case[3:] for case in cases]
