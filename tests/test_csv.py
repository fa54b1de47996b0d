"""Tests that CSV ingestion never silently drops rows. All malformed lines are synthetic."""

from datetime import date
from random import Random

import pytest
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows
from tests.tables import HEADER, create_df, make_clean_tables, write_tables
from tillcast.cli import main
from tillcast.jobs.intake import Intake
from tillcast.operators.conform import HISTORY_RULES, REQUEST_RULES
from tillcast.sources import csv
from tillcast.sources.files import load_file, save_file
from tillcast.sources.inference import infer_csv_types
from tillcast.sources.inputs import InputFolder
from tillcast.sources.schemas import ParseOptions

REQUEST_HEADER = (
    "loc_num,date_forecast,open_date,close_date,location_type_code,price_group"
)


def make_request_line(
    loc_num: int, price_group: str = "T01", opens: str = "1990-01-01"
) -> str:
    return f"{loc_num},2026-09-20,{opens},null,STD,{price_group}"


@pytest.fixture
def take_in(spark, tmp_path):
    def ingest(rules, *lines, extension="csv"):
        (tmp_path / f"{rules.table}.{extension}").write_text("\n".join(lines) + "\n")
        intake = Intake.read(InputFolder(spark, str(tmp_path)), [rules])
        return (
            intake.conformed(rules),
            intake.quarantine().select("reason", "raw_row").collect(),
        )

    return ingest


@pytest.mark.parametrize("later", ["T01", '"T02, north"', 'subs 12"'])
def test_unclosed_quote_quarantines_only_the_affected_line(take_in, later):
    price_groups = {10: '"T07, cut sh', 500: later}
    lines = [
        make_request_line(loc_num, price_groups.get(loc_num, "T01"))
        for loc_num in range(1, 1001)
    ]
    valid_df, quarantined = take_in(REQUEST_RULES, REQUEST_HEADER, *lines)
    assert valid_df.count() == 999
    assert quarantined == [("malformed", lines[9])]


def test_strict_mode_validates_rows_after_unclosed_quote(output, tmp_path):
    input_dir = write_tables(tmp_path / "inputs", **make_clean_tables())
    lines = [
        REQUEST_HEADER,
        make_request_line(1, '"cut'),
        make_request_line(2),
        make_request_line(3, opens=""),
    ]
    (tmp_path / "inputs" / "asked.csv").write_text("\n".join(lines))
    options = [
        "--strict",
        "--as-of",
        "2026-10-10",
        "--file",
        REQUEST_RULES.table,
        "asked.csv",
    ]
    assert main(["forecast", input_dir, output.root.uri, *options]) == 1
    assert not output.has("forecast")
    violations_df = output.read("forecast_violations").filter(
        "rule_name = 'missing_open_date'"
    )
    assert {row.loc_num for row in violations_df.collect()} == {None, "00003"}


def test_rows_with_wrong_field_count_or_type_are_quarantined(take_in):
    malformed_lines = [
        "2,2026-01-01,26,,1,95",
        '2,2026-01-01,26,,"1,95"',
        "3,2026-01-01,2",
        "4,2026-01-01,n/a,,1.5",
        "5,2026-01-01,26.0,,1.5",
        "6,2026-01-01,\t26,,1.5",
        "," * 30_000,
        HEADER,
    ]
    valid_lines = ["1,2026-01-01, 26 ,,1.5", "", "7,2026-01-01,null,,NaN\r"]
    valid_df, quarantined = take_in(
        HISTORY_RULES, HEADER, *malformed_lines, *valid_lines
    )
    assert sorted(valid_df.select("loc_num", "days").collect()) == [
        ("00001", 26),
        ("00007", None),
    ]
    assert [row.reason for row in quarantined] == ["malformed"] * len(malformed_lines)


def test_malformed_json_lines_are_quarantined(take_in):
    lines = [
        f'{{"loc_num":"1","month":"2026-01-01","days":{days}'
        for days in ("26}", '"n/a"}', "2")
    ]
    valid_df, quarantined = take_in(HISTORY_RULES, *lines, extension="json")
    assert valid_df.count() == 1
    assert sorted(quarantined) == [("malformed", line) for line in lines[1:]]


def test_request_with_zero_horizon_is_quarantined(take_in):
    lines = [
        f"{make_request_line(loc_num)},{months}"
        for loc_num, months in enumerate(["0", "", "6"])
    ]
    valid_df, quarantined = take_in(
        REQUEST_RULES, f"{REQUEST_HEADER},months_predict", *lines
    )
    assert valid_df.count() == 2 and [row.reason for row in quarantined] == [
        "no_horizon"
    ]


def test_newlines_and_quotes_round_trip_in_any_column(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "MAX_LINES_PER_ROW", 25)
    rng = Random(0)
    chars = ["a", " ", ",", '"', "\n", "\n", "\r", "\\", "é"]
    rows = [
        (index, *("".join(rng.choices(chars, k=rng.randrange(5))) for _ in "abc"))
        for index in range(2_000)
    ]
    df = create_df(spark, rows, "n int, a string, b string, c string").select(
        "a", "n", "b", "c"
    )
    save_file(df, str(tmp_path), "t.csv")
    assert_same_rows(load_file(spark, str(tmp_path), "t.csv", df.schema), df)
    inferred_types_df = infer_csv_types(spark, str(tmp_path / "t.csv")).filter(
        "column_name = 'n'"
    )
    assert inferred_types_df.collect() == [("n", "integer", 2_000)]


@pytest.mark.parametrize("note", ['"a, ""b"""', '12" subs', '"a\nb"'])
def test_files_are_split_into_partitions_regardless_of_quoting(spark, tmp_path, note):
    lines = [
        f" 26 ,{note if index % 7 == 0 else 'a plain note' * 9}\n"
        for index in range(100_000)
    ]
    (tmp_path / "t.csv").write_text("days,price_group\n" + "".join(lines))
    df = load_file(
        spark,
        str(tmp_path),
        "t.csv",
        StructType.fromDDL("days int, price_group string"),
    )
    partition_counts_df = (
        df.selectExpr("days", "spark_partition_id() as task")
        .groupBy("days", "task")
        .count()
    )
    counts = [count for days, _, count in partition_counts_df.collect() if days == 26]
    assert sum(counts) == df.count() == 100_000 and max(counts) < 60_000


def test_header_mismatch_error_includes_part_file_name(spark, tmp_path):
    (tmp_path / "t.csv").mkdir()
    (tmp_path / "t.csv" / "1.csv").write_text("a,b\n1,2\n3,4\n")
    (tmp_path / "t.csv" / "2.csv").write_text("b,a\n1,2\n")
    with pytest.raises(ValueError, match=r"2\.csv doesn't begin with the header a,b"):
        load_file(spark, str(tmp_path), "t.csv")


def test_custom_null_values_and_date_formats_are_opt_in(output, tmp_path):
    input_dir = write_tables(tmp_path / "inputs", **make_clean_tables())
    lines = [
        REQUEST_HEADER,
        '1,2026/09/20,19900101,"NA",STD,NA',
        "2,2026-09-20,1990-01-01,NA, NA ,NA",
        "3,2026/09/31,1990-01-01,NA,STD,NA",
    ]
    (tmp_path / "inputs" / "asked.csv").write_text("\n".join(lines))

    def run_forecast(*options):
        base_options = [
            "--as-of",
            "2026-10-10",
            "--file",
            REQUEST_RULES.table,
            "asked.csv",
        ]
        main(["forecast", input_dir, output.root.uri, *base_options, *options])
        return (
            output.read("forecast")
            .select("loc_num", "date_forecast")
            .distinct()
            .collect()
        )

    assert run_forecast() == [("00002", date(2026, 9, 20))]
    date_format_options = ["--date-layout", "yyyy/MM/dd", "--date-layout", "yyyyMMdd"]
    assert run_forecast("--missing", "NA", *date_format_options) == [
        ("00001", date(2026, 9, 20))
    ]
    with pytest.raises(ValueError, match="yy/MM/dd"):
        ParseOptions(date_layouts=["yy/MM/dd"])
