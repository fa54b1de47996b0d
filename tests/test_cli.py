"""Tests for non-job CLI commands and shared options."""

from datetime import date

import pytest

from tests.compare import assert_same_rows, expected
from tests.tables import HEADER, make_clean_tables, write_tables
from tillcast.cli import main


def test_query_output_format_is_inferred_from_extension(spark, messy_folder, tmp_path):
    path = str(tmp_path / "calendar.orc")
    main(
        ["query", "day_details", messy_folder, "--as-of", "2026-10-10", "--save", path]
    )
    assert_same_rows(spark.read.orc(path), expected("day_details", messy_folder))


def test_cli_options_override_assumptions_file(output, tmp_path):
    input_dir = write_tables(tmp_path / "inputs", **make_clean_tables())
    assumptions_path = tmp_path / "plan.toml"
    assumptions_path.write_text(
        "as_of = 2026-10-10\nhorizon_months = 3\n"
        "[inflation]\nforecast_rate = 1.1\nlong_rate = 1.1\n"
    )
    options = ["--assumptions", str(assumptions_path), "--horizon", "12"]
    assert main(["forecast", input_dir, output.root.uri, *options]) == 0

    last_row = output.read("forecast").orderBy("month", ascending=False).first()
    assert (last_row.month, last_row.inflation_factor) == (
        date(2027, 8, 1),
        pytest.approx(1.5 * 1.1),
    )


def test_csv_stream_resumes_from_checkpoint(output, tmp_path, capsys):
    source_dir = tmp_path / "feed"
    source_dir.mkdir()
    lines = [
        "7,2026-07-01,26,,1.5,2026-08-03T09:00",
        "7,2026-07-01,25,,,2026-08-20T09:00",
    ]
    for index, line in enumerate(lines):
        (source_dir / f"{index}.csv").write_text(
            f'{HEADER},loaded_at\n7,"cut on purpose\n{line}\n'
        )
        assert (
            main(
                [
                    "stream",
                    "history",
                    str(source_dir),
                    output.root.uri,
                    "--format",
                    "csv",
                ]
            )
            == 0
        )

    history_df = output.read("history").select(
        "loc_num", "days", "inflation_factor_ending"
    )
    assert history_df.collect() == [("00007", 25, None)]
    assert output.read("history_quarantine").filter("reason = 'malformed'").count() == 2
    main(["table", output.root.uri])
    assert capsys.readouterr().out.split() == ["history", "history_quarantine"]
