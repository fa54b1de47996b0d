"""Tests that streaming matches batch output regardless of batching, arrival order and restarts."""

import itertools
import shutil
from datetime import date, datetime
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import (
    assert_same_rows,
    expected,
    get_partition_paths,
    list_data_files,
)
from tests.tables import make_dirty_tables, make_clean_tables, write_rows, write_tables
from tillcast.jobs.deliveries import DELIVERED_HISTORY, DELIVERY_QUARANTINE
from tillcast.jobs.history import HISTORY_QUARANTINE, HISTORY_TABLE
from tillcast.operators.conform import HISTORY_RULES, REQUEST_RULES
from tillcast.queries import DEFAULT_CONFIG
from tillcast.reports.history import daily_loads, monthly_summary
from tillcast.sources.deliveries import parse_lines, get_rejected_lines
from tillcast.sources.inputs import InputFolder
from tillcast.sources.outputs import OutputFolder, Update
from tillcast.streaming import history, requests
from tillcast.streaming.batches import run_available_now, read_input_stream
from tillcast.streaming.deliveries import ingest_lines


@pytest.fixture
def inputs(spark, messy_folder) -> InputFolder:
    return InputFolder(spark, messy_folder)


@pytest.fixture
def run_with_stops(spark, output, tmp_path):
    """Stream a shuffled table in three batches, failing once before and once after a publish."""

    def run(table, build_writer):
        rows = make_dirty_tables(seed=1)[table]
        for part in range(3):
            write_rows(tmp_path / "feed" / f"{part}.parquet", table, rows[part::3])
        publish = Update.publish
        actions = iter(["publish", "stop", "publish and stop", "publish"])

        def publish_with_failures(update):
            action = next(actions)
            if "publish" in action:
                publish(update)
            if "stop" in action:
                raise InterruptedError

        def run_stream():
            stream_df = read_input_stream(
                spark, str(tmp_path / "feed"), table, files_per_batch=1
            )
            run_available_now(build_writer(stream_df, output))

        with mock.patch.object(Update, "publish", publish_with_failures):
            for _ in range(2):
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    run_stream()
            run_stream()
        assert list(actions) == []

    return run


@pytest.fixture
def load(spark, output, tmp_path):
    """Stream one micro-batch of history rows: (location, month, days, price level, load time)."""
    file_ids = itertools.count()

    def run(build_writer, *rows):
        raw_rows = [
            (*row[:3], None, row[3], datetime.fromisoformat(row[4])) for row in rows
        ]
        write_rows(
            tmp_path / "feed" / f"{next(file_ids)}.parquet",
            HISTORY_RULES.table,
            raw_rows,
        )
        run_available_now(
            build_writer(
                read_input_stream(spark, str(tmp_path / "feed"), HISTORY_RULES.table),
                output,
            )
        )

    return run


def test_restated_row_updates_only_its_month_partition(load, output):
    rows = [
        (loc, f"2026-0{n}-01", 20, 2.0, "2026-04-03")
        for loc in "123456"
        for n in (1, 2, 3)
    ]
    load(history.maintain_monthly_totals, *rows)
    files = list_data_files(output, HISTORY_TABLE)
    load(history.maintain_monthly_totals, ("01", "2026-02-11", None, 5.0, "2026-05-01"))
    load(history.maintain_monthly_totals, ("2", "2026-02-01", 31, 9.0, "2026-03-01"))

    assert get_partition_paths(files ^ list_data_files(output, HISTORY_TABLE)) == {
        "month=2026-02-01"
    }
    assert sorted(
        output.read(history.MONTHLY_TOTALS).drop("median_days").collect()
    ) == [
        (date(2026, 1, 1), 6, 6, 120, 2.0),
        (date(2026, 2, 1), 6, 5, 100, 2.5),
        (date(2026, 3, 1), 6, 6, 120, 2.0),
    ]


def test_location_states_are_appended_per_batch_then_compacted(load, output):
    def process_batch(*rows):
        load(history.maintain_location_state, *rows)
        state_df = history.location_state(output).select("loc_num", "total_days")
        return (
            output.read(history.LOCATION_STATES).count(),
            dict(state_df.collect())["00001"],
        )

    assert process_batch(
        *((loc, "2026-01-01", 20, 1.0, "2026-02-03") for loc in "12")
    ) == (2, 20)
    files = list_data_files(output, history.LOCATION_STATES)
    assert process_batch(("1", "2026-02-01", 5, 1.0, "2026-03-03")) == (3, 25)
    assert process_batch(("1", "2026-01-01", 10, 1.0, "2026-03-04")) == (4, 15)
    assert files < list_data_files(output, history.LOCATION_STATES)
    assert process_batch(("1", "2026-03-01", 1, 1.0, "2026-04-03")) == (2, 16)


def test_loads_are_late_from_day_16_and_accumulate_across_batches(load, output):
    build_writer = partial(history.monitor_daily_loads, config=DEFAULT_CONFIG)
    on_time_row = ("1", "2026-01-01", 26, 1.5, "2026-02-15T23:59")
    load(build_writer, on_time_row, ("1", "2026-01-31", None, 1.5, "2026-02-16"))
    load(build_writer, on_time_row, (None, "2025-01-01", None, None, "2026-02-16"))
    assert sorted(output.read(history.DAILY_LOADS).collect()) == [
        (date(2026, 2, 15), 2, 0, 0, 0),
        (date(2026, 2, 16), 2, 1, 1, 1),
    ]


def test_delivery_lines_are_stored_or_quarantined_exactly_once(
    run_with_stops, inputs, output
):
    run_with_stops("delivery_lines", ingest_lines)
    assert_same_rows(
        output.read(DELIVERED_HISTORY), expected("loaded_lines", inputs.uri)
    )
    rejected_df = get_rejected_lines(parse_lines(inputs.read("delivery_lines")))
    assert_same_rows(output.read(DELIVERY_QUARANTINE), rejected_df)


def test_history_totals_and_analogues_reflect_restatements(
    run_with_stops, inputs, output
):
    run_with_stops(
        HISTORY_RULES.table,
        partial(history.maintain_day_details, config=DEFAULT_CONFIG),
    )
    raw_df = inputs.read(HISTORY_RULES.table)

    stored_df = output.read(HISTORY_TABLE).select(*HISTORY_RULES.readers)
    assert_same_rows(stored_df, expected("conform_history", inputs.uri))
    assert_same_rows(
        output.read(history.MONTHLY_TOTALS),
        monthly_summary(HISTORY_RULES.conform(raw_df)),
    )
    assert_same_rows(
        output.read(history.DAY_DETAILS), expected("day_details", inputs.uri)
    )
    quarantined_count = output.read(HISTORY_QUARANTINE).agg(F.sum("copies")).first()[0]
    assert quarantined_count == raw_df.count() - HISTORY_RULES.usable(raw_df).count()


def test_location_state_covers_latest_twelve_months(run_with_stops, inputs, output):
    run_with_stops(HISTORY_RULES.table, history.maintain_location_state)

    rows_by_location = {}
    for row in (
        HISTORY_RULES.conform(inputs.read(HISTORY_RULES.table))
        .orderBy("month")
        .collect()
    ):
        rows_by_location.setdefault(row.loc_num, []).append(row)
    expected_rows = []
    for location, rows in rows_by_location.items():
        latest_rows = rows[-12:]
        days, levels = (
            [row[name] for row in latest_rows if row[name] is not None]
            for name in ("days", "inflation_factor_ending")
        )
        month_span = (len(latest_rows), latest_rows[0].month, latest_rows[-1].month)
        metrics = (sum(days) if days else None, levels[-1] if levels else None)
        expected_rows.append((location, *month_span, *metrics))
    state_df = history.location_state(output)
    assert sorted(state_df.collect()) == sorted(expected_rows)


def test_daily_counts_match_batch_after_restarts(run_with_stops, inputs, output):
    run_with_stops(
        HISTORY_RULES.table, partial(history.monitor_daily_loads, config=DEFAULT_CONFIG)
    )
    raw_df = inputs.read(HISTORY_RULES.table)
    counts_df = output.read(history.DAILY_LOADS)
    assert_same_rows(counts_df, daily_loads(raw_df, DEFAULT_CONFIG))
    assert counts_df.agg(F.sum("row_count")).first()[0] == raw_df.count()


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_rows(spark, tmp_path):
    def run_stream(output_dir):
        stream_df = read_input_stream(spark, str(tmp_path / "feed"), "delivery_lines")
        run_available_now(ingest_lines(stream_df, OutputFolder(spark, str(output_dir))))

    write_rows(tmp_path / "feed" / "0.parquet", "delivery_lines", [])
    run_stream(tmp_path / "first")
    ignore_checkpoints = shutil.ignore_patterns("_checkpoints")
    copy_dir = shutil.copytree(
        tmp_path / "first", tmp_path / "copy", ignore=ignore_checkpoints
    )
    with pytest.raises(StreamingQueryException, match="isn't the checkpoint"):
        run_stream(copy_dir)


def test_superseded_request_months_are_removed_and_replay_is_a_noop(
    spark, output, tmp_path
):
    static_inputs = InputFolder(
        spark, write_tables(tmp_path / "fixed", **make_clean_tables())
    )
    forecaster = requests.RequestForecaster(static_inputs, DEFAULT_CONFIG)

    def process_requests(batch_name, **close_dates):
        dates = ("2026-09-20", "1990-01-01")
        rows = [
            (loc, *dates, close_date, "STD", None)
            for loc, close_date in close_dates.items()
        ]
        write_rows(
            tmp_path / "feed" / f"{batch_name}.parquet", REQUEST_RULES.table, rows
        )
        stream_df = read_input_stream(
            spark, str(tmp_path / "feed"), REQUEST_RULES.table
        )
        run_available_now(requests.answer_requests(stream_df, output, forecaster))
        month_counts_df = output.read(requests.ANSWERS).groupBy("loc_num").count()
        return dict(month_counts_df.collect()), list_data_files(
            output, requests.ANSWERS
        )

    _, initial_files = process_requests("first", A=None, B=None, C=None, D=None)
    _, files = process_requests("closing", A="2026-11-05")
    assert (
        len(get_partition_paths(initial_files ^ files))
        == 1
        < len(get_partition_paths(files))
    )
    month_counts, files = process_requests("closed", B="2020-01-01")
    assert month_counts == {"0000A": 3, "0000C": 120, "0000D": 120}
    assert process_requests("repeats", A="2026-11-05", B=None, C=None) == (
        month_counts,
        files,
    )
