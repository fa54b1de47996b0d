"""Command-line interface, run with ``python -m tillcast <command>`` or through spark-submit."""

import inspect
import logging
import sys
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillcast.config import ForecastConfig, Scope, with_overrides
from tillcast.jobs import history, refresh
from tillcast.jobs.backfill import backfill
from tillcast.jobs.catalog import load_tables
from tillcast.jobs.current import publish_current
from tillcast.jobs.deliveries import ingest_deliveries
from tillcast.jobs.forecast import run_backtest_as_known, run_forecast
from tillcast.jobs.monitoring import RUN_LOG, JobResult, flag_unusual_runs, run_logged
from tillcast.jobs.prepare import prepare_inputs
from tillcast.jobs.reconcile import reconcile
from tillcast.jobs.summary import update_monthly_summary
from tillcast.plans.forecast import ForecastPlan
from tillcast.plans.inputs import read_inputs
from tillcast.queries import discover_queries
from tillcast.session import build_session
from tillcast.sources.files import FORMATS, load_file, save_file
from tillcast.sources.inputs import InputFolder
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.schemas import PRICE_CALENDAR_SCHEMA, ParseOptions
from tillcast.streaming import history as history_streams
from tillcast.streaming.batches import run_available_now, read_input_stream
from tillcast.streaming.deliveries import ingest_lines
from tillcast.streaming.requests import (
    DEFAULT_BUCKETS,
    RequestForecaster,
    answer_requests,
)

# Maps each stream name to the raw input table it reads.
STREAMS = {
    "deliveries": "delivery_lines",
    "requests": "sales_days_future",
    "history": "sales_monthly",
    "monthly-totals": "sales_monthly",
    "day-details": "sales_monthly",
    "location-state": "sales_monthly",
    "daily-loads": "sales_monthly",
}

_INPUTS_HELP = "folder or URI of the raw inputs"
_OUTPUT_HELP = "folder or URI of the stored tables"


@dataclass(frozen=True)
class _JobContext:
    """The folders, config and parsed CLI arguments passed to a job."""

    inputs: InputFolder
    output: OutputFolder
    config: ForecastConfig
    args: Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a strict run fails validation."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    return args.command(build_session(), args) or 0


def _run_forecast_job(job: _JobContext) -> JobResult:
    """Store the forecast of every request."""
    spark = job.inputs.spark
    args = job.args
    price_calendar_df = None
    if args.price_calendar is not None:
        path_parts = _split_path(args.price_calendar)
        price_calendar_df = load_file(
            spark, *path_parts, PRICE_CALENDAR_SCHEMA, job.inputs.spellings, marked=True
        )
    return run_forecast(
        job.inputs,
        job.output,
        job.config,
        args.strict,
        store=args.store and OutputFolder(spark, args.store),
        locations=args.locations,
        price_calendar=price_calendar_df,
    )


def _run_backtest_as_known_job(job: _JobContext) -> JobResult:
    """Store each forecast date's backtest, from the history loaded before it."""
    return run_backtest_as_known(job.inputs, job.output, job.config)


def _run_prepare_job(job: _JobContext) -> JobResult:
    """Store enriched history and requests, project months and the inflation schedule."""
    return prepare_inputs(job.inputs, job.output, job.config)


def _tables(job: _JobContext) -> JobResult:
    """Turn the inputs into typed tables in the catalog."""
    return load_tables(job.inputs, job.output, job.args.database)


def _run_ingest_job(job: _JobContext) -> JobResult:
    """Load new deliveries into the raw table."""
    return ingest_deliveries(job.inputs.read("delivery_lines"), job.output)


def _run_store_history_job(job: _JobContext) -> JobResult:
    """Start the stored history from the raw export."""
    return history.store_history(job.inputs, job.output)


def _run_store_calendar_job(job: _JobContext) -> JobResult:
    """Store the calendar analogues of the stored history."""
    return history.store_calendar(job.output, job.config)


def _run_merge_history_job(job: _JobContext) -> JobResult:
    """Merge deliveries into the stored history."""
    return history.upsert_history(job.inputs.read("delivery_lines"), job.output)


def _run_versions_job(job: _JobContext) -> JobResult:
    """Store every version of each location's month."""
    return history.store_versions(job.inputs, job.output)


def _run_summary_job(job: _JobContext) -> JobResult:
    """Bring the monthly summary up to date."""
    return update_monthly_summary(
        job.inputs.read("sales_monthly"), job.output, job.config
    )


def _run_backfill_job(job: _JobContext) -> JobResult:
    """Add the missing forecast dates to the archive of backtests."""
    return backfill(read_inputs(job.inputs), job.output, job.config, redo=job.args.redo)


def _run_start_cycle_job(job: _JobContext) -> JobResult:
    """Store the history and forecast that refresh carries on from."""
    return refresh.start_cycle(job.inputs, job.output, job.config)


def _run_refresh_job(job: _JobContext) -> JobResult:
    """Take in deliveries and update the stored forecast."""
    return refresh.refresh_forecast(job.inputs, job.output, job.config)


def _run_publish_current_job(job: _JobContext) -> JobResult:
    """Merge a run into the table of newest forecasts."""
    plan = ForecastPlan(read_inputs(job.inputs), job.config)
    return publish_current(plan, plan.requests, job.output)


_JOBS = {
    "forecast": _run_forecast_job,
    "backtest-as-known": _run_backtest_as_known_job,
    "prepare": _run_prepare_job,
    "tables": _tables,
    "ingest": _run_ingest_job,
    "store-history": _run_store_history_job,
    "store-calendar": _run_store_calendar_job,
    "merge-history": _run_merge_history_job,
    "versions": _run_versions_job,
    "summary": _run_summary_job,
    "backfill": _run_backfill_job,
    "start-cycle": _run_start_cycle_job,
    "refresh": _run_refresh_job,
    "publish-current": _run_publish_current_job,
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillcast", description="Forecast selling days and price levels."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, description: str, handler: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=handler)
        return subparser

    job_parsers = {}
    for name, handler in _JOBS.items():
        job_parser = job_parsers[name] = add_command(
            name, handler.__doc__, partial(_run_job, name)
        )
        job_parser.add_argument("inputs", help=_INPUTS_HELP)
        job_parser.add_argument("output", help=_OUTPUT_HELP)
        _add_run_options(job_parser)
        _add_input_options(job_parser)
    forecast_parser = job_parsers["forecast"]
    forecast_parser.add_argument(
        "--strict", action="store_true", help="enforce the stop rules"
    )
    forecast_parser.add_argument(
        "--store", help="folder of a stored history and calendar to work from"
    )
    forecast_parser.add_argument(
        "--locations", nargs="+", metavar="NUMBER", help="forecast only these"
    )
    forecast_parser.add_argument(
        "--price-calendar", metavar="PATH", help="file of dated price changes"
    )
    job_parsers["prepare"].set_defaults(scope=Scope.BACKTEST)
    job_parsers["tables"].add_argument(
        "--database", default="tillcast", help="default: %(default)s"
    )
    job_parsers["backfill"].add_argument(
        "--redo", type=date.fromisoformat, nargs="+", default=[], metavar="DATE"
    )

    stream_parser = add_command(
        "stream", "Keep tables current from a feed.", _run_stream
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("feed", help="folder in which files arrive")
    stream_parser.add_argument("output", help=f"{_OUTPUT_HELP}; one for each stream")
    stream_parser.add_argument("--format", choices=FORMATS, default="parquet")
    stream_parser.add_argument(
        "--inputs", help="folder of the fixed inputs, for the requests stream"
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="of locations, for the requests stream",
    )
    _add_run_options(stream_parser)
    _add_input_options(stream_parser)

    query_parser = add_command("query", "Run a ready-made query.", _run_query)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("inputs", help=_INPUTS_HELP)
    _add_run_options(query_parser)

    table_parser = add_command(
        "table", "Read a stored table, or list them all.", _show_table
    )
    runs_parser = add_command(
        "runs", "Read the log of job runs, with unusual ones flagged.", _show_runs
    )
    recover_parser = add_command(
        "recover", "Finish the switch of a job that stopped during it.", _run_recover
    )
    reconcile_parser = add_command(
        "reconcile", "Compare two stored forecasts.", _run_reconcile
    )
    for side in ("old", "new"):
        reconcile_parser.add_argument(side, help="folder of a forecast table")
    reconcile_parser.add_argument(
        "--tolerance", type=float, default=1e-9, help="default: %(default)s"
    )
    for subparser in (table_parser, runs_parser, recover_parser, reconcile_parser):
        subparser.add_argument("output", help=_OUTPUT_HELP)
    table_parser.add_argument("name", nargs="?")
    for subparser in (query_parser, table_parser, runs_parser):
        subparser.add_argument(
            "--save", metavar="PATH", help="save all rows, as the extension says"
        )
    return parser


def _add_run_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of", type=date.fromisoformat, help="day of the run; default today"
    )
    parser.add_argument("--scope", type=Scope, choices=list(Scope))
    parser.add_argument("--horizon", type=int, metavar="MONTHS")
    parser.add_argument(
        "--assumptions", type=Path, metavar="TOML", help="file of other settings"
    )


def _add_input_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--file",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME"),
        help="file of an input that isn't named after its table",
    )
    parser.add_argument(
        "--missing",
        action="append",
        default=[],
        metavar="TEXT",
        help="a spelling of null, as NA",
    )
    parser.add_argument(
        "--date-layout",
        action="append",
        default=[],
        help="another layout of dates, as yyyy/MM/dd",
    )


def _spellings(args: Namespace) -> ParseOptions:
    return ParseOptions(args.missing, args.date_layout)


def _config(args: Namespace, base: ForecastConfig | None = None) -> ForecastConfig:
    """Build the config as of today, overridden by the assumptions file and then by CLI options."""
    config = (
        ForecastConfig(date.today())
        if base is None
        else replace(base, as_of=date.today())
    )
    if args.assumptions is not None:
        config = with_overrides(
            config, tomllib.loads(args.assumptions.read_text("utf-8"))
        )
    options = {"as_of": args.as_of, "scope": args.scope, "horizon_months": args.horizon}
    return replace(
        config, **{name: value for name, value in options.items() if value is not None}
    )


def _run_job(name: str, spark: SparkSession, args: Namespace) -> int:
    inputs = InputFolder(spark, args.inputs, dict(args.file), _spellings(args))
    job = _JobContext(inputs, OutputFolder(spark, args.output), _config(args), args)
    if run_logged(job.output, name, partial(_JOBS[name], job)).refused:
        print(f"Refused; see the table {job.config.scope}_violations", file=sys.stderr)
        return 1
    return 0


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    writer = _build_stream_writer(spark, args)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _build_stream_writer(spark: SparkSession, args: Namespace) -> DataStreamWriter:
    stream_df = read_input_stream(
        spark, args.feed, STREAMS[args.name], args.format, spellings=_spellings(args)
    )
    output = OutputFolder(spark, args.output)
    config = _config(args)
    if args.name == "requests":
        if args.inputs is None:
            raise SystemExit("The requests stream needs --inputs")
        static_inputs = InputFolder(
            spark, args.inputs, dict(args.file), _spellings(args)
        )
        return answer_requests(
            stream_df, output, RequestForecaster(static_inputs, config, args.buckets)
        )
    writers = {
        "deliveries": ingest_lines,
        "history": history_streams.maintain_history,
        "monthly-totals": history_streams.maintain_monthly_totals,
        "day-details": partial(history_streams.maintain_day_details, config=config),
        "location-state": history_streams.maintain_location_state,
        "daily-loads": partial(history_streams.monitor_daily_loads, config=config),
    }
    return writers[args.name](stream_df, output)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    query = discover_queries()[args.name]
    if config_param := inspect.signature(query).parameters.get("config"):
        query = partial(query, config=_config(args, config_param.default))
    _show_or_save(query(spark, args.inputs), args.save)


def _show_table(spark: SparkSession, args: Namespace) -> None:
    output = OutputFolder(spark, args.output)
    if args.name is None:
        _print_lines(output.names())
    else:
        _show_or_save(output.read(args.name), args.save)


def _show_runs(spark: SparkSession, args: Namespace) -> None:
    runs_df = flag_unusual_runs(OutputFolder(spark, args.output).read(RUN_LOG))
    _show_or_save(runs_df.orderBy("started_at", ascending=False), args.save)


def _run_recover(spark: SparkSession, args: Namespace) -> None:
    OutputFolder(spark, args.output).finish_switch()


def _run_reconcile(spark: SparkSession, args: Namespace) -> None:
    old_df, new_df = map(spark.read.parquet, (args.old, args.new))
    output = OutputFolder(spark, args.output)
    run_logged(
        output, "reconcile", partial(reconcile, old_df, new_df, output, args.tolerance)
    )


def _print_lines(lines: Sequence[str]) -> None:
    sys.stdout.writelines(f"{line}\n" for line in lines)


def _show_or_save(df: DataFrame, path: str | None) -> None:
    if path is None:
        df.show(truncate=60)
    else:
        save_file(df, *_split_path(path))


def _split_path(path: str) -> tuple[str, str]:
    folder, slash, name = path.rpartition("/")
    return folder + slash or ".", name
