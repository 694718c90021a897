"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridshift.domain import HOME_REGION, PHASE_OUT, RESOLUTIONS, Study
from gridshift.functions.clock import yesterday
from gridshift.ingest import archive, fetch, load
from gridshift.ingest.archive import Archive
from gridshift.ingest.backfill import Backfill
from gridshift.operators import assertions
from gridshift.operators.merge import Sharding
from gridshift.registry import QUERIES
from gridshift.session import build_session
from gridshift.sources import jsonl
from gridshift.sources.dataset import Dataset
from gridshift.sources.table import Table
from gridshift.streaming import ingest, marts, monitors
from gridshift.streaming.job import StreamJob
from gridshift.warehouse import build, flows, layout, maintenance, price_refresh
from gridshift.warehouse.layout import Warehouse

Command = Callable[[SparkSession, Namespace], int | None]

_RAW_STREAMS = {
    job.name: job
    for job in (
        marts.LatestPoints,
        marts.DailyRollup,
        marts.PriceSpread,
        monitors.RevisionAlerts,
        monitors.SeriesFreshness,
        monitors.LoadMonitor,
    )
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_DATE_ARG = {"type": date.fromisoformat, "metavar": "DATE"}
_OPTIONS = {
    "query": {"choices": QUERIES, "metavar": "QUERY", "help": "a name shown by 'list'"},
    "statement": {"help": "such as 'SELECT * FROM generation_mix'"},
    "job": {
        "choices": ["landing_ingest", "payload_points", "generation_mix", *_RAW_STREAMS]
    },
    "--data": {"required": True, "help": "the folder of input tables"},
    "--warehouse": {"required": True, "help": "the folder of stored tables"},
    "--landing": {"required": True, "help": "a folder of JSON-lines files"},
    "--csv": {"required": True, "help": "the series lookup, with a header row"},
    "--output": {
        "help": "a new folder for the result as Parquet (default: show the first rows)"
    },
    "--cutoff": {
        **_DATE_ARG,
        "default": PHASE_OUT.cutoff,
        "help": "the first day that is 'after'",
    },
    "--start": {
        **_DATE_ARG,
        "default": PHASE_OUT.start,
        "help": "the first market date to analyse",
    },
    "--end": {
        **_DATE_ARG,
        "default": PHASE_OUT.end,
        "help": "the last market date to analyse",
    },
    "--first-day": {
        **_DATE_ARG,
        "required": True,
        "help": "the first UTC day to fetch",
    },
    "--last-day": {**_DATE_ARG, "required": True, "help": "the last UTC day to fetch"},
    "--run-date": {**_DATE_ARG, "help": "the UTC day to process (default: yesterday)"},
    "--as-of": {
        "type": _parse_timestamp,
        "help": "the UTC instant that a report looks back to",
    },
    "--full": {"action": "store_true", "help": "start afresh instead of repairing"},
    "--since": {**_DATE_ARG, "help": "also load the run dates from this one on"},
    "--replace": {
        "action": "store_true",
        "help": "overwrite files that have landed before",
    },
    "--shard-days": {
        "type": int,
        "default": Sharding.days,
        "help": "per shard of a new table",
    },
    "--region-groups": {
        "type": int,
        "default": Sharding.region_groups,
        "help": "of a new table",
    },
    "--id": {"type": int, "help": "one series id (default: all)"},
    "--region": {"default": HOME_REGION, "help": "a region code, or 'all'"},
    "--resolution": {"choices": RESOLUTIONS, "default": "day"},
    "--every": {
        "help": "keep running, such as '5 minutes' (default: catch up and stop)"
    },
}
_STUDY_OPTIONS = ("--cutoff", "--start", "--end")
_REQUEST_OPTIONS = ("--first-day", "--last-day", "--id", "--region", "--resolution")
_SHARDING_OPTIONS = ("--shard-days", "--region-groups")

_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _study_from_args(args: Namespace) -> Study:
    return Study(args.cutoff, args.start, args.end)


def _archive_from_args(spark: SparkSession, args: Namespace) -> Archive:
    dataset = Dataset(spark, args.data)
    region = None if args.region == "all" else args.region
    request = fetch.FetchRequest(
        args.first_day, args.last_day, args.id, region, args.resolution
    )
    return request.answered_from(Archive.of(dataset), dataset.catalog)


def _sharded_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, Sharding(args.shard_days, args.region_groups)
    )


@_command("init", "--data", "--warehouse")
def _init(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from a dataset's catalog and raw points without copying the points."""
    dataset = Dataset(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.adopt_raw_points(dataset)
    warehouse.publish_tested(layout.SERIES_CATALOG, dataset.catalog)


@_command("load-catalog", "--csv", "--warehouse")
def _load_catalog(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the series catalog from a CSV file."""
    build.load_catalog(Warehouse(spark, args.warehouse), args.csv)


@_command("preview", "--data", *_REQUEST_OPTIONS)
def _preview(spark: SparkSession, args: Namespace) -> None:
    """Preview the output of a fetch without writing anything."""
    archive.preview(_archive_from_args(spark, args)).drop("run_id").sort(
        "filter_id", "position"
    ).show(100)


@_command("fetch", "--data", "--landing", "--replace", *_REQUEST_OPTIONS)
def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Write landing files for a date range from the archived responses."""
    fetch.land_request(_archive_from_args(spark, args), args.landing, args.replace)


@_command("land", "--data", "--landing", "--run-date", "--replace")
def _land(spark: SparkSession, args: Namespace) -> None:
    """Write daily landing files for the scheduled runs of one run date."""
    runs = Archive.of(Dataset(spark, args.data)).daily_runs(
        args.run_date or yesterday()
    )
    fetch.land_files(runs.narrowed(), args.landing, args.replace)


@_command("load-runs", "--data", "--warehouse", "--run-date")
def _load_runs(spark: SparkSession, args: Namespace) -> int:
    """Load the successful scheduled runs for one date; exit with status 1 if any run failed."""
    dataset = Dataset(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse)
    runs = Archive.of(dataset).daily_runs(args.run_date or yesterday()).narrowed()
    failed_runs = fetch.load_checked(runs, dataset.catalog, warehouse.raw).filter(
        "run_failed"
    )
    return 0 if failed_runs.isEmpty() else 1


@_command("load-landed", "--landing", "--warehouse", "--run-date", "--since")
def _load_landed(spark: SparkSession, args: Namespace) -> None:
    """Append a landing folder's daily files for one run date, skipping files already loaded."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = warehouse.raw, warehouse.quarantine
    load.load_folder_days(args.landing, *tables, args.run_date, args.since)


@_command("load", "--landing", "--warehouse")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Append the valid files under a folder to the raw table."""
    warehouse = Warehouse(spark, args.warehouse)
    load.load_lines(
        jsonl.read_folder_lines(spark, args.landing),
        warehouse.raw,
        warehouse.quarantine,
    )


@_command("load-day", "--data", "--warehouse", "--run-date")
def _load_day(spark: SparkSession, args: Namespace) -> None:
    """Append the uploaded daily files for one run date to the raw table."""
    dataset = Dataset(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse)
    load.load_run_date(
        dataset.uploads, warehouse.raw, warehouse.quarantine, args.run_date
    )


@_command("catch-up", "--data", "--warehouse")
def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Append any records from the uploaded daily files that are missing from the raw table."""
    dataset = Dataset(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse)
    load.catch_up(dataset.uploads, warehouse.raw, warehouse.quarantine)


@_command("backfill", "--data", "--warehouse")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load all incomplete backfill runs."""
    dataset = Dataset(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse)
    Backfill(
        Archive.of(dataset).backfills(), warehouse.raw, warehouse.backfill_ledger
    ).finish()


@_command("build", "--warehouse", *_STUDY_OPTIONS)
def _build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and test all marts from the raw table."""
    warehouse = Warehouse(spark, args.warehouse)
    relations = build.rebuild(
        warehouse, warehouse.raw.read(), warehouse.catalog, _study_from_args(args)
    )
    build.count_relation_rows(relations).show()


@_command("test", "--warehouse")
def _test(spark: SparkSession, args: Namespace) -> int:
    """Run the data tests on the stored marts; exit with status 1 if any test fails."""
    failures = assertions.report_test_results(
        build.run_data_tests(build.read_relations(Warehouse(spark, args.warehouse)))
    )
    return 1 if failures else 0


@_command("refresh", "--data", "--warehouse", "--run-date", *_STUDY_OPTIONS)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the daily pipeline: land and load one day's runs, then rebuild and test the marts."""
    dataset = Dataset(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse)
    runs = Archive.of(dataset).daily_runs(args.run_date or yesterday())
    flows.refresh(warehouse, runs, warehouse.catalog, _study_from_args(args))


@_command("refresh-prices", "--warehouse", "--full", *_STUDY_OPTIONS)
def _refresh_prices(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the price averages from all new loads."""
    warehouse = Warehouse(spark, args.warehouse)
    mart = warehouse.incremental_prices
    price_refresh.refresh_prices(
        mart, warehouse.raw, _study_from_args(args), full=args.full
    )


@_command("upsert", "--landing", "--warehouse", *_SHARDING_OPTIONS)
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert the valid files under a folder into the latest points table."""
    warehouse = _sharded_warehouse(spark, args)
    points = _read_source_points(warehouse.latest_points, warehouse, args.landing)
    maintenance.upsert_latest(warehouse.latest_points, points, warehouse.sharding)


@_command("refresh-generation", "--landing", "--warehouse")
def _refresh_generation(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the generation table for the dates affected by the valid files under a folder."""
    warehouse = Warehouse(spark, args.warehouse)
    table = warehouse.generation_points
    points = _read_source_points(table, warehouse, args.landing)
    maintenance.refresh_generation_dates(table, points, warehouse.catalog).orderBy(
        "date"
    ).show()


def _read_source_points(
    target_table: Table, warehouse: Warehouse, landing_path: str
) -> DataFrame:
    """Read the valid landed points, plus the raw table if the target does not exist yet."""
    validated = load.screen(
        jsonl.read_folder_lines(warehouse.spark, landing_path), warehouse.quarantine
    )
    if target_table.exists() or not warehouse.raw.exists():
        return validated.points
    return validated.points.unionByName(warehouse.raw.read(), allowMissingColumns=True)


@_command("compact", "--warehouse")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the raw table by deduplicating it to one row per point."""
    maintenance.compact(Warehouse(spark, args.warehouse).raw)


@_command("export", "--warehouse", "--landing")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the raw table as JSON Lines files that 'load' can read."""
    maintenance.export(Warehouse(spark, args.warehouse).raw.read(), args.landing)


@_command(
    "stream",
    "job",
    "--data",
    "--warehouse",
    "--every",
    *_STUDY_OPTIONS,
    *_SHARDING_OPTIONS,
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job, input_stream = _build_stream_job(
        Dataset(spark, args.data), _sharded_warehouse(spark, args), args
    )
    _run_stream(job, input_stream, args.every)


@_command("stream-landed", "--landing", "--warehouse", "--every")
def _stream_landed(spark: SparkSession, args: Namespace) -> None:
    """Stream new files from a landing folder into the raw table, appending each file once."""
    input_stream = jsonl.read_folder_lines(spark, args.landing, streaming=True)
    _run_stream(
        ingest.FolderIngest(Warehouse(spark, args.warehouse)), input_stream, args.every
    )


def _run_stream(
    job: StreamJob, input_stream: DataFrame, trigger_interval: str | None
) -> None:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    job.start(input_stream, **trigger).awaitTermination()


def _build_stream_job(
    dataset: Dataset, warehouse: Warehouse, args: Namespace
) -> tuple[StreamJob, DataFrame]:
    if args.job == "landing_ingest":
        return ingest.LandingIngest(warehouse), jsonl.split_upload_lines(
            dataset.stream("landing_files")
        )
    if args.job == "payload_points":
        return ingest.PayloadPoints(warehouse), dataset.stream("bucket_responses")
    if args.job == "generation_mix":
        return marts.GenerationMix(
            warehouse, dataset.catalog, _study_from_args(args)
        ), dataset.stream("raw_points")
    return _RAW_STREAMS[args.job](warehouse), dataset.stream("raw_points")


@_command("query", "query", "--data", "--output", "--as-of", *_STUDY_OPTIONS)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a registered query against a dataset."""
    query = QUERIES[args.query]
    options = {"study": _study_from_args(args), "as_of": args.as_of}
    accepted_params = inspect.signature(query).parameters
    kwargs = {
        name: value
        for name, value in options.items()
        if value and name in accepted_params
    }
    _write_or_show(query(spark, args.data, **kwargs), args.output)


@_command("sql", "statement", "--warehouse", "--output")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL against the raw table, series catalog, staging view and marts."""
    build.register_views(Warehouse(spark, args.warehouse))
    _write_or_show(spark.sql(args.statement), args.output)


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridshift")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name and describe the ready-made queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command in a Spark session configured from the environment."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gridshift").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    return handler(build_session(), args) or 0
