"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.catalog import QUERIES
from stayscope.plans import landing, loads, run_records, stages, updates
from stayscope.plans.full_load import FullLoad
from stayscope.plans.ingest import ingest
from stayscope.plans.layout import OutputLayout
from stayscope.plans.refresh import refresh_warehouse
from stayscope.plans.snapshot import land_tables
from stayscope.plans.warehouse import LOAD_MODES, Warehouse
from stayscope.quality.reliability import city_reliability
from stayscope.session import build_session
from stayscope.sources.landed import (
    Snapshot,
    read_listing_records,
    read_table,
    read_tables,
)
from stayscope.sources.manifest import read_manifest
from stayscope.streaming.listings import (
    CleanListingsJob,
    CurrentListingsJob,
    PriceChangesJob,
)
from stayscope.streaming.nights import (
    AppendNightsJob,
    FeedQualityJob,
    NeighbourhoodPricesJob,
    OccupancyByRoomTypeJob,
)

_UPDATE_JOBS = {
    "new-nights": updates.append_new_nights,
    "freshest-nights": updates.upsert_nights,
    "city-listings": updates.replace_city_listings,
}
_HISTORY_JOBS = {
    "nights": updates.append_all_nights,
    "listings": updates.listing_history,
}
_STREAM_JOBS = {
    "clean-listings": CleanListingsJob,
    "current-listings": CurrentListingsJob,
    "price-changes": PriceChangesJob,
    "append-nights": AppendNightsJob,
    "occupancy": OccupancyByRoomTypeJob,
    "neighbourhood-prices": NeighbourhoodPricesJob,
    "feed-quality": FeedQualityJob,
}


def _store(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    return spark.read.parquet(options.store) if options.store else None


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a full load from a manifest, or resume an interrupted one."""
    return FullLoad(
        read_manifest(spark, options.manifest), options.out, _store(spark, options)
    ).run(options.as_of)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Copy the files listed in a manifest to the raw directory."""
    return ingest(
        read_manifest(spark, options.manifest),
        OutputLayout(options.out).raw,
        _store(spark, options),
    )


def _land(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Convert the files listed in a manifest to landed tables in <out>/tables."""
    return land_tables(
        read_manifest(spark, options.manifest), options.out, _store(spark, options)
    )


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate the input files of every city in the raw directory."""
    checks = landing.check_files(
        landing.expected_file_paths(spark, OutputLayout(options.out).raw)
    )
    return checks.select(
        "city",
        "file_name",
        "verdict",
        "record_count",
        landing.problem().alias("problem"),
    )


def _clean(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write each city's cleaned CSV from the raw directory or landed tables, and count the dropped rows."""
    layout = OutputLayout(options.out)
    source = read_listing_records(spark, options.data) if options.data else layout.raw
    return stages.clean_stage(spark, source, layout.processed, options.date_pattern)


def _enrich(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write each city's enriched CSV from its cleaned CSV."""
    stages.enrich_stage(spark, OutputLayout(options.out).processed, options.as_of)


def _profile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write a data quality report for each city's cleaned CSV."""
    layout = OutputLayout(options.out)
    return stages.profile_stage(spark, layout.processed, layout.profiles)


def _model(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Overwrite the warehouse with one city's cleaned data and run the standard reports."""
    layout = OutputLayout(options.out)
    if options.data:
        calendar, neighbourhoods = read_tables(
            spark, options.data, "raw_calendar", "raw_neighbourhoods"
        )
    else:
        files = landing.expected_file_paths(
            spark, layout.raw, [landing.CALENDAR_FILE, landing.NEIGHBOURHOODS_FILE]
        )
        checks = landing.require_valid_files(
            landing.check_files(files.where(F.col("city") == options.city))
        )
        calendar = landing.read_calendar(checks)
        neighbourhoods = landing.read_neighbourhoods(checks)
    warehouse = Warehouse(spark, layout.warehouse)
    return stages.model_stage(
        options.city, layout.processed, calendar, neighbourhoods, warehouse
    )


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the warehouse from all cities in the landed tables."""
    return loads.rebuild_warehouse(spark, options.data, options.out, options.as_of)


def _add_city(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load one city from the landed tables into the warehouse."""
    snapshot = Snapshot.read(spark, options.data)
    return loads.load_city(
        snapshot, options.city, options.out, options.mode, options.as_of
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Refresh the warehouse with the latest snapshots in the landed updates."""
    snapshots = read_tables(spark, options.data, "listing_updates", "calendar_updates")
    warehouse = Warehouse(spark, OutputLayout(options.out).warehouse)
    return refresh_warehouse(
        *snapshots,
        loads.filter_loadable_cities(Snapshot.read(spark, options.data)),
        warehouse,
    )


def _profile_warehouse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write a data quality report for each warehouse table."""
    layout = OutputLayout(options.out)
    return stages.profile_warehouse(Warehouse(spark, layout.warehouse), layout.profiles)


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the three standard reports on the existing warehouse."""
    return stages.standard_reports(
        Warehouse(spark, OutputLayout(options.out).warehouse)
    )


def _runs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Summarise the recorded load runs, by run or by city."""
    run_log = run_records.read_run_log(spark, OutputLayout(options.out).runs)
    if options.by_city:
        return city_reliability(run_log).orderBy(F.desc("failures_since"), "city")
    return run_records.run_summary(run_log).orderBy(F.desc("run_start"))


def _update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally update a nights or listings table from later snapshots."""
    table_dir = f"{OutputLayout(options.out).updated}/{options.table}"
    return _UPDATE_JOBS[options.table](spark, options.data, table_dir, options.start)


def _history(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add later snapshots to the nights or listings history table."""
    history_dir = f"{OutputLayout(options.out).updated}/{options.subject}-history"
    return _HISTORY_JOBS[options.subject](spark, options.data, history_dir)


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job on files arriving in the inbox directory."""
    job_class = _STREAM_JOBS[options.job]
    if job_class is OccupancyByRoomTypeJob and not options.data:
        raise SystemExit("the occupancy job needs --data for its listings")
    inputs = (
        [read_table(spark, options.data, "raw_listings")]
        if job_class is OccupancyByRoomTypeJob
        else []
    )
    job = job_class(
        spark, f"{OutputLayout(options.out).streams}/{options.job}", *inputs
    )
    job.start(options.inbox, options.every, options.state_partitions).awaitTermination()
    return job.result()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query on landed tables."""
    return QUERIES[options.query](spark, options.data)


_ARGUMENTS = {
    "manifest": {"help": "YAML file or Parquet table of cities and their file urls"},
    "data": {"help": "folder of landed Parquet tables"},
    "out": {"help": "output folder"},
    "city": {"help": "name of the city"},
    "inbox": {
        "help": "folder with the subfolders listing_updates and calendar_updates"
    },
    "table": {"choices": list(_UPDATE_JOBS)},
    "subject": {"choices": list(_HISTORY_JOBS)},
    "job": {"choices": list(_STREAM_JOBS)},
    "query": {
        "choices": list(QUERIES),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "--data": {"help": "folder of landed Parquet tables"},
    "--store": {
        "help": "Parquet table of url and content to take the files from, instead of fetching them"
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "day to count review age to (default: today)",
    },
    "--date-pattern": {
        "help": "Spark pattern of the source's dates (default: yyyy-MM-dd)"
    },
    "--mode": {"choices": LOAD_MODES, "default": "append"},
    "--start": {
        "action": "store_true",
        "help": "first begin the table afresh from the first snapshot",
    },
    "--by-city": {"action": "store_true", "help": "show how reliably each city loads"},
    "--every": {
        "help": "keep running, at an interval such as '1 minute' (default: stop when drained)"
    },
    "--state-partitions": {
        "type": int,
        "help": "partitions of a new job's state, which it keeps for good",
    },
    "--save": {"help": "also write the whole result to this new Parquet folder"},
    "--show": {
        "type": int,
        "default": 40,
        "help": "rows of the result to print (default: %(default)s)",
    },
}
_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {
    "load": (_load, ["manifest", "out", "--store", "--as-of"]),
    "ingest": (_ingest, ["manifest", "out", "--store"]),
    "land": (_land, ["manifest", "out", "--store"]),
    "validate": (_validate, ["out"]),
    "clean": (_clean, ["out", "--data", "--date-pattern"]),
    "enrich": (_enrich, ["out", "--as-of"]),
    "profile": (_profile, ["out"]),
    "model": (_model, ["city", "out", "--data"]),
    "rebuild": (_rebuild, ["data", "out", "--as-of"]),
    "add-city": (_add_city, ["city", "data", "out", "--mode", "--as-of"]),
    "refresh": (_refresh, ["data", "out"]),
    "profile-warehouse": (_profile_warehouse, ["out"]),
    "report": (_report, ["out"]),
    "runs": (_runs, ["out", "--by-city"]),
    "update": (_update, ["table", "data", "out", "--start"]),
    "history": (_history, ["subject", "data", "out"]),
    "stream": (
        _stream,
        ["job", "inbox", "out", "--data", "--every", "--state-partitions"],
    ),
    "query": (_query, ["query", "data"]),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stayscope", description="Load and analyse short-term-rental snapshots."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--save", "--show"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of its result."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stayscope").setLevel(logging.INFO)
    spark = build_session()
    result = options.run(spark, options)
    if result is None:
        return
    if options.save:
        result.write.parquet(options.save)
        result = spark.read.parquet(options.save)
    result.show(options.show, truncate=60)
