"""Audit records of load runs.

A run log has one row per run and city: ``run_start``, ``run_end``, ``source_ord``, ``city``,
``start_time``, ``end_time``, ``status`` and ``error``.
"""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.arithmetic import round_half_even
from stayscope.functions.times import (
    format_compact_timestamp,
    seconds_between,
    timestamp_ntz_literal,
)
from stayscope.sources.files import write_documents
from stayscope.sources.storage import Location

_LOG_COLUMNS = (
    "run_start",
    "run_end",
    "source_ord",
    "city",
    "start_time",
    "end_time",
    "status",
    "error",
)
_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_RUN_RECORD_SCHEMA = """run_start timestamp_ntz, run_end timestamp_ntz, cities array<struct<
    source_ord: bigint, city: string, start_time: timestamp_ntz, end_time: timestamp_ntz,
    status: string, error: string>>"""


def status_from_error(error: Column) -> Column:
    """Return 'success' if ``error`` is null, otherwise 'failed'."""
    return F.when(error.isNull(), "success").otherwise("failed")


def with_timing(statuses: DataFrame, start: datetime) -> DataFrame:
    """Set ``start_time`` to ``start`` and ``end_time`` to the current time for cities processed together."""
    return statuses.withColumns(
        {
            "start_time": timestamp_ntz_literal(start),
            "end_time": timestamp_ntz_literal(datetime.now()),
        }
    )


def _duration(start: Column, end: Column) -> Column:
    return round_half_even(seconds_between(start, end)).alias("duration_seconds")


def _has_status(status: str) -> Column:
    return F.col("status").eqNullSafe(status)


def _aggregate_run_totals(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    return entries.groupBy(
        "run_start", format_compact_timestamp(F.col("run_start")).alias("run_id")
    ).agg(
        F.max("run_end").alias("run_end"),
        _duration(F.col("run_start"), F.max("run_end")),
        F.count_if(_has_status("success")).alias("success_count"),
        F.count_if(_has_status("failed")).alias("failure_count"),
        F.count_if(~_has_status("success") & ~_has_status("failed")).alias(
            "unfinished_count"
        ),
        *extra_aggs,
    )


def _format_run_json(objects: Iterator[str]) -> Iterator[str]:
    """Stream a run's JSON objects (totals first, then cities) as a single object with one city per line."""
    yield next(objects).removesuffix("}") + ',"cities":['
    for index, city_json in enumerate(objects):
        yield (",\n" if index else "\n") + city_json
    yield "\n]}\n"


def write_run_records(run_log: DataFrame, runs_dir: str) -> None:
    """Write each run's totals and its cities, in load order, to ``run_<run_id>_<microseconds>.json``.

    Log rows are deduplicated, and records of other runs are preserved. The cities are sorted by Spark and
    streamed into the file, so no run has to fit in memory.
    """
    entries = run_log.select(*_LOG_COLUMNS).distinct()
    microseconds = F.rpad(F.substring(F.col("run_start").cast("string"), 21, 6), 6, "0")
    file_name = F.format_string(
        "run_%s_%s.json", format_compact_timestamp(F.col("run_start")), microseconds
    ).alias("file_name")
    error = F.when(_has_status("failed"), F.col("error")).alias("error")
    duration = _duration(F.col("start_time"), F.col("end_time"))
    city_record = F.struct(
        "source_ord", "city", "start_time", "status", error, "end_time", duration
    )
    sort_key = F.struct("source_ord").alias("place")
    cities = entries.select(
        file_name, F.to_json(city_record, _JSON_OPTIONS).alias("document"), sort_key
    )
    totals = _aggregate_run_totals(entries).select(
        file_name, F.to_json(F.struct("*"), _JSON_OPTIONS).alias("document")
    )
    documents = cities.unionByName(totals, allowMissingColumns=True).repartition(
        "file_name"
    )
    runs_uri = Location(run_log.sparkSession, runs_dir).uri
    write_documents(
        documents.sortWithinPartitions("file_name", "place", "document"),
        runs_uri,
        _format_run_json,
    )


def record_run(statuses: DataFrame, run_start: datetime, runs_dir: str) -> None:
    """Write a run's audit record from its per-city statuses and timings, using the current time as ``run_end``."""
    run_log = statuses.withColumns(
        {
            "run_start": timestamp_ntz_literal(run_start),
            "run_end": timestamp_ntz_literal(datetime.now()),
        }
    )
    write_run_records(run_log, runs_dir)


def read_run_log(spark: SparkSession, runs_dir: str) -> DataFrame:
    """Read the audit records in ``runs_dir`` as a run log."""
    records = spark.read.schema(_RUN_RECORD_SCHEMA).json(
        runs_dir, multiLine=True, mode="FAILFAST"
    )
    return records.select("run_start", "run_end", F.inline("cities"))


def run_summary(run_log: DataFrame) -> DataFrame:
    """Return each run's totals and a ``|``-delimited list of its failed cities in load order."""
    failed = F.sort_array(
        F.collect_list(F.when(_has_status("failed"), F.struct("source_ord", "city")))
    )
    return _aggregate_run_totals(
        run_log.distinct(), F.array_join(failed["city"], "|").alias("failed_cities")
    ).drop("run_end")
