"""End-to-end loads of landed records: profile, clean, enrich, load the warehouse and record the run."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.parsing import parse_money
from stayscope.plans.layout import OutputLayout
from stayscope.plans.run_records import record_run, status_from_error, with_timing
from stayscope.plans.stages import clean_records, profile_raw, write_enriched
from stayscope.plans.warehouse import LOAD_COUNTS, STAR_TABLES, Warehouse, check_mode
from stayscope.session import concurrently
from stayscope.sources.landed import (
    REQUIRED_LISTING_COLUMNS,
    Snapshot,
    missing_column_names,
)
from stayscope.sources.scratch import materialize


def check_headers(sources: DataFrame) -> DataFrame:
    """Return each city's ``status`` and ``error``. A city fails if its listings header lacks a required column."""
    missing_columns = missing_column_names(
        F.col("listings_header"), F.lit(list(REQUIRED_LISTING_COLUMNS))
    )
    error = F.concat(F.lit("listings lack required columns: "), missing_columns)
    return sources.select(
        "city",
        "source_ord",
        status_from_error(error).alias("status"),
        error.alias("error"),
    )


def filter_loadable_cities(snapshot: Snapshot) -> Snapshot:
    """Filter the snapshot to cities whose listings header has all required columns."""
    return snapshot.of_cities(
        check_headers(snapshot.sources).where(F.col("status") == "success")
    )


def publish(
    loadable: Snapshot,
    to_profile: Snapshot,
    statuses: DataFrame,
    layout: OutputLayout,
    as_of: date | None,
) -> DataFrame:
    """Profile a snapshot, and overwrite the enriched files and the warehouse with its loadable subset.

    Returns ``statuses`` with each city's row count per table. If no city is loadable, existing tables are unchanged.
    """
    spark = statuses.sparkSession
    any_loadable = not loadable.sources.isEmpty()

    def load_warehouse() -> DataFrame:
        warehouse = Warehouse(spark, layout.warehouse)
        if any_loadable:
            warehouse.load(loadable)
        return materialize(warehouse.with_row_counts(statuses))

    steps = [
        load_warehouse,
        lambda: profile_raw(to_profile.listing_records(), layout.profiles),
    ]
    if any_loadable:
        steps.append(
            lambda: write_enriched(
                clean_records(loadable.listing_records()), layout.processed, as_of
            )
        )
    return concurrently(spark, *steps)[0]


def rebuild_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str, as_of: date | None = None
) -> DataFrame:
    """Rebuild the warehouse from all landed cities with a valid header, and return row counts per city.

    A failed city is still profiled, but is excluded from the load and from key deduplication.
    """
    start = datetime.now()
    snapshot = Snapshot.read(spark, data_dir)
    layout = OutputLayout(out_dir)
    statuses = check_headers(snapshot.sources)
    succeeded = F.col("status") == "success"
    row_counts = snapshot.listings.groupBy("city").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(parse_money("price") > 0).alias("priced_rows"),
    )
    city_results = statuses.join(row_counts, "city", "left").select(
        "city",
        "status",
        "raw_rows",
        F.when(succeeded, F.col("priced_rows")).alias("enriched_rows"),
    )
    report = publish(
        filter_loadable_cities(snapshot),
        snapshot,
        city_results.fillna(0),
        layout,
        as_of,
    )
    record_run(with_timing(statuses, start), start, layout.runs)
    return report


def _load_checked_city(
    city_snapshot: Snapshot, layout: OutputLayout, mode: str, as_of: date | None
) -> DataFrame:
    spark = city_snapshot.sources.sparkSession
    counts, _, _ = concurrently(
        spark,
        lambda: Warehouse(spark, layout.warehouse).audited_load(city_snapshot, mode),
        lambda: profile_raw(city_snapshot.listing_records(), layout.profiles),
        lambda: write_enriched(
            clean_records(city_snapshot.listing_records()), layout.processed, as_of
        ),
    )
    return counts


def _unchanged_counts(warehouse: Warehouse) -> DataFrame:
    noop_counts = {
        "rows_offered": F.lit(0),
        "rows_inserted": F.lit(0),
        "rows_after": F.col("rows_before"),
    }
    return materialize(warehouse.stored_counts("rows_before").withColumns(noop_counts))


def load_city(
    snapshot: Snapshot,
    city: str,
    out_dir: str,
    mode: str = "append",
    as_of: date | None = None,
) -> DataFrame:
    """Load one city, appending to or replacing the warehouse, and return load counts for each of the four tables.

    A city whose header lacks a required column is recorded as failed and no data is changed. Any
    other error is recorded and then re-raised.
    """
    check_mode(mode)
    start = datetime.now()
    layout = OutputLayout(out_dir)
    city_snapshot = snapshot.where(F.col("city") == city)
    status = check_headers(city_snapshot.sources)
    status_row = status.first()
    if status_row is None:
        raise ValueError(f"the snapshot has no city named {city!r}")
    try:
        if status_row.error:
            counts = _unchanged_counts(Warehouse(status.sparkSession, layout.warehouse))
        else:
            counts = _load_checked_city(city_snapshot, layout, mode, as_of)
    except BaseException as error:
        status = status.withColumns(
            {"status": F.lit("failed"), "error": F.lit(repr(error))}
        )
        raise
    finally:
        record_run(with_timing(status, start), start, layout.runs)

    tables = status.select(
        F.explode(F.lit(list(STAR_TABLES))).alias("table_name"), "city", "status"
    )
    totals = counts.groupBy("table_name").agg(
        *(F.sum(name).alias(name) for name in LOAD_COUNTS)
    )
    return tables.join(totals, "table_name", "left").fillna(0)
