"""Load jobs exposed as named queries. Each runs on a directory of landed tables and returns its output.

The queries write to scratch space. To persist the output, call the job directly or use the CLI.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.parsing import parse_number
from stayscope.operators.listings import REPORTING_DATE, filter_priced_listings
from stayscope.operators.lookups import broadcast_if_small
from stayscope.operators.ordered import with_preceding_count, magnitude_block
from stayscope.plans import landing, loads, run_records, stages, star, updates
from stayscope.plans.full_load import FullLoad
from stayscope.plans.ingest import ingest
from stayscope.plans.layout import OutputLayout
from stayscope.plans.snapshot import land_tables
from stayscope.sources.landed import (
    Snapshot,
    read_listing_records,
    read_table,
    read_tables,
)
from stayscope.sources.records import add_missing_columns
from stayscope.sources.scratch import materialize, scratch_path


def _create_scratch_layout(spark: SparkSession) -> OutputLayout:
    return OutputLayout(scratch_path(spark, "output"))


def _ingest_cities(
    spark: SparkSession, data_dir: str, layout: OutputLayout
) -> DataFrame:
    manifest, store = read_tables(spark, data_dir, "town_manifest", "town_files")
    return ingest(manifest, layout.raw, store)


def ingest_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every file in the manifest to its city's raw directory, and report any that could not be copied."""
    return _ingest_cities(spark, data_dir, _create_scratch_layout(spark)).drop(
        "path", "reason", "started", "seconds"
    )


def validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of each city's three input files are missing, are corrupt or lack required columns."""
    ingest_results = _ingest_cities(spark, data_dir, _create_scratch_layout(spark))
    checks = landing.check_files(
        landing.files_received(
            read_table(spark, data_dir, "town_manifest"), ingest_results
        )
    )
    return checks.select(
        "city",
        "file_name",
        "verdict",
        "column_count",
        "record_count",
        "missing_columns",
    )


def land_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all cities' listings files into one table, merging their schemas and preserving raw values."""
    layout = _create_scratch_layout(spark)
    _ingest_cities(spark, data_dir, layout)
    landed = landing.land_listings(spark, layout.raw, layout.landing)
    columns = (
        "id",
        "host_id",
        "name",
        "description",
        "host_about",
        "neighbourhood_cleansed",
        "bathrooms",
        "amenities",
        "price",
        "price_quote_raw",
        "reviews_per_month",
    )
    column_counts = landed.headers.select(
        "city", F.size("header").alias("column_count")
    )
    records = add_missing_columns(landed.rows, columns).select(
        "city", F.col("row_ord").alias("record_no"), *columns
    )
    return records.join(broadcast_if_small(column_counts), "city").select(
        "city", "record_no", "column_count", *columns
    )


def land_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all cities' calendar files into one typed table of nights."""
    layout = _create_scratch_layout(spark)
    _ingest_cities(spark, data_dir, layout)
    return landing.land_calendar(spark, layout.raw, layout.landing)


def land_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each valid city's four files as the tables that all other queries read, and return row counts."""
    manifest, store = read_tables(spark, data_dir, "town_manifest", "town_files")
    return land_tables(manifest, _create_scratch_layout(spark).root, store)


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every city's CSV files into the warehouse, continuing if a city fails."""
    manifest, store = read_tables(spark, data_dir, "town_manifest", "town_files")
    return (
        FullLoad(manifest, _create_scratch_layout(spark).root, store)
        .run(REPORTING_DATE)
        .drop("attempt", "dropped_listings")
    )


def full_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a full load halfway, with one city partially landed, then restart it."""
    manifest, store = read_tables(spark, data_dir, "town_manifest", "town_files")
    out_dir = _create_scratch_layout(spark).root
    indexed = materialize(
        with_preceding_count(
            manifest, [], magnitude_block(F.col("source_ord")), ["source_ord"]
        )
    )
    row_index = F.col("rows_before")
    midpoint = F.floor(F.col("group_size") / 2)

    interrupted_load = FullLoad(manifest, out_dir, store)
    interrupted_load.begin_wave(indexed.where(row_index < midpoint)).complete()
    interrupted_load.begin_wave(indexed.where(row_index == midpoint)).land_calendar()
    return (
        FullLoad(manifest, out_dir, store)
        .run(REPORTING_DATE)
        .drop("source_ord", "error", "dropped_listings")
    )


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, clean, enrich and load all landed cities, replacing the star schema."""
    return loads.rebuild_warehouse(
        spark, data_dir, _create_scratch_layout(spark).root, REPORTING_DATE
    )


def _prepare_cleaned_layout(spark: SparkSession, data_dir: str) -> OutputLayout:
    layout = _create_scratch_layout(spark)
    stages.clean_stage(spark, read_listing_records(spark, data_dir), layout.processed)
    return layout


def clean_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every city's cleaned CSV and read its main columns back."""
    columns = (
        "id",
        "name",
        "description",
        "price",
        "last_review",
        "host_since",
        "room_type",
        "reviews_per_month",
        "is_valid",
    )
    cleaned = stages.read_cleaned(
        spark, _prepare_cleaned_layout(spark, data_dir).processed, only=columns
    )
    return cleaned.rows.select("city", *columns)


def enrich_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add price per bedroom and review age to every city's cleaned CSV, and read the result back."""
    processed_dir = _prepare_cleaned_layout(spark, data_dir).processed
    stages.enrich_stage(spark, processed_dir, REPORTING_DATE)
    columns = (
        "id",
        "price",
        "bedrooms",
        "last_review",
        "is_valid",
        "price_per_bedroom",
        "days_since_last_review",
    )
    enriched = stages.read_enriched(spark, processed_dir, only=columns).rows
    return enriched.select("city", *columns).withColumn(
        "bedrooms", parse_number("bedrooms")
    )


def profile_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a data quality report for each city's raw listings."""
    return stages.profile_raw(
        read_listing_records(spark, data_dir), _create_scratch_layout(spark).profiles
    )


def profile_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a data quality report for each city's cleaned CSV."""
    layout = _prepare_cleaned_layout(spark, data_dir)
    return stages.profile_stage(spark, layout.processed, layout.profiles)


def profile_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one data quality report for all reviews, the only input not validated by any load."""
    reviews = read_table(spark, data_dir, "raw_reviews")
    return stages.profile_raw_table(
        reviews, "reviews", _create_scratch_layout(spark).profiles
    )


def append_new_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incremental calendar batches into the fact table, inserting only new nights."""
    return updates.append_new_nights(
        spark, data_dir, scratch_path(spark, "nights"), start=True
    )


def append_all_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every calendar batch to a history table, and return the table's totals."""
    return updates.append_all_nights(spark, data_dir, scratch_path(spark, "nights"))


def upsert_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incremental calendar batches into the fact table, keeping the latest state of each night."""
    return updates.upsert_nights(
        spark, data_dir, scratch_path(spark, "nights"), start=True
    )


def replace_city_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each updated city's listings with its latest snapshot."""
    return updates.replace_city_listings(
        spark, data_dir, scratch_path(spark, "listings"), start=True
    )


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the history of each listing's name, room type and price across snapshots (SCD Type 2)."""
    return updates.listing_history(spark, data_dir, scratch_path(spark, "history"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one audit record per logged run, and list the runs with their totals."""
    run_log = read_table(spark, data_dir, "run_log")
    run_records.write_run_records(run_log, _create_scratch_layout(spark).runs)
    return run_records.run_summary(run_log)
