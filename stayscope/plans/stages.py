"""The clean, enrich, profile and model stages, which run independently and exchange data through CSV files."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.parsing import parse_date, parse_integer, parse_number
from stayscope.operators.listings import clean_listings, enrich_listings
from stayscope.operators.profiling import (
    COLUMN_KEY,
    profile_reports,
    profile_typed,
    profile_with_samples,
)
from stayscope.plans.landing import (
    LISTINGS_FILE,
    check_files,
    expected_file_paths,
    write_skipped_files,
    read_listings,
)
from stayscope.plans.warehouse import Warehouse
from stayscope.quality.columns import cleaning_counters
from stayscope.reports.standard import combine_standard_reports
from stayscope.session import concurrently
from stayscope.sources.city_csv import CityRecords, read_city_csv, write_city_csv
from stayscope.sources.files import write_documents
from stayscope.sources.landed import REQUIRED_LISTING_COLUMNS, Snapshot
from stayscope.sources.records import column_for, add_missing_columns
from stayscope.sources.scratch import materialize
from stayscope.sources.storage import Location

CLEANED_DATASET = "listings_clean"
ENRICHED_DATASET = "listings_enriched"

# Parsers that restore column types when a stage's CSV output is read back.
_COLUMN_PARSERS = {
    **dict.fromkeys(("id", "host_id"), parse_integer),
    **dict.fromkeys(("host_since", "last_review"), parse_date),
    **dict.fromkeys(("price", "reviews_per_month", "price_per_bedroom"), parse_number),
    "is_valid": lambda name: F.col(name).try_cast("boolean"),
    "days_since_last_review": lambda name: F.col(name).try_cast("int"),
}
# The 0 imputed by cleaning is not written if a city's header lacks this column, so restore it on read.
_MISSING_COLUMN_DEFAULTS = {"reviews_per_month": "0"}


def clean_records(raw: CityRecords, date_pattern: str | None = None) -> CityRecords:
    """Clean each city's listings and append ``is_valid`` to its header."""
    return raw.extended(clean_listings(raw.rows, date_pattern), "is_valid")


def enrich_records(cleaned: CityRecords, as_of: date | None) -> CityRecords:
    """Append ``price_per_bedroom`` and ``days_since_last_review`` to each city's cleaned listings."""
    return cleaned.extended(
        enrich_listings(cleaned.rows, as_of),
        "price_per_bedroom",
        "days_since_last_review",
    )


def _restore_types(
    records: CityRecords, expected_columns: Sequence[str]
) -> CityRecords:
    df = add_missing_columns(records.rows, expected_columns)
    typed_columns = {
        name: _COLUMN_PARSERS[name](name)
        for name in df.columns
        if name in _COLUMN_PARSERS
    }
    return replace(records, rows=df.withColumns(typed_columns))


def read_cleaned(
    spark: SparkSession,
    processed_dir: str,
    city: str | None = None,
    only: Sequence[str] | None = None,
) -> CityRecords:
    """Read the cleaned CSVs of all cities, or of ``city``, and restore types. ``only`` limits the columns read."""
    records = read_city_csv(
        spark,
        f"{processed_dir}/{CLEANED_DATASET}",
        city,
        only,
        _MISSING_COLUMN_DEFAULTS,
    )
    return _restore_types(records, only or REQUIRED_LISTING_COLUMNS)


def read_enriched(
    spark: SparkSession, processed_dir: str, only: Sequence[str] | None = None
) -> CityRecords:
    """Read every city's enriched CSV and restore types. ``only`` limits the columns read."""
    records = read_city_csv(
        spark,
        f"{processed_dir}/{ENRICHED_DATASET}",
        only=only,
        defaults=_MISSING_COLUMN_DEFAULTS,
    )
    return _restore_types(records, only or REQUIRED_LISTING_COLUMNS)


def clean_stage(
    spark: SparkSession,
    source: CityRecords | str,
    processed_dir: str,
    date_pattern: str | None = None,
) -> DataFrame:
    """Write each city's cleaned CSV, from landed records or a folder of ``<city>/listings.csv.gz``.

    Files of such a folder that are missing or unreadable are listed in the table ``listings_skipped``.
    Returns what cleaning dropped, flagged and filled in each city.
    """
    if isinstance(source, str):
        checks = check_files(expected_file_paths(spark, source, [LISTINGS_FILE]))
        write_skipped_files(
            checks.where(F.col("header").isNull()), f"{processed_dir}/listings_skipped"
        )
        source = read_listings(checks).materialized()
    write_city_csv(
        clean_records(source, date_pattern), f"{processed_dir}/{CLEANED_DATASET}"
    )
    return cleaning_counters(source.headers, source.rows)


def write_enriched(
    cleaned: CityRecords, processed_dir: str, as_of: date | None = None
) -> None:
    """Write each city's enriched CSV, computing review age relative to ``as_of`` (default: today)."""
    write_city_csv(
        enrich_records(cleaned, as_of), f"{processed_dir}/{ENRICHED_DATASET}"
    )


def enrich_stage(
    spark: SparkSession, processed_dir: str, as_of: date | None = None
) -> None:
    """Write an enriched CSV for every city that has a cleaned CSV."""
    write_enriched(
        read_cleaned(spark, processed_dir).materialized(), processed_dir, as_of
    )


def _write_profiles(
    profile: DataFrame, samples: DataFrame, profile_dir: str, suffix: str = ""
) -> DataFrame:
    """Write ``<city><suffix>_profile.json`` for every city, and return the profile as a DataFrame."""
    documents = profile_reports(profile, samples, suffix).select(
        F.concat("filename", F.lit("_profile.json")).alias("file_name"),
        F.to_json(F.struct("*"), {"ignoreNullFields": "false", "pretty": "true"}).alias(
            "document"
        ),
    )
    write_documents(documents, Location(profile.sparkSession, profile_dir).uri)
    return profile.drop("position")


def profile_raw(raw: CityRecords, profile_dir: str) -> DataFrame:
    """Profile listings before cleaning, to distinguish source data issues from those introduced by the load."""
    return _write_profiles(*profile_with_samples(raw), profile_dir, "_raw")


def profile_raw_table(df: DataFrame, name: str, profile_dir: str) -> DataFrame:
    """Profile an entire table of raw strings, inferring types from values, and write ``<name>_profile.json``."""
    renamed = df.toDF(*map(column_for, df.columns))
    records = renamed.withColumns(
        {"city": F.lit(name), "row_ord": F.monotonically_increasing_id()}
    )
    header = df.sparkSession.range(1).select(
        F.lit(name).alias("city"), F.lit(df.columns).alias("header")
    )
    return _write_profiles(
        *profile_with_samples(CityRecords(materialize(header), records)), profile_dir
    ).drop("city")


def profile_dataset(df: DataFrame, name: str, profile_dir: str) -> DataFrame:
    """Profile any typed table using the types in its schema, and write ``<name>_profile.json``."""
    profile, samples = profile_typed(df, name)
    samples = materialize(samples)
    report = _write_profiles(profile, samples, profile_dir)
    with_counts = report.join(samples.groupBy(*COLUMN_KEY).count(), COLUMN_KEY, "left")
    sample_count = F.when(
        F.col("kind") == "text", F.coalesce("count", F.lit(0)).cast("int")
    )
    return with_counts.withColumn("sample_count", sample_count).drop("city", "count")


def profile_warehouse(warehouse: Warehouse, profile_dir: str) -> DataFrame:
    """Profile the four warehouse tables as stored, and return the combined profiles with a ``table_name`` column."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        return profile_dataset(df, name, profile_dir).select(
            F.lit(name).alias("table_name"), "*"
        )

    steps = (partial(profile_table, name, df) for name, df in warehouse.read().items())
    return reduce(DataFrame.union, concurrently(warehouse.spark, *steps))


def profile_stage(
    spark: SparkSession, processed_dir: str, profile_dir: str
) -> DataFrame:
    """Profile every city's cleaned CSV, including those with no rows left after cleaning."""
    records = read_city_csv(spark, f"{processed_dir}/{CLEANED_DATASET}").materialized()
    return _write_profiles(*profile_with_samples(records), profile_dir)


def standard_reports(warehouse: Warehouse) -> DataFrame:
    """Run the three standard reports on the warehouse tables."""
    tables = warehouse.read()
    return combine_standard_reports(
        tables["dim_listing"], tables["dim_host"], tables["fact_availability"]
    )


def model_stage(
    city: str,
    processed_dir: str,
    calendar: DataFrame,
    neighbourhoods: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Overwrite the warehouse with one city's data, using its cleaned CSV, and run the standard reports."""

    def filter_to_city(df: DataFrame) -> DataFrame:
        return df.where(F.col("city") == city).withColumn("source_ord", F.lit(0))

    cleaned = read_cleaned(warehouse.spark, processed_dir, city)
    if cleaned.headers.isEmpty():
        raise FileNotFoundError(
            f"{processed_dir} has no cleaned listings of {city}; run the clean stage first"
        )
    sources = cleaned.headers.withColumnRenamed("header", "listings_header")
    warehouse.load(
        Snapshot(
            *map(filter_to_city, (sources, cleaned.rows, calendar, neighbourhoods))
        )
    )
    return standard_reports(warehouse)
