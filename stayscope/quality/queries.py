"""Data quality checks exposed as named queries over a directory of landed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.operators.listings import filter_priced_listings
from stayscope.operators.nights import NIGHT_KEY, parse_nights
from stayscope.operators.profiling import profile_with_samples
from stayscope.plans import star
from stayscope.quality import columns, estimates, reliability
from stayscope.session import concurrently
from stayscope.sources.landed import (
    Snapshot,
    read_listing_records,
    read_table,
    read_tables,
)


def _with_table_name(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("table_name"), "*")


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listings columns that are missing or entirely empty in each city."""
    return columns.header_drift(read_listing_records(spark, data_dir))


def cleaning_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped, flagged and filled during cleaning, per city."""
    return columns.cleaning_counters(
        *read_tables(spark, data_dir, "city_sources", "raw_listings")
    )


def profile_string_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five distinct values of every string column in each city's raw listings."""
    _, samples = profile_with_samples(read_listing_records(spark, data_dir))
    return samples


def profile_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw calendar (the largest input) per city."""
    return columns.profile_table(read_table(spark, data_dir, "raw_calendar"))


def parse_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that become null when parsed, and report the most frequent one."""
    listings, calendar = read_tables(spark, data_dir, "raw_listings", "raw_calendar")
    return _with_table_name(
        "raw_listings", columns.parse_losses(listings, columns.LISTING_PARSERS)
    ).union(
        _with_table_name(
            "raw_calendar", columns.parse_losses(calendar, columns.CALENDAR_PARSERS)
        )
    )


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare null rates between consecutive snapshots to detect columns that are no longer populated."""
    return columns.profile_drift(read_table(spark, data_dir, "listing_updates"))


def city_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load failures, median duration and the last successful load per city."""
    return reliability.city_reliability(read_table(spark, data_dir, "run_log"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every listings column per city."""
    return estimates.column_cardinality(read_listing_records(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nightly price quantiles per city and month."""
    return estimates.price_quantiles(read_table(spark, data_dir, "raw_calendar"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values in key listings columns, such as high-volume hosts and placeholder licences."""
    return estimates.frequent_values(
        read_table(spark, data_dir, "raw_listings"), estimates.KEY_LISTING_COLUMNS
    )


def approx_bookable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct bookable listings per city and month, with totals."""
    return estimates.bookable_listings(read_table(spark, data_dir, "raw_calendar"))


def sample_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of listings, stratified by city and room type, for manual review."""
    return estimates.sample_listings(read_table(spark, data_dir, "raw_listings"))
