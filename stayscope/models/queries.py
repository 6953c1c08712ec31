"""Named queries that run the models on a directory of landed tables."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.models import (
    closures,
    networks,
    occupancy,
    places,
    price,
    price_index,
    segments,
    superhost,
)
from stayscope.sources.landed import read_table, read_tables

_CLOSURE_INPUT_TABLES = (
    "raw_listings",
    "raw_calendar",
    "calendar_updates",
    "raw_reviews",
)


def host_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group host accounts linked by shared licence numbers, directly or transitively."""
    return networks.host_networks(read_table(spark, data_dir, "raw_listings"))


def listing_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters of listings in each city, regardless of neighbourhood boundaries."""
    return places.listing_hotspots(read_table(spark, data_dir, "raw_listings"))


def relisted_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find homes that are listed under several ids, so that supply is not counted twice."""
    return places.relisted_homes(read_table(spark, data_dir, "raw_listings"))


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monthly price index per city, controlling for changes in the listing mix."""
    return price_index.monthly_price_index(read_table(spark, data_dir, "raw_calendar"))


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict nightly prices from listing features, including for unpriced listings."""
    return price.price_model(
        *read_tables(spark, data_dir, "raw_listings", "city_sources")
    )


def superhost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's probability of being a superhost, including hosts whose flag is missing."""
    return superhost.superhost_model(read_table(spark, data_dir, "raw_listings"))


def occupancy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's booked share in the last two weeks of its calendar from the preceding weeks."""
    return occupancy.occupancy_model(read_table(spark, data_dir, "raw_calendar"))


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into six market segments by relative price, size and occupancy."""
    return segments.listing_segments(
        *read_tables(spark, data_dir, "raw_listings", "raw_calendar")
    )


def booked_or_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each listing's unavailable nights into booked and blocked, and correct its occupancy."""
    return closures.booked_or_blocked(
        *read_tables(spark, data_dir, *_CLOSURE_INPUT_TABLES)
    )


def blocked_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges likely blocked by hosts, each with its closure reason."""
    return closures.blocked_stretches(
        *read_tables(spark, data_dir, *_CLOSURE_INPUT_TABLES)
    )
