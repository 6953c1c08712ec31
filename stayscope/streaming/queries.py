"""Named queries for the streaming jobs. Each replays the archived updates and returns the job's output."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators.listings import REPORTING_DATE
from stayscope.sources.landed import read_table
from stayscope.sources.scratch import scratch_path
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


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich listing updates as they arrive, writing each row exactly once."""
    return (
        CleanListingsJob(spark, scratch_path(spark, "stream"), REPORTING_DATE)
        .replay(data_dir)
        .select(
            "update_id",
            "city",
            "id",
            "price",
            "last_review",
            "host_since",
            "room_type",
            "reviews_per_month",
            "is_valid",
            "price_per_bedroom",
            "days_since_last_review",
        )
    )


def stream_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest record for each listing from a feed with late and duplicate rows."""
    return CurrentListingsJob(spark, scratch_path(spark, "stream")).replay(data_dir)


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a newer observation changes a listing's price."""
    return PriceChangesJob(spark, scratch_path(spark, "stream")).replay(data_dir)


def stream_append_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming calendar batches into a fact table, inserting only new nights."""
    return AppendNightsJob(spark, scratch_path(spark, "stream")).replay(data_dir)


def stream_occupancy_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the occupancy report incrementally as newer observations replace older ones."""
    listings = read_table(spark, data_dir, "raw_listings")
    return OccupancyByRoomTypeJob(
        spark, scratch_path(spark, "stream"), listings
    ).replay(data_dir)


def stream_neighbourhood_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the listing and calendar feeds to maintain neighbourhood prices per snapshot."""
    return NeighbourhoodPricesJob(spark, scratch_path(spark, "stream")).replay(data_dir)


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the calendar feed's row counts and invalid values per city and event-time hour."""
    return FeedQualityJob(spark, scratch_path(spark, "stream")).replay(data_dir)
