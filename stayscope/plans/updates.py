"""Incremental jobs that apply updates from a directory of landed tables to one target table and return its rows.

If ``start`` is set, jobs that have an initial snapshot first reinitialize the table from it. Otherwise,
updates are applied to the data stored by previous runs.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.plans import incremental, star
from stayscope.sources.landed import read_table


def iter_batches(updates: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame of updates per ``batch_no``, oldest first."""
    batch_numbers = sorted(
        row.batch_no for row in updates.select("batch_no").distinct().collect()
    )
    return (updates.where(F.col("batch_no") == batch_no) for batch_no in batch_numbers)


def append_new_nights(
    spark: SparkSession, data_dir: str, folder: str, start: bool = False
) -> DataFrame:
    """Insert nights that are not already in the fact table, batch by batch."""
    nights = incremental.InsertOnlyNights(spark, folder)
    if start:
        nights.start_from(
            star.fact_availability(read_table(spark, data_dir, "raw_calendar"))
        )
    for batch in iter_batches(read_table(spark, data_dir, "calendar_updates")):
        nights.load(batch)
    return nights.table.read()


def upsert_nights(
    spark: SparkSession, data_dir: str, folder: str, start: bool = False
) -> DataFrame:
    """Upsert each batch into the fact table, keeping the latest state of each night."""
    nights = incremental.LatestNights(spark, folder)
    if start:
        nights.start_from(
            star.fact_availability(read_table(spark, data_dir, "raw_calendar"))
        )
    for batch in iter_batches(read_table(spark, data_dir, "calendar_updates")):
        nights.load(batch)
    return nights.table.read().drop("scraped_at", "month")


def replace_city_listings(
    spark: SparkSession, data_dir: str, folder: str, start: bool = False
) -> DataFrame:
    """Overwrite each updated city's listings with its latest snapshot."""
    listings = incremental.CityListings(spark, folder)
    if start:
        listings.start_from(read_table(spark, data_dir, "raw_listings"))
    listings.refresh(read_table(spark, data_dir, "listing_updates"))
    return listings.table.read()


def append_all_nights(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Append every calendar batch to the observation history table, and return the table's totals."""
    history = incremental.NightObservations(spark, folder)
    for batch in iter_batches(read_table(spark, data_dir, "calendar_updates")):
        history.load(batch)
    return history.totals()


def listing_history(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Merge each batch of listings into the version history (SCD Type 2)."""
    history = incremental.ListingHistory(spark, folder)
    for batch in iter_batches(read_table(spark, data_dir, "listing_updates")):
        history.load(batch)
    return history.versions.read()
