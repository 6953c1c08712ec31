"""Streaming jobs that consume the listing feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayscope.operators.keys import last_row
from stayscope.operators.listings import (
    clean_listings,
    enrich_listings,
    filter_priced_listings,
    nullify_missing_markers,
    parse_listing_attributes,
)
from stayscope.operators.lookups import filter_by_keys
from stayscope.operators.ordered import max_before
from stayscope.sources.layers import LayeredTable, keep_latest_layer
from stayscope.sources.scratch import materialize
from stayscope.sources.tables import Table
from stayscope.streaming.feeds import LISTING_FEED
from stayscope.streaming.job import StreamJob, TableJob

# Update ids are unique, so right-shifting by this many bits gives blocks of at most 65,536 rows.
_ARRIVAL_BLOCK_SHIFT = 16
_UPDATE_COLUMNS = {
    "update_id": "bigint",
    "id": "bigint",
    "city": "string",
    "scraped_at": "timestamp_ntz",
}


class CleanListingsJob(StreamJob):
    """Clean and enrich priced listing updates, and append each exactly once."""

    feeds = (LISTING_FEED,)

    def __init__(self, spark: SparkSession, folder: str, as_of: date | None = None):
        super().__init__(spark, folder)
        self._as_of = as_of
        self._path = f"{folder}/enriched_listings"

    def sink(self, updates: DataFrame) -> DataStreamWriter:
        enriched = enrich_listings(
            clean_listings(nullify_missing_markers(updates)), self._as_of
        )
        return enriched.writeStream.format("parquet").option("path", self._path)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self._path)


def _get_latest_priced_listings(listings: DataFrame) -> DataFrame:
    return listings.transform(keep_latest_layer(["id"])).where(F.col("price") > 0)


class CurrentListingsJob(TableJob):
    """Maintain the latest record for each listing, excluding listings whose latest record has no price.

    Unpriced records stay in state as tombstones, so a late-arriving older record cannot restore a deleted listing.
    """

    feeds = (LISTING_FEED,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        columns = {
            "id": "bigint",
            "update_id": "bigint",
            "scraped_at": "timestamp_ntz",
            "city": "string",
            "host_id": "bigint",
            "name": "string",
            "room_type": "string",
            "price": "double",
        }
        self.listings = LayeredTable(
            spark, f"{folder}/current_listings", columns, _get_latest_priced_listings
        )

    def changes(self, updates: DataFrame) -> DataFrame:
        parsed = parse_listing_attributes(updates.dropna(subset="id")).select(
            *self.listings.columns
        )
        return last_row(parsed, ["id"], ["scraped_at", "update_id"])

    def store(self, batch_df: DataFrame, epoch_id: int) -> None:
        self.listings.add(batch_df)

    def result(self) -> DataFrame:
        return self.listings.read()


def filter_newer_updates(updates: DataFrame, last_accepted: DataFrame) -> DataFrame:
    """Return updates with a later ``scraped_at`` than all prior arrivals for their id, adding ``old_price``.

    The latest observation so far is always the last accepted one, so each row can be compared with
    a running maximum. This avoids processing a listing's updates sequentially in a single task.
    """
    order_cols = ["is_new", "batch_no", "update_id"]
    combined = last_accepted.withColumn("is_new", F.lit(0)).unionByName(
        updates.withColumn("is_new", F.lit(1))
    )
    observation = F.struct("scraped_at", *map(F.bitwise_not, order_cols), "new_price")
    block_key = F.struct(
        "is_new", "batch_no", F.shiftright("update_id", _ARRIVAL_BLOCK_SHIFT)
    )
    with_max = max_before(
        combined.withColumn("claim", observation),
        ["id"],
        block_key,
        order_cols,
        "claim",
    )
    is_newer = F.col("max_before").isNull() | (
        F.col("scraped_at") > F.col("max_before.scraped_at")
    )
    return with_max.where(is_newer & (F.col("is_new") == 1)).withColumn(
        "old_price", F.col("max_before.new_price")
    )


class PriceChangesJob(TableJob):
    """Append an alert whenever a newer observation changes a listing's price. Alerts are never retracted."""

    feeds = (LISTING_FEED,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        alert_columns = _UPDATE_COLUMNS | {
            "old_price": "double",
            "new_price": "double",
            "epoch": "bigint",
        }
        self.alerts = Table(spark, f"{folder}/alerts", alert_columns, partition="epoch")
        state_columns = _UPDATE_COLUMNS | {"batch_no": "int", "new_price": "double"}
        self.last_accepted = LayeredTable(
            spark, f"{folder}/last_accepted", state_columns, keep_latest_layer(["id"])
        )

    def changes(self, updates: DataFrame) -> DataFrame:
        priced = filter_priced_listings(updates.dropna(subset="id"))
        return priced.select(
            *_UPDATE_COLUMNS, "batch_no", F.col("price").alias("new_price")
        )

    def store(self, batch_df: DataFrame, epoch_id: int) -> None:
        previous = self.last_accepted.read(
            lambda df: filter_by_keys(df, batch_df.select("id").distinct())
        )
        accepted = materialize(
            filter_newer_updates(batch_df, materialize(previous)).withColumn(
                "epoch", F.lit(epoch_id)
            )
        )
        # Write alerts first. A batch retried after both writes finds no newer updates and leaves the alerts unchanged.
        self.alerts.replace_partitions(
            accepted.where(F.col("old_price") != F.col("new_price"))
        )
        self.last_accepted.add(last_row(accepted, ["id"], ["scraped_at"]))

    def result(self) -> DataFrame:
        return self.alerts.read().drop("epoch")
