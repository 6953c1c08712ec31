"""Streaming jobs that consume the calendar feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.arithmetic import percent, positive_or_null
from stayscope.functions.parsing import normalize_room_type, null_if_missing
from stayscope.functions.times import hour_start
from stayscope.operators.keys import deduplicate_by_source_priority, new_keys_only
from stayscope.operators.listings import distinct_listings, filter_priced_listings
from stayscope.operators.lookups import filter_by_keys
from stayscope.operators.nights import (
    NIGHT_KEY,
    nights_with_valid_key,
    night_totals,
    parse_nights,
)
from stayscope.plans.incremental import LatestNights
from stayscope.plans.star import NIGHT_COLUMNS
from stayscope.sources.layers import LayeredTable, keep_latest_layer
from stayscope.sources.scratch import materialize
from stayscope.sources.tables import Table
from stayscope.streaming.feeds import CALENDAR_FEED, LISTING_FEED
from stayscope.streaming.job import TableJob


class AppendNightsJob(TableJob):
    """Insert nights not seen in an earlier batch. A ``batch_no`` must not be split across micro-batches.

    The target table is the only state. Each micro-batch writes its own partition, so a retry
    overwrites its rows, including those with null keys, instead of duplicating them.
    """

    feeds = (CALENDAR_FEED,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        meta_columns = {
            "epoch": "bigint",
            "update_id": "bigint",
            "batch_no": "int",
            "city": "string",
        }
        self.nights = Table(
            spark,
            f"{folder}/nights",
            meta_columns | NIGHT_COLUMNS,
            partition="epoch",
            order="date",
        )

    def changes(self, updates: DataFrame) -> DataFrame:
        return parse_nights(updates)

    def store(self, batch_df: DataFrame, epoch_id: int) -> None:
        existing = self.nights.read().where(F.col("epoch") < epoch_id)
        new_nights = new_keys_only(
            deduplicate_by_source_priority(batch_df, NIGHT_KEY, "batch_no"),
            existing,
            NIGHT_KEY,
        )
        self.nights.replace_partitions(new_nights.withColumn("epoch", F.lit(epoch_id)))

    def result(self) -> DataFrame:
        return self.nights.read().drop("epoch")


class OccupancyByRoomTypeJob(TableJob):
    """Maintain occupancy by city and room type, using the latest record for each night.

    There are too many nights for a state store, so they are upserted into a table partitioned by month.
    Only the cities and months in a batch are recomputed, so ``listings`` must not change across restarts.
    """

    feeds = (CALENDAR_FEED,)

    def __init__(self, spark: SparkSession, folder: str, listings: DataFrame):
        super().__init__(spark, folder)
        base_columns = {
            "city": "string",
            "room_type": "string",
            "total_nights": "bigint",
            "booked_nights": "bigint",
        }
        monthly_columns = base_columns | {"month": "date"}
        self.report = Table(
            spark, f"{folder}/report", base_columns | {"occupancy_rate_pct": "double"}
        )
        self.months = LayeredTable(
            spark,
            f"{folder}/months",
            monthly_columns,
            keep_latest_layer(["city", "month"]),
        )
        self.nights = LatestNights(spark, f"{folder}/nights", key=(*NIGHT_KEY, "city"))
        self._homes = materialize(
            distinct_listings(listings, room_type=normalize_room_type("room_type"))
        )

    def changes(self, updates: DataFrame) -> DataFrame:
        return updates

    def store(self, batch_df: DataFrame, epoch_id: int) -> None:
        sum_exprs = [
            F.sum(name).alias(name) for name in ("total_nights", "booked_nights")
        ]
        self.nights.load(batch_df)
        month_keys = (
            nights_with_valid_key(batch_df)
            .select("city", F.trunc("date", "month").alias("month"))
            .distinct()
        )
        affected_nights = self.nights.table.read(
            lambda nights: filter_by_keys(nights, month_keys)
        )
        joined = night_totals(affected_nights, "city", "month").join(
            self._homes, ["city", "id"]
        )
        self.months.add(joined.groupBy("city", "room_type", "month").agg(*sum_exprs))
        totals = self.months.read().groupBy("city", "room_type").agg(*sum_exprs)
        self.report.replace(
            totals.withColumn(
                "occupancy_rate_pct", percent("booked_nights", "total_nights")
            )
        )

    def result(self) -> DataFrame:
        return self.report.read()


class NeighbourhoodPricesJob(TableJob):
    """Maintain neighbourhood prices per snapshot from two feeds whose rows can arrive out of order.

    A stream-stream join would buffer every night until its listing arrives. Instead, both feeds are
    unioned into one aggregation, whose state is a single row of totals per listing and snapshot.
    """

    feeds = (LISTING_FEED, CALENDAR_FEED)
    _KEY = {"city": "string", "snapshot_date": "date", "id": "bigint"}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        agg_columns = {
            "neighbourhood": "string",
            "nights": "bigint",
            "price_count": "bigint",
            "price_sum": "double",
        }
        self.matched = LayeredTable(
            spark,
            f"{folder}/matched",
            self._KEY | agg_columns,
            keep_latest_layer(list(self._KEY)),
        )

    def changes(
        self, listing_updates: DataFrame, calendar_updates: DataFrame
    ) -> DataFrame:
        listing_struct = F.struct(
            "batch_no",
            "update_id",
            null_if_missing("neighbourhood_cleansed").alias("area"),
        )
        listings = filter_priced_listings(listing_updates).select(
            *self._KEY, listing_struct.alias("listing")
        )
        nights = (
            parse_nights(calendar_updates)
            .withColumnRenamed("listing_id", "id")
            .select(*self._KEY, "price")
        )
        combined = listings.unionByName(nights, allowMissingColumns=True).dropna(
            subset="id"
        )
        return combined.groupBy(*self._KEY).agg(
            F.min("listing").alias("listing"),
            F.count_if(F.col("listing").isNull()).alias("nights"),
            F.count("price").alias("price_count"),
            F.sum("price").alias("price_sum"),
        )

    def store(self, batch_df: DataFrame, epoch_id: int) -> None:
        matched = batch_df.where(F.col("listing").isNotNull() & (F.col("nights") > 0))
        self.matched.add(matched.withColumn("neighbourhood", F.col("listing.area")))

    def result(self) -> DataFrame:
        return (
            self.matched.read()
            .groupBy("city", "snapshot_date", "neighbourhood")
            .agg(
                F.count("*").alias("listing_count"),
                F.sum("nights").alias("night_count"),
                F.try_divide(F.sum("price_sum"), F.sum("price_count")).alias(
                    "avg_price"
                ),
            )
        )


class FeedQualityJob(TableJob):
    """Count rows and invalid values per city and event-time hour. Late rows update the counts for their hour."""

    feeds = (CALENDAR_FEED,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metric_columns = dict.fromkeys(
            ("row_count", "null_ids", "bad_dates", "bad_flags", "bad_prices"), "bigint"
        )
        columns = {"city": "string", "hour_start": "timestamp_ntz"} | metric_columns
        self.hours = LayeredTable(
            spark, f"{folder}/hours", columns, keep_latest_layer(["city", "hour_start"])
        )

    def changes(self, updates: DataFrame) -> DataFrame:
        return (
            parse_nights(updates)
            .groupBy("city", hour_start(F.col("scraped_at")).alias("hour_start"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(F.col("listing_id").isNull()).alias("null_ids"),
                F.count_if(F.col("date").isNull()).alias("bad_dates"),
                F.count_if(F.col("available").isNull()).alias("bad_flags"),
                F.count_if(positive_or_null(F.col("price")).isNull()).alias(
                    "bad_prices"
                ),
            )
        )

    def store(self, batch_df: DataFrame, epoch_id: int) -> None:
        self.hours.add(batch_df)

    def result(self) -> DataFrame:
        return self.hours.read()
