"""Tables that load new snapshots incrementally, each with its own merge strategy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.operators.keys import last_row, deduplicate_updates
from stayscope.operators.listings import parse_listing_attributes
from stayscope.operators.lookups import lookup_table, filter_by_keys
from stayscope.operators.nights import (
    NIGHT_KEY,
    is_booked,
    nights_with_valid_key,
    parse_nights,
)
from stayscope.plans.star import NIGHT_COLUMNS
from stayscope.sources.layers import (
    LayeredTable,
    keep_highest_version,
    keep_latest_layer,
)
from stayscope.sources.scratch import scratch_scope
from stayscope.sources.tables import Table


class InsertOnlyNights:
    """An insert-only fact table that keeps each night as first loaded, along with its ``batch_no``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            NIGHT_COLUMNS | {"batch_no": "int"},
            partition="city",
            order="date",
        )

    def start_from(self, fact: DataFrame) -> None:
        """Overwrite the table with initial fact rows, setting ``batch_no`` to null."""
        self.table.replace(fact.withColumn("batch_no", F.lit(None)))

    def load(self, batch: DataFrame) -> None:
        """Insert the raw calendar rows whose night key does not already exist in any city."""
        self.table.append_new(parse_nights(batch), NIGHT_KEY)


class NightObservations:
    """An append-only history of all calendar rows received, partitioned by snapshot date."""

    def __init__(self, spark: SparkSession, path: str):
        columns = NIGHT_COLUMNS | {"batch_no": "int", "snapshot_date": "date"}
        self.table = Table(spark, path, columns, partition="snapshot_date")

    def load(self, batch: DataFrame) -> None:
        """Append all of a batch's raw calendar rows."""
        self.table.append(parse_nights(batch))

    def totals(self) -> DataFrame:
        """Return control totals per batch, city and snapshot, for reconciliation with the source."""
        return (
            self.table.read()
            .groupBy("batch_no", "city", "snapshot_date")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(is_booked()).alias("booked_rows"),
                F.count_if(F.col("listing_id").isNull() | F.col("date").isNull()).alias(
                    "null_key_rows"
                ),
                F.sum("price").alias("price_sum"),
            )
        )


class LatestNights:
    """A fact table that keeps the latest observation of each night, regardless of arrival order.

    It is partitioned by the night's month. An update can change a night's city but never its
    month, so readers can deduplicate each partition independently.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: tuple[str, ...] = NIGHT_KEY
    ):
        columns = NIGHT_COLUMNS | {
            "update_id": "bigint",
            "scraped_at": "timestamp_ntz",
            "month": "date",
        }
        self.table = LayeredTable(
            spark,
            path,
            columns,
            keep_highest_version(key, ["scraped_at", "update_id"]),
            "month",
        )

    def start_from(self, fact: DataFrame) -> None:
        """Overwrite the table with unversioned fact rows that any update will supersede."""
        unversioned = {
            "update_id": F.lit(None),
            "scraped_at": F.lit(None),
            "month": F.trunc("date", "month"),
        }
        self.table.replace(fact.withColumns(unversioned))

    def load(self, batch: DataFrame) -> None:
        """Upsert the raw calendar updates that have a valid key. Safe to rerun if interrupted."""
        self.table.add(
            nights_with_valid_key(batch).withColumn("month", F.trunc("date", "month"))
        )


def newest_snapshots(updates: DataFrame) -> DataFrame:
    """Return the last update for each listing id in each city's latest snapshot."""
    latest_dates = updates.groupBy("city").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    return deduplicate_updates(filter_by_keys(updates, latest_dates), ["city", "id"])


class CityListings:
    """Cleaned listings partitioned by city, so a city's latest snapshot overwrites only its partition.

    A staging table retains the whole snapshot, including unpriced rows. Late-arriving rows are thus
    merged into their snapshot, older snapshots are ignored, and arrival order does not affect the result.
    """

    def __init__(self, spark: SparkSession, path: str):
        columns = {
            "city": "string",
            "id": "bigint",
            "name": "string",
            "room_type": "string",
            "price": "double",
            "snapshot_date": "date",
        }
        self.table = Table(spark, path, columns, partition="city")
        update_columns = columns | {"update_id": "bigint"}
        self._received = LayeredTable(
            spark, f"{path}/_received", update_columns, newest_snapshots, "city"
        )

    def start_from(self, listings: DataFrame) -> None:
        """Overwrite the table with the raw listings that have a positive price, discarding all updates."""
        priced = parse_listing_attributes(listings).where(F.col("price") > 0)
        self.table.replace(priced.withColumn("snapshot_date", F.lit(None)))

    def refresh(self, updates: DataFrame) -> None:
        """Overwrite each updated city with the priced listings of its latest snapshot, even if there are none."""
        with scratch_scope(updates.sparkSession):
            self._received.add(parse_listing_attributes(updates))
            cities = lookup_table(updates.select("city").distinct())
            latest_listings = self._received.read(
                lambda df: df.join(cities, "city", "left_semi")
            )
            self.table.replace_partitions(
                latest_listings.where(F.col("price") > 0), cities
            )


def listing_versions(observations: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row per period in which a listing's name, room type and price were unchanged.

    Rows are first deduplicated per listing and snapshot, so the number of snapshots bounds each window.
    """
    window = Window.partitionBy("id").orderBy("snapshot_date")
    attributes = F.struct("name", "room_type", "price")
    snapshots = last_row(observations, ["id", "snapshot_date"], ["update_id"])
    changes = snapshots.withColumn(
        "changed", ~attributes.eqNullSafe(F.lag(attributes).over(window))
    ).where("changed")
    valid_to = F.lead("snapshot_date").over(window)
    return changes.withColumns(
        {
            "version": F.row_number().over(window),
            "valid_from": F.col("snapshot_date"),
            "valid_to": valid_to,
            "is_current": valid_to.isNull(),
        }
    )


class ListingHistory:
    """The SCD Type 2 history of each listing, and the observations it is derived from.

    Observations are retained because a late-arriving snapshot can split an existing version in two,
    and the versions alone do not record which snapshots contained their values.
    """

    def __init__(self, spark: SparkSession, folder: str):
        tracked_columns = {"name": "string", "room_type": "string", "price": "double"}
        observation_columns = {
            "id": "bigint",
            "snapshot_date": "date",
            "update_id": "bigint",
        } | tracked_columns
        validity_columns = {
            "valid_from": "date",
            "valid_to": "date",
            "is_current": "boolean",
        }
        version_columns = (
            {"id": "bigint", "version": "int"} | tracked_columns | validity_columns
        )
        self.observations = Table(
            spark,
            f"{folder}/observations",
            observation_columns,
            partition="snapshot_date",
        )
        self.versions = LayeredTable(
            spark, f"{folder}/versions", version_columns, keep_latest_layer(["id"])
        )

    def load(self, batch: DataFrame) -> None:
        """Append a batch of listing updates and recompute versions for its ids. Reruns leave versions unchanged.

        Only observations on or after the batch's earliest snapshot date are read. Versions that start
        before that date are used in place of the older observations.
        """
        incoming = self.observations.conform(
            parse_listing_attributes(batch.dropna(subset="id"))
        )
        self.observations.append(incoming)
        with scratch_scope(batch.sparkSession):
            ids = lookup_table(incoming.select("id").distinct())
            is_recent = (
                F.col("snapshot_date")
                >= incoming.agg(F.min("snapshot_date")).first()[0]
            )
            recent = (
                self.observations.read().where(is_recent).join(ids, "id", "left_semi")
            )
            versions = self.versions.read(lambda df: df.join(ids, "id", "left_semi"))
            older = versions.withColumns(
                {"snapshot_date": F.col("valid_from"), "update_id": F.lit(0)}
            )
            self.versions.add(
                listing_versions(
                    recent.unionByName(
                        self.observations.conform(older.where(~is_recent))
                    )
                )
            )
