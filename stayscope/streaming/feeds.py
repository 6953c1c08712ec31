"""Listing and calendar update feeds, read as Parquet file streams."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.sources.landed import CALENDAR_UPDATE_COLUMNS, LISTING_UPDATE_COLUMNS
from stayscope.sources.storage import Location
from stayscope.sources.tables import Table, to_ddl_schema


@dataclass(frozen=True)
class Feed:
    """An update feed, defined by the landed ``table`` that archives it and the ``columns`` that jobs read."""

    table: str
    columns: Mapping[str, str]

    def stream(self, spark: SparkSession, inbox_dir: str) -> DataFrame:
        """Return a streaming DataFrame that recursively reads files under ``<inbox_dir>/<table>``."""
        Location(spark, f"{inbox_dir}/{self.table}").make_folder()
        reader = spark.readStream.schema(to_ddl_schema(self.columns)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{inbox_dir}/{self.table}")

    def deliver(self, df: DataFrame, inbox_dir: str) -> None:
        """Append rows to the inbox directory as new Parquet files."""
        Table(df.sparkSession, f"{inbox_dir}/{self.table}", self.columns).append(df)

    def pack(self, archive: DataFrame, staging_dir: str) -> None:
        """Stage archived rows in ``<staging_dir>/<table>/batch=<batch_no>``, ready to be moved into an inbox."""
        staging = Table(
            archive.sparkSession,
            f"{staging_dir}/{self.table}",
            self.columns | {"batch": "int"},
            "batch",
        )
        staging.append(archive.withColumn("batch", F.col("batch_no")))


LISTING_FEED = Feed("listing_updates", LISTING_UPDATE_COLUMNS)
CALENDAR_FEED = Feed("calendar_updates", CALENDAR_UPDATE_COLUMNS)
