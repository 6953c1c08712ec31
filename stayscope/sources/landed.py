"""Read the landing zone: a directory with one Parquet table per record type."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.operators.lookups import broadcast_if_small
from stayscope.session import concurrently, apply_runtime_defaults
from stayscope.sources.city_csv import CityRecords
from stayscope.sources.sizing import ensure_min_partitions

# Columns required to load a city's file.
REQUIRED_LISTING_COLUMNS = (
    "id",
    "name",
    "host_id",
    "host_name",
    "host_since",
    "host_is_superhost",
    "host_response_rate",
    "room_type",
    "bedrooms",
    "price",
    "last_review",
    "reviews_per_month",
)
REQUIRED_CALENDAR_COLUMNS = ("listing_id", "date", "available", "price")
REQUIRED_NEIGHBOURHOOD_COLUMNS = ("neighbourhood",)
REQUIRED_REVIEW_COLUMNS = ("listing_id", "id", "date", "reviewer_id")

# Optional columns used by analyses. Landed tables fill them with nulls if the source file lacks them.
ANALYSED_LISTING_COLUMNS = (
    "latitude",
    "longitude",
    "neighbourhood_cleansed",
    "property_type",
    "accommodates",
    "bathrooms",
    "amenities",
    "license",
    "price_quote_raw",
    "minimum_nights",
    "instant_bookable",
    "host_acceptance_rate",
    "host_identity_verified",
    "availability_30",
    "availability_60",
    "availability_90",
    "availability_365",
    "number_of_reviews",
    "number_of_reviews_ltm",
    "review_scores_rating",
    "review_scores_cleanliness",
    "review_scores_communication",
)
CALENDAR_COLUMNS = (
    *REQUIRED_CALENDAR_COLUMNS,
    "adjusted_price",
    "minimum_nights",
    "maximum_nights",
)
REVIEW_COLUMNS = (*REQUIRED_REVIEW_COLUMNS, "reviewer_name", "comments")

# Metadata columns that precede the source fields in rows from later snapshots.
UPDATE_METADATA_COLUMNS = {
    "update_id": "bigint",
    "batch_no": "int",
    "city": "string",
    "snapshot_date": "date",
    "scraped_at": "timestamp_ntz",
}
_LISTING_UPDATE_TEXT_COLUMNS = (
    "name",
    "host_name",
    "host_since",
    "host_response_rate",
    "host_is_superhost",
    "neighbourhood_cleansed",
    "property_type",
    "room_type",
    "bathrooms",
    "bedrooms",
    "price",
    "last_review",
    "reviews_per_month",
)
LISTING_UPDATE_COLUMNS = (
    UPDATE_METADATA_COLUMNS
    | {"id": "bigint", "host_id": "bigint"}
    | dict.fromkeys(_LISTING_UPDATE_TEXT_COLUMNS, "string")
)
CALENDAR_UPDATE_COLUMNS = (
    UPDATE_METADATA_COLUMNS
    | {"listing_id": "bigint"}
    | dict.fromkeys(("date", "available", "price"), "string")
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the landed table ``<data_dir>/<name>.parquet``."""
    apply_runtime_defaults(spark)
    return ensure_min_partitions(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several landed tables concurrently and return them in the order of ``names``."""
    return concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def missing_column_names(header: Column, required: Column) -> Column:
    """Return the required columns missing from a header as a sorted, comma-separated string, or null if none."""
    return F.nullif(
        F.array_join(F.sort_array(F.array_except(required, header)), ","), F.lit("")
    )


def _listing_records(sources: DataFrame, listings: DataFrame) -> CityRecords:
    return CityRecords(
        sources.select("city", F.col("listings_header").alias("header")), listings
    )


def read_listing_records(spark: SparkSession, data_dir: str) -> CityRecords:
    """Read the landed listings along with each city's source header."""
    return _listing_records(
        *read_tables(spark, data_dir, "city_sources", "raw_listings")
    )


@dataclass(frozen=True)
class Snapshot:
    """The input tables of a warehouse load, as raw strings, for any number of cities.

    ``sources`` has one row per city with its load order ``source_ord`` and its ``listings_header``.
    The other tables have ``city`` and ``source_ord``; ``listings`` also has the source row order ``row_ord``.
    """

    sources: DataFrame
    listings: DataFrame
    calendar: DataFrame
    neighbourhoods: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Snapshot":
        """Read the snapshot landed in ``data_dir``."""
        names = "city_sources", "raw_listings", "raw_calendar", "raw_neighbourhoods"
        return cls(*read_tables(spark, data_dir, *names))

    def listing_records(self) -> CityRecords:
        """Return the listings along with each city's source header."""
        return _listing_records(self.sources, self.listings)

    def where(self, condition: Column) -> "Snapshot":
        """Filter every table by a condition on ``city`` or ``source_ord``."""
        return Snapshot(*(table.where(condition) for table in vars(self).values()))

    def of_cities(self, cities: DataFrame) -> "Snapshot":
        """Filter every table to the cities present in ``cities``."""
        city_keys = broadcast_if_small(cities.select("city"))
        return Snapshot(
            *(
                table.join(city_keys, "city", "left_semi")
                for table in vars(self).values()
            )
        )
