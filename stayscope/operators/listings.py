"""Clean, enrich and deduplicate listings. Cleaning and enrichment need no shuffle and support streaming."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.arithmetic import round_half_even
from stayscope.functions.geo import position
from stayscope.functions.parsing import (
    normalize_room_type,
    null_if_missing,
    parse_bathrooms_text,
    parse_date,
    parse_flag,
    parse_integer,
    parse_money,
    parse_number,
    parse_percent,
)
from stayscope.operators.keys import first_row
from stayscope.operators.lookups import broadcast_if_small
from stayscope.sources.records import METADATA_COLUMNS, add_missing_columns

# Reference date for review age in the named queries, fixed so that results are reproducible.
REPORTING_DATE = date(2026, 6, 20)


def nullify_missing_markers(records: DataFrame) -> DataFrame:
    """Replace missing-value markers with null in all non-metadata string columns."""
    string_cols = [
        name
        for name, dtype in records.dtypes
        if dtype == "string" and name not in METADATA_COLUMNS
    ]
    return records.withColumns({name: null_if_missing(name) for name in string_cols})


def parse_ids(records: DataFrame) -> DataFrame:
    """Parse ``id`` and ``host_id`` from CSV strings to 64-bit integers."""
    return records.withColumns(
        {name: parse_integer(name) for name in ("id", "host_id")}
    )


def filter_priced_listings(listings: DataFrame) -> DataFrame:
    """Parse ``price`` and drop rows where it is missing, zero or negative."""
    return listings.withColumn("price", parse_money("price")).where(F.col("price") > 0)


def clean_listings(listings: DataFrame, date_pattern: str | None = None) -> DataFrame:
    """Keep rows with a positive price, parse their dates, room type and review rate, and add ``is_valid``.

    A missing review rate means no reviews, so it defaults to 0. Rows with an unknown room type are
    kept but flagged as invalid. All other columns pass through, and the operation is idempotent.
    """
    parsed = filter_priced_listings(listings).withColumns(
        {
            "host_since": parse_date("host_since", date_pattern),
            "last_review": parse_date("last_review", date_pattern),
            "room_type": normalize_room_type("room_type"),
            "reviews_per_month": F.coalesce(
                parse_number("reviews_per_month"), F.lit(0.0)
            ),
        }
    )
    return parsed.withColumn("is_valid", F.col("room_type").isNotNull())


def price_per_bedroom(price: Column, bedrooms: Column) -> Column:
    """Return the price per bedroom, to the cent, or null if ``bedrooms`` is null. A studio counts as one bedroom."""
    return round_half_even(price / F.when(bedrooms == 0, 1.0).otherwise(bedrooms))


def review_age(last_review: Column, as_of: date | None = None) -> Column:
    """Return the days from the last review to ``as_of`` (default: today); negative if the review is later."""
    return F.datediff(F.lit(as_of) if as_of else F.current_date(), last_review)


def enrich_listings(listings: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add ``price_per_bedroom`` and ``days_since_last_review`` to cleaned listings."""
    return listings.withColumns(
        {
            "price_per_bedroom": price_per_bedroom(
                F.col("price"), parse_number("bedrooms")
            ),
            "days_since_last_review": review_age(F.col("last_review"), as_of),
        }
    )


def parse_listing_attributes(listings: DataFrame) -> DataFrame:
    """Parse each listing's ``name``, ``room_type`` and ``price``."""
    return listings.withColumns(
        {
            "name": null_if_missing("name"),
            "room_type": normalize_room_type("room_type"),
            "price": parse_money("price"),
        }
    )


def host_attributes() -> dict[str, Column]:
    """Return expressions that parse the host attributes denormalized onto each listing row."""
    return {
        "host_name": null_if_missing("host_name"),
        "host_since": parse_date("host_since"),
        "is_superhost": parse_flag("host_is_superhost"),
        "host_response_rate": parse_percent("host_response_rate"),
    }


def resolve_drifted_columns(
    listings: DataFrame, sources: DataFrame | None = None
) -> DataFrame:
    """Resolve ``neighbourhood`` and ``bathrooms``, whose source columns vary with schema drift.

    Uses ``neighbourhood_cleansed`` and ``bathrooms`` if the city's header includes them, even for
    rows where they are empty; otherwise falls back to the free-text columns. A city missing from
    ``sources`` is assumed to have every column of the table.
    """
    preferred_cols = "neighbourhood_cleansed", "bathrooms"
    has_column = {name: F.lit(name in listings.columns) for name in preferred_cols}
    listings = add_missing_columns(
        listings, [*preferred_cols, "neighbourhood", "bathrooms_text"]
    )
    if sources is not None:
        in_header = F.struct(
            *(
                F.array_contains("listings_header", name).alias(name)
                for name in preferred_cols
            )
        )
        listings = listings.join(
            broadcast_if_small(sources.select("city", in_header.alias("_has"))),
            "city",
            "left",
        )
        has_column = {
            name: F.coalesce(F.col("_has")[name], has_column[name])
            for name in preferred_cols
        }
    neighbourhood = F.when(
        has_column["neighbourhood_cleansed"], F.col("neighbourhood_cleansed")
    )
    bathrooms = F.when(has_column["bathrooms"], parse_number("bathrooms"))
    resolved_cols = {
        "neighbourhood": null_if_missing(
            neighbourhood.otherwise(F.col("neighbourhood"))
        ),
        "bathrooms": bathrooms.otherwise(parse_bathrooms_text("bathrooms_text")),
    }
    return listings.withColumns(resolved_cols).drop("_has")


def distinct_listings(listings: DataFrame, **attributes: Column) -> DataFrame:
    """Deduplicate by ``city`` and non-null ``id``, keeping the first priced row's ``price`` and ``attributes``."""
    attribute_cols = [expr.alias(name) for name, expr in attributes.items()]
    priced_listings = (
        filter_priced_listings(listings)
        .where(F.col("id").isNotNull())
        .select("city", "id", "row_ord", "price", *attribute_cols)
    )
    return first_row(priced_listings, ["city", "id"], ["row_ord"]).drop("row_ord")


def with_position(listings: DataFrame) -> DataFrame:
    """Keep rows with a valid latitude and longitude, and add their position ``at``."""
    parsed = listings.withColumns(
        {name: parse_number(name) for name in ("latitude", "longitude")}
    )
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    valid_listings = parsed.where(
        latitude.between(-90, 90) & longitude.between(-180, 180)
    )
    return valid_listings.withColumn("at", position(latitude, longitude))


def located_listings(listings: DataFrame, **attributes: Column) -> DataFrame:
    """Return the ``distinct_listings`` that have valid coordinates, with their position ``at``."""
    coordinates = {name: F.col(name) for name in ("latitude", "longitude")}
    return with_position(distinct_listings(listings, **coordinates, **attributes))
