"""Pricing reports that compare similar listings.

These reports take raw listings and deduplicate them to the first priced row per (city, id).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.arithmetic import percent
from stayscope.functions.json_text import parse_strict_json, parse_string_set
from stayscope.functions.parsing import normalize_room_type, parse_flag, parse_number
from stayscope.operators.listings import (
    distinct_listings,
    located_listings,
    price_per_bedroom,
    resolve_drifted_columns,
)
from stayscope.operators.neighbours import nearest
from stayscope.operators.ordered import exact_quantiles
from stayscope.sources.scratch import materialize

_QUOTE_SCHEMA = """struct<quote: struct<
    currency: string, raw_price_line_items: array<struct<amount: string, item_type: string>>>>"""


def _listings_with_bedrooms(
    listings: DataFrame, sources: DataFrame | None
) -> DataFrame:
    deduped = distinct_listings(
        resolve_drifted_columns(listings, sources),
        neighbourhood=F.col("neighbourhood"),
        room_type=normalize_room_type("room_type"),
        bedrooms=parse_number("bedrooms"),
        is_superhost=parse_flag("host_is_superhost"),
    )
    return deduped.dropna(subset=["room_type", "bedrooms"])


def price_per_bedroom_by_neighbourhood(
    listings: DataFrame, sources: DataFrame | None = None
) -> DataFrame:
    """Compute exact quartiles of price per bedroom by neighbourhood and non-null room type."""
    bedroom_price = price_per_bedroom(F.col("price"), F.col("bedrooms"))
    with_bedroom_price = _listings_with_bedrooms(listings, sources).withColumn(
        "rate", bedroom_price
    )
    quartiles = {"p25": 0.25, "median": 0.5, "p75": 0.75}
    stats = exact_quantiles(
        with_bedroom_price, ["city", "neighbourhood", "room_type"], "rate", quartiles
    )
    return stats.withColumnRenamed("group_size", "listing_count").drop("mean")


def superhost_premium(
    listings: DataFrame, sources: DataFrame | None = None
) -> DataFrame:
    """Compute the ratio of superhost to non-superhost prices per city.

    Prices are compared within (neighbourhood, room type, bedrooms) segments. Each segment is weighted
    by its superhost listing count, so differences in listing mix do not bias the ratio.
    """
    is_superhost = F.col("is_superhost")
    valid_listings = _listings_with_bedrooms(listings, sources).dropna(
        subset="neighbourhood"
    )
    segments = valid_listings.groupBy(
        "city", "neighbourhood", "room_type", "bedrooms"
    ).agg(
        F.count_if(is_superhost).alias("superhosts"),
        F.count_if(~is_superhost).alias("others"),
        (
            F.avg(F.when(is_superhost, F.col("price")))
            / F.avg(F.when(~is_superhost, F.col("price")))
        ).alias("ratio"),
    )
    return (
        segments.where(F.col("ratio").isNotNull())
        .groupBy("city")
        .agg(
            F.count("*").alias("cell_count"),
            F.sum("superhosts").alias("superhost_listings"),
            F.sum("others").alias("other_listings"),
            (F.sum(F.col("ratio") * F.col("superhosts")) / F.sum("superhosts")).alias(
                "price_ratio"
            ),
        )
    )


def amenity_prices(listings: DataFrame) -> DataFrame:
    """Compute each amenity's frequency per city and the mean price of listings with and without it.

    Listings whose amenities are not a well-formed JSON array of strings are excluded.
    """
    deduped = distinct_listings(
        listings, amenities=parse_string_set(F.col("amenities"))
    )
    # Append a null sentinel to every array so that the null group holds the city totals.
    exploded = deduped.select(
        "city", "price", F.explode(F.array_append("amenities", None)).alias("amenity")
    )
    totals = materialize(
        exploded.groupBy("city", "amenity").agg(
            F.count("*").alias("having"), F.sum("price").alias("paid")
        )
    )
    city_totals = totals.where(F.col("amenity").isNull()).selectExpr(
        "city", "having AS homes", "paid AS all_paid"
    )
    return (
        totals.dropna(subset="amenity")
        .join(city_totals, "city")
        .select(
            "city",
            "amenity",
            F.col("having").alias("listing_count"),
            percent("having", "homes").alias("share_pct"),
            (F.col("paid") / F.col("having")).alias("avg_price_with"),
            F.try_divide(
                F.col("all_paid") - F.col("paid"), F.col("homes") - F.col("having")
            ).alias("avg_price_without"),
        )
    )


def quote_line_items(listings: DataFrame) -> DataFrame:
    """Aggregate the fees, taxes and discounts in price quotes by city, currency and item type."""
    quotes = distinct_listings(
        listings,
        quote=parse_strict_json(F.col("price_quote_raw"), _QUOTE_SCHEMA)["quote"],
    )
    items = quotes.select(
        "city",
        "id",
        "quote.currency",
        F.explode("quote.raw_price_line_items").alias("item"),
    )
    parsed_items = items.where(F.col("item").isNotNull()).withColumn(
        "amount", parse_number("item.amount")
    )
    return parsed_items.groupBy(
        "city", "currency", F.col("item.item_type").alias("item_type")
    ).agg(
        F.count("*").alias("item_count"),
        F.count_distinct("id").alias("listing_count"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
    )


def nearby_comparables(
    listings: DataFrame, k: int = 5, radius_m: float = 1000.0
) -> DataFrame:
    """Compare each geolocated listing's price with the mean of its ``k`` nearest neighbours of the same room type."""
    geolocated = materialize(
        located_listings(listings, room_type=normalize_room_type("room_type"))
    )
    comparables = nearest(
        geolocated.dropna(subset="room_type"), ["city", "room_type"], k, radius_m
    )
    summary = comparables.groupBy("city", "room_type", "id").agg(
        F.count("*").cast("int").alias("comparable_count"),
        F.min_by("other.id", "rank").alias("nearest_id"),
        F.avg("other.price").alias("comparable_price"),
    )
    joined = geolocated.join(summary, ["city", "id", "room_type"], "left").fillna(
        {"comparable_count": 0}
    )
    return joined.select(
        "city",
        "id",
        "room_type",
        "price",
        "comparable_count",
        "nearest_id",
        "comparable_price",
    )
