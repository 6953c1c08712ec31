"""Listing performance reports, joining listings to the calendar on city and listing id.

These reports take raw tables. Listings are deduplicated to the first priced row per (city, id).
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.arithmetic import percent, positive_or_null, round_half_away
from stayscope.functions.parsing import normalize_room_type, parse_date
from stayscope.operators.listings import distinct_listings, review_age
from stayscope.operators.lookups import lookup_table
from stayscope.operators.nights import night_totals, parse_nights
from stayscope.operators.ordered import exact_quantiles, value_distribution
from stayscope.sources.scratch import materialize

_FRIDAY, _SATURDAY = 4, 5


def with_night_totals(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left-join raw calendar totals to deduplicated listings on (city, id), filling missing totals with zero."""
    totals = night_totals(parse_nights(calendar), "city")
    measures = ["total_nights", "booked_nights", "booked_revenue"]
    return listings.join(
        totals.select("city", "id", *measures), ["city", "id"], "left"
    ).fillna(0, measures)


def listing_performance(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each listing's occupancy, booked revenue and revenue rank within its city. Ties share a rank."""
    performance = materialize(
        with_night_totals(distinct_listings(listings), calendar).select(
            "city",
            "id",
            F.col("price").alias("listed_price"),
            "total_nights",
            "booked_nights",
            percent("booked_nights", "total_nights").alias("occupancy_rate_pct"),
            round_half_away(F.col("booked_revenue")).alias("booked_revenue"),
        )
    )
    higher_revenue_count = F.col("group_size") - F.col("rows_before") - F.col("copies")
    ranks = value_distribution(performance, ["city"], "booked_revenue").select(
        "city", "booked_revenue", (higher_revenue_count + 1).alias("revenue_rank")
    )
    ranked = performance.join(lookup_table(ranks), ["city", "booked_revenue"])
    return ranked.select(*performance.columns, "revenue_rank")


def _age_band(age_days: Column) -> Column:
    return (
        F.when(age_days.isNull(), "none")
        .when(age_days < 0, "future")
        .when(age_days <= 180, "recent")
        .when(age_days <= 365, "year")
        .otherwise("older")
    )


def occupancy_by_review_age(
    listings: DataFrame, calendar: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute listing count and occupancy by city and age of last review, to identify stale listings."""
    with_age = distinct_listings(
        listings, age=review_age(parse_date("last_review"), as_of)
    )
    return (
        with_night_totals(with_age, calendar)
        .groupBy("city", _age_band(F.col("age")).alias("age_band"))
        .agg(
            F.count("*").alias("listing_count"),
            F.sum("total_nights").alias("total_nights"),
            percent(F.sum("booked_nights"), F.sum("total_nights")).alias(
                "occupancy_rate_pct"
            ),
        )
    )


def weekend_premium(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the mean and median of listings' weekend (Fri/Sat) to weekday price ratios by city and room type."""
    nights = parse_nights(calendar).withColumn(
        "weekend", F.weekday("date").isin(_FRIDAY, _SATURDAY)
    )
    price = positive_or_null(F.col("price"))
    is_weekend = F.col("weekend")
    by_listing = nights.groupBy("city", F.col("listing_id").alias("id")).agg(
        (F.avg(F.when(is_weekend, price)) / F.avg(F.when(~is_weekend, price))).alias(
            "ratio"
        )
    )
    deduped = distinct_listings(listings, room_type=normalize_room_type("room_type"))
    ratios = deduped.join(by_listing.dropna(subset="ratio"), ["city", "id"]).select(
        "city", "room_type", "ratio"
    )
    stats = exact_quantiles(
        materialize(ratios), ["city", "room_type"], "ratio", {"median_ratio": 0.5}
    )
    return stats.withColumnsRenamed(
        {"group_size": "listing_count", "mean": "mean_ratio"}
    )
