"""Demand and supply trends from calendars, reviews and consecutive snapshots.

All window functions here run on data pre-aggregated by day, month or snapshot.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions.arithmetic import percent, positive_or_null
from stayscope.functions.parsing import parse_date
from stayscope.operators.nights import (
    CITY_LISTING_KEY,
    nights_with_valid_date,
    is_booked,
    nights_with_valid_key,
    with_stretch_id,
)


def daily_occupancy_trend(calendar: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Compute each city's daily occupancy rate and its rolling rate over ``trailing_days`` calendar days."""
    daily_totals = (
        nights_with_valid_date(calendar)
        .groupBy("city", "date")
        .agg(
            F.count("*").alias("total_nights"),
            F.count_if(is_booked()).alias("booked_nights"),
        )
    )
    window = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - trailing_days, 0)
    )
    return daily_totals.withColumns(
        {
            "occupancy_rate_pct": percent("booked_nights", "total_nights"),
            "trailing_rate_pct": percent(
                F.sum("booked_nights").over(window), F.sum("total_nights").over(window)
            ),
        }
    )


def booked_stretches(calendar: DataFrame) -> DataFrame:
    """Return each listing's runs of consecutive booked dates, the calendar's closest proxy for stays.

    A date is booked if any of its rows is booked. Its revenue is the lowest positive price among those rows.
    """
    booked = nights_with_valid_key(calendar).where(is_booked())
    booked_dates = booked.groupBy(*CITY_LISTING_KEY, "date").agg(
        F.min(positive_or_null(F.col("price"))).alias("price")
    )
    stretches = (
        with_stretch_id(booked_dates, CITY_LISTING_KEY)
        .groupBy(*CITY_LISTING_KEY, "stretch")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("nights"),
            F.sum("price").alias("revenue"),
        )
    )
    return stretches.drop("stretch")


def night_transitions(calendar_updates: DataFrame) -> DataFrame:
    """Return each night's ``available`` flag per snapshot, with its previous value as ``was_available``.

    Duplicates within a snapshot resolve to the latest update. A night's first snapshot produces no row.
    """
    night_key = ["city", "listing_id", "date"]
    valid = nights_with_valid_key(calendar_updates).dropna(subset="available")
    states = valid.groupBy(*night_key, "snapshot_date").agg(
        F.max_by("available", "update_id").alias("available")
    )
    was_available = F.lag("available").over(
        Window.partitionBy(*night_key).orderBy("snapshot_date")
    )
    return states.withColumn("was_available", was_available).dropna(
        subset="was_available"
    )


def booking_pickup(calendar_updates: DataFrame) -> DataFrame:
    """Count nights newly booked or released between consecutive snapshots, by lead time in whole weeks."""
    was_open = F.col("was_available")
    is_open = F.col("available")
    weeks_ahead = (
        F.floor(F.datediff("date", "snapshot_date") / 7)
        .cast("int")
        .alias("weeks_ahead")
    )
    counts = (
        night_transitions(calendar_updates)
        .groupBy("city", "snapshot_date", weeks_ahead)
        .agg(
            F.count("*").alias("compared_nights"),
            F.count_if(was_open).alias("open_before"),
            F.count_if(was_open & ~is_open).alias("newly_booked"),
            F.count_if(~was_open & is_open).alias("released"),
        )
    )
    return counts.withColumn("pickup_rate", F.try_divide("newly_booked", "open_before"))


def listing_churn(listing_updates: DataFrame) -> DataFrame:
    """Count retained, returning, new and removed listings per city and snapshot."""
    listing_snapshots = listing_updates.select("city", "id", "snapshot_date").distinct()
    last_seen = F.lag("snapshot_date").over(
        Window.partitionBy("city", "id").orderBy("snapshot_date")
    )
    cohorts = (
        listing_snapshots.withColumn("last_seen", last_seen)
        .groupBy("city", "snapshot_date", "last_seen")
        .agg(F.count("id").alias("listings"))
    )
    city_window = Window.partitionBy("city").orderBy(F.unix_date("snapshot_date"))
    prev_snapshot_date = F.max("snapshot_date").over(
        city_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    statuses = {
        "retained": F.col("last_seen") == F.col("previous"),
        "returned": F.col("last_seen") < F.col("previous"),
        "first_seen": F.col("last_seen").isNull(),
    }
    counts = (
        cohorts.withColumn("previous", prev_snapshot_date)
        .groupBy("city", "snapshot_date")
        .agg(
            F.sum("listings").alias("active_listings"),
            *(
                F.sum(F.when(condition, F.col("listings")).otherwise(0)).alias(name)
                for name, condition in statuses.items()
            ),
        )
    )
    return counts.withColumn(
        "removed",
        F.lag("active_listings", default=0).over(city_window) - F.col("retained"),
    )


def monthly_review_activity(reviews: DataFrame) -> DataFrame:
    """Count distinct reviews, listings and reviewers per city and month, with the prior-year review count."""
    valid_reviews = reviews.withColumn(
        "month", F.trunc(parse_date("date"), "month")
    ).dropna(subset=["id", "month"])
    by_month = valid_reviews.groupBy("city", "month").agg(
        F.count_distinct("id").alias("review_count"),
        F.count_distinct("listing_id").alias("listing_count"),
        F.count_distinct("reviewer_id").alias("reviewer_count"),
    )
    yoy_window = (
        Window.partitionBy("city")
        .orderBy(F.year("month") * 12 + F.month("month"))
        .rangeBetween(-12, -12)
    )
    return by_month.withColumn(
        "prior_year_reviews",
        F.coalesce(F.sum("review_count").over(yoy_window), F.lit(0)),
    )
