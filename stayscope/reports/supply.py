"""Supply reports on host concentration and unbookable nights.

These reports take raw tables. Listings are deduplicated to the first priced row per (city, id).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions.arithmetic import percent
from stayscope.functions.parsing import parse_number
from stayscope.operators import day_sets
from stayscope.operators.listings import distinct_listings
from stayscope.operators.nights import CITY_LISTING_KEY, open_and_closed_days


def market_concentration(listings: DataFrame) -> DataFrame:
    """Measure the concentration of listings among hosts in each city, excluding null host ids.

    ``concentration_index`` is the Herfindahl-Hirschman index: the sum of the hosts' squared percent
    shares, from near 0 for many small hosts to 10,000 for a single host.
    """
    valid_listings = distinct_listings(listings, host_id=F.col("host_id")).dropna(
        subset="host_id"
    )
    listings_per_host = F.col("count")
    total_listings = F.sum("count")
    return (
        valid_listings.groupBy("city", "host_id")
        .count()
        .groupBy("city")
        .agg(
            total_listings.alias("listing_count"),
            F.count("*").alias("host_count"),
            percent(
                total_listings - F.count_if(listings_per_host == 1), total_listings
            ).alias("multi_listing_share_pct"),
            percent(F.max(listings_per_host), total_listings).alias(
                "top_host_share_pct"
            ),
            (F.sum(F.pow(100 * listings_per_host, 2)) / F.pow(total_listings, 2)).alias(
                "concentration_index"
            ),
        )
    )


def _open_gaps(calendar: DataFrame) -> DataFrame:
    """Return runs of consecutive open nights bounded by a booked night on both sides."""
    window = Window.partitionBy(*CITY_LISTING_KEY)
    open_mask = F.col("open")
    run_mask = F.col("run")
    preceding_open_count = F.sum(F.bit_count(open_mask)).over(
        window.orderBy("span")
    ) - F.bit_count(open_mask)
    spans = open_and_closed_days(calendar).withColumn(
        "open_before", preceding_open_count
    )
    booked_runs = (
        day_sets.split_runs(spans, F.col("closed"))
        .where(run_mask != 0)
        .select(
            *CITY_LISTING_KEY,
            day_sets.first_date(run_mask).alias("first_night"),
            day_sets.last_date(run_mask).alias("last_night"),
            (
                F.col("open_before")
                + F.bit_count(
                    day_sets.intersect_days(
                        open_mask, day_sets.days_before_first(run_mask)
                    )
                )
            ).alias("open_before"),
        )
    )
    run_window = window.orderBy("first_night")
    gaps = booked_runs.select(
        *CITY_LISTING_KEY,
        F.date_add(F.lag("last_night").over(run_window), 1).alias("start_date"),
        F.date_sub("first_night", 1).alias("end_date"),
        (F.col("open_before") - F.lag("open_before").over(run_window)).alias("nights"),
    )
    return gaps.where(
        (F.col("nights") > 0)
        & (F.col("nights") == F.datediff("end_date", "start_date") + 1)
    )


def unbookable_gaps(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return open gaps between bookings that are shorter than the listing's minimum stay.

    Occupancy rates count these nights as available even though they cannot be booked. ``listed_value``
    is their potential revenue at the listing's price.
    """
    minimum_stays = distinct_listings(
        listings, minimum_stay=parse_number("minimum_nights")
    )
    gaps = _open_gaps(calendar).join(
        minimum_stays.withColumnRenamed("id", "listing_id"), CITY_LISTING_KEY
    )
    short_gaps = gaps.where(F.col("nights") < F.col("minimum_stay"))
    return short_gaps.withColumn("listed_value", F.col("nights") * F.col("price")).drop(
        "price"
    )
