"""Parse and aggregate calendar rows, each representing one night for one listing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions.arithmetic import positive_or_null
from stayscope.functions.parsing import (
    with_pushdown_barrier,
    parse_date,
    parse_flag,
    parse_money,
)
from stayscope.operators.day_sets import (
    intersect_days,
    days_where,
    complement_days,
    with_day_bit,
)

NIGHT_KEY = ("listing_id", "date")
CITY_LISTING_KEY = ["city", "listing_id"]


def parse_nights(calendar: DataFrame) -> DataFrame:
    """Parse ``date``, ``available`` and ``price``. Malformed values become null; no rows are dropped."""
    return calendar.withColumns(
        {
            "date": parse_date("date"),
            "available": parse_flag("available"),
            "price": parse_money("price"),
        }
    )


def nights_with_valid_date(calendar: DataFrame) -> DataFrame:
    """Parse calendar rows and keep those with a valid date."""
    return (
        parse_nights(calendar)
        .withColumn("date", with_pushdown_barrier(F.col("date")))
        .where(F.col("date").isNotNull())
    )


def nights_with_valid_key(calendar: DataFrame) -> DataFrame:
    """Parse calendar rows and keep those with a listing id and a valid date."""
    return nights_with_valid_date(calendar.where(F.col("listing_id").isNotNull()))


def filter_priced_nights(nights: DataFrame) -> DataFrame:
    """Keep parsed nights with a positive price."""
    return nights.withColumn("price", with_pushdown_barrier(F.col("price"))).where(
        F.col("price") > 0
    )


def is_booked() -> Column:
    """Return whether a parsed night is marked unavailable. Null availability counts as not booked."""
    return F.col("available").eqNullSafe(False)


def night_totals(
    nights: DataFrame, *keys: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute additive totals of parsed nights, plus any aggregates in ``also``, by listing ``id`` and ``keys``.

    Reports join listings to these totals instead of to individual nights, so the largest table is
    pre-aggregated before the shuffle. Spark prunes any totals that a report does not use.
    """
    positive_price = positive_or_null(F.col("price"))
    return nights.groupBy(F.col("listing_id").alias("id"), *keys).agg(
        F.count("*").alias("total_nights"),
        F.count_if(is_booked()).alias("booked_nights"),
        F.count("price").alias("price_count"),
        F.sum("price").alias("price_sum"),
        F.count(positive_price).alias("positive_price_count"),
        F.sum(positive_price).alias("positive_price_sum"),
        F.coalesce(F.sum(F.when(is_booked(), positive_price)), F.lit(0.0)).alias(
            "booked_revenue"
        ),
        *also,
    )


def open_and_closed_days(calendar: DataFrame, *keys: str) -> DataFrame:
    """Aggregate a raw calendar into ``open`` and ``closed`` day masks by city, listing, span and ``keys``.

    A day is closed if any of its rows is marked unavailable. Days with no valid flag are in neither mask.
    """
    available = F.col("available")
    closed_mask = days_where(~available)
    grouped_by_span = with_day_bit(nights_with_valid_key(calendar)).groupBy(
        *CITY_LISTING_KEY, "span", *keys
    )
    return grouped_by_span.agg(
        intersect_days(days_where(available), complement_days(closed_mask)).alias(
            "open"
        ),
        closed_mask.alias("closed"),
    )


def with_stretch_id(dates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``stretch``, an id for each run of consecutive dates within a key (gaps and islands).

    The input has one row per key and ``date``, so the calendar's length bounds each window partition.
    """
    return dates.withColumn(
        "stretch",
        F.unix_date("date")
        - F.row_number().over(Window.partitionBy(*keys).orderBy("date")),
    )
