"""Classify unavailable nights as booked by guests or blocked by hosts.

The calendar marks both as unavailable, and hosts rarely report which applies. Each period of
consecutive unavailable nights is therefore treated as booked unless it matches one of these
closure rules, evaluated in order:

- ``never_open``: a calendar of four weeks or more with no open night, now or in a later snapshot.
- ``too_short``: between two open nights, and shorter than the listing's minimum stay.
- ``reopened``: mostly open again in later snapshots, and longer than a typical stay (to exclude cancellations).
- ``dormant``: a week or more, at a listing with no review in a year and no open night that later became unavailable.
  Listings with no reviews also qualify, unless the host joined within that year.
- ``too_long``: four weeks or more at the end of the calendar, which hosts often have not opened yet.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions.arithmetic import percent
from stayscope.functions.parsing import parse_date, parse_number
from stayscope.operators import day_sets
from stayscope.operators.day_sets import intersect_days, complement_days
from stayscope.operators.nights import CITY_LISTING_KEY, open_and_closed_days

LONG_CLOSURE_NIGHTS = 28
DORMANT_CLOSURE_NIGHTS = 7
DORMANT_AFTER_DAYS = 365
TYPICAL_STAY_NIGHTS = 3

CLOSURE_REASONS = ("never_open", "too_short", "reopened", "dormant", "too_long")
_SPAN_KEY = [*CITY_LISTING_KEY, "span"]


def _compute_night_states(
    calendar: DataFrame, calendar_updates: DataFrame
) -> DataFrame:
    """Return each span's open and closed day bitmasks, plus each day's state in the latest snapshot covering it."""
    known_days = F.col("open").bitwiseOR(F.col("closed"))
    newer_window = (
        Window.partitionBy(*_SPAN_KEY)
        .orderBy(F.desc("snapshot_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    snapshots = open_and_closed_days(calendar_updates, "snapshot_date")
    latest_states = (
        snapshots.withColumn(
            "final", complement_days(F.bit_or(known_days).over(newer_window))
        )
        .groupBy(*_SPAN_KEY)
        .agg(
            *(
                F.bit_or(intersect_days(F.col("final"), F.col(state))).alias(
                    f"{state}_later"
                )
                for state in ("open", "closed")
            )
        )
    )
    return (
        open_and_closed_days(calendar)
        .where(known_days != 0)
        .join(latest_states, _SPAN_KEY, "left")
        .fillna(0)
    )


def _find_closed_periods(night_states: DataFrame) -> DataFrame:
    """Return one row per period of closed nights, with listing-level totals (gaps and islands).

    Only an open night ends a period, so the running count of open nights identifies it across spans.
    """
    listing_window = Window.partitionBy(*CITY_LISTING_KEY)
    open_mask = F.col("open")
    run_mask = F.col("run")
    open_count = F.bit_count(open_mask)
    spans = night_states.withColumns(
        {
            "open_before": F.sum(open_count).over(listing_window.orderBy("span"))
            - open_count,
            "open_nights": F.sum(open_count).over(listing_window),
            "taken_nights": F.sum(
                F.bit_count(intersect_days(open_mask, F.col("closed_later")))
            ).over(listing_window),
            "first_date": F.min(
                day_sets.first_date(open_mask.bitwiseOR(F.col("closed")))
            ).over(listing_window),
        }
    )
    period_id = F.col("open_before") + F.bit_count(
        intersect_days(open_mask, day_sets.days_before_first(run_mask))
    )
    runs = day_sets.split_runs(spans, complement_days(open_mask))
    runs = runs.withColumns(
        {"stretch": period_id, "run": intersect_days(run_mask, F.col("closed"))}
    )
    return runs.groupBy(
        *CITY_LISTING_KEY, "open_nights", "taken_nights", "first_date", "stretch"
    ).agg(
        F.min(day_sets.first_date(run_mask)).alias("start_date"),
        F.max(day_sets.last_date(run_mask)).alias("end_date"),
        F.sum(F.bit_count(run_mask)).alias("nights"),
        F.sum(F.bit_count(intersect_days(run_mask, F.col("open_later")))).alias(
            "reopened_nights"
        ),
    )


def _get_listing_activity(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each listing's minimum stay and last activity date.

    The date is the latest review in either table, falling back to the host's join date, then the Unix epoch.
    """
    listing_activity = listings.select(
        "city",
        F.col("id").alias("listing_id"),
        parse_date("last_review").alias("reviewed"),
        F.coalesce(parse_date("host_since"), F.date_from_unix_date(F.lit(0))).alias(
            "joined"
        ),
        parse_number("minimum_nights").alias("minimum_stay"),
    )
    review_dates = reviews.select(
        *CITY_LISTING_KEY, parse_date("date").alias("reviewed")
    )
    return (
        listing_activity.unionByName(review_dates, allowMissingColumns=True)
        .groupBy(*CITY_LISTING_KEY)
        .agg(
            F.coalesce(F.max("reviewed"), F.max("joined")).alias("quiet_since"),
            F.min("minimum_stay").alias("minimum_stay"),
        )
    )


def _closure_reason() -> Column:
    nights = F.col("nights")
    is_long = nights >= LONG_CLOSURE_NIGHTS
    is_inactive = F.datediff("first_date", "quiet_since") > DORMANT_AFTER_DAYS
    is_first = F.col("stretch") == 0
    is_last = F.col("stretch") == F.col("open_nights")
    return (
        F.when(
            is_long & (F.col("open_nights") + F.col("reopened_nights") == 0),
            "never_open",
        )
        .when(
            ~is_first
            & ~is_last
            & (F.datediff("end_date", "start_date") + 1 < F.col("minimum_stay")),
            "too_short",
        )
        .when(
            (nights > TYPICAL_STAY_NIGHTS) & (2 * F.col("reopened_nights") > nights),
            "reopened",
        )
        .when(
            is_inactive
            & (F.col("taken_nights") == 0)
            & (nights >= DORMANT_CLOSURE_NIGHTS),
            "dormant",
        )
        .when(is_long & is_last, "too_long")
    )


def _classify_closed_periods(
    listings: DataFrame,
    calendar: DataFrame,
    calendar_updates: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    periods = _find_closed_periods(_compute_night_states(calendar, calendar_updates))
    return periods.join(
        _get_listing_activity(listings, reviews), CITY_LISTING_KEY, "left"
    ).withColumn("reason", _closure_reason())


def blocked_stretches(
    listings: DataFrame,
    calendar: DataFrame,
    calendar_updates: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Return the unavailable periods classified as blocked by the host, with the ``reason``."""
    blocked_periods = _classify_closed_periods(
        listings, calendar, calendar_updates, reviews
    ).dropna(subset="reason")
    return blocked_periods.select(
        *CITY_LISTING_KEY, "start_date", "end_date", "nights", "reason"
    )


def booked_or_blocked(
    listings: DataFrame,
    calendar: DataFrame,
    calendar_updates: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Count each listing's open, booked and blocked nights, and compute its apparent and corrected occupancy.

    Corrected occupancy is booked nights as a percentage of open plus booked nights, or null if there are none.
    """

    def sum_nights_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("nights")).otherwise(0))

    reason = F.col("reason")
    open_nights = F.max("open_nights")
    booked = sum_nights_where(reason.isNull())
    blocked = sum_nights_where(reason.isNotNull())
    return (
        _classify_closed_periods(listings, calendar, calendar_updates, reviews)
        .groupBy(*CITY_LISTING_KEY)
        .agg(
            open_nights.alias("open_nights"),
            booked.alias("booked_nights"),
            blocked.alias("blocked_nights"),
            *(
                sum_nights_where(reason == name).alias(f"{name}_nights")
                for name in CLOSURE_REASONS
            ),
            percent(booked + blocked, open_nights + booked + blocked).alias(
                "apparent_occupancy_pct"
            ),
            percent(booked, open_nights + booked).alias("corrected_occupancy_pct"),
        )
    )
