"""Encode sets of dates as bitmasks to reduce calendar data before a shuffle.

Dates are bucketed into 62-day spans. A set of days within a ``span`` is one integer whose lowest bit
is the span's first day. Masks are merged with ``bit_or``, which supports map-side aggregation:
each task emits six or seven masks for a year of a listing's nights, regardless of duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leave two bits of a long unused so that masks are never negative and addition cannot overflow.
SPAN_DAYS = 62


def _bit(offset: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)


def with_day_bit(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add the ``span`` containing each row's date and ``bit``, a mask with only that date set."""
    epoch_day = F.unix_date(date_col)
    offset = F.pmod(epoch_day, SPAN_DAYS)
    return df.withColumns({"span": epoch_day - offset, "bit": _bit(offset)})


def days_where(condition: Column) -> Column:
    """Aggregate one span's rows into a mask of the days on which any row meets the condition."""
    return F.bit_or(F.when(condition, F.col("bit")).otherwise(0))


def intersect_days(left: Column, right: Column) -> Column:
    """Return the intersection of two day masks."""
    return left.bitwiseAND(right)


def complement_days(mask: Column) -> Column:
    """Return the complement of a mask within its span, treating null as empty."""
    return F.coalesce(mask, F.lit(0)).bitwiseXOR(2**SPAN_DAYS - 1)


def days_before_first(mask: Column) -> Column:
    """Return a mask of the span's days that precede the earliest day in ``mask``."""
    return intersect_days(mask - 1, complement_days(mask))


def days_in_range(start_date: Column, num_days: int) -> Column:
    """Return a mask of the ``num_days`` days from ``start_date``, clipped to the row's ``span``."""

    def mask_below(offset: Column) -> Column:
        return _bit(F.least(F.greatest(offset, F.lit(0)), F.lit(SPAN_DAYS))) - 1

    start_offset = F.unix_date(start_date) - F.col("span")
    return mask_below(start_offset + num_days) - mask_below(start_offset)


def first_date(mask: Column) -> Column:
    """Return a mask's earliest date in the row's ``span``, or null if the mask is empty."""
    return F.when(
        mask != 0,
        F.date_from_unix_date(F.col("span") + F.bit_count(days_before_first(mask))),
    )


def last_date(mask: Column) -> Column:
    """Return a mask's latest date in the row's ``span``, or null if the mask is empty."""
    return F.when(
        mask != 0, F.date_from_unix_date(F.col("span") + F.length(F.bin(mask)) - 1)
    )


def split_runs(spans: DataFrame, mask: Column) -> DataFrame:
    """Explode a mask into one row per ``run`` of consecutive days. An empty mask yields one empty run."""
    offset = F.col("_offset")
    is_run_start = (intersect_days(mask, _bit(offset)) != 0) & (
        intersect_days(F.shiftleft(mask, 1), _bit(offset)) == 0
    )
    offsets = spans.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.lit(SPAN_DAYS - 1)))
    )
    run_starts = offsets.where(is_run_start | ((mask == 0) & (offset == 0)))
    # Adding a run's lowest bit propagates a carry that clears exactly the bits of that run.
    return run_starts.withColumn(
        "run", intersect_days(mask, F.bitwise_not(mask + _bit(offset)))
    ).drop("_offset")
