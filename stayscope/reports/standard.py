"""Reports over the star schema tables, either persisted or built on the fly.

Results match a join of listings to nights on listing id alone, across cities, where duplicate rows fan out.
To avoid that row-level join, both sides are pre-aggregated by id and their totals are multiplied.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions.arithmetic import percent, round_half_away
from stayscope.operators.keys import top_rows
from stayscope.operators.nights import night_totals

TOP_NEIGHBOURHOODS = 10


def _count_listing_copies(listings: DataFrame, *group_columns: str) -> DataFrame:
    valid_listings = listings.where(F.col("id").isNotNull())
    return valid_listings.groupBy("id", *group_columns).agg(
        F.count("*").alias("copies")
    )


def listing_nights(
    listings: DataFrame, nights: DataFrame, *group_columns: str
) -> DataFrame:
    """Count listing rows per ``id`` and ``group_columns`` as ``copies``, and inner-join their night totals.

    ``nights`` can be fact rows or totals pre-aggregated by listing ``id``.
    """
    totals = nights if "id" in nights.columns else night_totals(nights)
    return _count_listing_copies(listings, *group_columns).join(totals, "id")


def _weighted_sum(measure: Column | str) -> Column:
    return F.sum(
        F.col("copies") * (F.col(measure) if isinstance(measure, str) else measure)
    )


def _mean_price() -> Column:
    return F.try_divide(_weighted_sum("price_sum"), _weighted_sum("price_count"))


def _order_by_price_desc() -> list[Column]:
    return [F.desc_nulls_last("avg_price"), F.asc_nulls_last("neighbourhood")]


def _order_by_occupancy_desc() -> list[Column]:
    return [F.desc("occupancy_rate_pct"), F.asc_nulls_last("room_type")]


def price_by_neighbourhood(
    listings: DataFrame, nights: DataFrame, limit: int = TOP_NEIGHBOURHOODS
) -> DataFrame:
    """Return the top neighbourhoods by mean nightly calendar price.

    All metrics are weighted by nights, so ``listing_count`` counts listing-nights, not listings. Same-named
    neighbourhoods in different cities are merged. ``top_neighbourhoods_per_city`` has neither caveat.
    """
    nights_with_bedrooms = F.when(F.col("bedrooms").isNotNull(), F.col("total_nights"))
    avg_bedrooms = _weighted_sum(
        F.col("bedrooms") * F.col("total_nights")
    ) / _weighted_sum(nights_with_bedrooms)
    stats = (
        listing_nights(listings, nights, "neighbourhood", "bedrooms")
        .groupBy("neighbourhood")
        .agg(
            _weighted_sum("total_nights").alias("listing_count"),
            round_half_away(avg_bedrooms).alias("avg_bedrooms"),
            round_half_away(_mean_price()).alias("avg_price"),
        )
    )
    return stats.orderBy(*_order_by_price_desc()).limit(limit)


def superhost_prices(
    listings: DataFrame,
    hosts: DataFrame,
    nights: DataFrame,
    host_column: str = "host_id",
) -> DataFrame:
    """Return the distinct listing count and mean nightly price by superhost status, including unknown.

    ``host_column`` is the listing-side join key for hosts. The legacy report joined on the listing's
    own ``id``, which only matches by coincidence; pass ``"id"`` to reconcile with its figures.
    """
    joined = listings.select("id", F.col(host_column).alias("host_id")).join(
        hosts, "host_id"
    )
    return (
        listing_nights(joined, nights, "is_superhost")
        .groupBy("is_superhost")
        .agg(
            F.count("*").alias("listing_count"),
            round_half_away(_mean_price()).alias("avg_price"),
        )
    )


def occupancy_by_room_type(listings: DataFrame, nights: DataFrame) -> DataFrame:
    """Return the occupancy rate per room type, highest first. Nights with unknown availability count as open."""
    rate = percent(_weighted_sum("booked_nights"), _weighted_sum("total_nights"))
    stats = (
        listing_nights(listings, nights, "room_type")
        .groupBy("room_type")
        .agg(
            _weighted_sum("total_nights").alias("total_nights"),
            round_half_away(rate).alias("occupancy_rate_pct"),
        )
    )
    return stats.orderBy(*_order_by_occupancy_desc())


def combine_standard_reports(
    listings: DataFrame, hosts: DataFrame, nights: DataFrame
) -> DataFrame:
    """Union the three standard reports, tagging each row with its ``report``, ``position`` and ``label``."""

    def format_report(
        name: str, report: DataFrame, order_by: list[Column]
    ) -> DataFrame:
        # Each report has at most ten rows, so an unpartitioned window is safe.
        label_column, count_column, *measures = report.columns
        return report.select(
            F.lit(name).alias("report"),
            F.row_number().over(Window.orderBy(*order_by)).alias("position"),
            F.col(label_column).cast("string").alias("label"),
            F.col(count_column).alias("row_count"),
            *measures,
        )

    reports = (
        format_report(
            "price_by_neighbourhood",
            price_by_neighbourhood(listings, nights),
            _order_by_price_desc(),
        ),
        format_report(
            "superhost_prices",
            superhost_prices(listings, hosts, nights),
            [F.desc_nulls_last("is_superhost")],
        ),
        format_report(
            "occupancy_by_room_type",
            occupancy_by_room_type(listings, nights),
            _order_by_occupancy_desc(),
        ),
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reports)


def top_neighbourhoods_per_city(
    listings: DataFrame, nights: DataFrame, limit: int = TOP_NEIGHBOURHOODS
) -> DataFrame:
    """Return each city's top neighbourhoods by mean nightly price, with night and distinct listing counts."""
    stats = (
        listing_nights(listings, nights, "city", "neighbourhood")
        .groupBy("city", "neighbourhood")
        .agg(
            F.count("*").alias("listing_count"),
            _weighted_sum("total_nights").alias("night_count"),
            _mean_price().alias("avg_price"),
        )
    )
    # Round to six decimals so floating-point summation order cannot break ties.
    order_by = [F.round("avg_price", 6).desc(), F.asc_nulls_last("neighbourhood")]
    ranked = top_rows(
        stats.dropna(subset="avg_price"), ["city"], order_by, limit, "position"
    )
    return ranked.select("city", "position", *stats.columns[1:])


def market_rollup(listings: DataFrame, nights: DataFrame) -> DataFrame:
    """Roll up supply, occupancy, price and booked revenue by city, month and room type.

    ``level`` is the number of grouping columns, from 3 down to 0 for the grand total. It distinguishes
    subtotals from groups with a null month or room type. Non-positive prices are excluded.
    """
    monthly_totals = night_totals(nights, F.trunc("date", "month").alias("month"))
    listing_months = _count_listing_copies(listings, "city", "room_type").join(
        monthly_totals, "id"
    )
    group_columns = "city", "month", "room_type"
    totals = listing_months.rollup(*group_columns).agg(
        (len(group_columns) - F.bit_count(F.grouping_id())).alias("level"),
        F.count_distinct("id").alias("listing_count"),
        _weighted_sum("total_nights").alias("total_nights"),
        _weighted_sum("booked_nights").alias("booked_nights"),
        percent(_weighted_sum("booked_nights"), _weighted_sum("total_nights")).alias(
            "occupancy_rate_pct"
        ),
        F.try_divide(
            _weighted_sum("positive_price_sum"), _weighted_sum("positive_price_count")
        ).alias("avg_price"),
        _weighted_sum("booked_revenue").alias("booked_revenue"),
    )
    return totals.select("level", *totals.drop("level").columns)


def host_portfolios(
    listings: DataFrame, hosts: DataFrame, nights: DataFrame
) -> DataFrame:
    """Return listing, city and night counts and booked revenue per host. Duplicate listings count once."""
    valid_listings = listings.dropna(subset=["host_id", "id"])
    deduped = valid_listings.groupBy("host_id", "id").agg(
        F.bool_or(F.col("room_type") == "Entire home").alias("entire")
    )
    totals = (
        deduped.join(night_totals(nights), "id", "left")
        .groupBy("host_id")
        .agg(
            F.count("*").alias("listing_count"),
            F.count_if("entire").alias("entire_home_count"),
            *(
                F.sum(name).alias(name)
                for name in ("total_nights", "booked_nights", "booked_revenue")
            ),
        )
    )
    city_counts = valid_listings.groupBy("host_id").agg(
        F.count_distinct("city").alias("city_count")
    )
    portfolios = (
        hosts.dropna(subset="host_id")
        .join(totals, "host_id", "left")
        .join(city_counts, "host_id", "left")
    )
    return portfolios.select(
        "host_id",
        "host_name",
        "listing_count",
        "entire_home_count",
        "city_count",
        "total_nights",
        "booked_nights",
        "booked_revenue",
    ).fillna(0)
