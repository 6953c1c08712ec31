"""Market reports exposed as named queries over a directory of landed tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators.listings import REPORTING_DATE
from stayscope.plans import star
from stayscope.reports import demand, performance, pricing, standard, supply
from stayscope.session import concurrently
from stayscope.sources.landed import read_table, read_tables
from stayscope.sources.scratch import materialize


def _price_totals(calendar: DataFrame) -> DataFrame:
    return star.fact_totals(calendar, "total_nights", "price_count", "price_sum")


def _booking_totals(calendar: DataFrame) -> DataFrame:
    return star.fact_totals(calendar, "total_nights", "booked_nights")


def _load_listings_and_nights(
    spark: SparkSession,
    data_dir: str,
    sources: DataFrame | None = None,
    fact: Callable = star.fact_availability,
) -> list[DataFrame]:
    return concurrently(
        spark,
        lambda: star.dim_listing(read_table(spark, data_dir, "raw_listings"), sources),
        lambda: fact(read_table(spark, data_dir, "raw_calendar")),
    )


def _load_listings_hosts_and_nights(
    spark: SparkSession, data_dir: str, fact: Callable = star.fact_availability
) -> list[DataFrame]:
    (listings, nights), hosts = concurrently(
        spark,
        lambda: _load_listings_and_nights(spark, data_dir, fact=fact),
        lambda: materialize(star.dim_host(read_table(spark, data_dir, "raw_listings"))),
    )
    return [listings, hosts, nights]


def price_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten neighbourhoods by mean nightly calendar price."""
    sources = read_table(spark, data_dir, "city_sources")
    return standard.price_by_neighbourhood(
        *_load_listings_and_nights(spark, data_dir, sources, _price_totals)
    )


def superhost_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean nightly prices by superhost status."""
    return standard.superhost_prices(
        *_load_listings_hosts_and_nights(spark, data_dir, _price_totals)
    )


def superhost_prices_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy superhost report, which joined host ids to listing ids."""
    return standard.superhost_prices(
        *_load_listings_hosts_and_nights(spark, data_dir, _price_totals),
        host_column="id"
    )


def occupancy_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the occupancy rate for each room type."""
    return standard.occupancy_by_room_type(
        *_load_listings_and_nights(spark, data_dir, fact=_booking_totals)
    )


def top_neighbourhoods_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most expensive neighbourhoods in each city."""
    sources = read_table(spark, data_dir, "city_sources")
    return standard.top_neighbourhoods_per_city(
        *_load_listings_and_nights(spark, data_dir, sources, _price_totals)
    )


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise supply, occupancy, price and revenue by city, month and room type, with subtotals."""
    return standard.market_rollup(*_load_listings_and_nights(spark, data_dir))


def host_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each host's portfolio to distinguish large operators from single-listing hosts."""
    return standard.host_portfolios(*_load_listings_hosts_and_nights(spark, data_dir))


def listing_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's occupancy, booked revenue and revenue rank within its city."""
    return performance.listing_performance(
        *read_tables(spark, data_dir, "raw_listings", "raw_calendar")
    )


def occupancy_by_review_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing count and occupancy by city and age of last review."""
    listings, calendar = read_tables(spark, data_dir, "raw_listings", "raw_calendar")
    return performance.occupancy_by_review_age(listings, calendar, REPORTING_DATE)


def weekend_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise per-listing weekend to weekday price ratios by city and room type."""
    return performance.weekend_premium(
        *read_tables(spark, data_dir, "raw_listings", "raw_calendar")
    )


def price_per_bedroom_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of price per bedroom by neighbourhood and room type."""
    listings, sources = read_tables(spark, data_dir, "raw_listings", "city_sources")
    return pricing.price_per_bedroom_by_neighbourhood(listings, sources)


def superhost_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare superhost prices with those of similar listings in the same neighbourhood."""
    return pricing.superhost_premium(
        *read_tables(spark, data_dir, "raw_listings", "city_sources")
    )


def amenity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each amenity's frequency per city and the mean price with and without it."""
    return pricing.amenity_prices(read_table(spark, data_dir, "raw_listings"))


def quote_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down price quotes into fees, taxes and discounts per city and currency."""
    return pricing.quote_line_items(read_table(spark, data_dir, "raw_listings"))


def nearby_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's price with its five nearest neighbours of the same room type."""
    return pricing.nearby_comparables(read_table(spark, data_dir, "raw_listings"))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of listings among hosts in each city."""
    return supply.market_concentration(read_table(spark, data_dir, "raw_listings"))


def unbookable_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open gaps between bookings that are too short for the listing's minimum stay."""
    return supply.unbookable_gaps(
        *read_tables(spark, data_dir, "raw_listings", "raw_calendar")
    )


def daily_occupancy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily occupancy per city, with a trailing seven-day rate."""
    return demand.daily_occupancy_trend(read_table(spark, data_dir, "raw_calendar"))


def booked_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive booked nights into date ranges."""
    return demand.booked_stretches(read_table(spark, data_dir, "raw_calendar"))


def booking_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nights booked or released between snapshots, by lead time in weeks."""
    return demand.booking_pickup(read_table(spark, data_dir, "calendar_updates"))


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained, returning, new and removed listings per city and snapshot."""
    return demand.listing_churn(read_table(spark, data_dir, "listing_updates"))


def monthly_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's monthly review counts year over year."""
    return demand.monthly_review_activity(read_table(spark, data_dir, "raw_reviews"))
