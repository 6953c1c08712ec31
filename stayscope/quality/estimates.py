"""Approximate profiling of large tables: bounded-error sketches and deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions.parsing import normalize_room_type, null_if_missing
from stayscope.operators.listings import distinct_listings
from stayscope.operators.nights import (
    nights_with_valid_date,
    nights_with_valid_key,
    filter_priced_nights,
)
from stayscope.operators.ordered import with_preceding_count
from stayscope.operators.profiling import COLUMN_KEY, header_columns
from stayscope.sources.city_csv import CityRecords
from stayscope.sources.records import (
    field_names_array,
    source_fields,
    field_values_array,
)
from stayscope.sources.scratch import materialize

KEY_LISTING_COLUMNS = (
    "host_id",
    "name",
    "license",
    "neighbourhood_cleansed",
    "property_type",
    "price",
)
PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Shifting the 64-bit hash by this many bits splits each stratum into 4,096 blocks for ranking.
_SAMPLE_BLOCK_SHIFT = 52


def column_cardinality(records: CityRecords) -> DataFrame:
    """Return the exact non-null count and approximate distinct count per city and header column."""
    fields = source_fields(records.rows)
    rows = records.rows.select(
        "city", F.transform(field_values_array(fields), null_if_missing).alias("fields")
    )
    # Use one wide aggregate per city: sketches fall back to sort-based aggregation above 128 groups.
    summaries = (
        F.expr(
            f"""struct(count(fields[{index}]) AS non_null_count,
                hll_sketch_estimate(hll_sketch_agg(fields[{index}], {_HLL_PRECISION})) AS distinct_estimate)"""
        )
        for index in range(len(fields))
    )
    by_city = rows.groupBy("city").agg(
        F.map_from_arrays(field_names_array(fields), F.array(*summaries)).alias(
            "columns"
        )
    )
    by_column = by_city.select(
        "city", F.explode("columns").alias("column_name", "summary")
    )
    estimates = by_column.select(*COLUMN_KEY, "summary.*")
    return (
        header_columns(records.headers)
        .select(*COLUMN_KEY)
        .join(estimates, COLUMN_KEY, "left")
        .fillna(0)
    )


def price_quantiles(calendar: DataFrame) -> DataFrame:
    """Estimate quantiles of positive nightly prices per city and month, without interpolation."""
    nights = filter_priced_nights(nights_with_valid_date(calendar))
    monthly_stats = nights.groupBy("city", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("night_count"),
        F.percentile_approx(
            "price", list(PRICE_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_columns = {
        name: F.col("quantiles")[index] for index, name in enumerate(PRICE_QUANTILES)
    }
    return monthly_stats.withColumns(quantile_columns).drop("quantiles")


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the values in each column that occur in at least ``min_share`` of all rows.

    A frequent-items sketch yields at most 2 / ``min_share`` candidates per column, with no false
    negatives. A second pass counts only those candidates, which avoids shuffling high-cardinality columns.
    """
    normalized = df.select(*(null_if_missing(name).alias(name) for name in columns))
    candidates = normalized.freqItems(list(columns), min_share / 2).first()
    candidate_columns = [
        F.when(
            F.col(name).isin([value for value in values if value is not None]),
            F.col(name),
        ).alias(name)
        for name, values in zip(columns, candidates)
    ]
    counts = (
        normalized.unpivot([], candidate_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    counts = counts.withColumn(
        "total_rows", F.sum("count").over(Window.partitionBy("column_name"))
    )
    frequent = counts.dropna().where(F.col("count") / F.col("total_rows") >= min_share)
    return frequent.withColumnRenamed("count", "count_estimate")


def bookable_listings(calendar: DataFrame) -> DataFrame:
    """Count open nights and estimate distinct bookable listings over a cube of city and month.

    Subtotals and the grand total merge the city-month sketches, so no listing is double-counted.
    """
    open_nights = nights_with_valid_key(calendar).where("available")
    sketches = open_nights.groupBy("city", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("nights"),
        F.hll_sketch_agg("listing_id", _HLL_PRECISION).alias("listings"),
    )
    level = F.get(
        F.lit(["city_month", "city", "month", "all"]), F.grouping_id().cast("int")
    )
    totals = sketches.cube("city", "month").agg(
        level.alias("level"),
        F.sum("nights").alias("open_nights"),
        F.hll_sketch_estimate(F.hll_union_agg("listings")).alias("listing_estimate"),
    )
    return totals.select("level", "city", "month", "open_nights", "listing_estimate")


def sample_listings(
    listings: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly 1 / ``downsample_factor`` of the listings in each (city, room type) stratum, rounded up.

    Listings with the lowest seeded hash are selected, so the sample does not depend on storage order.
    """
    deduped = materialize(
        distinct_listings(listings, room_type=normalize_room_type("room_type"))
    )
    hashed = deduped.withColumn("ticket", F.xxhash64(F.lit(seed), "city", "id"))
    block = F.shiftright("ticket", _SAMPLE_BLOCK_SHIFT)
    sample_size = F.ceil(F.col("group_size") / downsample_factor)
    ranked = with_preceding_count(
        hashed, ["city", "room_type"], block, ["ticket", "id"]
    )
    return ranked.where(F.col("rows_before") < sample_size).select(
        "city",
        "id",
        "room_type",
        "price",
        F.col("group_size").alias("stratum_size"),
        sample_size.alias("sample_size"),
    )
