"""A same-listing monthly price index: a two-way fixed-effects regression per city.

Subtracting each listing's mean removes the listing effects. This reduces the normal equations to
a months-by-months system per city, which is aggregated in Spark and solved exactly in a single task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.operators.nights import nights_with_valid_key, filter_priced_nights


def _build_normal_equations(calendar: DataFrame) -> DataFrame:
    """Return one row per city and pair of months that share a listing. Diagonal rows hold the right-hand side."""
    open_nights = filter_priced_nights(
        nights_with_valid_key(calendar).where("available")
    )
    monthly_prices = open_nights.groupBy(
        "city", "listing_id", F.trunc("date", "month").alias("month")
    ).agg(F.log(F.avg("price")).alias("level"))
    listings = monthly_prices.groupBy("city", "listing_id").agg(
        F.sort_array(F.collect_list(F.struct("month", "level"))).alias("cells"),
        F.avg("level").alias("mean"),
    )
    # Listings open in the same months contribute the same terms, so pre-aggregate them before exploding into pairs.
    month_patterns = (
        listings.select(
            "city", F.col("cells.month").alias("months"), "mean", F.inline("cells")
        )
        .groupBy("city", "months", "month")
        .agg(
            F.count("*").alias("listings"),
            F.sum(F.col("level") - F.col("mean")).alias("deviation"),
        )
    )
    terms = month_patterns.withColumn("weight", F.col("listings") / F.size("months"))
    return (
        terms.withColumn("other_month", F.explode("months"))
        .groupBy("city", "month", "other_month")
        .agg(*(F.sum(name).alias(name) for name in ("listings", "weight", "deviation")))
    )


def _connected_to_base_month(adjacency: np.ndarray) -> np.ndarray:
    reachable = adjacency[0]
    while not np.array_equal(expanded := adjacency[reachable].any(axis=0), reachable):
        reachable = expanded
    return reachable


def _solve_city_index(equations: pd.DataFrame) -> pd.DataFrame:
    diagonal = equations[equations["month"] == equations["other_month"]].sort_values(
        "month"
    )
    months = pd.Index(diagonal["month"])
    weights = np.zeros((len(months), len(months)))
    indices = months.get_indexer(equations["month"]), months.get_indexer(
        equations["other_month"]
    )
    weights[indices] = equations["weight"]
    normal_matrix = np.diag(diagonal["listings"].to_numpy()) - weights

    free_idx = np.flatnonzero(_connected_to_base_month(weights > 0))[1:]
    effects = np.full(len(months), np.nan)
    effects[0] = 0.0
    effects[free_idx] = np.linalg.solve(
        normal_matrix[np.ix_(free_idx, free_idx)],
        diagonal["deviation"].to_numpy()[free_idx],
    )
    return diagonal[["city", "month"]].assign(
        listing_count=diagonal["listings"], price_index=100 * np.exp(effects)
    )


def monthly_price_index(calendar: DataFrame) -> DataFrame:
    """Compute each city's monthly price index from the prices of open nights (first month = 100).

    The index controls for changes in the mix of bookable listings. It is null for months that are not
    connected to the base month through shared listings, directly or transitively.
    """
    schema = "city string, month date, listing_count bigint, price_index double"
    return (
        _build_normal_equations(calendar)
        .groupBy("city")
        .applyInPandas(_solve_city_index, schema)
    )
