"""Ranks, running maxima and exact quantiles for groups too large to sort in one task.

A window over a whole group shuffles that group to one task. These operators range-partition each
group into blocks, apply the window within each block, and combine the results using one summary
row per block. They read their input twice, so it should be cheap to recompute or materialized.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_BLOCKS_PER_LOG_UNIT = 2048


def magnitude_block(value: Column) -> Column:
    """Return a log-scale block index, non-decreasing in ``value``; a block's relative width is about 0.05%."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BLOCKS_PER_LOG_UNIT)


def _preceding_window(window: WindowSpec, *order_by: Column | str) -> WindowSpec:
    return window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], block_index: Column
) -> tuple[DataFrame, WindowSpec]:
    """Return ``df`` with a ``_block`` struct, a null-safe join key, and a window partitioned by group."""
    with_blocks = df.withColumn("_block", F.struct(*keys, block_index.alias("_index")))
    return with_blocks, Window.partitionBy(*(F.col("_block")[key] for key in keys))


def with_preceding_count(
    df: DataFrame,
    keys: Sequence[str],
    block_index: Column,
    order_by: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Add ``rows_before``, the number of preceding rows in the group by ``order_by``, and ``group_size``.

    ``block_index`` must be non-decreasing in that order. If given, ``weight`` is summed instead of counting rows.
    """
    with_blocks, group_window = _assign_blocks(df, keys, block_index)
    row_count = F.sum(weight) if weight else F.count("*")
    block_counts = with_blocks.groupBy("_block").agg(row_count.alias("_size"))
    block_offsets = block_counts.select(
        "_block",
        F.sum("_size")
        .over(_preceding_window(group_window, "_block._index"))
        .alias("_carried"),
        F.sum("_size").over(group_window).alias("group_size"),
    )
    offset_in_block = row_count.over(
        _preceding_window(Window.partitionBy("_block"), *order_by)
    )
    preceding_count = F.coalesce("_carried", F.lit(0)) + F.coalesce(
        offset_in_block, F.lit(0)
    )
    return (
        with_blocks.join(block_offsets, "_block")
        .withColumn("rows_before", preceding_count)
        .drop("_block", "_carried")
    )


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    block_index: Column,
    order_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add ``max_before``, the maximum of ``value_col`` over the group's preceding rows by ``order_by``.

    ``block_index`` must be non-decreasing in that order.
    """
    with_blocks, group_window = _assign_blocks(df, keys, block_index)
    block_maxima = with_blocks.groupBy("_block").agg(F.max(value_col).alias("_top"))
    preceding_maxima = block_maxima.select(
        "_block",
        F.max("_top")
        .over(_preceding_window(group_window, "_block._index"))
        .alias("_carried"),
    )
    running_max = F.greatest(
        "_carried",
        F.max(value_col).over(
            _preceding_window(Window.partitionBy("_block"), *order_by)
        ),
    )
    return (
        with_blocks.join(preceding_maxima, "_block")
        .withColumn("max_before", running_max)
        .drop("_block", "_carried")
    )


def value_distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct non-null values with their count (``copies``), ``rows_before`` and ``group_size``."""
    value_counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
    )
    return with_preceding_count(
        value_counts,
        keys,
        magnitude_block(F.col(value_col)),
        [value_col],
        weight="copies",
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``group_size``, ``mean`` and the named quantiles for each group with non-null values.

    Quantile q lies at position q * (n - 1) of the sorted values and is interpolated linearly.
    """

    def interpolate_quantile(q: float) -> Column:
        position = (F.col("group_size") - 1) * q
        lower = F.max(
            F.when(F.col("rows_before") <= F.floor(position), F.col(value_col))
        )
        upper = F.max(
            F.when(F.col("rows_before") <= F.ceil(position), F.col(value_col))
        )
        return F.when(lower == upper, lower).otherwise(
            lower + (upper - lower) * F.max(position % 1)
        )

    return (
        value_distribution(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("group_size"),
            (F.sum(F.col(value_col) * F.col("copies")) / F.sum("copies")).alias("mean"),
            *(interpolate_quantile(q).alias(name) for name, q in quantiles.items()),
        )
    )
