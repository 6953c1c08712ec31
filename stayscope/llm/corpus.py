"""Build row keys for a corpus, and drop or replicate its documents by key."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.operators.lookups import lookup_table
from stayscope.operators.ordered import with_preceding_count

# A row with more copies than this is split across several tasks.
REPEATS_PER_TASK = 10_000

ROW_KEY_TYPE = "struct<doc_id: bigint, content: bigint>"

_UNIT = 1 << 53


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key(*extra_columns: str) -> Column:
    """Build a composite key of id and text hash, which distinguishes documents even with null or reused ids.

    Key equality is null-safe, and keys sort by id, nulls first. Only duplicate rows share a key.
    """
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty(), *extra_columns).alias("content"),
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1), so retries and reruns agree."""
    return F.pmod(F.xxhash64(*columns), F.lit(_UNIT)) / _UNIT


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for values too large for double precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def add_shuffled_offsets(
    df: DataFrame, key: str, max_group_size: int, weight: str | None = None
) -> DataFrame:
    """Add ``rows_before``, the count or total ``weight`` of preceding rows in a random ordering of each ``key`` group.

    ``df`` must be materialized, with a hash ``draw`` that sets the order and a unique ``number`` used only as a
    tiebreaker. Each group is bucketed so that no task sorts much more than the square root of its size.
    """
    bucket_count = F.lit(math.isqrt(max_group_size) + 1)
    skewed_draws = (
        df.groupBy("draw")
        .agg((F.count("*") > REPEATS_PER_TASK).alias("crowded"))
        .where("crowded")
    )
    salted_draw = F.when(
        F.col("crowded"), F.struct("draw", F.pmod(F.xxhash64("number"), bucket_count))
    )
    bucket = F.struct(F.pmod("draw", bucket_count), salted_draw)
    return with_preceding_count(
        df.join(lookup_table(skewed_draws), "draw", "left"),
        [key],
        bucket,
        ["draw", "number"],
        weight,
    )


def _replicate_rows(df: DataFrame, copy_count: Column) -> DataFrame:
    return df.select(
        "row", F.explode(F.array_repeat(F.lit(0), copy_count.cast("int")))
    ).select("row.*")


def resample_documents(
    documents: DataFrame, key: Column, target_counts: DataFrame
) -> DataFrame:
    """Drop or replicate documents to match the target counts, preserving all columns.

    ``target_counts`` has one row per ``key``, with its current count ``rows`` and target count ``times``.
    Only keys whose count changes are joined, so a small set of changes avoids shuffling the text.
    """
    changed_counts = lookup_table(
        target_counts.where(F.col("rows") != F.col("times")).select(
            "key", "rows", "times"
        )
    )
    keyed = documents.select(key.alias("key"), F.struct("*").alias("row"))
    copies_per_row = F.coalesce(integer_divide(F.col("times"), F.col("rows")), F.lit(1))
    replicated = _replicate_rows(
        keyed.join(changed_counts, "key", "left"), copies_per_row
    )

    remainders = changed_counts.select(
        "key", (F.col("times") % F.col("rows")).alias("extra")
    ).where("extra > 0")
    if remainders.isEmpty():
        return replicated
    representative_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    representatives = (
        keyed.join(remainders, "key").groupBy("key", "extra").agg(representative_row)
    )
    remaining_copies = F.explode(
        F.sequence("extra", F.lit(1), F.lit(-REPEATS_PER_TASK))
    )
    chunks = representatives.withColumn("left", remaining_copies).repartition(
        "key", "left"
    )
    return replicated.union(
        _replicate_rows(chunks, F.least("left", F.lit(REPEATS_PER_TASK)))
    )
