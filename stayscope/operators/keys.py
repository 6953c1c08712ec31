"""Select, deduplicate and anti-join rows by key without shuffling all of a key's rows to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.operators.day_sets import (
    intersect_days,
    first_date,
    last_date,
    complement_days,
    with_day_bit,
)
from stayscope.operators.lookups import is_broadcast, lookup_table
from stayscope.sources.scratch import materialize


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(agg_func(payload, F.struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def first_row(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, using partial aggregation before the shuffle."""
    return _select_row_per_key(rows, keys, order_by, F.min_by)


def last_row(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``."""
    return _select_row_per_key(rows, keys, order_by, F.max_by)


def deduplicate_updates(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the update with the highest ``update_id`` per key, plus all updates with a null key column."""
    null_key_id = F.when(
        F.array_contains(F.array(*map(F.isnull, keys)), True), F.col("update_id")
    )
    return last_row(
        updates.withColumn("_unkeyed", null_key_id), [*keys, "_unkeyed"], ["update_id"]
    ).drop("_unkeyed")


def top_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col`` if given.

    Spark applies window limits of up to 1,000 within each task before the shuffle, so each task
    shuffles at most ``limit`` rows for a hot key.
    """
    row_number_col = rank_col or "_place"
    ranked = rows.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
    )
    return ranked.where(F.col(row_number_col) <= limit).drop("_place")


def _find_date_key(rows: DataFrame, keys: Sequence[str]) -> str | None:
    return next(
        (name for name, dtype in rows.dtypes if name in keys and dtype == "date"), None
    )


def _pack(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Encode each key as a bucket and a ``bit`` in its mask; return the rows and the bucket key columns.

    If the key includes a date, days in the same span share a bucket. Otherwise each key has its own bucket.
    """
    date_col = _find_date_key(rows, keys)
    if date_col is None:
        return rows.withColumn("bit", F.lit(1)), list(keys)
    return with_day_bit(rows, date_col), [
        *(key for key in keys if key != date_col),
        "span",
    ]


def _build_key_masks(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    packed, bucket_keys = _pack(rows, keys)
    return packed.groupBy(*bucket_keys).agg(F.bit_or("bit").alias("_mask"))


def _anti_join_masks(
    rows: DataFrame, masks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    packed, bucket_keys = _pack(rows, keys)
    is_unmatched = (
        F.coalesce(intersect_days(F.col("bit"), F.col("_mask")), F.lit(0)) == 0
    )
    return (
        packed.join(lookup_table(masks), bucket_keys, "left")
        .where(is_unmatched)
        .select(*rows.columns)
    )


def _anti_join_by_mask_diff(
    rows: DataFrame, offered: DataFrame, masks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Variant of ``_anti_join_masks`` for large inputs, where ``offered`` holds the key masks of ``rows``.

    Compares the masks first, then joins the rows to either the matched or the unmatched days, whichever
    occupy fewer buckets. A new batch has few matched days, and a replayed batch has few unmatched days.
    """
    packed, bucket_keys = _pack(rows, keys)
    has_null_key = F.array_contains(F.array(*map(F.isnull, bucket_keys)), True)
    input_mask = F.col("_own")
    mask = F.col("_mask")
    unmatched_mask = F.col("_free")
    mask_pairs = (
        offered.where(~has_null_key)
        .withColumnRenamed("_mask", "_own")
        .join(masks, bucket_keys, "left")
    )
    mask_diff = materialize(
        mask_pairs.select(
            *bucket_keys,
            intersect_days(input_mask, mask).alias("_mask"),
            intersect_days(input_mask, complement_days(mask)).alias("_free"),
        )
    )
    matched_bucket_count, unmatched_bucket_count = mask_diff.agg(
        F.count_if(mask != 0), F.count_if(unmatched_mask != 0)
    ).first()
    if matched_bucket_count <= unmatched_bucket_count:
        return _anti_join_masks(rows, mask_diff.where(mask != 0).drop("_free"), keys)
    joined = packed.join(
        lookup_table(mask_diff.where(unmatched_mask != 0).drop("_mask")),
        bucket_keys,
        "left",
    )
    return joined.where(
        has_null_key | (intersect_days(F.col("bit"), unmatched_mask) != 0)
    ).select(*rows.columns)


def earlier_source_overlap(
    mask: Column, bucket_keys: Sequence[str], source_col: str
) -> Column:
    """Return the bits of ``mask`` also set by an earlier source. Expects one row per bucket and source."""
    preceding_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(source_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return intersect_days(mask, F.bit_or(mask).over(preceding_window))


def _find_conflict_candidates(
    rows: DataFrame, keys: Sequence[str], source_col: str
) -> DataFrame:
    """Return a superset of the rows whose key appears in multiple sources.

    For keys made of an id and a date, one aggregate per id prunes single-source ids without reading their
    dates. If the shared ids are too large to broadcast, all rows are returned to avoid a shuffle join.
    """
    date_col = _find_date_key(rows, keys)
    id_cols = [key for key in keys if key != date_col]
    if not (date_col and id_cols):
        return rows
    may_conflict = (F.min(source_col) < F.max(source_col)) | F.bool_or(
        F.isnull(source_col)
    )
    shared_ids = lookup_table(
        rows.groupBy(*id_cols)
        .agg(may_conflict.alias("_several"))
        .where("_several")
        .select(*id_cols)
    )
    return (
        rows.join(shared_ids, id_cols, "left_semi")
        if is_broadcast(shared_ids)
        else rows
    )


def deduplicate_by_source_priority(
    rows: DataFrame, keys: Sequence[str], source_col: str = "source_ord"
) -> DataFrame:
    """Keep all rows with the lowest ``source_col`` per key, plus all rows with a null key column.

    Equivalent to loading the sources in order and inserting only new keys from each. The lookup
    contains only keys duplicated by a later source, so few rows, if any, are shuffled.
    """
    source_masks = _build_key_masks(
        _find_conflict_candidates(rows, keys, source_col), [*keys, source_col]
    )
    duplicate_masks = source_masks.withColumn(
        "_mask",
        earlier_source_overlap(
            F.col("_mask"), source_masks.drop(source_col, "_mask").columns, source_col
        ),
    )
    return _anti_join_masks(
        rows, duplicate_masks.where(F.col("_mask") != 0), [*keys, source_col]
    )


def prune_stored_rows(
    batch: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    offered: DataFrame | None = None,
) -> DataFrame:
    """Return the keys of stored rows that may match the batch, pushing its date range down to the scan.

    ``offered`` is an optional precomputed lookup table of the batch's key masks.
    """
    if offered is None:
        offered = lookup_table(_build_key_masks(batch, keys))
    if date_col := _find_date_key(batch, keys):
        min_date, max_date = offered.agg(
            F.min(first_date(F.col("_mask"))), F.max(last_date(F.col("_mask")))
        ).first()
        stored = stored.where(F.col(date_col).between(min_date, max_date))
        if not is_broadcast(offered):
            # The semi-join would shuffle every row, which costs far more than building the extra masks.
            return stored.select(*keys)
    packed, bucket_keys = _pack(stored, keys)
    return packed.join(offered, bucket_keys, "left_semi").select(*keys)


def new_keys_only(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is absent from a much larger table. Null keys never match.

    ``stored`` is read once, eagerly, so it is safe to append to it afterwards.
    """
    batch_masks = lookup_table(_build_key_masks(batch, keys))
    return without_keys(
        batch, prune_stored_rows(batch, stored, keys, batch_masks), keys, batch_masks
    )


def without_keys(
    rows: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    offered: DataFrame | None = None,
) -> DataFrame:
    """Anti-join a large table against a batch on ``keys``. Null keys never match.

    ``offered``, a lookup table of the key masks of ``rows``, can avoid shuffling a large date-keyed input.
    """
    batch_masks = _build_key_masks(batch, keys)
    if offered is None or is_broadcast(offered) or not _find_date_key(rows, keys):
        return _anti_join_masks(rows, batch_masks, keys)
    return _anti_join_by_mask_diff(rows, offered, batch_masks, keys)


def find_duplicate_candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate non-null key, with few false positives; the rest need no grouping.

    A key that occurs an even number of times cancels out of its bucket's XOR. If counting those keys
    twice and the others once does not match the bucket's row count, the whole bucket is kept.
    """
    packed, bucket_keys = _pack(rows, keys)
    present_mask = F.bit_or("bit")
    even_count_mask = intersect_days(present_mask, complement_days(F.bit_xor("bit")))
    counts_match = F.count("*") == F.bit_count(present_mask) + F.bit_count(
        even_count_mask
    )
    candidate_masks = packed.groupBy(*bucket_keys).agg(
        F.when(counts_match, even_count_mask).otherwise(present_mask).alias("_mask")
    )
    candidate_masks = lookup_table(candidate_masks.where(F.col("_mask") != 0))
    join_conditions = [
        *(packed[name] == candidate_masks[name] for name in bucket_keys),
        intersect_days(F.col("bit"), F.col("_mask")) != 0,
    ]
    return packed.join(candidate_masks, join_conditions, "left_semi").select(
        *rows.columns
    )
