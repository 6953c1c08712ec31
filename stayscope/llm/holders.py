"""Find texts that share hashes, without shuffling one row per hash.

A text has about as many hashes as words, so exploding them takes many times the space of the text.
Hashes are therefore shuffled in packed form and compared as arrays once they are co-located.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.batches import packed, unpack_values
from stayscope.operators.lookups import lookup_table

HASHES_AT_ONCE = 1_000_000
# A group with more rows than this, or more than ``HASHES_AT_ONCE`` hashes, is never collected into a single task.
GROUP_ROWS = 512
# Up to this many large groups are split off with an ``isin`` filter on their ids. Above that, a join is used.
MAX_LISTED_GROUPS = 1000

_SHARD_SCHEMA = "shard int, hashes binary, tags binary"


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous one. The first entry is always true."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, byte_count = [], 0
    for batch in batches:
        buffer.append(batch)
        byte_count += batch.nbytes
        if byte_count >= 8 * chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, byte_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_by_label(labels: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Return the distinct labels, followed by each column's values packed per label."""
    order = np.argsort(labels)
    group_starts = np.flatnonzero(changes(labels[order]))
    offsets = np.append(group_starts, len(order))
    return [
        pa.array(labels[order[group_starts]], pa.int32()),
        *(packed(offsets, column[order]) for column in columns),
    ]


def _partition_by_hash(
    shards: int, chunk_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition and pack hashes and their tags so that equal hashes land in the same shard.

    Two occurrences per chunk are enough for that shard to detect a shared hash. To avoid skew from very
    common hashes, the rest are partitioned by tag and emitted twice, so they are still detected as shared.
    """
    for chunk in _chunk_batches(batches, chunk_size):
        hashes = unpack_values(chunk["hashes"].to_pylist())
        tags = np.repeat(
            chunk["tag"].to_numpy(), pc.binary_length(chunk["hashes"]).to_numpy() // 8
        )
        order = np.argsort(hashes)
        overflow_indices = order[2:][hashes[order[2:]] == hashes[order[:-2]]]
        shard_ids = (hashes % shards).astype(np.int32)
        shard_ids[overflow_indices] = tags[overflow_indices] % shards
        columns = (
            np.concatenate([column, column[overflow_indices]])
            for column in (shard_ids, hashes, tags)
        )
        yield pa.record_batch(_pack_by_label(*columns), ["shard", "hashes", "tags"])


def _unpack_shard(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return unpack_values(shard["hashes"].to_pylist()), unpack_values(
        shard["tags"].to_pylist(), np.int32
    )


def _partition_duplicates_by_tag(shards: int, shard: pa.Table) -> pa.Table:
    """Repartition and pack a shard's duplicate hashes and their tags so that equal tags land in the same shard.

    A text's hashes span more shards as the corpus grows, so one row per tag would approach one row per hash.
    """
    hashes, tags = _unpack_shard(shard)
    order = np.argsort(hashes)
    is_run_start = changes(hashes[order])
    duplicate_indices = order[~(is_run_start & np.roll(is_run_start, -1))]
    return pa.table(
        _pack_by_label(
            tags[duplicate_indices] % shards,
            hashes[duplicate_indices],
            tags[duplicate_indices],
        ),
        ["shard", "hashes", "tags"],
    )


def _group_hashes_by_tag(shard: pa.Table) -> pa.Table:
    hashes, tags = _unpack_shard(shard)
    return pa.table(_pack_by_label(tags, hashes), ["tag", "shared"])


def find_shared_hashes(df: DataFrame, shards: int) -> DataFrame:
    """Return each ``tag``'s hashes that are ``shared`` with another row, if any, packed and possibly with duplicates.

    Each input row has a 32-bit ``tag`` and its packed, distinct 64-bit ``hashes``. The hashes are split
    into ``shards`` shards, and a task loads one shard at a time.
    """
    partition_fn = partial(_partition_by_hash, shards, HASHES_AT_ONCE)
    sharded = df.select("tag", "hashes").mapInArrow(partition_fn, _SHARD_SCHEMA)
    duplicates = sharded.groupBy("shard").applyInArrow(
        lambda shard: _partition_duplicates_by_tag(shards, shard), _SHARD_SCHEMA
    )
    return duplicates.groupBy("shard").applyInArrow(
        _group_hashes_by_tag, "tag int, shared binary"
    )


def find_first_occurrences(
    batch: pa.RecordBatch, row_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the first row of ``batch`` with each hash, or -1 if it has the same key. ``row_indices`` must be ascending."""
    order = np.argsort(hashes)
    is_run_start = changes(hashes[order])
    first_rows = np.empty_like(row_indices)
    first_rows[order] = np.minimum.reduceat(
        row_indices[order], np.flatnonzero(is_run_start)
    )[np.cumsum(is_run_start) - 1]
    key_hashes = batch["holder"].to_numpy()
    return np.where(key_hashes[first_rows] == key_hashes[row_indices], -1, first_rows)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no group is split across batches."""
    buffer = []
    for batch in filter(len, batches):
        last_group_start = np.flatnonzero(changes(batch["group"].to_numpy()))[-1]
        if last_group_start or (buffer and buffer[0]["group"][0] != batch["group"][0]):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def compare_within_groups(
    df: DataFrame,
    small_group_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    large_group_fn: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Compare the rows within each ``group``, choosing between two equivalent strategies by group size.

    ``df`` must be materialized, with a ``key``, a ``group`` id and a ``size`` in hashes. ``small_group_fn``
    receives batches of complete small groups, each sorted by key. ``large_group_fn`` receives a DataFrame
    of all rows in large groups.
    """
    is_large = (F.count("*") > GROUP_ROWS) | (F.sum("size") > HASHES_AT_ONCE)
    large_groups = lookup_table(
        df.groupBy("group").agg(is_large.alias("large")).where("large").select("group")
    )
    large_group_ids = [
        row.group for row in large_groups.coalesce(1).take(MAX_LISTED_GROUPS + 1)
    ]
    if len(large_group_ids) <= MAX_LISTED_GROUPS:
        in_large_group = F.col("group").isin(large_group_ids)
        small_group_rows = df.where(~in_large_group)
        large_group_rows = df.where(in_large_group)
    else:
        small_group_rows = df.join(large_groups, "group", "left_anti")
        large_group_rows = df.join(large_groups, "group", "left_semi")
    small_group_rows = (
        small_group_rows.repartition("group")
        .sortWithinPartitions("group", "key")
        .withColumn("holder", F.xxhash64("key"))
    )
    small_group_results = small_group_rows.mapInArrow(
        lambda batches: map(small_group_fn, _align_batches_to_groups(batches)), schema
    )
    return (
        small_group_results.unionByName(large_group_fn(large_group_rows))
        if large_group_ids
        else small_group_results
    )
