"""Cluster paragraphs or blocks by exact similarity, without replicating a text to each of its LSH buckets.

Excerpts of a duplicated passage are overlapping or adjacent, so the same few texts collide in many
buckets. Each bucket is therefore assigned to a region of one of its documents, and all buckets of a region
are searched together, with one copy of each text. Regions with too many texts for one task fall back
to ``cluster_by_similarity``. Both paths produce the same clusters as verifying every colliding pair.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.holders import changes, compare_within_groups
from stayscope.llm.similarity import cluster_by_similarity
from stayscope.llm.words import ShingleSets
from stayscope.operators.components import connected_components
from stayscope.operators.lookups import lookup_table, filter_by_keys
from stayscope.sources.scratch import frees_scratch, materialize

_REGION_BYTES = 8 << 10

_EXCERPT_COLUMNS = ("key", "start", "end", "size", "node")


def find_colliding_excerpts(parts: DataFrame, distinct_column: str) -> DataFrame:
    """Return excerpts that share a bucket with one that differs in ``distinct_column``, with their ``visits``.

    ``parts`` must be materialized, with ``key``, byte offsets ``start`` and ``end``, and the shingle set's
    ``size``, digest ``node`` and ``bands``. Each entry of ``visits`` is a ``bucket`` and its region id ``group``.
    Buckets with identical members are deduplicated.
    """
    region_id = F.shiftleft(F.xxhash64("key"), 20) + F.floor(
        F.col("start") / _REGION_BYTES
    )
    node_hashes = {
        f"mark_{seed}": F.shiftright(F.xxhash64(F.lit(seed), "node"), 32)
        for seed in range(3)
    }
    hashed = parts.withColumns(
        {"holder": F.xxhash64(distinct_column), "region": region_id, **node_hashes}
    )
    exploded = hashed.withColumn("bucket", F.explode("bands"))
    bucket_stats = exploded.groupBy("bucket").agg(
        (F.min("holder") != F.max("holder")).alias("several"),
        F.struct(*map(F.sum, node_hashes)).alias("roll"),
        F.min("region").alias("group"),
    )
    distinct_buckets = (
        bucket_stats.where("several")
        .groupBy("roll")
        .agg(*(F.min(name).alias(name) for name in ("bucket", "group")))
    )
    collisions = exploded.join(lookup_table(distinct_buckets.drop("roll")), "bucket")
    return collisions.groupBy(*_EXCERPT_COLUMNS).agg(
        F.collect_set(F.struct("group", "bucket")).alias("visits")
    )


def extract_excerpts(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``text`` to each span: bytes ``start`` to ``end`` of the single text with the same ``key``."""
    spans_by_key = spans.groupBy("key").agg(
        F.collect_list(F.struct(*spans.drop("key").columns)).alias("places")
    )
    texts_with_spans = texts.select("key", F.col("text").cast("binary")).join(
        spans_by_key, "key"
    )
    excerpts = F.transform(
        "places",
        lambda span: span.withField(
            "text", F.substr("text", span.start + 1, span.end - span.start)
        ),
    )
    return texts_with_spans.select("key", F.inline(excerpts))


def _to_bitsets(values: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Encode each set ``values[offsets[i]:offsets[i + 1]]`` as a bitset, with one bit per distinct value across all sets."""
    distinct_values, bit_indices = np.unique(
        values[offsets[0] : offsets[-1]], return_inverse=True
    )
    bitsets = []
    for start, end in pairwise((offsets - offsets[0]).tolist()):
        is_present = np.zeros(len(distinct_values), bool)
        is_present[bit_indices[start:end]] = True
        bitsets.append(int.from_bytes(np.packbits(is_present).tobytes()))
    return bitsets


def _find_region_edges(
    threshold: Fraction, bitsets: list[int], bands: list[list[int]]
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over a region's similar colliding rows. Row sets are also bitsets."""
    numerator, denominator = threshold.as_integer_ratio()
    sizes = [shingles.bit_count() for shingles in bitsets]
    bucket_members = defaultdict(int)
    parents = list(range(len(bitsets)))
    components = []
    for row, buckets in enumerate(bands):
        candidates, component = 0, 1 << row
        for bucket in buckets:
            candidates |= bucket_members[bucket]
            bucket_members[bucket] |= component
        while candidates:
            candidate = candidates.bit_length() - 1
            candidates ^= 1 << candidate
            intersection_size = (bitsets[row] & bitsets[candidate]).bit_count()
            if (
                intersection_size * denominator
                >= (sizes[row] + sizes[candidate] - intersection_size) * numerator
            ):
                yield row, candidate
                while parents[candidate] != candidate:
                    candidate = parents[candidate]
                parents[candidate] = row
                component |= components[candidate]
                candidates &= ~component
        components.append(component)


def _find_edges_in_small_regions(
    shingle_words: int, threshold: Fraction, parts: pa.RecordBatch
) -> pa.RecordBatch:
    sets = ShingleSets.of(parts["text"].to_pylist(), shingle_words)
    bands = parts["bands"].to_pylist()
    edges = []
    for start, end in pairwise(
        [*np.flatnonzero(changes(parts["group"].to_numpy())).tolist(), len(parts)]
    ):
        region_edges = _find_region_edges(
            threshold,
            _to_bitsets(sets.values, sets.bounds[start : end + 1]),
            bands[start:end],
        )
        edges += ((start + src, start + dst) for src, dst in region_edges)
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T.copy()
    return pa.record_batch(
        [parts["node"].take(row_indices) for row_indices in endpoints], ["a", "b"]
    )


@frees_scratch
def _links_in_large_regions(
    parts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    excerpts = materialize(parts)

    def fetch_texts(nodes: DataFrame) -> DataFrame:
        return filter_by_keys(
            excerpts.select("node", "text"), nodes.select("node")
        ).dropDuplicates(["node"])

    clusters = cluster_by_similarity(
        excerpts.drop("text", "group"), fetch_texts, shingle_words, threshold
    )
    return clusters.select(F.col("node").alias("a"), F.col("root").alias("b"))


def cluster_excerpts(
    excerpts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Map each connected ``node`` to the ``root`` of its cluster, omitting roots and isolated nodes.

    ``excerpts`` must be materialized ``find_colliding_excerpts`` rows, at least one per node, with their ``text``.
    """
    exploded = excerpts.withColumn("group", F.explode(F.array_distinct("visits.group")))
    bands = F.filter(
        "visits", lambda assignment: assignment["group"] == F.col("group")
    )["bucket"]
    region_excerpts = exploded.select(
        "key", "node", "size", "text", "group", bands.alias("bands")
    )
    small_group_fn = partial(
        _find_edges_in_small_regions,
        shingle_words,
        Fraction(threshold).limit_denominator(1_000_000),
    )
    large_group_fn = partial(
        _links_in_large_regions, shingle_words=shingle_words, threshold=threshold
    )
    return connected_components(
        compare_within_groups(
            region_excerpts, small_group_fn, large_group_fn, "a binary, b binary"
        )
    )
