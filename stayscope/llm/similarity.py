"""Resolve LSH band collisions into exact clusters of similar texts, regardless of cluster size.

The first pass compares each candidate with one centre text that it collides with. This takes linear
time and connects most of each cluster. The second pass exhaustively searches buckets that still span
multiple clusters, skipping only pairs that are already connected or ruled out by shingle counts.
The result is the same as verifying every colliding pair.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.batches import (
    counts_to_offsets,
    packed,
    slice_by_bytes,
    concat_ranges,
    unpack_values,
)
from stayscope.llm.corpus import uniform
from stayscope.llm.crowds import prune_hot_buckets
from stayscope.llm.tiles import GROUP_KEY, TileGroup, assign_tile_groups, map_groups
from stayscope.llm.words import ShingleSets
from stayscope.operators.components import connected_components
from stayscope.operators.keys import first_row
from stayscope.operators.lookups import lookup_table
from stayscope.session import concurrently
from stayscope.sources.scratch import materialize

TILE_TEXTS = 256
TILE_SHINGLES = 250_000

_MEMBER_COLUMNS = ("node", "label", "tile", "passive")


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple distinct shingle sets, with the bucket's row count as ``crowd``."""
    bucketed = nodes.select(F.explode("bands").alias("bucket"), "node", "size")
    node_hash = F.hash("node", "bucket")
    buckets = bucketed.groupBy("bucket").agg(
        (F.min(node_hash) != F.max(node_hash)).alias("mixed"),
        F.count("*").alias("crowd"),
    )
    return materialize(
        bucketed.join(
            lookup_table(buckets.where("mixed").drop("mixed")), "bucket"
        ).distinct()
    )


def _build_star_buckets(collisions: DataFrame) -> DataFrame:
    """Build one bucket per centre node, assigning each node to the centre it collides with most often."""
    label, centre = F.col("label"), F.col("centre")
    members = collisions.withColumn("label", F.xxhash64("node"))
    centrality = lookup_table(
        members.groupBy("label").agg((F.sum("crowd") + uniform("label")).alias("reach"))
    )
    centres = (
        members.join(centrality, "label")
        .groupBy("bucket")
        .agg(F.max_by("label", "reach").alias("centre"))
    )
    assignments = (
        members.join(lookup_table(centres), "bucket")
        .groupBy("node", "size", "label")
        .agg(
            F.max(F.when(centre == label, label)).alias("leads"),
            F.mode(F.when(centre != label, centre), deterministic=True).alias(
                "follows"
            ),
        )
    )
    stars = assignments.select(
        "node", "size", "label", F.explode(F.array("leads", "follows")).alias("bucket")
    )
    return stars.where("bucket IS NOT NULL").withColumn(
        "passive", F.col("bucket") != label
    )


def _find_unresolved_buckets(collisions: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return buckets spanning multiple clusters, deduplicated by membership. Mark the largest cluster passive."""
    members = collisions.join(clusters, "node", "left").withColumn(
        "label", F.xxhash64(F.coalesce("root", "node"))
    )
    cluster_stats = members.groupBy("bucket", "label").agg(
        (F.count("*") + uniform("label")).alias("share"),
        F.bit_xor(F.xxhash64("node")).alias("roll"),
    )
    buckets = cluster_stats.groupBy("bucket").agg(
        F.count("*").alias("classes"),
        F.max_by("label", "share").alias("largest"),
        F.bit_xor("roll").alias("roll"),
    )
    distinct = (
        buckets.where("classes > 1")
        .groupBy("roll", "largest")
        .agg(F.min("bucket").alias("bucket"))
    )
    passive = (F.col("label") == F.col("largest")).alias("passive")
    return members.join(lookup_table(distinct), "bucket").select(
        "node", "size", "label", "bucket", passive
    )


def _add_tile_loads(members: DataFrame) -> DataFrame:
    """Materialize the members and add ``load``, the fraction of a tile's capacity that each one uses."""
    load = F.least(
        F.lit(0.5), F.greatest(F.col("size") / TILE_SHINGLES, F.lit(1 / TILE_TEXTS))
    )
    return materialize(members).withColumn("load", load)


def _screen_members(
    screen: Callable[[TileGroup], np.ndarray], group: TileGroup
) -> Iterator[tuple]:
    members = zip(*(group.columns[name] for name in _MEMBER_COLUMNS))
    return (
        (*member, group.bucket, group.left_tile, group.right_tile)
        for member in compress(members, screen(group))
    )


def _shingle_batch(
    shingle_words: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Replace each ``text`` in the batch with its packed shingle set."""
    for chunk in slice_by_bytes(batch["text"]):
        sets = ShingleSets.of(batch["text"][chunk].to_pylist(), shingle_words)
        yield batch[chunk].set_column(
            batch.schema.get_field_index("text"),
            "text",
            packed(sets.bounds, sets.values),
        )


def _find_verified_edges(
    threshold: Fraction, group: TileGroup
) -> Iterator[tuple[bytes, bytes]]:
    """Yield edges whose exact Jaccard similarity meets ``threshold``, skipping pairs that are already connected."""
    nodes = group.columns["node"]
    labels = np.array(group.columns["label"])
    if len(nodes) < 2:
        return
    sizes = np.array([len(packed_set) // 8 for packed_set in group.columns["text"]])
    offsets = counts_to_offsets(sizes)
    unique_shingles, shingle_ids = np.unique(
        unpack_values(group.columns["text"]), return_inverse=True
    )
    shingle_mask = np.zeros(len(unique_shingles), np.int32)
    for row, candidates in group.comparisons():
        candidates = candidates[labels[candidates] != labels[row]]
        if not len(candidates):
            continue
        row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
        shingle_mask[row_shingles] = 1
        hits = shingle_mask[
            shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        shingle_mask[row_shingles] = 0
        intersection_sizes = np.add.reduceat(
            hits, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union_sizes = sizes[row] + sizes[candidates] - intersection_sizes
        for neighbour in candidates[
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        ]:
            if labels[neighbour] != labels[row]:
                labels[labels == labels[neighbour]] = labels[row]
                yield nodes[row], nodes[neighbour]


def cluster_by_similarity(
    nodes: DataFrame,
    fetch_text: Callable[[DataFrame], DataFrame],
    shingle_words: int,
    threshold: float,
    screen: Callable[[TileGroup], np.ndarray] | None = None,
) -> DataFrame:
    """Map each linked ``node`` to the ``root`` of its cluster, omitting roots and unlinked nodes.

    ``nodes`` must be materialized, with one row per text with a non-empty shingle set: the document ``key``,
    the set's digest as ``node``, its ``size`` and its ``bands``. ``fetch_text`` maps a subset of those rows
    to ``node`` and ``text``. If ``screen`` is given, ``fetch_text`` must also return a ``sketch`` column,
    which ``screen`` uses to prefilter each group before the full texts are joined in.
    """
    collisions = _find_bucket_collisions(nodes)
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    find_edges = partial(_find_verified_edges, exact_threshold)
    to_shingles = partial(_shingle_batch, shingle_words)

    def fetch_candidates() -> DataFrame:
        colliding = nodes.join(
            lookup_table(collisions.select("node").distinct()), "node", "left_semi"
        )
        return materialize(
            fetch_text(first_row(colliding.drop("bands"), ["node"], ["key"]))
        )

    candidates, star_groups = concurrently(
        nodes.sparkSession,
        fetch_candidates,
        lambda: assign_tile_groups(_add_tile_loads(_build_star_buckets(collisions))),
    )

    def verify_groups(groups: DataFrame) -> DataFrame:
        if screen:
            with_sketches = groups.join(candidates.select("node", "sketch"), "node")
            groups = map_groups(
                with_sketches,
                partial(_screen_members, screen),
                groups.select(*_MEMBER_COLUMNS, *GROUP_KEY).schema,
            )
        return map_groups(
            groups.join(candidates.select("node", "text"), "node"),
            find_edges,
            "a binary, b binary",
            to_shingles,
        )

    clusters = connected_components(verify_groups(star_groups))
    unresolved = prune_hot_buckets(
        _add_tile_loads(_find_unresolved_buckets(collisions, clusters)),
        candidates,
        shingle_words,
        exact_threshold,
    )
    new_edges = materialize(verify_groups(assign_tile_groups(unresolved)))
    return (
        clusters
        if new_edges.isEmpty()
        else connected_components(new_edges.union(clusters))
    )
