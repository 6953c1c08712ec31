"""Prune hot LSH buckets filled with texts that share a template but fall below the similarity threshold.

Pairwise comparison in such a bucket is quadratic in its size. Counting shingles is linear, and gives an
upper bound on every similarity in it. A text's shingle is *shared* if it also occurs in a text of another
cluster, and *unique* otherwise. For texts x and y in different clusters and a threshold t:

* Their intersection is at most shared(x) and their union at least size(x) + unique(y). So x has no
  match unless shared(x) >= t * (size(x) + the minimum unique shingle count in the bucket).
* If they are similar, the smaller one shares at least 2t / (1 + t) of its shingles. So two texts
  that both share less need not be compared with each other.

Neither rule introduces false negatives.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.batches import to_list_array, map_text_batches
from stayscope.llm.words import ShingleSets
from stayscope.operators.lookups import broadcast_if_small, lookup_table
from stayscope.sources.scratch import frees_scratch, materialize

# Pairwise search replicates each text once per active tile in its bucket. Above this many tiles, counting shuffles less.
HOT_BUCKET_TILES = 4


def _compute_shingle_sets(shingle_words: int, texts: list[bytes]) -> pa.Array:
    sets = ShingleSets.of(texts, shingle_words)
    return to_list_array(sets.bounds, sets.values.view(np.int64))


@frees_scratch
def _count_shared(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count each ``node``'s shingles that are ``shared`` with another ``label``, omitting nodes with none."""
    shingles = map_text_batches(
        partial(_compute_shingle_sets, shingle_words),
        "array<bigint>",
        text=F.col("text"),
    )
    exploded = materialize(texts).select(
        "node", "label", F.explode(shingles).alias("shingle")
    )
    shared_flags = exploded.groupBy("shingle").agg(
        (F.min("label") != F.max("label")).alias("several")
    )
    shared_shingles = exploded.join(
        lookup_table(shared_flags.where("several").select("shingle")),
        "shingle",
        "left_semi",
    )
    return shared_shingles.groupBy("node").agg(F.count("*").alias("shared"))


def prune_hot_buckets(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Drop the members of hot buckets that cannot match a member of another cluster.

    ``members`` must be materialized, with ``bucket``, ``node``, shingle set ``size``, cluster ``label``,
    ``load`` and ``passive``. ``texts`` maps each ``node`` to its ``text``. If the members that cannot
    match each other outnumber a bucket's passive members, they are marked passive instead.
    """
    active_tiles = (
        members.where(~F.col("passive"))
        .groupBy("bucket")
        .agg(F.sum("load").alias("tiles"))
    )
    hot_buckets = lookup_table(
        active_tiles.where(F.col("tiles") > HOT_BUCKET_TILES).select("bucket")
    )
    if hot_buckets.isEmpty():
        return members

    size, shared = F.col("size"), F.col("shared")
    numerator = threshold.numerator
    denominator = threshold.denominator
    hot_members = members.join(hot_buckets, "bucket", "left_semi")
    shared_counts = _count_shared(
        texts.join(
            lookup_table(hot_members.select("node", "label").distinct()), "node"
        ),
        shingle_words,
    )
    members_with_counts = hot_members.join(
        broadcast_if_small(shared_counts), "node"
    ).where(shared * denominator >= size * numerator)

    has_low_overlap = shared * (denominator + numerator) < size * 2 * numerator
    bucket_stats = members_with_counts.groupBy("bucket").agg(
        F.min(size - shared).alias("fewest_own"),
        (F.count_if(has_low_overlap) > F.count_if("passive")).alias("swap"),
    )
    candidates = members_with_counts.join(lookup_table(bucket_stats), "bucket")
    candidates = candidates.where(
        shared * denominator >= (size + F.col("fewest_own")) * numerator
    )
    candidates = candidates.withColumn(
        "passive", F.when(F.col("swap"), has_low_overlap).otherwise(F.col("passive"))
    )
    return materialize(
        members.join(hot_buckets, "bucket", "left_anti").unionByName(
            candidates.select(members.columns)
        )
    )
