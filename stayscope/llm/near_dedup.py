"""Find near-duplicate documents with HyperMinHash.

A single scan reduces each text to a 512-byte sketch. LSH banding over the registers generates
candidate pairs, and the collision-corrected Jaccard estimate filters out those far below the
threshold. The rest are verified against their full shingle sets, compared as 64-bit hashes.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.llm.batches import map_text_batches, records
from stayscope.llm.corpus import row_key, text_or_empty, resample_documents
from stayscope.llm.hyperminhash import (
    REGISTER_BYTES,
    REGISTERS,
    estimate_jaccard,
    sketch,
)
from stayscope.llm.minhash import Banding
from stayscope.llm.similarity import cluster_by_similarity
from stayscope.llm.tiles import TileGroup
from stayscope.llm.words import ShingleSets
from stayscope.operators.lookups import lookup_table
from stayscope.sources.scratch import frees_scratch, materialize

# A pair is pruned without verification only if its estimate is this many standard errors below the threshold.
_SAFETY_MARGIN = 4.5


def _compute_sketches(shingle_words: int, texts: list[bytes]) -> pa.Array:
    shingle_sets = ShingleSets.of(texts, shingle_words)
    serialized = pa.array(
        [registers.tobytes() for registers in sketch(shingle_sets)], pa.binary()
    )
    return records(
        node=shingle_sets.digests(), size=shingle_sets.sizes, sketch=serialized
    )


def _band_keys(banding: Banding) -> Column:
    band_bytes = banding.rows * REGISTER_BYTES
    bands = (
        F.substring("sketch", index * band_bytes + 1, band_bytes)
        for index in range(banding.bands)
    )
    return F.array(
        *(F.xxhash64(F.lit(index), band) for index, band in enumerate(bands))
    )


def _has_candidate_match(threshold: float, group: TileGroup) -> np.ndarray:
    min_estimate = (
        threshold
        - _SAFETY_MARGIN * math.sqrt(threshold * (1 - threshold) / REGISTERS)
        - 1 / REGISTERS
    )
    registers = np.frombuffer(b"".join(group.columns["sketch"]), np.uint16).reshape(
        -1, REGISTERS
    )
    sizes = np.array(group.columns["size"])
    labels = np.array(group.columns["label"])
    has_match = np.zeros(len(sizes), bool)
    for row, candidates in group.comparisons():
        candidates = candidates[labels[candidates] != labels[row]]
        matches = candidates[
            estimate_jaccard(
                registers[row], sizes[row], registers[candidates], sizes[candidates]
            )
            >= min_estimate
        ]
        if len(matches):
            has_match[row] = has_match[matches] = True
    return has_match


@frees_scratch
def mark_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the row ``key``.

    Text is split on ASCII whitespace, with A to Z lowercased. Documents are linked if the Jaccard
    similarity of their shingle sets is at least ``threshold``. The LSH false negative rate is about
    ``miss_rate`` at the threshold and much lower above it. Each connected component is identified
    by its smallest id, and that row is kept.

    A text shorter than a shingle counts as one shingle. Texts without words are never linked. Null
    ids sort last, and if different texts in a component share the smallest id, only one is kept.
    Duplicate rows get the same result.
    """
    sketches = map_text_batches(
        partial(_compute_sketches, shingle_words),
        "struct<node: binary, size: bigint, sketch: binary>",
    )
    doc_sketches = materialize(
        documents.select(row_key().alias("key"), sketches.alias("set")).select(
            "key", "set.*"
        )
    )
    nodes = doc_sketches.where("size > 0").withColumn(
        "bands", _band_keys(Banding.tuned(threshold, miss_rate, REGISTERS))
    )

    def attach_text(candidates: DataFrame) -> DataFrame:
        texts = documents.select(
            row_key().alias("key"), text_or_empty().cast("binary").alias("text")
        )
        node_texts = (
            texts.join(lookup_table(candidates.select("key", "node")), "key")
            .drop("key")
            .dropDuplicates(["node"])
        )
        return node_texts.join(candidates.select("node", "sketch"), "node")

    clusters = cluster_by_similarity(
        nodes,
        attach_text,
        shingle_words,
        threshold,
        partial(_has_candidate_match, threshold),
    )
    root = F.when(F.col("size") > 0, F.coalesce("root", "node"))
    clustered = doc_sketches.join(clusters, "node", "left").select(
        "key", "size", root.alias("root")
    )
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    components = (
        clustered.where("size > 0")
        .groupBy("root")
        .agg(min_key.alias("keeper"), F.count("*").alias("rows"))
    )
    canonical_key = F.coalesce("keeper", "key")
    return clustered.join(
        lookup_table(components.where("rows > 1")), "root", "left"
    ).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("key")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep exactly one row per connected component, choosing the smallest id and preserving all columns."""
    marked_by_key = mark_near_duplicates(documents, threshold, shingle_words).groupBy(
        "key"
    )
    target_counts = marked_by_key.agg(
        F.count("*").alias("rows"), F.max("kept").cast("bigint").alias("times")
    )
    return resample_documents(documents, row_key(), target_counts)
