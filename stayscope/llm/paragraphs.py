"""Find paragraphs that are exact or near duplicates of a paragraph in an earlier document."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.batches import (
    to_list_array,
    map_text_batches,
    records,
    matrix_to_list_array,
)
from stayscope.llm.excerpts import (
    cluster_excerpts,
    extract_excerpts,
    find_colliding_excerpts,
)
from stayscope.llm.minhash import Banding, OnePermutationHasher
from stayscope.llm.words import ShingleSets, Words, rolling_hashes, mix64
from stayscope.operators.keys import first_row
from stayscope.operators.lookups import lookup_table
from stayscope.sources.scratch import frees_scratch, materialize

MAX_SIGNATURE_VALUES = 128
SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "first_id": pa.int64()})

_PARAGRAPHS_SCHEMA = "array<struct<start: int, end: int, wording: bigint, node: binary, size: bigint, bands: array<bigint>>>"


def band_keys(signatures: np.ndarray, banding: Banding) -> np.ndarray:
    keys = np.arange(banding.bands, dtype=np.uint64)
    for row in range(banding.rows):
        keys = mix64(keys + signatures[:, row :: banding.rows])
    return keys.view(np.int64)


def get_line_ranges(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's first word index and word count."""
    ends = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    lengths = np.diff(ends, prepend=0)
    return ends - lengths, lengths


def _compute_paragraph_signatures(
    min_words: int,
    shingle_words: int,
    banding: Banding,
    permutation: OnePermutationHasher,
    texts: list[bytes],
) -> pa.Array:
    words = Words.of(texts)
    line_starts, lengths = get_line_ranges(words)
    line_starts = line_starts[lengths >= min_words]
    lengths = lengths[lengths >= min_words]
    hashes = words.hashes()
    shingle_sets = ShingleSets.of_runs(hashes, line_starts, lengths, shingle_words)
    list_offsets = np.searchsorted(line_starts, words.bounds)
    text_starts = np.repeat(words.offsets[:-1], np.diff(list_offsets))
    paragraphs = records(
        start=(words.starts[line_starts] - text_starts).astype(np.int32),
        end=(words.ends[line_starts + lengths - 1] - text_starts).astype(np.int32),
        wording=rolling_hashes(hashes, line_starts, lengths).view(np.int64),
        node=shingle_sets.digests(),
        size=shingle_sets.sizes,
        bands=matrix_to_list_array(
            band_keys(permutation.minima(shingle_sets)[0], banding)
        ),
    )
    return to_list_array(list_offsets, paragraphs)


@frees_scratch
def repeated_paragraphs(
    texts: DataFrame,
    min_words: int,
    threshold: float,
    shingle_words: int,
    miss_rate: float,
) -> DataFrame:
    """Return the duplicate ``paragraphs`` to remove per affected ``key``: byte ``start`` and ``end``, and ``first_id``.

    ``texts`` must have one ``text`` per ``key``. MinHash LSH finds candidates among lines of at least
    ``min_words`` words, which are linked if their exact Jaccard similarity is at least ``threshold``.
    Each connected component is kept only in the document with the lowest key. ``verbatim`` lists the
    paragraphs that appear word for word under a lower key.
    """
    banding = Banding.tuned(threshold, miss_rate, MAX_SIGNATURE_VALUES)
    signature_fn = partial(
        _compute_paragraph_signatures,
        min_words,
        shingle_words,
        banding,
        OnePermutationHasher(banding.bands * banding.rows),
    )
    paragraphs = materialize(
        texts.select(
            "key", F.inline(map_text_batches(signature_fn, _PARAGRAPHS_SCHEMA))
        )
    )
    candidates = materialize(
        extract_excerpts(
            texts,
            first_row(
                find_colliding_excerpts(paragraphs, "node"), ["node"], ["key", "start"]
            ),
        )
    )
    clusters = cluster_excerpts(candidates, shingle_words, threshold)
    clustered = paragraphs.join(clusters, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    exact_duplicates = find_later_occurrences(paragraphs, "wording").withColumnRenamed(
        "spans", "verbatim"
    )
    return (
        find_later_occurrences(clustered, "root")
        .withColumnRenamed("spans", "paragraphs")
        .join(exact_duplicates, "key", "left")
    )


def find_later_occurrences(occurrences: DataFrame, match_col: str) -> DataFrame:
    """Return the sorted ``spans`` per ``key`` that match a lower key on ``match_col``, each with its ``first_id``."""
    key_ranges = occurrences.groupBy(match_col).agg(
        F.min("key").alias("first"), F.max("key").alias("last")
    )
    shared_values = lookup_table(key_ranges.where("first != last").drop("last"))
    duplicates = occurrences.join(shared_values, match_col).where("key != first")
    span = F.struct("start", "end", F.col("first.doc_id").alias("first_id"))
    return duplicates.groupBy("key").agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
