"""Find multi-line passages that are near-duplicates of lines in an earlier document, however short the lines.

A single changed word makes a short line dissimilar to its original, so lines are compared in blocks: the
smallest windows of consecutive lines that reach the minimum passage length, starting or ending at each
line, plus each whole text. Blocks go through LSH banding and verification like paragraphs. Because they
overlap, a chain of similar blocks can extend into a document's original content. So only the words that
earlier documents have in blocks of the same cluster are removed, along with small edits among them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stayscope.llm.batches import (
    counts_to_offsets,
    to_list_array,
    map_text_batches,
    offsets_to_parent_indices,
    concat_ranges,
    records,
    unpack_values,
)
from stayscope.llm.corpus import ROW_KEY_TYPE
from stayscope.llm.excerpts import (
    cluster_excerpts,
    extract_excerpts,
    find_colliding_excerpts,
)
from stayscope.llm.holders import changes, find_first_occurrences, compare_within_groups
from stayscope.llm.minhash import Banding, OnePermutationHasher
from stayscope.llm.paragraphs import SPAN_TYPE, band_keys, get_line_ranges
from stayscope.llm.words import ShingleSets, Words, rolling_hashes
from stayscope.operators.lookups import lookup_table
from stayscope.sources.scratch import frees_scratch, materialize

# A word can appear in as many blocks as a block has words, so blocks are hashed in batches of about this many words.
_WORDS_PER_BATCH = 200_000

_BLOCKS_SCHEMA = "array<struct<start: int, end: int, node: binary, size: bigint, bands: array<bigint>>>"
_BLOCK_COLUMNS = ("key", "start", "end", "size")
_OVERLAP_SCHEMA = f"key {ROW_KEY_TYPE}, start int, end int, size bigint, first_id bigint, held array<int>, shared int"


def _get_non_empty_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    starts, lengths = get_line_ranges(words)
    return starts[lengths > 0], lengths[lengths > 0]


def _split_into_blocks(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's first word index, in ascending order, and its word count."""
    line_starts, line_lengths = _get_non_empty_lines(words)
    line_ends = line_starts + line_lengths
    text_indices = np.searchsorted(words.bounds, line_starts, side="right") - 1
    forward_starts = line_starts[
        line_starts + min_words <= words.bounds[text_indices + 1]
    ]
    backward_ends = line_ends[line_ends - min_words >= words.bounds[text_indices]]
    eligible_texts = np.flatnonzero(np.diff(words.bounds) >= min_words)
    starts = (
        forward_starts,
        line_starts[
            np.searchsorted(line_starts, backward_ends - min_words, side="right") - 1
        ],
        words.bounds[eligible_texts],
    )
    ends = (
        line_ends[np.searchsorted(line_ends, forward_starts + min_words)],
        backward_ends,
        words.bounds[eligible_texts + 1],
    )
    base = len(words.starts) + 1
    starts, ends = np.divmod(
        np.unique(np.concatenate(starts) * base + np.concatenate(ends)), base
    )
    return starts, ends - starts


class BlockMinHasher:
    """Computes MinHash LSH buckets for text blocks."""

    def __init__(self, min_words: int, shingle_words: int, banding: Banding):
        self.min_words = min_words
        self.shingle_words = shingle_words
        self.banding = banding
        self.permutation = OnePermutationHasher(banding.bands * banding.rows)

    def _sets(
        self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[ShingleSets]:
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(lengths) // _WORDS_PER_BATCH)) + 1
        )
        for batch_starts, batch_lengths in zip(
            np.split(starts, split_points), np.split(lengths, split_points)
        ):
            start = batch_starts.min(initial=len(hashes))
            end = (batch_starts + batch_lengths).max(initial=0)
            yield ShingleSets.of_runs(
                hashes[start:end],
                batch_starts - start,
                batch_lengths,
                self.shingle_words,
            )

    def _bands(
        self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        signature_batches = (
            self.permutation.minima(sets)[0]
            for sets in self._sets(hashes, starts, lengths)
        )
        return np.concatenate(
            [band_keys(signatures, self.banding) for signatures in signature_batches]
        )

    def buckets(self, words: Words, hashes: np.ndarray) -> list[np.ndarray]:
        """Return the LSH buckets of each text's blocks, given its words and their hashes."""
        starts, lengths = _split_into_blocks(words, self.min_words)
        split_points = np.searchsorted(starts, words.bounds[1:-1]) * self.banding.bands
        return np.split(self._bands(hashes, starts, lengths).ravel(), split_points)

    def blocks(self, texts: list[bytes], buckets: list[bytes]) -> pa.Array:
        """Return each text's blocks that hash to any of the packed ``buckets``, listing the matches in ``bands``."""
        words = Words.of(texts)
        hashes, (starts, lengths) = words.hashes(), _split_into_blocks(
            words, self.min_words
        )
        bands = self._bands(hashes, starts, lengths)
        is_match = np.isin(bands, unpack_values(buckets))
        match_counts = is_match.sum(axis=1)
        starts, lengths = starts[match_counts > 0], lengths[match_counts > 0]
        nodes, sizes = zip(
            *(
                (sets.digests(), sets.sizes)
                for sets in self._sets(hashes, starts, lengths)
            )
        )
        offsets = np.searchsorted(starts, words.bounds)
        text_starts = words.offsets[offsets_to_parent_indices(offsets)]
        blocks = records(
            start=(words.starts[starts] - text_starts).astype(np.int32),
            end=(words.ends[starts + lengths - 1] - text_starts).astype(np.int32),
            node=pa.concat_arrays(nodes),
            size=np.concatenate(sizes),
            bands=to_list_array(
                counts_to_offsets(match_counts[match_counts > 0]), bands[is_match]
            ),
        )
        return to_list_array(offsets, blocks)


def _compute_ordered_shingles(width: int, texts: list[bytes]) -> pa.Array:
    words = Words.of(texts)
    counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
    return to_list_array(
        counts_to_offsets(counts),
        rolling_hashes(
            words.hashes(), concat_ranges(words.bounds[:-1], counts), width
        ).view(np.int64),
    )


def _find_overlaps_in_small_clusters(
    width: int, blocks: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the positions and distinct count of any shingles a block shares with a lower key in its cluster."""
    shingles = _compute_ordered_shingles(width, blocks["text"].to_pylist())
    offsets = shingles.offsets.to_numpy()
    row_indices = offsets_to_parent_indices(offsets)
    hashes = shingles.values.to_numpy() ^ blocks["group"].to_numpy()[row_indices]
    first_rows = find_first_occurrences(blocks, row_indices, hashes)
    overlap_indices = np.flatnonzero(first_rows >= 0)
    block_starts = np.flatnonzero(changes(row_indices[overlap_indices]))
    block_offsets = np.append(block_starts, len(overlap_indices))
    shared_counts = [
        np.count_nonzero(changes(np.sort(hashes[overlap_indices[start:end]])))
        for start, end in pairwise(block_offsets)
    ]
    overlapping_blocks = blocks.select(_BLOCK_COLUMNS).take(
        row_indices[overlap_indices[block_starts]]
    )
    first_ids = (
        blocks["key"]
        .field("doc_id")
        .take(np.minimum.reduceat(first_rows[overlap_indices], block_starts))
    )
    positions = to_list_array(
        block_offsets,
        (overlap_indices - offsets[row_indices[overlap_indices]]).astype(np.int32),
    )
    columns = [
        *overlapping_blocks.columns,
        first_ids,
        positions,
        pa.array(shared_counts, pa.int32()),
    ]
    return pa.record_batch(columns, [*_BLOCK_COLUMNS, "first_id", "held", "shared"])


def _find_overlaps_in_large_clusters(width: int, blocks: DataFrame) -> DataFrame:
    """Find the same overlaps as the small-cluster path by shuffling each shingle, which scales to any cluster size."""
    shingles = map_text_batches(
        partial(_compute_ordered_shingles, width), "array<bigint>", text=F.col("text")
    )
    exploded = blocks.select(
        *_BLOCK_COLUMNS, "group", F.posexplode(shingles).alias("place", "shingle")
    )
    exploded = exploded.withColumn("shingle", F.xxhash64("group", "shingle"))
    key_ranges = exploded.groupBy("shingle").agg(
        F.min("key").alias("first"), F.max("key").alias("last")
    )
    duplicates = exploded.join(
        lookup_table(key_ranges.where("first != last").drop("last")), "shingle"
    ).where("key != first")
    return duplicates.groupBy(*_BLOCK_COLUMNS).agg(
        F.min("first")["doc_id"].alias("first_id"),
        F.collect_list("place").alias("held"),
        F.size(F.collect_set("shingle")).alias("shared"),
    )


@frees_scratch
def _near_repeats(
    blocks: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return blocks with at least ``threshold`` of their shingles seen earlier in their cluster, at positions ``held``."""
    excerpts = materialize(
        extract_excerpts(texts, find_colliding_excerpts(blocks, "key"))
    )
    clusters = cluster_excerpts(excerpts, shingle_words, threshold)
    members = clusters.select(
        F.explode(F.array("node", "root")).alias("node"),
        F.xxhash64("root").alias("group"),
    )
    clustered = excerpts.join(lookup_table(members.distinct()), "node").drop(
        "node", "visits"
    )
    strategies = partial(_find_overlaps_in_small_clusters, shingle_words), partial(
        _find_overlaps_in_large_clusters, shingle_words
    )
    overlaps = compare_within_groups(clustered, *strategies, _OVERLAP_SCHEMA)
    return overlaps.where(F.col("shared") / F.col("size") >= threshold).drop(
        "shared", "size"
    )


def _find_duplicate_word_positions(
    line_lengths: np.ndarray, shingle_positions: list[int], min_words: int, width: int
) -> np.ndarray:
    """Return the positions of a block's duplicate words, given its line lengths and shared shingle positions.

    A run of up to ``width`` uncovered words counts as an edit, and a longer run as original content. A line
    with no original content matches in full if at least half of it is covered. In other lines only covered
    words count, and only where they extend a matching line or reach ``min_words`` on their own.
    """
    is_covered = np.zeros(line_lengths.sum(), bool)
    is_covered[np.add.outer(shingle_positions, np.arange(width))] = True
    line_ids = offsets_to_parent_indices(counts_to_offsets(line_lengths))
    gap_ids = np.cumsum(is_covered)
    is_original = ~is_covered & (np.bincount(gap_ids, ~is_covered) > width)[gap_ids]
    in_matching_line = (
        (np.bincount(line_ids, is_original) == 0)
        & (2 * np.bincount(line_ids, is_covered) >= line_lengths)
    )[line_ids]
    segment_ids = np.cumsum(is_original)
    is_duplicate_segment = (np.bincount(segment_ids, in_matching_line) > 0) | (
        np.bincount(segment_ids, is_covered) >= min_words
    )
    return np.flatnonzero(
        in_matching_line | (is_covered & is_duplicate_segment[segment_ids])
    )


def _find_long_duplicate_spans(
    min_words: int, width: int, text: bytes, blocks: list[dict]
) -> list[tuple]:
    """Return the duplicate spans in a text's ``blocks`` that merge into runs of at least ``min_words`` words."""
    words = Words.of([text])
    first_words, line_lengths = _get_non_empty_lines(words)
    line_starts = words.starts[first_words]
    line_offsets = counts_to_offsets(line_lengths)
    in_span = np.zeros(len(words.starts), bool)
    source_indices = np.full(len(words.starts), -1)
    index_by_source_id = {}
    for block in blocks:
        start, end = line_starts.searchsorted([block["start"], block["end"]])
        positions = np.arange(line_offsets[start], line_offsets[end])
        if block["held"] is not None:
            positions = positions[
                _find_duplicate_word_positions(
                    line_lengths[start:end], block["held"], min_words, width
                )
            ]
        if len(positions):
            in_span[positions[0] : positions[-1] + 1] = True
            source_indices[positions] = index_by_source_id.setdefault(
                block["first_id"], len(index_by_source_id)
            )
    run_ids = np.cumsum(~in_span)
    source_indices[np.bincount(run_ids, in_span)[run_ids] < min_words] = -1
    source_ids = list(index_by_source_id)
    word_ranges = pairwise(
        np.flatnonzero(np.diff(source_indices, prepend=-1, append=-1))
    )
    return [
        (words.starts[start], words.ends[end - 1], source_ids[source_indices[start]])
        for start, end in word_ranges
        if source_indices[start] >= 0
    ]


@frees_scratch
def repeated_stretches(
    suspects: DataFrame, signer: BlockMinHasher, threshold: float
) -> DataFrame:
    """Return the ``stretches`` (byte ``start``, ``end``, ``first_id``) to remove for each ``key`` with duplicate blocks.

    ``suspects`` must be materialized, with a unique ``key``, ``text`` and the packed buckets ``shared`` with
    another text. Verification skips blocks that have no bucket collision with another document. Among
    blocks with identical shingle sets, only those of the earliest document are verified.
    """
    min_words = signer.min_words
    shingle_words = signer.shingle_words
    blocks = materialize(
        suspects.select(
            "key",
            F.inline(map_text_batches(signer.blocks, _BLOCKS_SCHEMA, F.col("shared"))),
        )
    )
    key_ranges = blocks.groupBy("node").agg(
        F.min("key").alias("first"), F.max("key").alias("last")
    )
    blocks = blocks.join(
        lookup_table(key_ranges.where("first != last").drop("last")), "node", "left"
    )
    originals = materialize(blocks.where("first IS NULL OR key = first").drop("first"))

    exact_duplicates = blocks.where("key != first").select(
        "key", "start", "end", F.col("first.doc_id").alias("first_id")
    )
    near_duplicates = _near_repeats(originals, suspects, threshold, shingle_words)
    blocks_by_source_desc = F.sort_array(
        F.collect_set(F.struct("first_id", "start", "end", "held")), asc=False
    )
    duplicates = (
        exact_duplicates.unionByName(near_duplicates, allowMissingColumns=True)
        .groupBy("key")
        .agg(blocks_by_source_desc.alias("blocks"))
    )

    def find_spans(texts: list[bytes], blocks_per_text: list[list[dict]]) -> pa.Array:
        spans = map(
            partial(_find_long_duplicate_spans, min_words, shingle_words),
            texts,
            blocks_per_text,
        )
        return pa.array(spans, pa.list_(SPAN_TYPE))

    duplicate_spans = map_text_batches(
        find_spans, from_arrow_type(pa.list_(SPAN_TYPE)), F.col("blocks")
    )
    return suspects.join(duplicates, "key").select(
        "key", duplicate_spans.alias("stretches")
    )
