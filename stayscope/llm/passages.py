"""Deduplicate passages across documents, keeping the first occurrence of each.

Paragraph-level MinHash removes exact and near-duplicate paragraphs. Applied to blocks of adjacent
lines, it also finds passages that span several short lines. It cannot detect a passage embedded in
the middle of a paragraph, so an exact n-gram match over the full texts follows, which finds every
long shared word sequence.

A single blocking pass selects the texts that share a MinHash bucket or an n-gram anchor with another.
No other text can contain a duplicate or be its source, so the three searches read only these candidates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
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
from stayscope.llm.blocks import BlockMinHasher, repeated_stretches
from stayscope.llm.corpus import ROW_KEY_TYPE, row_key, text_or_empty
from stayscope.llm.holders import (
    changes,
    find_first_occurrences,
    find_shared_hashes,
    compare_within_groups,
)
from stayscope.llm.minhash import Banding
from stayscope.llm.paragraphs import (
    MAX_SIGNATURE_VALUES,
    SPAN_TYPE,
    find_later_occurrences,
    repeated_paragraphs,
)
from stayscope.llm.words import Words, rolling_hashes
from stayscope.operators.lookups import (
    broadcast_if_small,
    lookup_table,
    filter_by_keys,
    short_broadcasts,
)
from stayscope.session import concurrently
from stayscope.sources.scratch import frees_scratch, materialize, short_lived_shuffles

Spans = list[dict] | None

# Bytes of input text per shard. A task compares the buckets and anchors of one shard at a time.
_SHARD_BYTES = 16 << 20

_REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "removed_words": pa.int64(), "removed": pa.list_(SPAN_TYPE)}
)
_SERIES_SCHEMA = "array<struct<group: bigint, size: bigint, run: array<bigint>, start: array<int>, end: array<int>>>"
_DUPLICATE_SPAN_SCHEMA = f"key {ROW_KEY_TYPE}, start int, end int, first_id bigint"


class _AnchoredNgrams:
    """The n-grams of ``length`` words in a batch of texts, each anchored by its minimum shingle hash (minimizer).

    Equal n-grams have equal anchors, and adjacent n-grams usually share one, so there are few distinct anchors.
    Only n-grams fully inside a ``verbatim`` paragraph are skipped: they are removed with it and occur in an earlier text.
    """

    def __init__(self, length: int, texts: list[bytes], verbatim: list[Spans]):
        self.words = Words.of(texts)
        self.hashes = self.words.hashes()
        is_ngram_start = np.zeros(len(self.hashes), bool)
        is_ngram_start[
            concat_ranges(
                self.words.bounds[:-1],
                np.maximum(np.diff(self.words.bounds) - length + 1, 0),
            )
        ] = True
        for offset, spans in zip(self.words.offsets, verbatim):
            for span in spans or ():
                start_word, end_word = self.words.starts.searchsorted(
                    [offset + span["start"], offset + span["end"]]
                )
                is_ngram_start[start_word : end_word - length + 1] = False
        self.firsts = np.flatnonzero(is_ngram_start)
        self.bounds = np.searchsorted(self.firsts, self.words.bounds)
        shingle_size = -(-length // 3)
        min_hashes = rolling_hashes(
            self.hashes,
            np.arange(max(len(self.hashes) - shingle_size + 1, 0)),
            shingle_size,
        )
        window_size = 1
        while step := min(window_size, length - shingle_size + 1 - window_size):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            window_size = window_size + step
        self.anchors = min_hashes[self.firsts].view(np.int64)


def _compute_blocking_keys(signer: BlockMinHasher, texts: list[bytes]) -> pa.Array:
    """Pack each text's distinct buckets and anchors as bytes. Paragraphs are blocks too, so their buckets are included."""
    ngrams = _AnchoredNgrams(signer.min_words, texts, [])
    is_new_anchor = np.append(changes(ngrams.anchors), True)
    is_new_anchor[ngrams.bounds] = True
    anchor_indices = np.flatnonzero(is_new_anchor[:-1])
    anchors = np.split(
        ngrams.anchors[anchor_indices],
        np.searchsorted(anchor_indices, ngrams.bounds[1:-1]),
    )
    blocking_keys = (
        np.sort(np.concatenate(pair))
        for pair in zip(signer.buckets(ngrams.words, ngrams.hashes), anchors)
    )
    return pa.array(
        [keys[changes(keys)].tobytes() for keys in blocking_keys], pa.binary()
    )


@frees_scratch
def _suspects(texts: DataFrame, signer: BlockMinHasher) -> DataFrame:
    """Return one row per text that shares a bucket or anchor with another, with those hashes packed in ``shared``."""
    num_shards = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _SHARD_BYTES + 1
    tagged = texts.withColumn("tag", F.hash("key"))
    hashed = tagged.withColumn(
        "hashes", map_text_batches(partial(_compute_blocking_keys, signer), "binary")
    )
    shared_hashes = materialize(
        find_shared_hashes(
            hashed, max(num_shards, texts.sparkSession.sparkContext.defaultParallelism)
        )
    )
    candidates = filter_by_keys(tagged, shared_hashes.select("tag")).join(
        shared_hashes.hint("merge"), "tag"
    )
    return candidates.dropDuplicates(["tag", "key"]).drop("tag")


def _build_anchored_series(
    length: int, texts: list[bytes], verbatim: list[Spans], anchors: list[bytes]
) -> pa.Array:
    """Group each text's n-grams matching the packed ``anchors`` into series that overlap and share an anchor (``group``)."""
    ngrams = _AnchoredNgrams(length, texts, verbatim)
    is_new_anchor = changes(ngrams.anchors)
    ngram_indices = np.flatnonzero(
        np.isin(ngrams.anchors[is_new_anchor], unpack_values(anchors))[
            np.cumsum(is_new_anchor) - 1
        ]
    )
    bounds = np.searchsorted(ngram_indices, ngrams.bounds)
    start_words = ngrams.firsts[ngram_indices]
    text_indices = offsets_to_parent_indices(bounds)
    starts = (
        ngrams.words.starts[start_words] - ngrams.words.offsets[text_indices]
    ).astype(np.int32)
    ends = (
        ngrams.words.ends[start_words + length - 1] - ngrams.words.offsets[text_indices]
    ).astype(np.int32)
    series_starts = np.flatnonzero(
        changes(text_indices)
        | changes(ngrams.anchors[ngram_indices])
        | (starts > np.roll(ends, 1))
    )
    series_offsets = np.append(series_starts, len(ngram_indices))
    series = records(
        group=ngrams.anchors[ngram_indices[series_starts]],
        size=np.diff(series_offsets),
        run=to_list_array(
            series_offsets,
            rolling_hashes(ngrams.hashes, start_words, length).view(np.int64),
        ),
        start=to_list_array(series_offsets, starts),
        end=to_list_array(series_offsets, ends),
    )
    return to_list_array(np.searchsorted(series_starts, bounds), series)


def _find_duplicates_at_rare_anchors(series: pa.RecordBatch) -> pa.RecordBatch:
    """Return the spans of n-grams that also occur under a lower key.

    Adjacent duplicates in a series are merged into one span, which takes the ``first_id`` of its first n-gram.
    """
    row_indices = offsets_to_parent_indices(
        counts_to_offsets(series["size"].to_numpy())
    )
    hashes, starts, ends = (
        series[name].flatten().to_numpy() for name in ("run", "start", "end")
    )
    first_occurrences = find_first_occurrences(series, row_indices, hashes)
    is_duplicate = first_occurrences >= 0
    is_boundary = changes(row_indices) | changes(is_duplicate)
    first_indices = np.flatnonzero(is_duplicate & is_boundary)
    last_indices = np.flatnonzero(is_duplicate & np.roll(is_boundary, -1))
    keys = series["key"]
    columns = [
        keys.take(row_indices[first_indices]),
        starts[first_indices],
        ends[last_indices],
        keys.field("doc_id").take(first_occurrences[first_indices]),
    ]
    return pa.record_batch(columns, ["key", "start", "end", "first_id"])


def _find_duplicates_at_common_anchors(series: DataFrame) -> DataFrame:
    """Return unmerged duplicate n-gram spans. Shuffles each n-gram, so any number of texts can share an anchor."""
    occurrences = series.select("key", F.inline(F.arrays_zip("run", "start", "end")))
    return find_later_occurrences(occurrences, "run").select("key", F.inline("spans"))


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping spans. Both their starts and their ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > F.get(spans, i - 1).end)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span.end < F.get(spans, i + 1).start),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


@frees_scratch
def _repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return, as ``runs`` per affected ``key``, the spans of n-grams that also occur in an earlier text.

    N-grams inside ``verbatim`` paragraphs are skipped. Only n-grams with an anchor in ``shared`` are hashed and shuffled.
    """
    series_col = map_text_batches(
        partial(_build_anchored_series, length),
        _SERIES_SCHEMA,
        F.col("verbatim"),
        F.col("shared"),
    )
    series = materialize(
        texts.select("key", F.inline(series_col)),
        **{"parquet.enable.dictionary": "false"},
    )
    duplicates = compare_within_groups(
        series,
        _find_duplicates_at_rare_anchors,
        _find_duplicates_at_common_anchors,
        _DUPLICATE_SPAN_SCHEMA,
    )
    spans = duplicates.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end", "first_id"))).alias("spans")
    )
    return spans.select("key", _merge_overlapping_spans(F.col("spans")).alias("runs"))


@frees_scratch
def _repeated_spans(
    texts: DataFrame,
    min_words: int,
    threshold: float,
    shingle_words: int,
    miss_rate: float,
) -> DataFrame:
    """Return the sorted ``spans`` of duplicate paragraphs, multi-line passages and n-grams per affected ``key``."""
    signer = BlockMinHasher(
        min_words,
        shingle_words,
        Banding.tuned(threshold, miss_rate, MAX_SIGNATURE_VALUES),
    )
    candidates = _suspects(texts, signer)
    paragraph_spans, block_spans = concurrently(
        texts.sparkSession,
        partial(
            repeated_paragraphs,
            candidates,
            min_words,
            threshold,
            shingle_words,
            miss_rate,
        ),
        partial(repeated_stretches, candidates, signer, threshold),
    )
    verbatim = broadcast_if_small(paragraph_spans.select("key", "verbatim"))
    ngram_spans = _repeated_runs(candidates.join(verbatim, "key", "left"), min_words)
    sorted_spans = F.sort_array(
        F.flatten(F.array_compact(F.array("paragraphs", "stretches", "runs")))
    ).alias("spans")
    return (
        paragraph_spans.join(block_spans, "key", "full")
        .join(ngram_spans, "key", "full")
        .select("key", sorted_spans)
    )


def _make_spans_disjoint(spans: list[dict]) -> list[dict]:
    """Sort spans by start, longest first on ties, and trim each one's overlap with the preceding spans."""
    trimmed, max_end = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["end"] > max_end:
            trimmed.append(span | {"start": max(span["start"], max_end)})
            max_end = span["end"]
    return trimmed


def _remove_spans(text: bytes, spans: Spans) -> tuple:
    """Remove each span and the whitespace on one side of it.

    Return the cleaned text (None if there are no spans), the number of words removed and the spans in code points.
    """
    if not spans:
        return None, 0, []
    spans = _make_spans_disjoint(spans)
    segments = [text[: spans[0]["start"]]]
    for span, next_start in zip(
        spans, [*(span["start"] for span in spans[1:]), len(text)]
    ):
        segment = text[span["end"] : next_start]
        if segments[-1][-1:] in b"\n":
            segment = segment.lstrip()
        else:
            segments[-1] = segments[-1].rstrip(b" \t")
        segments += [segment] if segment else []
    cleaned = b"".join(segments)
    if spans[-1]["end"] == len(text):
        cleaned = cleaned.rstrip()
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)
    offsets = np.array([(span["start"], span["end"]) for span in spans])
    offsets -= np.searchsorted(continuation_offsets, offsets)
    removed = [(*pair, span["first_id"]) for pair, span in zip(offsets.tolist(), spans)]
    return (
        cleaned.decode(errors="replace"),
        len(text.split()) - len(cleaned.split()),
        removed,
    )


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    threshold: float = 0.75,
    shingle_words: int = 5,
    miss_rate: float = 1e-3,
) -> DataFrame:
    """Remove duplicate passages from each ``text``, and add ``removed_words`` and the ``removed`` spans.

    A paragraph (one line) is removed if it has at least ``min_words`` words and is transitively linked,
    at Jaccard similarity ``threshold`` or higher, to one in an earlier document. LSH banding misses about
    ``miss_rate`` of the pairs exactly at the threshold. Every n-gram of ``min_words`` words that occurs in
    an earlier document is also removed, comparing the full texts. Matching ignores ASCII case.

    Lines of any length are compared the same way in blocks of at least ``min_words`` words. Content that
    a block shares with earlier blocks is removed, including minor edits, if it merges into a passage of
    ``min_words`` words. Isolated boilerplate lines and unique lines inside a duplicate passage are kept.

    Each span has ``start`` and ``end`` in code points of the original text, and ``first_id``, the earliest
    document containing it; spans do not overlap. Documents are ordered by id, nulls first. Passages repeated
    only within one document are kept. Duplicate rows count as one document, and texts with nothing to
    remove, including nulls, are returned unchanged.
    """
    texts = documents.select(row_key().alias("key"), text_or_empty().alias("text"))
    with short_broadcasts(), short_lived_shuffles(documents.sparkSession):
        spans = lookup_table(
            _repeated_spans(texts, min_words, threshold, shingle_words, miss_rate)
        )

    def remove_spans_batch(
        batch_texts: list[bytes], batch_spans: list[Spans]
    ) -> pa.Array:
        return pa.array(
            map(_remove_spans, batch_texts, batch_spans), _REMOVAL_RESULT_TYPE
        )

    text_to_clean = F.when(F.isnotnull("spans"), F.col("row.text"))
    removal_result = map_text_batches(
        remove_spans_batch,
        from_arrow_type(_REMOVAL_RESULT_TYPE),
        F.col("spans"),
        text=text_to_clean,
    )
    rows = documents.drop("removed_words", "removed").select(
        row_key().alias("key"), F.struct("*").alias("row")
    )
    rows = rows.join(spans, "key", "left").select("row", removal_result.alias("cut"))
    rows = rows.withColumn(
        "row", F.col("row").withField("text", F.coalesce("cut.text", "row.text"))
    )
    return rows.select("row.*", "cut.removed_words", "cut.removed")
