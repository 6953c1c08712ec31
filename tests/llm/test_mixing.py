"""Test data mixing: per-source targets, even interleaving and per-document usage."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stayscope.llm.mixing import (
    assign_round_robin_weights,
    golden_ratio_stride,
    plan_mix,
)
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, prose, tokenize
from tests.support import sort_rows, collect_sorted_rows

# The sources contain 100, 6,000, 2,900 and 1,000 words, with weights 5, 2, 1 and 5.
DOC_SIZES_BY_SOURCE = {
    "B": [60, 40, 0],
    "a": [20] * 300,
    "é": [100] * 29,
    None: [50] * 20,
}
ROWS = [
    (1000 * source_index + doc_index, prose(size, doc_index), source)
    for source_index, (source, sizes) in enumerate(DOC_SIZES_BY_SOURCE.items())
    for doc_index, size in enumerate(sizes)
]
TARGETS = {"B": 300, None: 3000, "a": 6700 * 2 / 3, "é": 6700 / 3}


def build_mix_plan(documents):
    return plan_mix(
        documents, assign_round_robin_weights(documents, [5, 2, 1]), block_words=16
    )


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(corpus(spark, ROWS))


def test_redistributes_excess_from_capped_sources(mix):
    usage = mix.usage().collect()
    words_by_source = Counter()
    for row in usage:
        words_by_source[row.source] += row.taken
        assert row.target == pytest.approx(
            TARGETS[row.source]
        ) and row.source_size == sum(DOC_SIZES_BY_SOURCE[row.source])
        assert row.size * (row.target // row.source_size) <= row.taken <= 3 * row.size
    assert len(usage) == len(ROWS) and words_by_source == {
        source: round(target) for source, target in TARGETS.items()
    }


def test_sources_are_interleaved_proportionally(mix):
    words_by_slot, source_by_slot = Counter(), {}
    for piece in sorted(mix.pieces().collect()):
        assert (
            piece.offset == words_by_slot[piece.slot]
            and source_by_slot.setdefault(piece.slot, piece.source) == piece.source
        )
        words_by_slot[piece.slot] += piece.length
    assert list(words_by_slot) == list(range(len(words_by_slot))) and sum(
        words != 16 for words in words_by_slot.values()
    ) <= len(DOC_SIZES_BY_SOURCE)
    for source in DOC_SIZES_BY_SOURCE:
        source_mask = np.array(
            [slot_source == source for slot_source in source_by_slot.values()]
        )
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 4


def test_plan_is_independent_of_row_order_and_partitioning(spark, mix):
    assert collect_sorted_rows(
        build_mix_plan(corpus(spark, ROWS[::-1]).repartition(3)).pieces()
    ) == collect_sorted_rows(mix.pieces())


@pytest.mark.parametrize("slots", [1, 2, 6, 1000, 30_030])
def test_golden_ratio_stride_visits_every_slot_once(slots):
    assert sorted(np.arange(slots) * golden_ratio_stride(slots) % slots) == list(
        range(slots)
    )


def test_handles_edge_case_rows_and_excludes_unweighted_sources(spark):
    documents = corpus(spark, EDGE_CASE_ROWS)
    mix = plan_mix(
        documents,
        spark.createDataFrame(
            pa.table({"source": ["b", None, "a"], "weight": [1.0, 1.0, None]})
        ),
    )
    repeat_counts = [
        3 * (source in ("b", None) and bool(text)) for _, text, source in EDGE_CASE_ROWS
    ]
    expected_usage = [
        (row[0], len(tokenize(row[1])), count * len(tokenize(row[1])))
        for row, count in zip(EDGE_CASE_ROWS, repeat_counts)
    ]
    assert collect_sorted_rows(mix.usage(), "doc_id", "size", "taken") == sort_rows(
        expected_usage
    )
    expected_rows = [
        row for row, count in zip(EDGE_CASE_ROWS, repeat_counts) for _ in range(count)
    ]
    assert collect_sorted_rows(
        mix.apply(documents), "doc_id", "text", "source"
    ) == sort_rows(expected_rows)


def test_heavily_duplicated_row_is_split_across_tasks_and_downsampled(
    spark, monkeypatch
):
    monkeypatch.setattr("stayscope.llm.corpus.REPEATS_PER_TASK", 7)
    documents = corpus(
        spark,
        [(1, "same words", "b")] * 500
        + [(2 + i, "other words", "a") for i in range(200)],
    )
    assert collect_sorted_rows(
        build_mix_plan(documents).apply(documents).groupBy("source").count()
    ) == [("a", 500), ("b", 200)]
