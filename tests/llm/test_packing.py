"""Test tokenization, the packing plan, and the round trip between documents and packed sequences."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stayscope.llm.pack_plan import (
    integer_partitions,
    plan_sequences,
    solve_pattern_counts,
)
from stayscope.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from stayscope.llm.queries import TOKENIZER
from stayscope.llm.tokens import BulkTokenizer, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, prose
from tests.support import sort_rows

FRAGMENTS = [
    *"aJIst'.,!<=|7 \n\x0b\x1c\x85 ̸̌̇ÉßΣİ中😀",
    "'ll",
    "<|endoftext|>",
    "<|EndOfText|>",
    "The",
]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_bulk_tokenizer_matches_reference_tokenizer(name):
    bulk = BulkTokenizer.from_file(get_tokenizer_path(name))
    reference = Tokenizer.from_file(get_tokenizer_path(name))

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            list(map(unpacked, bulk.encode([text.encode() for text in texts])))
            == expected
        )

    assert_token_ids_match()


def test_enumerates_integer_partitions_of_window():
    assert sorted(integer_partitions(5, 3).tolist()) == [
        [2, 2, 1],
        [3, 1, 1],
        [3, 2, 0],
        [4, 1, 0],
        [5, 0, 0],
    ]


def test_pattern_counts_solve_non_negative_least_squares():
    patterns = integer_partitions(24, 3)
    weights = np.arange(25) / 24
    histogram = np.random.default_rng(0).integers(0, 500, 25)
    matrix = np.array(
        [weights * np.bincount(pattern, minlength=25) for pattern in patterns]
    )
    counts = solve_pattern_counts(patterns, histogram, weights)
    neg_gradient = matrix @ (weights * histogram - counts @ matrix)
    assert (
        counts.min() >= 0
        and neg_gradient.max() < 1e-2
        and np.abs(neg_gradient[counts > 0]).max() < 1e-6
    )


@pytest.mark.parametrize("window", [1, 7, 300, 4096])
@pytest.mark.parametrize("shape", ["typical", "tiny", "just over half", "single"])
def test_plan_packs_every_piece_within_window(window, shape):
    typical_lengths = (
        np.random.default_rng(0).lognormal(np.log(window / 6), 1.1, 50_000).astype(int)
        % window
        + 1
    )
    edge_case_lengths = {
        "tiny": [1] * 9000,
        "just over half": [window // 2 + 1] * 50,
        "single": [window],
    }
    lengths = np.sort(edge_case_lengths.get(shape, typical_lengths))
    plan = plan_sequences(np.bincount(lengths, minlength=window + 1))
    token_counts = np.bincount(
        plan.sequence_of(
            lengths, np.arange(len(lengths)) - np.searchsorted(lengths, lengths)
        ),
        lengths,
    )
    assert (
        len(token_counts) == plan.sequence_count
        and 0 < token_counts.min()
        and token_counts.max() <= window
    )
    if shape == "typical":
        assert (
            token_counts.mean() > 0.99 * window
            and plan.solved_count > plan.sequence_count / 2
        )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *((doc_id, prose(doc_id * 7 % 400, doc_id)) for doc_id in range(200)),
        *EDGE_CASE_ROWS,
    ]
    path = get_tokenizer_path(TOKENIZER)
    packed_df = pack_pieces(
        split_into_pieces(corpus(spark, rows), path, window=256, end_id=2), window=256
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 256, pad_id=9).collect()
    }

    tokenizer = Tokenizer.from_file(path)
    encoded = [
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2])
        for row in rows
    ]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 256])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 256)
    ]
    actual = [
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            unpacked(sequences[row.sequence_id].ids)[row.offset :][: row.length],
        )
        for row in packed_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert sorted(sequences) == list(range(len(sequences)))
    assert (
        sum(row.tokens for row in sequences.values())
        == sum(len(ids) for _, ids in encoded)
        > 254 * len(sequences)
    )
    for row in sequences.values():
        assert unpacked(row.ids)[row.tokens :] == [9] * (
            0 if row.tokens.bit_count() == 1 else 256 - row.tokens
        )


def test_rejects_pieces_longer_than_window(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS start, 9 AS length"), 8)


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("stayscope.llm.tokens.MAX_KNOWN_WORDS", 10)
    path = get_tokenizer_path(TOKENIZER)
    text = prose(500, 0)
    (ids,) = BulkTokenizer.from_file(path).encode([text.encode()])
    assert (
        unpacked(ids)
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )
