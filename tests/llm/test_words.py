"""Test vectorised tokenisation, shingling and sketches against pure Python reference results."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayscope.llm.hyperminhash import (
    REGISTERS,
    estimate_jaccard,
    expected_collisions,
    sketch,
)
from stayscope.llm.minhash import Banding, OnePermutationHasher
from stayscope.llm.words import ShingleSets
from tests.llm.corpora import shingles_of


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé\x00  \n\x0b", max_size=30), max_size=5), st.integers(1, 5)
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    shingle_sets = ShingleSets.of([text.encode() for text in texts], width)
    hashed = [
        set(shingle_sets.values[start:end])
        for start, end in itertools.pairwise(shingle_sets.bounds)
    ]
    expected = [shingles_of(text, width) for text in texts]
    assert shingle_sets.sizes.tolist() == list(map(len, expected))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_long_word_hash_depends_on_every_byte():
    words = [b"a" * i + b"b" + b"a" * (40 - i) for i in range(41)]
    assert len(set(ShingleSets.of(words, 1).values)) == len(words)


def make_overlapping_sets(
    num_pairs: int, num_shared: int, num_unique: int
) -> ShingleSets:
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, num_shared + 2 * num_unique), np.uint64
    )
    values = np.sort(
        np.vstack([hashes[:, : num_shared + num_unique], hashes[:, num_unique:]]),
        axis=1,
    )
    return ShingleSets(
        values.ravel(),
        np.ones(values.size),
        np.arange(len(values) + 1) * values.shape[1],
    )


@pytest.mark.parametrize("shared, own", [(6, 1), (60, 10), (3000, 500)])
def test_minhash_match_rate_approximates_jaccard_similarity(shared, own):
    signatures, _ = OnePermutationHasher(76).minima(
        make_overlapping_sets(300, shared, own)
    )
    assert np.mean(signatures[:300] == signatures[300:]) == pytest.approx(
        0.75, abs=0.015
    )


@pytest.mark.parametrize("shared, own", [(60, 10), (6000, 1000)])
def test_hyperminhash_estimates_jaccard_similarity(shared, own):
    registers = sketch(make_overlapping_sets(100, shared, own))
    size = shared + own
    estimates = [
        estimate_jaccard(registers[i], size, registers[[i + 100]], np.array([size]))
        for i in range(100)
    ]
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.min(estimates) > 0.63


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = sketch(make_overlapping_sets(200, 0, 3000))
    observed_collisions = (
        np.mean(registers[:200, None] == registers[None, 200:]) * REGISTERS
    )
    assert observed_collisions == pytest.approx(
        expected_collisions(3000, np.array([3000]))[0], rel=0.1
    )


def test_lsh_banding_is_tuned_to_target_recall():
    banding = Banding.tuned(0.75, 1e-5, 256)
    assert banding == Banding(bands=43, rows=5)
    assert banding.miss_rate(0.75) <= 1e-5 < Banding(42, 5).miss_rate(0.75)
    with pytest.raises(ValueError):
        Banding.tuned(0.01, 1e-9, 16)
