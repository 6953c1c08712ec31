"""Test that hot bucket pruning avoids quadratic comparisons of templated texts without losing similar pairs."""

import itertools
import random
from fractions import Fraction

import pytest

from stayscope.llm.crowds import prune_hot_buckets
from stayscope.sources.scratch import materialize
from tests.llm.corpora import are_similar, replace_words, prose, shingles_of


def make_templated_texts(template: str, unique_word_counts: list[int]) -> list[str]:
    """Generate texts that share a 90-shingle template, each followed by the given number of unique words."""
    suffixes = (
        " ".join(f"{template}{page}x{word}" for word in range(count))
        for page, count in enumerate(unique_word_counts)
    )
    return [f"{prose(94, template)} {suffix}" for suffix in suffixes]


RNG = random.Random(0)
BUCKETS = {
    "none similar": make_templated_texts("a", [16, 20, 40, 200] * 25),
    "one pair at the threshold": make_templated_texts("b", [15, 15, *[16] * 98]),
    "similar only to the bare template": make_templated_texts(
        "c", [0, *[30] * 50, *[31] * 49]
    ),
    "mixed": [
        replace_words(text, RNG.randrange(3), text)
        for text in make_templated_texts("d", RNG.choices(range(40), k=100))
    ],
    "not crowded": make_templated_texts("e", [200] * 5),
}


@pytest.fixture(scope="module")
def thinned(spark):
    rows = [
        (
            bucket,
            f"{bucket} {index}",
            index,
            len(shingles_of(text)),
            0.1,
            index == 0,
            text,
        )
        for bucket, texts in BUCKETS.items()
        for index, text in enumerate(texts)
    ]
    buckets_df = materialize(
        spark.createDataFrame(
            rows, ["bucket", "node", "label", "size", "load", "passive", "text"]
        )
    )
    remaining_rows = prune_hot_buckets(
        buckets_df.drop("text"), buckets_df.select("node", "text"), 5, Fraction(3, 4)
    ).collect()
    return {
        bucket: {
            row.label: row.passive for row in remaining_rows if row.bucket == bucket
        }
        for bucket in BUCKETS
    }


@pytest.mark.parametrize("bucket", BUCKETS)
def test_pruning_keeps_all_similar_pairs_as_candidates(thinned, bucket):
    shingle_sets = list(map(shingles_of, BUCKETS[bucket]))
    is_passive = thinned[bucket]
    similar_pairs = {
        (a, b)
        for a, b in itertools.combinations(range(len(shingle_sets)), 2)
        if are_similar(shingle_sets[a], shingle_sets[b])
    }
    assert similar_pairs <= {
        (a, b)
        for a, b in itertools.combinations(sorted(is_passive), 2)
        if not (is_passive[a] and is_passive[b])
    }


def test_templated_texts_need_a_linear_number_of_comparisons(thinned):
    assert thinned["none similar"] == {}
    assert thinned["one pair at the threshold"].keys() == {0, 1}
    assert thinned["similar only to the bare template"] == {0: False} | dict.fromkeys(
        range(1, 51), True
    )


def test_small_buckets_are_unchanged(thinned):
    assert thinned["not crowded"] == {index: index == 0 for index in range(5)}
