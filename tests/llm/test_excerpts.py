"""Test that searching a region's LSH buckets together yields the same clusters as verifying every candidate pair."""

import itertools
import random

import pytest

from stayscope.llm.excerpts import (
    cluster_excerpts,
    extract_excerpts,
    find_colliding_excerpts,
)
from stayscope.sources.scratch import materialize
from tests.llm.corpora import are_similar, find_connected_components, shingles_of

PARTS_SCHEMA = (
    "key bigint, start int, end int, size bigint, node binary, bands array<bigint>"
)


@pytest.mark.parametrize("group_rows", [512, 20])
def test_clusters_match_brute_force_in_small_and_large_regions(
    spark, monkeypatch, group_rows
):
    monkeypatch.setattr("stayscope.llm.holders.GROUP_ROWS", group_rows)
    rng = random.Random(0)
    starts = rng.sample(range(300), 120)
    texts = [
        " ".join(f"w{index}" for index in range(start, start + 60)) for start in starts
    ]
    bands = [
        rng.sample(range(start // 100 * 12, start // 100 * 12 + 14), 3)
        for start in starts
    ]
    shingle_sets = list(map(shingles_of, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if set(bands[a]) & set(bands[b])
        and are_similar(shingle_sets[a], shingle_sets[b])
    ]
    roots = find_connected_components(len(texts), edges)
    expected = {node: roots[node] for node in range(len(texts)) if roots[node] != node}
    assert len(set(expected.values())) > 3

    rows = [
        (node, 0, len(text), len(shingle_sets[node]), bytes([node]), bands[node])
        for node, text in enumerate(texts)
    ]
    texts_df = spark.createDataFrame(list(enumerate(texts)), "key bigint, text string")
    excerpts_df = materialize(
        extract_excerpts(
            texts_df,
            find_colliding_excerpts(spark.createDataFrame(rows, PARTS_SCHEMA), "node"),
        )
    )
    assert {
        row.node[0]: row.root[0]
        for row in cluster_excerpts(excerpts_df, 5, 0.75).collect()
    } == expected
