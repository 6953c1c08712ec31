"""Test near-duplicate components and fingerprint links against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stayscope.llm import simhash, similarity
from stayscope.llm.near_dedup import mark_near_duplicates
from stayscope.llm.queries import near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    are_similar,
    find_connected_components,
    corpus,
    replace_words,
    prose,
    shingles_of,
)
from tests.support import sort_rows, collect_sorted_rows


def get_cluster_min_ids(ids: list, labels: list[int]) -> list:
    non_null_pairs = [
        (label, doc_id) for label, doc_id in zip(labels, ids) if doc_id is not None
    ]
    return list(map(dict(sorted(non_null_pairs, reverse=True)).get, labels))


def cluster_by_brute_force(rows: list[tuple]) -> tuple[list[tuple], int]:
    ids = [row[0] for row in rows]
    shingle_sets = [shingles_of(row[1]) for row in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    labels = find_connected_components(
        len(rows),
        (
            pair
            for pair in pairs
            if are_similar(shingle_sets[pair[0]], shingle_sets[pair[1]])
        ),
    )
    return sort_rows(
        zip(ids, map(len, shingle_sets), get_cluster_min_ids(ids, labels))
    ), len(set(labels))


def test_chains_dense_clusters_and_borderline_pairs_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "TILE_TEXTS", 16)
    chain = list(
        itertools.accumulate(
            range(25),
            lambda text, step: replace_words(text, 4, step),
            initial=prose(200, "chain"),
        )
    )
    dense_cluster = [
        replace_words(prose(100, "crowd"), 1 + i % 4, i) for i in range(150)
    ]
    boilerplate = [f"{prose(60, 'shared')} {prose(5 + i % 20, i)}" for i in range(80)]
    borderline = [
        prose(79, "at"),
        prose(104, "at"),
        prose(78, "under"),
        prose(104, "under"),
    ]
    short_texts = [
        "A b",
        "a\n\tB",
        "a b c",
        "É",
        "é",
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
    ]
    texts = [
        *chain,
        *dense_cluster,
        *boilerplate,
        *borderline,
        *short_texts,
        *[dense_cluster[3]] * 40,
        prose(60, "no id"),
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    marked_df = mark_near_duplicates(corpus(spark, rows))
    expected, component_count = cluster_by_brute_force(rows)
    assert (
        collect_sorted_rows(marked_df, "doc_id", "n_shingles", "component_id")
        == expected
    )
    canonical_rows = marked_df.where("kept").distinct().collect()
    assert len(canonical_rows) == component_count and all(
        row.doc_id == row.component_id for row in canonical_rows
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [(*row, row[0] == row[2]) for row in cluster_by_brute_force(rows)[0]]
    assert collect_sorted_rows(near_duplicates(spark, sample_dir)) == expected


def test_fingerprints_reflect_full_text_similarity(spark):
    text = prose(2000, "base")
    variants = [
        text,
        text.upper().replace("Ü", "ü"),
        replace_words(text, 10, 0),
        text[:6000] + prose(1000, "end"),
    ]
    documents = corpus(
        spark, [*enumerate([*variants, prose(2000, 1)]), *EDGE_CASE_ROWS]
    )
    documents = documents.withColumn("fingerprint", simhash.simhash(F.col("text")))
    base_fingerprint = documents.where("doc_id = 0").first().fingerprint
    rows = documents.select(
        "doc_id",
        "fingerprint",
        simhash.hamming_similarity(F.col("fingerprint"), F.lit(base_fingerprint)),
    ).collect()
    scores = {doc_id: score for doc_id, _, score in rows}
    assert scores[0] == scores[1] == 1 and scores[2] > 0.9 > scores[3] > scores[
        4
    ] == pytest.approx(0.5, abs=0.15)
    assert all(
        score
        == 1 - (int(fingerprint, 16) ^ int(base_fingerprint, 16)).bit_count() / 128
        for _, fingerprint, score in rows
    )
    assert {
        fingerprint for doc_id, fingerprint, _ in rows if doc_id in (9001, 9002, 9003)
    } == {"0" * 32}


@pytest.mark.parametrize("radius, key_blocks", [(6, 2), (4, 1)])
def test_block_tables_find_all_fingerprints_within_hamming_radius(
    spark, monkeypatch, radius, key_blocks
):
    monkeypatch.setattr(simhash, "TILE_FINGERPRINTS", 16)
    rng = random.Random(0)
    centres = [rng.getrandbits(128) for _ in range(30)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(128), rng.randint(0, 7)))
        for _ in range(300)
    )
    fingerprints = [
        rng.choice(centres[: rng.choice([1, 30])]) ^ mask for mask in flip_masks
    ]
    ids = [None, 5, *range(2, len(fingerprints))]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(300), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    degrees = Counter(itertools.chain.from_iterable(edges))
    cluster_ids = get_cluster_min_ids(ids, find_connected_components(300, edges))
    expected = [
        *zip(ids, (degrees[node] for node in range(300)), cluster_ids),
        (-1, 0, -1),
    ]

    table = pa.table(
        {
            "doc_id": [*ids, -1],
            "fingerprint": [*(f"{value:032x}" for value in fingerprints), None],
        }
    )
    fingerprints_df = spark.createDataFrame(table).withColumns(
        dict.fromkeys(["node", "n_links", "row"], F.lit("extra"))
    )
    linked_df = simhash.link_fingerprints(fingerprints_df, radius, key_blocks)
    assert collect_sorted_rows(linked_df, "doc_id", "n_links", "class_id") == sort_rows(
        expected
    )


def test_empty_input_produces_no_links(spark):
    fingerprints_df = corpus(spark, []).withColumn(
        "fingerprint", simhash.simhash(F.col("text"))
    )
    assert (
        simhash.link_fingerprints(fingerprints_df)
        .select("n_links", "class_id")
        .collect()
        == []
    )
