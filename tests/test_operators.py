"""Tests for the shared operators against Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayscope.operators import day_sets
from stayscope.operators.components import connected_components
from stayscope.operators.keys import (
    first_row,
    deduplicate_by_source_priority,
    new_keys_only,
    find_duplicate_candidates,
    without_keys,
)
from stayscope.operators.listings import (
    clean_listings,
    enrich_listings,
    resolve_drifted_columns,
)
from stayscope.operators.ordered import (
    with_preceding_count,
    exact_quantiles,
    max_before,
)
from stayscope.sources.landed import read_table
from tests.support import assert_same_rows, raw_listings, collect_sorted_rows

NIGHTS_SCHEMA = "listing_id bigint, date date, source_ord bigint"
KEY_COLUMNS = ["listing_id", "date"]


def generate_nights(seed, count):
    rng = random.Random(seed)
    dates = [None, *(date(1969, 10, 1) + timedelta(day) for day in range(200))]
    return [
        (rng.choice([None, 1, 1, 1, 2, 3]), rng.choice(dates), rng.randrange(4))
        for _ in range(count)
    ]


def test_deduplicate_by_source_priority_matches_sequential_load(spark):
    rows, expected = generate_nights(1, 1500), []
    for source in range(4):
        existing_keys = {row[:2] for row in expected if None not in row}
        expected += [
            row for row in rows if row[2] == source and row[:2] not in existing_keys
        ]
    assert_same_rows(
        deduplicate_by_source_priority(
            spark.createDataFrame(rows, NIGHTS_SCHEMA), KEY_COLUMNS
        ),
        expected,
    )


@pytest.mark.parametrize("anti_join", [new_keys_only, without_keys])
def test_anti_joins_preserve_null_keys_and_duplicates(spark, anti_join):
    rows = generate_nights(2, 600)
    existing_rows = generate_nights(3, 400)
    existing_keys = {row[:2] for row in existing_rows if None not in row}
    unmatched_df = anti_join(
        spark.createDataFrame(rows, NIGHTS_SCHEMA),
        spark.createDataFrame(existing_rows, NIGHTS_SCHEMA),
        KEY_COLUMNS,
    )
    assert_same_rows(
        unmatched_df, [row for row in rows if row[:2] not in existing_keys]
    )


def test_duplicate_candidates_include_all_duplicates_and_exclude_most_unique_rows(
    spark,
):
    rows = generate_nights(7, 150) + [(2, date(1970, 1, 1), 0)] * 3
    key_counts = Counter(row[:2] for row in rows if None not in row)
    candidate_counts = Counter(
        collect_sorted_rows(
            find_duplicate_candidates(
                spark.createDataFrame(rows, NIGHTS_SCHEMA), KEY_COLUMNS
            ),
            *KEY_COLUMNS,
        )
    )
    assert all(
        candidate_counts[key] == count for key, count in key_counts.items() if count > 1
    )
    assert {2, 3} <= set(key_counts.values()) and len(candidate_counts) < len(
        key_counts
    ) / 2


def test_day_sets_split_into_consecutive_runs(spark):
    span_start = date(1970, 1, 1) - timedelta(day_sets.SPAN_DAYS)
    runs = [(0, 0), (2, 5), (60, 61), (62, 123), (130, 130)]
    days = [
        (span_start + timedelta(day),)
        for first, last in runs
        for day in range(first, last + 1)
    ]
    spans = day_sets.with_day_bit(spark.createDataFrame(days * 2, "date date")).groupBy(
        "span"
    )
    runs_df = day_sets.split_runs(
        spans.agg(F.bit_or("bit").alias("days")), F.col("days")
    )
    bounds_df = runs_df.select(
        day_sets.first_date(F.col("run")), day_sets.last_date(F.col("run"))
    )
    assert collect_sorted_rows(bounds_df) == [
        tuple(span_start + timedelta(day) for day in run) for run in runs
    ]


def test_first_row_preserves_nulls(spark):
    df = spark.createDataFrame(
        [(1, 2, "later"), (1, 1, None)], "key int, place int, name string"
    )
    assert collect_sorted_rows(first_row(df, ["key"], ["place"])) == [(1, 1, None)]


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(4)
    groups = {
        None: [rng.lognormvariate(0, 3) * rng.choice([-1, 1]) for _ in range(501)],
        "ties": [rng.choice([0.0, -0.0, 1.0, 1.0000001, 1e12]) for _ in range(200)],
        "single": [7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"low": 0.0, "quarter": 0.25, "odd": 0.777, "high": 1.0}
    result = exact_quantiles(
        spark.createDataFrame(rows, "key string, value double"),
        ["key"],
        "value",
        quantiles,
    )
    expected = [
        (
            key,
            len(values),
            np.mean(values),
            *np.quantile(values, list(quantiles.values())),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result, expected)


def test_running_aggregates_carry_across_blocks(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice([None, "a"]), index, rng.choice([None, rng.randrange(index + 1)]))
        for index in range(300)
    ]
    df = spark.createDataFrame(rows, "key string, place int, value int")
    block = F.floor(F.col("place") / 7)
    preceding_values = [
        [row[2] for row in rows[:index] if row[0] == key] for key, index, _ in rows
    ]
    expected_maxima = [
        max((value for value in values if value is not None), default=None)
        for values in preceding_values
    ]

    maxima = max_before(df, ["key"], block, ["place"], "value")
    assert collect_sorted_rows(maxima, "place", "max_before") == list(
        enumerate(expected_maxima)
    )
    counts = with_preceding_count(df, ["key"], block, ["place"])
    assert collect_sorted_rows(counts, "place", "rows_before") == list(
        enumerate(map(len, preceding_values))
    )


@pytest.mark.parametrize("edges_per_task", [20, 10_000])
def test_connected_components_on_path_and_star_graphs(
    spark, with_settings, edges_per_task
):
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_task})
    nodes = random.Random(6).sample(range(2**62, 2**62 + 1000), 300)
    edges = [("chain", a, b) for a, b in zip(nodes, nodes[1:])]
    edges += [("hub", max(nodes), node) for node in nodes[:100]] + [
        ("hub", 1, 1),
        ("hub", 3, 2),
        ("hub", 2, 3),
    ]
    result = connected_components(
        spark.createDataFrame(edges, "key string, a long, b long"),
        ["key"],
        edges_per_task,
    )

    components = defaultdict(set)
    for key, node, root in collect_sorted_rows(result):
        components[key, root] |= {node, root}
    star_nodes = {max(nodes), *nodes[:100]}
    assert components == {
        ("chain", min(nodes)): set(nodes),
        ("hub", min(star_nodes)): star_nodes,
        ("hub", 2): {2, 3},
    }
    assert result.count() == sum(
        len(component) - 1 for component in components.values()
    )


def test_clean_listings_is_idempotent(spark, awkward_dir):
    cleaned_df = clean_listings(read_table(spark, awkward_dir, "raw_listings"))
    assert collect_sorted_rows(clean_listings(cleaned_df)) == collect_sorted_rows(
        cleaned_df
    )


def test_enrichment_handles_studios_null_bedrooms_and_future_reviews(spark):
    rows = [
        {"bedrooms": "0", "last_review": "2026-06-20"},
        {"bedrooms": "3", "last_review": "2026-06-21"},
        {"bedrooms": None, "last_review": "2026-06-10"},
        {"bedrooms": "2", "price": "$100.25"},
    ]
    enriched_df = enrich_listings(
        clean_listings(raw_listings(spark, rows)), date(2026, 6, 20)
    )
    assert collect_sorted_rows(
        enriched_df, "id", "price_per_bedroom", "days_since_last_review"
    ) == [
        (0, 100.0, 0),
        (1, 33.33, -1),
        (2, None, 10),
        (3, 50.12, None),
    ]


def test_fallback_columns_apply_only_when_preferred_column_is_missing(spark):
    listings = raw_listings(
        spark, [{"neighbourhood": "free text", "bathrooms_text": "2 baths"}]
    )
    legacy_schema_df = listings.drop("bathrooms", "neighbourhood_cleansed")
    assert collect_sorted_rows(
        resolve_drifted_columns(listings), "neighbourhood", "bathrooms"
    ) == [(None, None)]
    assert collect_sorted_rows(
        resolve_drifted_columns(legacy_schema_df), "neighbourhood", "bathrooms"
    ) == [("free text", 2.0)]
