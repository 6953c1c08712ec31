"""Test that key operators shuffle little beyond conflicting rows and return the same results at any input size."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from stayscope.operators.keys import deduplicate_by_source_priority, new_keys_only
from stayscope.sources.scratch import materialize
from tests.support import assert_same_rows
from tests.tasks import recorded_tasks

NIGHTS_SCHEMA = "listing_id bigint, date date, source_ord bigint"
KEY_COLUMNS = ["listing_id", "date"]
LISTINGS, DAYS = 200, 365
BROADCAST_LIMIT_PATCH_TARGET = "stayscope.operators.lookups.MAX_BROADCAST_BYTES"


@pytest.fixture(scope="module")
def year_of_nights(spark):
    columns = (
        f"id DIV {DAYS} AS listing_id",
        f"DATE '2026-01-01' + int(id % {DAYS}) AS date",
        "0L AS source_ord",
    )
    return materialize(spark.range(LISTINGS * DAYS).selectExpr(*columns))


def count_shuffled_rows(task_metrics: list[dict]) -> int:
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


def test_dedup_shuffles_one_row_per_single_source_listing(
    spark, year_of_nights, tmp_path
):
    low_priority_df = year_of_nights.where("listing_id < 2").withColumn(
        "source_ord", F.lit(1)
    )
    with recorded_tasks(spark, tmp_path) as task_metrics:
        assert (
            deduplicate_by_source_priority(
                year_of_nights.union(low_priority_df), KEY_COLUMNS
            ).count()
            == LISTINGS * DAYS
        )
    assert count_shuffled_rows(task_metrics) < 2 * LISTINGS


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_dedup_keeps_null_keys_and_same_source_duplicates_and_ranks_null_source_first(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(BROADCAST_LIMIT_PATCH_TARGET, broadcast_bytes)
    day, next_day = date(2026, 1, 1), date(2026, 1, 2)
    top_priority_rows = [
        (1, day, 0),
        (1, day, 0),
        (1, next_day, 1),
        (2, day, None),
        (3, day, 1),
    ]
    null_key_rows = [(1, None, 0), (1, None, 1), (None, day, 0), (None, day, 1)]
    df = spark.createDataFrame(
        [*top_priority_rows, *null_key_rows, (1, day, 1), (2, day, 0)], NIGHTS_SCHEMA
    )
    assert_same_rows(
        deduplicate_by_source_priority(df, KEY_COLUMNS),
        top_priority_rows + null_key_rows,
    )
    assert deduplicate_by_source_priority(df.limit(0), KEY_COLUMNS).isEmpty()


@pytest.mark.parametrize("stored_listings", [0, 3, LISTINGS - 3, LISTINGS])
def test_new_keys_only_avoids_full_shuffle_when_batch_exceeds_broadcast_limit(
    spark, year_of_nights, tmp_path, monkeypatch, with_settings, stored_listings
):
    monkeypatch.setattr(BROADCAST_LIMIT_PATCH_TARGET, 8000)
    with_settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    missing_row = (1, date(2026, 5, 5), 0)
    edge_case_rows = [
        missing_row,
        (1, None, 0),
        (None, date(2026, 5, 6), 0),
        (None, None, 0),
    ]
    batch_df = year_of_nights.union(
        materialize(spark.createDataFrame(edge_case_rows, NIGHTS_SCHEMA))
    )
    existing_df = batch_df.where(f"ifnull(listing_id, 0) < {stored_listings}")
    existing_df = existing_df.where(
        "NOT (listing_id <=> 1 AND date <=> DATE '2026-05-05')"
    )
    with recorded_tasks(spark, tmp_path) as task_metrics:
        new_df = materialize(new_keys_only(batch_df, existing_df, KEY_COLUMNS))
    assert_same_rows(
        new_df,
        map(
            tuple,
            batch_df.join(materialize(existing_df), KEY_COLUMNS, "left_anti").collect(),
        ),
    )
    assert count_shuffled_rows(task_metrics) < LISTINGS * DAYS / 10
