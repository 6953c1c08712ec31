"""Tests for table write modes, schema enforcement, and recovery from interrupted merges."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stayscope.plans import incremental, star
from stayscope.sources.landed import read_table, read_tables
from stayscope.sources.layers import LayeredTable, keep_latest_layer
from stayscope.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from stayscope.sources.storage import Location
from stayscope.sources.tables import Table
from tests.support import collect_sorted_rows

COLUMNS = {"key": "bigint", "value": "string", "part": "string"}


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), COLUMNS, partition="part")


@pytest.fixture
def batch(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "key bigint, value string, part string"
    )


def test_schema_is_enforced_when_table_is_missing_or_empty(table, batch):
    assert dict(table.read().dtypes) == COLUMNS
    table.append(batch().withColumn("value", F.lit(1)))
    table.append(batch((1, "text", "a")).select("part", "value", "key"))
    assert collect_sorted_rows(table.read()) == [(1, "text", "a")]


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(
    table, batch, with_settings
):
    with_settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.replace(batch((1, "old", "a")))
    table.replace(batch((2, "new", "b")))
    assert collect_sorted_rows(table.read()) == [(2, "new", "b")]


def test_append_new_skips_existing_keys_and_always_inserts_null_keys(table, batch):
    table.replace(batch((1, "old", "a"), (None, "old", "a")))
    for _ in range(2):
        table.append_new(
            batch(*((key, "new", "b") for key in (1, 2, 2, None))), ["key"]
        )
    assert collect_sorted_rows(table.read(), "key", "value") == [
        (1, "old"),
        (2, "new"),
        (2, "new"),
        (None, "new"),
        (None, "new"),
        (None, "old"),
    ]


@pytest.fixture
def layered(spark, tmp_path):
    def merge_layers(df):
        return keep_latest_layer(["key"])(df).dropna(subset="value")

    return LayeredTable(
        spark, str(tmp_path / "layered"), COLUMNS, merge_layers, partition="part"
    )


def get_data_file_mtimes(path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in Path(path).rglob("*.parquet")}


def stop(*_):
    raise InterruptedError


def test_job_count_is_independent_of_number_of_cleared_partitions(spark, table, batch):
    def count_jobs_to_clear(partitions):
        spark.sparkContext.setJobGroup(job_group := f"emptying {len(partitions)}", "")
        table.replace_partitions(
            batch((0, "new", "a")), batch(*((0, None, part) for part in partitions))
        )
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    partition_values = ["b/%: é", *(f"p{i}" for i in range(6))]
    table.replace(
        batch(*((1, "old", part) for part in ("a", "stays", *partition_values)))
    )
    mtimes_before = get_data_file_mtimes(f"{table.path}/part=stays")
    assert count_jobs_to_clear(partition_values[:1]) == count_jobs_to_clear(
        partition_values[1:]
    )
    assert collect_sorted_rows(table.read()) == [(0, "new", "a"), (1, "old", "stays")]
    assert get_data_file_mtimes(f"{table.path}/part=stays") == mtimes_before


def test_merge_upserts_and_deletes_without_rewriting_or_copying_existing_files(
    layered, batch
):
    layered.replace(batch((1, "old", "a"), (2, "old", "b/%: é"), (3, "old", "c")))
    mtimes_before = get_data_file_mtimes(layered.path)
    layered.add(
        batch((1, "new", "a"), (4, "new", "a"), (2, None, "b/%: é")).coalesce(1)
    )
    assert collect_sorted_rows(layered.read()) == [
        (1, "new", "a"),
        (3, "old", "c"),
        (4, "new", "a"),
    ]
    mtimes_after = get_data_file_mtimes(layered.path)
    assert (
        mtimes_before.items() <= mtimes_after.items()
        and len(mtimes_after) == len(mtimes_before) + 2
    )


@pytest.mark.parametrize("step", ["add", "replace"])
@pytest.mark.parametrize(
    ("next_change", "first_value"), [((1, "new", "a"), "new"), ((3, "old", "b"), "old")]
)
def test_interrupted_merge_or_compaction_loses_no_data(
    layered, batch, monkeypatch, step, next_change, first_value
):
    rows = [(1, "old", "a"), (2, "only here", "a"), (3, "old", "b")]
    layered.replace(batch(*rows))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "write_text", stop)
        getattr(layered, step)(batch((1, "new", "a")))
    assert collect_sorted_rows(layered.read()) == rows
    layered.add(batch(next_change))
    assert collect_sorted_rows(layered.read()) == [(1, first_value, "a"), *rows[1:]]


def test_compaction_limits_layer_count_and_preserves_rows(layered, batch, monkeypatch):
    monkeypatch.setattr("stayscope.sources.layers.MIN_LAYERS_TO_COMPACT", 2)
    for i in range(8):
        layered.add(batch((i % 3, None if i == 5 else str(i), "a")))
    assert collect_sorted_rows(layered.read(), "key", "value") == [(0, "6"), (1, "7")]
    assert len(list(Path(layered.path).glob("*/layer=*"))) <= 6


def test_latest_nights_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path, expected_rows
):
    calendar_df, updates_df = read_tables(
        spark, awkward_dir, "raw_calendar", "calendar_updates"
    )
    nights = incremental.LatestNights(spark, str(tmp_path))
    nights.start_from(star.fact_availability(calendar_df))
    for batch_numbers in ([5, 2], [2, 1]):
        nights.load(updates_df.where(F.col("batch_no").isin(batch_numbers)))
    assert collect_sorted_rows(
        nights.table.read().drop("scraped_at", "month")
    ) == expected_rows("upsert_nights")


def test_listing_history_handles_late_arriving_snapshot(
    spark, awkward_dir, tmp_path, expected_rows
):
    updates_df = read_table(spark, awkward_dir, "listing_updates")
    is_late = F.day("snapshot_date") == 8
    history = incremental.ListingHistory(spark, str(tmp_path))
    for batch_df in (
        updates_df.where(~is_late),
        updates_df.where(is_late),
        updates_df.where(is_late),
    ):
        history.load(batch_df)
    assert collect_sorted_rows(history.versions.read()) == expected_rows(
        "listing_history"
    )


@pytest.mark.parametrize(
    "batches", [[(1, 2, 5), (1, 2, 5)], [(1,), (2,), (5,)], [(5,), (1,), (2,), (1,)]]
)
def test_city_refresh_is_independent_of_batching_and_order(
    spark, awkward_dir, tmp_path, expected_rows, batches
):
    listings_df, updates_df = read_tables(
        spark, awkward_dir, "raw_listings", "listing_updates"
    )
    city_listings = incremental.CityListings(spark, str(tmp_path))
    city_listings.start_from(listings_df)
    for batch_numbers in batches:
        city_listings.refresh(updates_df.where(F.col("batch_no").isin(*batch_numbers)))
    assert collect_sorted_rows(city_listings.table.read()) == expected_rows(
        "replace_city_listings"
    )


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (file_uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(get_checkpoint_dir(spark))
    assert not path.exists()


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)
