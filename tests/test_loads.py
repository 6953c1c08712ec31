"""Test end-to-end loads: stored output, run records, failure handling and recovery."""

import json
import time
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from stayscope.plans import queries
from stayscope.plans.full_load import FullLoad
from stayscope.plans.loads import load_city, rebuild_warehouse
from stayscope.plans.run_records import (
    read_run_log,
    record_run,
    with_timing,
    write_run_records,
)
from stayscope.session import folders_listed_per_core
from stayscope.sources.files import save_file
from stayscope.sources.landed import Snapshot, read_table, read_tables
from tests.support import assert_same_rows, collect_sorted_rows
from tests.tasks import recorded_tasks
from tests.towns import read_towns

DISCOVERY_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_run_records(out_dir: Path) -> list[dict]:
    return [
        json.loads(path.read_bytes())
        for path in sorted(out_dir.glob("runs/run_*.json"))
    ]


def test_land_snapshot_counts_records_for_each_valid_city(spark, sample_dir):
    expected = [
        (
            town.city,
            *(
                len(file.records) if town.sound and file.verdict == "ok" else 0
                for file in town.all_files
            ),
        )
        for town in read_towns(sample_dir)
    ]
    assert_same_rows(
        queries.land_snapshot(spark, sample_dir).drop("status", "error", "warning"),
        expected,
    )


def test_city_load_records_and_reraises_unexpected_error(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr("stayscope.plans.loads.concurrently", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        load_city(Snapshot.read(spark, awkward_dir), "007", str(tmp_path))
    ((city,),) = (record["cities"] for record in read_run_records(tmp_path))
    assert city["status"] == "failed" and "disk full" in city["error"]


@pytest.mark.parametrize(("city", "mode"), [("Nowhere", "append"), ("007", "merge")])
def test_city_load_rejects_invalid_arguments_before_writing(
    spark, awkward_dir, tmp_path, city, mode
):
    with pytest.raises(ValueError):
        load_city(Snapshot.read(spark, awkward_dir), city, str(tmp_path), mode)
    assert not list(tmp_path.iterdir())


def test_run_records_accumulate_even_when_runs_start_in_same_second(
    spark, awkward_dir, tmp_path
):
    log_df = read_table(spark, awkward_dir, "run_log")
    is_early_run = F.day("run_start") < 10
    for batch_df in (log_df.where(is_early_run), log_df.where(~is_early_run)):
        write_run_records(batch_df, f"{tmp_path}/runs")
    records = read_run_records(tmp_path)
    assert len(records) == 24
    assert len(list(tmp_path.glob("runs/run_20260308T020000_*.json"))) == 2
    for record in records:
        assert record["cities"] == sorted(
            record["cities"], key=lambda city: city["source_ord"]
        )
        assert all(
            ("error" in city) == (city.get("status") == "failed")
            for city in record["cities"]
        )
    expected_df = log_df.distinct().withColumn(
        "run_end", F.expr("max(run_end) OVER (PARTITION BY run_start)")
    )
    assert collect_sorted_rows(
        read_run_log(spark, f"{tmp_path}/runs"), *log_df.columns
    ) == collect_sorted_rows(expected_df)


def test_full_load_tracks_failures_and_duration_per_city(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def save_with_delay(uri, chunks):
        time.sleep(1.5 if "/Slow/" in uri else 0)
        return save_file(uri, chunks)

    monkeypatch.setattr("stayscope.sources.files.save_file", save_with_delay)
    manifest_df, store_df = read_tables(
        spark, awkward_dir, "town_manifest", "town_files"
    )
    files = manifest_df.where(F.col("city") == "Sound + well").first().files
    # Dummy URL signature for this test.
    signature = "?sig=" + "x" * 300
    signed_files = [(file.file_key, file.url + signature) for file in files if file.url]
    city_files = {
        "Signed": signed_files,
        "n" * 250: files,
        "n" * 300: files,
        "Slow": files,
        "Quick": files,
    }
    manifest_df = spark.createDataFrame(
        [(city, i, city_files[city]) for i, city in enumerate(city_files)],
        manifest_df.schema,
    )
    store_df = store_df.union(
        store_df.withColumn("url", F.concat("url", F.lit(signature)))
    )

    report = (
        FullLoad(manifest_df, str(tmp_path), store_df)
        .run()
        .orderBy("source_ord")
        .collect()
    )
    assert [row.status for row in report] == ["failed"] * 3 + [
        "success"
    ] * 2 and "too long" in report[0].error
    assert report[3].night_rows > 0 and report[3].dropped_listings > 0
    (record,) = read_run_records(tmp_path)
    slow_seconds, quick_seconds = (
        city["duration_seconds"] for city in record["cities"][3:]
    )
    assert slow_seconds >= 4.5 > quick_seconds


def test_large_run_record_is_written_one_city_at_a_time(spark, tmp_path):
    status_df = spark.range(200_000).selectExpr(
        "id AS source_ord", "string(id) AS city", "'success' AS status"
    )
    status_df = status_df.withColumn("error", F.lit(""))
    record_run(
        with_timing(status_df, datetime.now()), datetime.now(), f"{tmp_path}/runs"
    )
    (record,), (file,) = read_run_records(tmp_path), tmp_path.glob("runs/*")
    assert (
        [city["source_ord"] for city in record["cities"]]
        == list(range(record["success_count"]))
        != []
    )
    assert max(map(len, file.read_text().splitlines())) < 300


def test_full_load_does_not_launch_a_task_per_existing_city_partition(
    spark, awkward_dir, tmp_path, with_settings
):
    with_settings({DISCOVERY_PARALLELISM_KEY: 1})
    spark.conf.unset(DISCOVERY_PARALLELISM_KEY)
    num_cities = 500
    for city in range(num_cities):
        (tmp_path / f"out/warehouse/fact_availability/city={city}").mkdir(parents=True)
    manifest_df, store_df = read_tables(
        spark, awkward_dir, "town_manifest", "town_files"
    )
    with recorded_tasks(spark, tmp_path) as task_metrics:
        FullLoad(manifest_df, f"{tmp_path}/out", store_df.limit(0)).run()
    assert len(task_metrics) < num_cities
    assert spark.conf.get(DISCOVERY_PARALLELISM_KEY, None) is None


def test_explicit_partition_discovery_parallelism_is_preserved(spark, with_settings):
    with_settings({DISCOVERY_PARALLELISM_KEY: 77})
    with folders_listed_per_core(spark):
        assert spark.conf.get(DISCOVERY_PARALLELISM_KEY) == "77"
    assert spark.conf.get(DISCOVERY_PARALLELISM_KEY) == "77"
