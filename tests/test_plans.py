"""Tests for query plan properties that affect scalability, and for report ordering."""

import re

import pytest
from pyspark.sql import functions as F

from stayscope.catalog import QUERIES
from stayscope.crosscheck import load_crosscheck_sql
from stayscope.operators.keys import prune_stored_rows
from stayscope.operators.listings import clean_listings, enrich_listings
from stayscope.operators.lookups import broadcast_if_small, lookup_table
from stayscope.operators.nights import NIGHT_KEY, parse_nights
from stayscope.plans import incremental, star
from stayscope.sources.city_csv import list_city_folders
from stayscope.sources.landed import read_table
from stayscope.sources.scratch import materialize
from tests.support import assert_same_rows, raw_calendar, run_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleaning_and_enrichment_avoid_shuffles_and_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        enrich_listings(clean_listings(read_table(spark, sample_dir, "raw_listings")))
    )
    assert not re.search("Exchange|Python|Arrow", plan)


def test_fact_table_is_not_shuffled_when_few_keys_conflict(spark, sample_dir, plan_of):
    assert "hashpartitioning" not in plan_of(
        star.fact_availability(read_table(spark, sample_dir, "raw_calendar"))
    )


def test_only_nights_of_conflicting_listings_are_reparsed(spark, sample_dir, plan_of):
    plan = plan_of(
        star.fact_totals(read_table(spark, sample_dir, "raw_calendar"), "total_nights")
    )
    plan_nodes = re.split(r"^\(\d+\) ", plan, flags=re.MULTILINE)[1:]
    join_index = next(
        index
        for index, node in enumerate(plan_nodes)
        if node.startswith("BroadcastHashJoin")
    )
    assert "RLIKE" not in "".join(plan_nodes[: join_index + 1]) and "RLIKE" in plan


def test_city_folders_are_listed_lazily_in_a_task(spark, tmp_path):
    folders = list_city_folders(spark, str(tmp_path), "city=")
    for name in ("city=a%2Fb", "other"):
        (tmp_path / name).mkdir()
    assert folders.collect() == [("a/b", f"file:{tmp_path}/city=a%2Fb")]


def test_report_prunes_unused_columns(spark, sample_dir, plan_of):
    read_schemas = re.findall(
        "ReadSchema: struct<(.*)>",
        plan_of(QUERIES["occupancy_by_room_type"](spark, sample_dir)),
    )
    assert (
        "source_ord:bigint,listing_id:bigint,date:string,available:string"
        in read_schemas
    )
    assert "source_ord:bigint,id:bigint,room_type:string,price:string" in read_schemas


@pytest.mark.parametrize(
    "name",
    ["nearby_comparables", "profile_string_samples", "top_neighbourhoods_per_city"],
)
def test_top_n_per_group_applies_partial_limit_before_shuffle(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert (
        len(re.findall(r"row_number\(\), \d+, Partial", plan))
        == len(re.findall(r"\(\d+\) Window\n", plan))
        > 0
    )
    assert not re.search("Cartesian|NestedLoop", plan)


@pytest.fixture
def without_broadcasts(with_settings, monkeypatch):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("stayscope.operators.lookups.MAX_BROADCAST_BYTES", -1)


def test_join_with_large_lookup_scans_calendar_once(
    spark, sample_dir, plan_of, without_broadcasts
):
    plan = plan_of(
        star.fact_availability(read_table(spark, sample_dir, "raw_calendar"))
    )
    assert plan.count("raw_calendar.parquet") == 1 and "Broadcast" not in plan


def test_string_samples_are_selected_before_shuffle(
    spark, sample_dir, plan_of, without_broadcasts
):
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)",
        plan_of(QUERIES["profile_string_samples"](spark, sample_dir)),
        re.MULTILINE,
    )
    assert plan_nodes[0] == "Scan" and plan_nodes.index(
        "MapInArrow"
    ) < plan_nodes.index("Exchange")


def test_keyed_append_pushes_down_batch_date_range(
    spark, tmp_path, plan_of, with_settings
):
    with_settings({"spark.sql.maxMetadataStringLength": 1000})
    nights = incremental.InsertOnlyNights(spark, str(tmp_path))
    nights.start_from(parse_nights(raw_calendar(spark, [(1, "2026-01-01", "t", "$1")])))
    batch = parse_nights(
        raw_calendar(
            spark, [(1, day, "t", "$1") for day in ("2026-03-05", "2026-06-07", None)]
        )
    )
    plan = plan_of(prune_stored_rows(batch, nights.table.read(), NIGHT_KEY))
    assert (
        "GreaterThanOrEqual(date,2026-03-05), LessThanOrEqual(date,2026-06-07)" in plan
    )


@pytest.mark.parametrize(
    "store", [lookup_table, lambda df: broadcast_if_small(materialize(df))]
)
def test_large_compressible_arrays_are_not_broadcast(
    spark, plan_of, with_settings, store
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    large_df = spark.range(3000).withColumn("values", F.array_repeat(F.lit(0.0), 1000))
    assert "Broadcast" not in plan_of(spark.range(10).join(store(large_df), "id"))


def test_read_table_preserves_partition_discovery_parallelism(spark, sample_dir):
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    session = spark.newSession()
    session.conf.unset(config_key)
    read_table(session, sample_dir, "city_sources")
    assert session.conf.get(config_key, None) is None


@pytest.mark.parametrize("broadcast_limit", [1 << 20, -1])
def test_skewed_join_key_is_split_across_tasks_regardless_of_lookup_size(
    spark, with_settings, monkeypatch, broadcast_limit
):
    partition_size_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with_settings({f"spark.sql.adaptive.{name}": "1k" for name in partition_size_keys})
    with_settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(
        "stayscope.operators.lookups.MAX_BROADCAST_BYTES", broadcast_limit
    )
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id % 70, 0) AS key", "id AS row"
    )
    joined_df = skewed_df.join(lookup_table(spark.range(70).toDF("key")), "key")
    counts = (
        joined_df.groupBy("key", F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("row"))
        .collect()
    )
    assert (
        sum(group.rows for group in counts) == 40_000
        and max(group.rows for group in counts) <= 5_000
    )


@pytest.mark.parametrize(
    "name",
    [
        "host_portfolios",
        "clean_stage",
        "host_networks",
        "stream_append_nights",
    ],
)
def test_large_cluster_code_paths_return_expected_rows(
    spark, awkward_dir, with_settings, monkeypatch, expected_rows, name
):
    with_settings(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.ansi.enabled": False}
    )
    monkeypatch.setattr("stayscope.sources.tables._MAX_DIRECT_WRITERS", 0)
    monkeypatch.setattr("stayscope.operators.lookups.MAX_BROADCAST_BYTES", -1)
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected_rows(name))


@pytest.mark.parametrize("name", ["price_by_neighbourhood", "occupancy_by_room_type"])
def test_ranked_reports_are_sorted(spark, sample_dir, name):
    _, expected = run_sql(sample_dir, load_crosscheck_sql()[name])
    assert [row[0] for row in QUERIES[name](spark, sample_dir).collect()] == [
        row[0] for row in expected
    ]
