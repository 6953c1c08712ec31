"""Tests that calendar sort and aggregation tasks are sized by row count, not core count, even for small files."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stayscope.catalog import QUERIES
from tests.tasks import recorded_tasks

NIGHT_COUNT = 120_000
PARTITION_COUNT_KEYS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


@pytest.fixture(scope="module")
def long_calendar_dir(awkward_dir, tmp_path_factory):
    data_dir = shutil.copytree(awkward_dir, tmp_path_factory.mktemp("long") / "tables")
    nights = pq.read_table(data_dir / "raw_calendar.parquet")
    repeated = pa.concat_tables([nights] * (NIGHT_COUNT // len(nights) + 1))[
        :NIGHT_COUNT
    ]
    pq.write_table(repeated, data_dir / "raw_calendar.parquet", row_group_size=2000)
    return str(data_dir)


@pytest.fixture
def small_tasks(spark, monkeypatch, with_settings):
    monkeypatch.setattr("stayscope.sources.sizing.ROWS_PER_TASK", NIGHT_COUNT // 16)
    monkeypatch.setattr("stayscope.sources.sizing._UNCOUNTED_BYTES", 0)
    with_settings({"spark.sql.files.openCostInBytes": "1"})
    yield
    for config_key in PARTITION_COUNT_KEYS:
        spark.conf.unset(config_key)


@pytest.mark.parametrize(
    "query",
    [
        "profile_calendar",
    ],
)
def test_tasks_using_execution_memory_are_sized_by_row_count(
    spark, long_calendar_dir, small_tasks, tmp_path, query
):
    with recorded_tasks(spark, tmp_path) as tasks:
        QUERIES[query](spark, long_calendar_dir).write.format("noop").mode(
            "append"
        ).save()
    max_records_read = max(
        task["Input Metrics"]["Records Read"]
        for task in tasks
        if task["Peak Execution Memory"]
    )
    assert 0 < max_records_read < NIGHT_COUNT / 5
