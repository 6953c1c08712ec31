"""Tests that Python worker memory usage is bounded regardless of file count or size."""

import pyarrow as pa
from pyspark.sql import functions as F

from stayscope.sources import csv_reader


def test_arrow_batch_size_is_bounded_for_wide_rows(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    wide_df = spark.range(2000, numPartitions=1).select(
        F.repeat(F.sha1(F.col("id").cast("string")), 250)
    )
    assert (
        wide_df.mapInArrow(get_batch_sizes, "size bigint").agg(F.max("size")).first()[0]
        < 4 << 20
    )


def test_small_tables_are_coalesced_into_bounded_batches():
    batch_sizes = [
        len(batch)
        for batch in csv_reader._coalesce_tables(
            pa.table({"name": ["one"]}) for _ in range(1000)
        )
    ]
    assert sum(batch_sizes) == 1000 and max(batch_sizes) < 100


def test_large_file_is_parsed_in_chunks(spark, tmp_path, monkeypatch):
    def check_chunk_size(records, text, defaults):
        if len(text) > 4 << 20:
            raise MemoryError(f"{len(text)} bytes at once")
        return records

    monkeypatch.setattr(csv_reader, "_with_defaults", check_chunk_size)
    csv_path = tmp_path / "large.csv"
    csv_path.write_text(
        "id,note\n" + "".join(f'{i},"two\n{"lines" * 200}"\n' for i in range(1, 10_001))
    )
    parts = spark.createDataFrame(
        [(f"file:{csv_path}", csv_path.stat().st_size, 0)], csv_reader.PART_SCHEMA
    )
    assert (
        csv_reader.read_csv(parts, ["id", "note"])
        .where("id = row_ord AND length(note) = 1004")
        .count()
        == 10_000
    )
