"""Test that splitting CSV files preserves their records and validation results."""

import gzip
import random

import pytest
from pyarrow import csv
from pyspark.sql import functions as F

from stayscope.sources.csv_reader import inspect_csv, read_csv, read_header
from stayscope.sources.files import repartition_by_bytes
from stayscope.sources.records import MAX_COLUMNS, header_names
from stayscope.sources.scratch import materialize
from tests.awkward import to_csv_bytes
from tests.support import collect_sorted_rows
from tests.towns import TownFile

# Synthetic values that could be mistaken for field or record boundaries.
EDGE_CASE_FIELDS = [
    "plain",
    '"',
    '""\n""',
    'a,"b"\r\n,c',
    "\n\n",
    "ends in \\",
    " é\U0001f3e1 ",
    "long " * 80,
]


def inspect_csv_contents(spark, data_dir, contents: dict[str, bytes], part_bytes: int):
    for name, content in contents.items():
        (data_dir / name).write_bytes(content)
    files_df = spark.createDataFrame(
        [(name, f"file:{data_dir}/{name}") for name in contents],
        "file string, path string",
    )
    return materialize(inspect_csv(files_df, part_bytes))


def test_large_gzip_file_is_parsed_in_parallel_preserving_record_order(spark, tmp_path):
    rng = random.Random(1)
    records = [[rng.choice(EDGE_CASE_FIELDS), str(number)] for number in range(1, 501)]
    content = b"\xef\xbb\xbf\r\n" + to_csv_bytes(
        [["two\nlines", "number"], *records], "\r\n"
    )
    checks_df = inspect_csv_contents(
        spark, tmp_path, {"large.csv.gz": gzip.compress(content)}, part_bytes=200
    )

    records_df = read_csv(
        checks_df.select(F.inline("parts")), ["two\nlines", "number", "absent"]
    )
    assert collect_sorted_rows(checks_df, "record_count") == [(500,)]
    assert collect_sorted_rows(records_df) == [
        (int(number), text, number, None) for text, number in records
    ]
    assert (
        records_df.select(F.spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )


def test_planner_does_not_broadcast_csv_records(spark, tmp_path, capsys):
    checks_df = inspect_csv_contents(
        spark, tmp_path, {"any.csv": b"key\n1\n"}, part_bytes=200
    )
    large_df = spark.range(10**9).select(F.col("id").cast("string").alias("key"))
    read_csv(checks_df.select(F.inline("parts")), ["key"]).join(
        large_df, "key"
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_aqe_does_not_broadcast_csv_records(spark, tmp_path, capsys, with_settings):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    checks_df = inspect_csv_contents(
        spark, tmp_path, {"any.csv": b"key\n" + b"none\n" * 50_000}, part_bytes=1 << 20
    )
    large_df = spark.range(50_000).select(F.col("id").cast("string").alias("key"))
    joined_df = read_csv(checks_df.select(F.inline("parts")), ["key"]).join(
        large_df, "key"
    )
    assert joined_df.collect() == []
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("part_bytes", [5, 1000])
def test_fuzzed_csv_validation_and_parsing_match_reference_reader(
    spark, tmp_path, part_bytes
):
    # Synthetic, deliberately corrupted files.
    rng = random.Random(2)
    tokens = ["a", "é", ",", '"', '""', "\n", "\r\n", 'x,"y"\n', "x,y\n", 'x"y,\n']
    texts = [
        "left,right\n" + "".join(rng.choices(tokens, k=rng.randrange(7)))
        for _ in range(600)
    ]
    contents = {f"{i}.csv": text.encode() for i, text in enumerate(texts)}
    expected = {
        name: TownFile.read("neighbourhoods.csv", content).records
        for name, content in contents.items()
    }

    valid_df = inspect_csv_contents(spark, tmp_path, contents, part_bytes).where(
        F.col("damage").isNull()
    )
    expected_counts = {
        name: len(records) for name, records in expected.items() if records is not None
    }
    assert (
        dict(collect_sorted_rows(valid_df, "file", "record_count")) == expected_counts
    )
    assert collect_sorted_rows(
        read_csv(valid_df.select("file", F.inline("parts")), ["left", "right"])
    ) == [
        (name, record_number, record["left"], record["right"])
        for name in sorted(expected_counts)
        for record_number, record in enumerate(expected[name], start=1)
    ]


def test_accepts_long_records_and_text_after_closing_quote(spark, tmp_path):
    long_field = 'line, "quoted"\n' * 5000
    valid_csv = (
        to_csv_bytes([["id", "name"], ["1", long_field]], "\n") + b'2,"Cosy" flat\n'
    )
    checks_df = inspect_csv_contents(
        spark,
        tmp_path,
        {"sound.csv": valid_csv, "open.csv": valid_csv[: valid_csv.rindex(b"line")]},
        part_bytes=50,
    )
    assert collect_sorted_rows(checks_df, "file", "damage") == [
        ("open.csv", "a quote stays open"),
        ("sound.csv", None),
    ]
    assert collect_sorted_rows(
        read_csv(checks_df.select(F.inline("parts")), ["name"])
    ) == [(1, long_field), (2, "Cosy flat")]


@pytest.mark.parametrize("files_per_lane", [300, 10_000])
def test_partitions_are_balanced_by_bytes_not_file_count(
    spark, monkeypatch, files_per_lane
):
    monkeypatch.setattr("stayscope.sources.files._FILES_PER_LANE", files_per_lane)
    files_df = spark.range(404).selectExpr(
        "string(id) AS path", "if(id % 101 = 0, 100, 5) AS byte_count"
    )
    partition_sizes = (
        repartition_by_bytes(files_df, task_bytes=400)
        .groupBy(F.spark_partition_id())
        .sum("byte_count")
        .collect()
    )
    assert [total for _, total in partition_sizes] == pytest.approx([400] * 6, abs=100)
    assert sum(total for _, total in partition_sizes) == 2400


def test_rejects_headers_exceeding_max_columns(spark):
    with pytest.raises(ValueError, match="too many for one table"):
        header_names(
            spark.range(MAX_COLUMNS + 1).selectExpr("array(string(id)) AS header")
        )


def test_simple_header_is_read_without_building_arrow_table(tmp_path, monkeypatch):
    monkeypatch.setattr(
        csv, "read_csv", lambda *_: pytest.fail("the header was parsed into a table")
    )
    (tmp_path / "any.csv").write_bytes(b'id,host_id,name\r\n1,2,"Loft"\r\n')
    assert read_header(f"file:{tmp_path}/any.csv") == ["id", "host_id", "name"]


def test_empty_duplicate_and_quoted_column_names_match_pyarrow(tmp_path):
    # Synthetic edge-case headers.
    rng = random.Random(3)
    names = ["id", "id", "", " ", " Host id", "7", "NA", "é", '"a,b"', '"two\nlines"']
    path = tmp_path / "any.csv"
    parse_options = csv.ParseOptions(newlines_in_values=True)
    for _ in range(300):
        header = ",".join(rng.choices(names, k=rng.randint(1, 4))) or ","
        path.write_bytes(
            (
                rng.choice(["", "", "\n", "\ufeff"])
                + header
                + rng.choice(["\n", "\r\n"])
            ).encode()
        )
        assert (
            read_header(f"file:{path}")
            == csv.read_csv(path, parse_options=parse_options).column_names
        )
