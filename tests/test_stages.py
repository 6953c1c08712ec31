"""Tests for pipeline stage outputs: per-city CSV files and JSON profiles."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stayscope.plans import stages
from stayscope.sources.city_csv import CityRecords, read_city_csv, write_city_csv
from stayscope.sources.landed import read_listing_records
from tests.support import raw_listings, collect_sorted_rows


def read_city_parts(root: Path, city: str) -> list[list[list[str]]]:
    parts = []
    for path in sorted((root / f"city={city}").glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    return parts


def make_city_records(
    spark, headers: dict[str, list[str]], rows: list[dict]
) -> CityRecords:
    headers_df = spark.createDataFrame(
        headers.items(), "city string, header array<string>"
    )
    return CityRecords(headers_df, raw_listings(spark, rows))


def test_large_city_is_written_as_ordered_part_files_with_headers(spark, tmp_path):
    names = [f' "{i}",\r\n\\' for i in range(95)]
    records = make_city_records(
        spark,
        {"A": ["name", "id"], "B": ["id", "price"]},
        [{"name": name} for name in names],
    )
    write_city_csv(
        CityRecords(records.headers, records.rows.repartition(5)),
        str(tmp_path),
        rows_per_part=8,
    )

    parts = read_city_parts(tmp_path, "A")
    assert [part[0] for part in parts] == [["name", "id"]] * 12
    assert [row[0] for part in parts for row in part[1:]] == names
    assert read_city_parts(tmp_path, "B") == [[["id", "price"]]]
    assert [
        row.name
        for row in read_city_csv(spark, str(tmp_path)).rows.orderBy("row_ord").collect()
    ] == names


def test_overwriting_city_removes_old_rows_and_preserves_other_partitions(
    spark, tmp_path
):
    header = ["id", "price"]
    write_city_csv(
        make_city_records(
            spark, {"A": header, "B": header}, [{}, {}, {}, {"city": "B"}]
        ),
        str(tmp_path),
        1,
    )
    write_city_csv(make_city_records(spark, {"A": header}, []), str(tmp_path))
    assert read_city_parts(tmp_path, "A") == [[header]]
    assert read_city_parts(tmp_path, "B") == [[header, ["3", "$100"]]]


def test_cleaned_and_enriched_files_append_columns_to_city_header(
    spark, awkward_dir, tmp_path
):
    stages.clean_stage(spark, read_listing_records(spark, awkward_dir), str(tmp_path))
    stages.enrich_stage(spark, str(tmp_path))
    sources = {
        row["city"]: row
        for row in pq.read_table(f"{awkward_dir}/city_sources.parquet").to_pylist()
    }
    for city in ("Priceless", "Deserted", "007"):
        (cleaned,), (enriched,) = read_city_parts(
            tmp_path / stages.CLEANED_DATASET, city
        ), read_city_parts(tmp_path / stages.ENRICHED_DATASET, city)
        assert cleaned[0] == [*sources[city]["listings_header"], "is_valid"]
        assert enriched[0][-2:] == ["price_per_bedroom", "days_since_last_review"]
        assert [row[:-2] for row in enriched] == cleaned
        assert (len(cleaned) > 1) == (city == "007")


def test_profile_reports_have_explicit_nulls_exact_integers_and_ordered_samples(
    spark, tmp_path
):
    header = ["name", "id", "license", "bedrooms", "instant_bookable"]
    names = ["b", "N/A", "a", "b", "f", "e", "d", "c"]
    rows = [
        {
            "name": name,
            "id": 2**63 - 1 - (name == "a"),
            "bedrooms": "1.5",
            "instant_bookable": "True",
        }
        for name in names
    ]
    stages.profile_raw(
        make_city_records(spark, {"A": header}, [{"name": "stale"}]), str(tmp_path)
    )
    stages.profile_raw(
        make_city_records(spark, {"A": header, "B": ["id"]}, rows), str(tmp_path)
    )

    report = json.loads((tmp_path / "A_raw_profile.json").read_bytes())
    assert report == {
        "filename": "A_raw",
        "row_count": 8,
        "column_count": 5,
        "duplicate_count": 1,
        "null_rate_pct": {
            "name": 12.5,
            "id": 0,
            "license": 100,
            "bedrooms": 0,
            "instant_bookable": 0,
        },
        "numeric_stats": {
            "id": {"min": 2**63 - 2, "max": 2**63 - 1, "mean": 2.0**63},
            "license": {"min": None, "max": None, "mean": None},
            "bedrooms": {"min": 1.5, "max": 1.5, "mean": 1.5},
        },
        "string_samples": {"name": ["b", "a", "f", "e", "d"]},
    }
    assert list(report["null_rate_pct"]) == header
    empty_report = json.loads((tmp_path / "B_raw_profile.json").read_bytes())
    assert [empty_report[section] for section in list(report)[-3:]] == [
        {"id": None},
        {},
        {"id": []},
    ]


def test_duplicate_detection_respects_column_boundaries(spark, tmp_path):
    pairs = [("x", None), (None, "x"), ("xy", "z"), ("x", "yz"), ("x", "NA")]
    rows = [
        {"id": 1, "name": name, "description": description}
        for name, description in pairs
    ]
    profile = stages.profile_raw(
        make_city_records(spark, {"A": ["id", "name", "description"]}, rows),
        str(tmp_path),
    )
    assert profile.agg(F.max("duplicate_count")).first()[0] == 1


def test_part_files_are_balanced_with_skewed_row_numbers(spark, tmp_path):
    rows = [{"row_ord": row_number} for row_number in (*range(62), 10**15, 2**62)]
    write_city_csv(
        make_city_records(spark, {"A": ["id", "price"]}, rows),
        str(tmp_path),
        rows_per_part=16,
    )
    assert [len(part) - 1 for part in read_city_parts(tmp_path, "A")] == [16] * 4


def test_read_cleaned_only_casts_types_and_logs_skipped_files(spark, tmp_path, caplog):
    city_dir = tmp_path / stages.CLEANED_DATASET / "city=A"
    city_dir.mkdir(parents=True)
    lines = [
        "id,price,room_type,is_valid,name",
        "1,0,Entire home,false,x",
        "2,5.5,tent,true,y",
    ]
    (city_dir / "by hand.csv").write_text("\n".join(lines))
    (city_dir / "notes.txt").write_text("not data")
    df = stages.read_cleaned(
        spark, str(tmp_path), only=["id", "price", "room_type", "is_valid"]
    ).rows
    assert collect_sorted_rows(df.drop("row_ord")) == [
        ("A", 1, 0.0, "Entire home", False),
        ("A", 2, 5.5, "tent", True),
    ]
    assert "notes.txt" in caplog.text


def test_clean_stage_reports_dropped_and_kept_row_counts(spark, tmp_path):
    records = make_city_records(
        spark, {"A": ["id", "price"]}, [{}, {"price": "$0"}, {"price": None}]
    )
    counters = stages.clean_stage(spark, records, str(tmp_path))
    assert collect_sorted_rows(counters, "city", "dropped_rows", "kept_rows") == [
        ("A", 2, 1)
    ]


def test_profile_dataset_uses_declared_schema(spark, tmp_path):
    df = spark.sql(
        """VALUES (9223372036854775807, '01011', DATE '2026-01-02', true, double('nan'), map('a', 1)),
                  (1, 'NA', NULL, NULL, 2.5, NULL), (1, 'NA', NULL, NULL, 2.5, NULL), (3, NULL, NULL, false, 1, NULL)
           AS t(id, `Post code`, city, flag, price, tags)"""
    )
    profile = stages.profile_dataset(df, "typed", str(tmp_path))
    assert collect_sorted_rows(
        profile, "column_name", "kind", "null_rate_pct", "sample_count"
    ) == [
        ("Post code", "text", 25, 2),
        ("city", "other", 75, None),
        ("flag", "other", 50, None),
        ("id", "numeric", 0, None),
        ("price", "numeric", 25, None),
        ("tags", "other", 75, None),
    ]
    report = json.loads((tmp_path / "typed_profile.json").read_bytes())
    assert (
        report["row_count"],
        report["duplicate_count"],
        report["numeric_stats"]["id"]["max"],
    ) == (4, 1, 2**63 - 1)
    assert report["numeric_stats"]["price"] == {"min": 1, "max": 2.5, "mean": 2}
    assert report["string_samples"] == {"Post code": ["01011", "NA"]}
