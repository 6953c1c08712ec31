"""Tests that profile sampling reads and returns values from text columns only."""

import re

from stayscope.operators.profiling import profile_with_samples
from stayscope.sources.city_csv import CityRecords
from stayscope.sources.scratch import materialize
from tests.support import collect_sorted_rows

HEADER = ["name", "beds", "rating", "license"]


def get_profile_samples(spark, rows):
    cities = [(city, HEADER) for city in ("A", "B", "Empty")]
    headers = spark.createDataFrame(cities, "city string, header array<string>")
    schema = "city string, row_ord bigint, " + ", ".join(
        f"{name} string" for name in HEADER
    )
    return profile_with_samples(
        CityRecords(headers, materialize(spark.createDataFrame(rows, schema)))
    )[1]


def test_sampling_prunes_columns_without_text_in_any_city(spark, capsys):
    get_profile_samples(
        spark, [("A", 1, "Loft", "2", "4.5", "N/A"), ("B", 2, "Hut", "two", "5", None)]
    ).explain("formatted")
    (read_schema,) = re.findall(
        r"ReadSchema: struct<city:string,row_ord:bigint,(.*)>", capsys.readouterr().out
    )
    assert read_schema == "name:string,beds:string"


def test_samples_text_columns_per_city_ignoring_nulls_and_duplicates(spark):
    rows = [
        ("A", 1, None, "2", "4.5", ""),
        ("A", 2, "Loft", "3", "4", None),
        ("A", 2, "Loft", "3", "4", None),
        ("B", 3, "NA", "1", None, None),
        ("B", 4, None, "two", "5", None),
        (None, 5, "Barn", "1", "good", "pending"),
    ]
    expected = [
        ("A", "name", 1, "Loft"),
        ("B", "beds", 1, "1"),
        ("B", "beds", 2, "two"),
    ]
    assert collect_sorted_rows(get_profile_samples(spark, rows)) == expected


def test_non_text_and_empty_tables_have_no_samples(spark):
    assert (
        collect_sorted_rows(
            get_profile_samples(spark, [("A", 1, "7", "2", "4.5", None)])
        )
        == []
    )
    assert collect_sorted_rows(get_profile_samples(spark, [])) == []
