"""Helpers for building small test DataFrames and comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import LISTING_FIELDS


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, comparing non-float values first so rounding errors do not affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, with a tolerance for doubles."""
    actual_rows = collect_sorted_rows(actual_df)
    expected_rows = sort_rows(expected)
    mismatches = [
        (row, other)
        for row, other in zip(actual_rows, expected_rows)
        if len(row) != len(other) or not all(map(_values_match, row, other))
    ]
    assert (len(actual_rows), mismatches[:3]) == (len(expected_rows), [])


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement on the landed tables with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def raw_listings(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Build a raw listings DataFrame in input order. Rows default to city 'A' and a price of $100."""
    columns = ["row_ord", "city", "source_ord", *LISTING_FIELDS]
    bigint_columns = {"row_ord", "source_ord", "id", "host_id"}
    schema = ", ".join(
        f"{name} {'bigint' if name in bigint_columns else 'string'}" for name in columns
    )
    defaults = {"city": "A", "source_ord": 0, "price": "$100"}
    rows_with_defaults = [
        defaults | {"row_ord": i, "id": i} | row for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        [[row.get(name) for name in columns] for row in rows_with_defaults], schema
    )


def raw_calendar(
    spark: SparkSession, rows: Sequence[tuple], city: str = "A", source_ord: int = 0
) -> DataFrame:
    """Build a raw calendar DataFrame for one city from (listing_id, date, available, price) tuples."""
    schema = "city string, source_ord bigint, listing_id bigint, date string, available string, price string"
    return spark.createDataFrame([(city, source_ord, *row) for row in rows], schema)
