"""Read and write CSV datasets partitioned by city, where each city has its own header.

Each partition directory, ``city=<name>``, contains numbered part files that start with the header.
Reading the parts in numeric order yields the city's rows in source order. CSV files with other
names are also read.
"""

import logging
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.parsing import holds_value
from stayscope.operators.lookups import lookup_table
from stayscope.operators.ordered import with_preceding_count, magnitude_block
from stayscope.sources.csv_reader import PART_SCHEMA, read_csv, read_header
from stayscope.sources.files import (
    list_files,
    list_folders,
    rename_file,
    force_evaluation,
    flat_map_files,
)
from stayscope.sources.records import (
    header_names,
    field_index,
    source_fields,
    field_values_array,
)
from stayscope.sources.scratch import materialize
from stayscope.sources.storage import Location

ROWS_PER_PART = 25_000
_BLOCKS_PER_PART = 8
_HIDDEN_PREFIXES = (".", "_")
_CSV_SUFFIXES = (".csv", ".csv.gz")


@dataclass(frozen=True)
class CityRecords:
    """Records from multiple cities in one DataFrame, along with each city's header.

    ``headers`` has ``city`` and ``header``, and includes cities with no records. ``rows`` has
    ``city``, ``row_ord`` and the union of all header columns.
    """

    headers: DataFrame
    rows: DataFrame

    def names(self) -> list[str]:
        """Return the distinct column names across all headers."""
        return header_names(self.headers)

    def materialized(self) -> "CityRecords":
        """Materialize the records to a scratch table to avoid parsing the source files repeatedly."""
        return CityRecords(self.headers, materialize(self.rows))

    def extended(self, df: DataFrame, *names: str) -> "CityRecords":
        """Return a copy with ``df`` as its rows and ``names`` appended to each header."""
        header = F.array_union("header", F.array(*map(F.lit, names)))
        return CityRecords(self.headers.withColumn("header", header), df)


def list_city_folders(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Return ``city`` and ``folder`` for each ``<prefix><city>`` directory in ``root``, listed in a Spark task."""

    def list_cities(row: dict) -> Iterator[dict]:
        for name in list_folders(row["root"]):
            if name.startswith(prefix):
                yield {
                    "city": unquote(name.removeprefix(prefix)),
                    "folder": f"{row['root']}/{name}",
                }

    root_df = spark.range(1, numPartitions=1).select(
        F.lit(Location(spark, root).uri).alias("root")
    )
    return flat_map_files(
        root_df, list_cities, "city string, folder string", tasks=1
    ).drop("root")


def _natural_sort_key(name: str) -> list[int | str]:
    return [
        int(token) if index % 2 else token
        for index, token in enumerate(re.split(r"([0-9]+)", name))
    ]


def _describe_parts(city: dict) -> Iterator[dict]:
    """Yield a city's file metadata. Each part has its own ``row_ord`` range, which preserves order but leaves gaps."""
    sizes = {
        name: size
        for name, size in list_files(city["folder"]).items()
        if not name.startswith(_HIDDEN_PREFIXES)
    }
    parts = sorted(
        (name for name in sizes if name.endswith(_CSV_SUFFIXES)), key=_natural_sort_key
    )
    for index, name in enumerate(parts):
        path = f"{city['folder']}/{name}"
        header = read_header(path) if index == 0 else None
        yield {
            "path": path,
            "byte_count": sizes[name],
            "records_before": index << 32,
            "header": header,
        }
    yield from (
        {"path": f"{city['folder']}/{name}"} for name in sizes.keys() - set(parts)
    )


def read_city_csv(
    spark: SparkSession,
    root: str,
    city: str | None = None,
    only: Sequence[str] | None = None,
    defaults: Mapping[str, str] | None = None,
) -> CityRecords:
    """Read one or all city partitions as string columns, using each city's own header.

    ``only`` limits which columns are converted. ``defaults`` fills columns missing from a header.
    Non-CSV files are skipped with a warning.
    """
    folders = list_city_folders(spark, root, "city=")
    if city is not None:
        folders = folders.where(F.col("city") == city)
    files = materialize(
        flat_map_files(folders, _describe_parts, f"{PART_SCHEMA}, header array<string>")
    )
    num_skipped, example = (
        files.where(F.isnull("byte_count"))
        .coalesce(1)
        .agg(F.count("*"), F.min("path"))
        .first()
    )
    if num_skipped:
        logging.getLogger(__name__).warning(
            "skipped %d file(s) that are not CSV, such as %s", num_skipped, example
        )
    parts = files.dropna(subset="byte_count")
    headers = files.select("city", "header").dropna()
    return CityRecords(
        headers,
        read_csv(
            parts.drop("folder", "header"),
            list(only or header_names(headers)),
            defaults,
        ),
    )


def _csv_field(value: Column) -> Column:
    needs_quoting = (
        value.contains('"')
        | value.contains(",")
        | value.contains("\n")
        | value.contains("\r")
    )
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quoting, quoted).otherwise(value)


def _csv_line(fields: Column) -> Column:
    return F.array_join(fields, ",", null_replacement="")


def _plan_parts(
    records: CityRecords, block: Column, rows_per_part: int
) -> tuple[DataFrame, int]:
    """Assign a write ``task`` to each (city, block) pair, and return the assignments and the task count.

    Part boundaries come from per-block row counts, so they tolerate skew in ``row_ord``. A city's
    parts go to consecutive tasks. A city with no rows gets one empty block.
    """
    counts = records.rows.groupBy("city", block.alias("block")).count()
    counts = with_preceding_count(
        counts, ["city"], magnitude_block(F.col("block")), ["block"], weight="count"
    )
    field_indices = F.transform(
        "header", lambda name: field_index(name, source_fields(records.rows))
    ).alias("places")
    layouts = records.headers.select("city", field_indices)
    blocks = lookup_table(
        layouts.join(counts, "city", "left").fillna(
            {"count": 1, "rows_before": 0, "group_size": 1}
        )
    )
    total_rows = blocks.agg(F.sum("count")).first()[0] or 0
    num_tasks = max(
        blocks.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_rows / rows_per_part),
    )
    first_task = F.pmod(
        F.hash("city"), num_tasks - F.ceil(F.col("group_size") / rows_per_part) + 1
    )
    return (
        blocks.withColumn(
            "task", first_task + F.floor(F.col("rows_before") / rows_per_part)
        ),
        num_tasks,
    )


def _rename_parts_to_csv(city: dict) -> list[dict]:
    for name in list_files(city["folder"]):
        if name.startswith("part-") and name.endswith(".txt"):
            rename_file(f"{city['folder']}/{name}", f"{name.removesuffix('.txt')}.csv")
    return []


def write_city_csv(
    records: CityRecords, root: str, rows_per_part: int = ROWS_PER_PART
) -> None:
    """Overwrite the partition of every city that has a header. A city with no rows gets a header-only file.

    Spark's CSV sink supports only one column order per job, so lines are built with column expressions
    and written as text. This lets one job handle any number of headers. Large cities are split into
    ``row_ord`` ranges that are written in parallel. Other cities' partitions are left unchanged.
    Nulls and missing-value markers are written as empty fields.
    """
    block = F.shiftright(
        "row_ord", max(rows_per_part // _BLOCKS_PER_PART, 1).bit_length() - 1
    )
    blocks, num_tasks = _plan_parts(records, block, rows_per_part)
    headers = records.headers.select(
        "city", _csv_line(F.transform("header", _csv_field)).alias("line")
    )
    header_lines = blocks.select("city", "task").distinct().join(headers, "city")
    raw_values = field_values_array(source_fields(records.rows))
    csv_values = F.transform(
        raw_values, lambda text: F.when(holds_value(text), _csv_field(text))
    )
    values_df = records.rows.select(
        "city", block.alias("block"), "row_ord", csv_values.alias("values")
    )
    line = _csv_line(F.transform("places", lambda index: F.get("values", index)))
    record_lines = values_df.join(blocks, ["city", "block"]).select(
        "city", "task", "row_ord", line.alias("line")
    )
    lines = record_lines.unionByName(header_lines, allowMissingColumns=True)
    lines = lines.repartitionById(num_tasks, F.col("task").cast("int"))
    writer = lines.sortWithinPartitions("city", "row_ord").select("city", "line").write
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "city"
    ).text(root)

    written_folders = list_city_folders(blocks.sparkSession, root, "city=").join(
        blocks, "city", "left_semi"
    )
    force_evaluation(flat_map_files(written_folders, _rename_parts_to_csv))
