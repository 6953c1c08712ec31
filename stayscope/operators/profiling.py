"""Data quality profiling for multiple cities at once.

Columns are unpivoted into (city, column, value) rows, so a small fixed set of aggregates handles any
number of columns, and each task partially aggregates its input to one row per city and column.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType, StructField

from stayscope.functions.arithmetic import round_half_even
from stayscope.functions.parsing import (
    MISSING_MARKERS,
    holds_value,
    null_if_missing,
    parse_integer,
    parse_number,
)
from stayscope.operators.keys import top_rows
from stayscope.sources.city_csv import CityRecords
from stayscope.sources.records import (
    column_for,
    field_names_array,
    source_fields,
    field_values_array,
)
from stayscope.sources.scratch import materialize

SAMPLE_SIZE = 5
COLUMN_KEY = ["city", "column_name"]
PROFILE_COLUMNS = (
    *COLUMN_KEY,
    "row_count",
    "column_count",
    "duplicate_count",
    "null_rate_pct",
    "kind",
    "min_value",
    "max_value",
    "mean_value",
    "min_whole",
    "max_whole",
)

_NARROW_TABLE_COLUMNS = 16


def cells(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per non-missing value, with ``id_columns``, ``column_name`` and ``value``."""
    fields = source_fields(df)
    exploded = df.select(
        *id_columns, F.posexplode(field_values_array(fields)).alias("place", "value")
    )
    name = F.get(field_names_array(fields), "place").alias("column_name")
    return exploded.where(holds_value("value")).select(*id_columns, name, "value")


def header_columns(headers: DataFrame) -> DataFrame:
    """Explode headers to one row per ``city`` and ``column_name``, with ``position`` and ``column_count``."""
    names = headers.withColumn("column_name", F.explode(F.array_distinct("header")))
    position = F.array_position("header", F.col("column_name")).cast("int")
    return names.select(
        *COLUMN_KEY, position.alias("position"), F.size("header").alias("column_count")
    )


def _row_text(df: DataFrame) -> Column:
    """Return a row's fields as an array, with all missing values normalised to empty strings.

    Narrow tables use one expression per column to benefit from codegen. For wide tables the generated
    code is too large for the JVM to optimise, so a single transform over the array is faster.
    """

    def fill_missing(field: Column | str) -> Column:
        return F.coalesce(null_if_missing(field), F.lit(""))

    fields = source_fields(df)
    is_narrow = len(fields) <= _NARROW_TABLE_COLUMNS
    return (
        F.array(*map(fill_missing, fields.values()))
        if is_narrow
        else F.transform(field_values_array(fields), fill_missing)
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return each city's ``row_count`` and ``duplicate_count`` (rows whose text matches an earlier row).

    Rows are compared by a 128-bit fingerprint to avoid shuffling their contents.
    """
    text_df = df.select("city", _row_text(df).alias("row"))
    fingerprint = [F.xxhash64(F.lit(seed), "row") for seed in (1, 2)]
    distinct_rows = text_df.groupBy("city", *fingerprint).agg(
        F.count("*").alias("copies")
    )
    return distinct_rows.groupBy("city").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.col("copies") - 1).alias("duplicate_count"),
    )


def _column_totals(value_counts: DataFrame) -> DataFrame:
    value, frequency = F.col("value"), F.col("copies")
    is_boolean = (
        F.col("number").isNull()
        & (F.octet_length(value) <= 5)
        & value.rlike(r"\A(?i:true|false)\z")
    )
    typed = value_counts.withColumn("number", parse_number("value"))
    typed = typed.withColumn(
        "whole", F.when(F.col("number").isNotNull(), parse_integer("value"))
    )
    return typed.groupBy(*COLUMN_KEY).agg(
        F.sum(frequency).alias("filled"),
        F.bool_and(F.col("number").isNotNull()).alias("all_numbers"),
        F.bool_and(F.col("whole").isNotNull()).alias("all_whole"),
        F.bool_and(is_boolean).alias("all_booleans"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        (F.sum(F.col("number") * frequency) / F.sum(frequency)).alias("mean_value"),
        F.min("whole").alias("min_whole"),
        F.max("whole").alias("max_whole"),
    )


def _profile(records: CityRecords, totals: DataFrame) -> DataFrame:
    columns = (
        header_columns(records.headers)
        .join(totals, COLUMN_KEY, "left")
        .join(table_shape(records.rows), "city", "left")
        .fillna(
            {"row_count": 0, "duplicate_count": 0, "filled": 0, "all_numbers": True}
        )
    )
    row_count = F.col("row_count")
    non_null_count = F.col("filled")
    is_numeric = (row_count > 0) & F.col("all_numbers")
    is_boolean = (non_null_count == row_count) & F.col("all_booleans")
    return columns.withColumns(
        {
            "null_rate_pct": round_half_even(
                F.try_divide(row_count - non_null_count, row_count) * 100
            ),
            "kind": F.when(is_numeric, "numeric")
            .when(is_boolean, "boolean")
            .otherwise("text"),
            **{
                name: F.when(is_numeric, F.col(name))
                for name in ("min_value", "max_value", "mean_value")
            },
            **{
                name: F.when(F.col("all_whole"), F.col(name))
                for name in ("min_whole", "max_whole")
            },
        }
    )


def profile_columns(records: CityRecords) -> DataFrame:
    """Return one row per city and header column, with table-level counts, null rate, inferred type and range.

    ``kind`` mirrors CSV type inference: 'numeric' if every value is a number, 'boolean' if every
    row is true or false, and 'text' otherwise, including for a city with no rows. ``min_whole`` and
    ``max_whole`` stay exact for long ids that would lose precision as doubles. Values are grouped
    first so that each is parsed only once, which suits low-cardinality tables such as calendars.
    """
    value_counts = (
        cells(records.rows, "city")
        .groupBy(*COLUMN_KEY, "value")
        .agg(F.count("*").alias("copies"))
    )
    return _profile(records, _column_totals(value_counts)).select(*PROFILE_COLUMNS)


def _sample_batch_values(
    names: Sequence[str],
    size: int,
    missing: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the first ``size`` distinct non-missing values per city and column from each Arrow batch."""
    for batch in batches:
        city_codes = (
            batch["city"]
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
            .astype(np.int64)
        )
        order = np.lexsort((batch["row_ord"].to_numpy(), city_codes))
        samples = []
        for name, values in zip(names, batch.columns[2:]):
            encoded = values.dictionary_encode(null_encoding="encode")
            is_missing = pc.is_in(
                encoded.dictionary, pa.array([None, *missing], pa.string())
            )
            value_codes = encoded.indices.to_numpy()
            idx = order[~is_missing.to_numpy(zero_copy_only=False)[value_codes[order]]]
            idx = idx[
                np.sort(
                    np.unique(
                        city_codes[idx] * len(batch) + value_codes[idx],
                        return_index=True,
                    )[1]
                )
            ]
            idx = idx[
                np.arange(len(idx)) - np.searchsorted(city_codes[idx], city_codes[idx])
                < size
            ]
            sample = (
                batch.select(["city", "row_ord"])
                .append_column("sample_value", values)
                .take(idx)
            )
            samples.append(
                sample.append_column("column_name", pa.repeat(name, len(idx)))
            )
        if samples:
            yield pa.concat_batches(samples)


def _sample_distinct_values(
    df: DataFrame, size: int, missing: Sequence[str]
) -> DataFrame:
    """Return the first ``size`` distinct values per city and column, shuffling only per-batch samples."""
    fields = source_fields(df)
    text_df = df.selectExpr(
        "city",
        "row_ord",
        *(f"string(`{column}`) AS `{column}`" for column in fields.values()),
    )
    schema = "city string, row_ord bigint, sample_value string, column_name string"
    batch_samples = text_df.mapInArrow(
        partial(_sample_batch_values, list(fields), size, missing), schema
    )
    first_occurrences = batch_samples.groupBy(*COLUMN_KEY, "sample_value").agg(
        F.min("row_ord").alias("first_seen")
    )
    samples = top_rows(first_occurrences, COLUMN_KEY, ["first_seen"], size, "position")
    return samples.select(*COLUMN_KEY, "position", "sample_value")


def profile_with_samples(
    records: CityRecords, size: int = SAMPLE_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Return the profile, including ``position``, and the first ``size`` distinct values of each text column.

    Sampling scans only the columns that contain text in at least one city.
    """
    profile = materialize(
        _profile(
            records,
            _column_totals(cells(records.rows, "city").withColumn("copies", F.lit(1))),
        )
    )
    text_columns = profile.where((F.col("kind") == "text") & (F.col("filled") > 0))
    text_names = {
        row.column_name
        for row in text_columns.select("column_name").distinct().collect()
    }
    non_text_columns = (
        column
        for name, column in source_fields(records.rows).items()
        if name not in text_names
    )
    text_df = records.rows.drop(*non_text_columns)
    samples = _sample_distinct_values(text_df, size, MISSING_MARKERS).join(
        text_columns, COLUMN_KEY, "left_semi"
    )
    return profile.select(*PROFILE_COLUMNS, "position"), samples


def _typed_column_stats(position: int, name: str, field: StructField) -> Column:
    value = F.col(field.name)
    is_numeric = isinstance(field.dataType, NumericType)
    is_text = isinstance(field.dataType, StringType)
    double_value = (
        F.nanvl(value.cast("double"), F.lit(None))
        if is_numeric
        else F.lit(None).cast("double")
    )
    integer_value = (
        value if isinstance(field.dataType, IntegralType) else F.lit(None)
    ).cast("bigint")
    null_count = F.count("*") - F.count(double_value if is_numeric else value)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.lit(position).alias("position"),
        round_half_even(F.try_divide(null_count, F.count("*")) * 100).alias(
            "null_rate_pct"
        ),
        F.lit("numeric" if is_numeric else "text" if is_text else "other").alias(
            "kind"
        ),
        F.min(double_value).alias("min_value"),
        F.max(double_value).alias("max_value"),
        F.avg(double_value).alias("mean_value"),
        F.min(integer_value).alias("min_whole"),
        F.max(integer_value).alias("max_whole"),
    )


def profile_typed(
    table: DataFrame, name: str, size: int = SAMPLE_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Profile a typed table in the format of ``profile_with_samples``, using ``name`` as the city.

    ``kind`` comes from the schema: 'numeric', 'text', or 'other' for types such as dates and booleans,
    which get only a null rate. NaN counts as null, and no string is treated as a missing-value marker.
    """
    df = table.toDF(*map(column_for, table.columns))
    column_stats = map(
        _typed_column_stats, range(1, len(df.columns) + 1), table.columns, df.schema
    )
    totals = df.agg(F.lit(name).alias("city"), F.array(*column_stats).alias("findings"))

    # Cast complex types because maps and variants are not hashable. Add null flags because hashing skips nulls.
    values = (
        F.col(col).cast("string") if "<" in dtype or dtype == "variant" else col
        for col, dtype in df.dtypes
    )
    hash_inputs = [expr for value in values for expr in (F.isnull(value), value)]
    fingerprints = df.select(
        *(
            F.xxhash64(F.lit(seed), *hash_inputs).alias(f"half_{seed}")
            for seed in (1, 2)
        )
    )
    duplicate_count = (F.count("*") - F.count_distinct("half_1", "half_2")).alias(
        "duplicate_count"
    )
    shape = (
        fingerprints.agg(F.struct(F.count("*").alias("row_count"), duplicate_count))
        .scalar()
        .alias("shape")
    )
    profile = totals.select("*", shape, F.size("findings").alias("column_count"))
    profile = profile.select("*", "shape.*", F.inline("findings"))

    text_df = df.select(
        *(field.name for field in df.schema if isinstance(field.dataType, StringType))
    )
    indexed_df = text_df.withColumns(
        {"city": F.lit(name), "row_ord": F.monotonically_increasing_id()}
    )
    return materialize(
        profile.select(*PROFILE_COLUMNS, "position")
    ), _sample_distinct_values(indexed_df, size, missing=())


def _build_section_map(section: Column, condition: Column) -> Column:
    entry = F.struct("position", "column_name", section.alias("section"))
    entries = F.collect_list(F.when(condition, entry))
    ordered = F.array_sort(
        entries, lambda left, right: left["position"] - right["position"]
    )
    return F.map_from_arrays(ordered["column_name"], ordered["section"])


def profile_reports(
    profile: DataFrame, samples: DataFrame, suffix: str = ""
) -> DataFrame:
    """Build one nested report per city, named ``<city><suffix>``, with each section keyed by column name."""

    def get_bound(stat: str) -> Column:
        # Use a variant so the same field can hold an exact integer or a double, depending on the column.
        return F.coalesce(
            F.col(f"{stat}_whole").cast("variant"),
            F.col(f"{stat}_value").cast("variant"),
        )

    ordered_samples = F.array_sort(
        F.collect_list(F.struct("position", "sample_value"))
    )["sample_value"]
    columns = profile.join(
        samples.groupBy(*COLUMN_KEY).agg(ordered_samples.alias("samples")),
        COLUMN_KEY,
        "left",
    )
    stats = F.struct(
        get_bound("min").alias("min"),
        get_bound("max").alias("max"),
        F.col("mean_value").alias("mean"),
    )
    filename = F.concat("city", F.lit(suffix)).alias("filename")
    return columns.groupBy(
        filename, "row_count", "column_count", "duplicate_count"
    ).agg(
        _build_section_map(F.col("null_rate_pct"), F.lit(True)).alias("null_rate_pct"),
        _build_section_map(stats, F.col("kind") == "numeric").alias("numeric_stats"),
        _build_section_map(
            F.coalesce("samples", F.array()), F.col("kind") == "text"
        ).alias("string_samples"),
    )
