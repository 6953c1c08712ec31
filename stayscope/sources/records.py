"""Schema helpers for landed CSV records, which have metadata columns plus one column per header name."""

import re
from collections.abc import Container, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METADATA_COLUMNS = ("city", "source_ord", "row_ord")
# Spark cannot plan a table much wider than this.
MAX_COLUMNS = 10_000

_PLAIN_NAME = re.compile(r"[a-z][a-z0-9_]*")
_ENCODED_PREFIX = "_field_"


def column_for(name: str) -> str:
    """Return the DataFrame column name for a CSV header name.

    Names that could be ambiguous in Spark because of case, punctuation or a collision with a
    metadata column are hex-encoded. ``source_fields`` decodes them.
    """
    if _PLAIN_NAME.fullmatch(name) and name not in METADATA_COLUMNS:
        return name
    return _ENCODED_PREFIX + name.encode().hex()


def source_fields(
    df: DataFrame, include: Container[str] | None = None
) -> dict[str, str]:
    """Map each source header name to its DataFrame column name, excluding metadata columns."""
    fields = {}
    for column in df.columns:
        is_encoded = column.startswith(_ENCODED_PREFIX)
        name = (
            bytes.fromhex(column.removeprefix(_ENCODED_PREFIX)).decode()
            if is_encoded
            else column
        )
        if column not in METADATA_COLUMNS and (include is None or name in include):
            fields[name] = column
    return fields


def field_values_array(fields: Mapping[str, str]) -> Column:
    """Return a row's field values as an array of strings."""
    return F.expr(
        f"array({', '.join(f'string(`{column}`)' for column in fields.values())})"
    )


def field_names_array(fields: Iterable[str]) -> Column:
    """Return the field names as an array literal, built with one JVM call rather than several per name."""
    literals = (f"string(X'{name.encode().hex()}')" for name in fields)
    return F.expr(f"array({', '.join(literals)})")


def field_index(name: Column, fields: Mapping[str, str]) -> Column:
    """Return the zero-based index of the named field in ``field_values_array``, or -1 if not found."""
    return F.array_position(field_names_array(fields), name).cast("int") - 1


def add_missing_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add a null string column for each of ``names`` missing from the DataFrame."""
    existing_cols = set(df.columns)
    missing_cols = {
        name: F.lit(None).cast("string") for name in names if name not in existing_cols
    }
    return df.withColumns(missing_cols) if missing_cols else df


def header_names(headers: DataFrame) -> list[str]:
    """Return the distinct names in the ``header`` column in file order, which form the merged schema."""
    names = headers.select(F.posexplode("header").alias("place", "name"))
    positions = (
        names.groupBy("name")
        .agg(F.min("place").alias("place"))
        .coalesce(1)
        .take(MAX_COLUMNS + 1)
    )
    if len(positions) > MAX_COLUMNS:
        raise ValueError(
            f"the headers have over {MAX_COLUMNS} different names, too many for one table"
        )
    return [
        row.name for row in sorted(positions, key=lambda row: (row.place, row.name))
    ]
