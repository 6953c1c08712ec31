"""Join a large table to a smaller lookup table, where a large city, host or listing may be a hot key.

A lookup table known to be small is broadcast to avoid a shuffle. A larger one uses a shuffle join,
and adaptive query execution splits skewed partitions across tasks. This works only when the lookup
table is read directly from storage, which also provides its size statistics.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.session import apply_runtime_defaults
from stayscope.sources.scratch import materialize

MAX_BROADCAST_BYTES = 16 << 20
MAX_BROADCAST_ENTRIES = 1_000_000
# A hash table uses at least 64 bytes per row, even for narrow rows.
MAX_SHORT_BROADCAST_ROWS = MAX_BROADCAST_BYTES // 64

# Disable compression and dictionary encoding so that file size approximates the in-memory size of the values.
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}

_row_limit: ContextVar[int | None] = ContextVar("broadcast_row_limit", default=None)


@contextmanager
def short_broadcasts() -> Iterator[None]:
    """Apply a row limit to broadcasts within this context to keep their hash tables small.

    A table of only hash values grows eightfold as a hash table. That is too much for a job with
    dozens of lookups, whose broadcasts all stay in memory until garbage collection.
    """
    token = _row_limit.set(MAX_SHORT_BROADCAST_ROWS)
    try:
        yield
    finally:
        _row_limit.reset(token)


def _file_bytes(table: DataFrame) -> int:
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _has_small_files(table: DataFrame) -> bool:
    return _file_bytes(table) <= MAX_BROADCAST_BYTES


def _is_within_row_limit(table: DataFrame) -> bool:
    limit = _row_limit.get()
    return (
        limit is None
        or _file_bytes(table) <= limit
        or table.coalesce(1).count() <= limit
    )


def _count_entries(table: DataFrame) -> int:
    array_sizes = (
        F.coalesce(F.array_size(name), F.lit(0))
        for name, dtype in table.dtypes
        if dtype.startswith("array")
    )
    return table.coalesce(1).agg(F.sum(sum(array_sizes, F.lit(1)))).first()[0] or 0


def _with_broadcast_hint(table: DataFrame, is_small: bool) -> DataFrame:
    if is_small and _is_within_row_limit(table):
        return F.broadcast(table)
    apply_runtime_defaults(table.sparkSession)
    return table


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table, optionally filtered or projected, if it is small.

    Compressed file size can understate memory use, so rows and array elements are counted as well.
    """
    return _with_broadcast_hint(
        table,
        _has_small_files(table) and _count_entries(table) <= MAX_BROADCAST_ENTRIES,
    )


def lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as uncompressed Parquet and add a broadcast hint if the result is small."""
    table = materialize(rows, **_UNCOMPRESSED_PARQUET_OPTIONS)
    return _with_broadcast_hint(table, _has_small_files(table))


def is_broadcast(lookup: DataFrame) -> bool:
    """Return whether a ``lookup_table`` has a broadcast hint, so joining it will not shuffle the other side."""
    return lookup._jdf.queryExecution().analyzed().nodeName() == "ResolvedHint"


def filter_by_keys(rows: DataFrame, distinct_keys: DataFrame) -> DataFrame:
    """Semi-join a large table with ``distinct_keys`` to select a small subset of its rows."""
    return rows.join(lookup_table(distinct_keys), distinct_keys.columns, "left_semi")
