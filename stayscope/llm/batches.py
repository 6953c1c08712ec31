"""Run NumPy kernels over the texts in a Spark task, in size-limited slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from stayscope.llm.corpus import text_or_empty

# Small enough for a slice's temporary arrays to fit in the CPU cache.
MAX_SLICE_BYTES = 512 << 10

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    """Split non-null texts into consecutive slices, each at most ``MAX_SLICE_BYTES`` excluding its last text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 64
    slice_ids = (np.cumsum(lengths) - lengths) // MAX_SLICE_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def _set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless already configured, since several copies of each are held in memory."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * MAX_SLICE_BYTES)


def map_text_batches(
    kernel: Callable[..., pa.Array],
    result_type: str | DataType,
    *extra_cols: Column,
    text: Column | None = None
) -> Column:
    """Apply ``kernel`` in an Arrow UDF, passing a list of UTF-8 texts and a list of values per extra column.

    ``text`` defaults to the document text column. Nulls are replaced with empty texts inside the
    UDF, so that bytes produced by an upstream Python UDF can stay in the same worker.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        texts = columns[0].fill_null(b"") if columns[0].null_count else columns[0]
        batches = (
            [column[rows].to_pylist() for column in (texts, *columns[1:])]
            for rows in slice_by_bytes(texts)
        )
        return pa.concat_arrays([kernel(*batch) for batch in batches])

    _set_default_batch_size(SparkSession.active())
    text_col = text_or_empty() if text is None else text
    return F.arrow_udf(apply, result_type)(text_col.cast("binary"), *extra_cols)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array whose entry i is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def packed(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Like ``to_list_array``, but pack each entry as binary to avoid per-element overhead in Spark."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def unpack_values(entries: list[bytes], dtype: type = np.int64) -> np.ndarray:
    """Decode packed binary entries into one flat NumPy array."""
    return np.frombuffer(b"".join(entries), dtype)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one entry per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
