"""Whole-file I/O inside Spark tasks, for cases that Spark's built-in data sources do not support.

Paths are absolute URIs, as returned by ``Location.uri``, and are opened through Arrow filesystems.
"""

import errno
import hashlib
import math
import re
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from itertools import groupby, islice
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3"}
_FILESYSTEM_CACHE: dict[str, tuple[fs.FileSystem, str]] = {}
_BAD_NAME_ERRORS = {
    errno.ENAMETOOLONG,
    errno.EINVAL,
    errno.EILSEQ,
    errno.EEXIST,
    errno.EISDIR,
    errno.ENOTDIR,
}
_ROWS_PER_BATCH = 10_000
_FILES_PER_LANE = 1_000_000

# Fields that ``call_with_timing`` adds to a result.
TIMING_SCHEMA = "started timestamp_ntz, seconds double"


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    parts = _URI.fullmatch(uri)
    if not parts:
        raise ValueError(f"not an absolute path with a scheme: {uri}")
    base_uri = f"{_ARROW_SCHEMES.get(parts['scheme'], parts['scheme'])}://{parts['authority'] or ''}/"
    if base_uri not in _FILESYSTEM_CACHE:
        _FILESYSTEM_CACHE[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _FILESYSTEM_CACHE[base_uri]
    return filesystem, root.rstrip("/") + parts["path"]


def open_file(uri: str) -> BinaryIO:
    """Open a file as a binary stream without decompressing it."""
    filesystem, path = _resolve(uri)
    return filesystem.open_input_stream(path, compression=None)


def save_file(uri: str, chunks: Iterable[bytes]) -> dict:
    """Write the chunks as one file and return its ``byte_count`` and ``sha256``.

    Data goes to a temporary file that is renamed on completion, so a failed task leaves no partial file at ``uri``.
    """
    filesystem, path = _resolve(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
    digest, byte_count = hashlib.sha256(), 0
    filesystem.create_dir(folder)
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            for chunk in chunks:
                digest.update(chunk)
                byte_count += stream.write(chunk)
        filesystem.move(temp_path, path)
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    return {"byte_count": byte_count, "sha256": digest.hexdigest()}


def is_bad_name_error(error: Exception) -> bool:
    """Return whether the error was caused by an invalid file name and is therefore not retryable."""
    return (
        isinstance(error, ValueError)
        or getattr(error, "errno", None) in _BAD_NAME_ERRORS
    )


def call_with_timing(func: Callable[..., dict], *args: object) -> dict:
    """Call ``func`` and add its start time (``started``) and duration (``seconds``) to the result."""
    started_at = datetime.now()
    timer_start = time.perf_counter()
    return func(*args) | {
        "started": started_at,
        "seconds": time.perf_counter() - timer_start,
    }


def rename_file(uri: str, new_name: str) -> None:
    """Rename a file within its directory."""
    filesystem, path = _resolve(uri)
    filesystem.move(path, f"{path.rpartition('/')[0]}/{new_name}")


def _list_entries(uri: str) -> list[fs.FileInfo]:
    filesystem, path = _resolve(uri)
    return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))


def list_files(uri: str) -> dict[str, int]:
    """Return the name and size of each file directly in a directory, or an empty dict if it does not exist."""
    return {
        entry.base_name: entry.size for entry in _list_entries(uri) if entry.is_file
    }


def list_folders(uri: str) -> list[str]:
    """Return the sorted names of a directory's immediate subdirectories, or an empty list if it does not exist."""
    return sorted(
        entry.base_name
        for entry in _list_entries(uri)
        if entry.type == fs.FileType.Directory
    )


def escape_path_segment(name: Column) -> Column:
    """Escape a value as a single path segment to prevent path traversal.

    Only ``/``, the names ``.`` and ``..``, and a ``%`` that looks like an escape sequence are percent-encoded.
    """
    escaped = F.replace(
        F.regexp_replace(name, r"%(?=\p{XDigit}{2})", "%25"), F.lit("/"), F.lit("%2F")
    )
    dots_encoded = F.replace(name, F.lit("."), F.lit("%2E"))
    return (
        F.when(name == "", "%")
        .when(name.isin(".", ".."), dots_encoded)
        .otherwise(escaped)
    )


def repartition_by_bytes(files: DataFrame, task_bytes: int) -> DataFrame:
    """Repartition a materialized file listing to balance ``byte_count``, with at least one partition per core.

    Spark would size tasks by the listing rather than the files. The listing is hashed into buckets small enough
    to sort in one task. Each task gets an equal byte range of every bucket, up to about ``task_bytes`` in total.
    """
    file_count, byte_count = files.agg(
        F.count("*"), F.coalesce(F.sum("byte_count"), F.lit(0))
    ).first()
    num_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism,
        math.ceil(byte_count / task_bytes),
    )
    bucket_window = Window.partitionBy(
        F.pmod(F.xxhash64("path"), F.lit(file_count // _FILES_PER_LANE + 1))
    )
    byte_midpoint = (
        F.sum("byte_count").over(bucket_window.orderBy("path"))
        - F.col("byte_count") / 2
    )
    task_id = F.floor(
        num_tasks * byte_midpoint / (F.sum("byte_count").over(bucket_window) + 1)
    ).cast("int")
    repartitioned_df = (
        files.withColumn("_task", task_id)
        .repartitionById(num_tasks, F.col("_task"))
        .drop("_task")
    )
    # Round-trip through an RDD to drop size statistics. Otherwise Spark assumes the file contents are as small as
    # the listing and broadcasts them. Do this after the shuffle, or AQE would infer the same size from shuffle stats.
    return files.sparkSession.createDataFrame(
        repartitioned_df.rdd, repartitioned_df.schema
    )


def flat_map_files(
    files: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    result_ddl: str = "",
    tasks: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each row describing a file or directory, in ``tasks`` partitions (default: one per core).

    Each dictionary it yields holds the columns declared in ``result_ddl`` and is merged with
    the input row to form one output row.
    """
    schema = StructType([*files.schema, *StructType.fromDDL(f"struct<{result_ddl}>")])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = (
            row | result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row)
        )
        while batch_rows := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    repartitioned_df = files.repartition(
        tasks or files.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.mapInArrow(process_batches, schema)


def force_evaluation(df: DataFrame) -> None:
    """Evaluate a DataFrame for its side effects, such as file writes, and discard the rows."""
    df.write.format("noop").mode("append").save()


def _try_write_file(path: str | None, content: bytes) -> dict:
    try:
        if path is not None:
            save_file(path, [content])
    except (OSError, ValueError) as error:
        if not is_bad_name_error(error):
            raise
        return {"reason": str(error)}
    return {}


def write_files_lazily(files: DataFrame) -> DataFrame:
    """Return a DataFrame that, when evaluated, writes each row's ``content`` to its ``path``, skipping null paths.

    The output drops ``content`` and adds the ``TIMING_SCHEMA`` columns, plus a ``reason`` if the storage
    rejects the file name. Any other error fails the task so that Spark retries it.
    """
    result_schema = StructType.fromDDL(f"reason string, {TIMING_SCHEMA}")
    schema = StructType([*files.drop("content").schema, *result_schema])
    arrow_result_schema = to_arrow_schema(result_schema)

    def save_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["path"].to_pylist(), batch["content"])
            results = [
                call_with_timing(_try_write_file, path, content.as_py())
                for path, content in pairs
            ]
            result_batch = pa.RecordBatch.from_pylist(results, arrow_result_schema)
            yield pa.record_batch(
                [*batch.drop_columns("content").columns, *result_batch.columns],
                schema.names,
            )

    return files.mapInArrow(save_batches, schema)


def write_documents(
    documents: DataFrame,
    folder_uri: str,
    assemble: Callable[[Iterator[str]], Iterable[str]] = iter,
) -> None:
    """Write each row's ``document`` text to ``file_name``, overwriting any existing file.

    Consecutive rows with the same file name are combined by ``assemble`` and streamed into one file.
    """
    path = F.concat(F.lit(f"{folder_uri}/"), escape_path_segment(F.col("file_name")))

    def save_batches(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for target_path, file_rows in groupby(rows, itemgetter(0)):
            save_file(
                target_path, map(str.encode, assemble(map(itemgetter(1), file_rows)))
            )
        return []

    force_evaluation(
        documents.select(path.alias("path"), "document").mapInArrow(
            save_batches, "path string"
        )
    )
