"""Read many CSV files with different headers in a single Spark job.

Spark's CSV source applies one column order to all files in a scan, silently replaces invalid UTF-8,
rewrites line endings inside quotes, fails the whole scan on one corrupt file, and reads a gzip file
in a single task regardless of size. This module first decompresses each file and splits large ones
into parts at record boundaries. Spark distributes the parts across all cores, where Arrow validates
them and parses them into columns. Type casting and all later processing happen in Spark.
"""

import codecs
import gzip
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stayscope.functions.parsing import MISSING_MARKERS
from stayscope.sources.files import (
    TIMING_SCHEMA,
    call_with_timing,
    repartition_by_bytes,
    open_file,
    save_file,
    flat_map_files,
)
from stayscope.sources.records import column_for
from stayscope.sources.scratch import materialize, scratch_path

# A part is a CSV file with a header. Its row numbers are offset by ``records_before``.
PART_SCHEMA = "path string, byte_count bigint, records_before bigint"
PART_BYTES = 8 << 20

_TASK_BYTES = 256 << 20
_BATCH_BYTES = 1 << 20
# A small file's Arrow table uses far more memory than its values, so also cap the tables per batch.
_TABLES_PER_BATCH = 64
# Before buffering more chunks than this for one record, scan the file for an unclosed quote.
_MAX_UNCHECKED_CHUNKS = 4

# A quote only opens a quoted field at the field's start. Elsewhere it is literal, as is text after the closing quote.
_OPEN_QUOTED_FIELD = rb'"[^"]*+(?:""[^"]*+)*+'
_QUOTE = rb'(?:(?<![^,\r\n])%b"(?=[^"])|(?<=[^,\r\n])")' % _OPEN_QUOTED_FIELD
_RECORD = rb'[^"\n]*+(?:%b[^"\n]*+)*+\n' % _QUOTE
_QUOTE_STATE = re.compile(
    rb'[^"]*+(?:%b[^"]*+)*+(?P<opened>%b)?' % (_QUOTE, _OPEN_QUOTED_FIELD)
)
_LINES_WITHOUT_QUOTES = rb'[^"]*\n'
_RECORDS = re.compile(rb"(?:%b|%b)*+" % (_LINES_WITHOUT_QUOTES, _RECORD))
_HEADER = re.compile(rb"[\r\n]*+" + _RECORD)
_PLAIN_HEADER = re.compile(rb"(?P<names>[\w ,]++)\r?\n")


class _MalformedCsvError(Exception):
    """Raised when the input is not a header followed by complete records."""


# Errors caused by corrupt content. Any other error, such as a storage outage, fails the task so that Spark retries it.
_CORRUPT_FILE_ERRORS = (
    EOFError,
    gzip.BadGzipFile,
    zlib.error,
    UnicodeDecodeError,
    pa.ArrowInvalid,
    _MalformedCsvError,
)


def _read_chunks(path: str, size: int) -> Iterator[bytes]:
    with open_file(path) as stream:
        if path.endswith(".gz"):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        elif path.endswith(".lz4"):
            stream = pa.CompressedInputStream(stream, "lz4")
        yield stream.read(size).removeprefix(codecs.BOM_UTF8)
        yield from iter(partial(stream.read, size), b"")


def _ends_inside_quotes(chunks: Iterable[bytes]) -> bool:
    """Whether a quote stays open. From chunk to chunk, only the shortest text in the same state is carried on."""
    state_prefix = b""
    for chunk in chain(chunks, [b"\n"]):
        text = state_prefix + chunk
        state = _QUOTE_STATE.match(text)
        if state.start("opened") >= 0:
            state_prefix = b'"' + text[state.end() :]
        else:
            state_prefix = b"" if text[-1:] in b",\r\n" else b"x"
    return bool(state_prefix)


def _iter_csv_splits(path: str, size: int = PART_BYTES) -> Iterator[tuple[bytes, bool]]:
    """Yield ``(text, is_last)`` for splits of about ``size`` bytes, each starting with the file's header."""
    chunks = _read_chunks(path, size)
    split_threshold = 0
    quotes_validated = False
    text = next(chunks)
    for chunk in chunks:
        if len(text) >= split_threshold:
            header = _HEADER.match(text)
            end = _RECORDS.match(text).end()
            split_threshold = 2 * len(text)
            if header and end > header.end():
                yield text[:end], False
                text, split_threshold = header[0] + text[end:], 0
        if len(text) > _MAX_UNCHECKED_CHUNKS * size and not quotes_validated:
            if _ends_inside_quotes(_read_chunks(path, size)):
                raise _MalformedCsvError("a quote stays open")
            quotes_validated = True
        text += chunk
    yield text + b"\n", True


def _parse(
    text: bytes,
    options: csv.ConvertOptions | None = None,
    on_invalid_row: Callable | None = None,
) -> pa.Table:
    read_options = csv.ReadOptions(use_threads=False, block_size=len(text))
    parse_options = csv.ParseOptions(
        newlines_in_values=True, invalid_row_handler=on_invalid_row
    )
    return csv.read_csv(pa.BufferReader(text), read_options, parse_options, options)


def _parse_header(text: bytes) -> list[str]:
    # Fast path: Arrow builds a typed column per name, which is slower than validating all records of a small file.
    if plain_header := _PLAIN_HEADER.match(text):
        return plain_header["names"].decode().split(",")
    if not (header := _HEADER.match(text)):
        raise _MalformedCsvError("the file has no header")
    return _parse(header[0]).column_names


def read_header(path: str) -> list[str]:
    """Return the column names of a valid CSV file."""
    text, _ = next(_iter_csv_splits(path, 1 << 16))
    return _parse_header(text)


def _string_convert_options(names: Sequence[str]) -> csv.ConvertOptions:
    return csv.ConvertOptions(
        include_columns=names,
        include_missing_columns=True,
        column_types=dict.fromkeys(names, pa.string()),
        null_values=MISSING_MARKERS,
        strings_can_be_null=True,
    )


def _count_records(text: bytes) -> dict:
    text.decode("utf-8")
    errors = []

    def on_invalid_row(record: csv.InvalidRow) -> str:
        errors.append(
            f"a record has {record.actual_columns} fields, the header has {record.expected_columns}"
        )
        return "skip"

    count = _parse(
        text, _string_convert_options(_parse_header(text)[:1]), on_invalid_row
    ).num_rows
    if errors:
        raise _MalformedCsvError(errors[0])
    return {"record_count": count}


def _split_file(path: str, parts_dir: str, part_bytes: int) -> dict:
    """Split a file and return its header and parts. A single-part file is validated immediately."""
    parts = []
    for text, is_last in _iter_csv_splits(path, part_bytes):
        if is_last and not _RECORDS.fullmatch(text):
            raise _MalformedCsvError("a quote stays open")
        header = _parse_header(text)
        part = {"path": path, "byte_count": len(text), "records_before": 0}
        if is_last and not parts:
            return {"header": header, "parts": [part], **_count_records(text)}
        parts.append(part | {"path": f"{parts_dir}/{uuid.uuid4().hex}.csv.lz4"})
        save_file(parts[-1]["path"], [pa.compress(text, "lz4")])
    return {"header": header, "parts": parts}


def _catch_corruption(func: Callable[..., dict], *args: object) -> dict:
    try:
        return func(*args)
    except _CORRUPT_FILE_ERRORS as error:
        return {"damage": str(error)}


def _check_parts(files: DataFrame) -> DataFrame:
    """Validate the parts of large files in parallel and compute each part's row offset."""

    def validate_part(row: dict) -> list[dict]:
        return [
            _catch_corruption(
                _count_records, b"".join(_read_chunks(row["part"]["path"], PART_BYTES))
            )
        ]

    files = files.withColumn("_file", F.col("parts")[0]["path"])
    parts = files.select("_file", F.posexplode("parts").alias("place", "part"))
    checked_df = flat_map_files(
        parts, validate_part, "damage string, record_count bigint"
    )
    row_offset = F.sum("record_count").over(
        Window.partitionBy("_file").orderBy("place")
    ) - F.col("record_count")
    offsets_df = checked_df.withColumn(
        "part", F.col("part").withField("records_before", row_offset)
    )
    is_valid = F.count("damage") == 0
    totals_df = offsets_df.groupBy("_file").agg(
        F.min("damage").alias("damage"),
        F.when(is_valid, F.sum("record_count")).alias("record_count"),
        F.when(
            is_valid, F.sort_array(F.collect_list(F.struct("place", "part")))["part"]
        ).alias("parts"),
    )
    result_df = (
        files.drop("damage", "record_count", "parts")
        .join(totals_df, "_file")
        .drop("_file")
    )
    return result_df.withColumn("header", F.when(F.isnull("damage"), F.col("header")))


def inspect_csv(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Validate the entire file at each row's ``path`` and materialize the rows with the results.

    ``found`` indicates whether the file exists. ``damage`` describes corrupt gzip, invalid UTF-8, a missing
    header, an unclosed quote or a wrong field count. A valid file has ``header``, ``record_count`` and
    the ``parts`` to read: the file itself if it is small, otherwise its splits in scratch storage.
    The ``TIMING_SCHEMA`` columns record when the read started and how long it took.
    """
    parts_dir = scratch_path(files.sparkSession, "parts")

    def inspect_file(path: str | None) -> dict:
        try:
            return (
                {
                    "found": True,
                    **_catch_corruption(_split_file, path, parts_dir, part_bytes),
                }
                if path
                else {"found": False}
            )
        except FileNotFoundError:
            return {"found": False}

    result_ddl = f"found boolean, damage string, header array<string>, record_count bigint, {TIMING_SCHEMA}"
    result_ddl += f", parts array<struct<{PART_SCHEMA}>>"
    split_df = materialize(
        flat_map_files(
            files, lambda row: [call_with_timing(inspect_file, row["path"])], result_ddl
        )
    )
    is_large = F.get("parts", 1).isNotNull()
    if split_df.where(is_large).coalesce(1).isEmpty():
        return split_df
    return materialize(
        split_df.where(~is_large).unionByName(_check_parts(split_df.where(is_large)))
    )


def _coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Combine small Arrow tables into larger batches to reduce per-batch overhead in Spark."""
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.get_total_buffer_size()
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _TABLES_PER_BATCH:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from pa.concat_tables(buffer).combine_chunks().to_batches()


def _with_defaults(
    records: pa.Table, text: bytes, defaults: Mapping[str, str]
) -> pa.Table:
    for index, name in enumerate(records.column_names):
        if (
            name in defaults
            and records[name].null_count
            and name not in _parse_header(text)
        ):
            records = records.set_column(
                index, name, records[name].fill_null(defaults[name])
            )
    return records


def read_csv(
    parts: DataFrame, names: Sequence[str], defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the records of valid CSV parts, given as rows with the ``PART_SCHEMA`` columns.

    Each record has its part's other columns, its row number as ``row_ord``, and the requested fields
    as raw strings. Missing-value markers become null. A column absent from the header is also null,
    unless it has an entry in ``defaults``.
    """
    passthrough_schema = parts.drop("path", "byte_count", "records_before").schema
    fields = [StructField(column_for(name), StringType()) for name in names]
    schema = StructType(
        [*passthrough_schema, StructField("row_ord", LongType()), *fields]
    )
    arrow_schema = to_arrow_schema(schema)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        convert_options = _string_convert_options(names)
        for batch in batches:
            for index, part in enumerate(batch.to_pylist()):
                row_offset = part["records_before"]
                for text, _ in _iter_csv_splits(part["path"], _BATCH_BYTES):
                    records = _with_defaults(
                        _parse(text, convert_options), text, defaults or {}
                    )
                    passthrough = [
                        pa.repeat(batch[name][index], len(records))
                        for name in passthrough_schema.names
                    ]
                    row_numbers = pa.array(row_offset + 1 + np.arange(len(records)))
                    yield pa.table(
                        [*passthrough, row_numbers, *records.columns],
                        schema=arrow_schema,
                    )
                    row_offset += len(records)

    return repartition_by_bytes(parts, _TASK_BYTES).mapInArrow(
        lambda batches: _coalesce_tables(read_parts(batches)), schema
    )
