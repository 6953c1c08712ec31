"""Copy the files listed in a manifest, unmodified, into one raw folder per city."""

import logging
import time
from collections.abc import Iterator
from functools import partial
from http.client import HTTPException, IncompleteRead
from urllib.request import urlopen

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.sources.files import (
    TIMING_SCHEMA,
    call_with_timing,
    is_bad_name_error,
    open_file,
    escape_path_segment,
    save_file,
    write_files_lazily,
    flat_map_files,
)
from stayscope.sources.scratch import materialize
from stayscope.sources.storage import Location

MAX_ATTEMPTS = 3
RETRY_PAUSE_SECONDS = 5.0
TIMEOUT_SECONDS = 60.0
_CHUNK_BYTES = 1 << 20


def explode_manifest(manifest: DataFrame) -> DataFrame:
    """Return one row per manifest entry, with its index as ``place`` and its last URL segment as ``file_name``."""
    entries = manifest.select(
        "city", "source_ord", F.posexplode("files").alias("place", "file")
    )
    file_name = F.substring_index("file.url", "/", -1).alias("file_name")
    return entries.select(
        "city", "source_ord", "place", "file.file_key", "file.url", file_name
    )


def _copy_from_store(entries: DataFrame, store: DataFrame) -> DataFrame:
    # Resolve file name collisions using only the URLs, so file contents go straight from the scan to disk.
    joined = entries.join(
        store.select("url", F.lit(True).alias("exists")), "url", "left"
    )
    last_position = F.max(F.when(F.col("exists"), F.col("place"))).over(
        Window.partitionBy("city", "file_name")
    )
    copy_plan = materialize(
        joined.withColumn(
            "path", F.when(F.col("place") == last_position, F.col("path"))
        )
    )
    contents = store.select("url", "content").join(copy_plan, "url")
    with_metadata = contents.withColumns(
        {
            "byte_count": F.octet_length("content").cast("bigint"),
            "sha256": F.sha2("content", 256),
        }
    )
    missing = copy_plan.where(F.col("exists").isNull())
    return write_files_lazily(with_metadata).unionByName(
        missing, allowMissingColumns=True
    )


def _read_url(url: str) -> Iterator[bytes]:
    is_http = url.startswith(("http://", "https://"))
    with urlopen(url, timeout=TIMEOUT_SECONDS) if is_http else open_file(url) as source:
        yield from iter(partial(source.read, _CHUNK_BYTES), b"")
        if is_http and source.length:
            raise IncompleteRead(b"", source.length)


def fetch(url: str | None, path: str) -> dict:
    """Stream an HTTP or storage URL to ``path`` with retries. Return file metadata or a failure ``reason``."""
    if not url:
        return {"reason": "no url"}
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            return save_file(path, _read_url(url))
        except (OSError, ValueError, HTTPException) as error:
            logging.getLogger(__name__).warning(
                "attempt %d to fetch %s failed: %s", attempt, url, error
            )
            if (
                attempt == MAX_ATTEMPTS
                or isinstance(error, FileNotFoundError)
                or is_bad_name_error(error)
            ):
                return {"reason": str(error)}
            time.sleep(RETRY_PAUSE_SECONDS)


def _fetch_in_order(target: dict) -> Iterator[dict]:
    for entry in target["entries"]:
        yield {
            "file_key": entry["file_key"],
            **call_with_timing(fetch, entry["url"], target["path"]),
        }


def _fetch_from_urls(entries: DataFrame) -> DataFrame:
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("place", "file_key", "url"))
    ).alias("entries")
    targets = entries.groupBy("city", "source_ord", "file_name", "path").agg(
        sorted_entries
    )
    result_schema = f"file_key string, byte_count bigint, sha256 string, reason string, {TIMING_SCHEMA}"
    return flat_map_files(targets, _fetch_in_order, result_schema)


def ingest(
    manifest: DataFrame, raw_dir: str, store: DataFrame | None = None
) -> DataFrame:
    """Copy every listed file to ``<raw_dir>/<city>/<file_name>`` and return one result row per file.

    Files are read from ``store``, a table of ``url`` and ``content``, if given, or else fetched from their URLs.
    ``status`` is 'saved' or 'missing', and a missing file does not block the others. If two files in a
    city share a name, the later one is kept. ``path`` is null if nothing was written for an entry.
    ``reason`` explains a failed fetch or copy, and ``started`` and ``seconds`` give the start time and duration.
    """
    root = Location(manifest.sparkSession, raw_dir).uri
    path = F.concat(
        F.lit(f"{root}/"),
        escape_path_segment(F.col("city")),
        F.lit("/"),
        escape_path_segment(F.col("file_name")),
    )
    entries = explode_manifest(manifest).withColumn("path", path)
    results = (
        _fetch_from_urls(entries) if store is None else _copy_from_store(entries, store)
    )
    is_saved = F.col("sha256").isNotNull() & F.col("reason").isNull()
    status = F.when(is_saved, "saved").otherwise("missing").alias("status")
    metadata = (
        F.when(is_saved, F.col(name)).alias(name)
        for name in ("byte_count", "sha256", "path")
    )
    return materialize(
        results.select(
            "city",
            "file_key",
            "source_ord",
            "file_name",
            status,
            *metadata,
            "reason",
            "started",
            "seconds",
        )
    )
