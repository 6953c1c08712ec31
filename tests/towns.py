"""Single-machine reference parser for the town CSV files, used to verify Spark job output."""

import gzip
import re
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stayscope.functions.parsing import MISSING_MARKERS
from stayscope.plans.landing import (
    CALENDAR_FILE,
    INPUT_FILES,
    KNOWN_FILES,
    LISTINGS_FILE,
    NEIGHBOURHOODS_FILE,
    REVIEWS_FILE,
)

_CSV_FIELD_PATTERN = re.compile(
    r'(?:"((?:[^"]|"")*+)")?+([^",\r\n][^,\r\n]*|)(,|\r?\n|\Z)'
)


def _parse_csv(text: str) -> list[list[str]]:
    records, record, offset = [], [], 0
    while offset < len(text) or record:
        match = _CSV_FIELD_PATTERN.match(text, offset)
        if not match:
            raise ValueError("open quote")
        quoted, unquoted, delimiter = match.groups()
        record.append((quoted or "").replace('""', '"') + unquoted)
        if delimiter != ",":
            is_empty_line = len(record) == 1 and (quoted, unquoted) == (None, "")
            records = records if is_empty_line else [*records, record]
            record = []
        offset = match.end()
    return records


def _value(column: str, field: str) -> str | int | None:
    if column in ("id", "host_id", "listing_id"):
        return (
            int(field)
            if re.fullmatch(r"-?\d+", field) and abs(int(field)) < 2**63
            else None
        )
    return None if field in MISSING_MARKERS else field


@dataclass
class TownFile:
    """An input file's validation status and, if it is readable, its header and records."""

    verdict: str
    header: list[str] | None = None
    records: list[dict] | None = None
    missing_columns: str | None = None

    @classmethod
    def read(cls, file_name: str, content: bytes | None) -> "TownFile":
        """Parse a file's bytes as CSV and check for required columns."""
        if content is None:
            return cls("missing")
        try:
            header, *rows = _parse_csv(
                (
                    gzip.decompress(content) if file_name.endswith(".gz") else content
                ).decode("utf-8-sig")
            )
            records = [
                {
                    col: _value(col, field)
                    for col, field in zip(header, row, strict=True)
                }
                for row in rows
            ]
        except (ValueError, OSError, EOFError):
            return cls("unreadable")
        missing_columns = ",".join(sorted(set(KNOWN_FILES[file_name]) - set(header)))
        return cls(
            "missing_columns" if missing_columns else "ok",
            header,
            records,
            missing_columns or None,
        )


@dataclass
class Town:
    """A manifest row with its three input files and its reviews."""

    city: str
    source_ord: int
    files: dict[str, TownFile]
    reviews: TownFile

    @property
    def all_files(self) -> list[TownFile]:
        """The listings, calendar, neighbourhoods and reviews files."""
        return [*self.files.values(), self.reviews]

    @property
    def sound(self) -> bool:
        """Whether all required input files passed validation, so the town can be loaded."""
        return all(file.verdict == "ok" for file in self.files.values())


def read_towns(data_dir: str) -> list[Town]:
    """Read all towns from ``data_dir`` and return them in load order."""
    content_by_url = {
        row["url"]: row["content"]
        for row in pq.read_table(f"{data_dir}/town_files.parquet").to_pylist()
    }
    towns = []
    for row in pq.read_table(f"{data_dir}/town_manifest.parquet").to_pylist():
        urls = [
            entry["url"] for entry in row["files"] if entry["url"] in content_by_url
        ]
        content_by_name = {url.rpartition("/")[2]: content_by_url[url] for url in urls}
        files = {
            name: TownFile.read(name, content_by_name.get(name)) for name in INPUT_FILES
        }
        reviews = TownFile.read(REVIEWS_FILE, content_by_name.get(REVIEWS_FILE))
        towns.append(Town(row["city"], row["source_ord"], files, reviews))
    return sorted(towns, key=lambda town: town.source_ord)


def write_as_landed(towns: list[Town], schema_dir: str, output_dir: Path) -> str:
    """Write the towns' valid files as landed tables for SQL queries, using the schemas in ``schema_dir``."""

    def collect_valid_records(file_name: str) -> list[dict]:
        return [
            record
            | {"city": town.city, "source_ord": town.source_ord, "row_ord": row_index}
            for town in towns
            if town.files[file_name].verdict == "ok"
            for row_index, record in enumerate(town.files[file_name].records)
        ]

    tables = {
        "city_sources": [
            {"city": town.city, "listings_header": town.files[LISTINGS_FILE].header}
            for town in towns
        ],
        "raw_listings": collect_valid_records(LISTINGS_FILE),
        "raw_calendar": collect_valid_records(CALENDAR_FILE),
        "raw_neighbourhoods": collect_valid_records(NEIGHBOURHOODS_FILE),
    }
    for table_name, rows in tables.items():
        schema = pq.read_schema(f"{schema_dir}/{table_name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)
