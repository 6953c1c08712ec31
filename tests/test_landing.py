"""Test downloading, validating and landing each city's CSV files."""

import io
from pathlib import Path
from urllib.error import URLError

import pytest

from stayscope.crosscheck import expand_sql
from stayscope.plans import ingest as ingestion
from stayscope.plans import landing, queries
from stayscope.sources.landed import read_tables
from stayscope.sources.manifest import create_manifest, read_manifest
from stayscope.sources.records import source_fields
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tests.towns import read_towns, write_as_landed


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_all_files(root_dir: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root_dir)): path.read_bytes()
        for path in root_dir.rglob("*")
        if path.is_file()
    }


def test_validation_reports_status_for_every_file(spark, data_dir):
    expected = [
        (
            town.city,
            name,
            file.verdict,
            file.header and len(file.header),
            file.header and len(file.records),
        )
        + (file.missing_columns,)
        for town in read_towns(data_dir)
        for name, file in town.files.items()
    ]
    assert_same_rows(queries.validate_files(spark, data_dir), expected)


def test_land_listings_preserves_source_values_and_headers(spark, data_dir):
    landed_df = queries.land_listings(spark, data_dir)
    files_by_city = {
        town.city: town.files[landing.LISTINGS_FILE] for town in read_towns(data_dir)
    }
    expected = [
        (city, record_number, len(file.header), *map(record.get, landed_df.columns[3:]))
        for city, file in files_by_city.items()
        for record_number, record in enumerate(file.records or [], start=1)
    ]
    assert_same_rows(landed_df, expected)


def test_land_calendar_casts_types_and_skips_corrupt_files(spark, data_dir, tmp_path):
    landed_dir = write_as_landed(read_towns(data_dir), data_dir, tmp_path)
    _, expected = run_sql(
        landed_dir,
        expand_sql("SELECT city, listing_id, date, available, price FROM nights"),
    )
    assert_same_rows(queries.land_calendar(spark, data_dir), expected)


def test_landing_preserves_conflicting_column_names_and_reports_skipped_files(
    spark, awkward_dir, tmp_path
):
    manifest_df, store_df = read_tables(
        spark, awkward_dir, "town_manifest", "town_files"
    )
    ingestion.ingest(manifest_df, f"{tmp_path}/raw", store_df)
    landed = landing.land_listings(spark, f"{tmp_path}/raw", f"{tmp_path}/landing")
    assert {"city", "City", "a.b `c`"} <= source_fields(landed.rows).keys()
    skip_reasons = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/landing/listings_skipped"), "city", "reason"
        )
    )
    assert skip_reasons.keys() == {"Error page", "Short record"}
    assert "has 2 fields" in skip_reasons["Short record"]


def test_ingest_copies_bytes_prevents_path_traversal_and_overwrites(spark, tmp_path):
    urls = {
        "first": "s://1/a.gz",
        "later": "s://2/a.gz",
        "absent": "s://3/a.gz",
        "parent": "s://4/..",
    }
    manifest_df = create_manifest(
        spark, {"Île + Ré": urls, "../out": {"first": "s://1/a.gz"}}
    )
    for version in (b"old", b"\x00\xff"):
        contents = [
            ("s://1/a.gz", b"1" + version),
            ("s://2/a.gz", b"2" + version),
            ("s://4/..", b""),
        ]
        ingestion.ingest(
            manifest_df,
            f"{tmp_path}/raw",
            spark.createDataFrame(contents, "url string, content binary"),
        )
    assert read_all_files(tmp_path) == {
        "raw/Île + Ré/a.gz": b"2\x00\xff",
        "raw/Île + Ré/%2E%2E": b"",
        "raw/..%2Fout/a.gz": b"1\x00\xff",
    }


def test_ingest_fetches_urls_from_yaml_manifest(spark, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "a.csv").write_bytes(b"abc")
    files_yaml = f"{{here: 'file:{tmp_path}/a.csv', gone: 'file:{tmp_path}/b.csv'}}"
    (tmp_path / "cities.yaml").write_text(
        f"cities:\n  - name: No\n    files: {files_yaml}\n"
    )
    results_df = ingestion.ingest(
        read_manifest(spark, f"{tmp_path}/cities.yaml"), f"{tmp_path}/raw"
    )
    assert collect_sorted_rows(results_df, "file_key", "status", "byte_count") == [
        ("gone", "missing", None),
        ("here", "saved", 3),
    ]
    assert read_all_files(tmp_path / "raw") == {"No/a.csv": b"abc"}


class FakeResponse(io.BytesIO):
    """Fake HTTP response that reports ``length`` bytes remaining at EOF, to simulate truncated downloads."""

    def __init__(self, content: bytes, length: int):
        super().__init__(content)
        self.length = length


@pytest.mark.parametrize(
    ("owed_at_last_try", "stored"), [(0, b"whole"), (9, b"earlier copy")]
)
def test_downloads_are_retried_and_never_leave_a_partial_file(
    tmp_path, monkeypatch, owed_at_last_try, stored
):
    responses = iter(
        [None, FakeResponse(b"who", 2), FakeResponse(b"whole", owed_at_last_try)]
    )

    def fake_urlopen(url, timeout):
        if response := next(responses):
            return response
        raise URLError("no route")

    monkeypatch.setattr(ingestion, "urlopen", fake_urlopen)
    monkeypatch.setattr(ingestion, "RETRY_PAUSE_SECONDS", 0)
    (tmp_path / "a.csv").write_bytes(b"earlier copy")
    result = ingestion.fetch(
        "https://files.example.invalid/a.csv", f"file:{tmp_path}/a.csv"
    )
    assert ("reason" in result) == (owed_at_last_try > 0)
    assert read_all_files(tmp_path) == {"a.csv": stored}
