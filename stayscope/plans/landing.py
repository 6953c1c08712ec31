"""Validate the cities' raw CSV files and land their records as Parquet.

The files are parsed only once, in this stage. All downstream jobs read the landed tables.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.parsing import parse_integer
from stayscope.operators.listings import parse_ids
from stayscope.operators.nights import parse_nights
from stayscope.plans.run_records import status_from_error
from stayscope.plans.star import NIGHT_COLUMNS
from stayscope.session import concurrently
from stayscope.sources.city_csv import CityRecords, list_city_folders
from stayscope.sources.csv_reader import inspect_csv, read_csv
from stayscope.sources.landed import (
    REQUIRED_CALENDAR_COLUMNS,
    REQUIRED_LISTING_COLUMNS,
    REQUIRED_NEIGHBOURHOOD_COLUMNS,
    REQUIRED_REVIEW_COLUMNS,
    REVIEW_COLUMNS,
    missing_column_names,
)
from stayscope.sources.records import header_names, add_missing_columns
from stayscope.sources.scratch import materialize
from stayscope.sources.tables import Table

LISTINGS_FILE = "listings.csv.gz"
CALENDAR_FILE = "calendar.csv.gz"
NEIGHBOURHOODS_FILE = "neighbourhoods.csv"
REVIEWS_FILE = "reviews.csv.gz"

# Files required to load a city, mapped to their required columns.
INPUT_FILES = {
    LISTINGS_FILE: REQUIRED_LISTING_COLUMNS,
    CALENDAR_FILE: REQUIRED_CALENDAR_COLUMNS,
    NEIGHBOURHOODS_FILE: REQUIRED_NEIGHBOURHOOD_COLUMNS,
}
KNOWN_FILES = INPUT_FILES | {REVIEWS_FILE: REQUIRED_REVIEW_COLUMNS}

# An escaped city name plus a suffix, such as the profile's, must fit the 255-byte file name limit.
MAX_CITY_NAME_BYTES = 230
_ESCAPED_IN_PATHS = r"""[\p{Cntrl}"#%'*/:=?\\{\[\]^]"""


def _explode_file_names(cities: DataFrame, names: Iterable[str]) -> DataFrame:
    return cities.withColumn("file_name", F.explode(F.lit(list(names))))


def expected_file_paths(
    spark: SparkSession, raw_dir: str, names: Iterable[str] = INPUT_FILES
) -> DataFrame:
    """Return the expected ``path`` of each named file in each city folder under ``raw_dir``."""
    files = _explode_file_names(list_city_folders(spark, raw_dir), names)
    return files.select(
        "city", "file_name", F.concat_ws("/", "folder", "file_name").alias("path")
    )


def _concat_distinct(message: Column) -> Column:
    return F.nullif(F.array_join(F.sort_array(F.collect_set(message)), "; "), F.lit(""))


def files_received(
    manifest: DataFrame, ingest_results: DataFrame, names: Iterable[str] = INPUT_FILES
) -> DataFrame:
    """List each city's input files, setting ``path`` only for newly ingested ones so stale copies are ignored.

    ``fetch`` holds the city's fetch start time (``started``), total duration (``seconds``) and ``failures``.
    """
    paths = F.map_from_entries(
        F.collect_set(F.when(F.isnotnull("path"), F.struct("file_name", "path")))
    )
    failures = _concat_distinct(
        F.concat("file_key", F.lit(" not saved: "), "reason")
    ).alias("failures")
    fetch = F.struct(
        F.min("started").alias("started"), F.sum("seconds").alias("seconds"), failures
    )
    ingested = ingest_results.groupBy("city").agg(
        paths.alias("paths"), fetch.alias("fetch")
    )
    expected = _explode_file_names(
        manifest.select("city", "source_ord").join(ingested, "city", "left"), names
    )
    return expected.withColumn("path", F.try_element_at("paths", "file_name")).drop(
        "paths"
    )


def check_files(files: DataFrame) -> DataFrame:
    """Validate each file by reading it in full and add a ``verdict``: missing, unreadable, missing_columns or ok."""
    required = F.create_map(
        *(
            F.lit(item)
            for name, columns in KNOWN_FILES.items()
            for item in (name, list(columns))
        )
    )
    validation_status = (
        F.when(~F.col("found"), "missing")
        .when(F.col("damage").isNotNull(), "unreadable")
        .when(F.col("missing_columns").isNotNull(), "missing_columns")
        .otherwise("ok")
    )
    missing = missing_column_names(F.col("header"), required[F.col("file_name")])
    checks = inspect_csv(files).withColumns(
        {"column_count": F.array_size("header"), "missing_columns": missing}
    )
    return checks.withColumn("verdict", validation_status)


def problem() -> Column:
    """Return a file's validation error message, or null if the file is valid."""
    message = F.concat_ws(": ", "file_name", "verdict", "damage", "missing_columns")
    return F.when(F.col("verdict") != "ok", message)


def city_statuses(checks: DataFrame) -> DataFrame:
    """Aggregate validated ``files_received`` rows per city into ``status``, ``listings_header`` and ``files``.

    An invalid required file sets ``error`` and fails the city. An invalid optional file only sets ``warning``.
    ``end_time`` is ``start_time`` plus the time spent fetching and validating that city's files.
    """
    is_required = F.col("file_name").isin(*INPUT_FILES)
    name_bytes = F.octet_length("city") + 2 * F.regexp_count(
        "city", F.lit(_ESCAPED_IN_PATHS)
    )
    reason = F.when(
        name_bytes > MAX_CITY_NAME_BYTES, "the name is too long for a folder"
    ).when(is_required, problem())
    error = F.when(
        _concat_distinct(reason).isNotNull(),
        F.concat_ws("; ", _concat_distinct(reason), F.max("fetch.failures")),
    )
    start = F.min(F.least("fetch.started", "started"))
    seconds = F.coalesce(F.max("fetch.seconds"), F.lit(0)) + F.sum("seconds")
    return materialize(
        checks.groupBy("city", "source_ord").agg(
            status_from_error(error).alias("status"),
            error.alias("error"),
            _concat_distinct(F.when(~is_required, problem())).alias("warning"),
            start.alias("start_time"),
            (start + F.make_dt_interval(secs=seconds.cast("decimal(18, 6)"))).alias(
                "end_time"
            ),
            F.max(F.when(F.col("file_name") == LISTINGS_FILE, F.col("header"))).alias(
                "listings_header"
            ),
            F.collect_list(
                F.struct("file_name", "verdict", "header", "record_count", "parts")
            ).alias("files"),
        )
    )


def files_to_load(cities: DataFrame) -> DataFrame:
    """Return the file checks of the cities whose status is success."""
    return cities.where(F.col("status") == "success").select(
        "city", "source_ord", F.inline("files")
    )


def require_valid_files(checks: DataFrame) -> DataFrame:
    """Return ``checks`` if all files are valid; otherwise raise a ``ValueError`` describing one failure."""
    failure = checks.select("city", problem().alias("problem")).dropna().first()
    if failure:
        raise ValueError(f"{failure.city}: {failure.problem}")
    return checks


def _filter_valid_files(checks: DataFrame, file_name: str) -> DataFrame:
    return checks.where((F.col("file_name") == file_name) & (F.col("verdict") == "ok"))


def _read(files: DataFrame, names: Sequence[str]) -> DataFrame:
    id_columns = [
        column for column in ("city", "source_ord") if column in files.columns
    ]
    return read_csv(files.select(*id_columns, F.inline("parts")), names)


def read_listings(checks: DataFrame) -> CityRecords:
    """Load all readable listings files into one table with the union of their columns and the required ones."""
    files = checks.where(
        (F.col("file_name") == LISTINGS_FILE) & F.col("header").isNotNull()
    )
    df = add_missing_columns(
        _read(files, header_names(files)), REQUIRED_LISTING_COLUMNS
    )
    return CityRecords(files.select("city", "header"), parse_ids(df))


def read_calendar(
    checks: DataFrame, names: Sequence[str] = REQUIRED_CALENDAR_COLUMNS
) -> DataFrame:
    """Read the named columns of the valid calendar files as strings, parsing ``listing_id`` as an integer."""
    df = _read(_filter_valid_files(checks, CALENDAR_FILE), names)
    return df.withColumn("listing_id", parse_integer("listing_id")).drop("row_ord")


def read_neighbourhoods(checks: DataFrame) -> DataFrame:
    """Read the neighbourhood names from the valid neighbourhood files."""
    return _read(
        _filter_valid_files(checks, NEIGHBOURHOODS_FILE), REQUIRED_NEIGHBOURHOOD_COLUMNS
    ).drop("row_ord")


def read_reviews(checks: DataFrame) -> DataFrame:
    """Read the valid reviews files as strings, parsing the id columns as integers."""
    df = _read(_filter_valid_files(checks, REVIEWS_FILE), REVIEW_COLUMNS).drop(
        "source_ord", "row_ord"
    )
    return df.withColumns(
        {name: parse_integer(name) for name in ("listing_id", "id", "reviewer_id")}
    )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table whose schema depends on the source files, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_skipped_files(skipped: DataFrame, path: str) -> None:
    """Write the city, path and ``reason`` for each file skipped after validation."""
    overwrite_table(skipped.select("city", "path", problem().alias("reason")), path)


def land_listings(spark: SparkSession, raw_dir: str, landing_dir: str) -> CityRecords:
    """Write all cities' listings to ``listings``, along with ``listings_headers`` and ``listings_skipped``."""
    checks = check_files(expected_file_paths(spark, raw_dir, [LISTINGS_FILE]))
    records = read_listings(checks)
    headers, listings, _ = concurrently(
        spark,
        lambda: overwrite_table(records.headers, f"{landing_dir}/listings_headers"),
        lambda: overwrite_table(records.rows, f"{landing_dir}/listings"),
        lambda: write_skipped_files(
            checks.where(F.col("header").isNull()), f"{landing_dir}/listings_skipped"
        ),
    )
    return CityRecords(headers, listings)


def land_calendar(spark: SparkSession, raw_dir: str, landing_dir: str) -> DataFrame:
    """Write all cities' parsed nights to ``calendar``, partitioned by city, along with ``calendar_skipped``."""
    checks = check_files(expected_file_paths(spark, raw_dir, [CALENDAR_FILE]))
    table = Table(
        spark,
        f"{landing_dir}/calendar",
        {"city": "string"} | NIGHT_COLUMNS,
        partition="city",
    )
    concurrently(
        spark,
        lambda: table.replace(parse_nights(read_calendar(checks))),
        lambda: write_skipped_files(
            checks.where(F.col("verdict") != "ok"), f"{landing_dir}/calendar_skipped"
        ),
    )
    return table.read()
