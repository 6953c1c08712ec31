"""Convert a manifest of CSV files into the landed tables used by loads, reports, checks and models."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.parsing import parse_date
from stayscope.operators.ordered import with_preceding_count, magnitude_block
from stayscope.plans import landing
from stayscope.plans.ingest import ingest
from stayscope.plans.layout import OutputLayout
from stayscope.session import concurrently
from stayscope.sources.landed import ANALYSED_LISTING_COLUMNS, CALENDAR_COLUMNS
from stayscope.sources.records import add_missing_columns
from stayscope.sources.scratch import materialize


def _listings_in_load_order(files: DataFrame) -> DataFrame:
    """Read the listings, numbering ``row_ord`` consecutively across cities in load order."""
    listing_files = files.where(F.col("file_name") == landing.LISTINGS_FILE)
    with_offsets = with_preceding_count(
        listing_files,
        [],
        magnitude_block(F.col("source_ord")),
        ["source_ord"],
        weight="record_count",
    )
    parts = F.transform(
        "parts",
        lambda part: part.withField(
            "records_before", part["records_before"] + F.col("rows_before")
        ),
    )
    records = landing.read_listings(
        materialize(with_offsets.withColumn("parts", parts))
    )
    return add_missing_columns(records.rows, ANALYSED_LISTING_COLUMNS)


_READERS = {
    "listings": _listings_in_load_order,
    "calendar": partial(landing.read_calendar, names=CALENDAR_COLUMNS),
    "neighbourhoods": landing.read_neighbourhoods,
    "reviews": landing.read_reviews,
}


def land_tables(
    manifest: DataFrame, out_dir: str, store: DataFrame | None = None
) -> DataFrame:
    """Overwrite the tables in ``<out_dir>/tables``, and return each city's status and row count per table.

    Cities must pass the same validation as in a full load. Reviews are optional, and ``warning``
    gives the reason if none were loaded. A city's ``snapshot_date`` is its earliest calendar date.
    """
    layout = OutputLayout(out_dir)
    ingest_results = ingest(manifest, layout.raw, store)
    checks = landing.check_files(
        landing.files_received(manifest, ingest_results, landing.KNOWN_FILES)
    )
    cities = landing.city_statuses(checks)

    def land_table(dataset: str) -> DataFrame:
        df = _READERS[dataset](landing.files_to_load(cities))
        return landing.overwrite_table(df, f"{layout.tables}/raw_{dataset}.parquet")

    tables = dict(
        zip(
            _READERS,
            concurrently(
                manifest.sparkSession,
                *(partial(land_table, dataset) for dataset in _READERS),
            ),
        )
    )
    snapshot_dates = (
        tables["calendar"]
        .groupBy("city")
        .agg(F.min(parse_date("date")).alias("snapshot_date"))
    )
    sources = cities.where(F.col("status") == "success").join(
        snapshot_dates, "city", "left"
    )
    landing.overwrite_table(
        sources.select("city", "source_ord", "snapshot_date", "listings_header"),
        f"{layout.tables}/city_sources.parquet",
    )

    report = cities.select("city", "status", "error", "warning")
    for dataset, df in tables.items():
        report = report.join(
            df.groupBy("city").agg(F.count("*").alias(f"{dataset}_rows")),
            "city",
            "left",
        )
    return report.fillna(0)
