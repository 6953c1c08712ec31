"""Column-level checks for missing columns, empty columns and data lost during parsing and cleaning."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions import parsing
from stayscope.functions.arithmetic import percent
from stayscope.operators.profiling import (
    COLUMN_KEY,
    cells,
    header_columns,
    profile_columns,
)
from stayscope.sources.city_csv import CityRecords
from stayscope.sources.landed import UPDATE_METADATA_COLUMNS, REQUIRED_LISTING_COLUMNS
from stayscope.sources.records import field_names_array, source_fields

Parsers = Mapping[str, Callable[[str], Column]]

LISTING_PARSERS: Parsers = {
    "price": parsing.parse_money,
    "bedrooms": parsing.parse_number,
    "bathrooms": parsing.parse_number,
    "reviews_per_month": parsing.parse_number,
    "last_review": parsing.parse_date,
    "host_since": parsing.parse_date,
    "host_is_superhost": parsing.parse_flag,
    "host_response_rate": parsing.parse_percent,
    "room_type": parsing.normalize_room_type,
}
CALENDAR_PARSERS: Parsers = {
    "date": parsing.parse_date,
    "available": parsing.parse_flag,
    "price": parsing.parse_money,
}


def profile_table(df: DataFrame) -> DataFrame:
    """Return the per-city data quality profile of a raw table whose cities all have the same columns."""
    headers = (
        df.select("city")
        .distinct()
        .withColumn("header", field_names_array(source_fields(df)))
    )
    return profile_columns(CityRecords(headers, df)).drop("column_count")


def header_drift(records: CityRecords) -> DataFrame:
    """Classify every known or required column as 'absent', 'empty' or 'filled' for each city."""
    column_names = sorted({*records.names(), *REQUIRED_LISTING_COLUMNS})
    filled_counts = (
        cells(records.rows, "city")
        .groupBy(*COLUMN_KEY)
        .agg(F.count("*").alias("filled_rows"))
    )
    city_columns = (
        records.headers.select(
            "city", F.explode(field_names_array(column_names)).alias("column_name")
        )
        .join(header_columns(records.headers), COLUMN_KEY, "left")
        .join(filled_counts, COLUMN_KEY, "left")
        .fillna({"filled_rows": 0})
    )
    state = F.when(F.col("position").isNull(), "absent").when(
        F.col("filled_rows") == 0, "empty"
    )
    state = state.otherwise("filled")
    return city_columns.select(
        *COLUMN_KEY,
        "position",
        state.alias("state"),
        "filled_rows",
        F.col("column_name").isin(*REQUIRED_LISTING_COLUMNS).alias("is_required"),
        F.count_if(state == "filled")
        .over(Window.partitionBy("column_name"))
        .alias("cities_filled"),
    )


def cleaning_counters(sources: DataFrame, listings: DataFrame) -> DataFrame:
    """Count the rows that cleaning drops and keeps per city, and how many kept rows are flagged or imputed."""
    is_priced = F.coalesce(parsing.parse_money("price") > 0, F.lit(False))
    counters = listings.groupBy("city").agg(
        F.count("*").alias("input_rows"),
        F.count_if(~is_priced).alias("dropped_rows"),
        F.count_if(is_priced).alias("kept_rows"),
        F.count_if(is_priced & parsing.normalize_room_type("room_type").isNull()).alias(
            "unknown_room_types"
        ),
        F.count_if(
            is_priced & parsing.parse_number("reviews_per_month").isNull()
        ).alias("filled_review_rates"),
    )
    return sources.select("city").join(counters, "city", "left").fillna(0)


def parse_losses(df: DataFrame, parsers: Parsers) -> DataFrame:
    """Count missing, unparseable and parsed values per city and column, and find the most common unparseable value."""

    def build_parse_result(name: str) -> Column:
        text = parsing.null_if_missing(name)
        unparsed = F.when(parsers[name](name).isNull(), text)
        return F.struct(
            F.lit(name).alias("column_name"),
            text.isNull().alias("missing"),
            unparsed.alias("lost"),
        )

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    parse_results = df.select(
        "city", F.inline(F.array(*map(build_parse_result, parsers)))
    )
    parse_failed = F.col("lost").isNotNull()
    return (
        parse_results.groupBy(*parse_results.columns)
        .count()
        .groupBy(*COLUMN_KEY)
        .agg(
            sum_counts_if(F.col("missing")).alias("missing_count"),
            sum_counts_if(parse_failed).alias("lost_count"),
            sum_counts_if(~F.col("missing") & ~parse_failed).alias("parsed_count"),
            F.min(F.when(parse_failed, F.struct(-F.col("count"), "lost")))[
                "lost"
            ].alias("top_lost_value"),
        )
    )


def profile_drift(updates: DataFrame) -> DataFrame:
    """Compare each snapshot's per-column null rates with the city's previous snapshot, flagging newly empty columns."""
    fields = source_fields(updates.drop(*UPDATE_METADATA_COLUMNS))
    snapshots = updates.groupBy("city", "snapshot_date").agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(parsing.null_if_missing(field).isNull()).alias(name)
            for name, field in fields.items()
        ),
    )
    null_counts = snapshots.unpivot(
        ["city", "snapshot_date", "row_count"], None, "column_name", "null_count"
    )
    snapshot_window = Window.partitionBy(*COLUMN_KEY).orderBy("snapshot_date")
    null_rate = percent("null_count", "row_count")
    is_empty = F.col("null_count") == F.col("row_count")
    return null_counts.select(
        "city",
        "snapshot_date",
        "column_name",
        "row_count",
        "null_count",
        null_rate.alias("null_rate_pct"),
        F.lag("snapshot_date").over(snapshot_window).alias("previous_date"),
        F.lag(null_rate).over(snapshot_window).alias("previous_null_rate_pct"),
        (is_empty & ~F.lag(is_empty, default=True).over(snapshot_window)).alias(
            "went_empty"
        ),
    )
