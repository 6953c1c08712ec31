"""The star schema: listing, host and neighbourhood dimensions around a nightly fact table.

Cities load in ``source_ord`` order, and the earliest city takes priority when a key appears in several.
These functions apply that deduplication rule to all cities at once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.parsing import (
    normalize_room_type,
    null_if_missing,
    parse_number,
)
from stayscope.operators.day_sets import intersect_days, with_day_bit
from stayscope.operators.keys import (
    first_row,
    deduplicate_by_source_priority,
    earlier_source_overlap,
)
from stayscope.operators.listings import (
    host_attributes,
    filter_priced_listings,
    resolve_drifted_columns,
)
from stayscope.operators.lookups import lookup_table
from stayscope.operators.nights import (
    NIGHT_KEY,
    nights_with_valid_date,
    night_totals,
    parse_nights,
)
from stayscope.sources.records import add_missing_columns
from stayscope.sources.scratch import materialize

LISTING_COLUMNS = {
    "id": "bigint",
    "name": "string",
    "room_type": "string",
    "property_type": "string",
    "bedrooms": "double",
    "bathrooms": "double",
    "neighbourhood": "string",
    "host_id": "bigint",
    "city": "string",
}
HOST_COLUMNS = {
    "host_id": "bigint",
    "host_name": "string",
    "host_since": "date",
    "is_superhost": "boolean",
    "host_response_rate": "double",
    "city": "string",
}
NEIGHBOURHOOD_COLUMNS = {"neighbourhood": "string", "city": "string"}
NIGHT_COLUMNS = {
    "listing_id": "bigint",
    "date": "date",
    "available": "boolean",
    "price": "double",
    "city": "string",
}


def dim_listing(listings: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Return priced listings from the earliest city per id, keeping null ids and duplicates within that city."""
    resolved = resolve_drifted_columns(filter_priced_listings(listings), sources)
    typed = add_missing_columns(resolved, ["property_type"]).withColumns(
        {
            "name": null_if_missing("name"),
            "room_type": normalize_room_type("room_type"),
            "property_type": null_if_missing("property_type"),
            "bedrooms": parse_number("bedrooms"),
        }
    )
    return deduplicate_by_source_priority(
        typed.select(*LISTING_COLUMNS, "source_ord"), ["id"]
    ).drop("source_ord")


def dim_host(listings: DataFrame) -> DataFrame:
    """Return each host's attributes, even if null, from its first priced row. Null host ids yield one row per city."""
    hosts = (
        filter_priced_listings(listings)
        .withColumns(host_attributes())
        .select(*HOST_COLUMNS, "source_ord", "row_ord")
    )
    keyed_hosts = hosts.withColumn(
        "unknown_in", F.when(F.col("host_id").isNull(), F.col("city"))
    )
    return first_row(
        keyed_hosts, ["host_id", "unknown_in"], ["source_ord", "row_ord"]
    ).select(*HOST_COLUMNS)


def dim_neighbourhood(neighbourhoods: DataFrame) -> DataFrame:
    """Return the distinct neighbourhoods per city. Missing names yield one null entry per city."""
    return neighbourhoods.select(
        null_if_missing("neighbourhood").alias("neighbourhood"), "city"
    ).distinct()


def fact_availability(calendar: DataFrame) -> DataFrame:
    """Return all parsed rows from the earliest city per listing and date, plus all rows where either key is null."""
    return deduplicate_by_source_priority(parse_nights(calendar), NIGHT_KEY).select(
        *NIGHT_COLUMNS
    )


def fact_totals(calendar: DataFrame, *metrics: str) -> DataFrame:
    """Compute the given ``night_totals`` metrics of ``fact_availability`` per listing ``id``, without building it.

    A single pass computes each city's totals and day bitmask per listing and span. Nights are reprocessed
    only for spans whose days partially overlap those of earlier cities.
    """
    nights = with_day_bit(parse_nights(calendar.dropna(subset="listing_id")))
    spans = night_totals(
        nights, "source_ord", "span", also=[F.bit_or("bit").alias("days")]
    )
    overlap_mask = F.coalesce(
        earlier_source_overlap(F.col("days"), ["id", "span"], "source_ord"), F.lit(0)
    )
    spans = materialize(
        spans.select(
            "id", "source_ord", "span", "days", overlap_mask.alias("lost"), *metrics
        )
    )

    partial_overlaps = spans.where("lost NOT IN (0, days)")
    partial_overlaps = partial_overlaps.selectExpr(
        "id AS listing_id", "source_ord", "span AS part", "lost"
    )
    # Leave the span out of the join key so that dates are re-parsed only for matching rows.
    matches = with_day_bit(
        nights_with_valid_date(
            calendar.join(lookup_table(partial_overlaps), ["listing_id", "source_ord"])
        )
    )
    is_retained = (F.col("span") == F.col("part")) & (
        intersect_days(F.col("bit"), F.col("lost")) == 0
    )
    recomputed_totals = night_totals(matches.where(is_retained))
    subtotals = (
        spans.where("lost = 0")
        .select("id", *metrics)
        .union(recomputed_totals.select("id", *metrics))
    )
    return subtotals.groupBy("id").agg(*(F.sum(name).alias(name) for name in metrics))
