"""Spatial analysis of listings: density-based hotspots and duplicate listing detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.geo import chord_to_arc, chord
from stayscope.functions.parsing import (
    with_pushdown_barrier,
    normalize_room_type,
    null_if_missing,
    parse_number,
)
from stayscope.operators.components import connected_components
from stayscope.operators.density import chain_clusters, density_clusters
from stayscope.operators.keys import first_row
from stayscope.operators.listings import located_listings, with_position
from stayscope.operators.lookups import lookup_table, filter_by_keys
from stayscope.sources.scratch import materialize

# Listings with conflicting non-null values in any of these columns are different homes.
_MATCH_ATTRIBUTES = ("bedrooms", "room_type", "unit")
_UNIT_NUMBER = r"(?i)(?:#|\b(?:apartment|apt|flat|no|room|studio|suite|unit)\W{1,2})([0-9]+[a-z]?)\b"


def listing_hotspots(
    listings: DataFrame, within_m: float = 200.0, min_listings: int = 5
) -> DataFrame:
    """Cluster each city's geolocated listings by density, returning each listing's role, cluster id and size."""
    clustered = density_clusters(
        located_listings(listings), ["city"], within_m, min_listings
    )
    members = materialize(clustered.withColumnRenamed("cluster", "hotspot_id"))
    hotspot_sizes = members.groupBy("city", "hotspot_id").agg(
        F.count("*").alias("hotspot_size")
    )
    members_with_size = members.join(
        lookup_table(hotspot_sizes), ["city", "hotspot_id"], "left"
    )
    return members_with_size.select("city", "id", "role", "hotspot_id", "hotspot_size")


def _with_signatures(listings: DataFrame) -> DataFrame:
    """Add signatures for the full name (``whole``) and its shortened variants (``shortened``).

    A signature is the XOR of the distinct word hashes, so removing a word takes one more XOR.
    Each variant drops either a single word or a suffix of up to half the words.
    """

    def append_prefix_signature(acc: Column, word_hash: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1).bitwiseXOR(word_hash))

    words = F.array_distinct(
        F.regexp_extract_all(F.lower("name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    hashed = listings.withColumn(
        "words",
        with_pushdown_barrier(F.transform(words, lambda word: F.xxhash64(word))),
    )
    prefix_signatures = F.aggregate(
        "words", F.array(F.lit(0)).cast("array<bigint>"), append_prefix_signature
    )
    with_prefixes = hashed.where(F.size("words") > 0).withColumn(
        "by_length", prefix_signatures
    )

    full_signature = F.element_at("by_length", -1)
    max_suffix_length = F.shiftright(F.size("words"), 1)
    without_word = F.transform(
        "words", lambda word_hash: full_signature.bitwiseXOR(word_hash)
    )
    without_suffix = F.slice("by_length", -1 - max_suffix_length, max_suffix_length)
    return with_prefixes.withColumns(
        {
            "whole": full_signature,
            "shortened": F.array_union(without_word, without_suffix),
        }
    )


def _group_similar_listings(listings: DataFrame) -> DataFrame:
    """Assign ``lookalike`` blocking keys to listings with the same city, a similar name, and the same bedrooms or host.

    Each block must match some listing's full name, which keeps 'flat with stove' separate from
    'flat with desk'. Blocks are split on every attribute with conflicting values, so that a listing
    with a null attribute cannot transitively link listings that conflict.
    """
    signatures = _with_signatures(listings)
    bedrooms_key = F.xxhash64(F.lit("size"), "city", "bedrooms", "signature")
    host_key = F.when(
        F.col("host_id").isNotNull(),
        F.xxhash64(F.lit("host"), "city", "host_id", "signature"),
    )

    def explode_blocking_keys(signature: Column) -> DataFrame:
        blocking_key = F.explode(F.array(bedrooms_key, host_key)).alias("lookalike")
        return signatures.withColumn("signature", signature).select(
            "city", "id", "at", *_MATCH_ATTRIBUTES, blocking_key
        )

    full_name_rows = explode_blocking_keys(F.col("whole"))
    variant_rows = filter_by_keys(
        explode_blocking_keys(F.explode("shortened")),
        full_name_rows.select("lookalike").distinct(),
    )
    members = materialize(
        full_name_rows.unionByName(variant_rows).dropna(subset=["at", "lookalike"])
    )
    conflict_flags = F.struct(
        *((F.min(attr) != F.max(attr)).alias(attr) for attr in _MATCH_ATTRIBUTES)
    )
    blocks = members.groupBy("lookalike").agg(
        F.count("*").alias("size"), conflict_flags.alias("disputed")
    )
    candidates = members.join(
        lookup_table(blocks.where(F.col("size") > 1)), "lookalike"
    )
    sub_block_key = F.to_json(
        F.struct(
            *(
                F.when(F.col("disputed")[attr], F.col(attr)).alias(attr)
                for attr in _MATCH_ATTRIBUTES
            )
        )
    )
    return materialize(
        candidates.select(
            "city",
            "id",
            "at",
            F.xxhash64("lookalike", sub_block_key).alias("lookalike"),
        )
    )


def relisted_homes(listings: DataFrame, within_m: float = 60.0) -> DataFrame:
    """Find listings of the same home under different ids, so that supply can be deduplicated.

    Two listings in a city match if they are within ``within_m`` metres, have the same number of
    bedrooms or the same host, and their names differ at most in case, punctuation, word order and
    either one extra word, such as 'new', or an added suffix. Conflicting non-null bedroom counts,
    room types or unit numbers prevent a match. Matching is transitive. ``home_id`` is the home's
    minimum listing id, and its other listings are flagged as duplicates.
    """
    parsed = listings.dropna(subset="id").withColumns(
        {
            "name": null_if_missing("name"),
            "bedrooms": parse_number("bedrooms"),
            "room_type": normalize_room_type("room_type"),
            "unit": F.nullif(
                F.lower(F.regexp_extract("name", _UNIT_NUMBER, 1)), F.lit("")
            ),
        }
    )
    projected = parsed.select(
        "city",
        "id",
        "row_ord",
        "host_id",
        "name",
        *_MATCH_ATTRIBUTES,
        "latitude",
        "longitude"
    )
    unique_listings = materialize(
        with_position(first_row(projected, ["city", "id"], ["row_ord"]))
    )

    clusters = chain_clusters(
        _group_similar_listings(unique_listings), ["city", "lookalike"], within_m
    )
    roots = connected_components(
        clusters.withColumnsRenamed({"id": "a", "cluster": "b"}), ["city"]
    )
    canonical_listings = (
        roots.groupBy("city", F.col("root").alias("id"))
        .count()
        .join(unique_listings, ["city", "id"])
    )
    canonical_listings = canonical_listings.selectExpr(
        "city", "id AS home_id", "count + 1 AS home_listings", "at AS home_at"
    )
    labelled = unique_listings.join(
        roots.withColumnRenamed("node", "id"), ["city", "id"], "left"
    )
    labelled = labelled.withColumn("home_id", F.coalesce("root", "id"))
    return labelled.join(lookup_table(canonical_listings), ["city", "home_id"]).select(
        "city",
        "home_id",
        "id",
        "host_id",
        "name",
        "home_listings",
        (F.col("id") != F.col("home_id")).alias("is_duplicate"),
        F.round(chord_to_arc(chord(F.col("at"), F.col("home_at"))), 1).alias(
            "distance_m"
        ),
    )
