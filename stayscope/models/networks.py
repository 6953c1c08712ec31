"""Identify operators with multiple host accounts through shared licence numbers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.parsing import null_if_missing
from stayscope.operators.components import connected_components
from stayscope.operators.lookups import lookup_table
from stayscope.sources.scratch import materialize


def licence_number() -> Column:
    """Return the trimmed, uppercased licence, or null for placeholders without a digit, such as 'Exempt'."""
    text = null_if_missing("license")
    return F.when(
        text.rlike("[0-9]"), F.translate(F.trim(text), ascii_lowercase, ascii_uppercase)
    )


def host_networks(listings: DataFrame) -> DataFrame:
    """Return each host with its licence network's id (the minimum host id) and distinct host and listing counts."""
    listings_with_host = listings.dropna(subset="host_id")
    host_licences = materialize(
        listings_with_host.select(
            F.col("host_id").alias("a"), licence_number().alias("licence")
        ).distinct()
    )
    # Linking each host to the licence's minimum host id connects them all without generating every pair.
    min_host_ids = lookup_table(
        host_licences.dropna().groupBy("licence").agg(F.min("a").alias("b"))
    )
    roots = connected_components(
        host_licences.join(min_host_ids, "licence")
    ).withColumnRenamed("node", "host_id")

    def with_network_id(df: DataFrame) -> DataFrame:
        return df.join(roots, "host_id", "left").withColumn(
            "network_id", F.coalesce("root", "host_id")
        )

    networks = (
        with_network_id(listings_with_host)
        .groupBy("network_id")
        .agg(
            F.count_distinct("host_id").alias("network_hosts"),
            F.count_distinct("id").alias("network_listings"),
        )
    )
    members = with_network_id(listings_with_host.select("host_id").distinct()).join(
        lookup_table(networks), "network_id"
    )
    return members.select("host_id", *networks.columns)
