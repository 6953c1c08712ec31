"""Market segments: k-means over listings' relative price, size and occupancy."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.parsing import parse_number
from stayscope.models.holdout import UNLIMITED_ITERATIONS
from stayscope.operators.listings import distinct_listings
from stayscope.operators.lookups import lookup_table
from stayscope.operators.nights import night_totals, parse_nights
from stayscope.sources.scratch import materialize

NUM_SEGMENTS = 6


def _build_segment_features(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    listings_with_bedrooms = distinct_listings(
        listings, bedrooms=parse_number("bedrooms")
    ).dropna(subset="bedrooms")
    booked_shares = night_totals(parse_nights(calendar), "city").select(
        "city",
        "id",
        (F.col("booked_nights") / F.col("total_nights")).alias("booked_share"),
    )
    joined = materialize(listings_with_bedrooms.join(booked_shares, ["city", "id"]))
    city_prices = lookup_table(
        joined.groupBy("city").agg(F.avg("price").alias("city_price"))
    )
    return joined.join(city_prices, "city").select(
        "city",
        "id",
        (F.col("price") / F.col("city_price")).alias("price_ratio"),
        "bedrooms",
        "booked_share",
    )


def listing_segments(
    listings: DataFrame,
    calendar: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Assign a ``segment`` to every listing with calendar data and a known bedroom count.

    Price is divided by the city mean and log-transformed, so segments are comparable across cities.
    The three features are standardized, and k-means iterates until no centroid moves by more than 0.01.
    """
    features = _build_segment_features(listings, calendar)
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    stages = [
        VectorAssembler(
            inputCols=["log_price_ratio", "bedrooms", "booked_share"],
            outputCol="unscaled",
        ),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(
            k=num_segments,
            seed=seed,
            maxIter=UNLIMITED_ITERATIONS,
            tol=0.01,
            predictionCol="segment",
        ),
    ]
    dataset = features.withColumn("log_price_ratio", F.log("price_ratio"))
    return (
        Pipeline(stages=stages)
        .fit(dataset)
        .transform(dataset)
        .select(*features.columns, "segment")
    )
