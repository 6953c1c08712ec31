"""Estimate a listing's nightly price from its location and features.

The log price is the sum of three components, each fitted to the residuals of the previous ones: a
city effect, a ridge regression on listing features, and a neighbourhood effect. Location effects are
group means with shrinkage, so they need only an aggregation and a join regardless of cardinality.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.arithmetic import clamp, positive_or_null
from stayscope.functions.json_text import parse_string_set
from stayscope.functions.parsing import (
    normalize_room_type,
    null_if_missing,
    parse_money,
    parse_number,
)
from stayscope.models.holdout import UNLIMITED_ITERATIONS, split_by_id
from stayscope.operators.keys import first_row
from stayscope.operators.listings import resolve_drifted_columns
from stayscope.operators.lookups import lookup_table
from stayscope.sources.scratch import materialize

# Shrinkage strength: a location's mean gets 50% weight when it is based on this many listings.
CITY_PRIOR_ROWS = 1
NEIGHBOURHOOD_PRIOR_ROWS = 8
FEATURE_PRIOR_ROWS = 8

# Hashing features into this many buckets fixes the model size without dropping any feature.
NUM_HASHED_FEATURES = 1 << 14
# Sizes are log-transformed. The first few thresholds, which cover most listings, also get an indicator each.
_SIZE_STEPS = 12
_SIZE_COLUMNS = ("bedrooms", "bathrooms", "accommodates")


def _feature_tokens() -> Column:
    """Encode features as tokens like ``room=Private room``. Three bedrooms give ``bedrooms>0`` to ``bedrooms>2``."""

    def fill_unknown(tokens: Column, name: str) -> Column:
        return F.coalesce(tokens, F.lit([f"{name}=unknown"]))

    def encode_thresholds(name: str) -> Column:
        count = F.ceil(clamp(parse_number(name), 0, _SIZE_STEPS)).cast("int")
        return fill_unknown(
            F.slice(
                F.lit([f"{name}>{threshold}" for threshold in range(_SIZE_STEPS)]),
                1,
                count,
            ),
            name,
        )

    categoricals = {
        "room": normalize_room_type("room_type"),
        "property": null_if_missing("property_type"),
    }
    return F.concat(
        F.array(
            *(
                F.concat_ws("=", F.lit(name), value)
                for name, value in categoricals.items()
            )
        ),
        *map(encode_thresholds, _SIZE_COLUMNS),
        fill_unknown(parse_string_set(F.col("amenities")), "amenities"),
    )


def _get_training_residuals(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train").withColumn(
        "residual", F.log("price") - F.col("estimate")
    )


def _add_location_effect(
    df: DataFrame, location_cols: Sequence[str], prior_rows: int
) -> DataFrame:
    effects = (
        _get_training_residuals(df)
        .groupBy(*location_cols)
        .agg((F.sum("residual") / (F.count("*") + prior_rows)).alias("level"))
    )
    joined = df.join(lookup_table(effects), list(location_cols), "left").fillna(
        {"level": 0}
    )
    return joined.withColumn("estimate", F.col("estimate") + F.col("level")).drop(
        "level"
    )


def _add_feature_effects(df: DataFrame, train_count: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="words",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    assembler = VectorAssembler(
        inputCols=["words", *_SIZE_COLUMNS], outputCol="features"
    )
    ridge = LinearRegression(
        labelCol="residual",
        solver="l-bfgs",
        maxIter=UNLIMITED_ITERATIONS,
        tol=1e-4,
        standardization=False,
        regParam=FEATURE_PRIOR_ROWS / train_count,
    )
    scored = (
        Pipeline(stages=[hashing_tf, assembler, ridge])
        .fit(_get_training_residuals(df))
        .transform(df)
    )
    adjusted = scored.withColumn("estimate", F.col("estimate") + F.col("prediction"))
    return materialize(
        adjusted.drop("traits", "words", *_SIZE_COLUMNS, "features", "prediction")
    )


def price_model(listings: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Return a ``predicted_price`` for every listing id, including those that cleaning drops for a missing price.

    The model is fitted on the 'train' split only, so the 'test' split can be used for evaluation.
    Predictions are clamped to the range of the training prices, and are null if there are none.
    """
    projected = resolve_drifted_columns(listings.dropna(subset="id"), sources).select(
        "id",
        "row_ord",
        "city",
        "neighbourhood",
        "price",
        "room_type",
        "property_type",
        "amenities",
        *_SIZE_COLUMNS,
    )
    dataset = first_row(projected, ["id"], ["row_ord"]).select(
        "id",
        "city",
        "neighbourhood",
        positive_or_null(parse_money("price")).alias("price"),
        _feature_tokens().alias("traits"),
        *(
            F.log1p(F.greatest(parse_number(name), F.lit(0))).alias(name)
            for name in _SIZE_COLUMNS
        ),
    )
    dataset = materialize(
        dataset.withColumn("split", split_by_id("id", "price", "unpriced"))
    )
    summary_aggs = F.count("*"), F.avg(F.log("price")), F.min("price"), F.max("price")
    train_count, mean_log_price, min_price, max_price = (
        dataset.where(F.col("split") == "train").agg(*summary_aggs).first()
    )

    prediction = F.lit(None).cast("double")
    if train_count:
        dataset = _add_location_effect(
            dataset.withColumn("estimate", F.lit(mean_log_price)),
            ["city"],
            CITY_PRIOR_ROWS,
        )
        dataset = _add_feature_effects(dataset, train_count)
        dataset = _add_location_effect(
            dataset, ["city", "neighbourhood"], NEIGHBOURHOOD_PRIOR_ROWS
        )
        prediction = clamp(F.round(F.exp("estimate"), 2), min_price, max_price)
    return dataset.select(
        "id", "city", "split", "price", prediction.alias("predicted_price")
    )
