"""Predict superhost status by logistic regression on features aggregated from each host's listings."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.arithmetic import clamp
from stayscope.functions.parsing import parse_flag, parse_number, parse_percent
from stayscope.models.holdout import split_by_id
from stayscope.sources.scratch import materialize

REGULARIZATION = 0.02
_RATE_COLUMNS = ("host_response_rate", "host_acceptance_rate")
_SCORE_COLUMNS = (
    "review_scores_rating",
    "review_scores_cleanliness",
    "review_scores_communication",
)
_COUNT_COLUMNS = ("number_of_reviews", "number_of_reviews_ltm", "reviews_per_month")
_FLAG_COLUMNS = ("host_identity_verified", "instant_bookable")


def _host_features() -> dict[str, Column]:
    """Return per-host feature aggregations, clamping rates and scores to valid ranges so outliers cannot dominate."""
    return {
        **{name: F.avg(clamp(parse_percent(name), 0, 100)) for name in _RATE_COLUMNS},
        **{name: F.avg(clamp(parse_number(name), 1, 5)) for name in _SCORE_COLUMNS},
        **{name: F.avg(F.log1p(F.abs(parse_number(name)))) for name in _COUNT_COLUMNS},
        **{name: F.avg(parse_flag(name).cast("double")) for name in _FLAG_COLUMNS},
        "listing_rows": F.log(F.count("*")),
    }


def superhost_model(listings: DataFrame) -> DataFrame:
    """Return a superhost ``score`` from 0 to 1 for every host, including those whose flag is missing.

    The label comes from the host's first row. The model is fitted on the 'train' split only, and the
    score is null unless that split contains both classes. Missing features are imputed with the training mean.
    """
    features = _host_features()
    hosts = (
        listings.dropna(subset="host_id")
        .groupBy("host_id")
        .agg(
            F.min_by(parse_flag("host_is_superhost"), "row_ord").alias("is_superhost"),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    split = split_by_id("host_id", "is_superhost", "unknown")
    hosts = materialize(
        hosts.withColumns(
            {"split": split, "label": F.col("is_superhost").cast("double")}
        )
    )
    is_train = F.col("split") == "train"
    superhost_share, *feature_means = (
        hosts.where(is_train).agg(*map(F.avg, ["label", *features])).first()
    )

    score = F.lit(None).cast("double")
    if superhost_share not in (None, 0, 1):
        hosts = hosts.fillna(
            {name: mean or 0.0 for name, mean in zip(features, feature_means)}
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        classifier = LogisticRegression(regParam=REGULARIZATION, tol=1e-5)
        hosts = (
            Pipeline(stages=[assembler, classifier])
            .fit(hosts.where(is_train))
            .transform(hosts)
        )
        score = vector_to_array(F.col("probability"))[1]
    return hosts.select("host_id", "split", "is_superhost", score.alias("score"))
