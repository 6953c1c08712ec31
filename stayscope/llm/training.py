"""Shared classifier training utilities: bounded stratified sampling and score calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.corpus import uniform, text_or_empty
from stayscope.operators.lookups import lookup_table
from stayscope.sources.scratch import materialize

FOLDS = 4
_OVERSAMPLING_FACTOR = 1.25


def sample_by_label(
    documents: DataFrame, labels: DataFrame, per_label: int
) -> DataFrame:
    """Materialize up to ``per_label`` full texts per label, with ``doc_id``, ``label``, ``weight`` and ``fold``.

    ``labels`` must have ``doc_id`` and ``label``. Ids are sampled first, so only sampled text is shuffled.
    ``weight`` is the number of labelled documents that a row represents, and identical texts share a
    ``fold``. Null ids, null labels and empty texts are dropped. Rows are deduplicated by id and label,
    keeping the lexicographically smallest text.
    """
    valid_labels = (
        labels.select("doc_id", "label").dropna().withColumn("draw", uniform("doc_id"))
    )
    rate = F.least(
        F.lit(1.0), _OVERSAMPLING_FACTOR * per_label / F.approx_count_distinct("doc_id")
    )
    rates = lookup_table(valid_labels.groupBy("label").agg(rate.alias("rate")))
    oversampled = (
        valid_labels.join(rates, "label").where("draw < rate").groupBy("label", "rate")
    )
    ranked = oversampled.agg(
        F.sort_array(F.collect_set(F.struct("draw", "doc_id"))).alias("ids")
    )
    weight = F.greatest(F.lit(1.0), F.size("ids") / per_label) / F.col("rate")
    weighted = ranked.select(
        "label",
        weight.alias("weight"),
        F.slice("ids.doc_id", 1, per_label).alias("ids"),
    )
    sampled_ids = lookup_table(
        weighted.select("label", "weight", F.explode("ids").alias("doc_id"))
    )

    texts = (
        documents.select("doc_id", text_or_empty().alias("text"))
        .where(F.col("text") != "")
        .join(sampled_ids, "doc_id")
    )
    sample = texts.groupBy("doc_id", "label", "weight").agg(F.min("text").alias("text"))
    return materialize(sample.withColumn("fold", F.pmod(F.xxhash64("text"), FOLDS)))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit logistic regression coefficients on targets in [0, 1], with L2 regularisation towards ``prior``."""

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        ridge = penalty / 2 * np.sum((coefficients - prior) ** 2)
        return weights @ (np.logaddexp(0, logits) - targets * logits) + ridge

    coefficients = prior.astype(float)
    while True:
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - targets)) + penalty * (
            coefficients - prior
        )
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        prev_loss = loss(coefficients)
        while loss(coefficients - step) > prev_loss:
            step /= 2
        coefficients = coefficients - step
        if not prev_loss - loss(coefficients) > 1e-10 * (1 + prev_loss):
            return coefficients


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic mapping from a classifier's raw scores to the probability of label 1."""

    intercept: float
    slopes: np.ndarray

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Calibration":
        """Fit on out-of-fold ``scores``: one row per example, from a model not trained on that example."""
        if not len(labels):
            return cls(0.0, np.zeros(scores.shape[1]))
        mean = scores.mean(axis=0)
        std = np.maximum(scores.std(axis=0), 1e-6)
        features = np.column_stack([np.ones(len(labels)), (scores - mean) / std])
        positives = np.sum(labels == 1)
        negatives = np.sum(labels != 1)
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        coefs = fit_logistic(
            features,
            targets,
            weights / weights.mean(),
            np.zeros(features.shape[1]),
            penalty=0.1,
        )
        slopes = coefs[1:] / std
        return cls(coefs[0] - slopes @ mean, slopes)

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid((scores * self.slopes).sum(axis=1) + self.intercept).round(9)
