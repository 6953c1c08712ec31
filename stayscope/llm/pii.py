"""Detect PII with weak supervision, using only built-in Spark functions on the texts.

Labelers vote on candidate spans. Expectation-maximisation estimates each labeler's reliability from
their agreement across the corpus (Ratner et al., "Data Programming", 2016), and the resulting soft
labels train the span classifier. Both steps need only the count of each combination of votes and span
features, and there are at most a few thousand combinations per PII type, regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.llm.corpus import text_or_empty
from stayscope.llm.pii_labelers import PII_TYPES, LABELERS, PII_PATTERNS, PiiPattern
from stayscope.llm.spans import let, find_matches, prefix_scan
from stayscope.llm.training import fit_logistic, sigmoid

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY = np.array([0.85, 0.98, 0.85, 0.9])
PRIOR_VOTES = 20
_NUM_SPAN_FEATURES = 5


def _span_features(match: Column) -> list[Column]:
    """Return the binary span features that the classifier uses in addition to the votes."""
    conditions = [
        match["surface"].rlike(r"[ ().-]"),
        F.length(match["surface"]) > 15,
        match["before"].rlike(r"[:=] *\z"),
        match["before"].rlike(r"(?:^|\n|[.!?] )\z"),
        match["after"].rlike(r"^(?:\z|[\n.,;!?])"),
    ]
    return [condition.cast("int") for condition in conditions]


def _find_pattern_candidates(text: Column, pii_pattern: PiiPattern) -> Column:
    def to_candidate(match: Column) -> Column:
        return F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.lit(PII_TYPES.index(pii_pattern.kind)).alias("kind"),
            pii_pattern.certain(match["surface"]).alias("certain"),
            F.array(*pii_pattern.votes(match), *_span_features(match), F.lit(1)).alias(
                "features"
            ),
        )

    matches = F.filter(
        find_matches(text, pii_pattern.pattern),
        lambda match: match["surface"].rlike(pii_pattern.candidate),
    )
    return F.transform(matches, to_candidate)


def _find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans in a text. ``features`` holds the votes, the span features and an intercept term."""

    def find_for_trigger(trigger: str) -> Column:
        candidates = F.concat(
            *(
                _find_pattern_candidates(text, pii_pattern)
                for pii_pattern in PII_PATTERNS
                if pii_pattern.trigger == trigger
            )
        )
        return F.when(
            text.rlike(trigger) if "[" in trigger else text.contains(trigger),
            candidates,
        ).otherwise(F.array())

    return F.concat(
        *map(
            find_for_trigger,
            dict.fromkeys(pii_pattern.trigger for pii_pattern in PII_PATTERNS),
        )
    )


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_reliabilities(
    votes: np.ndarray, is_certain: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it does not abstain, and the probability that each vote pattern is PII.

    ``votes`` has one row per pattern, observed ``counts`` times. ``is_certain`` marks patterns known to
    be PII. Accuracies are clipped so that no labeler is treated as perfect or as worse than random.
    """
    reliabilities = PRIOR_RELIABILITY
    while True:
        probabilities = np.where(
            is_certain, 1.0, sigmoid(votes @ _log_odds(reliabilities))
        )
        expected_correct = (counts * probabilities) @ (votes > 0) + (
            counts * (1 - probabilities)
        ) @ (votes < 0)
        updated = np.clip(
            (expected_correct + PRIOR_VOTES * PRIOR_RELIABILITY)
            / (counts @ (votes != 0) + PRIOR_VOTES),
            0.5,
            0.995,
        )
        if np.abs(updated - reliabilities).max() < 1e-7:
            return updated, probabilities
        reliabilities = updated


@dataclass(frozen=True)
class PersonalDataModel:
    """The reliabilities of the ``LABELERS`` and the span classifier's coefficients for each of ``PII_TYPES``."""

    reliabilities: np.ndarray
    coefficients: np.ndarray

    def spans(self, text: Column, threshold: float = 0.7) -> Column:
        """Return a text's PII spans sorted by ``start``, each with ``end``, ``kind``, ``score`` and ``certain``.

        Offsets are in code points, end-exclusive. Well-formed e-mail and IPv4 addresses, card numbers
        and international phone numbers are marked ``certain`` and always reported. Other spans must score
        at least ``threshold`` and must not be contained in another span. A null text has no spans.
        """
        coefficients = F.lit(self.coefficients.tolist())

        def score_span(span: Column) -> Column:
            terms = F.zip_with(
                span["features"],
                coefficients[span["kind"]],
                lambda value, weight: value * weight,
            )
            score = 1 / (
                1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
            )
            labeled_span = span.dropFields("features").withField(
                "kind", F.lit(list(PII_TYPES))[span["kind"]]
            )
            sort_key = F.array(
                span["start"], -span["end"], (~span["certain"]).cast("int")
            )
            return F.struct(
                sort_key.alias("order"),
                labeled_span.withField("score", score).alias("span"),
            )

        def drop_nested_spans(spans: Column) -> Column:
            def filter_spans(running_max_end: Column) -> Column:
                return F.filter(
                    spans,
                    lambda span, i: span.certain
                    | (i == 0)
                    | (span.end > F.get(running_max_end, i - 1)),
                )

            return let(prefix_scan(spans["end"], F.greatest), filter_spans)

        candidates = F.transform(_find_candidate_spans(text), score_span)
        accepted = F.filter(
            candidates,
            lambda candidate: candidate["span"]["certain"]
            | (candidate["span"]["score"] >= threshold),
        )
        return let(F.sort_array(accepted)["span"], drop_nested_spans)

    def find(self, documents: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add a ``spans`` column with each document's PII spans. Requires no shuffle."""
        return documents.withColumn("spans", self.spans(text_or_empty(), threshold))


def fit_personal_data_model(documents: DataFrame) -> PersonalDataModel:
    """Fit the model on all candidate spans in the corpus, without labels. A PII type that never occurs keeps its priors."""
    pattern_counts = (
        documents.select(F.inline(_find_candidate_spans(text_or_empty())))
        .groupBy("kind", "certain", "features")
        .count()
    )
    rows = sorted(
        (type_index, is_certain, count, *features)
        for type_index, is_certain, features, count in pattern_counts.collect()
    )
    training_data = np.array(rows, float).reshape(
        -1, 3 + len(LABELERS) + _NUM_SPAN_FEATURES + 1
    )

    def fit_pii_type(type_index: int) -> tuple[np.ndarray, np.ndarray]:
        type_rows = training_data[training_data[:, 0] == type_index]
        is_certain = type_rows[:, 1] > 0
        counts = type_rows[:, 2]
        features = type_rows[:, 3:]
        reliabilities, soft_labels = estimate_reliabilities(
            features[:, : len(LABELERS)], is_certain, counts
        )
        prior = np.append(
            _log_odds(PRIOR_RELIABILITY), np.zeros(_NUM_SPAN_FEATURES + 1)
        )
        return reliabilities, fit_logistic(
            features, soft_labels, counts, prior, penalty=1.0
        )

    return PersonalDataModel(
        *map(np.array, zip(*map(fit_pii_type, range(len(PII_TYPES)))))
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each of ``spans`` in the text with a placeholder such as ``[EMAIL]``. Spans may overlap."""

    def replace_spans(running_max_end: Column) -> Column:
        def get_preceding_text(index: Column, end: Column) -> Column:
            start = F.coalesce(F.get(running_max_end, index - 1), F.lit(0))
            return F.substr(text, start + 1, end - start)

        def redact_span(span: Column, index: Column) -> Column:
            return F.concat(
                get_preceding_text(index, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )

        return F.concat(
            F.array_join(F.transform(spans, redact_span), ""),
            get_preceding_text(F.size(spans), F.length(text)),
        )

    return let(prefix_scan(spans["end"], F.greatest), replace_spans)
