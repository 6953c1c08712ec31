"""Score toxicity with a k-nearest-neighbours classifier using TF-IDF cosine similarity.

Abuse is typically a few words in a text on any topic, so with a full vocabulary the nearest neighbours
would only reflect the topic. The vocabulary is therefore limited to words and prefixes associated with
the toxic label, each boosted by the strength of that association, plus one term for text length.
The search over these vectors is exact.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stayscope.llm.batches import (
    map_text_batches,
    offsets_to_parent_indices,
    slice_by_bytes,
)
from stayscope.llm.block_max import BlockMaxIndex, Vector
from stayscope.llm.training import FOLDS, Calibration, sample_by_label
from stayscope.llm.words import Words, normalize_text, mix64
from stayscope.session import concurrently
from stayscope.sources.scratch import scratch_scope

NUM_EVIDENCE_EXAMPLES = 3
# Minimum lift (frequency in toxic vs. clean texts) and G statistic for a term to be selected.
MIN_LIFT = 12
MIN_SIGNIFICANCE = 12
# A prefix is counted once per distinct word in a text that starts with it. To stop one long text from
# dominating, cap the count per text and require the term to appear in a minimum number of toxic texts.
MAX_TERM_FREQUENCY = 8
MIN_TOXIC_DOC_FREQUENCY = 2
# With this length term weight, a long text with one borderline word stays nearest to non-toxic examples.
LENGTH_WEIGHT = 5.0

# Prefix lengths in bytes. Prefixes act as stems, generalising to other forms of a word.
_STEM_BYTES = range(3, 13)
_FILTER_BITS = 18
_NEIGHBOUR_TYPE = pa.struct(
    {"example_id": pa.int64(), "toxic": pa.bool_(), "similarity": pa.float64()}
)
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "evidence": pa.list_(_NEIGHBOUR_TYPE)}
)


def _hash_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, term hashes) for whole words, then for each prefix length."""
    text_indices = offsets_to_parent_indices(words.bounds)
    starts = words.starts
    lengths = words.ends - words.starts
    yield text_indices, words.hashes().view(np.int64)
    for size in _STEM_BYTES:
        long_enough = np.flatnonzero(lengths >= size)
        text_indices = text_indices[long_enough]
        starts = starts[long_enough]
        lengths = lengths[long_enough]
        stems = mix64(words.packed(starts, size))
        yield text_indices, (
            stems if size <= 8 else mix64(stems + words.packed(starts + 8, size - 8))
        ).view(np.int64)


class _Vocabulary:
    """Sorted term hashes. A term's id is its index, and one extra id at the end represents text length."""

    def __init__(self, hashes: np.ndarray):
        self.hashes, self.size = hashes, len(hashes) + 1
        self._possible = np.zeros(1 << _FILTER_BITS, bool)
        self._possible[hashes % len(self._possible)] = True

    def count(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return an array of (term id, count) rows for each text, sorted by term id."""
        words = Words.of([normalize_text(text) for text in texts])
        flat_indices = [np.arange(len(texts)) * self.size + self.size - 1]
        for text_indices, hashes in _hash_terms(words):
            hits = np.flatnonzero(self._possible[hashes & (len(self._possible) - 1)])
            term_ids = np.minimum(
                np.searchsorted(self.hashes, hashes[hits]), len(self.hashes) - 1
            )
            flat_indices.append(
                (text_indices[hits] * self.size + term_ids)[
                    self.hashes[term_ids] == hashes[hits]
                ]
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        length_term_rows = np.flatnonzero(flat_indices % self.size == self.size - 1)
        counts[length_term_rows] += np.diff(words.bounds)
        return np.split(
            np.column_stack([flat_indices % self.size, counts]), length_term_rows + 1
        )[:-1]

    def present(self, texts: list[bytes]) -> pa.Array:
        """Return the distinct term ids in each text."""
        return pa.array(
            [counts[:, 0].copy() for counts in self.count(texts)], pa.list_(pa.int64())
        )

    def packed(self, texts: list[bytes]) -> pa.Array:
        """Return each text's term counts serialized as bytes."""
        return pa.array([counts.tobytes() for counts in self.count(texts)], pa.binary())


def _tfidf_unit_vector(counts: np.ndarray, idf: np.ndarray) -> Vector:
    terms, tf = counts[idf[counts[:, 0]] > 0].T
    weights = (1 + np.log(tf)) * idf[terms]
    return terms, weights / np.sqrt(weights @ weights) if len(terms) > 1 else np.ones(1)


class _NeighbourIndex:
    """A kNN index of labelled examples for one set of term weights. Examples with identical vectors share a row."""

    def __init__(self, examples: list[dict], idf: np.ndarray, k: int):
        groups, vectors = defaultdict(list), {}
        for example in examples:
            terms, weights = vector = _tfidf_unit_vector(example["counts"], idf)
            weight_order = np.argsort(-weights, kind="stable")
            key = (tuple(terms[weight_order].tolist()), weights.tobytes())
            groups[key].append(example)
            vectors[key] = vector
        keys = sorted(groups)
        self.idf, self.k = idf, k
        self.index = BlockMaxIndex.build([vectors[key] for key in keys], len(idf))
        self.sizes = np.array([len(groups[key]) for key in keys], np.int64)
        self.toxic_shares = np.array(
            [np.mean([example["label"] for example in groups[key]]) for key in keys]
        )
        self.witnesses = [
            (
                min(
                    example["doc_id"]
                    for example in groups[key]
                    if example["label"] == is_toxic
                ),
                is_toxic,
            )
            for key, is_toxic in zip(keys, (self.toxic_shares > 0.5).tolist())
        ]

    def consult(
        self, term_counts: list[np.ndarray]
    ) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each text's weighted (toxic, clean) kNN votes, and its top neighbours as evidence."""
        cache = {}
        votes = np.zeros((len(term_counts), 2))
        evidence = []
        for i, counts in enumerate(term_counts):
            key = counts.tobytes() if len(counts) > 1 else b""
            if key not in cache:
                cache[key] = self._vote(_tfidf_unit_vector(counts, self.idf))
            votes[i], nearest = cache[key]
            evidence.append(nearest)
        return votes, evidence

    def _vote(self, query: Vector) -> tuple[tuple[float, float], list[tuple]]:
        rows, similarities = self.index.nearest(query, self.k)
        top_k_counts = np.diff(
            np.minimum(np.cumsum(self.sizes[rows]), self.k), prepend=0
        )
        weights = top_k_counts * similarities**2 / self.k
        toxic_fractions = self.toxic_shares[rows]
        nearest = [
            (*self.witnesses[row], cosine)
            for row, cosine in zip(
                rows[top_k_counts > 0][:NUM_EVIDENCE_EXAMPLES], similarities
            )
        ]
        return (weights @ toxic_fractions, weights @ (1 - toxic_fractions)), nearest


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier: vocabulary, kNN index and calibration from votes to probabilities."""

    vocabulary: _Vocabulary
    neighbours: _NeighbourIndex
    calibration: Calibration

    def _verdicts(self, texts: list[bytes]) -> pa.Array:
        votes, evidence = self.neighbours.consult(self.vocabulary.count(texts))
        return pa.array(zip(self.calibration(votes), evidence), _PREDICTION_TYPE)

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` (toxicity probability), ``predicted`` (1 if ``score >= threshold``) and ``evidence``.

        ``evidence`` lists the nearest examples with their ``example_id``, ``toxic`` label and cosine
        ``similarity``. Null and empty texts score like any text with no vocabulary terms. Requires no shuffle.
        """
        result = map_text_batches(self._verdicts, from_arrow_type(_PREDICTION_TYPE))
        predicted = (result.score >= threshold).cast("int")
        return documents.withColumns(
            {"score": result.score, "predicted": predicted, "evidence": result.evidence}
        )


def _count_term_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch document frequency (``holders``) and capped term frequency (``mentions``) by term and stratum."""

    def count_per_text(sub_batch: pa.RecordBatch) -> pa.Table:
        words = Words.of(
            [
                b" ".join(set(normalize_text(text).split()))
                for text in sub_batch["text"].to_pylist()
            ]
        )
        text_indices, hashes = map(np.concatenate, zip(*_hash_terms(words)))
        _, first_indices, tf = np.unique(
            hashes + text_indices, return_index=True, return_counts=True
        )
        strata = sub_batch["stratum"].to_numpy()[text_indices[first_indices]]
        return pa.table(
            {
                "term": hashes[first_indices],
                "stratum": strata,
                "mentions": np.minimum(tf, MAX_TERM_FREQUENCY),
            }
        )

    for batch in batches:
        term_counts = pa.concat_tables(
            count_per_text(batch[chunk]) for chunk in slice_by_bytes(batch["text"])
        )
        groups = term_counts.group_by(["term", "stratum"], use_threads=False)
        totals = groups.aggregate([("mentions", "count"), ("mentions", "sum")])
        yield from totals.rename_columns(
            {"mentions_count": "holders", "mentions_sum": "mentions"}
        ).to_batches()


def _score_term(
    toxic_tf: Column, clean_tf: Column, n_toxic_texts: int, n_clean_texts: int
) -> Column:
    """Return a term's G statistic and boost, or null if it is below the lift or significance threshold."""
    toxic_prior = (n_toxic_texts + 1) / (n_toxic_texts + n_clean_texts + 2)
    total_tf = F.greatest(toxic_tf + clean_tf, F.lit(1))
    outcomes = (toxic_tf, total_tf * toxic_prior), (
        clean_tf,
        total_tf * (1 - toxic_prior),
    )
    g_stat = 2 * sum(
        observed * F.log(F.greatest(observed, F.lit(1)) / expected)
        for observed, expected in outcomes
    )
    is_predictive = (
        toxic_tf / toxic_prior >= MIN_LIFT * clean_tf / (1 - toxic_prior)
    ) & (g_stat >= MIN_SIGNIFICANCE)
    return F.when(
        is_predictive,
        F.struct(
            g_stat.alias("statistic"), F.log1p(toxic_tf / (clean_tf + 1)).alias("boost")
        ),
    )


def _select_toxic_terms(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted toxic term hashes and their boosts: one row per held-out fold, then one for the full sample."""
    stratum = (F.col("label") * FOLDS + F.col("fold")).cast("bigint").alias("stratum")
    texts = sample.select(stratum, F.col("text").cast("binary"))
    stratum_sizes = dict(texts.groupBy("stratum").count().collect())
    schema = "term bigint, stratum bigint, holders bigint, mentions bigint"
    agg_exprs = (
        F.expr(f"sum(if(stratum = {i}, {metric}, 0)) AS {metric}_{i}")
        for metric in ("holders", "mentions")
        for i in range(2 * FOLDS)
    )
    totals = (
        texts.distinct()
        .mapInArrow(_count_term_frequencies, schema)
        .groupBy("term")
        .agg(*agg_exprs)
    )

    def sum_strata(metric: str, strata: list[int]) -> Column:
        return sum(F.col(f"{metric}_{i}") for i in strata)

    def score_excluding(held_out_fold: int) -> Column:
        toxic_strata, clean_strata = (
            [label * FOLDS + fold for fold in range(FOLDS) if fold != held_out_fold]
            for label in (1, 0)
        )
        text_counts = (
            sum(stratum_sizes.get(i, 0) for i in strata)
            for strata in (toxic_strata, clean_strata)
        )
        score = _score_term(
            sum_strata("mentions", toxic_strata),
            sum_strata("mentions", clean_strata),
            *text_counts,
        )
        return F.when(
            sum_strata("holders", toxic_strata) >= MIN_TOXIC_DOC_FREQUENCY, score
        )

    scored = totals.select(
        "term", F.array(*map(score_excluding, range(FOLDS + 1))).alias("ratings")
    )
    boosts = F.transform(
        "ratings", lambda score: F.coalesce(score.boost, F.lit(0.0))
    ).alias("boosts")
    selected = (
        scored.where(F.exists("ratings", F.isnotnull))
        .select("term", boosts)
        .toArrow()
        .sort_by("term")
    )
    boosts_by_term = (
        selected["boosts"].combine_chunks().flatten().to_numpy().reshape(-1, FOLDS + 1)
    )
    return selected["term"].to_numpy(), boosts_by_term.T


def _compute_idf(documents: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over the whole corpus."""
    terms = documents.select(
        F.explode(map_text_batches(vocabulary.present, "array<bigint>")).alias("term")
    )
    doc_freqs = np.zeros(vocabulary.size)
    for term, count in terms.groupBy("term").count().collect():
        doc_freqs[term] = count
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs))


def _vectorize_examples(sample: DataFrame, vocabulary: _Vocabulary) -> list[dict]:
    table = (
        sample.withColumn("counts", map_text_batches(vocabulary.packed, "binary"))
        .drop("text")
        .toArrow()
    )
    examples = table.sort_by(
        [("doc_id", "ascending"), ("label", "ascending")]
    ).to_pylist()
    return [
        example | {"counts": np.frombuffer(example["counts"], np.int64).reshape(-1, 2)}
        for example in examples
    ]


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, examples_per_label: int = 4000, k: int = 15
) -> ToxicityModel:
    """Fit a model from ``labels``, which has ``doc_id`` and ``label`` (1 for toxic, 0 otherwise).

    At most ``examples_per_label`` texts per label are indexed, using all toxic terms selected from them,
    which bounds the size of the model sent to each task. Document frequencies use all ``documents``.
    Calibration uses out-of-fold votes: each example is excluded from the term selection and index that
    score it. If there are no toxic examples, every score is 0.
    """
    spark = documents.sparkSession
    with scratch_scope(spark):
        sample = sample_by_label(
            documents, labels.where(F.col("label").isin(0, 1)), examples_per_label
        )
        hashes, boosts = _select_toxic_terms(sample)
        vocabulary = _Vocabulary(hashes)
        idf, examples = concurrently(
            spark,
            partial(_compute_idf, documents, vocabulary),
            partial(_vectorize_examples, sample, vocabulary),
        )

    def build_index(held_out_fold: int) -> _NeighbourIndex:
        train_examples = [
            example for example in examples if example["fold"] != held_out_fold
        ]
        return _NeighbourIndex(
            train_examples, idf * np.append(boosts[held_out_fold], LENGTH_WEIGHT), k
        )

    folds, targets, weights = (
        np.array([ex[field] for ex in examples])
        for field in ("fold", "label", "weight")
    )
    if not targets.any():
        return ToxicityModel(
            vocabulary, build_index(FOLDS), Calibration(-np.inf, np.zeros(2))
        )
    votes = np.zeros((len(examples), 2))
    for fold in range(FOLDS):
        votes[folds == fold], _ = build_index(fold).consult(
            [ex["counts"] for ex in examples if ex["fold"] == fold]
        )
    return ToxicityModel(
        vocabulary, build_index(FOLDS), Calibration.fit(votes, targets, weights)
    )
