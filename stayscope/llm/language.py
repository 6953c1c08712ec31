"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword, and each bit is predicted by a linear classifier on hashed
byte n-grams. The predicted language is the one whose codeword has the lowest loss, with each bit
weighted by its classifier's accuracy for that language (Escalera, Pujol and Radeva,
"Loss-Weighted Decoding for Error-Correcting Output Coding", 2008).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.batches import map_text_batches, records, matrix_to_list_array
from stayscope.llm.training import sample_by_label
from stayscope.llm.words import normalize_text
from stayscope.sources.scratch import scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_HASH_BITS = 16
_NGRAM_BUCKETS = 1 << _HASH_BITS
# Hash multipliers for 2-, 3- and 4-byte n-grams. Trailing zeros shift the unused bytes out of the product.
_NGRAM_MULTIPLIERS = np.array([0x9E370000, 0x85EBCB00, 0xC2B2AE35], np.uint32)
_WINDOW_BYTES = 1 << 15
# Longer texts are downweighted to contribute about as much to a language profile as a text of this size.
_FULL_WEIGHT_BYTES = 2000
_RIDGE_PENALTY = 0.01


def make_codebook(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for up to 6, else the best of many random codes."""
    if num_languages <= 6:
        splits = np.arange(1, 1 << max(num_languages - 1, 1))
        return np.where(splits >> np.arange(num_languages)[:, None] & 1, 1.0, -1.0)
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1.0, -1.0], (num_languages, 1)),
        math.ceil(10 * math.log2(num_languages)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the normalized text's byte n-grams, one window at a time."""
    padded_text = b" " + b" ".join(normalize_text(text).split()) + b"   "
    four_grams = np.ndarray(len(padded_text) - 3, "<u4", padded_text, strides=(1,))
    for start in range(0, len(four_grams), _WINDOW_BYTES):
        products = np.multiply.outer(
            _NGRAM_MULTIPLIERS, four_grams[start : start + _WINDOW_BYTES].copy()
        )
        yield products.ravel() >> (32 - _HASH_BITS)


def _compute_margins(classifiers: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Compute the margin for each text and bit as the mean weight of the text's n-grams."""
    margins = np.zeros((len(texts), classifiers.shape[1]))
    ones = np.ones(len(_NGRAM_MULTIPLIERS) * _WINDOW_BYTES, classifiers.dtype)
    for row, text in zip(margins, texts):
        ngram_count = 0
        for buckets in _hash_ngrams(text):
            row += ones[: len(buckets)] @ classifiers.take(buckets, axis=0)
            ngram_count += len(buckets)
        row /= ngram_count
    return margins


def _count_ngrams(
    places: dict[str, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language, using integer weights so that sums are order-independent."""
    counts_by_language: dict[int, np.ndarray] = {}
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
            if places[label] not in counts_by_language:
                counts_by_language[places[label]] = np.zeros(_NGRAM_BUCKETS, np.int64)
            weight = math.ceil(1000 * min(1, _FULL_WEIGHT_BYTES / len(text)))
            for buckets in _hash_ngrams(text):
                np.add.at(counts_by_language[places[label]], buckets, weight)
    for language_index, counts in counts_by_language.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": language_index * _NGRAM_BUCKETS + nonzero,
                "count": counts[nonzero],
            }
        )


def _build_language_profiles(sample: DataFrame, languages: list[str]) -> np.ndarray:
    """Compute the relative n-gram frequencies of each language."""
    count_fn = partial(
        _count_ngrams, {language: index for index, language in enumerate(languages)}
    )
    partial_counts = sample.select("label", F.col("text").cast("binary")).mapInArrow(
        count_fn, "cell bigint, count bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), _NGRAM_BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts / counts.sum(axis=1, keepdims=True)


def _train_bit_classifiers(profiles: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Train one linear classifier per code bit and return the n-gram weights.

    Each classifier is initialized with the naive Bayes log ratio of its two language groups. On its
    own, this would misclassify a language with a close relative in the other group, so ridge
    regression adds the lowest-variance correction that moves each language's mean margin to its code bit.
    """
    background = profiles.mean(axis=0) + 1e-7
    group_profiles = [
        profiles.T @ (mask / np.maximum(mask.sum(axis=0), 1))
        for mask in (codebook > 0, codebook < 0)
    ]
    smoothing = 0.01 * background[:, None] + 1e-6
    log_ratios = np.log(group_profiles[0] + smoothing) - np.log(
        group_profiles[1] + smoothing
    )
    log_ratios /= np.maximum(np.abs(profiles @ log_ratios).mean(axis=0), 0.1)
    whitened = profiles / background
    gram_matrix = whitened @ profiles.T + _RIDGE_PENALTY * np.eye(len(profiles))
    return (
        log_ratios
        + whitened.T @ np.linalg.solve(gram_matrix, codebook - profiles @ log_ratios)
    ).astype(np.float32)


def _compute_bit_weights(
    sample: DataFrame,
    languages: list[str],
    codebook: np.ndarray,
    classifiers: np.ndarray,
) -> np.ndarray:
    """Compute each bit classifier's accuracy by language, normalized to sum to 1 per language."""
    signs = map_text_batches(
        lambda texts: matrix_to_list_array(
            np.sign(_compute_margins(classifiers, texts))
        ),
        "array<double>",
    )
    grouped_signs = sample.select(
        "label", F.posexplode(signs).alias("bit", "sign")
    ).groupBy("label", "bit")
    mean_signs = np.zeros_like(codebook)
    for label, bit, mean_sign in grouped_signs.agg(
        F.sum("sign") / (F.count("*") + 1)
    ).collect():
        mean_signs[languages.index(label), bit] = mean_sign
    accuracy = (1 + mean_signs * codebook) / 2
    return accuracy / accuracy.sum(axis=1, keepdims=True)


def decode(
    margins: np.ndarray, codebook: np.ndarray, bit_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the codeword index that minimizes weighted squared hinge loss, and its relative gap to the runner-up."""
    positive_loss = np.clip(1 - margins, 0, 2) ** 2
    negative_loss = np.clip(1 + margins, 0, 2) ** 2
    losses = (
        positive_loss @ (bit_weights * (codebook > 0)).T
        + negative_loss @ (bit_weights * (codebook < 0)).T
    )
    if len(codebook) == 1:
        return losses.argmin(axis=1), np.ones(len(margins))
    best, runner_up = np.sort(losses, axis=1)[:, :2].T
    return losses.argmin(axis=1), ((runner_up - best) / runner_up).round(6)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier: sorted languages, their codewords, bit classifiers and decoding weights."""

    languages: list[str]
    codebook: np.ndarray
    classifiers: np.ndarray
    bit_weights: np.ndarray

    def _guesses(self, texts: list[bytes]) -> pa.Array:
        best_indices, scores = decode(
            _compute_margins(self.classifiers, texts), self.codebook, self.bit_weights
        )
        has_letter = [
            any(map(str.isalpha, text.decode(errors="replace"))) for text in texts
        ]
        labels = np.where(
            has_letter, np.array(self.languages, object)[best_indices], UNDETERMINED
        )
        return records(
            lang=pa.array(labels, pa.string()),
            score=np.where(labels == UNDETERMINED, 0.0, scores),
        )

    def predict(self, documents: DataFrame, ambiguous_below: float = 0.5) -> DataFrame:
        """Add ``lang_pred``, a confidence ``score`` from 0 to 1, and an ``ambiguous`` flag.

        The score is near 0 when two codewords are about equally close, as with mixed-language or very
        short texts. Ties resolve to the language that sorts first. Texts that are null or have no
        letters are labeled ``und`` with score 0. Does not trigger a shuffle.
        """
        prediction = map_text_batches(
            self._guesses, "struct<lang: string, score: double>"
        )
        is_ambiguous = prediction["score"] < ambiguous_below
        return documents.withColumns(
            {
                "lang_pred": prediction["lang"],
                "score": prediction["score"],
                "ambiguous": is_ambiguous,
            }
        )


def fit_language_model(
    documents: DataFrame, labels: DataFrame, examples_per_language: int = 3000
) -> "LanguageModel":
    """Fit a language identifier on at most ``examples_per_language`` full texts per language.

    ``labels`` must have ``doc_id`` and the language as ``label``; null labels are ignored. With no
    training examples, the model predicts ``und`` for every text.
    """
    with scratch_scope(documents.sparkSession):
        sample = sample_by_label(documents, labels, examples_per_language)
        languages = sorted(
            row.label
            for row in sample.select("label").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        codebook = make_codebook(max(len(languages), 1))
        if not languages:
            return LanguageModel(
                [UNDETERMINED],
                codebook,
                np.zeros((_NGRAM_BUCKETS, 1), np.float32),
                np.ones((1, 1)),
            )
        classifiers = _train_bit_classifiers(
            _build_language_profiles(sample, languages), codebook
        )
        return LanguageModel(
            languages,
            codebook,
            classifiers,
            _compute_bit_weights(sample, languages, codebook, classifiers),
        )
