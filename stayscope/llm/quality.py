"""Score text quality by comparing compression with dictionaries trained on high- and low-quality text.

A zstandard dictionary is a cheap language model: text that resembles its training data compresses
better. Texts are compressed in chunks, because a long text's own history soon outweighs the dictionary.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stayscope.llm.batches import map_text_batches, matrix_to_list_array
from stayscope.llm.training import FOLDS, Calibration, sample_by_label
from stayscope.sources.scratch import scratch_scope

CHUNK_BYTES = 512
# A larger dictionary overfits, memorising whole lines rather than what distinguishes its class.
DICTIONARY_BYTES = 8 << 10
# Below about this many bytes, a text's features are less informative than the class prior.
_SHORT_TEXT_BYTES = 128
_NUM_FEATURES = 4


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    ]


def _train_dictionary(chunks: list[bytes]) -> bytes:
    """Train a dictionary, or return the concatenated chunks if they fit in ``DICTIONARY_BYTES``."""
    if sum(map(len, chunks)) <= DICTIONARY_BYTES:
        return b"".join(chunks)
    return zstandard.train_dictionary(DICTIONARY_BYTES, chunks, k=100, d=6).as_bytes()


def _compressed_sizes(dictionary: bytes, texts: list[bytes]) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, write_dict_id=False, write_content_size=False
    ).compress
    return np.array(
        [
            sum(len(compress(chunk)) for chunk in _split_into_chunks(text))
            for text in texts
        ],
        float,
    )


def _compute_features(
    dictionaries: tuple[bytes, bytes], texts: list[bytes]
) -> np.ndarray:
    """Compute the bytes the high-quality dictionary saves over the low-quality one, per raw and per compressed byte.

    The difference is near 0 both for short text and for highly repetitive text, which compresses to
    almost nothing with any dictionary, so inverse length and compression ratio are included too.
    """
    bad_sizes, good_sizes = (
        _compressed_sizes(dictionary, texts) for dictionary in dictionaries
    )
    smoothed_lengths = np.array([len(text) for text in texts]) + _SHORT_TEXT_BYTES
    bytes_saved = bad_sizes - good_sizes
    return np.column_stack(
        [
            bytes_saved / smoothed_lengths,
            bytes_saved / (bad_sizes + good_sizes + _SHORT_TEXT_BYTES),
            _SHORT_TEXT_BYTES / smoothed_lengths,
            bad_sizes / smoothed_lengths,
        ]
    )


def _compute_feature_lists(
    dictionaries: tuple[bytes, bytes], texts: list[bytes]
) -> pa.Array:
    return matrix_to_list_array(_compute_features(dictionaries, texts))


def _sample_chunks(examples: DataFrame, max_chunks: int) -> list[Row]:
    chunks = map_text_batches(
        lambda texts: pa.array(map(_split_into_chunks, texts), pa.list_(pa.binary())),
        "array<binary>",
    )
    distinct_chunks = examples.select(
        "fold", F.explode(chunks).alias("chunk")
    ).distinct()
    return (
        distinct_chunks.orderBy(F.xxhash64("chunk"), "fold").limit(max_chunks).collect()
    )


@dataclass(frozen=True)
class QualityModel:
    """The low- and high-quality dictionaries, and the calibration that maps compression features to a score."""

    dictionaries: tuple[bytes, bytes]
    calibration: Calibration

    def _scores(self, texts: list[bytes]) -> pa.Array:
        return pa.array(self.calibration(_compute_features(self.dictionaries, texts)))

    def score(self, documents: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score``, the probability that a text is high quality, and ``predicted``, 1 if ``score >= threshold``.

        Requires no shuffle. Null and empty texts get the limiting score as text length approaches zero.
        """
        score = map_text_batches(self._scores, "double")
        return documents.withColumns(
            {"score": score, "predicted": (score >= threshold).cast("int")}
        )

    def keep_good(self, documents: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Filter to documents that score at least ``threshold``, leaving the schema unchanged."""
        return documents.where(map_text_batches(self._scores, "double") >= threshold)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 4000,
    chunks_per_label: int = 3000,
) -> "QualityModel":
    """Fit the model on ``labels``, which has ``doc_id`` and a ``label`` of 1 for high quality and 0 for low.

    At most ``examples_per_label`` texts per class are used, and each dictionary is trained on at most
    ``chunks_per_label`` chunks sampled from anywhere in those texts. Calibration uses out-of-fold
    features, computed with dictionaries trained without that text. With no labels, every score is 0.5.
    """
    with scratch_scope(documents.sparkSession):
        sample = sample_by_label(
            documents, labels.where(F.col("label").isin(0, 1)), examples_per_label
        )
        sampled_chunks = [
            _sample_chunks(sample.where(F.col("label") == label), chunks_per_label)
            for label in (0, 1)
        ]

        def train_dictionaries(holdout_fold: int | None) -> tuple[bytes, bytes]:
            return tuple(
                _train_dictionary(
                    [bytes(row.chunk) for row in rows if row.fold != holdout_fold]
                )
                for rows in sampled_chunks
            )

        def compute_fold_features(fold: int) -> DataFrame:
            features = map_text_batches(
                partial(_compute_feature_lists, train_dictionaries(fold)),
                "array<double>",
            )
            return sample.where(F.col("fold") == fold).select(
                "label", "weight", features
            )

        rows = sorted(
            reduce(DataFrame.union, map(compute_fold_features, range(FOLDS))).collect()
        )
    calibration_data = np.array(
        [(label, weight, *features) for label, weight, features in rows]
    ).reshape(-1, 2 + _NUM_FEATURES)
    return QualityModel(
        train_dictionaries(None),
        Calibration.fit(
            calibration_data[:, 2:], calibration_data[:, 0], calibration_data[:, 1]
        ),
    )
