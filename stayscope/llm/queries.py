"""Named queries that run the corpus operators on the full ``documents`` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm.exact_dedup import mark_exact_duplicates
from stayscope.llm.language import fit_language_model
from stayscope.llm.mixing import MixPlan, assign_round_robin_weights, plan_mix
from stayscope.llm.near_dedup import mark_near_duplicates
from stayscope.llm.packing import split_into_pieces, pack_pieces
from stayscope.llm.passages import remove_repeated_passages
from stayscope.llm.pii import fit_personal_data_model
from stayscope.llm.pii_labelers import PII_TYPES
from stayscope.llm.quality import QualityModel, fit_quality_model
from stayscope.llm.simhash import link_fingerprints, simhash
from stayscope.llm.tokens import get_tokenizer_path
from stayscope.llm.toxicity import fit_toxicity_model
from stayscope.sources.landed import read_table

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
WINDOW = 4096

# DuckDB SQL reference implementation of ``exact_duplicates``, used for comparison in tests.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def _is_holdout() -> Column:
    """Return whether a document is in the 20% holdout set. Documents with a null id are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True)
    ).alias("held_out")


def _training_labels(df: DataFrame, label_col: str) -> DataFrame:
    return df.where(~_is_holdout()).select("doc_id", F.col(label_col).alias("label"))


def fit_quality(documents: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality model on the documents using the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_quality_model(documents, _training_labels(labels, "quality"))


def plan_standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix with round-robin source weights of 5, 2, 1 and at most three epochs per source."""
    return plan_mix(documents, assign_round_robin_weights(documents, SOURCE_WEIGHTS))


def build_standard_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents, split them into pieces that fit the context window, and add the CRC-32 of each piece's ids."""
    return split_into_pieces(
        documents, get_tokenizer_path(TOKENIZER), WINDOW, END_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, in ``PII_TYPES`` order and then by start."""

    def to_sortable_entry(span: Column) -> Column:
        text = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            F.array_position(F.lit(list(PII_TYPES)), span["kind"]),
            span["start"],
            text.alias("text"),
        )

    return F.array_join(
        F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-type counts and a digest of those marked ``certain``."""
    documents = read_table(spark, data_dir, "documents")
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(pii_type: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == pii_type))
            .cast("bigint")
            .alias(f"n_{pii_type}")
        )

    return (
        fit_personal_data_model(documents)
        .find(documents)
        .select(
            "doc_id",
            *map(count_spans, ("email", "ip", "card", "phone")),
            F.sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
            _format_spans(F.col("spans")).alias("spans"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document, with its source's size and target."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).usage()


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents, _training_labels(documents, "lang"))
    return model.predict(documents).select(
        "doc_id", _is_holdout(), "lang_pred", "score", "ambiguous"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and nearest training examples. Training excludes the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        documents, _training_labels(read_table(spark, data_dir, "labels"), "toxic")
    )
    return model.score(documents).select(
        "doc_id", _is_holdout(), "score", "predicted", "evidence"
    )


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint, its neighbour count and the smallest id in its connected component."""
    documents = read_table(spark, data_dir, "documents")
    return link_fingerprints(
        documents.select("doc_id", simhash(F.col("text")).alias("fingerprint"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the smallest id in its connected component of near-duplicates."""
    return mark_near_duplicates(read_table(spark, data_dir, "documents")).drop("key")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the largest id in its group of exact duplicates and the group's size."""
    marked_documents = mark_exact_duplicates(read_table(spark, data_dir, "documents"))
    return marked_documents.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. Training excludes the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    return (
        fit_quality(documents, data_dir)
        .score(documents)
        .select("doc_id", _is_holdout(), "score", "predicted")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum instead of its token ids."""
    packed = pack_pieces(
        build_standard_pieces(read_table(spark, data_dir, "documents")).drop("ids"),
        WINDOW,
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document, and return the cleaned text, removed word count and spans."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_words", "removed")
