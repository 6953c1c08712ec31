"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage is materialized as Parquet in the session's shared scratch directory before the next one
reads it, so losing an executor only reruns its in-flight tasks. All stages except the last preserve
the input schema. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from stayscope.llm.exact_dedup import drop_exact_duplicates
from stayscope.llm.near_dedup import drop_near_duplicates
from stayscope.llm.packing import pack_pieces
from stayscope.llm.queries import (
    WINDOW,
    fit_quality,
    plan_standard_mix,
    build_standard_pieces,
)
from stayscope.sources.landed import read_table
from stayscope.sources.scratch import frees_scratch, materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in ``sf_dir`` and drop documents that score below 0.3."""
    return fit_quality(docs, sf_dir).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Identical rows are reduced to one."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match source weights that cycle through 5, 2, 1. Drop texts with no words."""
    return plan_standard_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and training sequence position of each piece of each row, including duplicate rows."""
    packed_df = pack_pieces(build_standard_pieces(docs), WINDOW)
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", keep_good_text),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


@frees_scratch
def _through_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    return _through_stages(read_table(spark, sf_dir, "documents"), sf_dir)
