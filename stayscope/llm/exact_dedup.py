"""Find exact duplicate texts in a corpus that grows by immutable snapshots.

A sealed snapshot stores its digests in hash buckets, with one binary fuse filter per bucket. A new
batch's digests are probed against the filters, only the positives are joined with the buckets, and
duplicates within the batch are grouped separately. Texts are shuffled only for digests that occur more
than once, and are then compared byte for byte.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.llm.corpus import row_key, text_or_empty, resample_documents
from stayscope.llm.fuse_filter import FuseFilter
from stayscope.operators.lookups import lookup_table
from stayscope.sources.scratch import frees_scratch, materialize, scratch_path
from stayscope.sources.storage import Location

Digest = Callable[[Column], Column]

SHA_256: Digest = partial(F.sha2, numBits=256)
DIGESTS_PER_TASK = 500_000
MIN_BUCKETS = 8

_BUCKET_SCHEMA = (
    "key struct<doc_id: bigint, content: bigint>, digest string, bucket bigint"
)
_FILTER_SCHEMA = "bucket bigint, seed bigint, segment_length bigint, cells binary"


def _compute_digests(documents: DataFrame, digest: Digest) -> DataFrame:
    return documents.select(
        row_key().alias("key"),
        digest(text_or_empty()).alias("digest"),
        text_or_empty().alias("text"),
    )


def _assign_buckets(digests: DataFrame, bucket_count: int) -> DataFrame:
    probe_hash = F.xxhash64("digest")
    return digests.withColumns(
        {"probe": probe_hash, "bucket": F.pmod(probe_hash, F.lit(bucket_count))}
    )


def _build_filter(bucket: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(bucket["probe"].to_numpy())
    metadata = {
        "bucket": bucket["bucket"][0].as_py(),
        "seed": fuse_filter.seed,
        "segment_length": fuse_filter.segment_length,
    }
    return pa.Table.from_pylist([metadata | {"cells": fuse_filter.cells.tobytes()}])


def _probe_filter(digests: pa.Table, stored: pa.Table) -> pa.Table:
    if not len(digests) or not len(stored):
        return pa.table(
            {"bucket": pa.array([], pa.int64()), "digest": pa.array([], pa.string())}
        )
    (row,) = stored.to_pylist()
    fuse_filter = FuseFilter(
        row["seed"], row["segment_length"], np.frombuffer(row["cells"], np.uint16)
    )
    return digests.filter(fuse_filter.may_hold(digests["probe"].to_numpy())).select(
        ["bucket", "digest"]
    )


@dataclass(frozen=True)
class SealedSnapshot:
    """An immutable set of documents and its persisted digest index."""

    documents: DataFrame
    buckets: DataFrame
    filters: DataFrame
    bucket_count: int

    @classmethod
    def seal(
        cls, documents: DataFrame, path: str, digest: Digest = SHA_256
    ) -> "SealedSnapshot":
        """Index the documents in a new directory. The bucket count scales with the corpus to bound bucket size."""
        spark = documents.sparkSession
        bucket_count = max(MIN_BUCKETS, -(-documents.count() // DIGESTS_PER_TASK))
        index_rows = _assign_buckets(
            _compute_digests(documents, digest), bucket_count
        ).select("key", "digest", "bucket")
        index_rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            f"{path}/buckets"
        )
        stored_index = spark.read.schema(_BUCKET_SCHEMA).parquet(f"{path}/buckets")
        probes = (
            _assign_buckets(stored_index, bucket_count)
            .select("bucket", "probe")
            .distinct()
        )
        probes.groupBy("bucket").applyInArrow(
            _build_filter, _FILTER_SCHEMA
        ).write.parquet(f"{path}/filters")
        Location(spark, f"{path}/bucket_count").write_text(str(bucket_count))
        return cls.open(documents, path)

    @classmethod
    def open(cls, documents: DataFrame, path: str) -> "SealedSnapshot":
        """Load the snapshot previously sealed at ``path`` for these documents."""
        spark = documents.sparkSession
        bucket_count = Location(spark, f"{path}/bucket_count").read_text()
        if not bucket_count:
            raise FileNotFoundError(f"{path} holds no completely sealed snapshot")
        buckets = spark.read.schema(_BUCKET_SCHEMA).parquet(f"{path}/buckets")
        return cls(
            documents,
            buckets,
            spark.read.schema(_FILTER_SCHEMA).parquet(f"{path}/filters"),
            int(bucket_count),
        )

    def screen(self, digests: DataFrame) -> DataFrame:
        """Filter distinct, materialized ``digests`` to those that pass the fuse filters, with their ``bucket``.

        Digests are shuffled to their bucket's filter. A large batch is salted across several filter replicas.
        """
        replica_count = 1 + digests.count() // (self.bucket_count * DIGESTS_PER_TASK)
        salt = F.pmod(F.hash("digest"), F.lit(replica_count))
        salted = _assign_buckets(
            digests.select("digest"), self.bucket_count
        ).withColumn("copy", salt)
        filters = self.filters.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(replica_count - 1)))
        )
        cogrouped = salted.groupBy("bucket", "copy").cogroup(
            filters.groupBy("bucket", "copy")
        )
        return cogrouped.applyInArrow(_probe_filter, "bucket bigint, digest string")

    def held(self, digests: DataFrame) -> DataFrame:
        """Filter distinct, materialized ``digests`` to those present in the snapshot."""
        positives = lookup_table(self.screen(digests))
        return self.buckets.join(positives, ["bucket", "digest"], "left_semi").select(
            "digest"
        )


def _select_duplicate_digests(digest_counts: DataFrame) -> DataFrame:
    return digest_counts.where(F.col("count") > 1).select("digest")


def _find_candidate_digests(
    batch_digests: DataFrame, snapshots: Sequence[SealedSnapshot]
) -> DataFrame:
    """Return the batch's digests that are duplicated within the batch or already exist in a snapshot."""
    digest_counts = materialize(batch_digests.groupBy("digest").count())
    return reduce(
        DataFrame.union,
        (snapshot.held(digest_counts) for snapshot in snapshots),
        _select_duplicate_digests(digest_counts),
    )


def _verdicts(
    rows: DataFrame, corpus: DataFrame, candidate_digests: DataFrame
) -> DataFrame:
    """Group candidate texts by exact content, with map-side partial aggregation, and label the rows."""
    grouped_texts = corpus.join(
        lookup_table(candidate_digests.distinct()), "digest", "left_semi"
    ).groupBy("digest", "text")
    groups = grouped_texts.agg(
        F.max("key").alias("keeper"), F.count("*").alias("copies")
    )
    group_lookup = lookup_table(
        groups.select(
            "digest", "keeper.content", F.col("keeper.doc_id").alias("keeper"), "copies"
        )
    )
    labelled = rows.select("key.*", "digest").join(
        group_lookup, ["digest", "content"], "left"
    )
    keep_id = F.coalesce("keeper", "doc_id")
    return labelled.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
        F.struct("doc_id", "content").alias("key"),
    )


@frees_scratch
def mark_batch(
    batch: DataFrame, snapshots: Sequence[SealedSnapshot], digest: Digest = SHA_256
) -> DataFrame:
    """Label each row of a new batch, checking for exact duplicates across the batch and all snapshots.

    Among identical texts, the row with the largest id is kept. The result has ``doc_id``, the kept row's
    id ``keep_id``, ``group_size``, ``kept``, ``digest`` and the row's ``key``. Null and empty texts are
    treated as equal. Null ids rank lowest. Rows with the same id and text all count towards the group
    size and get the same label. ``digest`` must be the function used to seal the snapshots.
    """
    batch_digests = materialize(_compute_digests(batch, digest).drop("text"))
    sources = [batch, *(snapshot.documents for snapshot in snapshots)]
    corpus = reduce(
        DataFrame.union, (_compute_digests(source, digest) for source in sources)
    )
    return _verdicts(
        batch_digests, corpus, _find_candidate_digests(batch_digests, snapshots)
    )


@frees_scratch
def mark_exact_duplicates(documents: DataFrame, digest: Digest = SHA_256) -> DataFrame:
    """Return the ``mark_batch`` labels for every row of a corpus that has no snapshots yet.

    The older half, by id, is sealed as a snapshot, and the newer half is processed as a batch.
    """
    (median_id,) = documents.agg(
        F.percentile_approx(F.col("doc_id").cast("bigint"), 0.5, 100)
    ).first()
    is_older = F.col("doc_id") <= (median_id or 0)
    snapshot = SealedSnapshot.seal(
        documents.where(is_older),
        scratch_path(documents.sparkSession, "snapshot"),
        digest,
    )
    batch_digests = materialize(
        _compute_digests(documents.where(~is_older | F.isnull("doc_id")), digest).drop(
            "text"
        )
    )
    candidate_digests = _find_candidate_digests(batch_digests, [snapshot]).union(
        _select_duplicate_digests(snapshot.buckets.groupBy("digest").count())
    )
    return _verdicts(
        batch_digests.union(snapshot.buckets.drop("bucket")),
        _compute_digests(documents, digest),
        candidate_digests,
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id and preserving all columns."""
    labels_by_key = mark_exact_duplicates(documents).groupBy("key")
    target_counts = labels_by_key.agg(
        F.count("*").alias("rows"), F.max("kept").cast("bigint").alias("times")
    )
    return resample_documents(documents, row_key(), target_counts)
