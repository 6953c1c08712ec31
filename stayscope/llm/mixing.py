"""Mix corpus sources according to target weights, interleaving them evenly throughout the output.

Each source's documents are shuffled into a stream, repeated as needed to reach the target, and
split into blocks with a fixed word count. The mix is a sequence of slots. Each slot is assigned to
the source whose cumulative weight range contains the slot's golden-ratio point, and a source's k-th
slot holds its k-th block. Any contiguous range of the mix thus closely matches the target proportions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.corpus import (
    add_shuffled_offsets,
    integer_divide,
    row_key,
    text_or_empty,
    resample_documents,
)
from stayscope.operators.lookups import broadcast_if_small, lookup_table
from stayscope.operators.ordered import with_preceding_count
from stayscope.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    source_name = F.col("source").cast("string")
    sources = documents.select(
        source_name.alias("source"), source_name.isNull().alias("unnamed")
    ).distinct()
    ranked = with_preceding_count(
        sources, [], F.struct("unnamed", F.left("source", F.lit(2))), ["source"]
    )
    weight = F.lit([float(value) for value in weight_cycle])[
        (F.col("rows_before") % len(weight_cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def golden_ratio_stride(slot_count: int) -> int:
    """Return a stride near ``slot_count`` divided by the golden ratio that visits every slot exactly once.

    Points on this grid give each source its exact block count. Their discrepancy is bounded by the
    sum of the continued fraction terms of stride / slot_count, so the stride minimizing that sum is chosen.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, slot_count
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal_stride = round(slot_count * _INVERSE_GOLDEN_RATIO)
    candidates = sorted(
        range(max(1, ideal_stride - 200), ideal_stride + 200),
        key=lambda stride: abs(stride - ideal_stride),
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, slot_count) == 1),
        key=sum_continued_fraction_terms,
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no target exceeds its source's cap."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        agg_exprs = F.sum(F.when(is_capped, F.col("source_size"))), F.sum(
            F.when(~is_capped, weight).cast("decimal(38, 18)")
        )
        capped_size, uncapped_weight = sources.agg(*agg_exprs).first()
        next_scale = (
            (budget - max_epochs * (capped_size or 0)) / float(uncapped_weight)
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = next_scale


def _schedule_slots(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` an ``origin`` and a ``block`` index, the number of earlier slots for that source."""
    spark = sources.sparkSession
    source_blocks = sources.where("blocks > 0").select("origin", "blocks")
    source_blocks = materialize(
        with_preceding_count(
            source_blocks,
            [],
            F.pmod(F.xxhash64("origin"), F.lit(1024)),
            ["origin"],
            "blocks",
        )
    )
    source_count, slot_count = source_blocks.agg(
        F.count("*"), F.coalesce(F.sum("blocks"), F.lit(0))
    ).first()

    # Bin the points and source ranges to turn the range join into an equi-join.
    bin_width = max(1, slot_count // max(source_count, 4096))
    low = F.col("rows_before")
    high = F.col("rows_before") + F.col("blocks") - 1
    bins = F.explode(
        F.sequence(integer_divide(low, bin_width), integer_divide(high, bin_width))
    )
    binned_ranges = lookup_table(
        source_blocks.select(
            "origin", low.alias("low"), high.alias("high"), bins.alias("cell")
        )
    )

    grid_size = max(slot_count, 1)
    point = (
        F.col("id").cast("decimal(19, 0)") * golden_ratio_stride(grid_size) % grid_size
    ).cast("bigint")
    points = spark.range(slot_count).select(
        F.col("id").alias("slot"), point.alias("point")
    )
    points = points.withColumn("cell", integer_divide(F.col("point"), bin_width))
    slots = (
        points.join(binned_ranges, "cell")
        .where("point BETWEEN low AND high")
        .select("slot", "origin")
    )
    ranked = with_preceding_count(
        slots,
        ["origin"],
        integer_divide(F.col("slot"), math.isqrt(grid_size)),
        ["slot"],
    )
    return ranked.select("slot", "origin", F.col("rows_before").alias("block"))


def _split_into_blocks(streams: DataFrame, block_words: int) -> DataFrame:
    """Split documents at the block boundaries of their source's repeated stream, returning one row per part."""
    last_epoch = integer_divide(
        F.col("quota") - 1 - F.col("position"), F.col("source_size")
    )
    within_quota = streams.where("size > 0 AND position < quota")
    epochs = within_quota.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    doc_start = F.col("epoch") * F.col("source_size") + F.col("position")
    doc_end = F.least(doc_start + F.col("size"), F.col("quota"))
    blocks = F.sequence(
        integer_divide(doc_start, block_words), integer_divide(doc_end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    part_start = F.greatest(doc_start, block_start)
    length = F.least(doc_end, block_start + block_words) - part_start
    parts = epochs.withColumn("block", F.explode(blocks))
    return parts.withColumns(
        {
            "start": part_start - doc_start,
            "length": length,
            "offset": part_start - block_start,
        }
    )


@dataclass(frozen=True)
class MixPlan:
    """Each document's position in its source's stream, and the document parts assigned to each slot."""

    streams: DataFrame
    parts: DataFrame

    def pieces(self) -> DataFrame:
        """Return spans of ``length`` words from word ``start``; ``slot`` and ``offset`` define their reading order."""
        return self.parts.select(
            "slot", "offset", "key.doc_id", "origin.source", "epoch", "start", "length"
        )

    def _taken(self) -> DataFrame:
        join_keys = ["origin", "position", "size"]
        sampled_word_counts = self.parts.groupBy(*join_keys).agg(
            F.sum("length").alias("taken")
        )
        return self.streams.join(sampled_word_counts, join_keys, "left").fillna(
            0, ["taken"]
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and its sampled word count (``taken``)."""
        return self._taken().select(
            "key.doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Resample the documents, repeating each as often as it appears in the mix and preserving all columns.

        A document truncated by its source's quota is included in full if at least half of it fits.
        """
        num_copies = F.coalesce(
            F.round(F.try_divide("taken", "size")).cast("bigint"), F.lit(0)
        )
        target_counts = (
            self._taken()
            .groupBy("key")
            .agg(F.count("*").alias("rows"), F.sum(num_copies).alias("times"))
        )
        return resample_documents(documents, row_key("source"), target_counts)


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_ratio`` times the corpus word count, with each source capped at ``max_epochs``.

    ``documents`` must also have ``source``; ``weights`` must have ``source`` and ``weight``. Each source
    contributes its target, rounded to whole words. Null is treated as a regular source. Sources without
    a positive weight and documents without words contribute nothing. Duplicate rows count as separate
    documents. The plan depends on ``seed`` but not on partitioning, and no text is shuffled.
    """
    origin = F.struct(F.col("source").cast("string").alias("source")).alias("origin")
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    row_id = F.monotonically_increasing_id().alias("number")
    doc_sizes = materialize(
        documents.select(
            row_key("source").alias("key"), origin, size.alias("size"), row_id
        )
    )

    source_weights = (
        weights.where("weight > 0")
        .groupBy(origin)
        .agg(F.max(F.col("weight").cast("double")).alias("weight"))
    )
    source_totals = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    sources = materialize(
        source_totals.join(source_weights, "origin", "left").fillna(0.0, ["weight"])
    )
    row_count, word_count = (
        total or 0 for total in sources.agg(F.sum("rows"), F.sum("source_size")).first()
    )
    quota = F.least(
        F.round("target").cast("bigint"), F.floor(F.col("source_size") * max_epochs)
    )
    block_count = integer_divide(quota + block_words - 1, block_words)
    sources = _allocate_budget(
        sources, budget_ratio * word_count, max_epochs
    ).withColumns({"quota": quota, "blocks": block_count})

    doc_offsets = add_shuffled_offsets(
        doc_sizes.withColumn("draw", F.xxhash64("key", F.lit(seed))),
        "origin",
        row_count,
        "size",
    )
    doc_offsets = doc_offsets.select(
        "key", "origin", "size", F.col("rows_before").alias("position")
    )
    source_quotas = broadcast_if_small(
        sources.select("origin", "source_size", "target", "quota")
    )
    streams = materialize(doc_offsets.join(source_quotas, "origin"))
    return MixPlan(
        streams,
        _split_into_blocks(streams, block_words).join(
            _schedule_slots(sources), ["origin", "block"]
        ),
    )
