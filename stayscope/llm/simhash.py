"""Compute SimHash fingerprints and find all pairs within a given Hamming distance.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002, and Manku, Jain and
Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.llm.batches import map_text_batches, offsets_to_parent_indices
from stayscope.llm.tiles import TileGroup, assign_tile_groups, map_groups
from stayscope.llm.words import ShingleSets, mix64
from stayscope.operators.components import connected_components
from stayscope.operators.lookups import lookup_table
from stayscope.sources.scratch import frees_scratch, materialize

BITS = 128
TILE_FINGERPRINTS = 1024

# Use bigrams: with unigrams, stop words would make all texts in a language look similar.
_TERM_WORDS = 2
_HEX_DIGITS = BITS // 4
_TABLE_BITS = 10
_BYTE_VOTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1


def _compute_fingerprints(texts: list[bytes]) -> pa.Array:
    terms = ShingleSets.of(texts, _TERM_WORDS)
    # Integer weights sum exactly, so the fingerprint is independent of summation order.
    weights = np.rint(16 * (1 + np.log(terms.counts)))
    bin_offsets = offsets_to_parent_indices(terms.bounds) * 256
    votes = []
    for hash_half in (terms.values, mix64(terms.values)):
        for byte in hash_half.view(np.uint8).reshape(-1, 8).T:
            votes.append(
                np.bincount(bin_offsets + byte, weights, len(texts) * 256).reshape(
                    -1, 256
                )
                @ _BYTE_VOTES
            )
    return pa.array(
        [bits.tobytes().hex() for bits in np.packbits(np.hstack(votes) > 0, axis=1)],
        pa.string(),
    )


def simhash(text: Column) -> Column:
    """Return the 128-bit SimHash of the full text as 32 hex digits, or all zeros if it is null or has no words.

    The hash of each distinct word bigram contributes to every bit, weighted by its log-scaled term
    frequency. The fingerprint depends only on the text.
    """
    return map_text_batches(_compute_fingerprints, "string", text=text)


def hamming_distance(first: Column, second: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""

    def chunk(fingerprint: Column, start: int) -> Column:
        return F.conv(F.substring(fingerprint, start + 1, 8), 16, 10).cast("bigint")

    return sum(
        F.bit_count(chunk(first, start).bitwiseXOR(chunk(second, start)))
        for start in range(0, _HEX_DIGITS, 8)
    )


def hamming_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(first, second) / BITS


class _BlockTables:
    """Hash tables over ``radius + key_blocks`` fingerprint blocks, one per combination of ``key_blocks`` blocks.

    Two fingerprints within the radius match on at least ``key_blocks`` blocks, so they collide in at least one table.
    """

    def __init__(self, radius: int, key_blocks: int):
        block_count = radius + key_blocks
        self.radius = radius
        self.choices = list(itertools.combinations(range(block_count), key_blocks))
        if (
            radius < 0
            or key_blocks < 1
            or block_count > _HEX_DIGITS
            or len(self.choices) > 1 << _TABLE_BITS
        ):
            raise ValueError(
                f"no tables for radius {radius} with keys of {key_blocks} blocks"
            )
        self.blocks = list(
            itertools.pairwise(
                block * _HEX_DIGITS // block_count for block in range(block_count + 1)
            )
        )
        masks = (
            ("0" * start + "f" * (end - start)).ljust(_HEX_DIGITS, "0")
            for start, end in self.blocks
        )
        self.masks = np.frombuffer(bytes.fromhex("".join(masks)), np.uint64).reshape(
            block_count, -1
        )

    def buckets(self, fingerprint: Column) -> Column:
        """Return the fingerprint's bucket id in each table, with the table index encoded in the low bits."""
        blocks = [
            F.substring(fingerprint, start + 1, end - start)
            for start, end in self.blocks
        ]
        keys = (
            F.xxhash64(*(blocks[block] for block in block_ids))
            for block_ids in self.choices
        )
        return F.array(
            *(
                F.shiftleft(key, _TABLE_BITS).bitwiseOR(table_idx)
                for table_idx, key in enumerate(keys)
            )
        )

    def neighbours(self, group: TileGroup) -> Iterator[tuple[bytes, bytes, int]]:
        """Yield (node, local component root, neighbouring document count) for each fingerprint with neighbours.

        A pair that collides in several tables is counted only in the first one.
        """
        nodes = group.columns["node"]
        doc_counts = np.array(group.columns["copies"])
        bits = np.frombuffer(b"".join(nodes), np.uint64).reshape(len(nodes), -1)
        block_ids = self.choices[group.bucket % (1 << _TABLE_BITS)]
        is_non_key = np.array(
            [block not in block_ids for block in range(block_ids[-1] + 1)]
        )
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for row, candidates in group.comparisons():
            xor_bits = bits[candidates] ^ bits[row]
            within_radius = np.bitwise_count(xor_bits).sum(axis=1) <= self.radius
            if not within_radius.any():
                continue
            block_differs = (
                xor_bits[within_radius, None, :] & self.masks[: len(is_non_key)]
            ).any(axis=2)
            matches = candidates[within_radius][
                (block_differs == is_non_key).all(axis=1)
            ]
            link_counts[row] += doc_counts[matches].sum()
            link_counts[matches] += doc_counts[row]
            merge_mask = np.zeros(len(nodes), bool)
            merge_mask[roots[matches]] = True
            roots[merge_mask[roots]] = roots[row]
        return (
            (nodes[row], nodes[roots[row]], int(link_counts[row]))
            for row in np.flatnonzero(link_counts)
        )


@frees_scratch
def link_fingerprints(
    rows: DataFrame, radius: int = 6, key_blocks: int = 2
) -> DataFrame:
    """Add ``n_links`` (count of other rows within ``radius`` bits) and ``class_id`` (minimum id in the component).

    ``rows`` must have ``doc_id`` and ``fingerprint``. The search is exact; raising ``key_blocks`` gives more tables
    with smaller buckets. Fingerprints are deduplicated before the search. Duplicate rows link to each other,
    null fingerprints have no links, and ``class_id`` is null only if every id in the connected component is null.
    """
    tables = _BlockTables(radius, key_blocks)
    input_df = materialize(
        rows.drop("n_links", "class_id").select(F.struct("*").alias("row"))
    )
    distinct = (
        input_df.select("row.fingerprint", "row.doc_id")
        .dropna(subset="fingerprint")
        .groupBy("fingerprint")
    )
    distinct = materialize(
        distinct.agg(F.count("*").alias("copies"), F.min("doc_id").alias("lowest"))
    )
    distinct = distinct.withColumn("node", F.unhex("fingerprint"))

    bucketed = distinct.select(
        F.explode(tables.buckets(F.col("fingerprint"))).alias("bucket"),
        "node",
        "copies",
    )
    collision_buckets = lookup_table(
        bucketed.groupBy("bucket").count().where(F.col("count") > 1).select("bucket")
    )
    members = materialize(bucketed.join(collision_buckets, "bucket", "left_semi"))
    groups = assign_tile_groups(
        members.withColumns(
            {"passive": F.lit(False), "load": F.lit(1 / TILE_FINGERPRINTS)}
        )
    )
    edges = materialize(
        map_groups(groups, tables.neighbours, "a binary, b binary, links bigint")
    )

    link_counts = lookup_table(
        edges.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    )
    linked = distinct.join(link_counts, "node", "left").join(
        connected_components(edges), "node", "left"
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    linked = linked.withColumns(
        {"n_links": n_links, "root": F.coalesce("root", "node")}
    ).where("n_links > 0")
    class_ids = lookup_table(
        linked.groupBy("root").agg(F.min("lowest").alias("class_id"))
    )
    class_lookup = lookup_table(
        linked.join(class_ids, "root").select("fingerprint", "n_links", "class_id")
    )
    joined = input_df.withColumn("fingerprint", F.col("row.fingerprint")).join(
        class_lookup, "fingerprint", "left"
    )
    class_id = F.coalesce("class_id", "row.doc_id")
    return joined.select(
        "row.*",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        class_id.alias("class_id"),
    )
