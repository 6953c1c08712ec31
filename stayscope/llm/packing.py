"""Pack tokenized documents into sequences that fill a fixed context window with little padding.

Documents are split only when they exceed the window. Spark computes a histogram of piece lengths
to build the packing plan, then each piece is assigned to a sequence by its length and rank.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.llm.batches import map_text_batches
from stayscope.llm.corpus import add_shuffled_offsets
from stayscope.llm.pack_plan import plan_sequences
from stayscope.llm.tokens import ID_BYTES, BulkTokenizer, pack_token_ids
from stayscope.operators.lookups import lookup_table
from stayscope.sources.scratch import materialize

_PIECE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def _tokenize_and_split(
    tokenizer: BulkTokenizer, window: int, end_id: int, texts: list[bytes]
) -> pa.Array:
    def split_token_ids(ids: bytes) -> list[tuple]:
        num_tokens = len(ids) // ID_BYTES
        return [
            (
                start,
                min(window, num_tokens - start),
                num_tokens,
                ids[start * ID_BYTES : (start + window) * ID_BYTES],
            )
            for start in range(0, num_tokens, window)
        ]

    return pa.array(
        [
            split_token_ids(ids + pack_token_ids([end_id]))
            for ids in tokenizer.encode(texts)
        ],
        pa.list_(_PIECE_TYPE),
    )


def split_into_pieces(
    documents: DataFrame, tokenizer_path: str, window: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of at most ``window`` tokens.

    Each piece has a ``doc_id``, its ``start`` and ``length`` in the document, the document's token count
    (``doc_tokens``), and its token ``ids`` as little-endian uint32. A null or empty text yields the
    single token ``end_id``. Duplicate rows each produce their own pieces.
    """
    split_fn = partial(
        _tokenize_and_split, BulkTokenizer.from_file(tokenizer_path), window, end_id
    )
    pieces = map_text_batches(
        split_fn,
        "array<struct<start: bigint, length: bigint, doc_tokens: bigint, ids: binary>>",
    )
    return documents.select("doc_id", F.inline(pieces))


def _compute_length_histogram(pieces: DataFrame, window: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, window), F.col("length")).otherwise(0)
    length_counts = pieces.groupBy(length.alias("length")).count().toArrow()
    histogram = np.zeros(window + 1, np.int64)
    histogram[length_counts["length"].to_numpy()] = length_counts["count"].to_numpy()
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces do not have 1 to {window} tokens")
    return histogram


def pack_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence; both are zero-based with no gaps.

    ``pieces`` must have ``doc_id``, ``start`` and ``length``. Other columns are materialized once and are
    not used for planning. The result does not depend on partitioning, except that pieces with the
    same values in those three columns may swap positions.
    """
    piece = F.struct(
        *(pieces[f"`{name}`"] for name in pieces.drop("sequence_id", "offset").columns)
    )
    indexed_pieces = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("number"), piece.alias("piece")
        )
    )
    piece_lengths = indexed_pieces.select(
        "number",
        "piece.length",
        F.xxhash64("piece.doc_id", "piece.start").alias("draw"),
    )
    histogram = _compute_length_histogram(piece_lengths, window)
    plan = plan_sequences(histogram)

    @F.arrow_udf("bigint")
    def get_sequence_ids(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return pa.array(plan.sequence_of(lengths.to_numpy(), ranks.to_numpy()))

    ranked = add_shuffled_offsets(piece_lengths, "length", int(histogram.max()))
    assigned = ranked.withColumn(
        "sequence_id", get_sequence_ids("length", "rows_before")
    )
    running_total = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rows_before")
    )
    positions = lookup_table(
        assigned.select(
            "number", "sequence_id", (running_total - F.col("length")).alias("offset")
        )
    )
    return indexed_pieces.join(positions, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Build one training row per ``sequence_id`` with ``tokens``, per-piece ``doc_ids`` and ``offsets``, and ``ids``.

    Token ids are padded to the window size unless the token count is already a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(
        window
    )
    padded_ids = F.rpad(
        ids, (padded_length * ID_BYTES).cast("int"), F.lit(pack_token_ids([pad_id]))
    )
    doc_ids = F.col("pieces.doc_id").alias("doc_ids")
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select(
        "sequence_id", "tokens", doc_ids, offsets, padded_ids.alias("ids")
    )
