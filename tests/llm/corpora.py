"""Small synthetic corpora and reference helpers for the tests."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "rows",
    "times",
    "score",
    "predicted",
    "spans",
    "size",
    "label",
    "weight",
    "digest",
    "node",
    "kept",
    "origin",
    "start",
    "length",
    "offset",
    "removed",
    "lang_pred",
    "evidence",
    "a.b",
)


def prose(
    words: int,
    seed: object,
    syllables: Sequence[str] = "ba de ki lo mu na re si to vü".split(),
) -> str:
    """Generate random words. Texts with different seeds share no long word sequence."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_words(text: str, num_edits: int, seed: object) -> str:
    """Replace ``num_edits`` randomly chosen words with random tokens."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None, None),
    (9002, "", "a"),
    (9003, " \t\r\n\x0b\x0c", "a"),
    (9004, "one", "b"),
    (9005, "😀 İstanbul ǅ é \x00 J̌ <|endoftext|> <|ENDOFTEXT|>", "é"),
    (9006, prose(80, "repeated"), "b"),
    (9006, prose(80, "repeated"), "b"),
    (9007, prose(30, "first with this id"), "b"),
    (9007, prose(40, "second with this id"), "a"),
    (None, prose(60, "no id"), "a"),
    (None, prose(70, "no id either"), None),
    (-(2**63), prose(20, "lowest id"), "b"),
    (2**63 - 1, prose(120_000, "very long"), "a"),
    (9008, "z" * 20_000, "b"),
]


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text[, source]) tuples, plus a column for each conflicting name."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.repeat("extra", len(table)))
    return spark.createDataFrame(table)


def create_labels_df(
    spark: SparkSession, rows: Iterable[tuple], label_type: pa.DataType = pa.int32()
) -> DataFrame:
    """Create a labels DataFrame from (id, label) tuples."""
    schema = pa.schema({"doc_id": pa.int64(), "label": label_type})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def tokenize(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def shingles_of(text: str | None, width: int = 5) -> set[tuple]:
    """Return the distinct shingles of ``width`` words. A shorter, non-blank text is a single shingle."""
    words = tokenize(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def are_similar(left: set, right: set) -> bool:
    """Return whether two sets are non-empty and have a Jaccard similarity of at least 0.75."""
    overlap = len(left & right)
    return overlap > 0 and 4 * overlap >= 3 * (len(left) + len(right) - overlap)


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels
