"""Test fuse filters, snapshots and exact deduplication."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayscope.llm import exact_dedup
from stayscope.llm.exact_dedup import SealedSnapshot, mark_batch, mark_exact_duplicates
from stayscope.llm.fuse_filter import FuseFilter
from stayscope.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, corpus
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows, run_sql

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def compute_expected_results(rows: list[tuple], all_rows: list[tuple]) -> list[tuple]:
    groups = [
        [other[0] for other in all_rows if (other[1] or "") == (row[1] or "")]
        for row in rows
    ]
    keep_ids = [
        max((doc_id for doc_id in group if doc_id is not None), default=None)
        for group in groups
    ]
    return sort_rows(
        (row[0], keep_id, len(group), row[0] == keep_id)
        for row, keep_id, group in zip(rows, keep_ids, groups)
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(-(2**63), 2**63, size + 200_000), [size]
    )
    fuse_filter = FuseFilter.build(np.tile(keys, 2))
    assert (
        fuse_filter.may_hold(keys).all()
        and fuse_filter.may_hold(absent_keys).sum() < 15
    )
    assert fuse_filter.cells.size < 1.2 * size + 300


def test_query_matches_reference_sql(spark, sample_dir):
    columns, expected = run_sql(sample_dir, EXACT_DUPLICATES_SQL)
    marked_df = exact_duplicates(spark, sample_dir)
    assert marked_df.columns == columns
    assert_same_rows(marked_df, expected)


def test_digest_collisions_are_resolved_by_byte_comparison(spark):
    rows = [(doc_id, f"text {doc_id % 7}") for doc_id in range(40)]
    rows += [(41, "One"), (42, "one "), (None, "one"), *EDGE_CASE_ROWS]
    marked_df = mark_exact_duplicates(
        corpus(spark, rows), digest=lambda text: (F.length(text) % 3).cast("string")
    )
    assert collect_sorted_rows(marked_df, *RESULT_COLUMNS) == compute_expected_results(
        rows, rows
    )


def test_deduplicates_batch_against_reopened_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_TASK", 10)
    snapshot_rows = {
        "first": [(1, "a"), (2, "b"), (3, "b")],
        "second": [(900, "c"), (901, "b"), (902, "unseen")],
    }
    batch = [
        (10, "a"),
        (11, "b"),
        (12, "c"),
        (13, "d"),
        (14, "d"),
        *((100 + i, f"new {i}") for i in range(200)),
    ]
    for name, rows in snapshot_rows.items():
        SealedSnapshot.seal(corpus(spark, rows), f"{tmp_path}/{name}")
    snapshots = [
        SealedSnapshot.open(corpus(spark, rows), f"{tmp_path}/{name}")
        for name, rows in snapshot_rows.items()
    ]

    marked_df = mark_batch(corpus(spark, batch), snapshots)
    assert collect_sorted_rows(marked_df, *RESULT_COLUMNS) == compute_expected_results(
        batch, [*batch, *snapshot_rows["first"], *snapshot_rows["second"]]
    )
    assert snapshots[0].screen(marked_df.select("digest").distinct()).count() == 2
    with pytest.raises(FileNotFoundError):
        SealedSnapshot.open(corpus(spark, []), f"{tmp_path}/never")
