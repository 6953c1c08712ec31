"""Test that shuffling packed hashes gives the same results as one row per hash, with a smaller shuffle."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stayscope.llm.holders import (
    HASHES_AT_ONCE,
    _partition_by_hash,
    find_shared_hashes,
    compare_within_groups,
)
from stayscope.llm.passages import remove_repeated_passages
from stayscope.operators.lookups import (
    MAX_SHORT_BROADCAST_ROWS,
    lookup_table,
    short_broadcasts,
)
from stayscope.sources.scratch import materialize, short_lived_shuffles
from tests.llm.corpora import corpus, prose
from tests.support import collect_sorted_rows
from tests.tasks import recorded_tasks


def make_numbered_text(
    prefix: object,
    num_words: int,
    width: int,
    edit_positions: range | tuple = (),
    edit_suffix: object = "",
) -> str:
    words = [
        f"{prefix}-{index}{f'x{edit_suffix}' * (index in edit_positions)}"
        for index in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + width]) for start in range(0, num_words, width)
    )


def test_shared_hashes_match_brute_force(spark, monkeypatch, with_settings):
    monkeypatch.setattr("stayscope.llm.holders.HASHES_AT_ONCE", 50)
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(0)
    hashes_by_tag = {
        tag: {7, *rng.sample(range(-900, 900), 6)} if tag % 9 else set()
        for tag in range(-100, 100)
    }
    counts = Counter(value for hashes in hashes_by_tag.values() for value in hashes)
    rows = [
        (tag, np.array(list(hashes), np.int64).tobytes())
        for tag, hashes in hashes_by_tag.items()
    ]
    actual = find_shared_hashes(
        spark.createDataFrame(rows, "tag int, hashes binary"), shards=5
    ).collect()
    expected = {
        tag: {value for value in hashes if counts[value] > 1}
        for tag, hashes in hashes_by_tag.items()
        if hashes
    }
    assert {
        tag: set(np.frombuffer(shared, np.int64).tolist()) for tag, shared in actual
    } == expected


def test_finds_shared_hashes_without_shuffling_a_row_per_text_and_shard(
    spark, tmp_path
):
    rows = [(tag, (np.arange(40) + tag // 2 * 40).tobytes()) for tag in range(1000)]
    with recorded_tasks(spark, tmp_path) as tasks:
        actual = find_shared_hashes(
            spark.createDataFrame(rows, "tag int, hashes binary"), shards=20
        ).collect()
    assert (
        sorted(
            (tag, np.sort(np.frombuffer(shared, np.int64)).tobytes())
            for tag, shared in actual
        )
        == rows
    )
    assert sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    ) < len(rows)


def test_hot_hash_does_not_skew_shards():
    input_batch = pa.record_batch(
        {
            "tag": pa.array(range(1000), pa.int32()),
            "hashes": [np.int64(7).tobytes()] * 1000,
        }
    )
    sizes = [
        len(hashes)
        for batch in _partition_by_hash(10, 10_000, [input_batch])
        for hashes in batch["hashes"].to_pylist()
    ]
    assert max(sizes) < sum(sizes) / 9


def test_large_and_small_group_paths_remove_the_same_spans(
    spark, monkeypatch, with_settings
):
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    near_duplicate_rows = [
        (copy or None, make_numbered_text("near", 180, 12, range(copy, 180, 45), copy))
        for copy in range(6)
    ]
    shared_passage_rows = [
        (10 + copy, f"{prose(70, copy)} {prose(55 + 9 * copy, 'pasted')} end{copy}")
        for copy in range(6)
    ]
    documents = corpus(spark, near_duplicate_rows + shared_passage_rows)
    baseline = collect_sorted_rows(
        remove_repeated_passages(documents), "doc_id", "text", "removed"
    )
    assert sum(bool(removed) for *_, removed in baseline) == 10
    monkeypatch.setattr("stayscope.llm.holders.GROUP_ROWS", 4)
    assert (
        collect_sorted_rows(
            remove_repeated_passages(documents), "doc_id", "text", "removed"
        )
        == baseline
    )


@pytest.mark.parametrize(
    ("large_groups", "is_joined"), [(0, False), (30, False), (1100, True)]
)
def test_routes_each_row_once_and_joins_only_for_many_large_groups(
    spark, capsys, large_groups, is_joined
):
    sizes = {
        (index - 20) << 50: HASHES_AT_ONCE if index < large_groups else 1
        for index in range(1200)
    }
    rows = [(key, group, size) for group, size in sizes.items() for key in (1, 2)]
    result_df = compare_within_groups(
        materialize(
            spark.createDataFrame(rows, "key bigint, group bigint, size bigint")
        ),
        lambda batch: batch.select(["key", "group"]).append_column(
            "spread", pa.repeat(False, len(batch))
        ),
        lambda large_groups_df: large_groups_df.select(
            "key", "group", F.lit(True).alias("spread")
        ),
        "key bigint, group bigint, spread boolean",
    )
    result_df.explain()
    assert ("Join" in capsys.readouterr().out) == is_joined
    assert sorted(result_df.collect()) == sorted(
        (key, group, size > 1) for key, group, size in rows
    )


def test_shuffles_fewer_rows_than_words_removed(spark, tmp_path):
    rows = [
        (2 * pair + copy, make_numbered_text(pair, 4000, 1000, (500,), copy))
        for pair in range(10)
        for copy in (0, 1)
    ]
    with recorded_tasks(spark, tmp_path) as tasks:
        removed_words = (
            remove_repeated_passages(corpus(spark, rows))
            .agg(F.sum("removed_words"))
            .first()[0]
        )
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < removed_words
        == 40_000
    )


def test_short_broadcasts_skip_lookup_tables_above_row_limit(
    spark, capsys, with_settings
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for count in (MAX_SHORT_BROADCAST_ROWS, MAX_SHORT_BROADCAST_ROWS + 1):
        with short_broadcasts():
            spark.range(10).join(lookup_table(spark.range(count)), "id").explain()
        assert ("Broadcast" in capsys.readouterr().out) == (
            count == MAX_SHORT_BROADCAST_ROWS
        )


def test_shuffle_cleanup_preserves_materialized_rows_and_session_config(spark):
    original_conf = spark.conf.getAll
    with short_lived_shuffles(spark):
        materialized_df = materialize(spark.range(1000).repartition(3))
    assert (materialized_df.count(), spark.conf.getAll) == (1000, original_conf)
