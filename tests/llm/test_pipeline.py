"""Test each corpus pipeline stage, including edge-case rows and empty input."""

import pytest

import corpus_pipeline
from stayscope.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    replace_words,
    create_labels_df,
    prose,
    tokenize,
)

HIGH_QUALITY_ROWS = [(i, prose(150, i), "abc"[i % 3]) for i in range(80)]
# Synthetic, deliberately corrupted text.
LOW_QUALITY_ROWS = [
    (100 + i, prose(150, -i).upper().replace(" ", " ### "), "a") for i in range(30)
]
DUPLICATE_ROWS = [
    (200, HIGH_QUALITY_ROWS[0][1], "a"),
    (201, replace_words(HIGH_QUALITY_ROWS[1][1], 2, 0), "a"),
    (None, HIGH_QUALITY_ROWS[2][1], "b"),
    HIGH_QUALITY_ROWS[3],
]


def write_input_tables(spark, data_dir, rows, labels) -> str:
    corpus(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_labels_df(spark, labels).toDF("doc_id", "quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    labels = [
        *((row[0], 1) for row in HIGH_QUALITY_ROWS[:60]),
        *((row[0], 0) for row in LOW_QUALITY_ROWS[:20]),
        (None, 1),
        (5, None),
    ]
    data_dir = write_input_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*HIGH_QUALITY_ROWS, *LOW_QUALITY_ROWS, *DUPLICATE_ROWS, *EDGE_CASE_ROWS],
        labels,
    )
    stage_dfs = {"input": spark.read.parquet(f"{data_dir}/documents.parquet")}
    with pytest.MonkeyPatch.context() as patch:
        # Disable broadcast joins to exercise the join strategies used on a large corpus.
        patch.setattr("stayscope.operators.lookups.MAX_BROADCAST_BYTES", -1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        try:
            for name, stage in corpus_pipeline.STAGES:
                stage_dfs[name] = materialize(
                    stage(spark, list(stage_dfs.values())[-1], data_dir)
                )
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return {name: df.collect() for name, df in stage_dfs.items()}


def get_regular_doc_ids(rows) -> list[int]:
    return sorted(row.doc_id for row in rows if row.doc_id in range(1000))


def test_quality_and_dedup_stages_drop_only_targeted_rows(outputs):
    assert get_regular_doc_ids(outputs["quality"]) == sorted([*range(80), 3, 200, 201])
    assert get_regular_doc_ids(outputs["exact_dedup"]) == [*range(1, 80), 200, 201]
    assert len({row.text or "" for row in outputs["quality"]}) == len(
        outputs["exact_dedup"]
    )
    assert {
        row.doc_id for row in set(outputs["exact_dedup"]) - set(outputs["near_dedup"])
    } == {201}


def test_stages_before_packing_preserve_columns_and_values(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name][0].asDict().keys() == outputs["input"][0].asDict().keys()
        assert set(outputs[name]) <= set(outputs["input"])


def test_mixing_upsamples_small_sources_and_packing_keeps_all_copies(outputs):
    def count_words(stage: str, source: str) -> int:
        return sum(
            len(tokenize(row.text)) for row in outputs[stage] if row.source == source
        )

    assert count_words("mixing", "c") == 3 * count_words("near_dedup", "c") > 0
    assert get_regular_doc_ids(
        row for row in outputs["packing"] if row.start == 0
    ) == get_regular_doc_ids(outputs["mixing"])
    assert all(
        row.offset + row.length <= 4096 and len(row.ids) == 4 * row.length
        for row in outputs["packing"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [], []))
        .select("doc_id", "sequence_id")
        .count()
        == 0
    )
