"""Test the language, toxicity and quality classifiers on held-out documents and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stayscope.llm import queries
from stayscope.llm.block_max import BlockMaxIndex
from stayscope.llm.language import decode, fit_language_model, make_codebook
from stayscope.llm.quality import fit_quality_model
from stayscope.llm.toxicity import fit_toxicity_model
from stayscope.llm.training import Calibration, sample_by_label, sigmoid
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, create_labels_df, prose


def held_out(spark, data_dir, query, label_table):
    labels_df = spark.read.parquet(f"{data_dir}/{label_table}.parquet").drop("text")
    return query(spark, data_dir).where("held_out").join(labels_df, "doc_id").toPandas()


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions = held_out(spark, sample_dir, queries.language_id, "documents")
    assert (
        predictions.lang_pred == predictions.lang
    ).mean() > 0.98 and predictions.score.between(0, 1).all()


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_scores_are_accurate_and_calibrated(
    spark, large_sample_dir, query, label
):
    predictions = held_out(spark, large_sample_dir, query, "labels")
    assert (predictions.predicted == predictions[label]).groupby(
        predictions[label]
    ).mean().min() > 0.88
    assert predictions.score.mean() == pytest.approx(
        predictions[label].mean(), abs=0.02
    )
    assert ((predictions.score - predictions[label]) ** 2).mean() < 0.02


@pytest.mark.parametrize("languages", [4, 6, 40])
def test_decoding_corrects_single_bit_errors(languages):
    codebook = make_codebook(languages)
    for bit in range(codebook.shape[1]):
        margins = codebook * np.where(np.arange(codebook.shape[1]) == bit, -1, 1)
        assert decode(margins, codebook, np.ones_like(codebook))[0].tolist() == list(
            range(languages)
        )


def test_mixed_language_text_is_ambiguous_and_non_alphabetic_text_is_undetermined(
    spark,
):
    endings = ["ae", "ei", "io", "ou", "uy", "яю", "αε", "中文"]
    syllables_by_lang = {
        f"l{i}": [first + last for first in "bdk" for last in chars]
        for i, chars in enumerate(endings)
    }
    train_labels = [
        (doc_id, lang) for doc_id, lang in enumerate(list(syllables_by_lang) * 5)
    ]
    documents = corpus(
        spark,
        [
            *(
                (doc_id, prose(60, doc_id, syllables_by_lang[lang]))
                for doc_id, lang in train_labels
            ),
            *EDGE_CASE_ROWS,
        ],
    )
    labels_df = create_labels_df(
        spark,
        [*train_labels, (9001, "null text"), (9004, None), (None, "no id")],
        pa.string(),
    )
    model = fit_language_model(documents, labels_df)
    assert model.languages == list(syllables_by_lang)

    texts = [
        prose(30, "new", syllables).upper() for syllables in syllables_by_lang.values()
    ]
    prefix = prose(500, 0, syllables_by_lang["l5"])
    even_mix, skewed_mix = (
        f"{prefix} {prose(size, 1, syllables_by_lang['l6'])}" for size in (500, 20_000)
    )
    rows = model.predict(
        corpus(
            spark,
            [*enumerate([*texts, even_mix, skewed_mix, "12 😀 !"]), *EDGE_CASE_ROWS],
        )
    ).collect()
    assert [(row.lang_pred, row.ambiguous) for row in rows[:8]] == [
        (lang, False) for lang in syllables_by_lang
    ]
    assert rows[8].ambiguous and rows[9].lang_pred == "l6"
    assert {row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)} == {
        10,
        9001,
        9002,
        9003,
    }
    assert len(rows) == 11 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in rows
    )


def test_block_max_search_matches_brute_force():
    rng = np.random.default_rng(0)
    dense = (
        rng.integers(1, 4, (2000, 60))
        * (rng.random((2000, 60)) < 1 / np.arange(1, 61))
        / 4
    )
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex.build(vectors, 60)
    for query in range(0, 2000, 20):
        scores = dense @ dense[query]
        expected = np.argsort(-scores, kind="stable")[:10]
        neighbor_ids, neighbor_scores = index.nearest(vectors[query], 10)
        assert (
            neighbor_ids.tolist() == expected.tolist()
            and neighbor_scores == pytest.approx(scores[expected])
        )


def test_detects_toxicity_anywhere_in_text_and_returns_evidence(spark):
    # The toxic terms are synthetic.
    train_rows = [
        (doc_id, prose(80, doc_id) + (" grumph snarfed" if doc_id % 4 == 0 else ""))
        for doc_id in range(120)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)]
    labels += [(0, 1), (1, None), (None, 1), (9001, 1), (2, 7)]
    model = fit_toxicity_model(
        corpus(spark, [*train_rows, *EDGE_CASE_ROWS]), create_labels_df(spark, labels)
    )
    texts = [f"{prose(3000, 'long')} GRUMPH!! Snarfing.", prose(3000, "long")]
    toxic_row, *other_rows = model.score(
        corpus(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    ).collect()
    assert toxic_row.predicted == 1 and [
        (example.example_id % 4, example.toxic) for example in toxic_row.evidence
    ][0] == (0, True)
    assert [row.predicted for row in other_rows] == [0] * (1 + len(EDGE_CASE_ROWS))


def test_learns_all_predictive_terms_regardless_of_vocabulary_size(spark):
    # The toxic terms are synthetic: 600 random words, each with ten prefixes.
    toxic_terms = list(
        map("".join, np.random.default_rng(0).choice(list("cfghjpqwxyz"), (600, 12)))
    )
    phrases = [" ".join(toxic_terms[start : start + 10]) for start in range(0, 600, 10)]
    train_phrases = phrases * 5 + phrases[:50] * 2
    train_rows = [
        (doc_id, " ".join([prose(20, doc_id), *train_phrases[doc_id : doc_id + 1]]))
        for doc_id in range(3000)
    ]
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id < len(train_phrases))) for doc_id in range(3000)]
    )
    model = fit_toxicity_model(corpus(spark, train_rows), labels_df)
    rows = model.score(
        corpus(spark, enumerate([*phrases, prose(20, "harmless")]))
    ).collect()
    assert [row.predicted for row in rows] == [1] * 60 + [0]
    assert model.vocabulary.size > 6000


def test_learns_prefix_only_when_its_variants_appear_in_multiple_documents(spark):
    # The toxic terms are synthetic.
    phrases = [
        "snarfed snarfs snarfing",
        "snarfer snarfy snarfle",
        "quiba quibe quibi quibo quibu quiby " * 9,
    ]
    train_rows = [
        (doc_id, " ".join([prose(80, doc_id), *phrases[doc_id : doc_id + 1]]))
        for doc_id in range(20)
    ]
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id < len(phrases))) for doc_id in range(20)]
    )
    vocabulary = fit_toxicity_model(corpus(spark, train_rows), labels_df).vocabulary
    assert [
        len(counts) > 1 for counts in vocabulary.count([b"snarfish", b"quiba"])
    ] == [True, False]


def test_quality_score_uses_full_text(spark):
    def make_low_quality_text(words, seed):
        # Deliberately corrupted synthetic text.
        return prose(words, seed).upper().replace(" ", "!!! ")

    train_rows = [
        (doc_id, (prose if doc_id % 3 else make_low_quality_text)(150, doc_id))
        for doc_id in range(90)
    ]
    labels = [
        *((doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)),
        (9001, 0),
        (9006, 1),
        (9006, 1),
        (None, 0),
    ]
    model = fit_quality_model(
        corpus(spark, [*train_rows, *EDGE_CASE_ROWS]), create_labels_df(spark, labels)
    )
    documents = corpus(
        spark,
        [
            (0, prose(5000, "good")),
            (1, prose(300, "fair start") + make_low_quality_text(5000, "bad")),
            *EDGE_CASE_ROWS,
        ],
    )
    rows = model.score(documents).collect()
    assert [row.predicted for row in rows[:2]] == [1, 0] and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1
    assert [row.doc_id for row in model.keep_good(documents).collect()] == [
        row.doc_id for row in rows if row.predicted
    ]


def test_models_fit_on_empty_data_return_defaults(spark):
    empty_df = corpus(spark, [])
    single_df = corpus(spark, [(1, "some text")])
    predict_language = fit_language_model(
        empty_df, create_labels_df(spark, [], pa.string())
    ).predict
    score_toxicity, score_quality = (
        fit(empty_df, create_labels_df(spark, [])).score
        for fit in (fit_toxicity_model, fit_quality_model)
    )
    assert (
        predict_language(single_df).first().lang_pred,
        score_toxicity(single_df).first().score,
        score_quality(single_df).first().score,
    ) == ("und", 0, 0.5)
    assert [
        predict(empty_df).collect()
        for predict in (predict_language, score_toxicity, score_quality)
    ] == [[], [], []]


def test_stratified_sample_is_capped_and_weights_sum_to_label_counts(spark):
    documents = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")
    )
    sample_df = sample_by_label(
        documents, documents.withColumn("label", F.col("doc_id") < 30), per_label=200
    )
    totals = {
        label: stats
        for label, *stats in sample_df.groupBy("label")
        .agg(F.count("*"), F.sum("weight"))
        .collect()
    }
    assert totals == {True: [30, 30], False: [200, pytest.approx(4970, rel=0.15)]}


def test_calibration_recovers_known_probabilities():
    rng = np.random.default_rng(0)
    features = rng.normal(5, 2, (20_000, 1))
    true_probs = sigmoid(features[:, 0] - 6)
    calibration = Calibration.fit(
        features, (rng.random(20_000) < true_probs).astype(int), np.ones(20_000)
    )
    assert calibration(features) == pytest.approx(true_probs, abs=0.02)
