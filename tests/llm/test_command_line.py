"""Test running the corpus jobs from the command line."""

from stayscope.llm.__main__ import main
from tests.llm.corpora import corpus, prose
from tests.support import collect_sorted_rows


def test_job_writes_output_to_parquet(spark, tmp_path):
    texts = [prose(200, "copied"), prose(200, "single"), prose(200, "copied"), None]
    corpus(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    main(["fingerprint_classes", str(tmp_path), f"{tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_sorted_rows(output_df, "doc_id", "n_links", "class_id") == [
        (0, 1, 0),
        (1, 0, 1),
        (2, 1, 0),
        (3, 0, 3),
    ]
