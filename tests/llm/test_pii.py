"""Test PII span detection against reference regexes. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayscope.llm.pii import estimate_reliabilities, fit_personal_data_model, redact
from stayscope.llm.queries import personal_data
from tests.llm.corpora import EDGE_CASE_ROWS, corpus
from tests.support import sort_rows

REDACTION_CASES = {
    "😀 Write to ann@example.org or +44 20 7946 0000.": "😀 Write to [EMAIL] or [PHONE].",
    "Mail bob [at] example [dot] com, or eve at example dot org": "Mail [EMAIL], or [EMAIL]",
    "Call +1 (555) 555-0100 or (555) 555-0199": "Call [PHONE] or [PHONE]",
    "Amex 3782 822463 10005 was used from 2001:db8::8a2e:370:7334": "Amex [CARD] was used from [IP]",
    "IBAN: GB82 WEST 1234 5698 7654 32, SSN 078-05-1120": "IBAN: [IBAN], SSN [NATIONAL_ID]",
    "Dear Jane Doe, we ship to 12 Sample Street": "Dear [NAME], we ship to [ADDRESS]",
    "Ask Dr. Quill Farthing": "Ask Dr. [NAME]",
}
NON_PII_TEXTS = [
    "Order number 555-555-0142 costs 12 345 678 euros at 10:30:15",
    "The General Public License, version 1.2.3.400, from New York",
    "Serial 9111111111111112 and GB00 WEST 1234 5698 7654 32",
    None,
    "",
]


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = (
        digit * (i % 2 + 1) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        16 <= len(extract_digits(text)) <= 19
        and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_validated_spans(text: str | None) -> list[list[str]]:
    return [
        [
            f"{pii_type}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for pii_type, (pattern, is_valid) in PII_RULES.items()
    ]


def test_validated_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [*"a_é😀 \n.-+@()0", "x@y.z", "255", "256", "007", "1.2", "10.0.0.1"]
    fragments += ["+1 555", "5550100", "4111 1111 1111 1111"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 20_000,
        "a@" + "b." * 10_000,
        "1.1.1.1, " * 3000,
        "1.2.3.00000000000000000000004",
    ]
    rows = [*enumerate(texts), *(row[:2] for row in EDGE_CASE_ROWS)]
    corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    pii_df = personal_data(spark, str(tmp_path))
    spans = [find_validated_spans(text) for _, text in rows]
    digests = (
        hashlib.sha256(",".join(sum(spans_by_type, [])).encode()).hexdigest()
        for spans_by_type in spans
    )
    expected = [
        (row[0], *map(len, spans_by_type), digest)
        for row, spans_by_type, digest in zip(rows, spans, digests)
    ]
    actual = pii_df.collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(expected)
    actual_spans = {row.doc_id: set(row.spans.split(",")) for row in actual}
    assert all(
        actual_spans[doc_id] >= set(sum(spans[doc_id], []))
        for doc_id in range(len(texts))
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        pii_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_voting_model_redacts_pii_without_false_positives(spark):
    documents_df = corpus(spark, enumerate([*REDACTION_CASES, *NON_PII_TEXTS]))
    pii_df = fit_personal_data_model(documents_df).find(documents_df)
    redacted = [
        row[0] for row in pii_df.select(redact(F.col("text"), F.col("spans"))).collect()
    ]
    assert redacted == [*REDACTION_CASES.values(), *NON_PII_TEXTS]


def test_reliabilities_are_learned_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.6, 0.75, 0.85])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((50_000, 4)) < reliabilities, 1, -1)
        * (rng.random((50_000, 4)) < 0.7)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated, _ = estimate_reliabilities(
        patterns, np.zeros(len(patterns), bool), counts
    )
    assert estimated == pytest.approx(reliabilities, abs=0.015)


def test_empty_input_returns_no_spans(spark):
    assert (
        fit_personal_data_model(corpus(spark, [])).find(corpus(spark, [])).collect()
        == []
    )
