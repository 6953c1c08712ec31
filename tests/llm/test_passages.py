"""Test passage removal against a brute-force search for duplicate paragraphs and word n-grams."""

import itertools

import pytest

from stayscope.llm.passages import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    are_similar,
    find_connected_components,
    corpus,
    replace_words,
    prose,
    shingles_of,
    tokenize,
)
from tests.support import sort_rows

PARAGRAPH = prose(120, "paragraph")
PASSAGE = prose(50, "passage")
SHORT_LINES = "\n".join(prose(15, line) for line in "abcd")
ARTICLE = "\n".join(prose(size, f"article {size}") for size in (4, 60, 0, 12, 9, 70, 7))
PASTED = "\n".join([prose(49, "lead"), prose(50, "middle"), prose(49, "tail")])
REVISED = f"{prose(100, 'opening')} revised {prose(100, 'closing')}"
ROWS = [
    (1, f"{prose(20, 1)}\n{PARAGRAPH}\n{prose(20, 2)}"),
    (2, f"Über alles.\n{PARAGRAPH}\nThe end."),
    (3, f"{replace_words(PARAGRAPH, 2, 3)}\n{prose(70, 3)}"),
    (4, f"{prose(70, 4)} {PASSAGE} {prose(70, 5)}"),
    (5, f"Süß before {PASSAGE} after"),
    (6, f"{prose(49, 'passage')} too short"),
    (7, f"{prose(10, 7)}\n{SHORT_LINES}"),
    (8, f"{SHORT_LINES}\nown line"),
    (9, "\n".join([prose(60, "only here")] * 3)),
    (10, replace_words(PARAGRAPH, 30, 10)),
    (11, "ha " * 200),
    (12, "ha " * 60),
    (13, prose(60, "no id")),
    (14, ARTICLE),
    (15, ARTICLE),
    (16, f"Own heading\n{ARTICLE}\nOwn ending"),
    (17, f"{prose(4, 'article 4')}\n{PARAGRAPH}"),
    (18, f"{SHORT_LINES}\n{prose(60, 18)}"),
    (19, f"{SHORT_LINES}\n{prose(60, 18)}"),
    (20, f"{prose(90, 'a20')} {PASTED} {prose(90, 'b20')}"),
    (21, f"{prose(90, 'a21')} before {PASTED} after {prose(90, 'b21')}"),
    (22, REVISED.replace("revised", "drafted")),
    (23, REVISED),
    (24, " ".join([prose(90, "a24"), "quoted", *REVISED.split()[75:125]])),
    *(
        (
            100 + copy,
            f"{prose(copy % 70, copy + 20)} {prose(55, 'common')} y{copy}\n{PARAGRAPH}",
        )
        for copy in range(60)
    ),
    *EDGE_CASE_ROWS,
]


def get_remaining_words(rows: list[tuple]) -> dict[tuple, list[str]]:
    documents = sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is not None, row[0] or 0)
    )
    lines = [
        (doc_index, line)
        for doc_index, (_, text) in enumerate(documents)
        for line in (text or "").split("\n")
    ]
    shingle_sets = [
        shingles_of(line) if len(tokenize(line)) >= 50 else set() for _, line in lines
    ]
    pairs = itertools.combinations(range(len(lines)), 2)
    roots = find_connected_components(
        len(lines),
        (
            pair
            for pair in pairs
            if are_similar(shingle_sets[pair[0]], shingle_sets[pair[1]])
        ),
    )
    line_docs = [
        (line_doc, lines[root][0]) for (line_doc, _), root in zip(lines, roots)
    ]
    first_doc_by_ngram, remaining = {}, {}
    for doc_index, document in enumerate(documents):
        doc_lines = [
            (tokenize(line), first_doc == doc_index)
            for (_, line), (line_doc, first_doc) in zip(lines, line_docs)
            if line_doc == doc_index
        ]
        word_flags = [(word, keep) for line, keep in doc_lines for word in line]
        words, removed_positions = [word for word, _ in word_flags], {
            i for i, (_, keep) in enumerate(word_flags) if not keep
        }
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(
                    hash(tuple(words[start : start + 50])), doc_index
                )
                != doc_index
            ):
                removed_positions.update(range(start, start + 50))
        remaining[document] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return remaining


@pytest.fixture(scope="module")
def cleaned(spark):
    return remove_repeated_passages(corpus(spark, ROWS)).collect()


def test_remaining_words_match_brute_force(cleaned):
    remaining = get_remaining_words(ROWS)
    expected = [
        (row[0], len(tokenize(row[1])) - len(remaining[row[:2]]), remaining[row[:2]])
        for row in ROWS
    ]
    assert sort_rows(
        (row.doc_id, row.removed_words, tokenize(row.text)) for row in cleaned
    ) == sort_rows(expected)


def test_removal_leaves_no_extra_whitespace_and_records_first_occurrence(cleaned):
    by_id = {row.doc_id: row for row in cleaned}
    assert [by_id[doc_id].text for doc_id in (2, 5, 8)] == [
        "Über alles.\nThe end.",
        "Süß before after",
        "own line",
    ]
    assert by_id[2].removed == [(12, 12 + len(PARAGRAPH), 1)]
    assert by_id[5].removed == [(11, 11 + len(PASSAGE), 4)]


def test_removes_short_lines_duplicated_with_adjacent_paragraphs(cleaned):
    by_id = {row.doc_id: row.text for row in cleaned}
    expected = [ARTICLE, "", "Own heading\nOwn ending", prose(4, "article 4")]
    assert [by_id[doc_id] for doc_id in (14, 15, 16, 17)] == expected


def test_fully_removes_duplicate_spanning_a_paragraph_and_partial_lines(cleaned):
    row = next(row for row in cleaned if row.doc_id == 21)
    assert (row.removed_words, row.text) == (
        148,
        f"{prose(90, 'a21')} before after {prose(90, 'b21')}",
    )


def test_detects_duplicate_ngram_first_seen_in_a_removed_paragraph(cleaned):
    row = next(row for row in cleaned if row.doc_id == 24)
    assert (row.removed_words, [span.first_id for span in row.removed]) == (50, [23])


def test_spans_are_disjoint_and_match_removed_word_count(cleaned):
    originals = {row[0]: row[1] for row in ROWS}
    for row in cleaned:
        assert all(
            first.end <= second.start
            for first, second in itertools.pairwise(row.removed)
        )
        assert (
            sum(
                len(tokenize(originals[row.doc_id][span.start : span.end]))
                for span in row.removed
            )
            == row.removed_words
        )


def test_rows_without_removals_are_unchanged(cleaned):
    unchanged_rows = [
        (row.doc_id, row.text, row.source) for row in cleaned if not row.removed
    ]
    assert all(
        unchanged_rows.count(row) == EDGE_CASE_ROWS.count(row) for row in EDGE_CASE_ROWS
    )
    assert {row.spans for row in cleaned} == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_passages(corpus(spark, []))
        .select("text", "removed_words", "removed")
        .collect()
        == []
    )
