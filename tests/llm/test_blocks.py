"""Test that near-duplicate passages are removed regardless of line length and that unique lines are kept."""

import pytest

from stayscope.llm.passages import remove_repeated_passages
from tests.llm.corpora import are_similar, corpus, prose, shingles_of

LINE_WIDTHS = (2, 7, 20, 45)
NOTICE = prose(46, "notice")


def make_wrapped_text(
    prefix: str, num_words: int, width: int, edit_positions: range | tuple = ()
) -> str:
    """Generate numbered words, ``width`` per line, altering those at ``edit_positions``."""
    words = [
        f"{prefix}-{index}{'x' * (index in edit_positions)}"
        for index in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + width]) for start in range(0, num_words, width)
    )


def make_near_duplicate(width: int) -> str:
    return make_wrapped_text(f"w{width}", 180, width, range(22, 180, 45))


ROWS = [
    *(
        (
            width,
            f"{prose(80, width)}\n{make_wrapped_text(f'w{width}', 180, width)}\n{prose(30, -width)}",
        )
        for width in LINE_WIDTHS
    ),
    *(
        (100 + width, f"Süß heading\n{make_near_duplicate(width)}\nOwn ending")
        for width in LINE_WIDTHS
    ),
    (200, f"{NOTICE}\n{make_wrapped_text('first', 5, 5)}"),
    (201, f"{NOTICE}\n{make_wrapped_text('second', 5, 5)}"),
    (300, make_wrapped_text("list", 80, 2)),
    (
        301,
        f"{make_wrapped_text('list', 80, 2, (40,))}\n{make_wrapped_text('more', 300, 2)}",
    ),
    (
        302,
        f"{make_wrapped_text('list', 80, 2, (41,))}\n{make_wrapped_text('more', 300, 2, range(20, 300, 48))}",
    ),
    (400, make_wrapped_text("short", 84, 12)),
    (401, make_wrapped_text("short", 84, 12, (36, 47))),
    (
        500,
        f"{make_wrapped_text('upper', 200, 20)}\n{make_wrapped_text('lower', 200, 20)}",
    ),
    (
        501,
        f"{make_wrapped_text('upper', 200, 20, (170,))}\nA remark of its own\n{make_wrapped_text('lower', 200, 20, (30,))}",
    ),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    return {
        row.doc_id: row
        for row in remove_repeated_passages(corpus(spark, ROWS)).collect()
    }


@pytest.mark.parametrize("width", LINE_WIDTHS)
def test_removes_short_lines_without_an_exact_fifty_word_match(cleaned, width):
    assert are_similar(
        shingles_of(make_near_duplicate(width)),
        shingles_of(make_wrapped_text(f"w{width}", 180, width)),
    )
    duplicate = cleaned[100 + width]
    assert (duplicate.text, duplicate.removed_words) == ("Süß heading\nOwn ending", 180)
    assert {span.first_id for span in duplicate.removed} == {width} and not cleaned[
        width
    ].removed


def test_removes_near_duplicate_with_edits_in_every_block(cleaned):
    assert (cleaned[400].removed_words, cleaned[401].text) == (0, "")


def test_keeps_single_boilerplate_line_that_dominates_a_block(cleaned):
    assert not cleaned[200].removed and not cleaned[201].removed


def test_chained_overlapping_blocks_keep_first_occurrence(cleaned):
    assert [cleaned[doc_id].text for doc_id in (300, 301, 302)] == [
        make_wrapped_text("list", 80, 2),
        make_wrapped_text("more", 300, 2),
        "",
    ]


def test_keeps_unique_line_inside_duplicate_passage(cleaned):
    assert cleaned[501].text == "A remark of its own"
