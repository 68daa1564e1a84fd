"""Test fingerprints against the exact set difference of paragraphs."""

import random

import pytest

from coverbook.llm.fingerprints import (
    BANDS,
    FINGERPRINT_WIDTH,
    compare_crawls,
    compare_fingerprints,
    compare_versions,
    paragraph_digests,
)
from tests.helpers import make_df, get_physical_plan, collect_sorted
from tests.llm.corpus import (
    document,
    documents,
    keeps_clashing_columns,
    has_python_operator,
    with_clashing_columns,
)


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


@pytest.fixture(scope="module")
def compared(spark):
    rng = random.Random(1)
    pairs = [
        *(
            (make_paragraphs(rng.sample(range(2 * n), n)), make_paragraphs(range(n)))
            for n in range(60)
        ),
        (make_paragraphs(range(30_000)), make_paragraphs(range(3, 30_002))),
        (make_paragraphs(range(3_000)), make_paragraphs(range(2_000, 5_000))),
        *[("a\nb\n\na", "b\na")] * 2,
        (None, ""),
        (None, "🙂"),
        ("\n\n", None),
    ]
    texts = with_clashing_columns(make_df(spark, "old string, new string", pairs))
    result = compare_versions(texts, "old", "new").withColumns(
        {
            "old_digests": paragraph_digests("old"),
            "new_digests": paragraph_digests("new"),
            "first_try": compare_fingerprints("old_fingerprint", "new_fingerprint"),
        }
    )
    assert not has_python_operator(get_physical_plan(result))
    rows = result.collect()
    assert len(rows) == len(pairs) and keeps_clashing_columns(rows)
    return rows


def test_peeling_recovers_exact_paragraph_diff(compared):
    for row in compared:
        old, new = (set((text or "").split("\n")) - {""} for text in (row.old, row.new))
        assert row.new_changes.removed == sorted(
            set(row.old_digests) - set(row.new_digests)
        )
        assert row.new_changes.added == sorted(
            set(row.new_digests) - set(row.old_digests)
        )
        assert row.new_changes.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)


def test_cell_count_scales_with_diff_size_not_text_length(compared):
    small_diff, large_diff = compared[60:62]
    assert small_diff.new_changes.cells == BANDS * FINGERPRINT_WIDTH
    assert small_diff.first_try == small_diff.new_changes
    assert len(small_diff.old_fingerprint) < 2_500
    assert large_diff.first_try is None
    assert large_diff.new_changes.cells == BANDS * FINGERPRINT_WIDTH * 4**4


def test_compare_crawls_joins_on_doc_id(spark):
    old = [
        document(1, "a\nb"),
        document(1, "a\nb"),
        document(2, "gone"),
        document(None, "x"),
    ]
    new = [document(1, "a\nc\nd"), document(3, None)]
    changes = compare_crawls(documents(spark, old), documents(spark, new))
    actual = [
        (row[0], len(row[1]), len(row[2]), row[4]) for row in collect_sorted(changes)
    ]
    assert actual == [(1, 1, 2, 0.25), (2, 1, 0, 0.0), (3, 0, 0, 1.0)]


def test_empty_input_returns_no_rows(spark):
    assert compare_versions(
        make_df(spark, "old string, new string", []), "old", "new"
    ).isEmpty()
