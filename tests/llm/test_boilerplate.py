"""Test boilerplate removal against exact counts."""

from collections import Counter, defaultdict

import pytest

from coverbook.distributed import joins
from coverbook.llm import queries
from coverbook.llm.boilerplate import remove_boilerplate
from coverbook.llm.documents import WHITE_SPACE, read_documents
from tests.helpers import assert_same_table, get_physical_plan, collect_sorted
from tests.llm.corpus import (
    document,
    documents,
    keeps_clashing_columns,
    edge_case_rows,
    generate_text,
    run_sql,
    has_python_operator,
    with_clashing_columns,
)


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_removes_lines_by_distinct_site_count_not_frequency(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    cases = [
        *(
            (document(n, "menu\nours\n\nmenu", source="a"), "ours\n", 2)
            for n in range(100)
        ),
        (document(100, " menu\r\nours\nMenu", source="b"), "ours\nMenu", 1),
        (document(101, "menu", source=""), "", 1),
        (document(101, "x\n\nmenu", source=""), "x\n", 1),
        *[(document(None, "ours\nmenu\n", source=None), "ours\n", 1)] * 2,
        (document(102, "menu\nlong\n" * 40_000, source="a"), "long\n" * 40_000, 40_000),
        *((row, row[1], 0) for row in edge_case_rows()),
    ]
    docs = with_clashing_columns(documents(spark, [row for row, _, _ in cases]))
    actual = remove_boilerplate(docs, min_sites=3).collect()
    expected = [
        (*document(row[0], text, row[2], row[3]), removed)
        for row, text, removed in cases
    ]
    assert Counter((*row[:5], row.removed_lines) for row in actual) == Counter(expected)
    assert keeps_clashing_columns(actual)


def test_site_threshold_is_exact_beyond_sketch_precision(spark):
    site_counts = [1_000, *range(1_990, 2_010), 3_000]
    rows = [
        document(
            site,
            "\n".join(f"on {n}" for n in site_counts if site < n),
            source=f"site {site}",
        )
        for site in range(3_000)
    ]
    cleaned = remove_boilerplate(documents(spark, rows).repartition(4), min_sites=2_000)
    expected = "\n".join(f"on {n}" for n in site_counts if n < 2_000)
    assert collect_sorted(cleaned.filter("doc_id = 0"), "text") == [(expected,)]


def test_query_matches_reference_sql_on_sample(spark, sample_dir):
    result = queries.boilerplate_free_texts(spark, sample_dir)
    sql = queries.get_query_sql("boilerplate_free_texts")
    assert_same_table(result.toArrow(), run_sql(sql, read_documents(spark, sample_dir)))
    assert not has_python_operator(get_physical_plan(result))


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_spare_mirrors_keeps_article_and_removes_footer(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    article = "\n".join(generate_text(20, paragraph) for paragraph in range(4))
    cases = [
        *((document(1, f"{article}\nfoot", source=site), article, 1) for site in "abc"),
        (
            document(2, f"{article}\nan afterword", source="d"),
            f"{article}\nan afterword",
            0,
        ),
        # The footer is exactly half of each of these pages, regardless of duplicate rows.
        *(
            (document(3, f"{site * 3}\nfoot", source=site), site * 3, 1)
            for site in "abcc"
        ),
        (document(4, "foot"), "", 1),
        *((row, row[1], 0) for row in edge_case_rows()),
    ]
    docs = with_clashing_columns(documents(spark, [row for row, _, _ in cases]))
    actual = remove_boilerplate(docs, min_sites=3, spare_mirrors=True).collect()
    expected = [
        (*document(row[0], text, row[2], row[3]), removed)
        for row, text, removed in cases
    ]
    assert Counter((*row[:5], row.removed_lines) for row in actual) == Counter(expected)
    assert keeps_clashing_columns(actual)


@pytest.mark.parametrize("own_words", [40, 15])
def test_short_distinct_pages_sharing_long_notice_are_not_mirrors(spark, own_words):
    notice = generate_text(60, "notice")
    poem = "\n\n \n".join(generate_text(30, "poem").split())
    pages = {n: generate_text(own_words, n) for n in range(10)}
    rows = [
        document(n, f"{text}\n{notice}", source=f"site {n}")
        for n, text in pages.items()
    ]
    rows += [document(n, poem, source=f"site {n}") for n in range(10, 20)]
    cleaned = remove_boilerplate(documents(spark, rows), spare_mirrors=True)
    assert dict(collect_sorted(cleaned, "doc_id", "text")) == pages | dict.fromkeys(
        range(10, 20), poem
    )


def test_spare_mirrors_matches_exact_counts_on_sample(spark, sample_dir):
    def find_common_lines(pages):
        sites_by_line = defaultdict(set)
        for page in pages:
            for line in page.text.split("\n"):
                sites_by_line[line.strip(WHITE_SPACE)].add(page.source)
        return {
            line
            for line, sites in sites_by_line.items()
            if line and len(sites - {None}) >= 10
        }

    def filter_lines(text, excluded):
        return [
            line for line in text.split("\n") if line.strip(WHITE_SPACE) not in excluded
        ]

    def is_mirror(text):
        common_bytes = len("".join(filter_lines(text, ())).encode()) - len(
            "".join(filter_lines(text, common_lines)).encode()
        )
        return 9 * common_bytes >= 8 * len("".join(filter_lines(text, {""})).encode())

    docs = read_documents(spark, sample_dir).dropna(subset="text")
    pages = docs.collect()
    common_lines = find_common_lines(pages)
    boilerplate = find_common_lines(page for page in pages if not is_mirror(page.text))
    cleaned = remove_boilerplate(docs, spare_mirrors=True)
    expected = {
        page.doc_id: "\n".join(filter_lines(page.text, boilerplate)) for page in pages
    }
    assert boilerplate and dict(collect_sorted(cleaned, "doc_id", "text")) == expected
    assert not has_python_operator(get_physical_plan(cleaned))


@pytest.mark.parametrize("spare_mirrors", [False, True])
def test_empty_input_returns_no_rows(spark, spare_mirrors):
    assert (
        remove_boilerplate(documents(spark, []), spare_mirrors=spare_mirrors).collect()
        == []
    )
