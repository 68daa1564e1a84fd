"""Test exact deduplication against reference SQL."""

from pyspark.sql import functions as F

from coverbook.llm import exact_copies, queries
from coverbook.llm.documents import read_documents
from coverbook.llm.exact_copies import drop_exact_duplicates, mark_exact_duplicates
from tests.helpers import assert_same_table, get_physical_plan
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

SQL = queries.get_query_sql("exact_copy_groups")
SHARED_PREFIX = generate_text(30, "opening")


def skewed_documents(spark):
    """Build documents that share a long prefix, half of which are duplicates of one text."""
    rows = [
        document(n, f"{SHARED_PREFIX}{' ' * (n % 7)}{'hot' if n % 2 else n % 300}")
        for n in range(3_000)
    ]
    rows += [
        document(None, f"{SHARED_PREFIX}       hot"),
        document(5_000, f"{SHARED_PREFIX}\xa0hot"),
    ]
    return documents(spark, [*rows, *edge_case_rows()])


def test_groups_duplicates_across_range_partitions(spark):
    docs = skewed_documents(spark)
    actual = mark_exact_duplicates(with_clashing_columns(docs)).drop("key")
    assert_same_table(actual.toArrow(), run_sql(SQL, docs))


def test_skewed_group_is_spread_across_partitions_in_one_shuffle(spark):
    runs = exact_copies._number_duplicate_runs(skewed_documents(spark))
    plan = get_physical_plan(runs)
    assert plan.count(") Exchange") == 1 and not has_python_operator(plan)
    assert max(row["count"] for row in runs.groupBy("range").count().collect()) < 500


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(0).cast("long"))
    docs = skewed_documents(spark)
    assert_same_table(
        mark_exact_duplicates(docs).drop("key").toArrow(), run_sql(SQL, docs)
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        document(1, "ab"),
        *[document(2, "a b")] * 2,
        document(3, "a\nb"),
        document(4, "Ab"),
    ]
    deduplicated = drop_exact_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert sorted(row[:2] for row in deduplicated) == [(2, "a b"), (4, "Ab")]
    assert keeps_clashing_columns(deduplicated)


def test_query_matches_reference_sql_on_sample(spark, sample_dir):
    actual = queries.exact_copy_groups(spark, sample_dir)
    assert_same_table(actual.toArrow(), run_sql(SQL, read_documents(spark, sample_dir)))


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
