"""Find exact duplicates by sorting on content, so hash collisions cannot cause false matches.

Normalised texts are range-partitioned on sampled boundaries. Spark's external sort makes equal
texts adjacent, and each is compared in full with the previous row. The range key consists of a text
prefix, the text's hash and tie-breakers among its duplicates. This keeps boundaries small and
spreads even a heavily skewed duplicate group over many ranges. Runs at the range boundaries are
then compared in full and merged.

The texts are shuffled once, using only DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coverbook.distributed.ordering import nulls_last, with_range_id
from coverbook.distributed.scratch import stage_to_parquet
from coverbook.llm.documents import (
    WHITE_SPACE,
    document_key,
    select_distinct_by_keys,
    text_or_empty,
)

ROWS_PER_RANGE = 2_000
_SPLITTER_CHARS = 24


def remove_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group texts that are identical apart from whitespace and mark the row to keep.

    Returns one row per input row: ``doc_id``, the ``keep_id`` of the retained row, the
    ``group_size``, whether this row is ``kept``, ``text_sha256`` of the normalised text, and the
    ``document_key`` as ``key``. The longest original text is kept, with ties broken by smallest id.

    Null texts are treated as empty and null ids sort last. Identical rows all count towards the
    group size, and exactly one row per group is kept. Other columns are ignored.
    """
    runs = stage_to_parquet(_number_duplicate_runs(docs), "sorted-runs")
    cross_range_window = _unbounded_window(
        Window.partitionBy("edge_content").orderBy("range")
    )
    # Small enough to broadcast: at most two runs per range, and the number of ranges is bounded.
    boundary_runs = runs.filter(F.col("edge_content").isNotNull()).select(
        "range",
        "run",
        F.first("key.doc_id").over(cross_range_window).alias("first_id"),
        F.first("range").over(cross_range_window).alias("first_range"),
        F.sum("run_size").over(cross_range_window).alias("total_size"),
    )
    in_first_run = F.coalesce("first_range", "range") == F.col("range")
    return runs.join(F.broadcast(boundary_runs), ["range", "run"], "left").select(
        "key.doc_id",
        F.when(in_first_run, F.col("head_id"))
        .otherwise(F.col("first_id"))
        .alias("keep_id"),
        F.coalesce("total_size", "run_size").alias("group_size"),
        (in_first_run & F.col("is_head")).alias("kept"),
        "text_sha256",
        "key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents, returning the retained row of each group with all its columns."""
    return select_distinct_by_keys(docs, mark_exact_duplicates(docs).filter("kept"))


def _number_duplicate_runs(docs: DataFrame) -> DataFrame:
    """Number the runs of equal content in each range, and add each run's size and first id."""
    content = F.col("content")
    normalised = docs.select(
        document_key(),
        remove_white_space(text_or_empty()).alias("content"),
        (-F.length(text_or_empty())).alias("shortness"),
    ).withColumns(
        {"opening": content.substr(1, _SPLITTER_CHARS), "hash": F.xxhash64(content)}
    )
    tie_breakers = ["shortness", *nulls_last("key.doc_id"), "key.text_hash"]
    range_key = ["opening", "hash", *tie_breakers]
    partitioned = with_range_id(
        normalised, range_key, "range", ROWS_PER_RANGE, sample_by="key"
    )

    range_window = Window.partitionBy("range").orderBy(
        "opening", "hash", content, *tie_breakers
    )
    is_run_start = ~content.eqNullSafe(F.lag(content).over(range_window))
    boundary_hashes = (
        agg("hash").over(_unbounded_window(range_window)) for agg in (F.first, F.last)
    )
    flagged = partitioned.select(
        "key",
        "range",
        F.row_number().over(range_window).alias("place"),
        is_run_start.alias("is_head"),
        F.when(is_run_start & F.col("hash").isin(*boundary_hashes), content).alias(
            "edge_content"
        ),
        F.sha2(content, 256).alias("text_sha256"),
    )
    run_id = F.count_if("is_head").over(Window.partitionBy("range").orderBy("place"))
    run_window = _unbounded_window(Window.partitionBy("range", "run").orderBy("place"))
    return flagged.withColumn("run", run_id).withColumns(
        {
            "head_id": F.first("key.doc_id").over(run_window),
            "run_size": F.count("*").over(run_window),
        }
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
