"""Remove boilerplate lines that appear on many sites, such as notices, menus and footers.

Frequency is measured in distinct sites, since a line repeated within one site may be real content.
Site counts are estimated with HyperLogLog sketches that are merged before and after the shuffle, so
even the most frequent line costs one small row per task. Exact counts are computed only for lines
whose estimate is too close to the threshold. The implementation uses only DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.distributed.joins import lookup_join
from coverbook.distributed.scratch import stage_to_parquet, temporary_table
from coverbook.functions.numbers import or_zero
from coverbook.llm.arrays import let
from coverbook.llm.documents import (
    WHITE_SPACE,
    wrap_rows,
    document_key,
    unwrap_rows_with_text,
)

MIN_SITES = 10
SKETCH_BITS = 10
# Skip the exact count if an estimate is over five standard errors plus one site from the threshold.
_SKETCH_ERROR_MARGIN = 5 * 1.04 / math.sqrt(2**SKETCH_BITS)
# Two pages with eight shared bytes per unique byte have a similarity of 0.8, like near-duplicates.
_SHARED_PER_OWN_BYTE = 8


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    spare_mirrors: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from every document.

    Text is split on line feeds, and lines are compared after trimming whitespace. Blank lines are
    kept. All rows and columns are preserved, even if no text remains; ``n_chars`` is recomputed,
    and ``removed_lines`` is added or replaced.

    By default, an article mirrored on that many sites has its lines removed from every copy. With
    ``spare_mirrors``, a document is excluded from the site counts if frequent lines make up at
    least 8/9 of its bytes, ignoring blank lines. The article is then kept, minus any boilerplate
    detected from other pages. Pages with a larger share of unique text still count, however long
    their notices are.

    Null text stays null. Rows with a null site don't contribute to site counts but are still
    cleaned. IDs may be null or non-unique, and duplicate rows are cleaned identically.
    """
    with temporary_table(_explode_lines(docs, site_col), "lines") as lines:
        boilerplate_lines = lookup_join(
            lines, _find_frequent_lines(lines, min_sites), ["line"]
        )
        if spare_mirrors:
            with temporary_table(
                _exclude_mirror_pages(lines, boilerplate_lines), "unmirrored-lines"
            ) as non_mirror_lines:
                boilerplate_lines = lookup_join(
                    lines, _find_frequent_lines(non_mirror_lines, min_sites), ["line"]
                )
        positions_to_remove = stage_to_parquet(
            boilerplate_lines.groupBy("key").agg(F.collect_set("place").alias("cut")),
            "line-cuts",
        )

    def join_remaining_lines(doc_lines: Column) -> Column:
        positions_to_keep = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), "cut"
        )
        return F.array_join(
            F.transform(positions_to_keep, lambda pos: doc_lines[pos]), "\n"
        )

    text = F.col("row.text")
    # Force a sort-merge join: the positions grow with the corpus, and their compressed size is too
    # unreliable to justify a broadcast.
    return unwrap_rows_with_text(
        wrap_rows(docs, document_key()).join(
            positions_to_remove.hint("merge"), "key", "left"
        ),
        F.when(F.col("cut").isNull(), text).otherwise(
            let(F.split(text, "\n"), join_remaining_lines)
        ),
        removed_lines=or_zero(F.array_size("cut")).cast("long"),
    )


def _explode_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return a row per non-blank line with its document key, site, position, size and MD5 hash."""
    site_hash = F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col)).alias("site")
    trimmed_line = F.btrim("line", F.lit(WHITE_SPACE))
    return (
        docs.select(
            document_key(),
            site_hash,
            F.octet_length("text").alias("text_bytes"),
            "text",
        )
        .select("*", F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .drop("text")
        .filter(trimmed_line != "")
        .withColumns(
            {"bytes": F.octet_length("line"), "line": F.unhex(F.md5(trimmed_line))}
        )
    )


def _exclude_mirror_pages(lines: DataFrame, frequent_lines: DataFrame) -> DataFrame:
    """Return ``site`` and ``line`` for the frequent lines on pages with enough unique text."""
    page_keys = ["key", "site", "text_bytes"]
    page_sizes = lines.groupBy(*page_keys).agg(F.sum("bytes").alias("whole"))
    shared_content = frequent_lines.groupBy(*page_keys).agg(
        F.sum("bytes").alias("shared"), F.collect_set("line").alias("lines")
    )
    unique_bytes = F.col("whole") - F.col("shared")
    # Force a sort-merge join: both sides grow with the corpus, so neither is safe to broadcast.
    pages = shared_content.join(page_sizes.hint("merge"), page_keys)
    non_mirror_pages = pages.filter(
        F.col("shared") < _SHARED_PER_OWN_BYTE * unique_bytes
    )
    return non_mirror_pages.select("site", F.explode("lines").alias("line"))


def _find_frequent_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Return the hashes of lines that occur on at least ``min_sites`` distinct sites."""
    site_count = F.col("sites")
    error_margin = _SKETCH_ERROR_MARGIN * min_sites + 1
    approx_counts = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites")
    )
    with temporary_table(
        approx_counts.filter(site_count >= min_sites - error_margin), "line-spread"
    ) as candidates:
        is_clearly_frequent = site_count > min_sites + error_margin
        exact_counts = (
            lookup_join(
                lines, candidates.filter(~is_clearly_frequent).select("line"), ["line"]
            )
            .groupBy("line")
            .agg(F.count_distinct("site").alias("sites"))
        )
        frequent_lines = candidates.filter(is_clearly_frequent).unionByName(
            exact_counts.filter(site_count >= min_sites)
        )
        return stage_to_parquet(frequent_lines.select("line"), "boilerplate")
