"""Document fingerprints for identifying the paragraphs that differ between versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a
text's set of paragraph digests. Each digest is inserted into one cell in each of three bands.
Subtracting two tables cancels their shared digests. The difference is decoded by peeling: a pure
cell holds exactly one digest, and deleting that digest from its other cells can make them pure too.
If peeling stalls, the difference exceeds the table's capacity and is retried with a larger table.

A paragraph is a non-empty line; order and duplicates are ignored. Only non-empty cells are stored.
Everything is a column expression, evaluated independently for each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.functions.numbers import ColumnOrName, as_column
from coverbook.llm.arrays import let, group_consecutive
from coverbook.llm.documents import text_or_empty

BANDS = 3
# Cells per band: enough for about 25 differing paragraphs.
FINGERPRINT_WIDTH = 16
# Each retry quadruples the cell count. The last exceeds the paragraph count of any Spark string.
_WIDTHS = [FINGERPRINT_WIDTH * 4**retry for retry in range(13)]
_CHANGES_SCHEMA = (
    "struct<removed: array<long>, added: array<long>, cells: int, likeness: double>"
)


def paragraph_digests(text: ColumnOrName) -> Column:
    """Return the distinct ``xxhash64`` paragraph hashes, or an empty array for a null text."""
    paragraphs = F.filter(F.split(text_or_empty(text), "\n"), lambda line: line != "")
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def fingerprint(text: ColumnOrName) -> Column:
    """Return the text's IBLT as a bounded-length string. Equal texts have equal fingerprints."""
    return _serialize_table(
        _sum_by_cell(
            _build_cell_entries(paragraph_digests(text), 1, F.lit(FINGERPRINT_WIDTH))
        )
    )


def compare_fingerprints(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Decode the changes between two fingerprints, or return null if the difference is too large.

    The struct contains the ``removed`` and ``added`` digests, the number of ``cells`` in the
    decoded table, and ``likeness``: the paragraph sets' Jaccard similarity, or 1 if both are empty.
    """
    old_table = _parse_table(as_column(old))
    new_table = _parse_table(as_column(new))
    negated = F.transform(
        new_table, lambda c: _make_cell(c.place, -c.load, c.digests, c.checks)
    )
    old_paragraph_count = (
        F.aggregate(old_table, F.lit(0), lambda acc, cell: acc + cell.load) / BANDS
    )
    return _decode_changes(
        F.concat(old_table, negated), old_paragraph_count, F.lit(FINGERPRINT_WIDTH)
    )


def compare_versions(df: DataFrame, original_col: str, *version_cols: str) -> DataFrame:
    """Compare the text column ``original_col`` with each text column in ``version_cols``.

    Adds ``<column>_fingerprint`` for all of them, and ``<version>_changes`` as described in
    ``compare_fingerprints``, but never null. Columns with these names are overwritten and others
    preserved. Texts are compared in full, row by row, so duplicate rows are preserved. Null texts
    are treated as empty.
    """
    fingerprinted = df.withColumns(
        {f"{c}_fingerprint": fingerprint(c) for c in (original_col, *version_cols)}
    )
    changes = {
        f"{version}_changes": F.coalesce(
            compare_fingerprints(
                f"{original_col}_fingerprint", f"{version}_fingerprint"
            ),
            _decode_with_retries(
                paragraph_digests(original_col), paragraph_digests(version), _WIDTHS[1:]
            ),
        )
        for version in version_cols
    }
    return fingerprinted.withColumns(changes)


def compare_crawls(old_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Diff two crawls, returning one row per ``doc_id`` with the ``compare_fingerprints`` fields.

    No text is shuffled. A document missing from one crawl is treated as empty in that crawl. Rows
    with a null id are dropped, and duplicate ids are resolved by taking the maximum digest array.
    """

    def select_digests(docs: DataFrame, name: str) -> DataFrame:
        return docs.select("doc_id", paragraph_digests("text").alias(name)).dropna(
            subset="doc_id"
        )

    crawls = select_digests(old_docs, "old").unionByName(
        select_digests(new_docs, "new"), True
    )
    pairs = crawls.groupBy("doc_id").agg(
        *(
            F.coalesce(F.max(name), _empty_digests()).alias(name)
            for name in ("old", "new")
        )
    )
    changes = _decode_with_retries(F.col("old"), F.col("new"), _WIDTHS)
    return pairs.select("doc_id", changes.alias("changes")).select(
        "doc_id", "changes.*"
    )


def _decode_with_retries(
    old_digests: Column, new_digests: Column, widths: list[int]
) -> Column:
    """Try each table width in order and return the changes from the first successful decode."""

    def try_decode(width: Column) -> Column:
        difference = F.concat(
            _build_cell_entries(old_digests, 1, width),
            _build_cell_entries(new_digests, -1, width),
        )
        return _decode_changes(difference, F.size(old_digests), width)

    null_changes = F.lit(None).cast(_CHANGES_SCHEMA)
    return F.aggregate(
        F.lit(widths),
        null_changes,
        lambda acc, width: F.coalesce(acc, try_decode(width)),
    )


def _decode_changes(
    difference: Column, old_paragraph_count: Column, width: Column
) -> Column:
    def build_changes(peeled: Column) -> Column:
        shared_count = old_paragraph_count - F.size(peeled.removed)
        similarity = F.try_divide(
            shared_count, old_paragraph_count + F.size(peeled.added)
        )
        changes = F.struct(
            F.sort_array(peeled.removed).alias("removed"),
            F.sort_array(peeled.added).alias("added"),
            (width * BANDS).alias("cells"),
            F.coalesce(similarity, F.lit(1.0)).alias("likeness"),
        )
        return F.when(F.size(peeled.entries) == 0, changes)

    return let(
        let(difference, lambda entries: _peel_entries(entries, width)), build_changes
    )


def _peel_entries(entries: Column, width: Column) -> Column:
    """Iteratively peel pure cells. Each pass that makes progress permanently empties a cell."""

    def make_state(
        entries: Column, removed: Column, added: Column, made_progress: Column
    ) -> Column:
        fields = {
            "entries": entries,
            "removed": removed,
            "added": added,
            "moving": made_progress,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def find_pure_digests(table: Column, sign: int) -> Column:
        pure_cells = F.filter(
            table, lambda c: (c.load == sign) & (c.checks == _checksum(c.digests))
        )
        return F.array_distinct(pure_cells.digests)

    def peel_pure_cells(state: Column, table: Column) -> Column:
        def build_next_state(decoded: Column) -> Column:
            return make_state(
                F.concat(
                    table,
                    _build_cell_entries(decoded[0], -1, width),
                    _build_cell_entries(decoded[1], 1, width),
                ),
                F.concat(state.removed, decoded[0]),
                F.concat(state.added, decoded[1]),
                F.size(F.flatten(decoded)) > 0,
            )

        return let(
            F.array(find_pure_digests(table, 1), find_pure_digests(table, -1)),
            build_next_state,
        )

    def run_pass(state: Column, _: Column) -> Column:
        peeled = let(
            _sum_by_cell(state.entries), lambda table: peel_pure_cells(state, table)
        )
        return F.when(state.moving, peeled).otherwise(state)

    return F.aggregate(
        entries,
        make_state(entries, _empty_digests(), _empty_digests(), F.lit(True)),
        run_pass,
    )


def _build_cell_entries(digests: Column, sign: int, width: Column) -> Column:
    """Build the cell updates that insert (``sign=1``) or delete (``sign=-1``) each digest."""

    def build_entries(digest: Column) -> Column:
        indices = (
            band * width + F.pmod(F.hash(F.lit(band), digest), width)
            for band in range(BANDS)
        )
        return F.array(
            *(
                _make_cell(index, F.lit(sign), digest, _checksum(digest))
                for index in indices
            )
        )

    return F.flatten(F.transform(digests, build_entries))


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell and drop the cells whose entries cancel out."""

    def merge(acc: Column, entry: Column) -> Column:
        digest_xor = acc.digests.bitwiseXOR(entry.digests)
        checksum_xor = acc.checks.bitwiseXOR(entry.checks)
        return _make_cell(entry.place, acc.load + entry.load, digest_xor, checksum_xor)

    empty_cell = _make_cell(F.lit(0), F.lit(0), F.lit(0).cast("long"), F.lit(0))
    cells = F.transform(
        group_consecutive(F.sort_array(entries), "place"),
        lambda group: F.aggregate(group, empty_cell, merge),
    )
    return F.filter(cells, lambda c: (c.load != 0) | (c.digests != 0) | (c.checks != 0))


def _make_cell(
    index: Column, count: Column, digest_xor: Column, checksum_xor: Column
) -> Column:
    """Build an IBLT cell from its index, digest count, and XORs of its digests and checksums."""
    return F.struct(
        index.alias("place"),
        count.alias("load"),
        digest_xor.alias("digests"),
        checksum_xor.alias("checks"),
    )


def _checksum(digest: Column) -> Column:
    return F.hash(F.lit(BANDS), digest)


def _empty_digests() -> Column:
    return F.array().cast("array<long>")


def _serialize_table(table: Column) -> Column:
    cells = F.transform(
        table, lambda c: F.concat_ws(":", c.place, c.load, c.digests, c.checks)
    )
    return F.concat_ws(",", F.lit(f"{BANDS}x{FINGERPRINT_WIDTH}"), cells)


def _parse_table(serialized: Column) -> Column:
    cells = F.filter(F.split(serialized, ","), lambda _, i: i > 0)
    return F.transform(
        F.transform(cells, lambda cell: F.split(cell, ":").cast("array<long>")),
        lambda f: _make_cell(
            f[0].cast("int"), f[1].cast("int"), f[2], f[3].cast("int")
        ),
    )
