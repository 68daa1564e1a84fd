"""Tests for jump consistent hashing against the published algorithm, and for slot assignment."""

import random
from collections import Counter

import numpy as np
import pytest

from coverbook.llm import queries
from coverbook.llm.sharding import (
    assign_shards,
    jump_hash,
    get_reassigned_rows,
    write_shards,
)
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    document,
    documents,
    keeps_clashing_columns,
    documents_from_texts,
    edge_case_rows,
    write_documents,
    with_clashing_columns,
)

KEYS = np.frombuffer(random.Random(6).randbytes(8 * 50_000), np.uint64)


def assign_shard_scalar(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 8, 1_000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    expected = [assign_shard_scalar(key, shards) for key in KEYS[:500].tolist()]
    assert jump_hash(KEYS[:500], shards).tolist() == expected


@pytest.mark.parametrize("shards", [1, 8, 20])
def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard(shards):
    before = jump_hash(KEYS, shards)
    after = jump_hash(KEYS, shards + 1)
    assert set(after[before != after]) == {shards}
    assert np.bincount(after) == pytest.approx(len(KEYS) / (shards + 1), rel=0.08)


def test_slots_are_contiguous_and_shard_depends_only_on_doc_id(spark):
    rows = [
        *(document(n, "x") for n in range(2_000)),
        *[document(None, "y")] * 1_000,
        *edge_case_rows(),
    ]
    docs = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS slot"
    )
    actual = assign_shards(docs, 3).collect()
    assert Counter(row[:5] for row in actual) == Counter(
        rows
    ) and keeps_clashing_columns(actual)
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {row[0] for row in rows}
    )
    for shard in range(3):
        slots = sorted(row.slot for row in actual if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_written_and_reassigned_rows_match_shard_assignment_query(
    spark, input_dir, output_dir
):
    docs = documents_from_texts(spark, [None, "é", *["text"] * 300])
    assignments_df = queries.shard_assignment(spark, write_documents(docs, input_dir))
    rows = collect_sorted(
        assignments_df, "doc_id", "shard", "grown_shard", "size", "text_crc32"
    )
    assert [row[3:] for row in rows[:2]] == [(1, 0), (3, 235_179_326)]
    write_shards(docs, 8, output_dir)
    assert collect_sorted(spark.read.parquet(output_dir), "doc_id", "shard") == [
        row[:2] for row in rows
    ]
    reassigned = [
        (doc_id, new_shard)
        for doc_id, shard, new_shard, *_ in rows
        if shard != new_shard
    ]
    assert (
        collect_sorted(get_reassigned_rows(docs, 8, 9), "doc_id", "shard") == reassigned
    )


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(documents(spark, []), 0)
