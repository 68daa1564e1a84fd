"""Assign documents to shards by jump consistent hashing (Lamping and Veach, 2014).

A document's shard depends only on its id and the shard count, with no hash ring or lookup table.
Adding shards moves documents only into the new shards, and only enough to rebalance them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.distributed.ordering import RunningSum, with_ordered_values
from coverbook.llm.documents import wrap_rows
from coverbook.llm.tasks import ship_library

# Multiplier of the linear congruential generator used in the paper.
_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key, in about ln(num_shards) jumps per key."""
    shard_ids = np.zeros(len(keys), np.int32)
    active, state = np.arange(len(keys)), keys
    while len(active):
        state = state * np.uint64(_MULTIPLIER) + np.uint64(1)
        next_shard = (shard_ids[active] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        active, state = active[in_range], state[in_range]
        shard_ids[active] = next_shard[in_range]
    return shard_ids


def with_shard(
    docs: DataFrame, num_shards: int, output_col: str = "shard"
) -> DataFrame:
    """Add or replace ``output_col`` with the shard computed from ``xxhash64(doc_id)``."""
    return docs.withColumn(output_col, _compute_shard(docs, num_shards))


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based row number within the shard, ordered by id hash.

    Only ``doc_id`` is read. Rows with the same id, including null, get the same shard and
    consecutive slots in arbitrary order. Existing ``shard`` and ``slot`` columns are replaced and
    all others are preserved. No task holds an entire shard.
    """
    rows = wrap_rows(docs, _compute_shard(docs, num_shards).alias("shard"), "doc_id")
    numbered = with_ordered_values(
        rows,
        {"number": RunningSum(F.lit(1))},
        [F.xxhash64("doc_id"), "doc_id"],
        ["shard"],
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("number") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")


def get_reassigned_rows(
    docs: DataFrame, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows that move when scaling up to ``new_num_shards``, with their new ``shard``."""
    return with_shard(docs, new_num_shards).filter(F.col("shard") >= num_shards)


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write evenly sized Parquet files to ``path/shard=N``. The path must not already exist."""
    with_shard(docs, num_shards).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def _compute_shard(docs: DataFrame, num_shards: int) -> Column:
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, got {num_shards}")
    ship_library(docs.sparkSession)

    @F.arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy().view(np.uint64), num_shards))

    return jump_hash_udf(F.xxhash64("doc_id"))
