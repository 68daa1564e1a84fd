"""Skew-aware joins that avoid sending a hot key to a single task.

Where a report allows it, the library aggregates claims per policy before joining, which removes the
skew. These helpers cover the other cases: results with one row per claim, order or policy.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.distributed.cluster import literal_table, get_shuffle_partitions

MAX_BROADCAST_ROWS = 100_000
# Approximate row count at which a key is hot. It is split into salt buckets a quarter this size.
HOT_KEY_ROWS = 20_000
# Caps both the number of salted keys and the salts per key, as a multiple of the shuffle partition
# count. A key left unsalted therefore holds less than a quarter of an average partition.
PARTS_PER_PARTITION = 4

_SAMPLED_ROWS_PER_HOT_KEY = 20
_SAMPLED_ROWS_PER_SALT = 5
_KEY_HASH = "_key_hash"
_SALTS = "_salts"
_SALT = "_salt"
_log = logging.getLogger(__name__)


def lookup_join(
    left: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a lookup or summary table that is expected, but not guaranteed, to be small.

    Counts ``small`` first, then broadcasts it if it fits or falls back to a salted join.
    Materialize it beforehand if it is expensive to compute.
    """
    if small.count() <= MAX_BROADCAST_ROWS:
        return left.join(F.broadcast(small), list(on), how)
    return salted_join(left, small, on, how)


def find_hot_keys(
    df: DataFrame, on: Sequence[str], hot_key_rows: int | None = None
) -> dict[int, int]:
    """Detect hot keys by sampling, and map each key's hash to the number of salts it needs."""
    limit = PARTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    top_keys = (
        df.select(*on)
        .sample(
            min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / (hot_key_rows or HOT_KEY_ROWS)), seed=0
        )
        .groupBy(_key_hash(df, on).alias("key_hash"))
        .agg(F.count("*").alias("sampled"))
        .filter(F.col("sampled") >= _SAMPLED_ROWS_PER_HOT_KEY)
        .orderBy(F.desc("sampled"))
        .take(limit)
    )
    return {
        key: min(limit, math.ceil(count / _SAMPLED_ROWS_PER_SALT))
        for key, count in top_keys
    }


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    sample_from: DataFrame | None = None,
    hot_key_rows: int | None = None,
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Return the same rows as ``left.join(right, on, how)``, salting hot keys to avoid skew.

    A small Spark job first samples the keys of ``left``, or of ``sample_from``, a cheaper DataFrame
    with the same skew. Joins on the same keys can share that job by passing the result of
    ``find_hot_keys`` as ``hot``. A hot key's left rows are distributed across its salts and its
    right rows are replicated once per salt. Null keys are salted in the same way. Sampling affects
    only the partitioning, never the result.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', got {how!r}")
    if hot is None:
        hot = find_hot_keys(
            left if sample_from is None else sample_from, on, hot_key_rows
        )
    if not hot:
        return left.join(right, list(on), how)

    _log.info(
        "spreading %d hot keys of %s over %d salts",
        len(hot),
        list(on),
        sum(hot.values()),
    )
    salt_counts = literal_table(
        left.sparkSession, f"{_KEY_HASH} long, {_SALTS} int", hot.items()
    )
    is_hot_key = _key_hash(left, on) == F.col(_KEY_HASH)
    num_salts = F.coalesce(_SALTS, F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(F.broadcast(salt_counts), is_hot_key, "left")
        return joined_df.withColumn(_SALT, salt).drop(_KEY_HASH, _SALTS)

    # Hashing in the partition id separates exact duplicates. Unlike rand(), it doesn't depend on
    # the row order in a retried task.
    row_salt = F.pmod(F.hash("*", F.spark_partition_id()), num_salts)
    salted_left = with_salt(left, F.when(num_salts > 1, row_salt).otherwise(0))
    replicated_right = with_salt(right, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_left.join(replicated_right, [*on, _SALT], how).drop(_SALT)


def _key_hash(df: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key cast to the column types of ``df``, so both sides hash consistently."""
    return F.xxhash64(*(F.col(key).try_cast(df.schema[key].dataType) for key in on))
