"""Share one shuffle between a join and a later operation on a subset of its join key.

Spark partitions a join by the full key. That spreads a customer's policies across partitions, so a
per-customer operation needs another shuffle. This module adds an explicit partition id column
instead. Joins, aggregations and windows that include it in their keys reuse the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.distributed.cluster import get_shuffle_partitions
from coverbook.distributed.joins import find_hot_keys

PARTITION = "_partition"
# Approximate row count at which a group is spread across partitions. If very many groups qualify,
# ``find_hot_keys`` returns only the largest; the rest each hold under half an average partition.
HOT_GROUP_ROWS = 1_000

# Each task runs two operations, so it gets half as many rows.
_STEPS_PER_TASK = 2


class JoinPartitioner:
    """Co-partition ``left`` and ``right`` for a join on ``on``, of which ``group`` is a subset.

    Repartition both sides with ``deal``, join on ``join_key``, then group by ``group_key``. All
    rows of a group share a partition unless a sample of both sides marks it ``hot``. A hot group is
    partitioned by the full key, ``is_spread`` is true for its rows, and each ``group_key`` covers
    only some of them. Equal keys are always colocated, so pre-aggregate a side before
    repartitioning if a single key may dominate it.
    """

    def __init__(
        self, left: DataFrame, right: DataFrame, on: Sequence[str], group: Sequence[str]
    ) -> None:
        keys_df = left.select(*on).union(right.select(*on))

        def hash_columns(names: Sequence[str]) -> Column:
            # Cast to the union's column types so that both sides hash consistently.
            return F.xxhash64(
                *(F.col(name).cast(keys_df.schema[name].dataType) for name in names)
            )

        # This key order lets a per-group window reuse the join's sort, and makes the leading sort
        # column one that varies within a task.
        self.group_key = [*group, PARTITION]
        self.join_key = [*self.group_key, *(name for name in on if name not in group)]
        self.hot = find_hot_keys(keys_df, group, HOT_GROUP_ROWS)
        self.is_spread = hash_columns(group).isin(*self.hot)
        self._hash = F.when(self.is_spread, hash_columns(on)).otherwise(
            hash_columns(group)
        )
        self._partitions = _STEPS_PER_TASK * get_shuffle_partitions(
            keys_df.sparkSession
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Prepend a ``PARTITION`` id column and repartition the rows by it."""
        partition_id = F.pmod(self._hash, self._partitions).cast("int").alias(PARTITION)
        return rows.select(partition_id, "*").repartitionById(
            self._partitions, PARTITION
        )
