"""Tests for the skew-resistant utilities, validated against their standard equivalents."""

import random
import re
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coverbook.distributed import joins, ordering
from coverbook.distributed.cluster import (
    get_shuffle_partitions,
    with_shuffle_partitions,
)
from coverbook.distributed.components import find_component_roots
from coverbook.distributed.concurrency import run_concurrently
from coverbook.distributed.joins import find_hot_keys, lookup_join, salted_join
from coverbook.distributed.ordering import (
    NextValue,
    PreviousValue,
    RunningSum,
    nulls_last,
    with_ordered_values,
    with_range_id,
    with_row_number,
)
from coverbook.distributed.placement import PARTITION, JoinPartitioner
from coverbook.distributed.scratch import temporary_table
from coverbook.session import build_session
from tests.helpers import make_df, get_physical_plan, collect_sorted


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with auto-broadcast and AQE disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def get_max_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_matches_plain_join_and_distributes_duplicate_rows(
    shuffling, how, hot_key
):
    key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id") % 500)
    left = shuffling.range(6_000, numPartitions=16).select(key.alias("key"))
    right = make_df(
        shuffling, "key int, label string", [(k, c) for k in range(400) for c in "ab"]
    )
    joined_df = salted_join(left, right, ["key"], how, hot_key_rows=200)
    assert collect_sorted(joined_df) == collect_sorted(left.join(right, "key", how))
    assert get_max_partition_share(joined_df) < 0.2


def test_salted_join_rejects_unsupported_join_types(spark):
    with pytest.raises(ValueError, match="'inner' or 'left'"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("hot_side", ["left", "right"])
@pytest.mark.parametrize("hot_owner", [7, None])
def test_join_partitioner_colocates_all_but_hot_groups(shuffling, hot_side, hot_owner):
    def build_input(side):
        is_hot = (F.col("id") % 3 == 0) & F.lit(side == hot_side)
        owner = F.when(is_hot, F.lit(hot_owner)).otherwise(F.col("id") % 500)
        return shuffling.range(9_000).select(
            owner.alias("owner"), "id", F.lit(1).alias(side)
        )

    left = build_input("left")
    right = build_input("right").withColumn("owner", F.col("owner").cast("int"))
    partitioner = JoinPartitioner(left, right, ["owner", "id"], ["owner"])
    joined_df = partitioner.deal(left).join(
        partitioner.deal(right), partitioner.join_key, "left"
    )
    assert collect_sorted(joined_df.drop(PARTITION)) == collect_sorted(
        left.join(right, ["owner", "id"], "left")
    )
    plan = get_physical_plan(joined_df.groupBy(*partitioner.group_key).count())
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 2

    partitioned_df = partitioner.deal(build_input(hot_side))
    assert get_max_partition_share(partitioned_df) < 0.1
    partition_counts_df = (
        partitioned_df.select("owner", F.spark_partition_id())
        .distinct()
        .groupBy("owner")
        .count()
    )
    assert collect_sorted(partition_counts_df.filter("count > 1"), "owner") == [
        (hot_owner,)
    ]


@pytest.mark.parametrize(("rows", "broadcast"), [(10, True), (11, False)])
def test_lookup_join_broadcasts_only_up_to_row_limit(
    shuffling, monkeypatch, rows, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    joined_df = lookup_join(shuffling.range(100), shuffling.range(rows), ["id"])
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast
    assert joined_df.count() == rows


@pytest.mark.parametrize("group_by", [[], ["key"]])
@pytest.mark.parametrize("size", [0, 1, 40, 3_000])
def test_ordered_values_match_window_functions(shuffling, group_by, size):
    rng = random.Random(size)
    rows = [
        (
            row_id,
            rng.choice([1, 1, None, rng.randrange(200)]),
            rng.choice(
                [
                    None,
                    datetime(2024, 1, 1) + timedelta(microseconds=rng.randrange(500)),
                ]
            ),
            rng.randrange(-9, 99) if rng.random() < 0.02 else None,
        )
        for row_id in range(size)
    ]
    events = make_df(
        shuffling, "id int, key int, moment timestamp_ntz, value int", rows
    )
    order_by = [*nulls_last("moment"), "id"]
    values = {
        "total": RunningSum("value"),
        "before": PreviousValue("value"),
        "after": NextValue("value"),
    }
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    expected_df = events.select(
        "*",
        F.coalesce(F.sum("value").over(window), F.lit(0)),
        F.last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lead("value").over(window),
    )
    assert collect_sorted(
        with_ordered_values(events, values, order_by, group_by)
    ) == collect_sorted(expected_df)


@pytest.mark.parametrize("distinct_values", [2, 20_000])
def test_row_numbers_are_contiguous_and_partitions_balanced_with_duplicates(
    shuffling, distinct_values
):
    df = shuffling.range(20_000).select((F.col("id") % distinct_values).alias("value"))
    numbered_df = with_row_number(df, ["value"])
    expected = enumerate(
        sorted(row_id % distinct_values for row_id in range(20_000)), start=1
    )
    assert collect_sorted(numbered_df, "seq", "value") == list(expected)
    assert get_max_partition_share(numbered_df.filter("seq > 0")) < 0.3


def test_row_numbers_are_correct_with_many_shuffle_partitions(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8192")
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 1)
    numbered_df = with_row_number(session.range(270_000), [-F.col("id")])
    assert numbered_df.filter("seq + id = 270000").count() == 270_000


@pytest.mark.parametrize(("partitions", "ranges"), [(2, 16), (32, 64), (256, 512)])
def test_range_ids_are_monotonic_and_scale_with_shuffle_partitions(
    spark, partitions, ranges
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    range_ids = [
        row[1]
        for row in collect_sorted(
            with_range_id(session.range(20_000), ["id"], "range", 1)
        )
    ]
    assert range_ids == sorted(range_ids)
    assert set(range_ids) == set(range(ranges))


def test_salt_count_scales_with_rows_per_hot_key(shuffling):
    key = F.when(F.col("id") < 40 * 500, F.col("id") % 40).otherwise(-1)
    left = shuffling.range(1_000_000).select(key.alias("key"))
    *other_salt_counts, max_salt_count = sorted(
        find_hot_keys(left, ["key"], hot_key_rows=200).values()
    )
    assert max_salt_count == joins.PARTS_PER_PARTITION * 32
    assert len(other_salt_counts) == 40 and max(other_salt_counts) <= 16


def test_with_shuffle_partitions_preserves_other_settings(spark):
    base_session = build_session(
        settings={"spark.executor.memory": "3g", "fs.test.setting": "kept"}
    )
    new_session = with_shuffle_partitions(base_session, 3)
    assert (get_shuffle_partitions(new_session), get_shuffle_partitions(spark)) == (
        3,
        8,
    )
    assert new_session.conf.get("fs.test.setting") == "kept"


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary_table(spark.range(5), "numbers") as df:
        files = [Path(urlparse(file).path) for file in df.inputFiles()]
        assert df.count() == 5 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_salted_join_keeps_all_rows_when_hot_keys_exceed_limit(shuffling):
    num_keys = 2_000
    left = shuffling.range(30 * num_keys).select((F.col("id") % num_keys).alias("id"))
    assert (
        salted_join(left, shuffling.range(num_keys), ["id"], hot_key_rows=20).count()
        == 30 * num_keys
    )


def _find_roots_by_traversal(edges):
    neighbours = {}
    for a, b in edges:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = root
                stack += neighbours[node]
    return sorted((node, root) for node, root in roots.items() if node != root)


def test_connected_components_handle_long_chains_hubs_cycles_and_self_loops(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1_000, 1_200), 200)
    edges = [
        *((node, node + 1) for node in range(-100, 200)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2_999, node) for node in range(2_000, 2_300)),
        *(
            (rng.randrange(3_000, 3_400), rng.randrange(3_000, 3_400))
            for _ in range(250)
        ),
        *[
            (5_000, 5_001),
            (5_001, 5_002),
            (5_002, 5_000),
            (5_001, 5_000),
            (6_000, 6_000),
        ],
    ]
    roots = find_component_roots(make_df(spark, "a bigint, b bigint", edges), "a", "b")
    assert collect_sorted(roots) == _find_roots_by_traversal(edges)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
