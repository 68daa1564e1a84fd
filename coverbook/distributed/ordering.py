"""Running totals and lag/lead values over ordered groups of any size.

A plain window sends a whole group to one task, or the whole table if it is unpartitioned. This
module samples range boundaries to split large groups into slices, runs the window on each slice,
and carries values across boundaries with one summary row per slice. The rows are shuffled once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from coverbook.distributed.cluster import get_shuffle_partitions
from coverbook.distributed.scratch import materialize
from coverbook.functions.draws import uniform
from coverbook.functions.numbers import ColumnOrName, as_column, or_zero

ROWS_PER_SLICE = 50_000
MIN_SLICES = 16
# Limits the size of the collected sample and the number of broadcast summary rows.
MAX_SLICES_PER_PARTITION = 2

_SAMPLES_PER_SLICE = 16
_LARGE_GROUP_SAMPLES = 2 * _SAMPLES_PER_SLICE
_SLICE = "_slice"
_POSITION = "_position"
_TIE_BREAK = "_tie_break"
_EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class OrderedValue(Protocol):
    """A window expression that can be computed slice by slice."""

    def within(self, rows: WindowSpec) -> Column:
        """Compute the local value using only the row's own slice."""

    def summary(self, position: Column) -> Column:
        """Aggregate a slice into the summary that other slices need."""

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute the carryover from the summaries of the group's other slices."""

    def combined(self, local_value: Column, carryover: Column) -> Column:
        """Combine the local value and the carryover into the value over the whole group."""


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum up to and including the current row, treating nulls as 0."""

    value: ColumnOrName

    def within(self, rows: WindowSpec) -> Column:
        return or_zero(
            F.sum(self.value).over(rows.rowsBetween(Window.unboundedPreceding, 0))
        )

    def summary(self, position: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combined(self, local_value: Column, carryover: Column) -> Column:
        return local_value + or_zero(carryover)


@dataclass(frozen=True)
class PreviousValue:
    """The last non-null value before the current row."""

    value: ColumnOrName

    def within(self, rows: WindowSpec) -> Column:
        preceding_rows = rows.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(self.value, ignorenulls=True).over(preceding_rows)

    def summary(self, position: Column) -> Column:
        return F.max_by(self.value, F.when(as_column(self.value).isNotNull(), position))

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return PreviousValue(summary).within(slice_window)

    def combined(self, local_value: Column, carryover: Column) -> Column:
        return F.coalesce(local_value, carryover)


@dataclass(frozen=True)
class NextValue:
    """The value in the next row."""

    value: ColumnOrName

    def within(self, rows: WindowSpec) -> Column:
        return F.lead(self._boxed()).over(rows)

    def summary(self, position: Column) -> Column:
        return F.min_by(self._boxed(), position)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.lead(summary).over(slice_window)

    def combined(self, local_value: Column, carryover: Column) -> Column:
        return F.coalesce(local_value, carryover)["value"]

    def _boxed(self) -> Column:
        """Wrap the value in a struct to distinguish a null next value from the end of the slice."""
        return F.struct(as_column(self.value).alias("value"))


class _Sample(NamedTuple):
    """A sample of the large groups: their hashes, and sorted row positions as JSON."""

    groups: list[int]
    positions: list[str]


def nulls_last(column: str) -> list[Column]:
    """Return sort keys that order a column ascending with nulls last."""
    return [F.col(column).isNull(), F.col(column)]


def with_ordered_values(
    df: DataFrame,
    values: Mapping[str, OrderedValue],
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
    sample_from: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``values`` as columns, computed per group in ascending order with nulls first.

    Ties are ordered arbitrarily. The call eagerly counts and samples ``df`` to find the slice
    boundaries, and the summaries scan it again. If it is expensive, materialize it first or pass a
    cheaper DataFrame with similar keys as ``sample_from``. Passing ``row_count`` skips the count.
    The boundaries never affect the result.
    """
    sort_keys = [as_column(key) for key in order_by]
    group_hash = F.xxhash64(F.lit(0), *group_by)
    source_df = df if sample_from is None else sample_from
    sample = _sample_large_groups(
        source_df, _position(group_hash, sort_keys), row_count=row_count
    )
    if max(Counter(sample.positions).values(), default=0) >= _LARGE_GROUP_SAMPLES:
        # A boundary can't split tied rows, so add a unique tiebreaker, checkpointed to stay stable.
        df = materialize(df.withColumn(_TIE_BREAK, F.monotonically_increasing_id()))
        sort_keys.append(F.col(_TIE_BREAK))
        sample = _sample_large_groups(df, _position(group_hash, sort_keys))

    if not sample.positions:
        window = Window.partitionBy(*group_by).orderBy(*sort_keys)
        columns = {
            name: v.combined(v.within(window), F.lit(None))
            for name, v in values.items()
        }
        return df.withColumns(columns).drop(_TIE_BREAK)

    position = _position(group_hash, sort_keys)
    is_large = group_hash.isin(sample.groups)
    with_slice = _make_slice_assigner(df, F.when(is_large, position), sample.positions)
    carryover_df = _compute_slice_carryovers(
        with_slice(df.filter(is_large)), values, group_by, position
    )
    slice_key = [*group_by, _SLICE]
    window = Window.partitionBy(*slice_key).orderBy(*sort_keys)
    join_condition = [
        F.col(key).eqNullSafe(F.col(f"_carried_{key}")) for key in slice_key
    ]
    return (
        with_slice(df)
        .withColumns({name: value.within(window) for name, value in values.items()})
        .join(F.broadcast(carryover_df), join_condition, "left")
        .withColumns(
            {
                name: v.combined(F.col(name), F.col(f"_carried_{name}"))
                for name, v in values.items()
            }
        )
        .drop(_SLICE, _TIE_BREAK, *carryover_df.columns)
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str = "seq",
    row_count: int | None = None,
) -> DataFrame:
    """Add a global, consecutive row number starting at 1, in ascending order with nulls first."""
    return with_ordered_values(
        df, {name: RunningSum(F.lit(1))}, order_by, row_count=row_count
    )


def with_range_id(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str,
    rows_per_range: int,
    sample_by: str | None = None,
) -> DataFrame:
    """Add a range id that increases with the sort order, using sampled range boundaries.

    The boundaries are collected and embedded in the query plan, so the sort keys must be short.
    Rows with equal keys share a range. There are at most about three ranges per shuffle partition.

    If the keys are expensive, pass a cheap column that identifies rows as ``sample_by``. Rows are
    then sampled on that column before the keys are computed.
    """
    position = _position(F.lit(0), [as_column(key) for key in order_by])
    sample = _sample_large_groups(df, position, rows_per_range, sample_by=sample_by)
    if not sample.positions:
        return df.withColumn(name, F.lit(0))
    return _make_slice_assigner(df, position, sample.positions)(df).withColumnRenamed(
        _SLICE, name
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    if not order_by and not value_cols:
        return df.distinct()
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def _position(group_hash: Column, sort_keys: Sequence[Column]) -> Column:
    """Build a composite key that orders rows by group hash, then by ``sort_keys``."""
    fields = (key.alias(f"key_{index}") for index, key in enumerate(sort_keys))
    return F.struct(group_hash.alias("group"), *fields)


def _sample_large_groups(
    df: DataFrame,
    position: Column,
    rows_per_slice: int | None = None,
    row_count: int | None = None,
    sample_by: str | None = None,
) -> _Sample:
    """Sample candidate slice boundaries. The limit is only a safety cap on the random sample size."""
    row_count = df.count() if row_count is None else row_count
    max_slices = MAX_SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    num_slices = max(
        min(row_count // (rows_per_slice or ROWS_PER_SLICE), max_slices), MIN_SLICES
    )
    target_size = _SAMPLES_PER_SLICE * num_slices
    fraction = target_size / max(row_count, target_size)
    sample_df = (
        df.filter(uniform(sample_by) < fraction)
        if sample_by
        else df.sample(fraction, seed=0)
    )
    rows = (
        sample_df.select(position.alias(_POSITION))
        .limit(2 * target_size)
        .orderBy(_POSITION)
        .select(
            f"{_POSITION}.group", F.to_json(_POSITION, _EXACT_TIMES).alias("position")
        )
        .collect()
    )
    group_sizes = Counter(row.group for row in rows)
    large_groups = {
        group for group, size in group_sizes.items() if size >= _LARGE_GROUP_SAMPLES
    }
    return _Sample(
        sorted(large_groups),
        [row.position for row in rows if row.group in large_groups],
    )


def _make_slice_assigner(
    df: DataFrame, position: Column, samples: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that assigns a slice id to each row. Null positions go to slice 0.

    It runs a binary search with one projection per step, so thousands of boundaries cost about a
    dozen comparisons in generated code.
    """
    bounds_type = ArrayType(df.select(position).schema[0].dataType)
    row_position = F.col(_POSITION)
    slice_id = F.col(_SLICE)
    steps = []
    for depth in range(round(math.log2(len(samples) / _SAMPLES_PER_SLICE))):
        num_slices = 2 ** (depth + 1)
        midpoints = (
            samples[len(samples) * i // num_slices] for i in range(1, num_slices, 2)
        )
        bounds = F.from_json(
            F.lit(f"[{','.join(midpoints)}]"), bounds_type, _EXACT_TIMES
        )
        steps.append(
            slice_id * 2 + F.when(row_position >= bounds[slice_id], 1).otherwise(0)
        )

    def with_slice(rows: DataFrame) -> DataFrame:
        rows = rows.withColumns({_POSITION: position, _SLICE: F.lit(0)})
        for step in steps:
            rows = rows.withColumn(_SLICE, step)
        return rows.drop(_POSITION)

    return with_slice


def _compute_slice_carryovers(
    df: DataFrame,
    values: Mapping[str, OrderedValue],
    group_by: Sequence[str],
    position: Column,
) -> DataFrame:
    """Return one row per slice of a large group, with the carryover from its other slices."""
    summary_df = df.groupBy(*group_by, _SLICE).agg(
        *(value.summary(position).alias(name) for name, value in values.items())
    )
    window = Window.partitionBy(*group_by).orderBy(_SLICE)
    return summary_df.select(
        *(F.col(key).alias(f"_carried_{key}") for key in (*group_by, _SLICE)),
        *(
            v.carried(F.col(name), window).alias(f"_carried_{name}")
            for name, v in values.items()
        ),
    )
