"""Array expressions that run in near-linear time in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an associative operation (Hillis-Steele algorithm)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(steps, items, scan_step)

    return let(values, scan)


def group_consecutive(items: Column, field: str) -> Column:
    """Split an array of structs into runs of consecutive elements with the same ``field`` value."""

    def split_into_runs(array: Column) -> Column:
        def get_run_end(item: Column, i: Column) -> Column:
            return F.when(~item[field].eqNullSafe(F.get(array, i + 1)[field]), i + 1)

        def slice_runs(run_ends: Column) -> Column:
            def slice_run(end: Column, run_index: Column) -> Column:
                start = F.when(run_index > 0, run_ends[run_index - 1]).otherwise(0)
                return F.slice(array, start + 1, end - start)

            return F.transform(run_ends, slice_run)

        return let(
            F.filter(F.transform(array, get_run_end), lambda end: end.isNotNull()),
            slice_runs,
        )

    return let(items, split_into_runs)
