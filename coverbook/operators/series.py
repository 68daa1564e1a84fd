"""Time series helpers for aggregates with at most one row per day or month.

Row counts are bounded by the date range regardless of portfolio size, so plain windows are safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coverbook.functions.numbers import span


def cumulative_window(period_column: str, by: Sequence[str] = ()) -> WindowSpec:
    """Return a window from the start of each series through the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(period_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def fill_gaps(
    df: DataFrame,
    period_column: str,
    by: Sequence[str] = (),
    first: Column | int | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add rows for missing values of the integer ``period_column``, with all measures set to 0.

    Each series runs from ``first`` to ``last``, which default to its own first and last periods.
    """
    window = Window.partitionBy(*by).orderBy(period_column)
    start = F.coalesce(
        F.when(F.lag(period_column).over(window).isNull(), F.lit(first)), period_column
    )
    stop = F.coalesce(
        F.lead(period_column).over(window) - 1, F.lit(last), period_column
    )
    measures = [name for name in df.columns if name not in (*by, period_column)]
    is_original_row = F.col("_step") == F.col(period_column)
    return (
        df.withColumns({"_start": start, "_stop": stop})
        .withColumn("_step", F.explode(span(F.col("_start"), F.col("_stop"))))
        .select(
            *by,
            F.col("_step").alias(period_column),
            *(
                F.when(is_original_row, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )
