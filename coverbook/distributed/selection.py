"""Find an exact threshold in a large set of amounts without a global sort.

A fine-grained histogram locates the band containing the threshold, and a second scan sorts only
that band's distinct amounts. Both scans partially aggregate before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.distributed.joins import lookup_join
from coverbook.distributed.scratch import materialize
from coverbook.functions.money import total
from coverbook.functions.numbers import or_zero

# Bands are about 0.4% wide, so fewer than 20,000 cover all possible amounts.
_BANDS_PER_E_FOLD = 256


class SizeHistogram:
    """A log-scale histogram of ``amount`` per ``group``, with ``claims`` and ``cost`` totals.

    Input rows hold the ``claims`` and ``cost`` for a ``group`` and ``amount``. ``group`` must not
    be null; wrap nullable columns in a struct. The input is scanned twice.
    """

    def __init__(self, amounts_df: DataFrame) -> None:
        amount = F.col("amount").cast("double")
        band = F.floor(F.signum(amount) * F.log1p(F.abs(amount)) * _BANDS_PER_E_FOLD)
        self._banded = amounts_df.withColumn("band", band)
        self.bands = materialize(
            self._banded.groupBy("group", "band").agg(
                F.min("amount").alias("amount"),
                F.max("amount").alias("largest"),
                *_sum_claims_and_cost(),
            )
        )

    def descend_until(self, targets_df: DataFrame, condition: Column) -> DataFrame:
        """For each target row, find the largest amount in its ``group`` that meets ``condition``.

        The condition can reference, and the result contains, the target's columns, ``amount`` with
        its ``claims`` and ``cost``, and ``claims_above`` and ``cost_above`` for larger amounts. The
        condition may depend only on the cumulative totals down to and including the amount, and
        must be monotonic: once true, it stays true for all smaller amounts.
        """
        initial_totals = {"claims_above": F.lit(0), "cost_above": F.lit(0)}
        bands_df = self.bands.join(targets_df, "group").withColumns(initial_totals)
        band_cols = [*targets_df.columns, "band", *initial_totals]
        threshold_bands_df = materialize(
            _find_first_reaching_target(bands_df, targets_df.columns, condition).select(
                *band_cols
            )
        )
        by_amount = lookup_join(
            self._banded, threshold_bands_df, ["group", "band"]
        ).groupBy(*band_cols, "amount")
        return _find_first_reaching_target(
            by_amount.agg(*_sum_claims_and_cost()), targets_df.columns, condition
        ).drop("band")


def _sum_claims_and_cost() -> list[Column]:
    return [F.sum("claims").alias("claims"), total("cost").alias("cost")]


def _find_first_reaching_target(
    df: DataFrame, target_cols: Sequence[str], condition: Column
) -> DataFrame:
    window = Window.partitionBy(*target_cols).orderBy(F.desc("amount"))
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    totals_above = {
        f"{name}_above": F.col(f"{name}_above")
        + or_zero(F.sum(name).over(preceding_rows))
        for name in ("claims", "cost")
    }
    return (
        df.withColumns(totals_above)
        .filter(condition)
        .withColumn("_place", F.row_number().over(window))
        .filter(F.col("_place") == 1)
        .drop("_place")
    )
