"""Detect purchase days and manufacturing batches with elevated defect rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coverbook.assumptions import DEFECT_CLAIM
from coverbook.functions.numbers import ratio
from coverbook.operators.experience import claimed_keys
from coverbook.sources.schemas import POLICY_KEY


def purchase_day_risk(policies: DataFrame, claims: DataFrame, as_of: date) -> DataFrame:
    """Compare the defect rate of started policies per purchase day of month with all other days.

    ``z_score`` is the pooled two-proportion z-test statistic.
    """
    defective = claimed_keys(_filter_defect_claims(claims)).withColumn(
        "defective", F.lit(True)
    )
    counts_by_day = (
        policies.filter(
            F.col("purchase_date").isNotNull() & (F.col("start_date") <= as_of)
        )
        .join(defective, POLICY_KEY, "left")
        .groupBy(F.dayofmonth("purchase_date").alias("purchase_day"))
        .agg(
            F.count("*").alias("policy_count"),
            F.count("defective").alias("defective_policies"),
        )
    )
    global_window = (
        Window.partitionBy()
    )  # At most 31 rows, so a single partition is safe.
    count = F.col("policy_count")
    defects = F.col("defective_policies")
    other_count = _leave_one_out_sum(count, global_window)
    rate = ratio(defects, count)
    other_rate = ratio(_leave_one_out_sum(defects, global_window), other_count)
    pooled_rate = ratio(F.sum(defects).over(global_window), count + other_count)
    variance = (
        pooled_rate * (1 - pooled_rate) * (1 / count + ratio(F.lit(1), other_count))
    )
    z_score = ratio(rate - other_rate, F.sqrt(variance))
    return counts_by_day.withColumns(
        {"defect_rate": rate, "other_rate": other_rate, "z_score": z_score}
    )


def batch_alerts(
    vehicles: DataFrame,
    policies: DataFrame,
    claims: DataFrame,
    as_of: date,
    min_defects: int = 5,
    min_rate_ratio: int = 2,
) -> DataFrame:
    """Compare each batch's defect rate among insured vehicles with the model's other batches.

    A batch is one model and build month. ``alert`` requires at least ``min_defects`` defective
    vehicles and a defect rate of at least ``min_rate_ratio`` times that of the other batches.
    """
    insured = (
        policies.filter(F.col("start_date") <= as_of).select("vehicle_id").distinct()
    )
    defective = _filter_defect_claims(claims).select("vehicle_id").distinct()
    batches = (
        vehicles.filter(F.col("model_id").isNotNull() & F.col("build_date").isNotNull())
        .join(insured, "vehicle_id")
        .join(defective.withColumn("defective", F.lit(True)), "vehicle_id", "left")
        .groupBy("model_id", F.trunc("build_date", "month").alias("build_month"))
        .agg(
            F.count("*").alias("vehicle_count"),
            F.count("defective").alias("defective_vehicles"),
        )
    )
    model_window = Window.partitionBy("model_id")
    count = F.col("vehicle_count")
    defects = F.col("defective_vehicles")
    other_count = _leave_one_out_sum(count, model_window)
    other_defects = _leave_one_out_sum(defects, model_window)
    # Cross-multiply as decimals to avoid rounding errors for a batch exactly at the threshold.
    meets_threshold = _to_decimal(defects) * other_count >= _to_decimal(count) * (
        min_rate_ratio * other_defects
    )
    return batches.withColumns(
        {
            "batch_rate": ratio(defects, count),
            "other_rate": ratio(other_defects, other_count),
            "alert": (defects >= min_defects) & (other_count > 0) & meets_threshold,
        }
    )


def _filter_defect_claims(claims: DataFrame) -> DataFrame:
    return claims.filter(F.col("claim_type") == DEFECT_CLAIM)


def _leave_one_out_sum(count: Column, window: WindowSpec) -> Column:
    return F.sum(count).over(window) - count


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(19,0)")
