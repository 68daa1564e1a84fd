"""Segment customers by size, premium and claims using k-means on standardised log features.

Customers are first binned into a fine grid and k-means runs on the weighted grid cells, so the cost
per iteration is independent of the customer count. Each customer is then assigned to a segment
using its exact feature vector.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.distributed.concurrency import run_concurrently
from coverbook.distributed.scratch import materialize
from coverbook.functions.numbers import span
from coverbook.operators.customers import customer_totals

MEASURES = ("policy_count", "total_premium", "claim_count", "total_claim_cost")
# k-means finds a local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)

_CELLS_PER_STDDEV = 8
_CELLS_PER_PARTITION = 50_000
# Centroid initialisation ignores weights, so dense cells are split into equally weighted rows.
_PIECES = 5_000


def segment_customers(
    policies: DataFrame, claims: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Return each customer's totals and ``segment_id``, numbered by ascending centroid sum."""
    customers = materialize(
        customer_totals(policies, claims).select("customer_id", *MEASURES)
    )
    points = customers.withColumn("point", _standardise_features(customers))
    centroids = sorted(_fit_centroids(points, num_segments), key=sum)
    distances = [
        F.struct(
            _squared_distance(centroid).alias("distance"),
            F.lit(segment_id).alias("number"),
        )
        for segment_id, centroid in enumerate(centroids)
    ]
    nearest_segment = (
        F.array_min(F.array(*distances))["number"] if centroids else F.lit(0)
    )
    return points.select(*customers.columns, nearest_segment.alias("segment_id"))


def _standardise_features(customers: DataFrame) -> Column:
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in MEASURES
    ]
    # Round off floating-point noise that depends on the partitioning.
    moments = customers.agg(
        *(
            F.array(F.round(F.avg(col), 8), F.round(F.stddev_pop(col), 8))
            for col in log_features
        )
    ).first()
    z_scores = (
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, moments, strict=True)
    )
    return F.array(*z_scores)


def _fit_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    cell_key = {
        name: F.floor(F.col("point")[axis] * _CELLS_PER_STDDEV)
        for axis, name in enumerate(MEASURES)
    }
    mean = F.array(
        *(F.round(F.avg(F.col("point")[axis]), 6) for axis in range(len(MEASURES)))
    )
    grid = points.withColumns(cell_key).groupBy(*cell_key)
    cells = materialize(grid.agg(mean.alias("mean"), F.count("*").alias("weight")))
    cell_count, customer_count = cells.agg(F.count("*"), F.sum("weight")).first()
    if cell_count <= num_segments:
        return [row.mean for row in cells.orderBy(*cell_key).take(num_segments)]
    num_splits = F.ceil(F.col("weight") * _PIECES / customer_count)
    training_df = (
        cells.repartition(math.ceil(cell_count / _CELLS_PER_PARTITION), *cell_key)
        .sortWithinPartitions(*cell_key)
        .withColumn("piece", F.explode(span(1, num_splits)))
        .withColumn("weight", F.col("weight") / num_splits)
        .withColumn("features", array_to_vector(F.col("mean")))
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, weightCol="weight", maxIter=100)
        for seed in SEEDS
    ]
    models = run_concurrently(
        points.sparkSession, lambda kmeans: kmeans.fit(training_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _squared_distance(centroid: Sequence[float]) -> Column:
    deltas = [F.col("point")[axis] - value for axis, value in enumerate(centroid)]
    return sum(delta * delta for delta in deltas)
