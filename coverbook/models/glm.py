"""Generalised linear models over categorical rating factors.

Observations with identical factor levels are aggregated into one cell. This is lossless for these
models, so the book is scanned once regardless of the iteration count. Each Newton step aggregates
the cells by pairs of levels. The resulting system is sparse, so every level gets its own effect
even at high cardinality. The fitted model is a tariff that scores with native column expressions.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import combinations_with_replacement
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coverbook.distributed.scratch import materialize
from coverbook.functions.numbers import or_zero
from coverbook.sources.outputs import VersionedOutput

Link = Literal["log", "logit"]

# A level needs about this many claims for its own experience to reach 50% credibility.
CREDIBILITY_CLAIMS = 5.0
# The tariff is embedded in every scoring query plan. Larger tariffs are rejected, never truncated.
MAX_TARIFF_LEVELS = 250_000
MISSING_LEVEL = "(missing)"

_CELLS_PER_PARTITION = 10_000
_LEVELS_PER_BUCKET = 16
# Minimum regularisation that keeps the fit solvable when two factors are collinear.
_MIN_SHRINKAGE = 1e-14
# The fit has converged when a step gains less than this fraction of the total outcome.
_TOLERANCE = 1e-13
_MAX_STEPS, _LONGEST_STEP = 200, 3.0
_MEASURE_COLUMNS = ("weight", "outcome", "claims")
_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class RatingModel:
    """A fitted GLM: an intercept and one effect per factor level, on the link scale.

    A level without an effect, such as one unseen in training, is rated as the factor's base level,
    which is the level with the largest training weight.
    """

    link: Link
    intercept: float
    effects: dict[str, dict[str, float]] = field(default_factory=dict)

    def effect(self, factor: str, level: Column | None = None) -> Column:
        """Return the effect of ``level``, which defaults to the factor's column."""
        value = F.col(factor) if level is None else level
        return or_zero(_looked_up(self.effects.get(factor, {}), value, "double"))

    def predict(self, factors: Sequence[str] | None = None) -> Column:
        """Return the expected outcome per unit of weight, using ``factors`` (all by default)."""
        selected_factors = self.effects if factors is None else factors
        score = sum(
            (self.effect(factor) for factor in selected_factors), F.lit(self.intercept)
        )
        return F.exp(score) if self.link == "log" else 1 / (1 + F.exp(-score))

    def save(self, spark: SparkSession, root: str) -> None:
        """Publish the model as JSON, replacing any previous version."""
        output = VersionedOutput(spark, root)
        with output.publishing() as folder:
            output.files.write_text(
                f"{folder}/{_MODEL_FILE}", json.dumps(asdict(self), indent=2)
            )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> RatingModel:
        """Load the latest model published at ``root``."""
        output = VersionedOutput(spark, root)
        return cls(
            **json.loads(output.files.read_text(f"{output.folder()}/{_MODEL_FILE}"))
        )


def fit_rating_model(
    observations: DataFrame,
    factors: Sequence[str],
    link: Link,
    fallback_mean: float,
    credibility_claims: float = CREDIBILITY_CLAIMS,
) -> RatingModel:
    """Fit a GLM of ``outcome`` per unit of ``weight``; the ``claims`` column sets credibility.

    The log link is fitted as quasi-Poisson, so it supports amounts as well as counts, and its
    fitted total equals the observed total. Empty or degenerate data gives a model that predicts
    ``fallback_mean``.
    """
    sums = (
        or_zero(F.sum(name)).cast("double").alias(name) for name in _MEASURE_COLUMNS
    )
    cells = materialize(
        observations.groupBy(*factors).agg(*sums).filter(F.col("weight") > 0)
    )
    totals, levels = _level_totals(cells, factors)
    if (
        not totals
        or totals.outcome <= 0
        or (link == "logit" and totals.outcome >= totals.weight)
    ):
        return RatingModel(link, _apply_link(fallback_mean, link))

    # Term 0 is the intercept. Base levels have no term.
    base_levels = {row.factor: row.level for row in reversed(levels)}
    fitted_levels = [row for row in levels if row.level != base_levels[row.factor]]
    terms: dict[str, dict[str, int]] = {}
    for term, row in enumerate(fitted_levels, start=1):
        terms.setdefault(row.factor, {})[row.level] = term
    term_columns = (_looked_up(terms[factor], F.col(factor), "int") for factor in terms)
    design = cells.select(
        "weight", "outcome", F.array(F.lit(0), *term_columns).alias("terms")
    )
    design = design.repartition(math.ceil(totals.cells / _CELLS_PER_PARTITION), "terms")

    initial_coefs = np.zeros(1 + len(fitted_levels))
    initial_coefs[0] = _apply_link(totals.outcome / totals.weight, link)
    shrinkage = max(credibility_claims / max(totals.claims, 1.0), _MIN_SHRINKAGE)
    ridge = shrinkage * totals.outcome * (np.arange(len(initial_coefs)) > 0)
    likelihood = _PenalisedLikelihood(materialize(design), 1 + len(terms), link, ridge)
    # Round off floating-point noise that depends on task completion order.
    coefs = (
        likelihood.maximise(initial_coefs, _TOLERANCE * totals.outcome)
        .round(9)
        .tolist()
    )
    effects = {
        f: {level: coefs[term] for level, term in indices.items()}
        for f, indices in terms.items()
    }
    return RatingModel(link, coefs[0], effects)


class _SparseHessian(NamedTuple):
    """A sparse symmetric matrix, stored as its diagonal and one triangle in coordinate format."""

    diagonal: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        upper = np.bincount(self.rows, self.values * vector[self.columns], len(vector))
        lower = np.bincount(self.columns, self.values * vector[self.rows], len(vector))
        return self.diagonal * vector + upper + lower

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the linear system by conjugate gradients with a diagonal preconditioner."""
        solution = np.zeros_like(rhs)
        residual = rhs
        direction = rhs / self.diagonal
        error = initial_error = residual @ direction
        for _ in range(10 * len(rhs)):
            product = self.times(direction)
            if error <= 1e-16 * initial_error or direction @ product <= 0:
                break
            step_size = error / (direction @ product)
            solution = solution + step_size * direction
            residual = residual - step_size * product
            error, previous_error = residual @ (residual / self.diagonal), error
            direction = residual / self.diagonal + error / previous_error * direction
        return solution


class _PenalisedLikelihood(NamedTuple):
    """The ridge-penalised log-likelihood of cells whose ``terms`` arrays have length ``width``."""

    design: DataFrame
    width: int
    link: Link
    ridge: np.ndarray

    def maximise(self, initial_coefs: np.ndarray, tolerance: float) -> np.ndarray:
        """Maximise the likelihood with Newton's method, halving any step that overshoots."""
        best_coefs = initial_coefs
        best_value = -math.inf
        step = np.zeros_like(initial_coefs)
        for _ in range(_MAX_STEPS):
            value, gradient, hessian = self._at(best_coefs + step)
            if value < best_value and not math.isclose(
                value, best_value, rel_tol=1e-12
            ):
                step /= 2
                continue
            best_coefs = best_coefs + step
            best_value = value
            step = hessian.solve(gradient)
            step /= max(np.abs(step).max() / _LONGEST_STEP, 1)
            if gradient @ step <= tolerance:
                return best_coefs + step
        raise RuntimeError(f"the rating model has not converged in {_MAX_STEPS} steps")

    def _at(self, coefs: np.ndarray) -> tuple[float, np.ndarray, _SparseHessian]:
        """Return the value, gradient and negative Hessian at ``coefs``.

        Only one row per pair of levels is collected to the driver.
        """
        coef_array = _json_literal(coefs.tolist(), "array<double>")
        terms = [F.col("terms")[i] for i in range(self.width)]
        score = F.col("score")
        weight = F.col("weight")
        outcome = F.col("outcome")
        if self.link == "log":
            cumulant = mean = variance = F.exp(score)
        else:
            cumulant = F.log1p(F.exp(score))
            mean = 1 / (1 + F.exp(-score))
            variance = mean * (1 - mean)
        contributions = {
            "value": outcome * score - weight * cumulant,
            "slope": outcome - weight * mean,
            "curvature": weight * variance,
        }
        index_pairs = list(combinations_with_replacement(range(self.width), 2))
        term_pair = [F.col("terms")[F.col("places")[i]] for i in (0, 1)]
        rows = (
            self.design.withColumn(
                "score", sum(or_zero(coef_array[term]) for term in terms)
            )
            .withColumns(contributions)
            .withColumn(
                "places", F.explode(_json_literal(index_pairs, "array<array<int>>"))
            )
            .filter(term_pair[0].isNotNull() & term_pair[1].isNotNull())
            .groupBy(*term_pair)
            .sum(*contributions)
            .collect()
        )
        pair_sums = np.array(sorted(rows))
        is_diagonal = pair_sums[:, 0] == pair_sums[:, 1]
        value, gradient, diagonal = pair_sums[is_diagonal, 2:].T
        off_diagonal = (
            *pair_sums[~is_diagonal, :2].T.astype(int),
            pair_sums[~is_diagonal, 4],
        )
        ridge_gradient = self.ridge * coefs
        hessian = _SparseHessian(diagonal + self.ridge, *off_diagonal)
        return value[0] - ridge_gradient @ coefs / 2, gradient - ridge_gradient, hessian


def _json_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _looked_up(mapping: Mapping[str, float], key: Column, value_type: str) -> Column:
    """Look up a level, hashing levels into small maps because Spark's map lookup is linear."""
    buckets: list[dict[str, float]] = [
        {} for _ in range(len(mapping) // _LEVELS_PER_BUCKET + 1)
    ]
    for level, value in mapping.items():
        buckets[zlib.crc32(level.encode()) % len(buckets)][level] = value
    bucket = (
        (F.crc32(_level_label(key)) % len(buckets)).cast("int")
        if len(buckets) > 1
        else 0
    )
    return F.try_element_at(
        _json_literal(buckets, f"array<map<string,{value_type}>>")[bucket],
        _level_label(key),
    )


def _level_label(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(MISSING_LEVEL))


def _factor_terms(factors: Sequence[str]) -> Column:
    return F.array(
        *(
            F.concat(F.lit(f"{factor}="), _level_label(F.col(factor)))
            for factor in factors
        )
    )


def _level_totals(
    cells: DataFrame, factors: Sequence[str]
) -> tuple[Row | None, list[Row]]:
    """Return the grand totals and the per-level totals in descending order of weight."""
    parts = F.split("term", "=", 2)
    rows = (
        cells.withColumn(
            "term", F.explode(F.array_append(_factor_terms(factors), F.lit(None)))
        )
        .groupBy("term")
        .agg(
            F.count("*").alias("cells"),
            *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS),
        )
        .orderBy(F.col("term").isNotNull(), F.desc("weight"), "term")
        .withColumns({"factor": parts[0], "level": parts[1]})
        .take(2 + MAX_TARIFF_LEVELS)
    )
    if len(rows) > 1 + MAX_TARIFF_LEVELS:
        raise ValueError(
            f"{list(factors)} have over {MAX_TARIFF_LEVELS} levels; group them first"
        )
    return (rows[0] if rows else None), rows[1:]


def _apply_link(mean: float, link: Link) -> float:
    return math.log(mean if link == "log" else mean / (1 - mean))
