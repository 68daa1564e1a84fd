"""Model tests: exact recovery of known effects, holdout accuracy, and edge-case input."""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from operator import attrgetter
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from coverbook.assumptions import BACK_TEST_DATE, VALUATION_DATE
from coverbook.distributed.concurrency import run_concurrently
from coverbook.models import cost_at_risk
from coverbook.models.anomalies import score_anomalies
from coverbook.models.bootstrap import bootstrap_loss_ratio
from coverbook.models.cost_at_risk import claim_cost_at_risk
from coverbook.models.expected_liability import expected_liability
from coverbook.models.factors import is_held_out
from coverbook.models.forecast import forecast_monthly_cost
from coverbook.models.glm import RatingModel, fit_rating_model
from coverbook.models.relativities import fit_tariff
from coverbook.models.risk import Frequency
from coverbook.models.segments import MEASURES, segment_customers
from coverbook.plans import modelling
from coverbook.plans.catalog import named_queries, query_sql
from coverbook.sources.register import vehicle_register
from coverbook.sources.schemas import POLICY_KEY
from coverbook.sources.tables import read_book, read_book_and_register
from tests.books import SAMPLE_CLAIMS, SAMPLE_POLICIES, awkward_book, empty_book
from tests.helpers import (
    assert_same_table,
    append_input_files,
    make_df,
    collect_sorted,
    run_sql,
)

SQL = query_sql()
MODELS = {
    name: query
    for name, query in named_queries().items()
    if query.__module__ == modelling.__name__
}
OBSERVATIONS_SCHEMA = "a string, b int, weight double, outcome double, claims double"
# Policies on registered vehicles, left-joined to their claims.
POLICY_CLAIMS_SQL = """
    FROM policies SEMI JOIN vehicles USING (vehicle_id)
    LEFT JOIN claims USING (customer_id, vehicle_id)
"""
IN_COVER_PREDICATE = "claim_date >= start_date AND claim_date < end_date"
HAS_EXPOSURE_PREDICATE = "start_date < end_date AND start_date <= DATE '2026-02-28'"


def run_models(spark, data_dir):
    results = run_concurrently(
        spark, lambda query: query(spark, data_dir).toArrow(), MODELS.values()
    )
    return dict(zip(MODELS, results))


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return run_models(spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return append_input_files(
        tmp_path_factory.mktemp("awkward"), **awkward_book(hot_share=1 / 3)
    )


@pytest.fixture(scope="module", params=["sample", "awkward"])
def fitted(request, spark, sample_dir, awkward_dir):
    """Return a book's data directory and the results of every model run on it."""
    if request.param == "sample":
        return sample_dir, request.getfixturevalue("sample")
    return awkward_dir, run_models(spark, awkward_dir)


def split(result):
    rows = result.to_pandas().dropna()
    return rows[~rows.held_out], rows[rows.held_out]


def assert_balanced(tariff):
    cells = tariff.to_pandas().astype({"claim_cost": float})
    factors = cells[["tenure_factor", "segment_factor", "territory_factor"]]
    assert (factors >= 0).all(axis=None)
    np.testing.assert_allclose(
        cells.fitted_cost, cells.exposure_years * factors.prod(axis=1)
    )
    for factor in ("tenure_years", "segment", "territory"):
        level_totals = cells.groupby(factor)[["fitted_cost", "claim_cost"]].sum()
        np.testing.assert_allclose(
            level_totals.fitted_cost, level_totals.claim_cost, rtol=1e-5
        )


def test_rating_model_recovers_known_effects_after_save_and_load(spark, output_dir):
    a = {"x=1": 1, None: 5_000}
    b = {1: 1, 2: 0.25, 3: 3}
    rows = [(i, j, 10.0 / j, 10.0 / j * 7 * a[i] * b[j], 1.0) for i in a for j in b]
    observations = make_df(spark, OBSERVATIONS_SCHEMA, rows)
    fit_rating_model(observations, ["a", "b"], "log", 1, 1e-12).save(spark, output_dir)
    model = RatingModel.load(spark, output_dir)
    for row in observations.withColumn("rate", model.predict()).collect():
        assert row.rate == approx(7 * a[row.a] * b[row.b])
    unseen_level = make_df(spark, "a string, b int", [("x=1", 9)])
    assert unseen_level.select(model.predict()).first()[0] == approx(7)


def test_propensity_labels_use_first_year_of_cover(fitted):
    data_dir, results = fitted
    expected_sql = f"""
        SELECT customer_id, vehicle_id, CASE WHEN start_date <= DATE '2025-03-01'
               THEN count(*) FILTER (claim_date - start_date BETWEEN 0 AND 364) > 0 END AS claimed
        {POLICY_CLAIMS_SQL} GROUP BY customer_id, vehicle_id, start_date
    """
    scores = results["claim_propensity_model"]
    assert_same_table(scores.select([0, 1, 2]), run_sql(expected_sql, data_dir))
    assert scores.to_pandas().probability.between(0, 1).all()


def test_frequency_exposure_and_claim_counts_match_sql(fitted):
    data_dir, results = fitted
    expected_sql = f"""
        SELECT customer_id, vehicle_id,
               (least(end_date, DATE '2026-03-01') - start_date) / 365 AS exposure_years,
               count(*) FILTER ({IN_COVER_PREDICATE} AND claim_date <= DATE '2026-02-28') AS claim_count
        {POLICY_CLAIMS_SQL} WHERE {HAS_EXPOSURE_PREDICATE} GROUP BY ALL
    """
    scores = results["claim_frequency_model"]
    assert_same_table(scores.select([0, 1, 2, 3]), run_sql(expected_sql, data_dir))
    assert (scores.to_pandas().yearly_rate > 0).all()


def test_severity_uses_only_positive_claim_amounts(fitted):
    data_dir, results = fitted
    expected_sql = f"""
        SELECT customer_id, vehicle_id, count(*) FILTER (claim_amount > 0) AS claim_count,
               avg(claim_amount) FILTER (claim_amount > 0) AS mean_amount
        {POLICY_CLAIMS_SQL} GROUP BY ALL
    """
    scores = results["claim_severity_model"]
    assert_same_table(scores.select([0, 1, 2, 3]), run_sql(expected_sql, data_dir))
    assert (scores.to_pandas().predicted_amount > 0).all()


def test_propensity_holdout_auc_exceeds_threshold(sample):
    train, holdout = split(sample["claim_propensity_model"])
    claimed = holdout.claimed.astype(bool)
    mean_rank = holdout.probability.rank()[claimed].mean()
    assert (mean_rank - (claimed.sum() + 1) / 2) / (~claimed).sum() > 0.62
    assert len(holdout) / (len(holdout) + len(train)) == approx(0.2, abs=0.02)


def test_frequency_outperforms_pooled_rate_on_holdout(sample):
    train, holdout = split(sample["claim_frequency_model"])

    def poisson_deviance(rate):
        actual = holdout.claim_count
        expected = rate * holdout.exposure_years
        return (
            actual * np.log(actual.clip(lower=1) / expected) - actual + expected
        ).sum()

    pooled_rate = train.claim_count.sum() / train.exposure_years.sum()
    assert poisson_deviance(holdout.yearly_rate) < 0.93 * poisson_deviance(pooled_rate)


def test_severity_outperforms_mean_baseline_on_holdout(sample):
    train, holdout = split(sample["claim_severity_model"])

    def gamma_deviance(predicted):
        return (
            holdout.mean_amount / predicted
            - np.log(holdout.mean_amount / predicted)
            - 1
        ).sum()

    assert gamma_deviance(holdout.predicted_amount) < 0.75 * gamma_deviance(
        train.mean_amount.mean()
    )


def test_holdout_claims_do_not_leak_into_training(spark, awkward_dir):
    policies, claims, register = read_book_and_register(spark, awkward_dir)
    target = Frequency(VALUATION_DATE)
    with_holdout, without_holdout = (
        target.fit(target.observe(policies, input_claims, register))
        for input_claims in (claims, claims.where(~is_held_out()))
    )
    assert with_holdout == without_holdout


def test_frequency_trains_on_uncapped_claim_counts(spark):
    columns = {
        **dict.fromkeys(Frequency.factors, F.lit("same")),
        "exposure_years": F.lit(1.0),
        "claim_count": F.when(F.col("id") == 0, 1_000_000).otherwise(1),
        "held_out": F.lit(False),
    }
    model = Frequency(VALUATION_DATE).fit(spark.range(1_000).withColumns(columns))
    assert np.exp(model.intercept) == approx(1_000.999)


def test_relativities_reproduce_claim_cost_per_factor_level(fitted):
    data_dir, results = fitted
    expected_sql = f"""
        SELECT tenure_years, segment, lower(trim(territory, ' ')) AS territory,
               sum(days) / 365 AS exposure_years,
               coalesce(sum(cost), 0)::DECIMAL(28, 2) AS claim_cost
        FROM (
          SELECT customer_id, vehicle_id, tenure_years,
                 least(end_date, DATE '2026-03-01') - start_date AS days,
                 sum(claim_amount) FILTER (
                   claim_amount > 0 AND {IN_COVER_PREDICATE} AND claim_date <= DATE '2026-02-28'
                 ) AS cost
          {POLICY_CLAIMS_SQL} WHERE {HAS_EXPOSURE_PREDICATE} AND tenure_years IS NOT NULL GROUP BY ALL
        ) JOIN vehicles USING (vehicle_id) JOIN vehicle_models USING (model_id)
        WHERE trim(territory, ' ') <> '' GROUP BY ALL
    """
    tariff = results["rating_relativities"]
    assert_same_table(tariff.select(range(5)), run_sql(expected_sql, data_dir))
    assert_balanced(tariff)


def test_rating_model_recovers_low_weight_effect_at_high_cardinality(spark):
    def true_rate(a, b):
        return (1 + int(a) % 7) * (400 if b == 2 else 1 + b)

    cells = [(str(a), b, 10.0) for a in range(5_000) for b in (0, 1)] + [
        ("17", 2, 0.01)
    ]
    rows = [(a, b, weight, weight * true_rate(a, b), 1.0) for a, b, weight in cells]
    observations = make_df(spark, OBSERVATIONS_SCHEMA, rows)
    model = fit_rating_model(observations, ["a", "b"], "log", 1, credibility_claims=0)
    assert len(model.effects["a"]) == 4_999
    for row in observations.withColumn("rate", model.predict()).collect():
        assert row.rate == approx(true_rate(row.a, row.b))


def test_logit_model_recovers_known_odds(spark):
    true_odds = {(a, b): 0.2 * len(a) * 3**b for a in ("x", "yy") for b in range(3)}
    rows = [
        (a, b, 100.0, 100 * odds / (1 + odds), 1.0)
        for (a, b), odds in true_odds.items()
    ]
    model = fit_rating_model(
        make_df(spark, OBSERVATIONS_SCHEMA, rows), ["a", "b"], "logit", 0.5, 0
    )
    assert math.exp(model.intercept) == approx(0.2)
    assert model.effects["b"] == approx({"1": math.log(3), "2": math.log(9)})


def test_tariff_balances_when_one_cell_must_be_fitted_to_zero(spark):
    cells = [(1, "van", 9.0, 3), (1, "suv", 0.01, 0), (2, "suv", 400.0, 900_000)]
    totals = make_df(
        spark,
        "tenure_years int, segment string, exposure_years double, claim_cost decimal(28,2)",
        cells,
    )
    totals = totals.withColumns({"territory": F.lit("hills"), "claim_count": F.lit(1)})
    assert_balanced(fit_tariff(totals).toArrow())


def test_expected_liability_covers_every_open_policy(fitted):
    data_dir, results = fitted
    expected_sql = """
        SELECT origin, customer_id, vehicle_id
        FROM (SELECT *, unnest([DATE '2025-02-28', DATE '2026-02-28']) AS origin FROM policies)
        SEMI JOIN vehicles USING (vehicle_id)
        WHERE purchase_date <= origin AND start_date < end_date AND end_date - 1 > origin
    """
    estimates = results["expected_liability_model"]
    assert_same_table(estimates.select([0, 1, 2]), run_sql(expected_sql, data_dir))
    rows = estimates.to_pandas()
    assert rows.expected_next_year.between(0, rows.expected_remaining).all()


def test_expected_liability_passes_back_test(sample, sample_dir):
    actuals_sql = f"""
        SELECT customer_id, vehicle_id, sum(claim_amount)::DOUBLE AS actual {POLICY_CLAIMS_SQL}
        WHERE claim_amount > 0 AND {IN_COVER_PREDICATE} AND claim_date BETWEEN '2025-03-01' AND '2026-02-28'
        GROUP BY ALL
    """
    rows = sample["expected_liability_model"].to_pandas()
    rows = rows[rows.origin == BACK_TEST_DATE]
    rows = rows.merge(
        run_sql(actuals_sql, sample_dir).to_pandas(), "left", POLICY_KEY
    ).fillna(0)
    assert rows.expected_next_year.sum() == approx(rows.actual.sum(), rel=0.1)
    top_decile = rows.nlargest(len(rows) // 10, "expected_next_year")
    assert top_decile.actual.mean() > 3 * rows.actual.mean()


def test_expected_liability_ignores_claims_reported_after_origin(spark, awkward_dir):
    policies, claims, register = read_book_and_register(spark, awkward_dir)
    with_later_reports, without_later_reports = (
        expected_liability(policies, input_claims, register, [BACK_TEST_DATE]).toArrow()
        for input_claims in (
            claims,
            claims.where(F.to_date("reported_at") <= BACK_TEST_DATE),
        )
    )
    assert_same_table(with_later_reports, without_later_reports)


def test_expected_liability_adjusts_for_reporting_lag(spark):
    """Use a 50-day-old book with 40 claims per day, half of them reported 20 days late."""
    first_day = BACK_TEST_DATE - timedelta(49)
    policies = [
        (n, n, 1, first_day, first_day, first_day + timedelta(80)) for n in range(40)
    ]
    claims = [
        (n, n, day, 100, 2, f"{day + timedelta(20 * (n % 2))} 09:00")
        for day in (first_day + timedelta(offset) for offset in range(80))
        for n in range(40)
    ]
    register = vehicle_register(
        make_df(spark, "vehicles", [(n, n, 1) for n in range(40)]),
        make_df(spark, "vehicle_models", []),
    )
    tables = (
        make_df(spark, "policies", policies),
        make_df(spark, "claims", claims),
        register,
    )
    estimates = collect_sorted(
        expected_liability(*tables, [BACK_TEST_DATE]), "expected_remaining"
    )
    assert [estimate for (estimate,) in estimates] == approx([30 * 100] * 40, rel=0.01)


def test_forecast_gives_oldest_month_nonzero_weight(spark):
    flat_claims = [
        (1, 1, date(y, month, 9), 100)
        for y in range(2020, 2026)
        for month in range(1, 13)
    ]
    with_spike, without_spike = (
        collect_sorted(
            forecast_monthly_cost(
                make_df(spark, "claims", claims), [date(2025, 12, 31)]
            )
        )
        for claims in ([*flat_claims, (1, 1, date(2020, 1, 9), 100)], flat_claims)
    )
    assert [row[-1] for row in without_spike] == approx([100] * 12)
    assert 0.01 < abs(with_spike[5][-1] - 100) < 2


def test_forecast_outperforms_seasonal_naive_baseline(sample, sample_dir):
    monthly_cost_sql = """
        SELECT date_trunc('month', claim_date), sum(claim_amount)::DOUBLE FROM claims
        WHERE claim_date BETWEEN '2024-03-01' AND '2026-02-28' GROUP BY 1 ORDER BY 1
    """
    last_year, actual = np.split(run_sql(monthly_cost_sql, sample_dir)[1].to_numpy(), 2)
    rows = sample["monthly_claim_forecast"].to_pandas().sort_values("month_start")
    np.testing.assert_allclose(rows.actual_cost[:12].astype(float), actual)
    assert rows.actual_cost[12:].isna().all()
    assert (
        abs(rows.forecast_cost[:12] - actual).sum()
        < 0.6 * abs(last_year - actual).sum()
    )


def test_forecast_extrapolates_short_history_and_ignores_future_claims(spark):
    claims = [(1, 1, date(2025, month, 9), 100 * month) for month in range(1, 7)]
    claims += [
        (1, 1, date(2025, 7, 1), 10**9),
        (1, 1, None, 10**9),
        (1, 1, date(2025, 6, 1), None),
    ]
    forecast = forecast_monthly_cost(
        make_df(spark, "claims", claims), [date(2025, 6, 30)]
    )
    assert [row[-1] for row in collect_sorted(forecast)] == approx(
        [100 * month for month in range(7, 19)]
    )


def test_bootstrap_matches_analytic_std_error_and_is_deterministic(
    spark, sample, sample_dir
):
    policy_totals_sql = """
        SELECT customer_id, vehicle_id, tenure_years, coalesce(premium, 0)::DOUBLE AS premium,
               coalesce(sum(claim_amount), 0)::DOUBLE AS cost
        FROM policies LEFT JOIN claims USING (customer_id, vehicle_id) GROUP BY ALL
    """
    by_tenure = (
        run_sql(policy_totals_sql, sample_dir).to_pandas().groupby("tenure_years")
    )
    result = sample["loss_ratio_bootstrap"]
    for row in result.to_pandas().query("policy_count >= 1000").itertuples():
        policies = by_tenure.get_group(row.tenure_years)
        premium = policies.premium.sum()
        ratio = policies.cost.sum() / premium
        std_error = (
            np.sqrt(((policies.cost - ratio * policies.premium) ** 2).sum()) / premium
        )
        assert (row.policy_count, row.loss_ratio) == approx((len(policies), ratio))
        assert row.std_error == approx(std_error, rel=0.15)
        assert row.ratio_low < ratio < row.ratio_high
    repartitioned = (table.repartition(5) for table in read_book(spark, sample_dir))
    rerun = bootstrap_loss_ratio(*repartitioned, ["tenure_years"]).toArrow()
    assert rerun.sort_by("tenure_years") == result.sort_by("tenure_years")


def assert_compound_poisson(row, amount_rates, unit=1):
    """Compare with the exact distribution for (amount, Poisson rate) pairs, rounded to `unit`."""
    expected_cost = sum(amount * rate for amount, rate in amount_rates)
    rates = np.zeros(2 ** max(16, round(1.5 * expected_cost / unit).bit_length()))
    np.add.at(
        rates,
        [round(amount / unit) for amount, _ in amount_rates],
        [rate for _, rate in amount_rates],
    )
    cdf = np.fft.irfft(np.exp(np.fft.rfft(rates) - rates.sum())).cumsum()
    assert row["expected_claims"] == approx(rates.sum())
    assert row["expected_cost"] == approx(expected_cost)
    for name, bounds in {
        "p50": (0.46, 0.54),
        "p90": (0.88, 0.92),
        "p99": (0.983, 0.996),
    }.items():
        low, high = (unit * np.argmax(cdf >= probability) for probability in bounds)
        assert low <= row[f"cost_{name}"] <= high, (row["scope"], name)


def test_cost_at_risk_matches_exact_distribution_at_low_and_high_frequency(spark):
    history = {1: [7], 2: [1, 1, 900], 3: [2] * 9, 4: [3] * 2_000 + [40] * 30, None: []}
    cover = VALUATION_DATE - timedelta(99), VALUATION_DATE + timedelta(51)
    policies = [(n, n, tenure, None, *cover) for n, tenure in enumerate(history)] + [
        (9, 9, 5)
    ]
    claims = [
        (n, n, VALUATION_DATE, amount)
        for n, amounts in enumerate(history.values())
        for amount in amounts
    ]
    claims += [
        (0, 0, day, 50) for day in (None, cover[0] - timedelta(1), date(2026, 3, 1))
    ]
    claims += [(0, 0, VALUATION_DATE, -5), (9, 9, VALUATION_DATE, 50)]
    tables = make_df(spark, "policies", policies), make_df(spark, "claims", claims)
    result = claim_cost_at_risk(*tables, VALUATION_DATE).collect()
    amounts_by_scope = {
        str(tenure or "unknown"): amounts for tenure, amounts in history.items()
    }
    amounts_by_scope |= {"5": [], "all": sum(history.values(), [])}
    assert sorted(row.scope for row in result) == sorted(amounts_by_scope)
    for row in result:
        assert_compound_poisson(
            row, [(amount, 0.5) for amount in amounts_by_scope[row.scope]]
        )
    rerun = claim_cost_at_risk(
        *(table.repartition(3) for table in tables), VALUATION_DATE
    )
    assert sorted(rerun.collect()) == sorted(result)


def test_cost_at_risk_with_many_distinct_amounts_uses_few_draws_and_preserves_tail(
    spark,
):
    common, rare = range(10_486, 20_972), [3_000_000]
    cover = VALUATION_DATE - timedelta(99), VALUATION_DATE + timedelta(26)
    policies = make_df(spark, "policies", [(n, n, n, None, *cover) for n in (1, 2)])
    amounts_by_scope = {"1": [*common], "2": [*common, *rare]}
    claims = [
        (int(n), int(n), VALUATION_DATE, amount)
        for n, amounts in amounts_by_scope.items()
        for amount in amounts
    ]
    simulate = cost_at_risk._simulated_cents
    with mock.patch.object(
        cost_at_risk, "_simulated_cents", wraps=simulate
    ) as simulate_spy:
        result = claim_cost_at_risk(
            policies, make_df(spark, "claims", claims), VALUATION_DATE
        )
    assert simulate_spy.call_args.args[0].count() == 3
    amounts_by_scope["all"] = amounts_by_scope["1"] + amounts_by_scope["2"]
    for row in result.collect():
        history = np.array(amounts_by_scope.pop(row.scope))
        rates = np.bincount(np.rint(history / 25).astype(int), minlength=2**22) / 4
        cdf = np.fft.irfft(np.exp(np.fft.rfft(rates) - rates.sum())).cumsum()
        assert (row.expected_claims, row.expected_cost) == approx(
            (len(history) / 4, history.sum() / 4)
        )
        for percentile, tolerance in {50: 0.04, 90: 0.02, 99: 0.006}.items():
            probability = cdf[round(row[f"cost_p{percentile}"] / 25)]
            assert probability == approx(percentile / 100, abs=tolerance)
    assert not amounts_by_scope


def test_cost_at_risk_matches_exact_distribution_on_sample(sample, sample_dir):
    amount_rates_sql = f"""
        WITH days AS (
          SELECT tenure_years AS tenure,
                 sum(greatest(least(end_date, DATE '2026-03-01') - start_date, 0)) AS past,
                 sum(greatest(least(end_date, DATE '2027-03-01') - start_date, 0)) AS whole
          FROM policies WHERE start_date < end_date GROUP BY 1
        )
        SELECT claim_amount::DOUBLE, (whole - past) / past
        FROM policies JOIN claims USING (customer_id, vehicle_id)
        JOIN days ON tenure IS NOT DISTINCT FROM tenure_years
        WHERE claim_amount > 0 AND {IN_COVER_PREDICATE} AND claim_date <= '2026-02-28'
    """
    (row,) = (
        row for row in sample["claim_cost_at_risk"].to_pylist() if row["scope"] == "all"
    )
    assert_compound_poisson(
        row, run_sql(amount_rates_sql, sample_dir).to_pandas().values, unit=100
    )


def test_segments_have_low_inertia_and_are_independent_of_partitioning(spark, fitted):
    data_dir, results = fitted
    customers = results["customer_risk_segments"].to_pandas()
    log_features = np.log1p(customers[list(MEASURES)].astype(float).clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers.segment_id).mean()
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment_id).mean() > 0.99
    assert distances.min(axis=1).sum() < 0.4 * (points.values**2).sum()
    rerun = segment_customers(
        *(table.repartition(3) for table in read_book(spark, data_dir))
    )
    assert_same_table(rerun.toArrow(), results["customer_risk_segments"])


def test_every_claim_is_ranked_once_by_anomaly_score(fitted):
    data_dir, results = fitted
    scored = results["claim_anomaly_scores"]
    assert_same_table(
        scored.select(range(6)), run_sql("SELECT * EXCLUDE note FROM claims", data_dir)
    )
    ranked = scored.to_pandas().sort_values("review_rank")
    assert list(ranked.review_rank) == list(range(1, len(ranked) + 1))
    assert ranked.anomaly_score.is_monotonic_decreasing


def test_anomaly_scores_match_brute_force_reference(spark, awkward_dir):
    enriched_sql = """
        SELECT c.*, p.customer_id IS NOT NULL AS booked, start_date, end_date, segment
        FROM claims c
        LEFT JOIN policies p USING (customer_id, vehicle_id)
        LEFT JOIN vehicles v ON v.vehicle_id = c.vehicle_id
        LEFT JOIN vehicle_models USING (model_id)
    """
    claims = [
        SimpleNamespace(**row) for row in run_sql(enriched_sql, awkward_dir).to_pylist()
    ]
    claim_key = attrgetter(
        *POLICY_KEY, "claim_date", "claim_amount", "claim_type", "reported_at"
    )
    bands = {claim_key(claim): _compute_signal_bands(claim, claims) for claim in claims}
    peers = defaultdict(list)
    for claim in claims:
        peers[claim.claim_type, claim.segment].append(bands[claim_key(claim)])

    for row in modelling.claim_anomaly_scores(spark, awkward_dir).collect():
        for signal, claim_band in bands[claim_key(row)].items():
            band_counts = Counter(
                peer[signal] for peer in peers[row.claim_type, row.segment]
            )
            if signal == "timing":
                tail_count = sum(
                    count
                    for count in band_counts.values()
                    if count <= band_counts[claim_band]
                )
            else:
                tail_count = sum(
                    count for band, count in band_counts.items() if band >= claim_band
                )
            assert row[f"{signal}_score"] == approx(
                math.log(band_counts.total() / tail_count)
            )


def test_anomaly_scoring_scans_claims_at_most_three_times(spark, awkward_dir):
    policies, claims, register = read_book_and_register(spark, awkward_dir)
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    score_anomalies(
        policies, claims.where(count_row.asNondeterministic()()), register
    ).collect()
    assert rows_read.value <= 3 * claims.count()


def _compute_signal_bands(claim, claims):
    day = claim.claim_date

    def to_log_band(value, bands_per_doubling):
        return (
            math.floor(math.log2(value) * bands_per_doubling)
            if value and value >= 1
            else 0
        )

    def count_claims_within(days, *extra_key_fields):
        key = attrgetter(*POLICY_KEY, *extra_key_fields)
        if day is None or None in key(claim):
            return 0
        matching_dates = (
            other.claim_date for other in claims if key(other) == key(claim)
        )
        return sum(abs((other - day).days) <= days for other in matching_dates if other)

    if not claim.booked:
        timing = "no policy"
    elif None in (day, claim.start_date, claim.end_date):
        timing = "undated"
    elif not claim.start_date <= day < claim.end_date:
        timing = "before" if day < claim.start_date else "after"
    else:
        timing = bisect_right((30, 365), (day - claim.start_date).days)
    delay = (claim.reported_at.date() - day).days if day else 0
    return {
        "size": to_log_band(claim.claim_amount, 8),
        "timing": timing,
        "delay": to_log_band(delay, 1) if delay >= 0 else math.inf,
        "burst": to_log_band(count_claims_within(30), 4),
        "repeat": to_log_band(count_claims_within(7, "claim_amount"), 4),
    }


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    def make_claim(policy_id, day=100, amount=5_000, delay=2):
        claim_date = date(2024, 1, 1) + timedelta(day)
        return (
            policy_id,
            policy_id,
            claim_date,
            amount,
            2,
            f"{claim_date + timedelta(delay)} 09:00",
        )

    anomalies = [
        make_claim(1, amount=900_000),
        make_claim(2, day=-3),
        make_claim(3, delay=400),
        *(make_claim(4, day=100 + 9 * i) for i in range(3)),
    ]
    policies = [(n, n, 1, None, "2024-01-01", "2025-01-01") for n in range(300)]
    register = vehicle_register(
        make_df(spark, "vehicles", [(n, n, 1) for n in range(300)]),
        make_df(spark, "vehicle_models", [(1, "Maker", "One", "van")]),
    )
    claims = make_df(spark, "claims", [*anomalies, *map(make_claim, range(10, 300))])
    scored = score_anomalies(make_df(spark, "policies", policies), claims, register)
    reasons = set(
        collect_sorted(scored.where("review_rank <= 7"), "customer_id", "main_reason")
    )
    assert reasons == {
        (1, "size"),
        (2, "timing"),
        (3, "delay"),
        (4, "burst"),
        (10, None),
    }


def test_models_return_empty_or_zero_results_for_empty_book(spark, input_dir):
    results = run_models(spark, append_input_files(input_dir, **empty_book()))
    assert (
        results.pop("monthly_claim_forecast")["forecast_cost"].to_pylist() == [0] * 24
    )
    book_totals = results.pop("claim_cost_at_risk").to_pandas().values.tolist()
    assert book_totals == [["all", 0, 0, 0, 0, 0]]
    assert not any(result.num_rows for result in results.values())


def test_models_return_finite_results_for_tiny_book(spark, input_dir):
    vehicles = [
        (n, n, n % 2, "2023-01-01", f"area {n % 3}", 9_000) for n in range(1, 7)
    ]
    models = [(0, "Maker", "One", "van", 900_000), (1, "Maker", "Two", "suv", 700_000)]
    append_input_files(input_dir, policies=SAMPLE_POLICIES, claims=SAMPLE_CLAIMS)
    results = run_models(
        spark, append_input_files(input_dir, vehicles=vehicles, vehicle_models=models)
    )
    assert_balanced(results["rating_relativities"])
    for name, result in results.items():
        assert np.isfinite(result.columns[-1].to_numpy()).all(), name
