"""Rank claims for review by their anomaly score within a peer group.

A claim's peers have the same claim type and vehicle segment. Each signal's score is the negative
log of the fraction of peers that are at least as extreme: 0 is typical, and 4.6 is one in a
hundred. This common scale allows the scores to be summed without labels or tuned weights.

* ``size``: the claim amount is high.
* ``timing``: the claim date is in a rare coverage stage or outside coverage, or no policy matches.
* ``delay``: the claim was reported long after the loss date, or before it.
* ``burst``: the policy has many claims in the surrounding weeks.
* ``repeat``: the same amount was claimed on the policy several times within a week.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.distributed.joins import lookup_join, salted_join
from coverbook.distributed.ordering import with_row_number
from coverbook.distributed.scratch import materialize
from coverbook.operators.quality import (
    DUPLICATE_WINDOW_DAYS,
    uncovered_reason,
    cover_periods,
)
from coverbook.sources.register import VEHICLE_KEY
from coverbook.sources.schemas import POLICY_KEY

SIGNALS = ("size", "timing", "delay", "burst", "repeat")
BURST_WINDOW_DAYS = 30
# Stage boundaries for the timing signal, in days since coverage started.
TIMING_STAGES = (30, 365)

_POLICY_DAY_KEY = [*POLICY_KEY, "claim_date"]
_BILL_KEY = [*_POLICY_DAY_KEY, "claim_amount"]
_CLAIM_COLUMNS = [*_BILL_KEY, "claim_type", "reported_at"]
_BASELINE_BAND = 0
_INVALID_BAND = 1_000


def score_anomalies(
    policies: DataFrame, claims: DataFrame, register: DataFrame
) -> DataFrame:
    """Return each claim with its per-signal scores, total score, top signal and review rank."""
    banded = materialize(_with_signal_bands(policies, claims, register))
    scores = {signal: F.col(f"{signal}_scores")[F.col(signal)] for signal in SIGNALS}
    top_signal = F.greatest(
        *(
            F.struct(s.alias("score"), F.lit(name).alias("signal"))
            for name, s in scores.items()
        )
    )
    scored = lookup_join(
        banded, materialize(_compute_band_scores(banded)), ["peers"]
    ).select(
        *_CLAIM_COLUMNS,
        "peers.segment",
        *(score.alias(f"{signal}_score") for signal, score in scores.items()),
        sum(scores.values()).alias("anomaly_score"),
        F.when(top_signal["score"] > 0, top_signal["signal"]).alias("main_reason"),
    )
    sort_keys = [-F.col("anomaly_score"), *POLICY_KEY, F.xxhash64(*_CLAIM_COLUMNS)]
    return with_row_number(scored, sort_keys, "review_rank")


def _with_signal_bands(
    policies: DataFrame, claims: DataFrame, register: DataFrame
) -> DataFrame:
    """Return each claim with its ``peers`` group key and an integer band for each signal."""
    base_claims = claims.select(*_CLAIM_COLUMNS)
    features = _build_bill_features(policies, base_claims, register)
    enriched = salted_join(
        base_claims.withColumn("bill", F.struct(*_BILL_KEY)), features, ["bill"]
    )

    cover_day = F.datediff("claim_date", "start_date")
    delay = F.datediff("reported_at", "claim_date")
    stage = sum((cover_day >= start).cast("int") for start in TIMING_STAGES)
    bands = {
        "size": _log_band(F.col("claim_amount"), per_doubling=8),
        "timing": F.hash(F.coalesce(uncovered_reason(), stage.cast("string"))),
        "delay": F.when(delay < 0, _INVALID_BAND).otherwise(
            _log_band(delay, per_doubling=1)
        ),
        "burst": _log_band(F.col("burst"), per_doubling=4),
        "repeat": _log_band(F.col("repeat"), per_doubling=4),
    }
    peers = F.struct("claim_type", "segment").alias("peers")
    return enriched.select(
        *_CLAIM_COLUMNS, peers, *(bands[name].alias(name) for name in SIGNALS)
    )


def _build_bill_features(
    policies: DataFrame, claims: DataFrame, register: DataFrame
) -> DataFrame:
    """Return the coverage period, segment and windowed claim counts for each distinct ``bill``.

    Window inputs are pre-aggregated to one row per day. Struct join keys make the joins null-safe.
    """
    bills = materialize(claims.groupBy(*_BILL_KEY).count())
    daily_counts = (
        bills.groupBy(*_POLICY_DAY_KEY)
        .agg(F.sum("count").alias("count"))
        .withColumn("burst", _count_similar_claims(POLICY_KEY, BURST_WINDOW_DAYS))
        .join(cover_periods(policies), POLICY_KEY, "left")
    )
    segments = register.select(*VEHICLE_KEY, "segment")
    day_key = F.struct(*_POLICY_DAY_KEY).alias("day")
    daily_features = salted_join(
        daily_counts, segments, VEHICLE_KEY, "left", sample_from=bills
    ).select(day_key, "burst", "segment", "start_date", "end_date", "booked")
    repeat_count = _count_similar_claims(
        [*POLICY_KEY, "claim_amount"], DUPLICATE_WINDOW_DAYS
    )
    bill_repeats = bills.select(
        F.struct(*_BILL_KEY).alias("bill"), day_key, repeat_count.alias("repeat")
    )
    return salted_join(
        bill_repeats, daily_features, ["day"], sample_from=bills.select(day_key)
    ).drop("day")


def _count_similar_claims(keys: Sequence[str], days: int) -> Column:
    """Count claims with the same ``keys`` within +/- ``days``; null if a key or date is null."""
    window = Window.partitionBy(*keys).orderBy(F.unix_date("claim_date"))
    all_non_null = reduce(
        and_, (F.col(name).isNotNull() for name in (*keys, "claim_date"))
    )
    return F.when(all_non_null, F.sum("count").over(window.rangeBetween(-days, days)))


def _log_band(value: Column, per_doubling: int) -> Column:
    band = F.floor(F.log2(value) * per_doubling).cast("int")
    return F.when(value >= 1, band).otherwise(_BASELINE_BAND)


def _compute_band_scores(banded: DataFrame) -> DataFrame:
    """Return one row per peer group, with a band-to-score map for each signal."""
    histogram = (
        banded.unpivot("peers", list(SIGNALS), "signal", "band")
        .groupBy("peers", "signal", "band")
        .agg(F.count("*").alias("claims"))
    )
    window = Window.partitionBy("peers", "signal")
    # Timing bands are categorical, so the rarest is most anomalous. Otherwise the highest band is.
    sort_key = F.when(F.col("signal") == "timing", F.col("claims")).otherwise(
        -F.col("band")
    )
    score = F.log(
        F.sum("claims").over(window) / F.sum("claims").over(window.orderBy(sort_key))
    )

    def build_score_map(signal: str) -> Column:
        entry = F.when(F.col("signal") == signal, F.struct("band", "score"))
        return F.map_from_entries(F.collect_list(entry)).alias(f"{signal}_scores")

    return (
        histogram.withColumn("score", score)
        .groupBy("peers")
        .agg(*map(build_score_map, SIGNALS))
    )
