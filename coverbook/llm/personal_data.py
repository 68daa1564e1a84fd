"""Detect and redact personal data (PII) with a weakly supervised classifier.

Regex, gazetteer and context labelers vote on every candidate span in the corpus.
Expectation-maximisation estimates each labeler's reliability from how often they agree (Dawid and
Skene, 1979). The resulting soft labels train the final classifier: naive Bayes over the votes and
the span's lexical features. A name that often follows a title is therefore also detected where all
labelers abstain.

Texts are only scanned, never shuffled, and are processed entirely with column expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.distributed.scratch import temporary_table
from coverbook.llm.arrays import let, prefix_scan
from coverbook.llm.documents import text_or_empty
from coverbook.llm.labelers import PII_KINDS, LABELERS, find_candidate_spans

# Feature hash buckets per PII kind. Each kind has its own range to prevent cross-kind collisions.
FEATURE_BUCKETS = 2**12
# Prior probability that a span with no positive votes is PII, before applying negative votes.
UNSUPPORTED_SPAN_PROBABILITY = 0.05

# Clamp estimates to these ranges. Otherwise a labeler that is never contradicted would appear
# perfect, and a kind with only positive or only negative votes would appear certain.
_RELIABILITY_RANGE = (0.55, 0.99)
_PRIOR_RANGE = (0.25, 0.75)
_FIRST_RELIABILITY, _FIRST_PRIOR = 0.85, 0.5
# Smoothing pseudocount: the weight of each estimate's initial value, in spans.
_SMOOTHING_SPANS = 3
_EM_STEPS = 50


class VotePatternCount(NamedTuple):
    """The number of spans with a given PII kind and vote pattern."""

    kind: int
    votes: Sequence[int]
    spans: int


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's reliability, and each kind's prior probability that a span with votes is PII."""

    reliabilities: list[float]
    priors: list[float]

    @classmethod
    def fit(cls, vote_patterns: Sequence[VotePatternCount]) -> LabelModel:
        """Fit with EM, alternating between soft-labelling spans and re-estimating the parameters."""
        model = cls(
            [_FIRST_RELIABILITY] * len(LABELERS), [_FIRST_PRIOR] * len(PII_KINDS)
        )
        patterns_with_votes = [
            pattern for pattern in vote_patterns if any(pattern.votes)
        ]
        for _ in range(_EM_STEPS):
            reliability_samples, prior_samples = [[] for _ in LABELERS], [
                [] for _ in PII_KINDS
            ]
            for kind, votes, count in patterns_with_votes:
                probability = model._chance(kind, votes)
                prior_samples[kind].append((probability, count))
                for labeler_samples, vote in zip(reliability_samples, votes):
                    if vote:
                        labeler_samples.append(
                            (probability if vote > 0 else 1 - probability, count)
                        )
            model = cls(
                [
                    _smoothed_mean(samples, _FIRST_RELIABILITY, *_RELIABILITY_RANGE)
                    for samples in reliability_samples
                ],
                [
                    _smoothed_mean(samples, _FIRST_PRIOR, *_PRIOR_RANGE)
                    for samples in prior_samples
                ],
            )
        return model

    def log_odds(self, span: Column) -> Column:
        """Return the log-odds that the span is PII, given its votes."""
        weighted_votes = (
            span.votes[i] * _logit(reliability)
            for i, reliability in enumerate(self.reliabilities)
        )
        prior_log_odds = F.lit([_logit(prior) for prior in self.priors])[span.kind]
        has_positive_vote = F.array_contains(span.votes, 1)
        return sum(
            weighted_votes,
            F.when(has_positive_vote, prior_log_odds).otherwise(
                _logit(UNSUPPORTED_SPAN_PROBABILITY)
            ),
        )

    def _chance(self, kind: int, votes: Sequence[int]) -> float:
        vote_log_odds = sum(
            vote * _logit(reliability)
            for vote, reliability in zip(votes, self.reliabilities)
        )
        return 1 / (1 + math.exp(-_logit(self.priors[kind]) - vote_log_odds))


@dataclass(frozen=True)
class SpanClassifier:
    """A label model with an additive log-odds weight for each lexical feature bucket."""

    labels: LabelModel
    weights: list[float]

    def accepts(self, span: Column) -> Column:
        """Return whether the span's predicted probability of being PII exceeds 0.5."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")

        def add_feature_weight(acc: Column, feature: Column) -> Column:
            return (
                acc
                + weights[_bucket(span, feature, len(self.weights) // len(PII_KINDS))]
            )

        return (
            F.aggregate(span.features, self.labels.log_odds(span), add_feature_weight)
            > 0
        )


def train(docs: DataFrame, feature_buckets: int = FEATURE_BUCKETS) -> SpanClassifier:
    """Train a classifier on all candidate spans, keeping the initial parameters if there are none.

    Only aggregates are collected to the driver: one row per combination of kind and votes, and one
    per feature bucket.
    """
    candidates = docs.select(
        F.explode(find_candidate_spans(text_or_empty())).alias("span")
    )
    span = F.col("span")
    with temporary_table(candidates, "candidate-spans") as spans:
        vote_patterns = spans.groupBy("span.kind", "span.votes").count().collect()
        label_model = LabelModel.fit(
            sorted(VotePatternCount(*row) for row in vote_patterns)
        )
        labelled_spans = spans.withColumn(
            "chance", 1 / (1 + F.exp(-label_model.log_odds(span)))
        )
        base_rates = dict(labelled_spans.groupBy("span.kind").avg("chance").collect())
        kind_base_rate = F.lit(
            [base_rates.get(kind, 0.0) for kind in range(len(PII_KINDS))]
        )[span.kind]
        bucket_stats = (
            labelled_spans.withColumn("feature", F.explode(span.features))
            .groupBy(_bucket(span, F.col("feature"), feature_buckets))
            .agg(F.avg("chance"), F.count("*"), F.avg(kind_base_rate))
            .collect()
        )
    weights = [0.0] * len(PII_KINDS) * feature_buckets
    for bucket, probability, count, base_rate in bucket_stats:
        log_odds_ratio = _logit(
            _smoothed_mean([(probability, count)], base_rate)
        ) - _logit(base_rate)
        weights[bucket] = round(log_odds_ratio, 3)
    return SpanClassifier(label_model, weights)


def with_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add the detected PII ``spans`` and a ``redacted`` text with each span replaced by ``[kind]``.

    Each span has ``kind``, ``start`` and ``end`` (code point offsets, end exclusive). Spans are
    sorted in ``PII_KINDS`` order, then by start. Well-formed spans of a base kind are always
    included. The classifier adds spans of other kinds unless they are contained in another span.

    Each row is processed independently and in full, so duplicate rows and null ids are preserved.
    Null text is treated as empty. Existing ``spans`` and ``redacted`` columns are overwritten, and
    all other columns are preserved.
    """
    docs_with_spans = docs.withColumn(
        "spans", _detect_spans(text_or_empty(), classifier)
    )
    return docs_with_spans.withColumn(
        "redacted", _redact_spans(text_or_empty(), F.col("spans"))
    )


def _bucket(span: Column, feature: Column, buckets_per_kind: int) -> Column:
    return span.kind * buckets_per_kind + F.pmod(feature, F.lit(buckets_per_kind))


def _detect_spans(text: Column, classifier: SpanClassifier) -> Column:
    def is_base_kind(span: Column) -> Column:
        return F.lit([kind.base for kind in PII_KINDS])[span.kind]

    def is_accepted(span: Column) -> Column:
        is_well_formed = span.votes[LABELERS.index("format")] > 0
        return F.when(is_base_kind(span), is_well_formed).otherwise(
            classifier.accepts(span)
        )

    def drop_nested_spans(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: is_base_kind(span) | (span.end > max_ends[i])
        )

    def to_sort_key(span: Column) -> Column:
        return F.struct(
            *_fields(span, "start"), -span.end, *_fields(span, "kind", "end")
        )

    def resolve_kind_name(span: Column) -> Column:
        name = F.lit([kind.name for kind in PII_KINDS])[span.kind]
        return F.struct(name.alias("kind"), *_fields(span, "start", "end"))

    accepted = F.sort_array(
        F.transform(F.filter(find_candidate_spans(text), is_accepted), to_sort_key)
    )
    filtered = let(
        accepted,
        lambda spans: let(
            _running_max_end(spans), lambda max_ends: drop_nested_spans(spans, max_ends)
        ),
    )
    by_kind = F.transform(
        filtered, lambda span: F.struct(*_fields(span, "kind", "start", "end"))
    )
    return F.transform(F.sort_array(by_kind), resolve_kind_name)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with ``[kind]`` placeholders.

    Slices a character array because each ``substring`` call would rescan the text from the start.
    """

    def build_redacted_text(
        chars: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def redact_span(span: Column, i: Column) -> Column:
            fragment = F.concat(
                slice_text(max_ends[i], span.start), F.lit("["), span.kind, F.lit("]")
            )
            return F.when(span.start >= max_ends[i], fragment)

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat_ws("", F.transform(sorted_spans, redact_span), suffix)

    def redact_sorted_spans(sorted_spans: Column) -> Column:
        inputs = F.struct(
            F.split(text, "").alias("chars"),
            _running_max_end(sorted_spans).alias("reach"),
        )
        return let(
            inputs,
            lambda bound: build_redacted_text(bound.chars, sorted_spans, bound.reach),
        )

    by_start = F.transform(
        spans, lambda span: F.struct(*_fields(span, "start", "end", "kind"))
    )
    return F.when(
        F.size(spans) > 0, let(F.sort_array(by_start), redact_sorted_spans)
    ).otherwise(text)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans before each span, followed by the overall maximum."""
    ends = F.transform(spans, lambda span: span.end)
    return prefix_scan(F.concat(F.lit([0]), ends), F.greatest)


def _fields(span: Column, *names: str) -> list[Column]:
    return [span[name].alias(name) for name in names]


def _smoothed_mean(
    samples: Sequence[tuple[float, int]],
    prior: float,
    min_value: float = 0.0,
    max_value: float = 1.0,
) -> float:
    """Return the weighted mean of (probability, count) pairs, smoothed toward ``prior`` and clamped."""
    total = (
        sum(probability * count for probability, count in samples)
        + prior * _SMOOTHING_SPANS
    )
    return min(
        max(total / (sum(count for _, count in samples) + _SMOOTHING_SPANS), min_value),
        max_value,
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
