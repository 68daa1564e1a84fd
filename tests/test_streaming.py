"""Tests for the streaming jobs with out-of-order batches, restarts and replays."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from coverbook.plans.catalog import query_sql
from coverbook.sources import keyed, outputs
from coverbook.streaming.amendments import ClaimThenCancel, LatestTerms
from coverbook.streaming.book_position import LossRatioByTenure, PotentialLiability
from coverbook.streaming.claim_totals import (
    STATE_PARTITIONS,
    MonthlyClaimCost,
    WeeklyClaimLoad,
)
from coverbook.streaming.daily_close import DailyClaimClose
from coverbook.streaming.orders import WrittenPremium
from tests.books import SAMPLE_CLAIMS, SAMPLE_POLICIES, awkward_book
from tests.helpers import (
    assert_same_table,
    append_input_files,
    split_into_chunks,
    collect_sorted,
    run_sql,
    corrupt_file,
    stop_before_publishing,
)

SQL = query_sql()
BOOK = awkward_book(hot_share=0.2)
STREAMING_SOURCES = [
    "claims",
    "defect_claim_feed",
    "term_claim_feed",
    "policy_orders",
    "policy_changes",
]


def write_input_batch(input_dir, batch_index):
    """Write one of three input batches.

    The last batch's files are backdated a year to simulate a copy that preserves modification times.
    """
    tables = {
        name: split_into_chunks(BOOK[name], 3)[batch_index]
        for name in STREAMING_SOURCES
    }
    append_input_files(input_dir, days_old=365 * (batch_index == 2), **tables)


def make_reported_claims(*timestamps):
    return [(1, 1, None, 10, 1, reported_at) for reported_at in timestamps]


@pytest.mark.parametrize(
    ("job", "last_table", "query"),
    [
        (MonthlyClaimCost, "months", "stream_monthly_claim_cost"),
        (WeeklyClaimLoad, "windows", "stream_weekly_claim_load"),
        (LossRatioByTenure, "report", "stream_loss_ratio_by_tenure"),
        (PotentialLiability, "report", "stream_potential_liability"),
        (WrittenPremium, "report", "stream_written_premium"),
        (LatestTerms, "terms", "stream_policy_changes"),
        (ClaimThenCancel, "matches", "stream_claim_then_cancel"),
    ],
)
def test_results_are_unaffected_by_restarts_replays_and_backdated_files(
    spark, input_dir, output_dir, monkeypatch, job, last_table, query
):
    class FailAfterPublishJob(job):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise InterruptedError("stopped before Spark noted the batch")

    monkeypatch.setattr(outputs, "MAX_PARTS", 2)
    monkeypatch.setattr(keyed, "ROWS_PER_KEY_RANGE", 200)
    append_input_files(input_dir, policies=BOOK["policies"])
    write_input_batch(input_dir, 0)
    write_input_batch(input_dir, 1)
    with stop_before_publishing(f"{output_dir}/{last_table}/", after=1):
        job(spark, input_dir, output_dir, files_per_batch=1).catch_up()
    with pytest.raises(Exception, match="before Spark noted"):
        FailAfterPublishJob(spark, input_dir, output_dir).catch_up()
    write_input_batch(input_dir, 2)
    result_df = job(spark, input_dir, output_dir).catch_up()
    assert_same_table(result_df.toArrow(), run_sql(SQL[query], input_dir))


def test_running_stream_updates_report_on_new_input(spark, input_dir, output_dir):
    append_input_files(input_dir, policies=SAMPLE_POLICIES, claims=[])
    job = PotentialLiability(spark, input_dir, output_dir)
    streaming_query = job.start(every="100 milliseconds")
    try:
        streaming_query.processAllAvailable()
        assert sum(row.liability for row in job.result().collect()) == 60_000
        append_input_files(input_dir, claims=SAMPLE_CLAIMS)
        streaming_query.processAllAvailable()
        assert sum(row.liability for row in job.result().collect()) == 30_000
    finally:
        streaming_query.stop()


def test_state_partition_count_ignores_session_shuffle_partitions(
    spark, input_dir, output_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    with mock.patch.object(
        session.conf, "set", side_effect=AssertionError("setting changed")
    ):
        WeeklyClaimLoad(
            session, append_input_files(input_dir, claims=SAMPLE_CLAIMS), output_dir
        ).catch_up()
    assert (
        len(list(Path(output_dir).glob("checkpoint/state/0/[0-9]*")))
        == STATE_PARTITIONS
    )
    assert session.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_micro_batch_is_read_once(spark, input_dir, output_dir):
    class RowCountingJob(WrittenPremium):
        def stream(self):
            return super().stream().filter(count_row.asNondeterministic()())

    @F.udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    rows_read = spark.sparkContext.accumulator(0)
    RowCountingJob(
        spark,
        append_input_files(input_dir, policy_orders=BOOK["policy_orders"]),
        output_dir,
    ).catch_up()
    assert rows_read.value == len(BOOK["policy_orders"])


def test_later_batches_do_not_read_policy_table(spark, input_dir, output_dir):
    append_input_files(input_dir, policies=SAMPLE_POLICIES, claims=SAMPLE_CLAIMS[:1])
    LossRatioByTenure(spark, input_dir, output_dir).catch_up()
    corrupt_file(*Path(input_dir).glob("policies.parquet/*"))
    job = LossRatioByTenure(
        spark, append_input_files(input_dir, claims=SAMPLE_CLAIMS[1:]), output_dir
    )
    counts = collect_sorted(job.catch_up(), "tenure_years", "claim_count")
    assert counts == [(1, 1), (2, 0), (3, 1), (4, 2)]


def test_correction_retracts_original_order(spark, input_dir, output_dir):
    original = (1, 5, 5, 1, "2024-01-01", "2024-01-02 10:00")
    correction = (2, 5, 5, 3, "2024-02-01", "2024-02-02 10:00")
    invalid = (3, 5, 5, 9, "2024-03-01", "2024-03-02 10:00")
    for batch in ([original, invalid], [correction], [original, invalid]):
        append_input_files(input_dir, policy_orders=batch)
    job = WrittenPremium(spark, input_dir, output_dir, files_per_batch=1)
    assert collect_sorted(job.catch_up()) == [(date(2024, 2, 1), 3, 1, 300)]
    assert collect_sorted(job.quarantine.read(), "order_id", "status") == [
        (3, "bad_tenure")
    ]


def test_join_matches_late_records_at_both_lookback_boundaries(
    spark, input_dir, output_dir
):
    job = ClaimThenCancel(spark, input_dir, output_dir)
    before_window = "2024-12-31 23:59:59.999999"
    window_start = "2025-01-01 00:00"
    append_input_files(
        input_dir,
        claims=make_reported_claims(before_window, window_start),
        policy_changes=[],
    )
    assert collect_sorted(job.catch_up()) == []
    append_input_files(input_dir, policy_changes=[(7, 1, 1, "2025-01-31 00:00", True)])
    assert collect_sorted(job.catch_up(), "change_id", "claim_count") == [(7, 1)]
    append_input_files(
        input_dir,
        claims=make_reported_claims("2025-01-31 00:00", "2025-01-31 00:00:00.000001"),
    )
    assert collect_sorted(job.catch_up(), "change_id", "claim_count") == [(7, 2)]


def test_day_is_closed_exactly_once_after_seven_day_grace_period(
    spark, input_dir, output_dir
):
    job = DailyClaimClose(spark, input_dir, output_dir)
    append_input_files(
        input_dir,
        claims=make_reported_claims("2025-01-01 12:00", "2025-01-08 23:59:59"),
    )
    assert collect_sorted(job.catch_up()) == []

    append_input_files(
        input_dir, claims=make_reported_claims("2025-01-01 13:00", "2025-01-09 00:00")
    )
    with stop_before_publishing("closed_days"):
        job.catch_up()
    assert collect_sorted(job.catch_up()) == [(date(2025, 1, 1), 2, 20, 0, 0)]

    append_input_files(
        input_dir,
        claims=make_reported_claims(
            "2024-12-30 08:00", "2025-01-01 14:00", "2025-01-08 01:00"
        ),
    )
    assert collect_sorted(job.run_to_end()) == [
        (date(2024, 12, 30), 1, 10, 1, 10),
        (date(2025, 1, 1), 3, 30, 1, 10),
        (date(2025, 1, 8), 2, 20, 0, 0),
        (date(2025, 1, 9), 1, 10, 0, 0),
    ]
    closed_days = collect_sorted(job.closed_days.read())
    assert closed_days == [
        (date(2025, 1, 1), 2, 20),
        (date(2025, 1, 8), 2, 20),
        (date(2025, 1, 9), 1, 10),
    ]

    append_input_files(
        input_dir, claims=make_reported_claims("2025-01-09 05:00", "2025-01-10 05:00")
    )
    job.run_to_end()
    job.run_to_end()
    assert collect_sorted(job.closed_days.read()) == [
        *closed_days,
        (date(2025, 1, 10), 1, 10),
    ]
    assert job.adjustments.read().count() == 3


def test_daily_close_accounts_for_all_claims(spark, input_dir, output_dir):
    for batch_index in range(3):
        write_input_batch(input_dir, batch_index)
        DailyClaimClose(spark, input_dir, output_dir).catch_up()
    daily_totals_df = DailyClaimClose(spark, input_dir, output_dir).run_to_end()
    expected = {}
    for *_, amount, _, reported_at, _ in BOOK["claims"]:
        count, cents = expected.get(reported_at.date(), (0, 0))
        expected[reported_at.date()] = (count + 1, cents + round(100 * (amount or 0)))
    rows = daily_totals_df.collect()
    assert {
        row.report_date: (row.claim_count, row.claim_cost * 100) for row in rows
    } == expected
    assert 0 < sum(row.late_count for row in rows) < len(BOOK["claims"])
