"""Tests for batch job outputs, failure recovery and reruns."""

from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from coverbook.distributed import joins
from coverbook.jobs import closing, intake, planning, publishing, reports, upkeep
from coverbook.plans.catalog import query_sql
from coverbook.sources.outputs import VersionedOutput, StoredTable
from coverbook.sources.schemas import SCHEMAS, SchemaMismatchError, enforce_schema
from coverbook.sources.tables import table_path
from tests.books import SAMPLE_CLAIMS, SAMPLE_POLICIES, awkward_book
from tests.helpers import (
    arrow_table,
    assert_same_table,
    append_input_files,
    split_into_chunks,
    get_physical_plan,
    collect_sorted,
    run_sql,
    corrupt_file,
    stop_before_publishing,
)

SQL, BOOK = query_sql(), awkward_book()


def stored(spark, output_dir, table):
    return spark.read.parquet(f"{VersionedOutput(spark, output_dir).folder()}/{table}")


def test_reports_are_published_atomically_as_separate_tables(
    spark, input_dir, output_dir
):
    append_input_files(input_dir, policies=SAMPLE_POLICIES, claims=SAMPLE_CLAIMS)
    initial_rows = collect_sorted(
        reports.run_portfolio_reports(spark, input_dir, output_dir)
    )
    with stop_before_publishing(output_dir):
        reports.run_portfolio_reports(
            spark, input_dir, output_dir, 2025, date(2026, 3, 1)
        )
    assert collect_sorted(reports.read_reports(spark, output_dir)) == initial_rows

    rerun_df = reports.run_portfolio_reports(
        spark, input_dir, output_dir, 2025, date(2026, 3, 1)
    )
    assert (
        len(list(Path(VersionedOutput(spark, output_dir).folder()).glob("report=*")))
        == 12
    )
    assert collect_sorted(stored(spark, output_dir, "report=written_premium")) == [
        ("all", 100)
    ]
    earned_premium = rerun_df.filter("report = 'earned_premium'").first().value
    assert earned_premium == pytest.approx((3_221 + 6) * 100 / 365)


def test_schema_mismatch_fails_job_before_writing(spark, input_dir, output_dir):
    append_input_files(input_dir, policies=SAMPLE_POLICIES)
    spark.range(1).write.parquet(table_path(input_dir, "claims"))
    with pytest.raises(SchemaMismatchError):
        reports.run_portfolio_reports(spark, input_dir, output_dir)
    assert not Path(output_dir).exists()


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (publishing.publish_policy_ledger, "policies", "premium"),
        (publishing.publish_claim_ledger, "claims", "claim_date"),
        (reports.run_portfolio_reports, "claims", "vehicle_id"),
        (intake.take_in_orders, "policy_orders", "received_at"),
        (intake.take_in_claim_feeds, "term_claim_feed", "claim_date"),
        (intake.take_in_claim_feeds, "defect_claim_feed", "claim_amount"),
        (upkeep.merge_policy_changes, "policy_changes", "cancelled"),
        (upkeep.refresh_monthly_claim_cost, "claims", "claim_amount"),
    ],
)
def test_schema_drift_in_one_file_fails_job(
    spark, input_dir, output_dir, job, table, column
):
    table_dir = table_path(append_input_files(input_dir, **BOOK), table)
    drifted_table = arrow_table(SCHEMAS[table], BOOK[table][:1]).rename_columns(
        {column: "renamed"}
    )
    pq.write_table(drifted_table, f"{table_dir}/part-9999.parquet")
    with pytest.raises(
        SchemaMismatchError, match=f"^{table}: {column} is missing in .*9999[^;]*$"
    ):
        job(spark, input_dir, output_dir)
    assert not Path(output_dir).exists()


def test_type_mismatch_in_one_file_fails_job(spark, input_dir, output_dir):
    table_dir = table_path(
        append_input_files(input_dir, policies=SAMPLE_POLICIES), "policies"
    )
    drifted_table = arrow_table(SCHEMAS["policies"], SAMPLE_POLICIES[:1]).set_column(
        6, "premium", [[1.5]]
    )
    pq.write_table(drifted_table, f"{table_dir}/part-9999.parquet")
    with pytest.raises(SchemaMismatchError, match="type of a column"):
        publishing.publish_policy_ledger(spark, input_dir, output_dir)


@pytest.mark.parametrize(
    "job",
    [
        planning.build_policy_book,
        planning.build_rule_claims,
        publishing.publish_policy_ledger,
        publishing.publish_claim_ledger,
        publishing.publish_policy_history,
        publishing.publish_policy_months,
    ],
)
def test_rerun_replaces_table(spark, tmp_path, output_dir, job):
    initial_rows = collect_sorted(
        job(spark, append_input_files(tmp_path / "large", **BOOK), output_dir)
    )
    rerun_rows = collect_sorted(
        job(
            spark,
            append_input_files(tmp_path / "small", **awkward_book(100)),
            output_dir,
        )
    )
    assert len(rerun_rows) < len(initial_rows)
    assert collect_sorted(StoredTable(spark, output_dir).read()) == rerun_rows


def test_latest_claim_csv_export_round_trips(spark, tmp_path, input_dir, output_dir):
    export_dir = str(tmp_path / "csv")
    publishing.export_claim_csv(
        spark, append_input_files(input_dir, claims=SAMPLE_CLAIMS), export_dir
    )
    publishing.export_claim_csv(
        spark, append_input_files(input_dir, claims=BOOK["claims"]), export_dir
    )
    imported_df = publishing.import_claim_csv(
        spark, VersionedOutput(spark, export_dir).folder(), output_dir
    )
    assert_same_table(imported_df.toArrow(), run_sql("FROM claims", input_dir))


def test_order_intake_deduplicates_policies_and_quarantines_rejects(
    spark, input_dir, output_dir
):
    orders = [
        (1, 50, 50, 1, "2024-01-01", "2024-01-02 10:00"),
        (2, 50, 50, 2, " 2024-01-05", "2024-01-06 10:00"),
        (2, 50, 50, 2, " 2024-01-05", "2024-01-06 10:00"),
        (3, 50, 50, 2, "5 January", "2024-01-07 10:00"),
        (4, 1, 1, 1, "2024-01-01", "2024-01-02 10:00"),
    ]
    append_input_files(input_dir, policies=SAMPLE_POLICIES, policy_orders=orders)
    with stop_before_publishing(output_dir):
        intake.take_in_orders(spark, input_dir, output_dir)
    intake.take_in_orders(spark, input_dir, output_dir)

    issued_df = stored(spark, output_dir, "policies")
    assert issued_df.schema == SCHEMAS["policies"]
    expected_dates = date(2024, 1, 5), date(2025, 1, 4), date(2027, 1, 4)
    assert collect_sorted(issued_df) == [(50, 50, 2, *expected_dates, 200)]
    quarantine_df = stored(spark, output_dir, "quarantine")
    assert collect_sorted(quarantine_df, "order_id", "purchase_date", "status") == [
        (1, "2024-01-01", "superseded"),
        (3, "5 January", "bad_date"),
        (4, "2024-01-01", "already_booked"),
    ]


def test_feed_intake_accepts_or_quarantines_each_row_once(spark, input_dir, output_dir):
    received_at = "2025-08-01 10:00"
    append_input_files(
        input_dir,
        policies=SAMPLE_POLICIES,
        defect_claim_feed=[(3, 3, 500, "2025-07-07", 1, received_at)] * 2,
        term_claim_feed=[
            (3, 3, "07/07/2025", 9.5, 2, received_at),
            (8, 8, "2025-07-07", 1, 2, received_at),
        ],
    )
    with stop_before_publishing(output_dir):
        intake.take_in_claim_feeds(spark, input_dir, output_dir)
    intake.take_in_claim_feeds(spark, input_dir, output_dir)

    accepted_df = enforce_schema(stored(spark, output_dir, "claims"), "claims")
    assert (
        collect_sorted(accepted_df, "claim_date", "claim_amount")
        == [(date(2025, 7, 7), 500)] * 2
    )
    assert collect_sorted(
        stored(spark, output_dir, "quarantine"), "raw_claim_date", "status"
    ) == [
        ("07/07/2025", "bad_date"),
        ("2025-07-07", "no_policy"),
    ]


def test_change_merge_is_order_independent_and_idempotent(
    spark, tmp_path, input_dir, output_dir
):
    first_batch_dir, second_batch_dir = (
        append_input_files(
            tmp_path / f"day{day}", policies=BOOK["policies"], policy_changes=changes
        )
        for day, changes in enumerate(split_into_chunks(BOOK["policy_changes"], 2))
    )
    upkeep.merge_policy_changes(spark, first_batch_dir, output_dir)
    initial_rows = collect_sorted(upkeep.get_policy_table(spark, output_dir).read())
    with stop_before_publishing(output_dir):
        upkeep.merge_policy_changes(spark, second_batch_dir, output_dir)
    assert (
        collect_sorted(upkeep.get_policy_table(spark, output_dir).read())
        == initial_rows
    )

    upkeep.merge_policy_changes(spark, second_batch_dir, output_dir)
    merged_df = upkeep.merge_policy_changes(spark, first_batch_dir, output_dir)
    expected = run_sql(
        SQL["policy_change_merge"], append_input_files(input_dir, **BOOK)
    )
    assert_same_table(merged_df.toArrow(), expected)


def test_merge_writes_base_once_then_appends_only_latest_changes(spark, tmp_path):
    output_dir = str(tmp_path / "book")
    policy_table = upkeep.get_policy_table(spark, tmp_path / "book")
    upkeep.merge_policy_changes(
        spark, append_input_files(tmp_path / "first", **BOOK), output_dir
    )
    (base_version,) = policy_table.current()
    assert len(list(Path(output_dir).iterdir())) == 1

    changes = [(9_000 + day, 0, 0, f"2030-01-0{day}", False, day) for day in (2, 3, 1)]
    next_batch_dir = append_input_files(tmp_path / "later", policy_changes=changes)
    merged_df = upkeep.merge_policy_changes(spark, next_batch_dir, output_dir)
    assert (
        policy_table.current()[0] == base_version
        and spark.read.parquet(policy_table.folder()).count() == 1
    )
    assert collect_sorted(
        merged_df.filter("last_change_id >= 9000"), "tenure_years"
    ) == [(3,)]
    assert "SortMergeJoin" not in get_physical_plan(merged_df)


def test_refresh_resumes_without_claims_from_applied_loads(spark, tmp_path, output_dir):
    all_claims_dir = append_input_files(tmp_path / "all", claims=BOOK["claims"])
    with stop_before_publishing(f"{output_dir}/0", after=2):
        upkeep.refresh_monthly_claim_cost(spark, all_claims_dir, output_dir)
    output = VersionedOutput(spark, output_dir)
    assert output.notes()["loads"] == [2023, 2024]

    recent_claims = [claim for claim in BOOK["claims"] if claim[5].year >= 2024]
    upkeep.refresh_monthly_claim_cost(
        spark, append_input_files(tmp_path / "new", claims=recent_claims), output_dir
    )
    published_versions = output.current()
    refreshed_df = upkeep.refresh_monthly_claim_cost(spark, all_claims_dir, output_dir)
    assert output.current() == published_versions
    assert_same_table(
        refreshed_df.toArrow(),
        run_sql(SQL["monthly_claim_cost_refresh"], all_claims_dir),
    )


def test_refresh_backfills_missed_load(spark, tmp_path, input_dir, output_dir):
    recent_claims = [claim for claim in BOOK["claims"] if claim[5].year >= 2025]
    upkeep.refresh_monthly_claim_cost(
        spark, append_input_files(tmp_path / "new", claims=recent_claims), output_dir
    )
    append_input_files(input_dir, claims=BOOK["claims"])
    refreshed_df = upkeep.refresh_monthly_claim_cost(spark, input_dir, output_dir)
    assert_same_table(
        refreshed_df.toArrow(), run_sql(SQL["monthly_claim_cost_refresh"], input_dir)
    )


def test_refresh_reads_only_new_files_when_load_grows(spark, tmp_path, output_dir):
    source_dir = tmp_path / "claims in"
    for chunk in split_into_chunks(
        sorted(BOOK["claims"], key=lambda claim: claim[5]), 3
    ):
        append_input_files(source_dir, claims=chunk)
        refreshed_df = upkeep.refresh_monthly_claim_cost(
            spark, str(source_dir), output_dir
        )
        for file in source_dir.glob("*/*.parquet"):
            corrupt_file(file)
    all_claims_dir = append_input_files(tmp_path / "all", claims=BOOK["claims"])
    assert_same_table(
        refreshed_df.toArrow(),
        run_sql(SQL["monthly_claim_cost_refresh"], all_claims_dir),
    )
    output_paths = sorted(Path(output_dir).rglob("*"))
    upkeep.refresh_monthly_claim_cost(spark, str(source_dir), output_dir)
    assert sorted(Path(output_dir).rglob("*")) == output_paths


def test_refresh_rejects_partial_replay_of_applied_load(spark, tmp_path, output_dir):
    def run_refresh(dir_name, claims):
        source_dir = append_input_files(tmp_path / dir_name, claims=claims)
        upkeep.refresh_monthly_claim_cost(spark, source_dir, output_dir)

    run_refresh("whole", SAMPLE_CLAIMS)
    with pytest.raises(ValueError, match="2026 must be offered whole"):
        run_refresh("part", SAMPLE_CLAIMS[:3])


def test_close_uses_point_in_time_data_and_preserves_other_periods(
    spark, input_dir, output_dir
):
    before_cutoff = "2026-02-28 23:59:59"
    after_cutoff = "2026-03-01 00:00"
    append_input_files(
        input_dir,
        policies=SAMPLE_POLICIES[:3],
        policy_orders=[
            (1, 50, 50, 1, "2025-01-01", before_cutoff),
            (2, 50, 50, 2, "2025-01-01", after_cutoff),
            (3, 51, 51, 9, "2025-01-01", before_cutoff),
            (4, 52, 52, 1, "2026-03-01", before_cutoff),
        ],
        policy_changes=[(1, 2, 2, before_cutoff, True), (2, 3, 3, after_cutoff, True)],
        claims=[
            (3, 3, None, 70, 1, before_cutoff),
            (2, 2, None, 5, 1, before_cutoff),
            SAMPLE_CLAIMS[2],
        ],
        defect_claim_feed=[
            (3, 3, 70, "2025-07-07", 1, before_cutoff),
            (1, 1, 9, None, 1, after_cutoff),
        ],
        term_claim_feed=[(50, 50, "soon", 9, 2, before_cutoff)],
    )
    prior_period_rows = collect_sorted(
        closing.close_books(spark, input_dir, output_dir, date(2024, 1, 1))
    )
    with stop_before_publishing(output_dir):
        closing.close_books(spark, input_dir, output_dir)
    report_df = closing.close_books(spark, input_dir, output_dir)

    # The new policy has earned premium for 58 of 365 days, and the third policy for 236 of 1,095.
    assert collect_sorted(report_df.drop("earned_loss_ratio")) == [
        (1, 2, 0, 200, Decimal("115.89"), Decimal("84.11"), 0, 10_000),
        (3, 1, 2, 300, Decimal("64.65"), Decimal("235.35"), 140, 0),
    ]
    read_close_table = partial(stored, spark, f"{output_dir}/2026-02-28")
    assert collect_sorted(read_close_table("policies"), "customer_id") == [
        (1,),
        (3,),
        (50,),
    ]
    assert collect_sorted(read_close_table("claims"), "feed", "claim_amount") == [
        (None, 70),
        ("defect", 70),
    ]
    assert collect_sorted(
        read_close_table("rejected_orders"), "order_id", "status"
    ) == [(3, "bad_tenure")]
    rejected_claims = collect_sorted(
        read_close_table("rejected_claims"), "customer_id", "status"
    )
    assert rejected_claims == [(2, "no_policy"), (50, "bad_date")]
    assert (
        collect_sorted(stored(spark, f"{output_dir}/2024-01-01", "report"))
        == prior_period_rows
    )
    assert prior_period_rows == [(1, 1, 0, 100, 0, 100, 0, None, 10_000)]


def test_close_writes_policies_once_and_scans_them_once_for_all_claims(
    spark, input_dir, output_dir, monkeypatch
):
    """The claims table and the claim feed are each skewed on a different policy key."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    append_input_files(
        input_dir,
        policies=SAMPLE_POLICIES[:3],
        policy_orders=[],
        policy_changes=[],
        claims=[(1, 1, "2025-07-07", 5, 1, "2025-08-01")] * 100,
        defect_claim_feed=[(2, 2, 7, "2025-07-07", 1, "2025-08-01")] * 60,
        term_claim_feed=[],
    )
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    report_df = closing.close_books(session, input_dir, output_dir)

    assert sum(row.claim_cost for row in report_df.collect()) == 920
    assert sum("premium" in df.columns for df in written_dfs) == 1
    key_scan = "ReadSchema: struct<customer_id:bigint,vehicle_id:bigint>"
    assert sum(get_physical_plan(df).count(key_scan) for df in written_dfs) == 1


def test_close_handles_null_keys_and_duplicate_rows(
    spark, input_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    day = "2025-07-07"
    append_input_files(
        input_dir,
        policies=[(1, 1, 1), (1, 1, 1), (2, None, 2), (3, 3)],
        policy_orders=[(1, None, 50, 1, day, day)] * 2,
        policy_changes=[],
        claims=[(1, 1, day, 5, 1, day), *[(2, None, day, 5, 1, day)] * 30],
        defect_claim_feed=[(None, None, 7, day, 1, day)] * 25
        + [(3, 3, 7, day, 1, day)] * 40,
        term_claim_feed=[
            (3, 3, None, 9, 2, day),
            (3, 3, "", 9, 2, day),
            (3, 3, day, None, 2, day),
        ],
    )
    report_df = closing.close_books(spark, input_dir, output_dir)

    # A duplicate policy fans out the join: its claim is stored twice, and each policy row counts both.
    totals = collect_sorted(
        report_df, "tenure_years", "policy_count", "claim_count", "claim_cost"
    )
    assert totals == [(None, 1, 40, 280), (1, 2, 4, 20), (2, 1, 0, 0)]
    read_close_table = partial(stored, spark, f"{output_dir}/2026-02-28")
    assert collect_sorted(
        read_close_table("rejected_orders"), "order_id", "status"
    ) == [(1, "missing_key")]
    rejection_counts = dict(
        collect_sorted(read_close_table("rejected_claims").groupBy("status").count())
    )
    assert rejection_counts == {
        "bad_amount": 1,
        "bad_date": 2,
        "missing_key": 25,
        "no_policy": 30,
    }


def test_close_interrupted_after_writing_policies_publishes_nothing(
    spark, input_dir, output_dir, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(closing, "closing_report", raise_interrupted)
    with pytest.raises(InterruptedError):
        closing.close_books(spark, append_input_files(input_dir, **BOOK), output_dir)
    assert VersionedOutput(spark, f"{output_dir}/2026-02-28").current() == []
