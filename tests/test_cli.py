"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from coverbook import cli
from coverbook.jobs.reports import read_reports
from coverbook.plans.catalog import named_queries
from coverbook.sources.outputs import StoredTable
from coverbook.sources.tables import table_path
from tests.books import SAMPLE_CLAIMS, SAMPLE_POLICIES
from tests.helpers import append_input_files, collect_sorted


@pytest.fixture
def run(spark, input_dir, output_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    append_input_files(input_dir, policies=SAMPLE_POLICIES, claims=SAMPLE_CLAIMS)
    return lambda *args: cli.main([*args, "--input", input_dir, "--output", output_dir])


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(named_queries())


def test_query_prints_and_writes_result(spark, run, output_dir, capsys):
    assert run("query", "written_premium") == 0
    assert "1300.00" in capsys.readouterr().out
    assert collect_sorted(StoredTable(spark, output_dir).read()) == [(1_400, 1_300)]


def test_job_accepts_valuation_date(spark, run, output_dir):
    assert run("job", "policy-ledger", "--as-of", "2024-01-11") == 0
    assert collect_sorted(StoredTable(spark, output_dir).read())[0][-1] == 10


def test_prints_current_and_superseded_version_paths(spark, run, output_dir, capsys):
    for _ in range(3):
        assert run("job", "policy-ledger") == 0
    status, current_path = capsys.readouterr().out.splitlines()[-1].split("\t")
    assert (status, spark.read.parquet(current_path).count()) == (
        "current",
        len(SAMPLE_POLICIES),
    )
    assert cli.main(["versions", "--output", output_dir]) == 0
    oldest_path = min(Path(output_dir).iterdir())
    assert (
        capsys.readouterr().out
        == f"current\t{current_path}\nsuperseded\t{oldest_path}\n"
    )


def test_plan_job_accepts_json_assumptions(spark, run, input_dir, output_dir):
    append_input_files(input_dir, vehicles=[(1, 1), (2, 2)])
    rule = {
        "claim_type": 2,
        "cohort": {"tenures": [5]},
        "fraction": 1,
        "salt": "s",
        "amount": 0.3,
    }
    assumptions = {
        "--product": {"tenures": [2, 5], "annual_rate": 9.99},
        "--plan": {"tenure_shares": [0.5, 0.5], "first_day": "2030-01-01"},
        "--rules": [rule | {"window": ["2031-05-01", "2031-05-31"]}],
    }
    options = (f"{option}={json.dumps(value)}" for option, value in assumptions.items())
    assert run("job", "plan-reports", *options) == 0
    reports = set(collect_sorted(read_reports(spark, f"{output_dir}/reports")))
    assert {
        ("written_premium", "all", 69.93),
        ("monthly_claim_cost", "2031-05", 0.3),
    } < reports


def test_stream_runs_to_end_of_input(run, capsys):
    assert run("stream", "daily-close", "--end-of-input") == 0
    assert "2026-07-15" in capsys.readouterr().out


def test_schema_mismatch_is_reported_as_error(spark, run, input_dir, capsys):
    spark.range(1).write.parquet(table_path(input_dir, "vehicles"))
    assert run("job", "plan-book") == 1
    assert "vehicle_id should be bigint" in capsys.readouterr().err
