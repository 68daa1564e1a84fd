"""Premium, claim, loss-ratio and liability analytics for vehicle repair cover."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from coverbook.assumptions import plan_from_json, product_from_json, rules_from_json
from coverbook.jobs import (
    closing,
    intake,
    planning,
    publishing,
    reports,
    scoring,
    upkeep,
)
from coverbook.plans.catalog import named_queries
from coverbook.session import build_session
from coverbook.sources.outputs import VersionedOutput, publish_table
from coverbook.sources.schemas import SchemaMismatchError
from coverbook.streaming.amendments import ClaimThenCancel, LatestTerms
from coverbook.streaming.base import FILES_PER_BATCH, StreamJob
from coverbook.streaming.book_position import LossRatioByTenure, PotentialLiability
from coverbook.streaming.claim_totals import MonthlyClaimCost, WeeklyClaimLoad
from coverbook.streaming.daily_close import DailyClaimClose
from coverbook.streaming.orders import WrittenPremium

JOBS: dict[str, Callable[..., DataFrame]] = {
    "reports": reports.run_portfolio_reports,
    "close": closing.close_books,
    "plan-book": planning.build_policy_book,
    "rule-claims": planning.build_rule_claims,
    "plan-reports": planning.run_planned_book_reports,
    "order-intake": intake.take_in_orders,
    "claim-intake": intake.take_in_claim_feeds,
    "merge-changes": upkeep.merge_policy_changes,
    "refresh-claim-cost": upkeep.refresh_monthly_claim_cost,
    "claimant-sketches": upkeep.summarise_claimants,
    "policy-ledger": publishing.publish_policy_ledger,
    "claim-ledger": publishing.publish_claim_ledger,
    "policy-history": publishing.publish_policy_history,
    "policy-months": publishing.publish_policy_months,
    "export-claims": publishing.export_claim_csv,
    "import-claims": publishing.import_claim_csv,
    "fit-propensity": scoring.fit_claim_propensity,
    "fit-frequency": scoring.fit_claim_frequency,
    "fit-severity": scoring.fit_claim_severity,
}
STREAMS: dict[str, type[StreamJob]] = {
    "monthly-claim-cost": MonthlyClaimCost,
    "weekly-claim-load": WeeklyClaimLoad,
    "loss-ratio": LossRatioByTenure,
    "liability": PotentialLiability,
    "written-premium": WrittenPremium,
    "latest-terms": LatestTerms,
    "claim-then-cancel": ClaimThenCancel,
    "daily-close": DailyClaimClose,
}
# Job parameters exposed as CLI options, each mapped to its parser and an example value.
_JOB_OPTIONS = {
    "sale_year": (int, "2024"),
    "as_of": (date.fromisoformat, "2026-02-28"),
    "product": (
        product_from_json,
        '{"tenures": [1, 2], "waiting_days": 30, "annual_rate": 120}',
    ),
    "plan": (
        plan_from_json,
        '{"tenure_shares": [0.5, 0.5], "first_day": "2027-01-01"}',
    ),
    "rules": (
        rules_from_json,
        '[{"claim_type": 2, "cohort": {"tenures": [4]}, "fraction": 0.1, "salt": "recall"}]',
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:32}{_get_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(master=args.master)
    if args.command == "versions":
        _print_versions(VersionedOutput(spark, args.output), superseded=True)
        return 0
    try:
        args.run(spark, args).show(args.show, truncate=False)
    except (AnalysisException, SchemaMismatchError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if args.output:
        _print_versions(VersionedOutput(spark, args.output))
    return 0


def _print_versions(output: VersionedOutput, superseded: bool = False) -> None:
    """Print the version directories of an output and its immediate child outputs."""
    child_paths = (
        f"{output.root}/{name}" for name in sorted(output.files.names(output.root))
    )
    for dataset in (
        output,
        *(VersionedOutput(output.spark, path) for path in child_paths),
    ):
        for version in dataset.current():
            print(f"current\t{version.folder}")
        for path in dataset.superseded() if superseded else []:
            print(f"superseded\t{path}")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result_df = named_queries()[args.name](spark, args.input)
    return publish_table(result_df, args.output) if args.output else result_df


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = {
        name: value for name, value in vars(args).items() if name in _JOB_OPTIONS
    }
    return JOBS[args.name](spark, args.input, args.output, **options)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = STREAMS[args.name](spark, args.input, args.output, args.files_per_batch)
    if args.end_of_input:
        return job.run_to_end()
    job.start(args.every).awaitTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coverbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    versions = subparsers.add_parser(
        "versions", help="list an output's current and old folders"
    )
    versions.add_argument(
        "--output", required=True, help="folder that a job published to"
    )
    versions.add_argument("--master", help="Spark master, unless spark-submit sets it")

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="see 'list'"
    )
    _add_run_options(query, _run_query, output_required=False)

    jobs = subparsers.add_parser("job", help="run a batch job")
    job_subparsers = jobs.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, job in JOBS.items():
        command = job_subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        _add_run_options(command, _run_job)
        for option, parameter in inspect.signature(job).parameters.items():
            if option in _JOB_OPTIONS:
                parse, example = _JOB_OPTIONS[option]
                command.add_argument(
                    f"--{option.replace('_', '-')}",
                    type=_make_argument_type(parse),
                    default=parameter.default,
                    help=f"for example {example}",
                )

    streams = subparsers.add_parser("stream", help="run or resume a streaming job")
    stream_subparsers = streams.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, stream in STREAMS.items():
        command = stream_subparsers.add_parser(
            name, help=_get_docstring_summary(stream), description=stream.__doc__
        )
        _add_run_options(command, _run_stream)
        command.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
        mode = command.add_mutually_exclusive_group()
        mode.add_argument(
            "--every", help="keep running, at an interval such as '1 minute'"
        )
        mode.add_argument(
            "--end-of-input", action="store_true", help="settle what is still open"
        )
    return parser


def _add_run_options(
    command: argparse.ArgumentParser,
    run: Callable[[SparkSession, argparse.Namespace], DataFrame],
    output_required: bool = True,
) -> None:
    command.set_defaults(run=run)
    command.add_argument("--input", required=True, help="folder of the input tables")
    command.add_argument(
        "--output", required=output_required, help="folder to publish to"
    )
    command.add_argument("--master", help="Spark master, unless spark-submit sets it")
    command.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )


def _make_argument_type(parse: Callable[[str], object]) -> Callable[[str], object]:
    """Wrap ``parse`` so that argparse reports why a value is invalid."""

    def parse_argument(text: str) -> object:
        try:
            return parse(text)
        except (ArithmeticError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse_argument


def _get_docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]
