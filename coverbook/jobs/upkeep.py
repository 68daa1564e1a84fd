"""Maintenance jobs that keep persisted tables up to date across runs."""

from __future__ import annotations

from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.distributed.scratch import materialize
from coverbook.operators.amendments import (
    CHANGE_PRECEDENCE,
    policies_as_changes,
    get_uncancelled_policies,
)
from coverbook.operators.claim_cost import (
    CLAIM_MONTH_KEY,
    roll_up_summaries,
    upsert_load,
    summarise_loads,
)
from coverbook.operators.sketches import claimant_estimates, monthly_claimant_sketches
from coverbook.sources.drift import validate_file_schemas
from coverbook.sources.keyed import KeyedTable
from coverbook.sources.outputs import StoredTable, publish_table
from coverbook.sources.schemas import POLICY_KEY, SCHEMAS
from coverbook.sources.tables import check_files, read_table, table_path

MONTHLY_COST_SCHEMA = (
    "claim_year int, claim_month int, claim_count bigint, total_claim_cost decimal(28,2), "
    "first_load int, last_load int, restated_cost decimal(28,2), "
    "loads array<struct<load: int, claim_count: bigint, total_claim_cost: decimal(28,2)>>"
)
_FILE_SUMMARY_SCHEMA = (
    "file struct<file_path: string, file_size: bigint, file_modification_time: timestamp>, "
    "load int, claim_year int, claim_month int, claim_count bigint, "
    "total_claim_cost decimal(28,2), first_report timestamp_ntz"
)


def get_policy_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the target table of ``merge_policy_changes``; cancelled policies are soft-deleted."""
    return KeyedTable(
        spark, output_dir, SCHEMAS["policy_changes"], POLICY_KEY, CHANGE_PRECEDENCE
    )


def merge_policy_changes(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Upsert policy changes into the policy table and return the uncancelled policies.

    The first run writes the booked policies with the changes applied. Later runs write only the
    changes that take precedence. Changes may arrive out of order or be replayed.
    """
    check_files(spark, input_dir, "policy_changes")
    changes = read_table(spark, input_dir, "policy_changes")
    policy_table = get_policy_table(spark, output_dir)
    if not policy_table.current():
        check_files(spark, input_dir, "policies")
        changes = changes.unionByName(
            policies_as_changes(read_table(spark, input_dir, "policies"))
        )
    policy_table.upsert(changes)
    return get_uncancelled_policies(policy_table.read())


def refresh_monthly_claim_cost(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Incrementally upsert claim loads, one per reporting year, into the monthly cost table.

    Only unprocessed files are scanned. Each load is published atomically with the list of applied
    loads. Unchanged loads are skipped, loads with new claims replace their previous aggregates, and
    loads whose files have all been deleted are retained. The job fails if a load is missing only
    some of its claims.
    """
    table = StoredTable(spark, output_dir, MONTHLY_COST_SCHEMA)
    applied_loads = table.notes().get("extents", {})
    file_summaries = _summarize_claim_files(
        spark, table_path(input_dir, "claims"), f"{output_dir}/files"
    )
    incoming_loads = materialize(roll_up_summaries(file_summaries, ["load"]))
    for year, stats in _summarize_loads(incoming_loads).items():
        previous_stats = applied_loads.get(str(year))
        if previous_stats and (
            stats["claims"] < previous_stats["claims"]
            or stats["first"] > previous_stats["first"]
        ):
            raise ValueError(f"the load of {year} must be offered whole or not at all")
        if stats != previous_stats:
            applied_loads[str(year)] = stats
            metadata = {
                "loads": sorted(map(int, applied_loads)),
                "extents": applied_loads,
            }
            table.replace(
                upsert_load(table.read(), incoming_loads, year), notes=metadata
            )
    return table.read().drop("loads")


def summarise_claimants(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish monthly claimant sketches and use them to estimate distinct claimants per period."""
    sketches = monthly_claimant_sketches(read_table(spark, input_dir, "claims"))
    return claimant_estimates(publish_table(sketches, output_dir))


def _summarize_claim_files(
    spark: SparkSession, claims_path: str, summary_dir: str
) -> DataFrame:
    """Return monthly aggregates per current claim file, without rescanning processed files."""
    table = StoredTable(spark, summary_dir, _FILE_SUMMARY_SCHEMA)
    file_metadata = F.struct(
        *(f"_metadata.{name}" for name in table.schema["file"].dataType.names)
    )
    current_files = (
        spark.read.format("binaryFile")
        .load(claims_path)
        .select(file_metadata.alias("file"))
    )
    summaries = table.read().join(current_files, "file", "left_semi")
    new_files = (
        current_files.join(table.read(), "file", "left_anti")
        .select("file.file_path")
        .collect()
    )
    if not new_files:
        return summaries
    paths = [unquote(row.file_path) for row in new_files]
    validate_file_schemas(spark, paths, "claims")
    claims = spark.read.schema(SCHEMAS["claims"]).parquet(*paths)
    tagged_claims = claims.withColumns(
        {"file": file_metadata, "load": F.year("reported_at")}
    )
    table.replace(
        summaries.unionByName(summarise_loads(tagged_claims, ["file", "load"]))
    )
    return table.read()


def _summarize_loads(summaries: DataFrame) -> dict[int, dict[str, Any]]:
    """Return each load's claim count, earliest report time and checksum, oldest load first."""
    load_stats = summaries.groupBy("load").agg(
        F.struct(
            F.sum("claim_count").alias("claims"),
            F.min("first_report").cast("string").alias("first"),
            F.bit_xor(
                F.xxhash64(*CLAIM_MONTH_KEY, "claim_count", "total_claim_cost")
            ).alias("sum"),
        )
    )
    return {load: stats.asDict() for load, stats in sorted(load_stats.collect())}
