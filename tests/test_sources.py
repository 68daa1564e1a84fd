"""Tests for schema validation, output tables, the shared folder and the CSV dialect."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from coverbook.distributed.scratch import make_scratch_path, get_shared_folder
from coverbook.sources import keyed, outputs
from coverbook.sources.claim_csv import read_claim_csv, write_claim_csv
from coverbook.sources.keyed import KeyedTable
from coverbook.sources.outputs import StoredTable
from coverbook.sources.schemas import (
    POLICY_COLUMNS,
    SCHEMAS,
    SchemaMismatchError,
    enforce_schema,
)
from coverbook.sources.tables import stream_table, table_path
from tests.books import SAMPLE_POLICIES, EDGE_CASE_NOTES
from tests.helpers import (
    assert_same_table,
    make_df,
    collect_sorted,
    stop_before_publishing,
)

CLAIMS_HEADER = ",".join(SCHEMAS["claims"].names)


def test_schema_mismatch_reports_all_invalid_columns(spark):
    policies_df = make_df(spark, "policies", SAMPLE_POLICIES)
    invalid_df = policies_df.drop("end_date").withColumn(
        "premium", F.col("premium").cast("double")
    )
    with pytest.raises(
        SchemaMismatchError, match="end_date .* is missing; premium .* is double"
    ):
        enforce_schema(invalid_df, "policies")


def test_enforce_schema_accepts_reordered_and_extra_columns(spark):
    policies_df = make_df(spark, "policies", SAMPLE_POLICIES).select(
        F.lit(1), *POLICY_COLUMNS[::-1]
    )
    assert enforce_schema(policies_df, "policies").columns == POLICY_COLUMNS


def test_stream_table_validates_schema_of_existing_files(spark, input_dir):
    spark.range(1).write.parquet(table_path(input_dir, "claims"))
    with pytest.raises(SchemaMismatchError):
        stream_table(spark, input_dir, "claims")


@pytest.fixture
def table(spark, output_dir):
    return StoredTable(spark, output_dir, "id bigint")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_table_supports_replace_append_and_time_travel(spark, table):
    assert ids(table.read()) == []
    table.replace(spark.range(0, 2))
    table.replace(spark.range(5, 7))
    table.append(spark.range(9, 10), notes={"by": "₹"})
    assert ids(table.read()) == [5, 6, 9]
    assert ids(table.read(before=1)) == [0, 1]
    assert (table.notes(), table.notes(before=2)) == ({"by": "₹"}, {})


def test_append_is_idempotent_per_batch_id(spark, table):
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    with pytest.raises(RuntimeError, match="checkpoint lost"):
        table.append(spark.range(1), 0)
    assert ids(table.read()) == [0, 1]


def test_interrupted_write_preserves_previous_version(spark, table):
    table.replace(spark.range(1))
    with stop_before_publishing(table.root):
        table.replace(spark.range(5))
    assert ids(table.read()) == [0]
    table.replace(spark.range(2))
    assert ids(table.read()) == [0, 1]
    assert len(table.superseded()) == 1


def test_append_compacts_when_max_parts_is_exceeded(spark, table, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_PARTS", 2)
    for batch_id in range(5):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
        assert len(table.current()) <= 2
    assert ids(table.read()) == [0, 1, 2, 3, 4]


def test_compaction_merges_small_parts_and_skips_large_part(spark, table, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_PARTS", 3)
    table.append(spark.range(100, 50_000))
    (base_part,) = table.current()
    for batch_id in range(1, 8):
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
        assert table.current()[0] == base_part and len(table.current()) <= 3
    assert ids(table.read().filter("id < 101")) == [*range(1, 8), 100]
    assert ids(table.read(before=7).filter("id < 100")) == [*range(1, 7)]


def test_log_parts_reaching_size_threshold_are_never_rewritten(
    spark, table, monkeypatch
):
    monkeypatch.setattr(outputs, "MAX_PARTS", 2)
    monkeypatch.setattr(outputs, "SETTLED_BYTES", 10_000)
    large_parts = set()
    for batch_id in range(9):
        table.append(
            spark.range(1_000 * batch_id, 1_000 * (batch_id + 1), 1, 1), batch_id
        )
        assert large_parts <= set(table.current())
        large_parts |= {
            part for part in table.current() if table.files.size(part.folder) >= 10_000
        }
    assert len(large_parts) >= 2 and ids(table.read()) == list(range(9_000))


def test_lookup_reads_only_matching_key_buckets(spark, output_dir, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_KEY_RANGE", 100)
    table = KeyedTable(spark, output_dir, "id bigint, version int", ["id"], ["version"])
    for version, row_count in enumerate([3_000, 300, 30]):
        table.upsert(spark.range(row_count).withColumn("version", F.lit(version)))
    keys_df = make_df(spark, "id int", [(7,), (70,), (700,), (7_000,), (None,)])
    assert collect_sorted(table.look_up(keys_df)) == [(7, 2), (70, 1), (700, 0)]
    assert collect_sorted(table.look_up(keys_df.limit(0))) == []
    assert collect_sorted(table.read().groupBy("version").count()) == [
        (0, 2_700),
        (1, 270),
        (2, 30),
    ]

    matching_buckets = collect_sorted(
        keys_df.selectExpr("concat('key_bucket=', pmod(xxhash64(bigint(id)), 32))")
    )
    files = Path(table.current()[0].folder).glob("key_bucket=*/*.parquet")
    pruned_files = [
        file for file in files if (file.parent.name,) not in matching_buckets
    ]
    assert len(pruned_files) >= 32 - 5
    for file in pruned_files:
        # Deliberately corrupt these files so the lookup fails if it reads any of them.
        file.write_text("not Parquet")
    assert collect_sorted(table.look_up(keys_df)) == [(7, 2), (70, 1), (700, 0)]


def test_lookup_scans_entire_part_when_bucket_count_is_missing(spark, output_dir):
    table = KeyedTable(spark, output_dir, "id bigint, version int", ["id"], ["version"])
    with table.publishing() as folder:
        df = spark.range(10).selectExpr("id", "0 AS version", "id % 2 AS keys_of_2")
        df.write.partitionBy("keys_of_2").parquet(folder)
    assert collect_sorted(table.look_up(spark.range(2))) == [(0, 0), (1, 0)]


def test_publishing_preserves_unrelated_files(spark, table):
    unrelated_file = Path(table.root) / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    assert unrelated_file.read_text() == "keep"


def test_retention_deletes_only_old_versions_from_current_run(
    spark, table, monkeypatch
):
    monkeypatch.setattr(outputs, "KEPT_VERSIONS", 1)
    StoredTable(spark, table.root).replace(spark.range(1))
    for row_count in range(1, 6):
        table.replace(spark.range(row_count))
    assert sorted(int(folder.name[:10]) for folder in Path(table.root).iterdir()) == [
        0,
        3,
        4,
        5,
    ]


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first_path = make_scratch_path(spark, "job")
    second_path = make_scratch_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(get_shared_folder(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_must_be_configured_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_falls_back_to_default_in_local_mode():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    ] == checkpoint_dirs


def test_csv_round_trip_preserves_arbitrary_notes(spark, output_dir):
    char_sequences = (
        chars
        for length in range(5)
        for chars in product('a ,"\\\r\n\x00', repeat=length)
    )
    notes = [*EDGE_CASE_NOTES, "x" * 100_000, *map("".join, char_sequences)]
    claim = (
        1,
        None,
        "0001-01-01",
        "-9999999999999999.99",
        None,
        "2024-09-08 00:30:00.000001",
    )
    claims_df = make_df(spark, "claims", [(*claim, note) for note in notes])
    write_claim_csv(claims_df, output_dir)
    assert_same_table(read_claim_csv(spark, output_dir).toArrow(), claims_df.toArrow())


# Synthetic test data: deliberately malformed files.
@pytest.mark.parametrize(
    "content",
    [
        f"{CLAIMS_HEADER}\n1,2,2024-01-01,ten,1,2024-01-01T00:00:00,note\n",
        f"{CLAIMS_HEADER}\n1,2,2024-02-30,10.00,1,2024-01-01T00:00:00,note\n",
        f"{CLAIMS_HEADER}\n1,2,2024-01-01\n",
        f"{CLAIMS_HEADER}\n1,2,2024-01-01,10.00,1,2024-01-01T00:00:00,note,more\n",
        f'{CLAIMS_HEADER}\n1,2,2024-01-01,10.00,1,2024-01-01T00:00:00,"a"b"c"\n',
        f"{CLAIMS_HEADER.replace('claim_type', 'kind')}\n1,2,2024-01-01,10.00,1,2024-01-01T00:00:00,n\n",
    ],
)
def test_reading_malformed_csv_raises(spark, tmp_path, content):
    (tmp_path / "claims.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_claim_csv(spark, str(tmp_path)).collect()


# Synthetic test data: deliberately malformed notes.
@pytest.mark.parametrize("note", ['"open', '"a"b"'])
def test_unclosed_quote_raises_instead_of_dropping_records(spark, tmp_path, note):
    record = "1,2,2024-01-01,10.00,1,2024-01-01T00:00:00"
    (tmp_path / "claims.csv").write_text(
        f"{CLAIMS_HEADER}\n{record},{note}\n{record},lost\n"
    )
    with pytest.raises(ValueError, match="never closed in .*claims.csv"):
        read_claim_csv(spark, str(tmp_path))
