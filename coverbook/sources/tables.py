"""Read the input tables, each a Parquet file or folder named ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverbook.sources.drift import validate_file_schemas
from coverbook.sources.files import HadoopFileSystem
from coverbook.sources.register import vehicle_register
from coverbook.sources.schemas import CLAIM_FEEDS, SCHEMAS, enforce_schema

# By default Spark ignores a file that is a week older than the newest it has seen.
_MAX_FILE_AGE = "3650000d"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table and validate it against its declared schema.

    The stored schema is compared, not overridden: Parquet would fill a missing column with nulls.
    """
    return enforce_schema(spark.read.parquet(table_path(data_dir, table)), table)


def check_files(spark: SparkSession, data_dir: str, *tables: str) -> None:
    """Validate every file's schema in tables stored as folders; ``read_table`` checks only one."""
    fs = HadoopFileSystem(spark, data_dir)
    for table in tables:
        if not fs.is_file(path := table_path(data_dir, table)):
            validate_file_schemas(spark, [path], table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read and validate several tables."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_book(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the policies and claims tables."""
    return read_tables(spark, data_dir, "policies", "claims")


def read_book_and_register(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the policies, the claims, and the vehicles joined to their models."""
    register = vehicle_register(
        *read_tables(spark, data_dir, "vehicles", "vehicle_models")
    )
    return [*read_book(spark, data_dir), register]


def read_claim_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the claim feeds, keyed by feed name."""
    return {
        name: read_table(spark, data_dir, table) for name, table in CLAIM_FEEDS.items()
    }


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int | None = None,
    validate_existing: bool = True,
) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    With ``validate_existing``, existing files are validated against that schema first.
    Files are processed regardless of their modification time.
    """
    fs = HadoopFileSystem(spark, data_dir)
    path = table_path(data_dir, table)
    is_single_file = fs.is_file(path)
    if validate_existing and (is_single_file or fs.holds_data(path)):
        read_table(spark, data_dir, table)
        check_files(spark, data_dir, table)
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a folder or a glob pattern, so match a single file with a glob.
    return reader.parquet(
        table_path(data_dir, f"{{{table}}}") if is_single_file else path
    )
