"""Detect schema drift across a table's files, opening all files on the executors.

Spark infers a directory's schema from one file and reads columns missing from other files as null.
Schema merging detects type changes but not missing columns. To find those, each column is given a
sentinel default value and the table is scanned for it. Parquet statistics let Spark skip nearly
every file that has the column without reading its rows.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from coverbook.sources.schemas import SCHEMAS, SchemaMismatchError, enforce_schema

# Two sentinels per type. A column is missing if the same row matches the default in both scans.
_SENTINEL_VALUES = {
    "bigint": ("-9000000000000000001L", "-9000000000000000002L"),
    "int": ("-2000000001", "-2000000002"),
    "decimal(18,2)": ("-9000000000000000.01BD", "-9000000000000000.02BD"),
    "date": ("DATE'9876-01-01'", "DATE'9876-01-02'"),
    "timestamp_ntz": (
        "TIMESTAMP_NTZ'9876-01-01 00:00'",
        "TIMESTAMP_NTZ'9876-01-02 00:00'",
    ),
    "string": ("'\U0010fffd1'", "'\U0010fffd2'"),
    "boolean": ("NULL", "TRUE"),
}
# Spark can't push down predicates on this type, and one in an OR disables pushdown for the rest.
_NO_PUSHDOWN_TYPE = "timestamp_ntz"


def validate_file_schemas(
    spark: SparkSession, paths: Sequence[str], table: str
) -> None:
    """Raise ``SchemaMismatchError`` if any file lacks a declared column or has a type mismatch."""
    try:
        merged_df = enforce_schema(spark.read.parquet(*paths, mergeSchema=True), table)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatchError(
            f"{table}: its files differ in the type of a column"
        ) from error
    if len(merged_df.inputFiles()) < 2:
        return
    candidates = _find_defaulted_columns(spark, paths, SCHEMAS[table], 0)
    if candidates.isEmpty():
        return
    if missing := candidates.intersect(
        _find_defaulted_columns(spark, paths, SCHEMAS[table], 1)
    ).take(5):
        messages = (f"{column} is missing in {file}" for file, column, _ in missing)
        raise SchemaMismatchError(f"{table}: {'; '.join(messages)}")


def _find_defaulted_columns(
    spark: SparkSession, paths: Sequence[str], schema: StructType, sentinel_index: int
) -> DataFrame:
    """Return each file and column matching the selected sentinel, with the first such row index."""
    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    defaults = {
        name: _SENTINEL_VALUES[dtype][sentinel_index] for name, dtype in dtypes.items()
    }
    fields = [
        StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": defaults[field.name]},
        )
        for field in schema
    ]
    df = spark.read.schema(StructType(fields)).parquet(*paths)
    is_default = {
        name: F.col(name).eqNullSafe(F.expr(value)) for name, value in defaults.items()
    }

    def scan_columns(columns: list[str]) -> DataFrame:
        defaulted_cols = F.array_compact(
            F.array(*(F.when(is_default[name], name) for name in columns))
        )
        return df.filter(
            reduce(operator.or_, (is_default[name] for name in columns))
        ).select(
            "_metadata.file_path",
            "_metadata.row_index",
            F.explode(defaulted_cols).alias("column"),
        )

    no_pushdown_cols = [
        name for name, dtype in dtypes.items() if dtype == _NO_PUSHDOWN_TYPE
    ]
    scans = map(
        scan_columns,
        filter(
            None,
            (
                no_pushdown_cols,
                [name for name in dtypes if name not in no_pushdown_cols],
            ),
        ),
    )
    return (
        reduce(DataFrame.union, scans).groupBy("file_path", "column").min("row_index")
    )
