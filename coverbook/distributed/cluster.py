"""Helpers for session configuration and for small literal tables embedded in query plans."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def with_shuffle_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a new session with the same config except shuffle partitions, leaving ``spark`` as is."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Attaching to a running session leaves startup-only configs in it, which have no effect.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    session.conf.set(SHUFFLE_PARTITIONS_SETTING, num_partitions)
    return session


def literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small DataFrame of numbers and strings, embedded in the query plan as a literal.

    Unlike ``createDataFrame``, it starts no Python workers, and the optimizer knows it is small.
    """
    struct = StructType.fromDDL(schema)
    records = json.dumps([dict(zip(struct.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(records), ArrayType(struct)))
    )
