"""Lossless CSV reader and writer for claims.

The dialect is UTF-8 with a header, comma delimiters, doubled quotes, LF line endings and ISO dates.
Nulls are written as empty fields and empty strings as ``""``, so files need no null sentinel.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.sources.schemas import SCHEMAS, enforce_schema

# Multiline CSV files aren't splittable, so keep each file small enough for one task.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which would then be stripped from quoted notes.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_claim_csv(claims: DataFrame, path: str) -> None:
    """Write claims as CSV to a directory that must not already exist."""
    writer = enforce_schema(claims, "claims").write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, nullValue="", emptyValue='""')


def read_claim_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read claim CSV files, failing on a header mismatch or a malformed record."""
    _check_quotes_are_closed(spark, path)
    # Spark replaces empty fields with nullValue, then converts all matching fields to null. The
    # default would also match empty strings, so use a random token that matches no real value.
    return (
        spark.read.schema(SCHEMAS["claims"])
        .options(**_CSV_OPTIONS)
        .csv(
            path,
            multiLine=True,
            mode="FAILFAST",
            enforceSchema=False,
            unescapedQuoteHandling="RAISE_ERROR",
            nullValue=uuid.uuid4().hex,
            emptyValue="",
        )
    )


def _check_quotes_are_closed(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if any file has unbalanced quotes.

    The parser would otherwise read all records after an unclosed quote as a single note.
    """
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    lines = spark.read.text(path)
    quotes_per_file = lines.groupBy("_metadata.file_path").agg(
        F.sum(quote_count).alias("quotes")
    )
    if malformed_file := quotes_per_file.filter(F.col("quotes") % 2 == 1).first():
        raise ValueError(f"a quote is never closed in {malformed_file.file_path}")
