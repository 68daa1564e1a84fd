"""Reader for the documents table, and column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.numbers import ColumnOrName
from coverbook.sources.tables import table_path

# Words are delimited by ASCII whitespace: space, tab, LF, vertical tab, form feed and CR.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus in ``data_dir``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text``. A redundant cast would prevent shuffle reuse."""
    texts = docs.select("doc_id", "text")
    if texts.dtypes[0][1] == "bigint":
        return texts
    return texts.withColumn("doc_id", F.col("doc_id").cast("long"))


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: ColumnOrName = "text") -> Column:
    """Count the words in the text."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def document_key(*extra_cols: str) -> Column:
    """Build a join key that identifies a document even if its ID is null or non-unique."""
    # Match the nullability of a persisted key. Otherwise a join would cast and reshuffle the texts.
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash")
    return F.struct("doc_id", text_hash, *extra_cols).alias("key")


def wrap_rows(docs: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Wrap each row in a ``row`` struct so temporary columns can't collide with the caller's."""
    return docs.select(F.struct("*").alias("row"), *extra_cols)


def unwrap_rows_with_text(
    wrapped_docs: DataFrame, text: Column, **extra_cols: Column
) -> DataFrame:
    """Undo ``wrap_rows``, updating ``text`` and any ``n_chars``, and adding ``extra_cols``."""
    updates = {"text": F.col("new_text"), **extra_cols}
    if "n_chars" in wrapped_docs.schema["row"].dataType.names:
        updates["n_chars"] = F.length("new_text").cast("long")
    row = F.col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return (
        wrapped_docs.withColumn("new_text", text)
        .select(row.alias("row"))
        .select("row.*")
    )


def select_distinct_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``document_key`` is in ``keys``, deduplicated by that key."""
    deduplicated_docs = wrap_rows(docs, document_key()).dropDuplicates(["key"])
    return deduplicated_docs.join(keys.select("key"), "key", "left_semi").select(
        "row.*"
    )
