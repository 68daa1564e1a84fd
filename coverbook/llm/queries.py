"""Predefined queries that each apply one operator to all documents in a data directory."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.llm import language, mixing, packing, personal_data, sharding
from coverbook.llm.boilerplate import remove_boilerplate
from coverbook.llm.documents import read_documents, text_or_empty
from coverbook.llm.exact_copies import mark_exact_duplicates
from coverbook.llm.labelers import PII_KINDS
from coverbook.llm.minhash import MinHashConfig
from coverbook.llm.near_copies import mark_near_duplicates
from coverbook.llm.passages import remove_repeated_passages

SOURCE_WEIGHTS = (3, 1, 2)
SHARDS = 8


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with a count per base kind."""
    docs = read_documents(spark, data_dir)
    annotated = personal_data.with_personal_data(docs, personal_data.train(docs))
    base_kinds = [kind.name for kind in PII_KINDS if kind.base]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return annotated.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    model = language.train(docs.filter(~F.col("held_out")))
    return language.with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    deduped = remove_repeated_passages(read_documents(spark, data_dir))
    return deduped.withColumn(
        "source_ids", F.sort_array(F.array_distinct("passages.source_id"))
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    cleaned = remove_boilerplate(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "removed_lines")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those that share 80% of their word bigrams."""
    return mark_near_duplicates(
        read_documents(spark, data_dir), MinHashConfig(shingle_words=2)
    ).drop("key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, up to two epochs."""
    return mixing.plan_mix(
        read_documents(spark, data_dir), mixing.cycle_weights(*SOURCE_WEIGHTS)
    ).taken()


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the document to keep in each group."""
    return mark_exact_duplicates(read_documents(spark, data_dir)).drop("key")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 4,096 tokens."""
    pieces = packing.explode_pieces(packing.pack(read_documents(spark, data_dir)))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard with nine."""
    doc_stats = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.with_shard(
        sharding.assign_shards(doc_stats, SHARDS), SHARDS + 1, "grown_shard"
    )


def get_query_sql(name: str) -> str:
    """Return the equivalent DuckDB SQL for the named query, over the ``documents`` view."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
