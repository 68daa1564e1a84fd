"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. Its result is
written as Parquet to the cluster's shared directory and read back by the next stage, so losing an
executor recomputes at most part of one stage.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.distributed.scratch import stage_to_parquet, temporary_table
from coverbook.llm import language, mixing, packing
from coverbook.llm.boilerplate import remove_boilerplate
from coverbook.llm.documents import WORD_PATTERN, read_documents
from coverbook.llm.near_copies import drop_near_duplicates
from coverbook.llm.queries import SOURCE_WEIGHTS
from coverbook.session import build_session
from coverbook.sources.outputs import VersionedOutput, publish_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by language score, using a model trained on the corpus's own labels.

    Null texts and texts with no letters are dropped. Rows are not rejected for a missing label, id
    or source, and duplicates are kept. This and later stages drop non-document input columns.
    """
    return language.filter_by_language_score(docs, language.train(docs)).select(
        DOCUMENT_COLUMNS
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by ten or more sources, and drop documents this empties.

    Articles mirrored by many sources are not boilerplate and are left for the next stage to
    deduplicate. All other rows are kept, including duplicates, and null texts stay null.
    """
    was_emptied = (F.col("removed_lines") > 0) & ~F.col("text").rlike(WORD_PATTERN)
    cleaned_df = remove_boilerplate(docs.select(DOCUMENT_COLUMNS), spare_mirrors=True)
    return cleaned_df.filter(~was_emptied).select(DOCUMENT_COLUMNS)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap).

    Texts with no words never count as near-duplicates and are kept. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its weight. A document may be repeated, kept, truncated or dropped.

    A null source is weighted like any other. Texts with no words produce no output.
    """
    mix = mixing.plan_mix(
        docs.select(DOCUMENT_COLUMNS), mixing.cycle_weights(*SOURCE_WEIGHTS)
    )
    return mix.documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all rows, even duplicates, into one row per piece with ids and position."""
    return packing.explode_pieces(packing.pack(docs))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. An empty corpus returns an empty result.

    Each stage's intermediate output is deleted as soon as the next stage has consumed it.
    """
    *intermediate_stages, (last_name, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with ExitStack() as stack:
        for name, stage in intermediate_stages:
            with stack.pop_all():
                docs = stack.enter_context(
                    temporary_table(stage(spark, docs, sf_dir), name)
                )
        return stage_to_parquet(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline from the command line and publish its result."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder to publish the packed pieces to"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    publish_table(run(spark, args.input), args.output)
    print(VersionedOutput(spark, args.output).folder())


if __name__ == "__main__":
    main()
