"""Tests for how many times document text is shuffled when no table is small enough to broadcast."""

import re

import pytest

from coverbook.distributed.scratch import stage_to_parquet
from coverbook.llm import mixing, packing, queries
from coverbook.llm.documents import (
    document_key,
    select_distinct_by_keys,
    read_documents,
)
from tests.helpers import get_physical_plan


@pytest.fixture(scope="module")
def large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def find_text_shuffles(df):
    """Count shuffles that carry a text column, a row struct or a `first()` aggregation buffer."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df)
    )
    return sum(
        bool(re.search(r"(text|row|valueSet)#", columns)) for columns in exchange_inputs
    )


def test_lookup_boilerplate_removal_and_packing_shuffle_text_once(large, sample_dir):
    docs = read_documents(large, sample_dir)
    assert (
        find_text_shuffles(
            select_distinct_by_keys(
                docs, stage_to_parquet(docs.select(document_key()), "keys")
            )
        )
        == 1
    )
    assert (
        find_text_shuffles(mixing.plan_mix(docs, mixing.cycle_weights(1)).documents())
        == 1
    )
    assert find_text_shuffles(queries.boilerplate_free_texts(large, sample_dir)) == 1
    assert find_text_shuffles(packing.pack(docs)) <= 1


@pytest.mark.parametrize("query", [queries.predicted_languages, queries.source_mix])
def test_language_id_and_mix_planning_do_not_shuffle_text(large, sample_dir, query):
    assert find_text_shuffles(query(large, sample_dir)) == 0


def test_source_mix_does_not_broadcast_slots(spark, sample_dir):
    plan = get_physical_plan(queries.source_mix(spark, sample_dir))
    assert re.search(
        r"SortMergeJoin\nLeft keys \[2\]: \[source_index#\w+, block#", plan
    )
