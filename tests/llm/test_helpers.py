"""Test the array expressions and batch helpers shared by the operators."""

import operator
from itertools import accumulate, pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coverbook.llm.arrays import prefix_scan, group_consecutive
from coverbook.llm.tasks import groups, split_batches
from coverbook.llm.words import split_words
from tests.helpers import make_df

TEXTS = st.lists(
    st.none() | st.text(" \t\n\v\f\r\x1c\x85\xa0ab🙂", max_size=12), max_size=8
)


def test_prefix_scan_and_group_consecutive_handle_any_length(spark):
    arrays = [
        [(n * n) % 7 // 3 for n in range(size)] for size in (0, 1, 2, 3, 8, 9, 100)
    ]
    structs = F.transform("items", lambda item: F.struct(item.alias("value")))
    df = make_df(spark, "items array<int>", [(items,) for items in arrays]).select(
        "items",
        prefix_scan(F.col("items"), operator.add),
        group_consecutive(structs, "value"),
    )
    for items, sums, runs in df.collect():
        assert sums == list(accumulate(items))
        assert [item.value for run in runs for item in run] == items
        assert all(len(set(run)) == 1 for run in runs)
        assert all(prev[0] != curr[0] for prev, curr in pairwise(runs))


@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    result = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    words = [word.encode() for word in result.vocabulary.take(result.codes).to_pylist()]
    expected = [(text or "").encode().split() for text in texts]
    assert [words[start:end] for start, end in pairwise(result.bounds)] == expected


@given(TEXTS)
def test_split_batches_preserves_rows(texts):
    batches = split_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], size=10
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


def test_groups_span_batch_boundaries():
    batch_keys = ([1, 1, 2], [], [2], [2, 3], [4])
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in batch_keys
    ]
    actual = [group["key"].to_pylist() for group in groups(batches, "key")]
    assert actual == [[1, 1], [2, 2, 2], [3], [4]]
