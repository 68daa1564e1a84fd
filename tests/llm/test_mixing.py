"""Test source mixing: targets, exact totals, sharding and word preservation."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coverbook.llm.mixing import (
    MixConfig,
    cycle_weights,
    permute_indices,
    plan_mix,
    compute_source_targets,
)
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    document,
    documents,
    keeps_clashing_columns,
    edge_case_rows,
    split,
    with_clashing_columns,
)

SMALL_RECIPE = MixConfig(block_words=16, shard_blocks=12)
WEIGHTS = {"big": 2, "middle": 3, "small": 3, None: 1}


def traceable_rows():
    """Build documents in which every word encodes its document ID and position."""
    rng = random.Random(4)
    sources = rng.choices(list(WEIGHTS), [10, 6, 1, 3], k=400)
    return [
        document(
            n,
            " ".join(f"{n}.{pos}" for pos in range(rng.randrange(120))),
            source=source,
        )
        for n, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(documents(spark, traceable_rows()), WEIGHTS, SMALL_RECIPE)


@pytest.fixture(scope="module")
def taken(mix):
    return collect_sorted(mix.taken())


@pytest.fixture(scope="module")
def blocks(mix):
    return mix.blocks().collect()


@given(st.lists(st.integers(0, 1_000), max_size=12))
def test_targets_match_iterative_capping_and_redistribution(sizes):
    weights, capped = cycle_weights(3, 1, 2)(range(len(sizes))), set()
    while True:
        budget, uncapped = (
            1.5 * sum(sizes) - sum(2 * sizes[s] for s in capped),
            set(weights) - capped,
        )
        shares = {
            s: budget * weights[s] / sum(weights[other] for other in uncapped)
            for s in uncapped
        }
        if not (over_cap := {s for s in uncapped if shares[s] > 2 * sizes[s]}):
            break
        capped |= over_cap
    expected = [shares.get(source, 2 * size) for source, size in enumerate(sizes)]
    actual = compute_source_targets(dict(enumerate(sizes)), weights, MixConfig())
    assert list(map(float, actual.values())) == pytest.approx(expected)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1_000, 4_097])
def test_permute_indices_returns_key_dependent_permutation(size):
    perm_a, perm_b = (
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (11, 99)
    )
    assert sorted(perm_a) == sorted(perm_b) == list(range(size))
    assert size < 17 or sorted(perm_a) != perm_a != perm_b


def test_each_source_meets_target_within_epoch_limit(taken):
    totals = Counter()
    for (_, size, source_size, target, words), row in zip(
        taken, traceable_rows(), strict=True
    ):
        epochs = target / source_size
        assert size == len(split(row[1]))
        assert size * int(epochs) <= words <= size * min(int(epochs) + 1, 2)
        totals[row[3], target] += words
    assert all(words == round(target) for (_, target), words in totals.items())
    assert totals.total() == pytest.approx(1.5 * sum(row[1] for row in taken), abs=2)


def test_blocks_and_documents_contain_exactly_the_sampled_words(mix, taken, blocks):
    block_words = Counter(
        w for block in blocks for part in block.parts for w in part.text.split()
    )
    doc_words = Counter(
        w for row in mix.documents().collect() for w in row.text.split()
    )
    assert block_words == doc_words and max(block_words.values()) == 2
    words_per_doc = Counter(int(word.split(".")[0]) for word in block_words.elements())
    assert words_per_doc == Counter({row[0]: row[4] for row in taken})


def test_shards_are_balanced_contiguous_and_shuffled(blocks):
    shards = defaultdict(list)
    for block in blocks:
        shards[block.shard].append(block)
    assert sorted(shards) == list(range(len(shards))) and len(shards) > 128
    for shard in shards.values():
        assert sorted(block.slot for block in shard) == list(range(len(shard)))
        assert abs(len(shard) - SMALL_RECIPE.shard_blocks) <= 1
    lengths = Counter(
        sum(len(part.text.split()) for part in block.parts) for block in blocks
    )
    assert max(lengths) == 16 and len(blocks) - lengths[16] <= 2 * len(WEIGHTS)
    counts = np.array(
        [sum(block.source == "big" for block in shard) for shard in shards.values()]
    )
    share = counts.sum() / len(blocks)
    assert counts.var() == pytest.approx(12 * share * (1 - share), rel=0.35)


def test_mix_is_independent_of_row_order_and_partitioning(spark, taken):
    docs = documents(spark, traceable_rows()[::-1]).repartition(7)
    assert collect_sorted(plan_mix(docs, WEIGHTS, SMALL_RECIPE).taken()) == taken


def test_edge_case_rows_are_treated_as_separate_documents(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    doubled_mix = plan_mix(docs, cycle_weights(1), MixConfig(volume=2))
    expected_sizes = Counter(
        (row[0], 2 * len(split(row[1]))) for row in edge_case_rows()
    )
    assert (
        Counter(collect_sorted(doubled_mix.taken(), "doc_id", "taken"))
        == expected_sizes
    )
    actual = doubled_mix.documents().collect()
    assert Counter(r[:5] for r in actual) == Counter(
        r for r in edge_case_rows() * 2 if split(r[1])
    )
    assert keeps_clashing_columns(actual)


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), WEIGHTS).taken().collect() == []
