"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from coverbook.distributed import joins
from coverbook.llm import minhash, near_copies
from coverbook.llm.minhash import MinHashConfig
from tests.llm.corpus import (
    document,
    documents,
    replace_words,
    keeps_clashing_columns,
    edge_case_rows,
    generate_text,
    shingles,
    split,
    with_clashing_columns,
)


def edge_case_texts():
    """Return edge-case texts for near-duplicate detection.

    Covers exact duplicates, tight and loose clusters, a transitive chain, pairs on both sides of
    the 80% similarity threshold, and very short texts.
    """
    chain = [generate_text(100, "chain")]
    for step in range(25):
        chain.append(replace_words(chain[-1], 4, step))
    word_lists = [[f"w{pair}x{n}" for n in range(101)] for pair in range(20)]
    return [
        *[generate_text(80, "copied")] * 60,
        generate_text(80, "copied").upper().replace(" ", "\n\t"),
        *(replace_words(generate_text(100, "tight"), 1, seed) for seed in range(70)),
        *(
            replace_words(generate_text(100, "loose"), 2 + seed % 4, seed)
            for seed in range(90)
        ),
        *chain,
        *(" ".join(words) for words in word_lists),
        *(" ".join(words[: 80 + pair % 2]) for pair, words in enumerate(word_lists)),
        *(generate_text(50, seed) for seed in range(30)),
        *["a", "A", "a a", "a a a", "É", "é", "a b c d e", "a b c d e f"],
    ]


def brute_force_groups(rows, width):
    sets = [shingles(split(row[1]), width) for row in rows]
    components = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
            components[i] |= components[j]
            for member in components[j]:
                components[member] = components[i]
    for row, shingle_set, component in zip(rows, sets, components):
        min_id = min({rows[member][0] for member in component} - {None}, default=None)
        yield row[0], len(shingle_set), min_id, row[0] == min_id


@pytest.mark.parametrize(
    ("width", "block_sets", "chunk_sets"), [(2, 4, 6), (5, 256, 1_024)]
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, width, block_sets, chunk_sets
):
    monkeypatch.setattr(near_copies, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(near_copies, "CHUNK_SETS", chunk_sets)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10 * block_sets)
    texts = edge_case_texts()
    ids = random.Random(width).sample(range(10_000), len(texts))
    rows = [
        *map(document, ids, texts),
        document(None, generate_text(80, "copied")),
        *edge_case_rows(),
    ]
    docs = with_clashing_columns(documents(spark, rows)).repartition(3)
    actual = (
        near_copies.mark_near_duplicates(docs, MinHashConfig(shingle_words=width))
        .drop("key")
        .collect()
    )
    expected = sorted(brute_force_groups(rows, width), key=repr)
    assert sorted(map(tuple, actual), key=repr) == expected


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize(("shared", "own"), [(0, 50), (4, 2), (8, 1), (160, 20)])
def test_similarity_estimates_correct_for_random_collisions(bits, shared, own):
    config = MinHashConfig(1, bits=bits)
    pairs = 400
    similarity = shared / (shared + 2 * own)
    texts = [
        " ".join(f"{pair}:{n}" + side * (n >= shared) for n in range(shared + own))
        for side in "ab"
        for pair in range(pairs)
    ]
    sketches = pa.concat_batches(
        minhash.sketch([pa.record_batch({"text": texts})], config)
    )
    planes = minhash.to_bit_planes(sketches["signature"], bits)
    estimates = minhash.estimate_similarity(
        planes[..., :pairs], planes[..., pairs:]
    ).diagonal()
    assert len(sketches["signature"][0].as_py()) == 32 * bits
    assert estimates.mean() == pytest.approx(similarity, abs=0.015)
    assert estimates.std() < 0.075
    buckets_a, buckets_b = np.split(np.array(sketches["buckets"].to_pylist()), 2)
    assert (buckets_a == buckets_b).mean() == pytest.approx(similarity**6, abs=0.015)
    if similarity >= 0.8:
        assert (buckets_a == buckets_b).any(
            axis=1
        ).all() and estimates.min() >= config.min_estimate


def test_keeps_one_document_per_group_with_all_columns(spark):
    text = generate_text(300, "kept")
    rows = [
        document(7, replace_words(text, 2, 1)),
        *[document(3, text)] * 2,
        document(5, None),
    ]
    deduplicated = near_copies.drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert sorted(row[:5] for row in deduplicated) == [
        document(3, text),
        document(5, None),
    ]
    assert keeps_clashing_columns(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert near_copies.mark_near_duplicates(documents(spark, [])).collect() == []
