"""Tests for passage deduplication, validated against a brute-force search."""

import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coverbook.distributed import scratch
from coverbook.llm import passages
from coverbook.llm.documents import read_documents
from coverbook.llm.passages import (
    PassageSearchConfig,
    compact_windows,
    remove_repeated_passages,
)
from coverbook.llm.shared_rows import find_signature_collisions
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    document,
    documents,
    replace_words,
    documents_from_texts,
    edge_case_rows,
    generate_text,
    shingles,
    split,
    with_clashing_columns,
)

SHARED_PASSAGE = generate_text(80, "common")
# With this many bands, a pair is missed only if it shares a signature but is never compared.
HIGH_RECALL_SEARCH = PassageSearchConfig(bands=10)


def embed_passage(passage, seed):
    rng = random.Random(seed)
    prefix, suffix = (
        " ".join(f"{seed}{c}{n}" for n in range(rng.randrange(90))) for c in "az"
    )
    return f"{prefix}\n{passage}  {suffix}"


def replace_word(passage, index, word):
    words = passage.split(" ")
    return " ".join([*words[:index], word, *words[index + 1 :]])


def build_texts_with_duplicates():
    """Return texts keyed by document ID. The hundreds digit identifies the test scenario."""
    texts = {
        n: embed_passage(generate_text(50 + n // 2, f"exact{n // 2}"), n)
        for n in range(60)
    }
    for n in range(100, 160, 2):
        passage = generate_text(150, f"near{n}")
        texts |= {
            n: embed_passage(passage, n),
            n + 1: embed_passage(replace_words(passage, 3, n), n + 1),
        }
    texts |= {
        n: embed_passage(generate_text(45, f"short{n // 2}"), n)
        for n in range(200, 240)
    }
    texts |= {
        n: embed_passage(SHARED_PASSAGE.upper() if n % 2 else SHARED_PASSAGE, n)
        for n in range(300, 399)
    }
    # Document 500 shares most signatures with the later pairs, but too few words to match.
    texts[500] = embed_passage(generate_text(46, "decoy"), 500)
    for n in range(502, 560):
        texts[n] = embed_passage(
            f"{generate_text(46, 'decoy')} {generate_text(6, n // 2, 'de')}", n
        )
    texts |= {
        600: generate_text(200_000, "book"),
        601: replace_words(generate_text(200_000, "book"), 6_000, 601),
    }
    return texts | {400: "ha " * 50_000, 401: "é🙂 " + "ha " * 70}


@pytest.fixture(scope="module")
def found(spark):
    rows = [
        *(
            document(doc_id, text)
            for doc_id, text in build_texts_with_duplicates().items()
        ),
        *edge_case_rows(),
    ]
    docs = with_clashing_columns(documents(spark, rows)).repartition(5)
    return remove_repeated_passages(docs).collect()


def index_by_doc_id(rows, start_id, end_id):
    return {row.doc_id: row for row in rows if row.doc_id in range(start_id, end_id)}


def find_missed_duplicates(texts, rows):
    """Return (doc_id, start) of 50-grams seen in an earlier document that overlap no passage."""
    first_seen, missed = {}, []
    for row in sorted(rows, key=lambda row: row.doc_id):
        text = texts[row.doc_id]
        words = split(texts[row.doc_id])
        removed = set()
        for passage in row.passages:
            removed.update(
                range(
                    len(split(text[: passage.start])), len(split(text[: passage.end]))
                )
            )
        for start in range(len(words) - 49):
            source_id = first_seen.setdefault(
                hash(tuple(words[start : start + 50])), row.doc_id
            )
            if source_id != row.doc_id and removed.isdisjoint(range(start, start + 50)):
                missed.append((row.doc_id, start))
    return missed


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), min_size=1), st.integers(1, 8)
)
def test_compact_windows_yield_each_sliding_minimum_once(texts, width):
    ranks = np.array([rank for text in texts for rank in text], np.uint64)
    bounds = np.cumsum([0, *map(len, texts)])
    windows = compact_windows(ranks, bounds[:-1], bounds[1:], width)
    actual = [
        (i, ranks[c])
        for first, last, c in zip(*windows)
        for i in range(first, last + 1)
    ]
    starts = [
        i for low, high in zip(bounds, bounds[1:]) for i in range(low, high - width + 1)
    ]
    assert actual == [(i, ranks[i : i + width].min()) for i in starts]


def test_removes_exact_duplicate_span_and_keeps_first_occurrence(found):
    texts = build_texts_with_duplicates()
    for doc_id, row in index_by_doc_id(found, 0, 100).items():
        passage = generate_text(50 + doc_id // 2, f"exact{doc_id // 2}")
        start = texts[doc_id].index(passage)
        expected = (
            [(start, start + len(passage), doc_id - 1, 1.0)] if doc_id % 2 else []
        )
        assert list(map(tuple, row.passages)) == expected
        assert row.text == texts[doc_id].replace(f"{passage}  ", "", doc_id % 2)
        assert row.n_words - row.removed_words == len(split(row.text))


def test_detects_near_duplicates_without_overstating_similarity(found):
    texts = build_texts_with_duplicates()
    for doc_id, row in index_by_doc_id(found, 100, 200).items():
        assert row.removed_words in (range(135, 151) if doc_id % 2 else [0])
        for passage in row.passages:
            words = split(texts[doc_id][passage.start : passage.end])
            target, source = shingles(words, 5), split(texts[doc_id - 1])
            candidates = (
                shingles(source[i : i + len(words)], 5) for i in range(len(source))
            )
            assert (
                max(len(target & s) / len(target | s) for s in candidates)
                >= passage.similarity
                >= 0.8
            )


def test_short_near_duplicate_recall_against_brute_force(spark):
    # Synthetic data: 50- to 80-word passages, each followed by a copy with the middle word changed.
    texts = []
    for case, length in enumerate([50] * 300 + [*range(51, 81)] * 10):
        passage = generate_text(length, f"recall{case}")
        texts += [passage, replace_word(passage, length // 2, "changed")]
    shingle_sets = [shingles(split(text), 5) for text in texts]
    expected = {
        (doc_id, source_id)
        for doc_id, target in enumerate(shingle_sets)
        for source_id, source in enumerate(shingle_sets[:doc_id])
        if not target.isdisjoint(source)
        and len(target & source) >= 0.8 * len(target | source)
    }
    rows = remove_repeated_passages(documents_from_texts(spark, texts)).collect()
    pairs = {(row.doc_id, match.source_id) for row in rows for match in row.passages}
    assert len(expected) == 600 and pairs <= expected
    assert len(pairs) >= 0.99 * len(expected)


def test_keeps_duplicates_below_minimum_length(found):
    assert not any(row.passages for row in index_by_doc_id(found, 200, 300).values())


def test_keeps_common_passage_only_in_first_document(found):
    for doc_id, row in index_by_doc_id(found, 300, 400).items():
        assert [passage.source_id for passage in row.passages] == [300] * (doc_id > 300)
        assert row.removed_words == 80 * (doc_id > 300)


def test_detects_duplicate_despite_earlier_signature_collision(found):
    for doc_id, row in index_by_doc_id(found, 500, 600).items():
        assert row.removed_words == 52 * (doc_id % 2)
        assert [passage.source_id for passage in row.passages] == [doc_id - 1] * (
            doc_id % 2
        )


def test_detects_near_duplicate_despite_many_signature_collisions(spark):
    # Synthetic data: earlier decoys cover all of a passage's shingles, but only 49 words each.
    texts, expected = [], {}
    for case in range(30):
        passage = generate_text(52, f"hidden{case}")
        for decoy in range(40 if case else 600):
            texts.append(
                embed_passage(" ".join(passage.split()[decoy % 4 :][:49]), len(texts))
            )
        texts += [passage, replace_word(passage, 25, "changed")]
        expected[len(texts) - 1] = (52, [(len(texts) - 2, 43 / 53)])
    deduplicated_df = remove_repeated_passages(
        documents_from_texts(spark, texts), HIGH_RECALL_SEARCH
    )
    rows = deduplicated_df.filter("removed_words > 0").collect()
    actual = {
        row.doc_id: (row.removed_words, [match[2:] for match in row.passages])
        for row in rows
    }
    assert actual == expected


def test_detects_passage_matching_only_a_removed_duplicate(spark):
    # Synthetic data: each version changes one more word, so the third does not match the first.
    texts = []
    for case in range(30):
        second = replace_word(first := generate_text(52, f"drift{case}"), 15, "once")
        texts += [first, second, replace_word(second, 35, "twice")]
    rows = remove_repeated_passages(
        documents_from_texts(spark, texts), HIGH_RECALL_SEARCH
    ).collect()
    source_ids = {
        row.doc_id: [match.source_id for match in row.passages] for row in rows
    }
    assert source_ids == {n: [n - 1] if n % 3 else [] for n in range(len(texts))}


def test_detects_duplicates_among_many_similar_texts_without_row_explosion(spark):
    # Synthetic data: template variants that differ in up to three words, too many to match
    # each other, plus edited copies that do match.
    rng, template, variants = random.Random(0), generate_text(56, "form").split(" "), []
    for a, b in np.ndindex(24, 24):
        variants.append({14: f"a{a}", 28: f"b{b}", 42: f"c{(a + b) % 24}"})
    copied_ids = rng.sample(range(len(variants)), 20)
    variants += [variants[source] | {28: f"new{source}"} for source in copied_ids]
    texts = [
        " ".join(variant.get(i, word) for i, word in enumerate(template))
        for variant in variants
    ]
    row_counts = []
    original_stage = scratch._through_parquet

    def stage_and_count(df, folder):
        staged_df = original_stage(df, folder)
        if "piece" in staged_df.columns:
            row_counts.append(staged_df.count())
        return staged_df

    with (
        mock.patch.object(scratch, "_through_parquet", stage_and_count),
        mock.patch.object(passages, "_TILE_PIECES", 100, create=True),
    ):
        rows = remove_repeated_passages(
            documents_from_texts(spark, texts), HIGH_RECALL_SEARCH
        ).collect()
    pairs = {(row.doc_id, match.source_id) for row in rows for match in row.passages}
    assert pairs == set(enumerate(copied_ids, 24 * 24))
    assert max(row_counts) < 10 * len(texts)


@pytest.mark.parametrize("vocabulary", [6, 60, 10**9])
def test_candidate_pruning_matches_exhaustive_verification(vocabulary):
    rng = np.random.default_rng(vocabulary)
    config = PassageSearchConfig()
    original = rng.integers(vocabulary, size=248)
    tokens = []
    for _ in range(50):
        is_edited = (
            np.convolve(rng.random(248) < rng.uniform(0, 0.04), np.ones(5), "same") > 0
        )
        copy = np.where(is_edited, rng.integers(10**9, size=248), original).astype(
            np.uint32
        )
        tokens.append(copy[rng.integers(100) :][: rng.integers(38, 248)])
    ids = np.arange(len(tokens)) // 2
    pieces = passages._TilePieces(tokens, ids, config)

    def merge_matches(matches):
        return passages._merge_passages(map(passages.Passage._make, sorted(matches)))

    for row, row_tokens in enumerate(tokens):
        expected = [
            (first, last, ids[source], similarity)
            for source in range(row)
            for first, last, similarity in passages._similar_stretches(
                row_tokens, tokens[source], config
            )
        ]
        assert merge_matches(pieces.passages(row, np.arange(row))) == merge_matches(
            expected
        )


def test_prunes_repeated_line_variants_before_verification():
    lines = [[*range(20), *range(100 * n, 100 * n + 11)] for n in range(1, 40)]
    tokens = [np.array(line * 8, np.uint32) for line in [*lines, lines[-1]]]
    pieces = passages._TilePieces(tokens, np.arange(40), PassageSearchConfig())
    verify = passages._similar_stretches
    with mock.patch.object(passages, "_similar_stretches", wraps=verify) as verify_spy:
        assert pieces.passages(39, np.arange(39)) == [(0, 247, 38, 1.0)]
    assert verify_spy.call_count == 1


def test_find_signature_collisions_returns_rows_with_duplicate_signatures(spark):
    def compute_signature(number):
        return (number % 7 > 0) * (number % 3_001 - 1_500)

    def emit_signatures(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield {"signature": compute_signature(ids), "id": ids, "odd": ids % 2 == 1}

    collisions_df = find_signature_collisions(
        spark.range(0, 5_000, 1, 4),
        emit_signatures,
        "signature long, id int, odd boolean",
    )
    counts = Counter(map(compute_signature, range(5_000)))
    expected = [
        (compute_signature(n), n, n % 2 == 1)
        for n in range(5_000)
        if counts[compute_signature(n)] > 1
    ]
    assert sorted(map(tuple, collisions_df.collect())) == sorted(expected)


def test_no_exact_duplicates_remain_in_long_heavily_edited_copy(found):
    books = index_by_doc_id(found, 600, 602)
    assert not books[600].passages and len(books[601].passages) > 500
    original = books[600].text.split()
    bounds = [
        0,
        *(offset for match in books[601].passages for offset in match[:2]),
        None,
    ]
    text = build_texts_with_duplicates()[601]
    remaining = (
        text[start:end].split() for start, end in zip(bounds[::2], bounds[1::2])
    )
    original_hashes = set(map(hash, shingles(original, 50)))
    assert all(
        original_hashes.isdisjoint(map(hash, shingles(segment, 50)))
        for segment in remaining
    )


def test_deduplicates_text_of_single_repeated_word(found):
    assert [index_by_doc_id(found, 400, 402)[n].text for n in (400, 401)] == [
        "ha " * 50_000,
        "é🙂 ",
    ]


def test_edge_case_rows_are_unchanged(found):
    actual = [(row.doc_id, row.text) for row in found if row.doc_id not in range(1_000)]
    assert sorted(actual, key=repr) == sorted(
        (row[:2] for row in edge_case_rows()), key=repr
    )


def test_detects_all_exact_duplicates_in_sample_data(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    rows = remove_repeated_passages(docs).collect()
    assert (
        find_missed_duplicates(dict(collect_sorted(docs, "doc_id", "text")), rows) == []
    )
    assert 0.05 < sum(bool(row.passages) for row in rows) / len(rows) < 0.5


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
