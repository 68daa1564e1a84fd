"""Test sequence packing against the reference tokenizer and a brute-force placement search."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coverbook.llm import packing, queries, tokens
from coverbook.llm.documents import read_documents
from coverbook.llm.packing import SumOfSquaresPacker, pack, explode_pieces
from coverbook.llm.tokens import Encoder, default_tokenizer_path
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    document,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


def reference_token_ids(tokenizer, text, *suffix_ids):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *suffix_ids], "<u4").tobytes()


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    path = Path(default_tokenizer_path()).with_name(vocabulary)
    rng = random.Random(5)
    parts = [*"   \t\n\v\f\r\x00\x1c\x85\xa0́ '.,!1éΣİß中🙂", "'s", "the", "Ing", "e"]
    parts += ["<|endoftext|>", "</w>"]
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2_000)),
    ]
    encoder = Encoder(path.read_text(encoding="utf-8"))
    reference = Tokenizer.from_file(str(path))
    for batch in (texts[:2], ["a^b ^ c", "^^ x^"], texts, texts[::-1]):
        assert encoder.encode(pa.array(batch)) == [
            reference_token_ids(reference, text) for text in batch
        ]


@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimizes_sum_of_squares(sizes):
    def sum_of_squares(levels):
        return sum(
            count**2 for level, count in Counter(levels).items() if 0 < level < 12
        )

    packer, packed_sizes = SumOfSquaresPacker(12), []
    for size in sizes:
        levels = [0, *map(sum, packer.unfinished())]
        min_cost = min(
            sum_of_squares([*levels[:i], level + size, *levels[i + 1 :]])
            for i, level in enumerate(levels)
            if level + size <= 12
        )
        if full_bin := packer.place(size, size):
            assert sum(full_bin) == 12
            packed_sizes += full_bin
        assert sum_of_squares(map(sum, packer.unfinished())) == min_cost
    assert sorted(sum(packer.unfinished(), packed_sizes)) == sorted(sizes)


def test_packs_each_token_once_regardless_of_order_and_partitioning(
    spark, tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_LANE", 20)
    rows = [
        *(document(n, generate_text(n % 90, n)) for n in range(300)),
        *edge_case_rows(),
    ]
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = reference_token_ids(tokenizer, text, 2)
        byte_offsets = range(0, len(ids), 4 * 128)
        expected.update(
            (doc_id, i // 4, len(ids) // 4, ids[i : i + 4 * 128]) for i in byte_offsets
        )
    inputs = (documents(spark, rows), documents(spark, rows[::-1]).repartition(5))
    packed_a, packed_b = (
        pack(with_clashing_columns(docs), sequence_tokens=128) for docs in inputs
    )
    assert (
        Counter(
            collect_sorted(
                explode_pieces(packed_a), "doc_id", "start", "doc_tokens", "ids"
            )
        )
        == expected
    )
    assert collect_sorted(packed_a, "sequence_id", "ids") == collect_sorted(
        packed_b, "sequence_id", "ids"
    )


def test_packs_sample_contiguously_with_little_padding(spark, sample_dir, tokenizer):
    texts = collect_sorted(read_documents(spark, sample_dir), "doc_id", "text")
    ids = {n: reference_token_ids(tokenizer, text, 2) for n, text in texts}
    seq_lengths = defaultdict(int)
    for piece in sorted(
        queries.packed_pieces(spark, sample_dir).collect(), key=lambda p: p.offset
    ):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
        expected_ids = ids[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        assert piece.ids_crc32 == zlib.crc32(expected_ids)
    assert max(seq_lengths.values()) == 4_096
    assert 4 * sum(seq_lengths.values()) == sum(map(len, ids.values()))
    assert sum(seq_lengths.values()) > 0.97 * 4_096 * len(seq_lengths)


def test_empty_input_returns_no_rows(spark):
    assert pack(documents(spark, [])).collect() == []
