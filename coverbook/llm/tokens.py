"""Encode batches of texts as token ids, using any ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from coverbook.llm.words import split_words

TOKEN_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "word_bpe_49k.json"

# These two limits cap the word cache at about 100 MB per Python worker.
_REMEMBERED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_BATCH = 128
_MARKER = "^"
_PROBE_TEXT = " It's 12 o'clock,\tnaïve  Οδός!\r\nThe (end) .\v\f"


def default_tokenizer_path() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a tokenizer file, or set TOKENIZER_DIR")
    return str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))


class Encoder:
    """Encodes text without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently. In that case each
    distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[str, bytes] = {}
        self._by_word = self._encoded([_PROBE_TEXT]) == [
            b"".join(self._encoded(_PROBE_TEXT.split()))
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as little-endian uint32 bytes, empty for a null text."""
        if not self._by_word:
            return [self._encoded([text or ""])[0] for text in texts.to_pylist()]
        words = split_words(texts)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        encoded_words = pa.array(self._looked_up(vocabulary), pa.large_binary()).take(
            words.codes
        )
        _, word_offsets, ids = encoded_words.buffers()
        text_offsets = np.frombuffer(word_offsets, np.int64)[words.bounds].tolist()
        return [ids[start:end].to_pybytes() for start, end in pairwise(text_offsets)]

    def _looked_up(self, words: list[str]) -> list[bytes]:
        token_ids = list(map(self._remembered.get, words))
        cache_misses = [i for i, ids in enumerate(token_ids) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_BATCH):
            indices = cache_misses[start : start + _WORDS_PER_BATCH]
            for i, ids in zip(
                indices, self._encoded_together([words[i] for i in indices])
            ):
                token_ids[i] = ids
        free_slots = max(_REMEMBERED_WORDS - len(self._remembered), 0)
        cacheable = (
            i
            for i in cache_misses[:free_slots]
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH
        )
        self._remembered.update((words[i], token_ids[i]) for i in cacheable)
        return token_ids

    def _encoded_together(self, words: list[str]) -> list[bytes]:
        """Encode words as one delimited string for speed, or separately on delimiter collision."""
        joined, delimiter = self._encoded([f" {_MARKER} ".join(words), _MARKER])
        parts = joined.split(delimiter) if delimiter else []
        is_aligned = not any(len(part) % TOKEN_TYPE.itemsize for part in parts)
        return (
            parts if len(parts) == len(words) and is_aligned else self._encoded(words)
        )

    def _encoded(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN_TYPE).tobytes() for encoding in encodings]


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the encoder shared by a Python worker's tasks, limited to that worker's one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
