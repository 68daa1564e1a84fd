"""Split batches of texts into words and hashed word shingles, stored as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


class Words(NamedTuple):
    """Words encoded as ``vocabulary`` indices. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    flat_words = word_lists.flatten()
    empty_indices = np.flatnonzero(pc.binary_length(flat_words).to_numpy() == 0)
    encoded = flat_words.dictionary_encode()
    offsets = word_lists.offsets.to_numpy()
    codes = np.delete(encoded.indices.to_numpy(), empty_indices)
    return Words(
        encoded.dictionary, codes, offsets - np.searchsorted(empty_indices, offsets)
    )


def word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each word, in code points."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    is_whitespace = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    return boundaries[::2], boundaries[1::2]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and each text's offsets into them."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    return hashes[words.codes], words.bounds


def shingle_hashes(hashed_words: np.ndarray, width: int) -> np.ndarray:
    """Hash every shingle of ``width`` consecutive words."""
    num_shingles = max(len(hashed_words) - width + 1, 0)
    hashes = hashed_words[:num_shingles].copy()
    for offset in range(1, width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += hashed_words[offset : offset + num_shingles]
    return splitmix64_mix(hashes)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
