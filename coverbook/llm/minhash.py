"""Executor-side near-duplicate detection: b-bit MinHash signatures and exact verification.

A signature keeps only the lowest b bits of each min-hash (Li and König, 2010), packed into b bit
planes. Two signatures are compared with XOR and a popcount. Different min-hashes still collide in b
bits with probability 2**-b, and the similarity estimate corrects for that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from coverbook.llm.tasks import Batches, coalesce_batches, groups, split_batches
from coverbook.llm.words import splitmix64_mix, shingle_hashes, word_hashes

_SHINGLES_PER_BATCH = 256
_ROWS_PER_BATCH = 32


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two sets with Jaccard similarity s share no band with probability
    (1 - s ** rows_per_band) ** bands: by default 3 in a million at 0.8, and 2 in a billion at 0.85.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 42
    rows_per_band: int = 6
    bits: int = 2

    @cached_property
    def multipliers(self) -> np.ndarray:
        """One odd multiplier per hash function, with the count rounded up to fill 64-bit words."""
        num_hashes = 64 * math.ceil(self.bands * self.rows_per_band / 64)
        return splitmix64_mix(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)

    @cached_property
    def min_estimate(self) -> float:
        """Cutoff five standard errors below the threshold. Pairs estimated lower are pruned."""
        collision_prob = 2.0**-self.bits
        threshold = self.min_percent / 100
        match_prob = collision_prob + (1 - collision_prob) * threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / len(self.multipliers)) / (
            1 - collision_prob
        )
        return threshold - 5 * std_error


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes.

    A text with fewer than ``width`` words forms a single shingle.
    """
    words, offsets = word_hashes(texts)
    shingles = shingle_hashes(words, width)
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            ordered = np.sort(shingles[start : end - width + 1])
            shingle_sets.append(
                np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])
            )
        else:
            shingle_sets.append(shingle_hashes(words[start:end], max(end - start, 1)))
    return shingle_sets


def sketch(batches: Batches, likeness: MinHashConfig) -> Batches:
    """Replace ``text`` with its shingle set's size, digest, packed signature and band buckets."""
    for batch in split_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], likeness.shingle_words)
        min_hashes = splitmix64_mix(
            np.array(
                [_compute_min_hashes(s, likeness.multipliers) for s in shingle_sets],
                np.uint64,
            )
        )
        planes = [
            np.packbits((min_hashes & (1 << bit)) > 0, axis=1)
            for bit in range(likeness.bits)
        ]
        buckets = np.arange(likeness.bands, dtype=np.uint64)
        for row in range(likeness.rows_per_band):
            buckets = splitmix64_mix(
                buckets + min_hashes[:, row * likeness.bands :][:, : likeness.bands]
            )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in batch.column_names if name != "text"},
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                "signature": pa.array(map(bytes, np.hstack(planes)), pa.binary()),
                "buckets": pa.array(list(buckets.view(np.int64))),
            }
        )


def to_bit_planes(signatures: pa.Array, bits: int) -> np.ndarray:
    """Convert packed signatures to 64-bit words, indexed by plane, word and signature."""
    words = np.frombuffer(
        b"".join(signatures.to_numpy(zero_copy_only=False)), np.uint64
    )
    return np.ascontiguousarray(
        words.reshape(len(signatures), bits, -1).transpose(1, 2, 0)
    )


def estimate_similarity(
    left_planes: np.ndarray, right_planes: np.ndarray
) -> np.ndarray:
    """Estimate the pairwise Jaccard similarities between two outputs of ``to_bit_planes``."""
    bits, num_words, _ = left_planes.shape
    mismatches = np.bitwise_or.reduce(
        left_planes[..., None] ^ right_planes[..., None, :]
    )
    match_rate = 1 - np.bitwise_count(mismatches).sum(axis=0, dtype=np.int32) / (
        64 * num_words
    )
    collision_prob = 2.0**-bits
    return (match_rate - collision_prob) / (1 - collision_prob)


def screen(batches: Batches, likeness: MinHashConfig) -> Batches:
    """For each set in each ``tile``, find the blocks with a candidate match on another ``side``."""
    tiles = groups(batches, "tile")
    return coalesce_batches(
        chunk for tile in tiles for chunk in _screen_tile(tile, likeness)
    )


def confirm(batches: Batches, likeness: MinHashConfig) -> Batches:
    """Merge the sets in each ``cell`` into connected components by exact Jaccard similarity.

    Sets with the same ``label`` are already connected. Each set found to be connected to an earlier
    label yields one row with the earliest such label, which avoids emitting every pair.
    """
    return coalesce_batches(
        _verify_cell(cell, likeness) for cell in groups(batches, "cell")
    )


def _compute_min_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    values = shingles.astype(np.uint32)[:, None] | np.uint32(1)
    min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_BATCH):
        hashed = values[start : start + _SHINGLES_PER_BATCH] * multipliers
        np.minimum(min_hashes, hashed.min(axis=0), out=min_hashes)
    return min_hashes


def _candidate_pair_mask(
    batch: pa.RecordBatch, labels: np.ndarray, likeness: MinHashConfig
) -> np.ndarray:
    """Return a mask of the pairs that differ in label and pass the size and signature filters."""
    sizes = batch["n_shingles"].to_numpy()
    planes = to_bit_planes(batch["signature"], likeness.bits)
    mask = np.zeros((len(labels), len(labels)), bool)
    # Candidate pairs span two labels, so one label's rows can be skipped. Skip the median label,
    # which is the majority label if there is one.
    probe_rows = np.flatnonzero(labels != np.sort(labels)[len(labels) // 2])
    for start in range(0, len(probe_rows), _ROWS_PER_BATCH):
        rows = probe_rows[start : start + _ROWS_PER_BATCH]
        min_sizes = np.minimum(sizes[rows, None], sizes)
        max_sizes = np.maximum(sizes[rows, None], sizes)
        mask[rows] = (
            (labels[rows, None] != labels)
            & (100 * min_sizes >= likeness.min_percent * max_sizes)
            & (estimate_similarity(planes[..., rows], planes) >= likeness.min_estimate)
        )
    return mask | mask.T


def _screen_tile(
    tile: pa.RecordBatch, likeness: MinHashConfig
) -> Iterator[dict[str, np.ndarray]]:
    rows, candidates = np.nonzero(
        _candidate_pair_mask(tile, tile["side"].to_numpy(), likeness)
    )
    if len(rows):
        blocks, block_indices = np.unique(tile["block"].to_numpy(), return_inverse=True)
        has_candidate = np.zeros((len(tile), len(blocks)), bool)
        has_candidate[rows, block_indices[candidates]] = True
        rows, other_block_indices = np.nonzero(has_candidate)
        yield {
            "set_id": tile["set_id"].to_numpy()[rows],
            "block": blocks[block_indices[rows]],
            "other_block": blocks[other_block_indices],
        }


def _verify_cell(
    cell: pa.RecordBatch, likeness: MinHashConfig
) -> dict[str, np.ndarray]:
    labels = cell["label"].to_numpy()
    _, first_rows, label_indices = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_rows[label_indices]
    candidate_mask = np.triu(_candidate_pair_mask(cell, labels, likeness))
    if candidate_mask.any():
        shingle_sets = build_shingle_sets(cell["text"], likeness.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        encoded_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
        in_current_set = np.zeros(len(vocabulary), bool)
        for row, is_candidate in enumerate(candidate_mask):
            candidates = np.flatnonzero(is_candidate & (roots != roots[row]))
            if not len(candidates):
                continue
            in_current_set[encoded_sets[row]] = True
            intersection_sizes = np.array(
                [
                    np.count_nonzero(in_current_set[encoded_sets[other]])
                    for other in candidates
                ]
            )
            in_current_set[encoded_sets[row]] = False
            union_sizes = sizes[row] + sizes[candidates] - intersection_sizes
            roots_to_merge = roots[
                [
                    row,
                    *candidates[
                        100 * intersection_sizes >= likeness.min_percent * union_sizes
                    ],
                ]
            ]
            if len(roots_to_merge) > 1:
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    label_changed = labels[roots] != labels
    return {
        "set_id": cell["set_id"].to_numpy()[label_changed],
        "label": labels[roots][label_changed],
    }
