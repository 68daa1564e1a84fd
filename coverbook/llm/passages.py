"""Detect and remove passages that are near-duplicates of a passage in an earlier document.

Tokens are word shingles. For a given hash function, all subsequences of a text that contain a
token and no smaller one share its min-hash. These *compact windows* (Peng, Wang and Deng, 2023)
are the nodes of the Cartesian tree of the token hashes, and only about 2n/t of them can contain a
passage of t tokens. A few rows therefore represent all subsequences of the minimum length.

1. Join the windows of each band's hash functions on their intervals of start positions. All
   subsequences in one intersection share every min-hash of the band, which forms its signature.
2. Join each interval to the earliest interval in the corpus with the same signature. A passage
   in a million documents yields a million candidates rather than all pairs of them.
3. Shuffle the shingles around each earliest interval to the later documents in small blocks.
   Extend each match as far as possible and verify its Jaccard similarity.
4. The earliest interval may share only a few words with later ones that are similar to each other,
   so also verify the remaining text against all earlier segments that had a collision. Skip only
   pairs that cannot contain a passage: those that share none of a few rare *probe* shingles.
   Common boilerplate below the minimum length therefore generates no pairs.
5. Avoid materializing those pairs as rows. Group the pieces of text that share probes into tiles
   of bounded size, prune most pairs in bulk by counting shared shingles, and verify the rest.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.distributed.cluster import get_shuffle_partitions
from coverbook.distributed.joins import lookup_join, salted_join
from coverbook.distributed.scratch import stage_to_parquet, temporary_table
from coverbook.functions.numbers import integer_divide
from coverbook.llm.documents import document_key, select_id_and_text
from coverbook.llm.shared_rows import Columns, find_signature_collisions
from coverbook.llm.tasks import Batches, groups, map_batches, split_batches
from coverbook.llm.words import splitmix64_mix, shingle_hashes, word_hashes, word_spans

_BLOCK_SHINGLES = 64
_SEGMENTS_PER_BATCH = 512
# Match each probe against its earliest source, then the earliest in each of 64 buckets, then all.
# Probes are dropped once their text is removed, so documents sharing a passage aren't all paired.
_DOC_FREQUENCY_TIERS = (1, 64, None)
# Probes whose earliest sources fall in one run of this many blocks form a group with their sources.
_GROUP_BLOCKS = 8
# Approximate maximum number of pieces on each side (probe and source) of a tile.
_TILE_PIECES = 1024
_WAVE_GROWTH = 4
_PASSAGES_PER_BATCH = 10_000
# Relax similarity bounds by this much so that rounding errors never prune a valid passage.
_TOLERANCE = 1e-4
# An odd multiplier that permutes positions, and its inverse modulo 2**32.
_PERMUTATION_MULTIPLIER = 0x9E3779B1
_INVERSE_MULTIPLIER = pow(_PERMUTATION_MULTIPLIER, -1, 2**32)
_RANK_MASK = np.uint64(2**64 - 2**32)

_WINDOWS_SCHEMA = "signature long, doc_id long, first int, last int"
_POSTINGS_SCHEMA = "signature long, doc_id long, start int, place int, uncut boolean"
_KEY_FIELD = "key struct<doc_id: long, text_hash: long>"
_PROBES_SCHEMA = f"{_KEY_FIELD}, start int, signature long, holders long, place long, first long, last long"
_BLOCKS_SCHEMA = "source_id long, block long, shingles binary"
_PASSAGES_FIELD = "passages array<struct<start: long, end: long, source_id: long, similarity: double>>"
_SEGMENTS_FIELD = (
    "stretches array<"
    "struct<start: int, shingles: array<long>, uncut: array<boolean>, packed: binary>>"
)
_PAIRED_SCHEMA = (
    f"{_KEY_FIELD}, start long, end long, source_id long, similarity double"
)
_VERIFIED_SCHEMA = f"{_KEY_FIELD}, {_PASSAGES_FIELD}, {_SEGMENTS_FIELD}"
_RESULT_SCHEMA = (
    f"doc_id long, text string, n_words long, removed_words long, {_PASSAGES_FIELD}"
)
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "source_id": pa.int64(),
        "similarity": pa.float64(),
    }
)
_SEGMENT_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "shingles": pa.list_(pa.int64()),
        "uncut": pa.list_(pa.bool_()),
        "packed": pa.binary(),
    }
)
_KEYED_PASSAGE_TYPE = pa.struct(
    [
        pa.field("key", pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})),
        *_PASSAGE_TYPE,
    ]
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and MinHash LSH parameters for near-duplicate passage detection.

    Two minimum-length passages with similarity s share a signature with probability at least
    1 - (1 - s ** hashes_per_band) ** bands. Identical passages always collide, and longer ones have
    many chances to. A passage ends at a gap of more than ``max_gap_words`` unmatched words.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    max_gap_words: int = 8
    bands: int = 6
    hashes_per_band: int = 2

    @property
    def min_shingles(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


class CompactWindows(NamedTuple):
    """Windows whose subsequences start in [``first``, ``last``] and have their min-hash at ``centre``."""

    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray


class Passage(NamedTuple):
    """A word range [``start``, ``end``) that nearly duplicates a passage in an earlier document."""

    start: int
    end: int
    source_id: int
    similarity: float


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove from each text the passages that also appear in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words`` before removal,
    ``removed_words``, and ``passages``. Each passage has ``start`` and ``end`` code point offsets
    into the original text, the earlier document's ``source_id``, and the verified ``similarity``.

    Null texts and texts below the minimum passage length are unchanged. A text is never compared
    with itself or with rows that share its id. Rows with a null id are excluded from all
    comparisons. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    verified = _find_verified_passages(
        texts.filter(F.col("doc_id").isNotNull()), search
    )
    with temporary_table(verified, "verified-passages") as staged_verified:
        segments = staged_verified.select("key", "key.doc_id", F.inline("stretches"))
        passage_dfs = [
            staged_verified.select("key", F.inline("passages")),
            *_find_remaining_passages(segments, search),
        ]
        passages = (
            reduce(DataFrame.union, passage_dfs)
            .groupBy("key")
            .agg(F.collect_set(F.struct(*Passage._fields)).alias("passages"))
        )
        passages = stage_to_parquet(passages, "passages")
    # Force a sort-merge join: the passages table grows with the corpus and must not be broadcast.
    texts_with_passages = texts.select("*", document_key()).join(
        passages.hint("merge"), "key", "left"
    )
    return map_batches(
        texts_with_passages.drop("key"), _remove_passages_from_batches, _RESULT_SCHEMA
    )


def compact_windows(
    ranks: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
) -> CompactWindows:
    """Compute compact windows for the subsequences of ``width`` tokens in each range [left, right).

    All Cartesian trees are built together, top-down and level by level, skipping subtrees narrower
    than ``width``. Ranks are 32-bit. Ties are broken by permuted position, which keeps the tree
    shallow for repetitive text.
    """
    keys = _tie_breakers(len(ranks))
    keys[:-1] |= ranks.astype(np.uint64) << np.uint64(32)
    return _build_tree_nodes(keys, left, right, width)


def _tie_breakers(count: int) -> np.ndarray:
    return (
        np.arange(count + 1, dtype=np.uint32) * np.uint32(_PERMUTATION_MULTIPLIER)
    ).astype(np.uint64)


def _build_tree_nodes(
    keys: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
) -> CompactWindows:
    """Build Cartesian tree nodes level by level, storing each level as an array of range bounds.

    Each key packs a rank in its high 32 bits and a tie breaker in its low 32 bits.
    """
    ranges = np.column_stack([left, right])
    levels = [np.empty((0, 4), np.int64)]
    while len(ranges := ranges.compress(ranges[:, 1] - ranges[:, 0] >= width, axis=0)):
        min_keys = np.minimum.reduceat(keys[: ranges[-1, 1] + 1], ranges.ravel())[::2]
        children = ranges.astype(np.int64, copy=False).repeat(2, axis=1)
        children[:, 1] = min_keys.astype(np.uint32) * np.uint32(_INVERSE_MULTIPLIER)
        children[:, 2] = children[:, 1] + 1
        levels.append(children)
        ranges = children.reshape(-1, 2)
    nodes = np.concatenate(levels)
    left, centre, _, right = nodes.take(np.argsort(nodes[:, 1]), axis=0).T
    first = np.maximum(left, centre - width + 1)
    last = np.minimum(centre, right - width)
    return CompactWindows(first, last, centre)


def _find_verified_passages(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return each colliding document's passages and the segments (``stretches``) to compare further."""
    candidates = _find_candidate_blocks(texts, search)
    block_requests = (
        candidates.dropna(subset="block")
        .groupBy(F.col("source_id").alias("doc_id"))
        .agg(F.collect_set("block").alias("blocks"))
    )
    blocks = map_batches(
        texts.join(block_requests, "doc_id"),
        _split_into_blocks,
        _BLOCKS_SCHEMA,
        search=search,
    )
    candidate_struct = F.struct("source_id", "block", "first", "last", "shingles")
    candidates_by_doc = (
        salted_join(candidates, blocks, ["source_id", "block"], "left")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(candidate_struct)).alias("clues"))
    )
    # Both joins reuse the same shuffle of the texts.
    candidate_docs = texts.join(candidates_by_doc, "doc_id").select(
        document_key(), "text", "clues"
    )
    return map_batches(
        candidate_docs, _verify_collisions, _VERIFIED_SCHEMA, search=search
    )


def _find_candidate_blocks(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the blocks of earlier documents that each document may duplicate, with start positions.

    ``block`` is null when the earliest interval is elsewhere in the same document.
    """
    collisions = find_signature_collisions(
        texts, _compute_interval_signatures, _WINDOWS_SCHEMA, search=search
    )
    begin = F.greatest(F.col("source_first") - search.min_shingles, F.lit(0))
    end = F.col("source_last") + 2 * search.min_shingles
    blocks = F.sequence(
        *(integer_divide(bound, _BLOCK_SHINGLES) for bound in (begin, end))
    )
    has_earlier_source = F.col("source_id") < F.col("doc_id")
    with temporary_table(collisions, "compact-windows") as intervals:
        earliest_intervals = intervals.groupBy("signature").agg(
            F.count("*").alias("holders"),
            F.min("doc_id").alias("source_id"),
            *(
                F.min_by(name, "doc_id").alias(f"source_{name}")
                for name in ("first", "last")
            ),
        )
        candidates = (
            salted_join(
                intervals,
                earliest_intervals.filter(F.col("holders") > 1),
                ["signature"],
            )
            .filter(has_earlier_source | (F.col("first") != F.col("source_first")))
            # Adjacent intervals need the same blocks, so explode them after the shuffle.
            .repartition("doc_id")
            .withColumn("block", F.explode_outer(F.when(has_earlier_source, blocks)))
            .groupBy("doc_id", "source_id", "block")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )
        return stage_to_parquet(candidates, "wanted-blocks")


def _find_remaining_passages(
    stretches: DataFrame, search: PassageSearchConfig
) -> Iterator[DataFrame]:
    """Yield, by ``key``, passages that each segment's remaining text shares with earlier segments."""
    probes, all_sources = _find_probes_and_sources(stretches, search)
    for n_buckets in _DOC_FREQUENCY_TIERS:
        if probes.isEmpty():
            break
        sources = all_sources
        if n_buckets:
            bucket = F.pmod(F.xxhash64("source.doc_id"), F.lit(n_buckets)).alias("lot")
            sources = all_sources.groupBy("signature", bucket).agg(
                F.min("source").alias("source")
            )
        passages = _verify_candidate_pairs(
            _build_group_members(probes, sources), stretches, search
        )
        yield passages
        removed_ranges = passages.select("key", "start", "end").toDF(
            "cut_key", "cut_start", "cut_end"
        )
        overlaps_removed = (
            (F.col("key") == F.col("cut_key"))
            & (F.col("cut_start") < F.col("start") + F.col("first") + search.min_words)
            & (F.col("cut_end") > F.col("start") + F.col("last"))
        )
        if n_buckets:
            # With only two occurrences, one is the probe and the other its already checked source.
            pending_probes = probes.filter(F.col("holders") > 2)
            probes = stage_to_parquet(
                pending_probes.join(removed_ranges, overlaps_removed, "left_anti"),
                "probes",
            )


def _piece_key(doc_id: str) -> Column:
    """Build the key of the segment block that contains the position ``place``."""
    return F.struct(
        doc_id, "start", integer_divide(F.col("place"), _BLOCK_SHINGLES).alias("block")
    )


def _find_probes_and_sources(
    stretches: DataFrame, search: PassageSearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return probe shingles with their group id (``crowd``), and each ``source`` piece containing one."""
    postings = find_signature_collisions(
        stretches.drop("key", "packed"), _build_postings, _POSTINGS_SCHEMA
    )
    with temporary_table(postings, "shared-shingles") as shared_postings:
        shingle_stats = shared_postings.groupBy("signature").agg(
            F.count("*").alias("holders"), F.min("doc_id").alias("source_id")
        )
        segment_matches = (
            salted_join(shared_postings.filter("uncut"), shingle_stats, ["signature"])
            .filter(F.col("source_id") < F.col("doc_id"))
            .repartition("doc_id", "start")
            .groupBy("doc_id", "start")
            .agg(
                F.collect_list(F.struct("place", "holders")).alias("seen"),
                (F.max("place") - F.min("place") + 1).alias("reach"),
            )
            .filter(F.col("reach") >= search.min_shingles)
        )
        candidates = stretches.join(segment_matches, ["doc_id", "start"])
        probes = stage_to_parquet(
            map_batches(candidates, _build_probes, _PROBES_SCHEMA, search=search),
            "probes",
        )
        sources = lookup_join(
            shared_postings, probes.select("signature").distinct(), ["signature"]
        )
        sources = sources.select(
            "signature", _piece_key("doc_id").alias("source")
        ).distinct()
        sources = stage_to_parquet(sources, "probe-holders")
    block_group = integer_divide(F.col("source.block"), _GROUP_BLOCKS)
    signature_groups = (
        sources.groupBy("signature")
        .agg(F.min("source").alias("source"))
        .select(
            "signature",
            F.xxhash64("source.doc_id", "source.start", block_group).alias("crowd"),
        )
    )
    return (
        stage_to_parquet(
            salted_join(probes, signature_groups, ["signature"]), "probes"
        ),
        sources,
    )


def _build_group_members(probes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the probe and source pieces of each group (``crowd``) with the ``signatures`` to match on."""
    latest_probes = probes.groupBy("signature", "crowd").agg(
        F.max("key.doc_id").alias("latest")
    )
    source_members = (
        salted_join(sources, latest_probes, ["signature"])
        .filter(F.col("source.doc_id") < F.col("latest"))
        .select("crowd", F.lit(False), "source", "signature")
    )
    return (
        probes.select("crowd", F.lit(True), _piece_key("key.doc_id"), "signature")
        .union(source_members)
        .toDF("crowd", "is_probing", "piece", "signature")
        .groupBy("crowd", "is_probing", "piece")
        .agg(F.collect_set("signature").alias("signatures"))
    )


def _verify_candidate_pairs(
    members: DataFrame, stretches: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Verify each probe piece against its sources, including the surrounding shingles on both sides."""
    margin = 2 * search.min_shingles
    block_start = F.col("block") * _BLOCK_SHINGLES
    begin = F.greatest(block_start - margin, F.lit(0))
    end = block_start + _BLOCK_SHINGLES + margin
    packed_context = F.substring(
        "packed", (4 * begin + 1).cast("int"), (4 * (end - begin)).cast("int")
    )
    with temporary_table(members, "crowd-members") as staged_members:
        pieces = (
            _assign_tiles(staged_members)
            .join(
                stretches.select("doc_id", "start", "key", "packed"),
                ["doc_id", "start"],
            )
            .withColumns({"begin": F.col("start") + begin, "packed": packed_context})
            # Tiles are small but CPU-heavy, so set the partition count to prevent AQE coalescing.
            .repartition(get_shuffle_partitions(members.sparkSession), "tile")
            .dropDuplicates(["tile", "is_probing", "key", "start", "block"])
            .sortWithinPartitions("tile")
        )
        passages = (
            map_batches(pieces, _verify_tiles, _PAIRED_SCHEMA, search=search)
            .groupBy("key", "start", "end")
            .agg(F.min(F.struct("source_id", "similarity")).alias("earliest"))
        )
        return stage_to_parquet(
            passages.select("key", "start", "end", "earliest.*"), "paired-passages"
        )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash both sides of large groups into buckets, with one ``tile`` per probe/source bucket pair."""
    is_probing = F.col("is_probing")
    sides = {"rows": is_probing, "columns": ~is_probing}
    large_groups = (
        members.groupBy("crowd")
        .agg(
            *(
                F.ceil(F.count_if(side) / _TILE_PIECES).alias(name)
                for name, side in sides.items()
            )
        )
        .filter(F.greatest(*sides) > 1)
    )
    bucketed = lookup_join(members, large_groups, ["crowd"], "left")
    for name, side in sides.items():
        n_buckets = F.greatest(name, F.lit(1))
        bucket = F.array(F.pmod(F.xxhash64("piece"), n_buckets))
        all_buckets = F.sequence(F.lit(0), n_buckets - 1)
        bucketed = bucketed.withColumn(
            name, F.explode(F.when(side, bucket).otherwise(all_buckets))
        )
    tile = F.xxhash64("crowd", *sides).alias("tile")
    return bucketed.select(tile, is_probing, "piece.*", "signatures")


def _compute_interval_signatures(
    batches: Batches, search: PassageSearchConfig
) -> Iterator[Columns]:
    seeds = splitmix64_mix(
        np.arange(1, search.bands * search.hashes_per_band + 1, dtype=np.uint64)
    )
    for batch in split_batches(batches):
        words, offsets = word_hashes(batch["text"])
        tokens = shingle_hashes(words, search.shingle_words)
        left = offsets[:-1]
        right = offsets[1:] - search.shingle_words + 1
        tie_breakers = _tie_breakers(len(tokens))
        keys = tie_breakers.copy()
        for band, band_seeds in enumerate(
            seeds.reshape(search.bands, -1) | np.uint64(1)
        ):
            trees = []
            for seed in band_seeds:
                np.multiply(tokens, seed, out=keys[:-1])
                keys &= _RANK_MASK
                keys |= tie_breakers
                trees.append(_build_tree_nodes(keys, left, right, search.min_shingles))
            first, last, signature = _join_intervals(trees, tokens, band)
            row = np.searchsorted(offsets, first, "right") - 1
            yield {
                "signature": signature.view(np.int64),
                "doc_id": batch["doc_id"].to_numpy()[row],
                "first": first - offsets[row],
                "last": last - offsets[row],
            }


def _join_intervals(
    trees: list[CompactWindows], tokens: np.ndarray, band: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start intervals over which every tree's min-hash is constant, and their signatures."""
    first = np.sort(np.concatenate([tree.first for tree in trees]), kind="stable")
    last = np.full(len(first), len(tokens))
    signature = np.full(len(first), band, np.uint64)
    for tree in trees:
        window = np.searchsorted(tree.first, first, "right") - 1
        last = np.minimum(last, tree.last[window])
        signature = splitmix64_mix(signature + tokens[tree.centre[window]])
    is_run_start = np.ones(len(first), bool)
    is_run_start[1:] = (signature[1:] != signature[:-1]) | (first[1:] > last[:-1] + 1)
    return first[is_run_start], last[np.roll(is_run_start, -1)], signature[is_run_start]


def _iter_text_shingles(
    texts: pa.Array, search: PassageSearchConfig
) -> Iterator[np.ndarray]:
    words, offsets = word_hashes(texts)
    tokens = shingle_hashes(words, search.shingle_words)
    for start, end in pairwise(offsets.tolist()):
        yield tokens[start : max(start, end - search.shingle_words + 1)]


def _split_into_blocks(batches: Batches, search: PassageSearchConfig) -> Batches:
    """Yield the requested blocks as 32-bit shingle hashes, which suffice for comparing two texts."""
    for batch in split_batches(batches):
        block_requests = batch["blocks"]
        shingles = [
            tokens[block * _BLOCK_SHINGLES :][:_BLOCK_SHINGLES]
            .astype(np.uint32)
            .tobytes()
            for tokens, blocks in zip(
                _iter_text_shingles(batch["text"], search), block_requests
            )
            for block in blocks.as_py()
        ]
        yield pa.record_batch(
            {
                "source_id": np.repeat(
                    batch["doc_id"].to_numpy(), block_requests.value_lengths()
                ),
                "block": block_requests.flatten(),
                "shingles": pa.array(shingles, pa.binary()),
            }
        )


def _verify_collisions(batches: Batches, search: PassageSearchConfig) -> Batches:
    for batch in split_batches(batches):
        passages, segments = [], []
        for tokens, candidates in zip(
            _iter_text_shingles(batch["text"], search),
            _iter_tuple_lists(batch["clues"]),
        ):
            passages.append(
                list(
                    _match_candidate_blocks(
                        tokens.astype(np.uint32), candidates, search
                    )
                )
            )
            segments.append(
                list(
                    _extract_collision_segments(
                        tokens, candidates, passages[-1], search
                    )
                )
            )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "passages": pa.array(passages, pa.list_(_PASSAGE_TYPE)),
                "stretches": pa.array(segments, pa.list_(_SEGMENT_TYPE)),
            }
        )


def _iter_tuple_lists(lists: pa.ListArray) -> Iterator[list[tuple]]:
    """Convert each list of structs to a list of tuples, treating null lists as empty."""
    rows = zip(*(field.to_numpy(False).tolist() for field in lists.flatten().flatten()))
    return (
        list(islice(rows, count))
        for count in lists.value_lengths().fill_null(0).to_numpy()
    )


def _extract_collision_segments(
    tokens: np.ndarray,
    candidates: list[tuple],
    passages: list[Passage],
    search: PassageSearchConfig,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, bytes]]:
    """Yield the segments around collisions as (start, shingles, retained mask, packed 32-bit hashes).

    Collisions inside an exact duplicate are skipped because the earlier document covers them.
    """
    width = search.min_shingles
    has_collision = np.zeros(max(len(tokens) - width + 1, 0), bool)
    is_retained = np.ones(len(tokens), bool)
    for _, _, first, last, _ in candidates:
        has_collision[first : last + 1] = True
    for passage in passages:
        is_retained[max(passage.start - search.shingle_words + 1, 0) : passage.end] = (
            False
        )
        if passage.similarity == 1:
            has_collision[passage.start : passage.end - search.min_words + 1] = False
    starts = np.flatnonzero(has_collision)
    if len(starts):
        for nearby_starts in np.split(
            starts, np.flatnonzero(np.diff(starts) > 3 * width) + 1
        ):
            begin = max(int(nearby_starts[0]) - width, 0)
            end = nearby_starts[-1] + 2 * width
            segment = tokens[begin:end]
            yield begin, segment.view(np.int64), is_retained[begin:end], segment.astype(
                np.uint32
            ).tobytes()


def _build_postings(batches: Batches) -> Iterator[Columns]:
    for input_batch in batches:
        for offset in range(0, len(input_batch), _SEGMENTS_PER_BATCH):
            batch = input_batch.slice(offset, _SEGMENTS_PER_BATCH)
            lengths = batch["shingles"].value_lengths().to_numpy()
            positions = np.arange(lengths.sum()) - np.repeat(
                np.cumsum(lengths) - lengths, lengths
            )
            yield {
                "signature": batch["shingles"].flatten().to_numpy(),
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), lengths),
                "start": np.repeat(batch["start"].to_numpy(), lengths),
                "place": positions,
                "uncut": batch["uncut"].flatten().to_numpy(False),
            }


def _build_probes(batches: Batches, search: PassageSearchConfig) -> Batches:
    for batch in batches:
        probes = []
        for row, (shingles, matches) in enumerate(
            zip(batch["shingles"], batch["seen"])
        ):
            tokens = shingles.values.to_numpy()
            positions, counts = (field.to_numpy() for field in matches.values.flatten())
            # Out-of-range positions belong to another text with the same id.
            frequencies = np.zeros(max(len(tokens), positions.max() + 1), np.int64)
            np.maximum.at(frequencies, positions, counts)
            for position, first, last in _select_probe_positions(
                tokens, frequencies[: len(tokens)], search
            ):
                probes.append(
                    (
                        row,
                        tokens[position],
                        frequencies[position],
                        position,
                        first,
                        last,
                    )
                )
        rows, *columns = np.array(probes, np.int64).reshape(-1, 6).T.copy()
        probe_columns = dict(
            zip(("signature", "holders", "place", "first", "last"), columns)
        )
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in ("key", "start")} | probe_columns
        )


def _select_probe_positions(
    tokens: np.ndarray, frequencies: np.ndarray, search: PassageSearchConfig
) -> Iterator[tuple[int, int, int]]:
    """Select rare shingles so that every passage shares at least one with its source.

    Yields each probe's position and the first and last passage start it covers. ``frequencies`` is
    0 where no earlier document contains the shingle. A passage starts and ends on shared shingles,
    has few unmatched ones, and has a shared shingle in every window wider than the maximum gap.
    """
    width = search.min_shingles
    gap_window = search.max_gap_words + search.shingle_words
    is_shared = frequencies > 0
    is_first = _first_occurrence_mask(tokens)
    slack = np.append(
        0, np.cumsum(1 - search.min_similarity + 1e-6 - (is_first & ~is_shared))
    )
    max_end_slack = np.maximum.accumulate(
        np.where(is_shared, slack[1:], -np.inf)[::-1]
    )[::-1][width - 1 :]
    starts = np.flatnonzero(
        is_shared[: len(max_end_slack)] & (max_end_slack >= slack[: len(max_end_slack)])
    )
    costs = np.convolve(frequencies, np.ones(gap_window, np.int64))[gap_window - 1 :]
    while len(starts):
        first = int(starts[0])
        min_cost_start = (
            first + width - 1 - int(np.argmin(costs[first : first + width][::-1]))
        )
        covered_starts, starts = np.split(
            starts, [np.searchsorted(starts, min_cost_start, "right")]
        )
        if frequencies[covered_starts].sum() <= costs[min_cost_start]:
            yield from ((start, start, start) for start in covered_starts.tolist())
        else:
            positions = min_cost_start + np.flatnonzero(
                is_shared[min_cost_start : min_cost_start + gap_window]
            )
            yield from (
                (position, first, int(covered_starts[-1]))
                for position in positions.tolist()
            )


def _verify_tiles(batches: Batches, search: PassageSearchConfig) -> Batches:
    passage_rows = (
        row
        for tile in groups(batches, "tile")
        for row in _find_tile_passages(tile, search)
    )
    while rows := list(islice(passage_rows, _PASSAGES_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _KEYED_PASSAGE_TYPE))


def _find_tile_passages(
    tile: pa.RecordBatch, search: PassageSearchConfig
) -> Iterator[tuple]:
    """Yield the passages that each probe piece shares with earlier sources containing its probes."""
    ids = tile["doc_id"].to_numpy()
    is_probing = tile["is_probing"].to_numpy(False)
    signatures = tile["signatures"].to_numpy(False)
    inverted_index = defaultdict(list)
    for row in np.flatnonzero(~is_probing).tolist():
        for signature in signatures[row].tolist():
            inverted_index[signature].append(row)
    tokens = [
        np.frombuffer(packed, np.uint32) for packed in tile["packed"].to_numpy(False)
    ]
    pieces = _TilePieces(tokens, ids, search)
    for row in np.flatnonzero(is_probing).tolist():
        source_rows = np.fromiter(
            set().union(*(inverted_index[probe] for probe in signatures[row].tolist())),
            int,
        )
        if passages := pieces.passages(row, source_rows[ids[source_rows] < ids[row]]):
            key = tile["key"][row].as_py()
            begin = tile["begin"][row].as_py()
            for first, last, *match_fields in passages:
                yield key, begin + first, begin + last + search.shingle_words, *match_fields


class _TilePieces:
    """The pieces of a tile, with shingles dictionary-encoded for vectorized one-to-many comparison."""

    def __init__(
        self, tokens: list[np.ndarray], ids: np.ndarray, search: PassageSearchConfig
    ) -> None:
        self.tokens = tokens
        self.ids = ids
        self.search = search
        self.lengths = np.array([len(piece) for piece in tokens])
        shingles, codes = np.unique(np.concatenate(tokens), return_inverse=True)
        # Pad shorter pieces with code 0.
        self.codes = np.zeros((len(tokens), self.lengths.max()), np.int32)
        self.codes[np.arange(self.lengths.max()) < self.lengths[:, None]] = codes + 1
        self.distinct = np.count_nonzero(
            np.diff(np.sort(self.codes), prepend=0), axis=1
        )
        self.slots = np.zeros(len(shingles) + 1, np.int32)

    def passages(
        self, row: int, sources: np.ndarray
    ) -> list[tuple[int, int, int, float]]:
        """Return (first shingle, last shingle, source id, similarity) for each passage in a piece.

        Sources are processed in id order, in waves of increasing size. A passage contained in one
        from an earlier wave would not be reported, so fewer sources need verifying as more of the
        piece is removed.
        """
        latest = np.arange(self.lengths[row]) - self.search.min_shingles + 1
        matches, sources, wave_size = (
            [],
            sources[np.argsort(self.ids[sources])],
            _WAVE_GROWTH,
        )
        while len(sources):
            in_wave = self.ids[sources] <= self.ids[sources[:wave_size][-1]]
            wave_matches = [
                (first, last, int(self.ids[source]), similarity)
                for source in self._possible_sources(row, sources[in_wave], latest)
                for first, last, similarity in _similar_stretches(
                    self.tokens[row], self.tokens[source], self.search, latest
                )
            ]
            for first, last, _, _ in wave_matches:
                latest[: last + 1] = np.minimum(latest[: last + 1], first - 1)
            matches, sources, wave_size = (
                matches + wave_matches,
                sources[~in_wave],
                wave_size * _WAVE_GROWTH,
            )
        return matches

    def _possible_sources(
        self, row: int, sources: np.ndarray, latest: np.ndarray
    ) -> np.ndarray:
        """Prune the sources that cannot match any passage according to ``_similarity_upper_bound``.

        The bound meets the similarity threshold when the sum of ``scores`` over the passage is
        non-negative, after crediting the distinct shingles the source may lack (``max_missing``).
        """
        length = self.lengths[row]
        gap_window = self.search.max_gap_words + self.search.shingle_words
        if not len(last_positions := np.flatnonzero(latest >= 0)):
            return sources[:0]
        hits = self._hits(row, sources)
        match_span = length - hits.argmax(axis=0) - hits[::-1].argmax(axis=0)
        max_missing = (
            np.maximum(match_span, self.lengths[sources]) - self.distinct[sources]
        )
        threshold = self.search.min_similarity - _TOLERANCE
        is_first = _first_occurrence_mask(self.tokens[row])[:, None]
        scores = np.where(hits, 1 - threshold, -threshold * (1 + is_first))
        # Penalize oversized gaps so that no passage can span one, regardless of its other scores.
        hit_counts = np.cumsum(hits, axis=0, dtype=np.int32)
        scores[gap_window:][hit_counts[gap_window:] == hit_counts[:-gap_window]] = (
            -3.0 * self.codes.shape[1]
        )
        prefix_sums = np.cumsum(scores, axis=0)
        min_start_sums = np.minimum.accumulate(
            np.where(hits, prefix_sums - scores, np.inf), axis=0
        )
        end_sums = np.where(hits[last_positions], prefix_sums[last_positions], -np.inf)
        is_feasible_end = (
            end_sums - min_start_sums[latest[last_positions]] + threshold * max_missing
            >= 0
        )
        if not is_first.all():
            # Repetitive texts share many shingles but few distinct ones, so they allow few mismatches.
            n_unmatched = _first_occurrence_mask_by_range(
                self.tokens[row], latest[last_positions], last_positions
            ) @ (~hits).astype(np.float32)
            is_feasible_end &= threshold * n_unmatched <= (1 - threshold) * (
                is_first & hits
            ).sum(axis=0)
        return sources[is_feasible_end.any(axis=0)]

    def _hits(self, row: int, sources: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking which sources contain each shingle of the piece."""
        piece_codes = self.codes[row, : self.lengths[row]]
        self.slots[piece_codes] = np.arange(1, len(piece_codes) + 1)
        membership = np.zeros((len(piece_codes) + 1, len(sources)), bool)
        membership[
            self.slots.take(self.codes[sources]), np.arange(len(sources))[:, None]
        ] = True
        hits = membership[self.slots[piece_codes]]
        self.slots[piece_codes] = 0
        return hits


def _first_occurrence_mask(tokens: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each distinct token."""
    is_first = np.zeros(len(tokens), bool)
    is_first[np.unique(tokens, return_index=True)[1]] = True
    return is_first


def _first_occurrence_mask_by_range(
    tokens: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
) -> np.ndarray:
    """Return one mask per inclusive range, marking each distinct token's first occurrence in it."""
    order = tokens.argsort(kind="stable")
    previous = np.full(len(tokens), -1)
    previous[order[1:]] = np.where(
        tokens[order[1:]] == tokens[order[:-1]], order[:-1], -1
    )
    positions = np.arange(len(tokens))
    firsts = firsts[:, None]
    lasts = lasts[:, None]
    return (previous < firsts) & (firsts <= positions) & (positions <= lasts)


def _match_candidate_blocks(
    tokens: np.ndarray, candidates: list[tuple], search: PassageSearchConfig
) -> Iterator[Passage]:
    fetched_candidates = dict.fromkeys(
        candidate for candidate in candidates if candidate[-1]
    )
    for source_id, source_candidates in groupby(fetched_candidates, itemgetter(0)):
        _, _, firsts, lasts, blocks = zip(*source_candidates)
        source = np.frombuffer(b"".join(blocks), np.uint32)
        begin = max(min(firsts) - search.min_shingles, 0)
        end = max(lasts) + 2 * search.min_shingles
        yield from _match_source_passages(
            tokens[begin:end], begin, source, source_id, search
        )


def _match_source_passages(
    tokens: np.ndarray,
    begin: int,
    source: np.ndarray,
    source_id: int,
    search: PassageSearchConfig,
) -> Iterator[Passage]:
    for first, last, similarity in _similar_stretches(tokens, source, search):
        yield Passage(
            begin + first, begin + last + search.shingle_words, source_id, similarity
        )


def _similar_stretches(
    tokens: np.ndarray,
    source: np.ndarray,
    search: PassageSearchConfig,
    latest: np.ndarray | None = None,
) -> Iterator[tuple[int, int, float]]:
    """Chain shared shingles into matches, splitting chains until they meet the similarity threshold.

    If given, ``latest`` maps a passage's last shingle position to the latest start worth checking.
    """
    if len(tokens) >= search.min_shingles and np.array_equal(tokens, source):
        yield 0, len(tokens) - 1, 1.0
        return
    source_order = source.argsort()
    sorted_source = source[source_order]
    low = sorted_source.searchsorted(tokens)
    is_unmatched = sorted_source.take(low, mode="clip") != tokens
    (shared_positions,) = (~is_unmatched).nonzero()
    if (
        not len(shared_positions)
        or shared_positions[-1] - shared_positions[0] + 1 < search.min_shingles
    ):
        return
    gaps = shared_positions[1:] - shared_positions[:-1]
    (breaks,) = (gaps > search.max_gap_words + search.shingle_words).nonzero()
    chains = list(pairwise([0, *(breaks + 1).tolist(), len(shared_positions)]))
    repeat_distances = []
    if (is_repeat := sorted_source[1:] == sorted_source[:-1]).any():
        source_order = source.argsort(kind="stable")
        repeat_distances = sorted(np.diff(source_order)[is_repeat].tolist())
    while chains:
        left, right = chains.pop()
        first = int(shared_positions[left])
        last = int(shared_positions[right - 1])
        excess_length = last - first + 1 - search.min_shingles
        if excess_length < 0 or (latest is not None and first > latest[last]):
            continue
        passage = tokens[first : last + 1]
        chain = shared_positions[left:right]
        n_unmatched = len(set(passage[is_unmatched[first : last + 1]].tolist()))
        min_source_distinct = min(len(passage), len(source)) - bisect_left(
            repeat_distances, len(passage)
        )
        if (
            _similarity_upper_bound(len(chain), n_unmatched, min_source_distinct)
            >= search.min_similarity - _TOLERANCE
        ):
            high = sorted_source.searchsorted(tokens[chain], "right")
            begin = source_order[low[chain]].min()
            end = source_order[high - 1].max()
            source_context = source[max(begin - len(passage), 0) : end + len(passage)]
            if (
                similarity := _best_similarity(passage, source_context)
            ) >= search.min_similarity:
                yield first, last, similarity
                continue
        if len(chain) <= last - first:
            chain_gaps = gaps[left : right - 1]
            (widest_gaps,) = (chain_gaps == chain_gaps[chain_gaps.argmax()]).nonzero()
            middle = left + int(widest_gaps[len(widest_gaps) // 2]) + 1
            chains += [(left, middle), (middle, right)]
        elif excess_length:
            # Overlap the halves so that every minimum-length passage is fully contained in one.
            middle = left + excess_length // 2
            chains += [(left, middle + search.min_shingles), (middle + 1, right)]


def _similarity_upper_bound(
    n_shared: int, n_unmatched: int, min_source_distinct: int
) -> float:
    """Return an upper bound on the Jaccard similarity between a passage and a source window.

    ``n_shared`` counts the passage's shingles found in the source, including duplicates, and
    ``n_unmatched`` counts the distinct ones not found. The window has at least
    ``min_source_distinct`` distinct shingles.
    """
    return n_shared / (n_unmatched + max(n_shared, min_source_distinct))


def _best_similarity(passage: np.ndarray, source: np.ndarray) -> float:
    """Return the Jaccard similarity to the equal-length source window with the most shared shingles."""
    if passage.tobytes() in source.tobytes():
        return 1.0
    length = min(len(passage), len(source))
    sorted_passage = np.sort(passage)
    hit_counts = np.zeros(len(source) + 1, np.int64)
    (
        sorted_passage.take(sorted_passage.searchsorted(source), mode="clip") == source
    ).cumsum(out=hit_counts[1:])
    start = (hit_counts[length:] - hit_counts[:-length]).argmax()
    passage_set = set(passage.tolist())
    source_set = set(source[start : start + length].tolist())
    intersection_size = len(passage_set & source_set)
    return intersection_size / (len(passage_set) + len(source_set) - intersection_size)


def _remove_passages_from_batches(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        results = map(
            _remove_passages_from_text,
            batch["text"].to_numpy(False),
            _iter_tuple_lists(batch["passages"]),
        )
        texts, n_words, removed_words, passages = zip(*results)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.string()),
                "n_words": pa.array(n_words, pa.int64()),
                "removed_words": pa.array(removed_words, pa.int64()),
                "passages": pa.array(passages, pa.list_(_PASSAGE_TYPE)),
            }
        )


def _remove_passages_from_text(
    text: str | None, found: list[tuple]
) -> tuple[str | None, int, int, list[Passage]]:
    """Return the remaining text, original and removed word counts, and passages with code point offsets."""
    starts, ends = word_spans(text or "")
    if not found:
        return text, len(starts), 0, []
    passages, starts = _merge_passages(map(Passage._make, found)), np.append(
        starts, len(text)
    )
    retained_parts = [text[: starts[0]]]
    removed_words = 0
    cursor = 0
    for passage in passages:
        first = max(passage.start, cursor)
        retained_parts.append(text[starts[cursor] : starts[first]])
        removed_words = removed_words + passage.end - first
        cursor = passage.end
    char_spans = [
        span._replace(start=starts[span.start], end=ends[span.end - 1])
        for span in passages
    ]
    return (
        "".join(retained_parts) + text[starts[cursor] :],
        len(ends),
        removed_words,
        char_spans,
    )


def _merge_passages(passages: Iterable[Passage]) -> list[Passage]:
    """Drop passages contained in another and merge consecutive windows of the same exact duplicate."""
    merged: list[Passage] = []
    for passage in sorted(passages, key=lambda p: (p.start, -p.end, p.source_id)):
        if not merged or passage.start >= merged[-1].end:
            merged.append(passage)
        elif passage[2:] == merged[-1][2:] and passage.end == merged[-1].end + 1:
            merged[-1] = merged[-1]._replace(end=passage.end)
        elif passage.end > merged[-1].end:
            merged.append(passage)
    return merged
