"""Mix sources to target weights, producing shards of shuffled, fixed-size word blocks.

Each source's documents are concatenated and split into blocks. For each output shard, a multinomial
sample determines the number of slots per source. A source's k-th slot gets the k-th block of a
pseudorandom permutation of that source. Each epoch uses a new permutation, so blocks are sampled
without replacement within an epoch. The slots are then joined to the blocks by index.

Sampling is weighted by each source's remaining quota, so word totals match the targets exactly.
Planning shuffles only ids and sizes, and is deterministic for a seed regardless of file layout.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.distributed.cluster import literal_table, get_shuffle_partitions
from coverbook.distributed.joins import MAX_BROADCAST_ROWS
from coverbook.distributed.ordering import RunningSum, with_ordered_values
from coverbook.distributed.scratch import stage_to_parquet
from coverbook.functions.numbers import or_zero, span, integer_divide
from coverbook.llm.arrays import let
from coverbook.llm.documents import (
    WORD_PATTERN,
    wrap_rows,
    document_key,
    unwrap_rows_with_text,
    word_count,
)
from coverbook.llm.tasks import Batches, coalesce_batches, map_batches
from coverbook.llm.words import splitmix64_mix

Source = str | None
Weights = Mapping[Source, float]

# One task samples this many consecutive shards from their proportional share of every source.
_SHARDS_PER_BUNDLE = 64
_FEISTEL_PASSES = 4


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: size as a multiple of the corpus, maximum epochs per source, and layout."""

    volume: float = 1.5
    max_epochs: int = 2
    block_words: int = 2_048
    shard_blocks: int = 1_024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``pieces`` maps each document's word ranges to shard slots."""

    docs: DataFrame
    sized: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return each input row's ``size``, source size and ``target``, and words ``taken``."""
        totals = self.pieces.groupBy("row_id").agg(F.sum("length").alias("taken"))
        return self.sized.join(totals, "row_id", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            or_zero("taken").alias("taken"),
        )

    def blocks(self) -> DataFrame:
        """Return each block's ``shard``, ``slot``, ``source`` and ``parts`` (ids and texts)."""
        excerpts = self._with_excerpts(self.pieces, "shard", "slot", "offset")
        part = F.struct("offset", "row.doc_id", F.col("excerpt").alias("text"))
        return excerpts.groupBy("shard", "slot", "row.source").agg(
            F.sort_array(F.collect_list(part)).alias("parts")
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per contiguous word range per epoch.

        Most rows are whole documents. A document sampled twice appears twice with its original id.
        """
        doc_window = Window.partitionBy("row_id").orderBy("epoch", "start")
        # Gaps and islands: contiguous pieces have the same cumulative count of skipped words.
        skipped = F.col("start") + F.col("length") - F.sum("length").over(doc_window)
        segments = (
            self.pieces.withColumn("skipped", skipped)
            .groupBy("row_id", "key", "size", "epoch", "skipped")
            .agg(F.min("start").alias("start"), F.sum("length").alias("length"))
        )
        return unwrap_rows_with_text(self._with_excerpts(segments), F.col("excerpt"))

    def _with_excerpts(self, segments: DataFrame, *extra_cols: str) -> DataFrame:
        """Extract the text of each segment, shuffling and splitting each document only once."""
        segments_by_doc = segments.groupBy("row_id", "key", "size").agg(
            F.collect_list(F.struct("start", "length", *extra_cols)).alias("stretches")
        )
        text = F.col("row.text")

        def is_partial(segment: Column) -> Column:
            return segment.length < F.col("size")

        def extract_excerpt(words: Column, segment: Column) -> Column:
            sliced = F.slice(
                words, (segment.start + 1).cast("int"), segment.length.cast("int")
            )
            excerpt = F.when(is_partial(segment), F.array_join(sliced, "")).otherwise(
                text
            )
            return F.struct(
                excerpt.alias("excerpt"), *(segment[c].alias(c) for c in extra_cols)
            )

        spaced_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN + r"\s*"), 0)
        excerpts = let(
            F.when(F.exists("stretches", is_partial), spaced_words),
            lambda words: F.transform(
                "stretches", lambda segment: extract_excerpt(words, segment)
            ),
        )
        unique_docs = wrap_rows(self.docs, document_key("source")).dropDuplicates(
            ["key"]
        )
        return segments_by_doc.join(unique_docs, "key").select(
            "row", F.inline(excerpts)
        )


def cycle_weights(*weights: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns these weights to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    config: MixConfig = MixConfig(),
) -> MixPlan:
    """Plan a mix of the documents by ``source``.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sources
    in code point order, nulls last. Sources without a weight are not sampled. Null is treated as a
    regular source, and a null text has zero words. Every row counts as a separate document,
    including duplicates and rows with a null id. Other columns are passed through.
    """
    word_counts = docs.select(document_key("source"), word_count().alias("size"))
    doc_sizes = stage_to_parquet(
        word_counts.withColumn("row_id", F.monotonically_increasing_id()), "sizes"
    )
    sizes = _count_words_by_source(doc_sizes)
    targets = compute_source_targets(
        sizes, weights(list(sizes)) if callable(weights) else weights, config
    )
    sources = literal_table(
        docs.sparkSession,
        "source string, source_index long, source_size long, target double",
        [
            (source, i, sizes[source], float(targets[source]))
            for i, source in enumerate(sizes)
        ],
    )
    sized = doc_sizes.join(
        F.broadcast(sources), F.col("key.source").eqNullSafe(F.col("source"))
    )
    schedule = _Schedule(
        np.array(list(sizes.values()), np.int64),
        np.array([round(targets[source]) for source in sizes], np.int64),
        config,
    )
    return MixPlan(docs, sized, _assign_pieces_to_slots(sized, schedule))


def compute_source_targets(
    sizes: Mapping[Source, int], weights: Weights, config: MixConfig
) -> dict[Source, Fraction]:
    """Allocate the word budget by weight, redistributing any excess over a source's epoch limit."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    shares = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    words_left = Fraction(config.volume) * sum(sizes.values())
    shares_left = sum(shares.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        uncapped_target = words_left * shares[source] / shares_left
        targets[source] = min(
            uncapped_target, Fraction(config.max_epochs * sizes[source])
        )
        words_left = words_left - targets[source]
        shares_left = shares_left - shares[source]
    return targets


def permute_indices(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` seeded by its key.

    A Feistel network permutes a domain rounded up to a power of four, and is reapplied to
    out-of-range values (cycle walking), so the permutation is never materialized.
    """
    half_bits = np.maximum((np.frexp(size - 1)[1] + 1) // 2, 1).astype(np.uint64)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    value = index.astype(np.uint64)
    pending = np.arange(len(index))
    while len(pending):
        high = value[pending] >> half_bits[pending]
        low = value[pending] & mask[pending]
        for round_index in range(_FEISTEL_PASSES):
            round_hash = splitmix64_mix(
                splitmix64_mix(key[pending] + np.uint64(round_index)) + low
            )
            high, low = low, high ^ (round_hash & mask[pending])
        value[pending] = high << half_bits[pending] | low
        pending = pending[value[pending] >= size[pending].astype(np.uint64)]
    return value.astype(np.int64)


@dataclass(frozen=True)
class _Schedule:
    """Per-source word counts and quotas, which let any task sample any shard independently."""

    sizes: np.ndarray
    quotas: np.ndarray
    recipe: MixConfig

    @property
    def draws(self) -> np.ndarray:
        """The number of slots that each source fills."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    @property
    def bundles(self) -> int:
        return math.ceil(
            self.draws.sum() / (self.recipe.shard_blocks * _SHARDS_PER_BUNDLE)
        )

    def shards(self, bundle: int) -> Iterator[dict[str, np.ndarray]]:
        """Yield the slot assignments for each shard in a bundle."""
        draws = self.draws
        n_bundles = self.bundles
        sources = np.arange(len(self.sizes))
        start, end = (
            (draws * i + sources % n_bundles) // n_bundles for i in (bundle, bundle + 1)
        )
        n_shards = math.ceil(draws.sum() / n_bundles / self.recipe.shard_blocks)
        rng = np.random.default_rng([self.recipe.seed, bundle])
        for shard in range(n_shards):
            counts = _sample_capped_multinomial(
                rng, (end - start).sum() // (n_shards - shard), end - start
            )
            source = np.repeat(sources, counts)
            draw_index = (
                np.arange(len(source)) + (start - np.cumsum(counts) + counts)[source]
            )
            start = start + counts
            yield {
                "shard": np.full(len(source), bundle * n_shards + shard),
                "slot": rng.permutation(len(source)),
                **self._blocks_drawn(source, draw_index),
            }

    def _blocks_drawn(
        self, source: np.ndarray, draw_index: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Map each draw to its epoch, block index and word count.

        A source's partial block comes last in each epoch. Its final draw is truncated to its quota.
        """
        size = self.sizes[source]
        block_words = self.recipe.block_words
        epoch, position = np.divmod(draw_index, self._blocks(size))
        key = np.full(len(source), self.recipe.seed, np.uint64)
        for key_part in (source, epoch):
            key = splitmix64_mix(splitmix64_mix(key) + key_part.astype(np.uint64))
        block = position.copy()
        is_full = position < size // block_words
        block[is_full] = permute_indices(
            position[is_full], size[is_full] // block_words, key[is_full]
        )
        words = np.minimum(
            self.quotas[source] - epoch * size - position * block_words, block_words
        )
        return {"source_index": source, "epoch": epoch, "block": block, "words": words}

    def _blocks(self, n_words: np.ndarray) -> np.ndarray:
        return -(-n_words // self.recipe.block_words)


def _sample_capped_multinomial(
    rng: np.random.Generator, n_slots: int, caps: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to ``caps``, resampling draws that exceed a cap."""
    counts = np.zeros_like(caps)
    while n_missing := n_slots - counts.sum():
        remaining = caps - counts
        counts += np.minimum(
            rng.multinomial(n_missing, remaining / remaining.sum()), remaining
        )
    return counts


def _draw_slots(batches: Batches, schedule: _Schedule) -> Batches:
    bundles = (bundle for batch in batches for bundle in batch["id"].to_pylist())
    return coalesce_batches(
        shard for bundle in bundles for shard in schedule.shards(bundle)
    )


def _assign_pieces_to_slots(doc_sizes: DataFrame, schedule: _Schedule) -> DataFrame:
    spark = doc_sizes.sparkSession
    block_words = schedule.recipe.block_words
    n_partitions = max(min(schedule.bundles, get_shuffle_partitions(spark)), 1)
    slots = map_batches(
        spark.range(0, schedule.bundles, 1, n_partitions),
        _draw_slots,
        "shard long, slot long, source_index long, epoch long, block long, words long",
        schedule=schedule,
    )
    doc_offsets = with_ordered_values(
        doc_sizes.filter(F.col("size") > 0).select(
            "row_id", "key", "size", "source_index"
        ),
        {"end": RunningSum("size")},
        order_by=["key.doc_id", "key.text_hash"],
        group_by=["source_index"],
    )
    start = F.col("end") - F.col("size")
    end = F.col("end")
    block_start = F.col("block") * block_words
    blocks = span(
        integer_divide(start, block_words), integer_divide(end - 1, block_words)
    )
    low = F.greatest(start, block_start)
    high = F.least(end, block_start + F.col("words"))
    return (
        doc_offsets.withColumn("block", F.explode(blocks))
        # Force a sort-merge join: Spark would size slots by its small input range and broadcast it.
        .join(slots.hint("merge"), ["source_index", "block"])
        .filter(high > low)
        .withColumns(
            {"start": low - start, "length": high - low, "offset": low - block_start}
        )
    )


def _count_words_by_source(doc_sizes: DataFrame) -> dict[Source, int]:
    """Count words per source. A mix lists its sources by name, so their cardinality must be low."""
    rows = doc_sizes.groupBy("key.source").sum("size").take(MAX_BROADCAST_ROWS + 1)
    if len(rows) > MAX_BROADCAST_ROWS:
        raise ValueError(
            f"a mix weighs at most {MAX_BROADCAST_ROWS} sources; group them first"
        )
    return dict(sorted(rows, key=lambda row: (row.source is None, row.source)))
