"""Cluster near-duplicates as connected components of texts with similar shingle sets.

Identical shingle sets are deduplicated first. Sets that share a MinHash band become candidates,
b-bit signatures filter them, and every edge is verified on the full sets. A bucket's pairs are
never materialized, and no bucket is truncated:

1. Each set is compared with its leader (the most central set in its buckets) and with a block of
   other sets assigned to that leader. This connects very large duplicate clusters in linear time,
   and assigns the same label to sets that are known to be connected.
2. All remaining pairs are filtered by signature in tiles of bounded size. Pairs with the same
   leader but different labels are checked once, and pairs with different leaders once per shared
   bucket. The sets that pass are verified exactly, one pair of blocks (a cell) at a time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.distributed.components import find_component_roots
from coverbook.distributed.joins import salted_join
from coverbook.distributed.scratch import stage_to_parquet, temporary_table
from coverbook.functions.numbers import span
from coverbook.llm import minhash
from coverbook.llm.documents import (
    document_key,
    select_id_and_text,
    select_distinct_by_keys,
)
from coverbook.llm.minhash import MinHashConfig
from coverbook.llm.tasks import map_batches

# A task holds two blocks of texts, or two chunks of signatures, in memory at a time.
BLOCK_SETS = 256
BLOCK_BYTES = 2**21
CHUNK_SETS = 1_024

_SKETCHES_SCHEMA = (
    "key struct<doc_id: long, text_hash: long>, n_shingles long, digest binary, signature binary,"
    " buckets array<long>"
)
# Tables with one row per document are cheap to sample, so even mildly skewed keys are salted.
_group_join = partial(salted_join, hot_key_rows=1_000)


def mark_near_duplicates(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``key`` per input row.

    ``component_id`` is the smallest id in the row's connected component, including its own, and
    that document is marked ``kept``. ``key`` is the ``document_key``. Shingles are compared as
    64-bit hashes.

    A text that is null or has no words matches nothing and is kept. Each row is matched on its own
    text, so duplicate rows get the same result. A row with a null id is kept only if every id in
    its component is null. Other columns are ignored.
    """
    texts = select_id_and_text(docs).select(document_key(), "text")
    raw_sketches = map_batches(
        texts, minhash.sketch, _SKETCHES_SCHEMA, likeness=likeness
    )
    indexed_sketches = raw_sketches.withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    with temporary_table(indexed_sketches, "sketches") as sketches:
        rows = stage_to_parquet(
            _with_set_ids(sketches.drop("signature", "buckets")), "shingle-sets"
        )
        unstaged_candidates = _find_candidates(sketches, rows, texts)
        with temporary_table(unstaged_candidates, "candidates") as candidates:
            edges = _build_duplicate_edges(candidates, likeness)

    roots = find_component_roots(edges, "set_id", "label").toDF("set_id", "root")
    with_roots = _group_join(rows, roots, ["set_id"], "left")
    with_roots = stage_to_parquet(
        with_roots.withColumn("root", F.coalesce("root", "set_id")), "components"
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    is_kept = F.col("key.doc_id").eqNullSafe(F.col("component_id"))
    return _group_join(with_roots, component_ids, ["root"]).select(
        "key.doc_id", "n_shingles", "component_id", is_kept.alias("kept"), "key"
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each cluster's kept document with all its columns. Duplicate rows appear once."""
    return select_distinct_by_keys(
        docs, mark_near_duplicates(docs, likeness).filter("kept")
    )


def _with_set_ids(sketches: DataFrame) -> DataFrame:
    """Add ``set_id``, the smallest row id with the same shingle set. Empty sets get unique ids."""
    first_ids = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("row_id").alias("first_id"))
    )
    return _group_join(sketches, first_ids, ["digest"], "left").select(
        "key", "n_shingles", "row_id", F.coalesce("first_id", "row_id").alias("set_id")
    )


def _find_candidates(
    sketches: DataFrame, rows: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return sets that share an LSH bucket, with their shared ``buckets``, sketch and ``text``.

    ``centrality`` is the total size of those buckets. It is highest for the original document in a
    large cluster of near-duplicates.
    """
    is_first = (F.col("row_id") == F.col("set_id")) & (F.col("n_shingles") > 0)
    sets = sketches.withColumnRenamed("row_id", "set_id")
    unique_sets = sets.select("set_id", "buckets").join(
        rows.filter(is_first), "set_id", "left_semi"
    )
    members = _explode_buckets(unique_sets)
    shared_buckets = members.groupBy("bucket").count().filter(F.col("count") > 1)
    return (
        salted_join(
            members, shared_buckets, ["bucket"], sample_from=_explode_buckets(sets)
        )
        .groupBy("set_id")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum("count").alias("centrality"),
        )
        .join(sets.select("set_id", "key", "n_shingles", "signature"), "set_id")
        .join(texts.dropDuplicates(["key"]), "key")
        .withColumn("bytes", F.octet_length("text"))
        .drop("key")
    )


def _explode_buckets(sets: DataFrame, *extra_cols: str) -> DataFrame:
    return sets.select("set_id", *extra_cols, F.explode("buckets").alias("bucket"))


def _build_duplicate_edges(candidates: DataFrame, likeness: MinHashConfig) -> DataFrame:
    """Build ``set_id`` to ``label`` edges with the same components as the near-duplicate graph."""
    with_leaders = stage_to_parquet(_assign_leaders(candidates), "followers")
    cell_assignments = (
        _with_blocks(with_leaders, ["leader"])
        .filter(~F.col("leader_only"))
        .select(F.col("block").alias("cell"), F.explode(F.array("set_id", "leader")))
        .distinct()
        .select("cell", F.col("col").alias("set_id"), F.col("col").alias("label"))
    )
    leader_edges = _verify_candidates(cell_assignments, candidates, likeness)

    label = F.coalesce("label", "set_id")
    with_labels = with_leaders.join(leader_edges, "set_id", "left").withColumns(
        {"label": label, "is_stray": label != F.col("leader")}
    )
    # Block sets that didn't match their leader separately, so they add few cells for the rest.
    with_blocks = _with_blocks(
        stage_to_parquet(with_labels, "labels"), ["leader", "is_stray"]
    )
    sketches = candidates.select("set_id", "buckets", "n_shingles", "signature")
    with temporary_table(with_blocks.join(sketches, "set_id"), "labelled-sets") as sets:
        return leader_edges.union(
            _verify_candidates(
                _assign_verification_cells(sets, likeness), candidates, likeness
            )
        )


def _assign_leaders(candidates: DataFrame) -> DataFrame:
    """Assign each set a ``leader``: the set with the highest centrality in most of its buckets."""
    members = _explode_buckets(candidates, "centrality")
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "set_id"))["set_id"].alias("pivot")
    )
    return (
        salted_join(_explode_buckets(candidates, "bytes"), pivots, ["bucket"])
        .groupBy("set_id", "bytes")
        .agg(F.mode("pivot", deterministic=True).alias("leader"))
    )


def _with_blocks(sets: DataFrame, group_cols: list[str]) -> DataFrame:
    """Hash-partition each group into enough blocks to fit ``BLOCK_SETS`` and ``BLOCK_BYTES``."""
    group_stats = sets.groupBy(*group_cols).agg(
        F.ceil(
            F.greatest(F.count("*") / BLOCK_SETS, F.sum("bytes") / BLOCK_BYTES)
        ).alias("blocks"),
        F.bool_and(F.col("set_id") == F.col("leader")).alias("leader_only"),
    )
    block = F.xxhash64(*group_cols, F.pmod(F.xxhash64("set_id"), "blocks"))
    return _group_join(sets, group_stats, group_cols).withColumn("block", block)


def _assign_verification_cells(sets: DataFrame, likeness: MinHashConfig) -> DataFrame:
    """Assign each set to one cell for every block that contains a candidate match."""
    across_leaders = _explode_buckets(sets, "leader").withColumnRenamed(
        "leader", "side"
    )
    within_leader = sets.select(
        "set_id", F.col("label").alias("side"), F.col("leader").alias("bucket")
    )
    sketches = sets.select("set_id", "block", "n_shingles", "signature")
    tiles = _assign_tiles(across_leaders.unionByName(within_leader)).join(
        sketches, "set_id"
    )
    block_matches = map_batches(
        tiles.repartition("tile").sortWithinPartitions("tile"),
        minhash.screen,
        "set_id long, block long, other_block long",
        likeness=likeness,
    )
    cell = F.xxhash64(
        F.least("block", "other_block"), F.greatest("block", "other_block")
    )
    cell_assignments = block_matches.select(cell.alias("cell"), "set_id").distinct()
    return cell_assignments.join(sets.select("set_id", "label"), "set_id")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each bucket's members to tiles so any two with a different ``side`` share a tile.

    A small bucket is a single tile. A large one is split into chunks, and each tile is a pair of
    chunks. The most frequent side gets dedicated chunks, which need no comparison with each other.
    """
    bucket_size = F.sum("count")
    dominant_size = F.when(bucket_size > CHUNK_SETS, F.max("count")).otherwise(0)
    mixed_buckets = (
        members.groupBy("bucket", "side")
        .count()
        .groupBy("bucket")
        .agg(
            F.count("*").alias("sides"),
            F.max(F.struct("count", "side"))["side"].alias("commonest"),
            F.ceil((bucket_size - dominant_size) / CHUNK_SETS).alias("open_chunks"),
            F.ceil(dominant_size / CHUNK_SETS).alias("settled_chunks"),
        )
        .filter(F.col("sides") > 1)
    )
    mixed_chunks = F.col("open_chunks")
    dominant_chunks = F.col("settled_chunks")
    set_hash = F.xxhash64("set_id")
    is_dominant = (F.col("side") == F.col("commonest")) & (dominant_chunks > 0)
    chunk = F.when(
        is_dominant, mixed_chunks + F.pmod(set_hash, dominant_chunks)
    ).otherwise(F.pmod(set_hash, mixed_chunks))
    paired_chunks = span(
        0,
        F.when(is_dominant, mixed_chunks).otherwise(mixed_chunks + dominant_chunks) - 1,
    )
    tile = F.xxhash64("bucket", F.least(chunk, "partner"), F.greatest(chunk, "partner"))
    replicated = salted_join(members, mixed_buckets, ["bucket"]).withColumn(
        "partner", F.explode(paired_chunks)
    )
    return replicated.select(tile.alias("tile"), "set_id", "side")


def _verify_candidates(
    cell_assignments: DataFrame, candidates: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Co-locate each cell's texts, compare them exactly, and return new labels for matched sets."""
    texts = candidates.select("set_id", "centrality", "n_shingles", "signature", "text")
    with temporary_table(cell_assignments, "seats") as staged_assignments:
        cells = (
            salted_join(staged_assignments, texts, ["set_id"])
            .repartition("cell")
            .sortWithinPartitions("cell", F.desc("centrality"), F.desc("set_id"))
        )
        edges = map_batches(
            cells, minhash.confirm, "set_id long, label long", likeness=likeness
        )
        return stage_to_parquet(edges, "links")
