"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

A histogram counts the partially filled sequences at each fill level. Each document is placed at the
level that minimizes the sum of the squared counts (Csirik et al., 2006). This keeps gaps of many
sizes available, so most sequences are filled exactly. Only documents longer than a sequence are
split.

Documents are hash-partitioned into lanes of several thousand, each packed online as it is
tokenized. The texts are shuffled once, and the output is deterministic across task retries and
file layouts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.distributed.cluster import get_shuffle_partitions
from coverbook.llm.documents import select_id_and_text
from coverbook.llm.tasks import Batches, map_batches, split_batches
from coverbook.llm.tokens import TOKEN_TYPE, default_tokenizer_path, worker_encoder

Item = TypeVar("Item")

SEQUENCE_TOKENS = 4_096
END_OF_DOCUMENT = 2
# Each lane leaves roughly a hundred partially filled sequences, about 1% padding at this size.
DOCUMENTS_PER_LANE = 8_192

_TEXT_BYTES_PER_BATCH = 2**21
_SEQUENCES_PER_BATCH = 256
_TOKEN_BYTES = TOKEN_TYPE.itemsize
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECES_TYPE = pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64())))
_SEQUENCES_SCHEMA = (
    "sequence_id long, ids binary, pieces array<struct<"
    "doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


class SumOfSquaresPacker(Generic[Item]):
    """Online bin packer for bins of a fixed capacity."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        # Empty and full bins are not counted, so both ends of the array stay 0.
        self._counts = np.zeros(capacity + 1, np.int32)
        self._windows: list[list[list[Item]]] = [[] for _ in range(capacity)]

    def place(self, item: Item, size: int) -> list[Item] | None:
        """Add an item of size 1 to ``capacity``, and return its bin if the bin is now full."""
        level = self._best_level(size)
        bin_items = self._windows[level].pop() if level else []
        bin_items.append(item)
        if level:
            self._counts[level] -= 1
        if level + size == self._capacity:
            return bin_items
        self._counts[level + size] += 1
        self._windows[level + size].append(bin_items)
        return None

    def unfinished(self) -> list[list[Item]]:
        """Return the partially filled bins."""
        return [bin_items for bins in self._windows for bin_items in bins]

    def _best_level(self, size: int) -> int:
        """Return the fill level that minimizes the sum of squares, choosing the fullest on ties."""
        from_counts = self._counts[: self._capacity - size + 1]
        to_counts = self._counts[size:]
        levels = np.append(np.flatnonzero(from_counts > 0)[::-1], 0)
        increase = np.where(
            levels + size < self._capacity, 2 * to_counts[levels] + 1, 0
        )
        decrease = np.where(levels > 0, 2 * from_counts[levels] - 1, 0)
        return int(levels[np.argmin(increase - decrease)])


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, unpadded ``ids`` and ``pieces``.

    Token ids are little-endian unsigned 32-bit integers, and each document ends with ``end_id``. A
    piece has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens``, and an
    ``offset`` in the sequence. The tokenizer file is read on the driver and broadcast to executors.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates
    and rows with a null id. Other columns are ignored.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    texts = select_id_and_text(docs)
    n_lanes = max(math.ceil(texts.count() / DOCUMENTS_PER_LANE), 1)
    partitioned_texts = (
        texts.withColumn("turn", F.xxhash64("doc_id", "text"))
        .withColumn("lane", F.pmod("turn", F.lit(n_lanes)).cast("int"))
        .repartitionById(min(n_lanes, get_shuffle_partitions(spark)), "lane")
        .sortWithinPartitions("lane", "turn", "doc_id")
    )
    return map_batches(
        partitioned_texts,
        _pack_lanes,
        _SEQUENCES_SCHEMA,
        definition=spark.sparkContext.broadcast(definition),
        capacity=sequence_tokens,
        end_id=end_id,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of the token ``ids``."""
    byte_offset, n_bytes = (
        F.col(name).cast("int") * _TOKEN_BYTES for name in ("offset", "length")
    )
    return sequences.select("sequence_id", "ids", F.inline("pieces")).select(
        *_PIECE_FIELDS,
        "sequence_id",
        F.substring("ids", byte_offset + 1, n_bytes).alias("ids"),
    )


def _pack_lanes(
    batches: Batches, definition: Broadcast[str], capacity: int, end_id: int
) -> Batches:
    encoder = worker_encoder(definition.value)
    end_bytes = np.array(end_id, TOKEN_TYPE).tobytes()
    documents = (
        (lane, doc_id, ids + end_bytes)
        for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH)
        for lane, doc_id, ids in zip(
            batch["lane"].to_pylist(),
            batch["doc_id"].to_pylist(),
            encoder.encode(batch["text"]),
        )
    )
    for lane, lane_docs in groupby(documents, itemgetter(0)):
        indexed_sequences = enumerate(
            _pack_documents(lane_docs, capacity), start=lane << 32
        )
        while sequence_batch := dict(islice(indexed_sequences, _SEQUENCES_PER_BATCH)):
            ids = (
                b"".join(piece.ids for piece in pieces)
                for pieces in sequence_batch.values()
            )
            yield pa.record_batch(
                {
                    "sequence_id": pa.array(list(sequence_batch), pa.int64()),
                    "ids": pa.array(ids, pa.binary()),
                    "pieces": pa.array(
                        map(_build_piece_metadata, sequence_batch.values()),
                        _PIECES_TYPE,
                    ),
                }
            )


def _pack_documents(
    documents: Iterable[tuple], capacity: int
) -> Iterator[list[_Piece]]:
    packer = SumOfSquaresPacker[_Piece](capacity)
    for _, doc_id, ids in documents:
        doc_tokens = len(ids) // _TOKEN_BYTES
        for start in range(0, doc_tokens, capacity):
            length = min(capacity, doc_tokens - start)
            piece_ids = ids[start * _TOKEN_BYTES : (start + length) * _TOKEN_BYTES]
            if full_bin := packer.place(
                _Piece(doc_id, start, length, doc_tokens, piece_ids), length
            ):
                yield full_bin
    yield from packer.unfinished()


def _build_piece_metadata(pieces: list[_Piece]) -> list[tuple]:
    rows, offset = [], 0
    for piece in pieces:
        rows.append((piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset))
        offset += piece.length
    return rows
