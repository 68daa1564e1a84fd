"""Run Python functions on the executors over Arrow batches of bounded size."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from coverbook.distributed.scratch import make_scratch_path
from coverbook.sources.files import HadoopFileSystem

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use tens of bytes of memory per byte of text.
TEXT_BYTES_PER_BATCH = 2**20

_LIBRARY = __name__.partition(".")[0]
_supplied_contexts = weakref.WeakSet()
_shipping = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they needn't install it."""
    with _shipping:
        if spark.sparkContext not in _supplied_contexts:
            path = f"{make_scratch_path(spark, _LIBRARY)}.zip"
            HadoopFileSystem(spark, path).write_bytes(path, _zip_library())
            spark.sparkContext.addPyFile(path)
            _supplied_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: str, **kwargs: object
) -> DataFrame:
    """Apply ``func(batches, **kwargs)`` to the Arrow batches of each partition."""

    def run(batches: Batches) -> Batches:
        yield from func(batches, **kwargs)
        # Workers are reused, and Arrow would otherwise retain the memory of the largest batch.
        pa.default_memory_pool().release_unused()

    ship_library(df.sparkSession)
    return df.mapInArrow(run, schema)


def text_ranges(texts: pa.Array, size: int = TEXT_BYTES_PER_BATCH) -> Iterator[slice]:
    """Return row slices of about ``size`` bytes each. A single text is never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    _, starts = np.unique((np.cumsum(lengths) - lengths) // size, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = TEXT_BYTES_PER_BATCH
) -> Batches:
    """Split batches so that each holds about ``size`` bytes of ``text``."""
    return (
        batch[rows] for batch in batches for rows in text_ranges(batch["text"], size)
    )


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Yield one batch per run of rows with the same integer ``key``. Callers must cap run size."""
    parts, current_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(keys)]):
            if parts and keys[start] != current_key:
                yield _concat_batches(parts)
                parts = []
            current_key = keys[start]
            parts.append(batch.slice(start, end - start))
    if parts:
        yield _concat_batches(parts)


def coalesce_batches(
    parts: Iterable[dict[str, np.ndarray]], target_rows: int = 10_000
) -> Batches:
    """Combine small column chunks into larger batches to amortize per-batch overhead."""
    pending, row_count = [], 0
    for part in parts:
        pending.append(part)
        row_count += max(1, *map(len, part.values()))
        if row_count >= target_rows:
            yield _concat_columns(pending)
            pending, row_count = [], 0
    if pending:
        yield _concat_columns(pending)


def _concat_batches(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def _concat_columns(parts: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
    )


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        entries = [(_LIBRARY, resources.files(_LIBRARY))]
        for name, entry in entries:
            if entry.is_dir():
                entries += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
