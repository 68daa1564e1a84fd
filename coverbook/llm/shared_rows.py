"""Find rows with a duplicate ``signature`` among large numbers of small, task-generated rows.

These rows cost more to shuffle and sort individually than to generate. They are therefore shuffled
as binary blocks, one per signature bucket, and only confirmed duplicates become Spark rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from coverbook.distributed.cluster import get_shuffle_partitions
from coverbook.llm.tasks import Batches, coalesce_batches, groups, map_batches

Columns = dict[str, np.ndarray]

# A task holds one bucket in memory at a time.
_BUCKETS_PER_PARTITION, _LEAST_BUCKETS = 32, 2048
_ROWS_PER_BATCH = 2**17
_NUMPY_DTYPES = {"long": np.int64, "integer": np.int32, "boolean": np.bool_}


def find_signature_collisions(
    df: DataFrame, func: Callable[..., Iterator[Columns]], schema: str, **kwargs: object
) -> DataFrame:
    """Return the rows of ``func(batches, **kwargs)`` with a duplicate ``signature``.

    Uses a single shuffle. Columns must be non-null integers or booleans, and signatures hashes.
    """
    dtypes = {
        field.name: _NUMPY_DTYPES[field.dataType.typeName()]
        for field in StructType.fromDDL(schema)
    }
    num_buckets = max(
        _LEAST_BUCKETS, _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )

    def pack(batches: Batches) -> Batches:
        for batch in filter(
            len, coalesce_batches(func(batches, **kwargs), _ROWS_PER_BATCH)
        ):
            columns = {
                name: np.asarray(batch[name], dtype) for name, dtype in dtypes.items()
            }
            yield _partition_into_buckets(columns, num_buckets)

    fields = ", ".join(f"{name} binary" for name in [*dtypes, "is_shared"])
    blocks = map_batches(df, pack, f"bucket long, {fields}").repartition("bucket")
    return map_batches(
        blocks.sortWithinPartitions("bucket"), _drop_singletons, schema, kinds=dtypes
    )


def _partition_into_buckets(columns: Columns, num_buckets: int) -> pa.RecordBatch:
    """Pack rows by bucket, colocating each signature's first row with those of other batches.

    The remaining rows are known duplicates, so they are spread across buckets to avoid skew.
    """
    order = np.argsort(columns["signature"])
    signatures = columns["signature"][order]
    indices = np.arange(len(order))
    is_repeat, is_shared = _adjacent_duplicate_masks(signatures)
    bucket = (
        signatures + indices - np.maximum.accumulate(indices * ~is_repeat)
    ) % num_buckets
    bucket_order = np.argsort(
        bucket.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    sizes, order = np.bincount(bucket), order[bucket_order]
    nonempty = np.flatnonzero(sizes)
    offsets = np.append(0, np.cumsum(sizes[nonempty])).astype(np.int32)

    def to_blocks(values: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(nonempty), buffers)

    packed = {name: to_blocks(values[order]) for name, values in columns.items()}
    return pa.record_batch(
        {"bucket": nonempty, **packed, "is_shared": to_blocks(is_shared[bucket_order])}
    )


def _drop_singletons(batches: Batches, kinds: dict[str, type]) -> Batches:
    def find_duplicates(blocks: pa.RecordBatch) -> Columns:
        def unpack_column(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(b"".join(blocks[name].to_numpy(False).tolist()), dtype)

        columns = {name: unpack_column(name, dtype) for name, dtype in kinds.items()}
        order = np.argsort(columns["signature"])
        _, is_shared = _adjacent_duplicate_masks(columns["signature"][order])
        duplicate_indices = order[
            is_shared | unpack_column("is_shared", np.bool_)[order]
        ]
        return {name: values[duplicate_indices] for name, values in columns.items()}

    return coalesce_batches(map(find_duplicates, groups(batches, "bucket")))


def _adjacent_duplicate_masks(
    sorted_values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for values equal to the previous value, and equal to either neighbour."""
    equals_previous = np.concatenate(
        [[False], sorted_values[1:] == sorted_values[:-1], [False]]
    )
    return equals_previous[:-1], equals_previous[:-1] | equals_previous[1:]
