"""A merge-on-read table that supports upserts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverbook.distributed.ordering import latest_per_key
from coverbook.sources.outputs import VersionMetadata, StoredTable

ROWS_PER_KEY_RANGE = 1_000_000

_BUCKET_COLUMN = "key_bucket"


class KeyedTable(StoredTable):
    """A table that keeps the latest row per key by ``order_by``, regardless of arrival order.

    An upsert writes only the incoming rows, and reads deduplicate by key. Large parts are
    partitioned by a hash of the key, so a lookup reads only the buckets for the requested keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keys: Sequence[str],
        order_by: Sequence[str],
    ) -> None:
        super().__init__(spark, root, schema)
        self.keys = list(keys)
        self.order_by = order_by

    def winners(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows``, keeping the latest row for each key."""
        return latest_per_key(rows, self.keys, self.order_by)

    def upsert(self, rows: DataFrame, number: int | None = None) -> None:
        """Insert new keys and update existing keys for which ``rows`` has a newer row.

        The rows are counted before they are written, so cache them if they are costly to compute.
        """
        self.append(rows, number)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally using only versions earlier than ``before``.

        Rows in the oldest (and largest) part are merged only if their key appears in a later part.
        """
        parts = self.current(before)
        if len(parts) < 2:
            return self._rows(parts)
        base = self._rows(parts[:1])
        updates = self._rows(parts[1:])
        merged = self.winners(
            base.join(updates, self.keys, "left_semi").unionByName(updates)
        )
        return (
            base.join(updates, self.keys, "left_anti")
            .unionByName(merged)
            .select(base.columns)
        )

    def look_up(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the latest row for each key in ``lookup_df``, pruning unrelated buckets."""
        keys = lookup_df.select(
            *(F.col(key).cast(self.schema[key].dataType) for key in self.keys)
        )
        bucket_counts = {
            p.folder: self._notes_of(p).get("buckets", 1) for p in self.current(before)
        }
        max_buckets = max(bucket_counts.values(), default=1)
        # The collect is bounded: at most one ID per bucket of the largest part.
        bucket_ids = (
            keys.select(self._bucket(max_buckets)).distinct().collect()
            if max_buckets > 1
            else []
        )
        scans = [
            self._scan_buckets(path, {row[0] % num_buckets for row in bucket_ids})
            for path, num_buckets in bucket_counts.items()
            if num_buckets > 1
        ]
        unbucketed = self._scan(
            [path for path, num_buckets in bucket_counts.items() if num_buckets == 1]
        )
        candidates = reduce(DataFrame.unionByName, scans, unbucketed)
        return self.winners(candidates.join(keys.distinct(), self.keys, "left_semi"))

    def _scan_buckets(self, path: str, buckets: set[int]) -> DataFrame:
        part_df = self.spark.read.schema(self.schema).parquet(path)
        return part_df.filter(F.col(_BUCKET_COLUMN).isin(buckets)).drop(_BUCKET_COLUMN)

    def _is_settled(self, size: int) -> bool:
        """Return False so that even the largest part can be compacted to remove superseded rows."""
        return False

    def _fill(self, path: str, rows: DataFrame) -> VersionMetadata:
        # With power-of-two counts, a small part's bucket ID is derived from a large one's by modulo.
        num_buckets = 2 ** (rows.count() // ROWS_PER_KEY_RANGE).bit_length()
        if num_buckets == 1:
            return super()._fill(path, self.winners(rows))
        bucketed = self.winners(rows).withColumn(
            _BUCKET_COLUMN, self._bucket(num_buckets)
        )
        bucketed.repartition(_BUCKET_COLUMN).write.partitionBy(_BUCKET_COLUMN).parquet(
            path
        )
        return {"buckets": num_buckets}

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets))
