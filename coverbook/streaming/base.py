"""Base class for streaming jobs: execution, checkpoint recovery and idempotent batch writes.

No job sets a watermark. Claim reports and policy changes can arrive more than a year late and must
still be processed, so state is either bounded by calendar period or persisted in stored tables.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from coverbook.distributed.scratch import cached
from coverbook.sources.files import HadoopFileSystem
from coverbook.sources.keyed import KeyedTable
from coverbook.sources.outputs import StoredTable
from coverbook.sources.tables import stream_table

# Limit the files per micro-batch so that an interruption during a large backlog loses little work.
FILES_PER_BATCH = 10_000


class StreamJob(ABC):
    """A streaming job that reads tables from ``input_dir`` and writes tables to ``output_dir``.

    The checkpoint is also stored in ``output_dir``, so a job created with the same folders resumes
    where the previous run stopped. Spark may then replay the last batch. ``apply`` stays idempotent
    by reading table snapshots from *before* the batch ID and writing with that ID as the version.
    """

    output_mode: ClassVar[str] = "append"

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = output_dir
        self.files_per_batch = files_per_batch
        self._checkpoint = f"{output_dir}/checkpoint"

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result from the stored tables."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_cached)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available files and return the result."""
        self.start().awaitTermination()
        return self.result()

    def run_to_end(self) -> DataFrame:
        """Process all available files and finalize any pending state."""
        return self.catch_up()

    def _apply_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        """Cache and apply the batch, so its files are read only once across multiple actions."""
        with cached(batch_df):
            self.apply(batch_df, batch_id)

    @cached_property
    def _stream_session(self) -> SparkSession:
        return self.spark

    def _arriving(self, table: str) -> DataFrame:
        first_run = not HadoopFileSystem(self.spark, self._checkpoint).holds_data(
            self._checkpoint
        )
        session = self._stream_session
        return stream_table(
            session, self.input_dir, table, self.files_per_batch, first_run
        )

    def _table(self, name: str, schema: StructType | str) -> StoredTable:
        return StoredTable(self.spark, f"{self.output_dir}/{name}", schema)

    def _keyed_table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        order_by: Sequence[str],
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.output_dir}/{name}", schema, keys, order_by
        )
