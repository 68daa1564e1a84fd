"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from coverbook.sources.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="coverbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage_to_parquet(frame: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to Parquet in the shared directory and read it back.

    Parquet is smaller than a checkpoint and allows column pruning downstream.
    """
    return _through_parquet(frame, make_scratch_path(frame.sparkSession, label))


@contextmanager
def temporary_table(frame: DataFrame, label: str) -> Iterator[DataFrame]:
    """Stage the DataFrame like ``stage_to_parquet``, and delete the staged files on exit."""
    folder = make_scratch_path(frame.sparkSession, label)
    try:
        yield _through_parquet(frame, folder)
    finally:
        HadoopFileSystem(frame.sparkSession, folder).remove(folder)


def _through_parquet(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(folder, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the actions in a block, and unpersist it on exit.

    Lineage is preserved, so Spark can recompute the partitions of a lost executor.
    """
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
