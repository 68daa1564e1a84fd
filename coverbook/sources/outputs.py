"""Versioned job outputs with atomic commits.

Every write goes to a new numbered folder and becomes visible only once its commit marker exists.
Readers therefore see the old output or the new one, never a mix, even if a job fails mid-write.
Nothing is overwritten, and a run deletes only versions that it wrote itself; ``superseded`` lists
the other folders that a retention policy may remove.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coverbook.distributed.concurrency import run_concurrently
from coverbook.sources.files import HadoopFileSystem

VersionMetadata = Mapping[str, Any] | None
Tables = Mapping[str, DataFrame]

COMMIT_MARKER = "_PUBLISHED"
# Compact the most recently appended parts once this many have accumulated.
MAX_PARTS = 32
# Appended parts that reach this size are excluded from compaction.
SETTLED_BYTES = 2**27
# A long-running job retains this many of its own superseded versions for in-flight readers.
KEPT_VERSIONS = 10

_VERSION_FOLDER_PATTERN = re.compile(r"(\d{10})-(full|more|from\d{10})-[0-9a-f]{12}")
_log = logging.getLogger(__name__)


class Version(NamedTuple):
    """A single write that covers versions ``since`` to ``number`` and appends to earlier ones."""

    number: int
    since: int
    folder: str

    @classmethod
    def new(cls, root: str, number: int, since: int) -> Version:
        """Create a version with a folder name unique to this write attempt."""
        kind = (
            "full" if since == 0 else "more" if since == number else f"from{since:010d}"
        )
        return cls(
            number, since, f"{root}/{number:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        )

    @classmethod
    def named(cls, root: str, name: str) -> Version | None:
        """Parse a version from a folder name, or return None if the name does not match."""
        if not (match := _VERSION_FOLDER_PATTERN.fullmatch(name)):
            return None
        number, kind = match.groups()
        since = {"full": 0, "more": number}.get(kind, kind.removeprefix("from"))
        return cls(int(number), int(since), f"{root}/{name}")


class VersionedOutput:
    """A versioned output stored under ``root``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)
        self._own_folders: set[str] = set()

    @contextmanager
    def publishing(
        self, number: int | None = None, since: int = 0, notes: VersionMetadata = None
    ) -> Iterator[str]:
        """Yield a new version folder and commit it on success, with ``notes`` as its metadata.

        The new version supersedes those numbered ``since`` and above, by default all of them.
        """
        folder = Version.new(self.root, self._numbered(number), since).folder
        yield folder
        self.files.write_text(f"{folder}/{COMMIT_MARKER}", json.dumps(notes or {}))
        _log.info("published %s", folder)
        self._own_folders.add(folder)
        self._prune_own_versions()

    def current(self, before: int | None = None) -> list[Version]:
        """Return the committed versions in the latest snapshot, optionally prior to ``before``."""
        versions: list[Version] = []
        for version in reversed(self._attempts()):
            in_range = before is None or version.number < before
            if in_range and self.files.is_file(f"{version.folder}/{COMMIT_MARKER}"):
                versions.append(version)
                before = version.since
        return versions[::-1]

    def folder(self) -> str:
        """Return the folder of the latest committed version."""
        current = self.current()
        if not current:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return current[-1].folder

    def holds(self, number: int) -> bool:
        """Return whether ``number`` is the latest committed version; raise if a newer one exists."""
        latest = max((version.number for version in self.current()), default=-1)
        if latest > number:
            raise RuntimeError(
                f"{self.root} is at version {latest}, past {number}; was a checkpoint lost?"
            )
        return latest == number

    def notes(self, before: int | None = None) -> dict[str, Any]:
        """Return the metadata of the latest committed version, optionally prior to ``before``."""
        current = self.current(before)
        return self._notes_of(current[-1]) if current else {}

    def superseded(self) -> list[str]:
        """List the folders no longer needed by readers or by a replay of the latest write."""
        current = self.current()
        if not current:
            return []
        latest = current[-1].number
        needed = {*current, *self.current(before=latest)}
        return [
            v.folder for v in self._attempts() if v.number <= latest and v not in needed
        ]

    def _notes_of(self, version: Version) -> dict[str, Any]:
        return json.loads(self.files.read_text(f"{version.folder}/{COMMIT_MARKER}"))

    def _prune_own_versions(self) -> None:
        if len(self._own_folders) > KEPT_VERSIONS:
            stale = [
                folder for folder in self.superseded() if folder in self._own_folders
            ]
            for folder in stale[:-KEPT_VERSIONS]:
                self.files.remove(folder)
                self._own_folders.remove(folder)

    def _numbered(self, number: int | None) -> int:
        """Return ``number`` if given, otherwise the next version number."""
        if number is not None:
            return number
        return max((version.number for version in self.current()), default=-1) + 1

    def _attempts(self) -> list[Version]:
        versions = (
            Version.named(self.root, name) for name in self.files.names(self.root)
        )
        return sorted(filter(None, versions))


class StoredTable(VersionedOutput):
    """A versioned Parquet table. Given a ``schema``, it reads as empty until the first write.

    A write that reuses the latest version number is skipped. Streaming jobs version their writes
    by batch ID, so replaying a batch is idempotent.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | str | None = None
    ) -> None:
        super().__init__(spark, root)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's latest snapshot, optionally prior to version ``before``."""
        return self._rows(self.current(before))

    def replace(
        self, rows: DataFrame, number: int | None = None, notes: VersionMetadata = None
    ) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(self._conformed(rows), number, 0, notes)

    def append(
        self, rows: DataFrame, number: int | None = None, notes: VersionMetadata = None
    ) -> None:
        """Append ``rows`` as a new part, compacting it with recent parts if there are too many."""
        rows = self._conformed(rows)
        number = self._numbered(number)
        if parts := self._parts_to_merge(self.current(number)):
            self._write(
                self._rows(parts).unionByName(rows), number, parts[0].since, notes
            )
        else:
            self._write(rows, number, number, notes)

    def _parts_to_merge(self, parts: list[Version]) -> list[Version]:
        """Select the most recent parts for size-tiered compaction.

        The selection starts at the oldest recent part that is no larger than all later parts
        combined. A row is thus rewritten only when its part doubles in size, and never once the
        part reaches the size limit.
        """
        if len(parts) < MAX_PARTS:
            return []
        recent = parts[-MAX_PARTS:]
        sizes = [self.files.size(part.folder) for part in recent]
        if any(map(self._is_settled, sizes)):
            return []
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return recent[next(start_indices, -1) :]

    def _is_settled(self, size: int) -> bool:
        return size >= SETTLED_BYTES

    def _rows(self, parts: list[Version]) -> DataFrame:
        return self._scan([part.folder for part in parts])

    def _scan(self, folders: list[str]) -> DataFrame:
        if folders:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*folders, recursiveFileLookup=True)
        if not self.schema:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return self.spark.range(0).select().to(self.schema).filter("false")

    def _conformed(self, rows: DataFrame) -> DataFrame:
        # Selecting first makes a missing column an error; ``to`` alone would fill it with nulls.
        return rows.select(*self.schema.names).to(self.schema) if self.schema else rows

    def _write(
        self, rows: DataFrame, number: int | None, since: int, notes: VersionMetadata
    ) -> None:
        if number is None or not self.holds(number):
            notes = dict(notes or {})
            with self.publishing(number, since, notes) as folder:
                notes.update(self._fill(folder, rows))

    def _fill(self, folder: str, rows: DataFrame) -> VersionMetadata:
        """Write a part and return the metadata its readers need."""
        rows.write.parquet(folder)
        return {}


def publish_table(rows: DataFrame, root: str) -> DataFrame:
    """Replace the table at ``root`` with ``rows`` and read it back from storage."""
    with VersionedOutput(rows.sparkSession, root).publishing() as folder:
        return _write_and_read(rows, folder)


def publish_tables(
    tables: Tables,
    root: str,
    notes: VersionMetadata = None,
    derive: Callable[[Tables], Tables] | None = None,
) -> dict[str, DataFrame]:
    """Atomically replace a set of tables, each stored as a subfolder of the new version.

    ``derive`` receives the tables as read back from storage and returns additional tables for the
    same version, so upstream tables need no temporary copy.
    """
    spark = next(iter(tables.values())).sparkSession
    with VersionedOutput(spark, root).publishing(notes=notes) as folder:
        stored = _write_tables(spark, tables, folder)
        if derive:
            stored |= _write_tables(spark, derive(stored), folder)
    return stored


def _write_tables(
    spark: SparkSession, tables: Tables, folder: str
) -> dict[str, DataFrame]:
    stored = run_concurrently(
        spark, lambda name: _write_and_read(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, stored, strict=True))


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
