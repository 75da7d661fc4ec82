"""Parquet tables with atomic commits, so readers never see a partial write.

Every write goes to a new folder and is published by a numbered commit that lists the table's folders.
Committed files are immutable, so an interrupted job leaves the table unchanged. Only the latest commit
is needed to read the table. Only one writer is supported at a time; concurrent writes are rejected.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmark.operators.ordering import last_per_key
from reelmark.sources import schemas, storage
from reelmark.sources.literals import create_small_dataframe

DELETED = "is_deleted"
MOST_FOLDERS = 16
RETENTION_SECONDS = 24 * 3_600
_REMEMBERED_LABELS = 100
_FOLDER_PREFIX = "rows-"


class _DataFolder(NamedTuple):
    name: str
    holds_changes: bool
    bytes: int


class _Commit(NamedTuple):
    number: int = -1
    folders: Sequence[_DataFolder] = ()
    labels: Sequence[str] = ()


class StoredTable:
    """A versioned Parquet table at ``path``. ``key`` lists its primary key columns, required only by ``merge``.

    Each write takes an optional ``label`` as an idempotency key. Reusing one of the last 100 labels makes
    the write a no-op, so a stream can safely replay a batch.

    Small folders are compacted as they accumulate. A folder written by this instance is deleted once it
    has been unreferenced for ``retention_seconds``, so readers must finish within that time. Folders from
    earlier runs are never deleted; ``unused_folders`` lists the unreferenced ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        retention_seconds: float = RETENTION_SECONDS,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.retention_seconds = retention_seconds
        self._last_seen = _Commit()
        self._own_folders_last_used: dict[str, float] = {}

    def exists(self) -> bool:
        return self._latest().number >= 0

    def create(self, rows: DataFrame | None = None) -> StoredTable:
        """Create the table if it does not exist, either empty or populated with ``rows``."""
        if not self.exists():
            self._commit(_Commit(), [], None if rows is None else self._conform(rows))
        return self

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the returned DataFrame."""
        folders = self._latest().folders
        base_rows = self._scan(
            [folder for folder in folders if not folder.holds_changes], self.schema
        )
        if not _has_changes(folders):
            return base_rows
        changes = self._last_changes(
            [folder for folder in folders if folder.holds_changes]
        )
        unchanged = base_rows.join(changes, self.key, "left_anti").select(
            self.schema.names
        )
        return unchanged.union(
            changes.filter(~F.col(DELETED)).select(self.schema.names)
        )

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``rows``, which may be derived from ``read()``."""
        self._commit(self._latest(), [], self._conform(rows), label)

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append ``rows``. Their keys must not already exist in the table."""
        latest = self._latest()
        if _has_changes(latest.folders):
            self.merge(rows, label)
        else:
            self._commit(latest, latest.folders, self._conform(rows), label)
            self._fold_small_folders()

    def merge(self, rows: DataFrame, label: str = "") -> None:
        """Upsert one row per key, or delete the key if ``is_deleted`` is true.

        Only the changed rows are written.
        """
        if not self.key:
            raise ValueError("Only a table with a key can be merged into")
        is_deleted = F.col(DELETED) if DELETED in rows.columns else F.lit(False)
        latest = self._latest()
        self._commit(
            latest,
            latest.folders,
            self._conform(rows, is_deleted.alias(DELETED)),
            label,
        )
        self._fold_small_folders()

    def compact(self) -> None:
        """Rewrite the table into a single folder to avoid merging on read."""
        self._commit(self._latest(), [], self.read())

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders. They are safe to delete when no job is reading or writing the table."""
        referenced = {folder.name for folder in self._latest().folders}
        names = set(storage.list_names(self.spark, self.path)) - referenced
        return sorted(
            storage.join_uri(self.path, name)
            for name in names
            if name.startswith(_FOLDER_PREFIX)
        )

    def _conform(self, rows: DataFrame, *extra_cols) -> DataFrame:
        return rows.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema],
            *extra_cols,
        )

    def _fold_small_folders(self) -> None:
        """Compact the newest folders into one when the folder count exceeds ``MOST_FOLDERS``.

        An older folder is included only if it is no larger than the newer ones combined, so it is rarely rewritten.
        """
        latest = self._latest()
        folders, start = latest.folders, len(latest.folders) - 2
        if len(folders) <= MOST_FOLDERS:
            return
        while start and folders[start - 1].bytes <= sum(
            folder.bytes for folder in folders[start:]
        ):
            start -= 1
        if not start:
            self.compact()
        elif _has_changes(folders):
            self._commit(latest, folders[:start], self._last_changes(folders[start:]))
        else:
            self._commit(
                latest, folders[:start], self._scan(folders[start:], self.schema)
            )

    def _commit(
        self,
        base: _Commit,
        kept: Sequence[_DataFolder],
        rows: DataFrame | None,
        label: str = "",
    ) -> None:
        """Create a commit on top of ``base`` with the ``kept`` folders and, if given, ``rows`` in a new folder."""
        if label in base.labels:
            return
        folder_name = f"{_FOLDER_PREFIX}{uuid.uuid4().hex}"
        version = base.number + 1
        folders = list(kept)
        if rows is not None:
            holds_changes = DELETED in rows.columns
            path = storage.join_uri(self.path, folder_name)
            if holds_changes:
                rows = rows.withColumn("commit_number", F.lit(version).cast("long"))
            rows.write.parquet(path)
            folders.append(
                _DataFolder(
                    folder_name, holds_changes, storage.total_bytes(self.spark, path)
                )
            )
        commit = _Commit(
            version,
            folders,
            list(filter(None, [*base.labels, label]))[-_REMEMBERED_LABELS:],
        )

        # Renaming the staging folder claims the version atomically and never overwrites another writer's commit.
        staging_path = storage.join_uri(self.path, "_drafts", folder_name)
        storage.write_json(
            self.spark, storage.join_uri(staging_path, "commit.json"), commit._asdict()
        )
        if not storage.exists(self.spark, self._commit_folder(version)):
            storage.rename(self.spark, staging_path, self._commit_folder(version))
        if self._latest() != commit:
            raise RuntimeError(f"Another job changed {self.path} during this write")
        self._own_folders_last_used[folder_name] = time.monotonic()
        self._expire_own_folders([*base.folders, *folders])

    def _expire_own_folders(self, referenced_folders: Sequence[_DataFolder]) -> None:
        now = time.monotonic()
        referenced_names = {folder.name for folder in referenced_folders}
        for name, last_used in list(self._own_folders_last_used.items()):
            if name in referenced_names:
                self._own_folders_last_used[name] = now
            elif now - last_used > self.retention_seconds:
                file_system, path = storage.resolve(
                    self.spark, storage.join_uri(self.path, name)
                )
                file_system.delete(path, True)
                del self._own_folders_last_used[name]

    def _latest(self) -> _Commit:
        """Return the latest commit, listing the commit log once and then only probing for newer versions."""
        version = self._last_seen.number
        if version < 0 or not storage.exists(self.spark, self._commit_folder(version)):
            version = max(
                map(
                    int,
                    storage.list_names(
                        self.spark, storage.join_uri(self.path, "_commits")
                    ),
                ),
                default=-1,
            )
        while version >= 0 and storage.exists(
            self.spark, self._commit_folder(version + 1)
        ):
            version += 1
        if version < 0:
            self._last_seen = _Commit()
        elif version != self._last_seen.number:
            entry = storage.read_json(
                self.spark,
                storage.join_uri(self._commit_folder(version), "commit.json"),
            )
            self._last_seen = _Commit(
                version,
                [_DataFolder(*folder) for folder in entry["folders"]],
                entry["labels"],
            )
        return self._last_seen

    def _commit_folder(self, version: int) -> str:
        return storage.join_uri(self.path, "_commits", f"{version:010d}")

    def _last_changes(self, folders: Sequence[_DataFolder]) -> DataFrame:
        """Return the latest change per key. Base rows are treated as inserts that precede all changes."""
        schema = schemas.extend_schema(
            self.schema, is_deleted=schemas.BOOLEAN, commit_number=schemas.LONG
        )
        changes = self._scan(folders, schema).fillna(
            {DELETED: False, "commit_number": -1}
        )
        return (
            last_per_key(changes, self.key, ["commit_number"])
            if len(folders) > 1
            else changes
        )

    def _scan(self, folders: Sequence[_DataFolder], schema: StructType) -> DataFrame:
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[storage.join_uri(self.path, folder.name) for folder in folders]
        )


def _has_changes(folders: Sequence[_DataFolder]) -> bool:
    return any(folder.holds_changes for folder in folders)
