"""A versioned Parquet table that supports incremental batch updates with concurrent readers.

Each update is written to a new numbered folder and becomes visible only once its commit file exists. An interrupted
write therefore leaves the previous version readable, and a replayed update is detected by its version number.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlift.errors import InputError
from basketlift.functions.columns import column
from basketlift.settings import DEFAULT_SETTINGS
from basketlift.sources import files

COMMIT_FILE = "_commit.json"

# Number of parts at one compaction level that are merged into a single part at the next level.
FAN_IN = 16


class Commit(NamedTuple):
    """A table version with its part folders, schema and writer-supplied metadata."""

    version: int
    parts: list[int]
    schema: dict
    note: dict


# Metadata to store with a commit, or a callback that computes it after the new part is written.
CommitMetadata = dict | Callable[[Commit], dict]


class VersionedTable:
    """A single-writer, merge-on-read table stored in `folder`.

    `merge` reduces rows from several parts to one row per key at read time. Tiered compaction limits the number of
    parts: every 16th update also compacts the last 16, every 256th the last 256, and so on. Each row is therefore
    rewritten only a few times over the lifetime of the table.

    The last `keep_versions` versions are retained for in-flight readers. A part that none of them references is
    deleted if this instance wrote it; parts from earlier runs are left to a retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        keep_versions: int = DEFAULT_SETTINGS.keep_versions,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._merge = merge
        self._recent: deque[Commit] = deque(maxlen=keep_versions)
        self._written_here: set[int] = set()

    def head(self) -> Commit | None:
        """Return the latest commit, if any. Version folders are listed only if the top-level commit file is missing."""
        path = files.join_path(self.folder, COMMIT_FILE)
        if not files.exists(self.spark, path):
            path = files.last_match(
                self.spark, files.join_path(self.folder, "version-*", COMMIT_FILE)
            )
        return Commit(**json.loads(files.read_text(self.spark, path))) if path else None

    def has(self, version: int) -> bool:
        """Return whether this version, or a later one, is committed."""
        head = self.head()
        return head is not None and head.version >= version

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table as of a commit, by default the latest."""
        commit = commit or self.required_head()
        rows = self._read_parts(commit, commit.parts)
        return rows if len(commit.parts) == 1 else self._merge(rows)

    def unmerged(
        self, after_version: int = -1, commit: Commit | None = None
    ) -> DataFrame:
        """Read the parts written after `after_version` without merging. They include every key changed since then."""
        commit = commit or self.required_head()
        return self._read_parts(
            commit, [part for part in commit.parts if part > after_version]
        )

    def newest_part(self, commit: Commit) -> DataFrame:
        """Read the part written by a commit: its new rows, merged with any parts it compacted."""
        return self._read_parts(commit, [commit.version])

    def part_folder(self, version: int) -> str:
        """Return the folder of the part written by a version."""
        return files.join_path(self.folder, f"version-{version:010d}")

    def replace(
        self, rows: DataFrame, version: int, note: CommitMetadata | None = None
    ) -> None:
        """Overwrite the table with `rows`, unless the version is already committed."""
        if not self.has(version):
            self._commit(rows, version, [], note)

    def add(
        self, rows: DataFrame, version: int, note: CommitMetadata | None = None
    ) -> None:
        """Merge `rows`, which must be unique by key, into the table, unless the version is already committed."""
        head = self.head()
        if head is not None and head.version >= version:
            return
        compaction_span = 1
        while (version + 1) % (compaction_span * FAN_IN) == 0:
            compaction_span *= FAN_IN
        parts = head.parts if head else []
        retained_parts = [part for part in parts if part <= version - compaction_span]
        if parts_to_compact := parts[len(retained_parts) :]:
            rows = self._merge(
                self._read_parts(head, parts_to_compact).unionByName(rows)
            )
        self._commit(rows, version, retained_parts, note)

    def required_head(self) -> Commit:
        """Return the latest commit, or raise `InputError` if there is none."""
        head = self.head()
        if head is None:
            raise InputError(f"nothing has been written to {self.folder} yet")
        return head

    def _commit(
        self,
        rows: DataFrame,
        version: int,
        retained_parts: list[int],
        note: CommitMetadata | None,
    ) -> None:
        self._write(rows, self.part_folder(version))
        commit = Commit(
            version, [*retained_parts, version], rows.schema.jsonValue(), {}
        )
        commit = commit._replace(note=note(commit) if callable(note) else note or {})
        commit_json = json.dumps(commit._asdict())
        files.write_text_atomically(
            self.spark,
            files.join_path(self.part_folder(version), COMMIT_FILE),
            commit_json,
        )
        files.replace_text(
            self.spark, files.join_path(self.folder, COMMIT_FILE), commit_json
        )
        self._recent.append(commit)
        self._written_here.add(version)
        self._expire()

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").parquet(path)

    def _expire(self) -> None:
        for part in self._written_here.difference(
            *(commit.parts for commit in self._recent)
        ):
            file_system, part_path = files.get_fs_and_path(
                self.spark, self.part_folder(part)
            )
            file_system.delete(part_path, True)
            self._written_here.remove(part)

    def _read_parts(self, head: Commit, parts: list[int]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(head.schema)).parquet(
            *map(self.part_folder, parts)
        )


def latest_per_key(key: str, order_col: str) -> Callable[[DataFrame], DataFrame]:
    """Return an upsert merge function that keeps the row with the highest `order_col` for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(column(name), order_col).alias(name)
            for name in rows.columns
            if name != key
        ]
        return rows.groupBy(column(key)).agg(*latest_values)

    return merge
