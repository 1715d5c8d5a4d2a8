"""Staged publishing of output directories, so that a failed run leaves the previous outputs intact and readable.

Each output is written to a hidden staging directory next to its destination and renamed into place once complete.
The previous version is not deleted. It is archived under `.superseded/NAME/` in the same parent directory, where
`roll_back` can restore it until a retention policy removes it. Renames are atomic on HDFS and other hierarchical file
systems; a plain object store copies file by file, so readers there may see a partially published output.
"""

from __future__ import annotations

import uuid
from contextlib import ExitStack
from types import TracebackType

from pyspark.sql import SparkSession

from basketlift.errors import InputError
from basketlift.sources import files

SUPERSEDED = ".superseded"


class StagedRelease:
    """A group of outputs that are published together when the `with` block exits. If it fails, none is published."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._drafts: dict[str, str] = {}

    def draft(self, path: str) -> str:
        """Return the staging directory that will be published to `path`."""
        parent, _ = files.split_path(self._spark, path)
        return self._drafts.setdefault(
            path, files.join_path(parent, f".draft-{uuid.uuid4().hex}")
        )

    def __enter__(self) -> StagedRelease:
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        try:
            if error is None:
                self._switch()
        finally:
            for staging_path in self._drafts.values():
                fs, hadoop_path = files.get_fs_and_path(self._spark, staging_path)
                fs.delete(hadoop_path, True)

    def _switch(self) -> None:
        """Rename all staged outputs into place, rolling back the completed renames on failure."""
        with ExitStack() as rollback_stack:
            for path, staging_path in self._drafts.items():
                archive_moves = (
                    [(path, _next_archive_path(self._spark, path, "version"))]
                    if files.exists(self._spark, path)
                    else []
                )
                for source, target in [*archive_moves, (staging_path, path)]:
                    files.move(self._spark, source, target)
                    rollback_stack.callback(files.move, self._spark, target, source)
            rollback_stack.pop_all()
        for path in self._drafts:
            self._spark.catalog.refreshByPath(path)


def resolve_published_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest complete output.

    This is `path`, or the latest archived version if a run was killed between the archive and publish renames.
    """
    return (
        path
        if files.exists(spark, path)
        else _latest_archive_path(spark, path, "version") or path
    )


def roll_back(spark: SparkSession, path: str) -> None:
    """Restore the previous version and archive the current one. Each further call restores an older version."""
    previous_path = _latest_archive_path(spark, path, "version")
    if previous_path is None:
        raise InputError(f"there is no earlier version of {path}")
    if files.exists(spark, path):
        files.move(spark, path, _next_archive_path(spark, path, "withdrawn"))
    files.move(spark, previous_path, path)
    spark.catalog.refreshByPath(path)


def _get_archive_dir(spark: SparkSession, path: str) -> str:
    parent, name = files.split_path(spark, path)
    return files.join_path(parent, SUPERSEDED, name)


def _latest_archive_path(spark: SparkSession, path: str, kind: str) -> str | None:
    return files.last_match(
        spark,
        files.join_path(files.escape_glob(_get_archive_dir(spark, path)), f"{kind}-*"),
    )


def _next_archive_path(spark: SparkSession, path: str, kind: str) -> str:
    latest = _latest_archive_path(spark, path, kind)
    return files.join_path(
        _get_archive_dir(spark, path),
        f"{kind}-{int(latest.rpartition('-')[2]) + 1 if latest else 0:06d}",
    )
