"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from basketlift.errors import InputError
from basketlift.sources.files import join_path, get_fs_and_path

_scratch_dir_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`; a local session without one uses its warehouse."""
    sc = spark.sparkContext
    with _scratch_dir_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
                raise InputError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(
                checkpoint_dir
                or join_path(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints")
            )
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return join_path(get_scratch_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, for steps that read it several times or need stable partitioning."""
    get_scratch_dir(table.sparkSession)
    return table.checkpoint()


def materialize_columnar(table: DataFrame) -> DataFrame:
    """Like `materialize`, but writes Parquet, for large tables whose readers benefit from column pruning.

    The copy is written to a new scratch directory, which is deleted when the application exits.
    """
    return _read_copy(table, new_folder(table.sparkSession, "table"))


@contextmanager
def temporary_copy(table: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize_columnar`, but deletes the copy on block exit, for steps repeated by a long-running stream."""
    path = new_folder(table.sparkSession, "table")
    try:
        yield _read_copy(table, path)
    finally:
        fs, hadoop_path = get_fs_and_path(table.sparkSession, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _read_copy(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    fs, hadoop_path = get_fs_and_path(table.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
