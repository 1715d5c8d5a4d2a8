"""Tests that shuffle files are deleted once a result is materialized and that memory is freed after each bundle."""

import mmap
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event

import numpy as np
import pyarrow as pa
import pytest

from basketlift.llm import bundles


def test_shuffle_files_are_deleted_after_materialization(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    deadline = time.monotonic() + 60
    materialized_df = bundles.store_and_release(
        spark.range(1000).selectExpr("id % 7 AS `odd.name`").distinct()
    )
    while not list_shuffle_files() <= files_before:
        assert time.monotonic() < deadline
    assert materialized_df.count() == 7


def test_concurrent_calls_restore_shuffle_cleanup_config(spark, monkeypatch):
    first_started = Event()
    second_started = Event()
    df = spark.range(1)

    def fake_materialize(_) -> str:
        if first_started.is_set():
            second_started.set()
            first_future.result()
        first_started.set()
        second_started.wait()
        return spark.conf.get(bundles.SHUFFLE_CLEANUP)

    monkeypatch.setattr(bundles, "materialize_columnar", fake_materialize)
    with ThreadPoolExecutor() as pool:
        first_future = pool.submit(bundles.store_and_release, df)
        first_started.wait()
        assert bundles.store_and_release(df) == "true"
    assert spark.conf.get(bundles.SHUFFLE_CLEANUP) == "false"


@pytest.mark.parametrize("with_answers", [False, True])
def test_worker_releases_memory_after_each_bundle(spark, spark_settings, with_answers):
    retained_arrays = []
    schema = "before long, during long"

    def get_rss_mb() -> int:
        return (
            int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE >> 20
        )

    def allocate_and_measure(*_) -> pa.Table:
        # Allocate 128 MB each in NumPy and Arrow. Retain the last pair so that trimming the top of the heap is not enough.
        rss_before = get_rss_mb()
        arrays = [(pa.repeat(1, 1 << 13), np.ones(1 << 13)) for _ in range(2048)]
        retained_arrays.append(arrays[-1])
        return pa.table({"before": [rss_before], "during": [get_rss_mb()]})

    doc_bundles = bundles.DocumentBundles(
        spark.range(2).selectExpr("int(id) AS bundle"), 1
    )
    answers_df = spark.range(2).selectExpr("int(id) AS bundle")
    with spark_settings({"spark.sql.shuffle.partitions": 1}):
        rss_df = (
            doc_bundles.apply_with(answers_df, allocate_and_measure, schema)
            if with_answers
            else doc_bundles.apply(allocate_and_measure, schema)
        )
        first, second = rss_df.collect()
    assert first.during - second.before > 200
