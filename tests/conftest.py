"""Shared pytest fixtures for the Spark session and test data."""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from basketlift.functions.frames import create_literal_table
from basketlift.session import get_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a daylight saving time zone. Results must not depend on the time zone.

    The test tables are too small to benefit from the JVM's optimising compiler (C2), so only C1 is enabled.
    """
    session = get_session(
        "basketlift tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample dataset, which has about 2,000 cardholders."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small tables of edge-case rows and return their directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(data_dir)
    return str(data_dir)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_literal_table(spark, rows, schema)


@pytest.fixture
def spark_settings(spark):
    """Return a context manager that temporarily overrides Spark session config."""

    @contextmanager
    def override_conf(overrides: dict[str, object]):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def plan_of(capsys, spark_settings):
    """Return a function that captures a DataFrame's untruncated physical plan as a string."""

    def explain(df: DataFrame) -> str:
        with spark_settings(
            {
                "spark.sql.maxMetadataStringLength": 10_000,
                "spark.sql.debug.maxToStringFields": 1000,
            }
        ):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def metered(spark):
    """Return a context manager that sums the task metrics of all jobs run inside it."""
    sc = spark.sparkContext

    @contextmanager
    def collect_metrics():
        job_group = uuid.uuid4().hex
        metrics = SimpleNamespace()
        sc.setJobGroup(job_group, "metered")
        try:
            yield metrics
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        stage_ids = {
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        stages = [
            store.lastStageAttempt(stage_id)
            for stage_id in stage_ids
            if tracker.getStageInfo(stage_id)
        ]
        metrics.rows_read = sum(stage.inputRecords() for stage in stages)
        metrics.bytes_read = sum(stage.inputBytes() for stage in stages)
        metrics.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)

    return collect_metrics


@pytest.fixture
def unreadable():
    """Return a context manager that temporarily corrupts files, to verify that the enclosed code never reads them."""

    @contextmanager
    def corrupt_files(paths: list[Path]):
        original_contents = {path: path.read_bytes() for path in paths}
        for path, content in original_contents.items():
            path.write_bytes(bytes(len(content)))
        yield
        for path, content in original_contents.items():
            path.write_bytes(content)

    return corrupt_files


@pytest.fixture
def lose_executor_data(spark):
    """Return a function that simulates executor loss by dropping all shuffle output and cached blocks."""

    def simulate_executor_loss() -> None:
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    return simulate_executor_loss
