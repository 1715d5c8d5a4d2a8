"""Helpers for creating a Spark session and running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

SESSION_DEFAULTS = {
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split generated code that is too long for the JVM to JIT-compile, which can happen with wide feature tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A feature build generates more classes than the default cache size of 100, so each batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_session(
    app_name: str = "basketlift", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with `SESSION_DEFAULTS`, overridden by `config`.

    The library works in any classic (non-Connect) session: results do not depend on the time zone or ANSI mode.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(config or {})})
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent actions concurrently and return their results in input order.

    Running small jobs sequentially leaves most of a cluster idle. The threads inherit job groups and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
