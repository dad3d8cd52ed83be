"""Spark session setup and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Reuse generated code across feeds, dates and iterations.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local jobs finish before the JIT has warmed up. More initial memory and less inlining shorten the warm-up.
_SHORT_RUN_JVM_OPTIONS = [
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-Xlog:disable -Xlog:all=warning:stderr",
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    "-XX:InitialRAMPercentage=20 -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
    "-XX:MaxInlineLevel=9 -XX:FreqInlineSize=100 -XX:InlineSmallCode=800",
]


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session tuned for this project's jobs. The jobs also run unchanged on any other session."""
    return (
        SparkSession.builder.appName("chartledger")
        .config(map=DEFAULT_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


def build_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a tuned local-mode session for experiments and tests."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # Sample tables are only a few small files, but their row groups and shuffles should still use all cores.
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(_SHORT_RUN_JVM_OPTIONS),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(local_settings | dict(settings or {}))


@contextmanager
def overriding(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, restoring its original value on exit."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for steps whose cost Spark cannot infer from their input size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so that one action's straggler tasks do not leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first error in submission order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
