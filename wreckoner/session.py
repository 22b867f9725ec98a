"""Spark session setup, configuration overrides and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A report generates about 300 classes. With the default of 100, a rerun recompiles them all.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression costs more than most plans do.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

TASK_BYTES = 16 << 20
TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. Master, memory and shuffle partitions come from the cluster config."""
    builder = SparkSession.builder.appName("wreckoner")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the partition size settings at ``TASK_BYTES``, keeping any lower values.

    Spark sizes partitions by compressed bytes, and categorical data takes about 20 times as much
    space in a hash table or sort. With Spark's defaults, tasks spill most of a large table to disk.
    """

    def needs_override(name: str) -> bool:
        parse_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        )
        size = spark.conf.get(name, None)
        return size is None or parse_bytes(size) > TASK_BYTES

    return overriding(
        spark,
        dict.fromkeys(filter(needs_override, TASK_SIZE_SETTINGS), str(TASK_BYTES)),
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently to keep the cluster utilised.

    Waits for every action to finish, then raises the first failure in ``items`` order, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently. See :func:`map_concurrently` for error handling."""
    map_concurrently(spark, lambda step: step(), steps)
