"""SparkSession configuration and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SHUFFLE_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# These can only be set when a session starts.
STARTUP_SETTINGS = {
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# AQE splits skewed join partitions; see operators.joins. Rows sharing a key compress so well that
# Spark's default 256 MB threshold leaves about ten million order lines in a single task.
SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("noonhouse")
    builder = builder.config(map=STARTUP_SETTINGS | dict(settings or {}))
    return tune_for_skew((builder.master(master) if master else builder).getOrCreate())


def tune_for_skew(spark: SparkSession) -> SparkSession:
    """Apply the skew join settings without overriding explicitly configured values."""
    for name, value in SKEW_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for shuffles that AQE must not coalesce by input size."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def using_shuffle_partitions(
    spark: SparkSession, count: int | None
) -> AbstractContextManager:
    """Temporarily set the shuffle partition count, unless ``count`` is None."""
    return using_settings(spark, {} if count is None else {_SHUFFLE_PARTITIONS: count})


def using_min_parallelism(spark: SparkSession, count: int) -> AbstractContextManager:
    """Temporarily split scans and shuffles into at least ``count`` tasks, data size permitting.

    Spark sizes tasks by compressed bytes, but the data can be 20 times larger in a hash table.
    """
    settings = {
        "spark.sql.files.minPartitionNum": max(
            count, spark.sparkContext.defaultParallelism
        ),
        _SHUFFLE_PARTITIONS: max(count, get_shuffle_partitions(spark)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    return using_settings(spark, settings if count > 1 else {})


def using_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Temporarily clean up shuffle files after each action, for chains of materialized tables."""
    return using_settings(spark, {_SHUFFLE_FILE_CLEANUP: "true"})


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    Waits for all actions before returning or raising, so none keeps writing after a failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
