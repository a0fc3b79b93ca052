"""Intermediate results that outlive any executor, kept under ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if scratch_root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_root = tempfile.mkdtemp(prefix="noonhouse-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(scratch_root)
    return scratch_root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    temp_dir = new_scratch_path(spark, prefix)
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(temp_dir)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return temp_dir


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitioning."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet and read it back.

    A checkpoint inherits its plan's size estimates, whereas a Parquet table has accurate sizes.
    Iterative jobs need this: estimates multiply with each self-join until planning itself is slow.
    """
    return _materialize_to_parquet(
        rows, f"{create_temp_folder(rows.sparkSession, 'rows')}/table"
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``written`` that uses its own temporary directory, deleted on exit."""
    temp_dir = create_temp_folder(spark, "work")
    try:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{temp_dir}/{uuid.uuid4().hex}"
        )
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(temp_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
