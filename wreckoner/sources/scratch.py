"""Scratch folders on shared storage, accessible to all executors and resilient to executor loss."""

import os
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from wreckoner.session import is_local


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark would use for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the canonical path: absolute, with its scheme, and with local symlinks resolved."""
    file_system, jvm_path = hadoop_path(spark, path)
    scheme, _, rest = file_system.makeQualified(jvm_path).toString().partition(":")
    return f"{scheme}:{os.path.realpath(rest) if scheme == 'file' else rest}"


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session can do without it."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="wreckoner-")
    file_system, jvm_path = hadoop_path(spark, temp_dir)
    file_system.deleteOnExit(jvm_path)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    path = f"{shared_root(spark).rstrip('/')}/wreckoner-{uuid.uuid4().hex}"
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)
    file_system.deleteOnExit(jvm_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch folder that is deleted when the context exits."""
    path = scratch_folder(spark)
    try:
        yield path
    finally:
        file_system, jvm_path = hadoop_path(spark, path)
        file_system.delete(jvm_path, True)


def materialise(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back, truncating its lineage.

    Unlike a cache, the table survives executor loss, and later scans still benefit from column
    pruning and predicate pushdown. It is written under ``folder``, which defaults to a scratch
    folder.
    """
    path = f"{folder or scratch_folder(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_partitioned(
    df: DataFrame, partition_by: Sequence[str], folder: str | None = None
) -> DataFrame:
    """Like :func:`materialise`, but partitioned on ``partition_by`` to enable partition pruning.

    Each task writes one file per partition value, so these columns must have low cardinality.
    """
    path = f"{folder or scratch_folder(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
