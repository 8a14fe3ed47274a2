"""Writing tables: full replacement, idempotent partition appends, and published views."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df`` (a full refresh, never an append)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def new_version(path: str) -> str:
    """A folder for a new version of what is kept at ``path``; later versions have larger names."""
    return f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish_version(spark: SparkSession, version: str, number: int = 0) -> None:
    """Mark a version as complete. Readers ignore versions without the mark, such as half-written ones.

    ``number`` is kept with the mark, for readers that need to know how far the version goes.
    """
    spark.range(number, number + 1).coalesce(1).write.parquet(f"{version}/published")


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest complete version at ``path``, if there is one."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/*/published/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    names = [status.getPath().getParent().getParent().getName() for status in found or []]
    return f"{path}/{max(names)}" if names else None


def replace_batch(df: DataFrame, path: str, column: str, value: str) -> None:
    """Replace the one partition ``column = value`` by ``df``, which may also be empty."""
    df.write.mode("overwrite").parquet(f"{path}/{column}={value}")


def replace_partition(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` into its partitions of ``column`` under ``path``, replacing only those.

    Rerunning the same batch replaces what an interrupted run left behind, so an append keyed by
    a batch id is applied exactly once.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(column)
       .parquet(path))


def publish_view(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Name a result for SQL users (``spark.sql('SELECT * FROM name')``)."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
