"""Scans of the text tables and helpers that every job of this subpackage shares."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from churnwise.settings import checkpoint_dir
from churnwise.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))


# Rows of a small step that one task writes.
TASK_ROWS = 50_000


def pinned(df: DataFrame, most_rows: int | None = None) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder.

    Later stages read the files, so row numbers stay fixed and nothing before them is computed
    again when an executor is lost. Spark takes their size from the files. A checkpoint would hand on its estimate
    instead, which every join multiplies: over many rounds it becomes a number that fills the driver's memory.

    A step that has at most ``most_rows`` rows is written by no more tasks than these need. Otherwise each small step would
    start a task for every shuffle partition, and so would each step that reads it.
    """
    if most_rows is not None:
        df = df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, most_rows // TASK_ROWS))
    return table_of(df.sparkSession, df, "step")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/churnwise/llm/{name}-{uuid.uuid4().hex}"


def table_of(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new shared folder and read it back.

    Parquet keeps columns apart, so later stages read only those they use. Prefer it to
    ``pinned`` for wide rows that are read more than once.
    """
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Texts that go to Python and back at once while ``small_batches`` holds.
BATCH_ROWS = 500


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python in small batches, for steps over whole texts that start and end inside this block.

    Each task keeps a batch several times over, on its way out, in Python and on its way back. Executors that run many steps in
    turn do not give all of that memory back.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, BATCH_ROWS)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
