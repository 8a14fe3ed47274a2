"""Live tables: rows that streams keep adding, readable at any time and compacted now and then.

Every micro-batch writes its own ``log/batch_id=N`` folder, which a replayed batch replaces. A
compaction writes all visible rows as a new base and then publishes it, with the last batch that it
holds, in one step. Readers take the newest published base and the batches after it. So a
compaction that stops halfway changes nothing for them, and batches that arrive meanwhile are kept.
A batch that is replayed after it went into a base is not read twice.

``merge`` brings rows of several batches together; it must give the same rows again when it is applied to its
own result. Without it, batches never overlap. A base is merged already, so as long as no batch follows it, readers take it as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnwise.sources.sinks import latest_version, new_version, path_exists, publish_version, replace_batch, write_table

BATCH = "batch_id"
Merge = Callable[[DataFrame], DataFrame]


def add_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows of one micro-batch, replacing what an interrupted run of it left."""
    replace_batch(rows, f"{path}/log", BATCH, str(batch_id))


def _base(spark: SparkSession, path: str) -> tuple[str | None, int]:
    """The newest base and the last batch in it."""
    version = latest_version(spark, f"{path}/bases")
    return (version, spark.read.parquet(f"{version}/published").first()[0]) if version else (None, -1)


def _newer(spark: SparkSession, path: str, schema: StructType, held: int) -> DataFrame:
    dated = StructType([*schema.fields]).add(BATCH, "long")
    if not path_exists(spark, f"{path}/log"):
        return _no_rows(spark, dated)
    return spark.read.schema(dated).parquet(f"{path}/log").where(F.col(BATCH) > held)


def _no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty table, which Spark knows to be empty: it needs no task for each core."""
    return spark.createDataFrame([], schema).limit(0)


def _batches(rows: DataFrame) -> list[int]:
    """The batches that have rows, in order."""
    return sorted(row[0] for row in rows.select(BATCH).distinct().collect())


def read_live(spark: SparkSession, path: str, schema: StructType, merge: Merge | None = None) -> DataFrame:
    """The rows that a reader sees now."""
    version, held = _base(spark, path)
    newer = _newer(spark, path, schema, held)
    rows = newer.drop(BATCH)
    if version:
        base = spark.read.schema(schema).parquet(f"{version}/rows")
        if not _batches(newer):
            return base
        rows = base.unionByName(rows)
    return merge(rows).select(*schema.fieldNames()) if merge else rows


def read_before(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> DataFrame | None:
    """The stored rows of all batches before ``batch_id``, or None when there are no such batches.

    A batch that is replayed does not see what its interrupted run left.
    """
    version, held = _base(spark, path)
    if not version and batch_id == 0:
        return None
    rows = _newer(spark, path, schema, held).where(F.col(BATCH) < batch_id).drop(BATCH)
    return spark.read.schema(schema).parquet(f"{version}/rows").unionByName(rows) if version else rows


def compact(spark: SparkSession, path: str, schema: StructType, merge: Merge | None = None) -> None:
    """Write all visible rows as a new base, publish it, and empty the folders that it stands for.

    The last step frees the space. If it is interrupted, the next compaction does it. Readers that opened the table
    before should have finished by then, so compact between runs of long reports.
    """
    old, held = _base(spark, path)
    batches = _batches(_newer(spark, path, schema, -1))
    if batches and batches[-1] > held:
        last, rows = batches[-1], _newer(spark, path, schema, held)
        # Batches that arrive from now on stay in the log.
        rows = rows.where(F.col(BATCH) <= last).drop(BATCH)
        if old:
            rows = spark.read.schema(schema).parquet(f"{old}/rows").unionByName(rows)
        version = new_version(f"{path}/bases")
        (merge(rows) if merge else rows).select(*schema.fieldNames()).write.parquet(f"{version}/rows")
        publish_version(spark, version, last)
        if old:
            write_table(_no_rows(spark, schema), f"{old}/rows")
        held = last
    for batch_id in batches:
        if batch_id <= held:
            add_batch(_no_rows(spark, schema), path, batch_id)


def stored_rows(spark: SparkSession, path: str) -> int:
    """Rows that take up space, seen or not: in the log, and in bases of any age, finished or not."""
    found = [spark.read.option("recursiveFileLookup", "true").parquet(f"{path}/log").count()] if path_exists(spark, f"{path}/log") else []
    if path_exists(spark, f"{path}/bases"):
        found.append(spark.read.option("recursiveFileLookup", "true").parquet(f"{path}/bases/*/rows").count())
    return sum(found)


def live_table_report(tables: dict[str, tuple[DataFrame, int, str]]) -> DataFrame:
    """One row per live table: its visible rows, its stored rows and the total of one column.

    ``tables`` holds, by name, what readers see, how many rows are stored, and the column to add up.
    """
    out = None
    for name, (rows, stored, column) in tables.items():
        one = rows.agg(F.count(F.lit(1)).alias("visible_rows"), F.sum(column).cast("decimal(20,2)").alias("total")).select(
            F.lit(name).alias("table_name"), "visible_rows", F.lit(stored).cast("long").alias("stored_rows"), "total")
        out = one if out is None else out.unionByName(one)
    return out
