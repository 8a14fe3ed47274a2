"""Dense 1-based positions in a global order, computed without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.settings import checkpoint_dir


def with_global_position(df: DataFrame, order_by: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based position of each row in the order ``order_by``.

    The rows are range-partitioned and sorted, the result is checkpointed so that its partitions
    are fixed, each partition is counted, and each row's position is its partition's offset plus
    its place inside the partition. Only one row per partition reaches the small offsets table,
    so no task ever holds more than its own partition. The order must be total (no ties).
    """
    checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the window below runs over at most spark.sql.shuffle.partitions rows.
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"),
    )
    # One row per partition of ``tagged``, so the broadcast is bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), "_pid")
    inner = F.col("_row") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return out.withColumn(name, F.col("_offset") + inner + 1).drop("_pid", "_row", "_offset")


def assign_ids(df: DataFrame, order_by: list[Column], name: str, start: int = 1) -> DataFrame:
    """Surrogate keys ``start, start + 1, ...`` in the order ``order_by`` (a total order).

    Keys follow the data's order, not its partitioning, so a rerun assigns the same keys.
    """
    return with_global_position(df, order_by, "_position").withColumn(
        name, F.col("_position") + (start - 1)).drop("_position")
