"""Even shares of a table for steps that keep many rows in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """The same rows, dealt over all shuffle partitions by columns that tell most of them apart.

    An aggregate by keys that hardly repeat keeps nearly every row of its task in memory. Tasks that read files take
    large, compressed pieces, however many tasks there could be; after this step each has its small share.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


# Rows in one task of a fit, and the tasks that small tables get.
FIT_ROWS, LEAST_FIT_TASKS = 500_000, 12


def in_fit_shares(df: DataFrame, *columns: str) -> DataFrame:
    """The same rows in a fixed order, dealt over as many tasks as a fit of many passes needs.

    Each pass starts every task again, and each task reports to the driver. So their number follows the rows, not the
    shuffle partitions. The same rows give the same tasks, and so the same model.
    """
    tasks = min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), max(LEAST_FIT_TASKS, -(-df.count() // FIT_ROWS)))
    return df.repartition(tasks, columns[0]).sortWithinPartitions(*columns)
