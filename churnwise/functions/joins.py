"""Joins with a side whose size is checked before it is broadcast.

Key sets derived from a big table (orphan keys, repeated keys, first rows per key) are usually
tiny, but nothing bounds them. They are materialised once with a reliable checkpoint (so the
big table is scanned once for them and the join does not recompute them), counted, and
broadcast only when the count is at most ``max_rows``. Beyond that the join is an ordinary
shuffle join, with adaptive skew handling splitting any hot key.

Sides that grow with the tables are marked by ``shuffled``. Without it, Spark judges them by the size of their compressed
files, before rows are expanded, and may gather far more than that on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.settings import checkpoint_dir

# Key sets are a few narrow columns, so two million rows stay well under typical broadcast limits.
BROADCAST_MAX_ROWS = 2_000_000


def shuffled(df: DataFrame) -> DataFrame:
    """The same rows, which a join shuffles and sorts but never broadcasts."""
    return df.hint("merge")


def join_checked(df: DataFrame, other: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_MAX_ROWS, materialize: bool = True) -> DataFrame:
    """``df.join(other, on, how)``, broadcasting ``other`` only when its row count allows it.

    The limit is the session setting ``churnwise.broadcast.maxRows`` when present, else
    ``max_rows``. ``materialize=False`` skips the checkpoint for a side that is a plain table scan.
    """
    spark = other.sparkSession
    limit = int(spark.conf.get("churnwise.broadcast.maxRows", str(max_rows)))
    if materialize:
        checkpoint_dir(spark)
        # The count below is the action that writes the checkpoint.
        other = other.checkpoint(eager=False)
    side = F.broadcast(other) if other.count() <= limit else other
    return df.join(side, on, how)
