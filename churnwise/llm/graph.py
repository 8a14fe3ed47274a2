"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tables import pinned


def components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each id, as (id, component), from edges (a, b).

    Each step hangs the larger neighbours of every id below its smallest neighbour, then the
    smaller ones, which keeps components apart and turns each into a star around its smallest
    id within a few steps. Only edges are kept, all on the executors.
    """
    edges = pinned(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    rows = edges.count()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        large = pinned(large.where("a <> b"), rows)
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(smallest.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        edges = pinned(small, rows)
        # A star: no id has two smaller neighbours, and none of these has a smaller one itself.
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")),
                                              F.struct(F.col("b").alias("id"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))).alias("end"))
        if ends.groupBy("end.id").agg(F.sum("end.smaller").alias("smaller"), F.max("end.larger").alias("larger")).where(
                "smaller > 1 OR smaller = 1 AND larger = 1").isEmpty():
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
