"""Search of query vectors among all vectors, as a grid of bounded blocks.

Vectors and queries are dealt to blocks by a hash of their id. Each pair of a query block and a
vector block is one group, small enough for any task, which returns the best few rows for each
query. A ranking per query then merges the groups. Vectors of different lengths never meet.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_IN_BLOCK = 16_384
QUERIES_IN_BLOCK = 4_096

# From queries' ids and rows, and vectors' ids and rows: (query, vector, score) of the best.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """True for vectors that are neither null nor empty and hold finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def _rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.combine_chunks()
    ids = table.column("id").to_numpy()
    values = table.column("vector").combine_chunks()
    values = values.flatten() if isinstance(values, pa.ListArray) else pa.concat_arrays([c.flatten() for c in values.chunks])
    return ids, values.to_numpy().reshape(len(ids), -1)


def search_blocks(vectors: DataFrame, is_query: Column, k: int, search: Search, score_type: str) -> DataFrame:
    """The ``k`` best vectors for each query, from rows (id, vector): (query_id, rank, vec_id, score), ties to smaller ids."""
    sizes = vectors.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    vector_blocks, query_blocks = -(-sizes[0] // VECTORS_IN_BLOCK) or 1, -(-sizes[1] // QUERIES_IN_BLOCK) or 1
    own = F.pmod(F.xxhash64("id"), F.lit(vector_blocks)).cast("int")
    asked = F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")
    dealt = vectors.select(
        "id", "vector", F.lit(False).alias("asks"), own.alias("vector_block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    queries = vectors.where(is_query).select(
        "id", "vector", F.lit(True).alias("asks"),
        F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1))).alias("vector_block"), asked.alias("query_block"))

    def best(table: pa.Table) -> pa.Table:
        asks = table.column("asks")
        query_ids, query_rows = _rows(table.filter(asks)) if pc.any(asks).as_py() else (np.zeros(0, np.int64), None)
        others = table.filter(pc.invert(asks))
        if not len(query_ids) or not others.num_rows:
            found = (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
        else:
            found = search(query_ids, query_rows, *_rows(others))
        kind = pa.int64() if score_type == "long" else pa.float64()
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()),
                         pa.array(found[2].astype(np.int64) if score_type == "long" else found[2], kind)],
                        ["query_id", "vec_id", "score"])

    found = (dealt.unionByName(queries).withColumn("length", F.size("vector"))
             .groupBy("length", "vector_block", "query_block")
             .applyInArrow(best, f"query_id long, vec_id long, score {score_type}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
