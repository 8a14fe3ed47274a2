"""Nearest neighbours by inner product, as a block matrix join of int8 tiles.

Every vector is rounded to 8-bit steps of its own scale. The product of a tile of queries and a
tile of vectors then gives all inner products with a known error bound, from the lengths of what
the rounding took away. A pair survives if it may belong to the best by that bound. Survivors are
computed anew from the original vectors, and a heap for each query keeps the best over all tiles.
So no neighbour is missed.

Defined results: vectors that are null, empty, zero, or hold null or non-finite components take no
part. Rows that repeat an id count as candidates for each other's neighbours but not as their own.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.blocks import search_blocks, usable
from churnwise.llm.tables import read

QUERIES_IN_TILE, VECTORS_IN_TILE = 512, 8_192


class _Rounded:
    """Rows in 8-bit steps, with their scale, their rounded length and the length of the error."""

    def __init__(self, rows: np.ndarray):
        self.exact = rows.astype(np.float64)
        self.scale = np.maximum(np.abs(self.exact).max(1), 1e-300) / 127
        steps = np.rint(self.exact / self.scale[:, None])
        # Whole numbers up to 127 in float32: their sums of products stay exact below 2**24.
        self.steps = steps.astype(np.float32)
        self.error = np.linalg.norm(self.exact - steps * self.scale[:, None], axis=1)
        self.length = np.linalg.norm(self.exact, axis=1)

    def part(self, low: int, high: int) -> "_Rounded":
        out = object.__new__(_Rounded)
        for name, values in vars(self).items():
            setattr(out, name, values[low:high])
        return out


def _tile_survivors(q: _Rounded, v: _Rounded, different: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a tile that may be among the ``k`` best; ``least`` is what each query's best reach already."""
    about = (q.steps @ v.steps.T) * (q.scale[:, None] * v.scale[None, :]).astype(np.float32)
    # |<a,b> - <a',b'>| <= |a - a'| |b| + |a'| |b - b'|, with room for the rounding of float32.
    reach = (q.length + q.error)[:, None] * v.error[None, :] + q.error[:, None] * v.length[None, :]
    bound = (reach + 1e-5 * q.length[:, None] * v.length[None, :]).astype(np.float32)
    lower = np.where(different, about - bound, -np.inf)
    if lower.shape[1] > k:
        least = np.maximum(least, np.partition(lower, -k, axis=1)[:, -k])
    return np.nonzero(different & (about + bound >= least[:, None].astype(np.float32)))


def nearest_in_block(k: int):
    """A search of one block for the ``k`` largest inner products."""

    def search(query_ids, query_rows, ids, rows):
        query_rows, rows = query_rows.astype(np.float64), rows.astype(np.float64)
        # Powers of two change no digit, and keep large components within the range of float32.
        of_queries, of_vectors = (2.0 ** -int(np.frexp(np.abs(own).max())[1]) for own in (query_rows, rows))
        queries, vectors = _Rounded(query_rows * of_queries), _Rounded(rows * of_vectors)
        heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
        for at in range(0, len(query_ids), QUERIES_IN_TILE):
            q = queries.part(at, at + QUERIES_IN_TILE)
            for low in range(0, len(ids), VECTORS_IN_TILE):
                v, own = vectors.part(low, low + VECTORS_IN_TILE), ids[low:low + VECTORS_IN_TILE]
                least = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps[at:at + QUERIES_IN_TILE]])
                different = query_ids[at:at + QUERIES_IN_TILE, None] != own[None, :]
                # The float32 comparison must not lose a tie with what is already held.
                row, column = _tile_survivors(q, v, different, least - np.abs(least) * 1e-6, k)
                for start in range(0, len(row), 200_000):
                    r, c = row[start:start + 200_000], column[start:start + 200_000]
                    scores = np.einsum("ij,ij->i", q.exact[r], v.exact[c])
                    for one, score, other in zip(r.tolist(), scores.tolist(), own[c].tolist()):
                        heap, entry = heaps[at + one], (score, -other)
                        if len(heap) < k:
                            heapq.heappush(heap, entry)
                        elif entry > heap[0]:
                            heapq.heapreplace(heap, entry)
        found = [(query, -other, score) for query, heap in zip(query_ids.tolist(), heaps) for score, other in heap]
        columns = list(zip(*found)) or [(), (), ()]
        return np.array(columns[0], np.int64), np.array(columns[1], np.int64), np.array(columns[2], np.float64) / of_queries / of_vectors

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: (query_id, rank, vec_id, score).

    ``is_query`` is a condition on the column ``id``.
    """
    named = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    taking_part = named.where(F.col("id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    return search_blocks(taking_part, is_query, k, nearest_in_block(k), "double")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector, to judge an embedding by what it puts together."""
    return nearest(read(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)
