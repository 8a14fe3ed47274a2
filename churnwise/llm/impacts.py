"""Exact top-k search by inner product over an impact-ordered index, a score at a time.

Within a block of vectors, each dimension has a posting list sorted by value, in segments of equal
quantised impact. A query takes the segments of all dimensions in descending order of what they
can add to a score, measured from the least that the dimension adds to any vector. After each
step, a vector's score lies between what it has collected and that sum plus, for each dimension
still open, the largest impact left. Reading stops once the vectors that may still belong to the
best are few, or all segments are read. Only these possible members are then scored exactly from
the whole vectors, so stopping early never changes the result.

Defined results: vectors that are null, empty, or hold null or non-finite components take no part.
Rows that repeat an id count as candidates for each other's neighbours but not as their own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.blocks import search_blocks, usable
from churnwise.llm.tables import read

LEVELS = 256
# Shares of the largest impact down to which each step reads.
STEPS = (0.15, 0.1, 0.07, 0.05, 0.03, 0.0)
# Reading stops when at most this share of a block may belong to the best.
FEW = 0.02


class ImpactIndex:
    """Posting lists of one block of whole-number vectors."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.low = rows.min(0)
        self.width = (rows.max(0) - self.low) // LEVELS + 1
        self.order = np.argsort(rows, axis=0, kind="stable").T.astype(np.int32)
        levels = (rows - self.low) // self.width
        self.levels = np.take_along_axis(levels.T, self.order, 1).astype(np.float64)
        self.top = levels.max(0)
        # Where the segment of each level starts in its dimension's list.
        self.starts = np.array([np.searchsorted(own, np.arange(LEVELS + 2)) for own in self.levels]).tolist()

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the ``k`` best for one query."""
        size, dims = self.rows.shape
        # Impact of a level: steps above the lowest for positive weights, below the highest for negative ones.
        weight = np.abs(query) * self.width
        open_dims = np.flatnonzero(weight)
        slack = int(weight[open_dims].sum())
        # Of each vector: its collected impact, and in the fraction how many of its dimensions were read.
        unit = 1 / (dims + 1)
        sums = np.zeros(size)
        done = [0] * dims
        highest = int((weight * self.top).max(initial=0))
        other = self.ids != query_id
        possible = np.flatnonzero(other)
        for share in STEPS if len(possible) > k else ():
            threshold = int(highest * share)
            postings, impacts = [], []
            for d in open_dims.tolist():
                # Levels from this one on have an impact of at least the threshold.
                least, top = min(-(-threshold // int(weight[d])), LEVELS), int(self.top[d])
                if query[d] > 0:
                    start, stop = self.starts[d][least], size - done[d]
                    level, reached = self.levels[d, start:stop], size - start
                else:
                    start, stop = done[d], self.starts[d][max(top - least + 1, 0)]
                    level, reached = top - self.levels[d, start:stop], stop
                if stop > start:
                    postings.append(self.order[d, start:stop])
                    impacts.append(level * weight[d] + unit)
                    done[d] = reached
            if postings:
                sums += np.bincount(np.concatenate(postings), np.concatenate(impacts), size)
            collected = np.floor(sums + unit / 2)
            met = np.rint((sums - collected) / unit)
            # A level stands for up to one width more or less than its impact.
            most = collected + slack + (len(open_dims) - met) * threshold
            sure = np.partition((collected - slack)[other], -k)[-k]
            possible = np.flatnonzero((most >= sure) & other)
            if len(possible) <= FEW * size:
                break
        scores = self.rows[possible] @ query
        first = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible][first], scores[first]


def best_in_block(k: int):
    """A search of one block by its impact-ordered index."""

    def search(query_ids, query_rows, ids, rows):
        index = ImpactIndex(ids, rows)
        found = [index.best(one, row, k) for one, row in zip(query_ids, query_rows)]
        return (np.repeat(query_ids, [len(x[0]) for x in found]), np.concatenate([x[0] for x in found]),
                np.concatenate([x[1] for x in found]))

    return search


def best_scores(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products for each query among vectors in steps of 1 / ``scale``.

    Columns: query_id, rank, vec_id, score. ``is_query`` is a condition on the column ``id``.
    """
    named = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    taking_part = named.where(F.col("id").isNotNull() & usable(F.col("vector")))
    whole = taking_part.select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
    return search_blocks(whole, is_query, k, best_in_block(k), "long")


def vector_best_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector, with exact whole-number scores that compare across runs."""
    return best_scores(read(spark, data_dir, "embeddings"), F.col("id") % 100 == 0)
