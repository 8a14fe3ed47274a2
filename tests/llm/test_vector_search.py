"""Both vector searches against brute force, on made-up vectors with ties, gaps and repeated ids."""

import numpy as np
from pyspark.sql import functions as F

from churnwise.llm import blocks, impacts, neighbours


def vectors(spark):
    draws = np.random.default_rng(4)
    rows = [(k, draws.normal(size=6).tolist(), "x") for k in range(300)]
    rows += [(300 + k, [0.5, 0.5, 0.0, 0.0, -1.0, 2.0], "x") for k in range(40)]
    # Vectors that take no part, or only in one of the searches.
    rows += [(400, None, "x"), (401, [], "x"), (402, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"),
             (403, [float("nan")] * 6, "x"), (404, [float("inf")] * 6, "x"), (405, [0.0] * 6, "x")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string"), rows[:340]


def brute(rows, k, every, change):
    ids, matrix = np.array([r[0] for r in rows]), change(np.array([r[1] for r in rows]))
    out = {}
    for one in np.flatnonzero(ids % every == 0):
        scores = np.round(matrix @ matrix[one], 12)
        order = [o for o in np.lexsort((ids, -scores)) if o != one][:k]
        out[int(ids[one])] = [int(ids[o]) for o in order]
    return out


def ranked(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_nearest(spark, monkeypatch):
    monkeypatch.setattr(blocks, "VECTORS_IN_BLOCK", 90)
    monkeypatch.setattr(blocks, "QUERIES_IN_BLOCK", 20)
    df, rows = vectors(spark)
    assert ranked(neighbours.nearest(df, F.col("id") % 7 == 0, 5)) == brute(rows, 5, 7, lambda x: x)
    assert neighbours.nearest(df.limit(0), F.col("id") % 7 == 0).count() == 0


def test_best_scores(spark, monkeypatch):
    monkeypatch.setattr(blocks, "VECTORS_IN_BLOCK", 90)
    df, rows = vectors(spark)
    zero = [(405, [0.0] * 6, "x")]
    assert ranked(impacts.best_scores(df, F.col("id") % 7 == 0, 5)) == brute(rows + zero, 5, 7, lambda x: np.floor(1024 * x))
    assert impacts.best_scores(df.limit(0), F.col("id") % 7 == 0).count() == 0


def test_very_large_components(spark):
    """Far beyond what float32 products can hold."""
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(60, 8)) * 1e20
    table = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(rows)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("id") < 5, 3).collect()
    scores = rows @ rows.T
    for query in range(5):
        best = sorted((-scores[query, k], k) for k in range(60) if k != query)[:3]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == [k for _, k in best]
