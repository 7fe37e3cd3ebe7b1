"""Vector searches against brute force, with odd rows."""

import numpy as np

from adlens.llm.hash_search import approximate_top_k
from adlens.llm.pivot_search import exact_top_k

SCHEMA = "vec_id long, vector array<double>, score string"


def table(spark, whole_numbers):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(400, 8)) * 4
    values[50:90] = values[50]  # ties
    values = np.floor(values) if whole_numbers else values
    odd = [(1000, None, "x"), (1001, [1.0, None] + [0.0] * 6, "x"), (1002, [float("nan")] * 8, "x"), (1003, [float("inf")] * 8, "x"), (None, [1.0] * 8, "x")]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    return values, spark.createDataFrame([*rows, rows[7], *odd], SCHEMA)


def brute(values, query, k):
    scores = values @ values[query]
    order = [i for i in np.lexsort((np.arange(len(values)), -scores)) if i != query]
    return [(int(i), float(scores[i])) for i in order[:k]]


def test_exact_search(spark):
    values, rows = table(spark, True)
    found: dict = {}
    for r in exact_top_k(rows, rows.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == {q: brute(values, q, 20) for q in range(0, 400, 20)}


def test_hash_search_recall_and_scores(spark):
    values, rows = table(spark, False)
    hits = approximate_top_k(rows, rows.where("vec_id % 20 = 0"), 10).collect()
    want = {(q, i) for q in range(0, 400, 20) for i, _ in brute(values, q, 10)}
    assert len(want & {(r.query_id, r.vec_id) for r in hits}) >= 0.9 * len(want)
    assert all(abs(r.score - values[r.query_id] @ values[r.vec_id]) < 1e-9 and r.query_id != r.vec_id for r in hits)


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0], ""), (1, [2.0], ""), (2, [0.0, 0.0], "")], SCHEMA)
    assert [(r.vec_id, r.score) for r in exact_top_k(rows, rows.where("vec_id = 0"), 5).orderBy("rank").collect()] == [(1, 2.0), (2, 0.0)]
    assert [r.vec_id for r in approximate_top_k(rows, rows.where("vec_id = 0"), 5).collect()] == [1]
    assert exact_top_k(rows.limit(0), rows, 5).count() == 0 and approximate_top_k(rows.limit(0), rows, 5).count() == 0


def test_hash_search_fills_up(spark):
    """Each query gets k rows or all candidates, also far ones, and beside one vector that dwarfs the others."""
    values, rows = table(spark, False)
    asked = rows.where("vec_id % 20 = 0")
    assert approximate_top_k(rows, asked, 500).count() == 20 * 399
    long = spark.createDataFrame([(5000, [1e9] * 8, "")], SCHEMA)
    hits = approximate_top_k(rows.unionByName(long), asked, 10).groupBy("query_id").count().collect()
    assert [r["count"] for r in hits] == [10] * 20
