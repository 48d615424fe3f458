import numpy as np
import pytest

from velomart.llm.exact_search import search_block, top_k_products
from velomart.llm.graph_search import graph_index, search_graph

SCHEMA = "vec_id long, embedding array<float>, rank string"


def _rows(n, dim=8, seed=0):
    made = np.random.default_rng(seed).normal(size=(n, dim)).astype(np.float32)
    made[n // 3:n // 2] = made[0]  # a vector that many rows share
    return [(i, v.tolist(), "x") for i, v in enumerate(made)]


def _odd(n):
    return [(n, None, "x"), (n + 1, [1.0, None] + [0.0] * 6, "x"), (n + 2, [float("nan")] * 8, None), (n + 3, [], "x"),
            (None, [1.0] * 8, "x"), (n + 4, [float("inf")] * 8, "x"), (n + 5, [1.0, 2.0], "x")]


def _brute(rows, every, k, value):
    ids, vectors = np.array([r[0] for r in rows]), value(np.array([r[1] for r in rows], np.float64))
    found = set()
    for i in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        found |= {(int(ids[i]), rank, int(ids[j]), float(scores[j])) for rank, j in enumerate(order, 1)}
    return found


def test_exact_search_equals_brute_force_with_ties_odd_and_repeated_rows(spark):
    rows = _rows(300)
    table = spark.createDataFrame(rows + rows[:5] + _odd(1001), SCHEMA)
    found = {(r.query_id, r.rank, r.vec_id, float(r.score)) for r in top_k_products(table, every=10, k=7).collect()}
    assert found == _brute(rows, 10, 7, lambda x: np.floor(x * 1024))


def test_exact_search_returns_all_candidates_when_few_and_nothing_for_no_rows(spark):
    table = spark.createDataFrame(_rows(4), SCHEMA)
    assert top_k_products(table, every=4, k=10).count() == 3
    assert top_k_products(table.limit(0), every=4, k=10).count() == 0


def test_exact_search_keeps_large_products_exact():
    rows = np.array([[2 ** 30 + 1, 1], [2 ** 30, 2], [3, 3]])
    _, row, score = search_block(rows[:1], np.array([0]), rows, np.array([0, 1, 2]), 2)
    assert row.tolist() == [1, 2] and score.tolist() == [(2 ** 30 + 1) * 2 ** 30 + 2, 3 * (2 ** 30 + 1) + 3]


@pytest.mark.parametrize("n", [3, 3000])
def test_graph_search_finds_the_nearest_with_exact_scores(spark, n):
    rows = _rows(n, seed=1)
    table = spark.createDataFrame(rows + _odd(10001)[:-1] + [(10020, [0.0] * 8, "x")], SCHEMA)
    found = {(r.query_id, r.rank, r.vec_id, r.score) for r in search_graph(graph_index(table), table.where("vec_id % 20 = 0"), 20).collect()}
    truth = _brute(rows, 20, 20, lambda x: x)
    assert len(found) == len(truth)
    pairs = {(q, v): s for q, _, v, s in truth}
    hits = [abs(pairs[q, v] - s) < 1e-9 for q, _, v, s in found if (q, v) in pairs]
    assert all(hits) and len(hits) >= 0.95 * len(truth)


def test_graph_search_of_no_rows_is_empty(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert search_graph(graph_index(table), table, 5).count() == 0
