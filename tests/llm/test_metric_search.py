import numpy as np
import pytest

from feedforge.llm import metric_search
from feedforge.llm.metric_search import top_products


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "TREE_ROWS", 150)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=8) * 0.2]) for i in range(500)]
    rows += [(500 + i, rows[3][1]) for i in range(300)]  # many equal vectors
    odd = [(900, None), (901, [float("nan")] * 8), (902, [None] + [0.1] * 7), (903, [float("inf")] * 8), (None, [0.1] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    matrix = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(int)
    assert set(found) == set(range(0, 800, 50))
    for query in found:
        best = sorted((-int(matrix[i] @ matrix[query]), i) for i in range(800) if i != query)[:5]
        assert sorted(found[query]) == [(rank + 1, i, -score) for rank, (score, i) in enumerate(best)]


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_rows(spark, n):
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(n)], "vec_id long, embedding array<float>")
    assert top_products(vectors, vectors, k=5).count() == n * max(0, n - 1)
