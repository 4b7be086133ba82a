import numpy as np
import pytest

from meterframe.llm import vector_search, whitening


@pytest.mark.parametrize("factor,least", [(1.0, 1.0), (0.7, 0.9)])
def test_neighbours_as_by_brute_force(spark, monkeypatch, factor, least):
    monkeypatch.setattr(vector_search, "SHARD", 300)
    monkeypatch.setattr(vector_search, "BLOCK", 20)
    monkeypatch.setattr(vector_search, "LEAF", 16)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 8)) * rng.uniform(0.5, 2, (900, 1))
    vectors[100:200] = vectors[7]  # many equal rows
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] + [1.0] * 7), (1080, [1.0, 2.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest(table.where("vec_id % 20 = 0"), table, k=10, factor=factor).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: r.rank):
        by_query.setdefault(r.query_id, []).append(r.vec_id)
    assert set(by_query) == set(range(0, 900, 20))
    hits = 0
    for q, got in by_query.items():
        scores = (vectors * vectors[q]).sum(1)
        scores[q] = -np.inf
        want = np.lexsort((np.arange(900), -scores))[:10].tolist()
        hits += len(set(got) & set(want))
        assert factor < 1 or got == want
    assert hits >= least * 10 * len(by_query)
    assert vector_search.nearest(table.where("false"), table).count() == 0


def test_whitening_as_by_a_full_decomposition(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 70)) * np.linspace(3, 1, 70) @ np.linalg.qr(rng.normal(size=(70, 70)))[0] + 50
    odd = [None, [], [None] + [1.0] * 69, [float("inf")] * 70, [1.0, 2.0]]
    table = spark.createDataFrame([(v.tolist(),) for v in vectors] + [(v,) for v in odd], "embedding array<double>")
    rows, model = whitening.fitted(table, components=20)
    values, directions = np.linalg.eigh(np.cov(vectors.T, bias=True))
    assert model.n == rows.count() == 700 and model.identity_error < 1e-10
    assert np.allclose(model.variances, values[::-1][:20], rtol=1e-11) and np.isclose(model.total_variance, values.sum())
    assert np.allclose(np.abs((model.directions * directions[:, ::-1][:, :20]).sum(axis=0)), 1, atol=1e-10)
    whitened = np.array([r.whitened for r in whitening.whiten(rows, model).collect()])
    assert np.allclose(whitened.T @ whitened / 700, np.eye(20), atol=1e-9)


@pytest.mark.parametrize("rows,components", [([], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [2.0, 4.0], [5.0, 10.0]], 1)])
def test_vectors_that_hardly_vary_have_fewer_components(spark, rows, components):
    usable, model = whitening.fitted(spark.createDataFrame([(row,) for row in rows], "embedding array<double>"))
    assert len(model.variances) == components
    assert [len(r.whitened) for r in whitening.whiten(usable, model).collect()] == [components] * len(rows)
