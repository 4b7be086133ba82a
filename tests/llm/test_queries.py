"""Whole queries over small tables, compared with plain Python."""

import numpy as np

from meterframe.llm import queries


def test_whitened_vectors_have_exact_deviations(spark, tmp_path):
    vectors = np.random.default_rng(8).normal(size=(60, 40)).astype(np.float32)
    odd = [None, [float("nan")] * 40, [None] * 40]
    rows = [(i, v if v is None or isinstance(v, list) else v.tolist(), 1) for i, v in enumerate([*vectors, *odd])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_vectors(spark, str(tmp_path)).collect()
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    deviations = ((60 * x.astype(object) - x.sum(axis=0)) ** 2).sum(axis=1)
    assert {(r.vec_id, r.component) for r in found} == {(i, c + 1) for i in range(60) for c in range(32)}
    assert {(r.vec_id, r.deviation, r.n) for r in found} == {(i, d, 60) for i, d in enumerate(deviations)}
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    for r in found:
        place = -r.component
        assert np.isclose(abs(r.whitened), abs((x[r.vec_id] - x.mean(axis=0)) @ directions[:, place]) / values[place] ** 0.5, atol=1e-8)
        assert np.isclose(r.explained, values[place] / values.sum()) and r.identity_error < 1e-9


def test_judged_pages_follow_the_rules(spark, tmp_path):
    urls = ["https://a.com/x", "http://m.example.com/en/1", "http://www.example.com/en/1?a", "http://b.net/es/", "http://b.net/de/", "http://a.com", None]
    spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = [tuple(r) for r in queries.judged_pages(spark, str(tmp_path)).orderBy("page_id").collect()]
    assert found == [
        (0, "a.com", "/x", "com/", "allow"), (1, "m.example.com", "/en/1", "example.com/en/", "block"),
        (2, "www.example.com", "/en/1", "www.example.com/en/", "allow"), (3, "b.net", "/es/", "net/es/", "block"),
        (4, "b.net", "/de/", None, "allow"), (5, "a.com", "", None, "allow"), (6, "", "", None, "allow")]
