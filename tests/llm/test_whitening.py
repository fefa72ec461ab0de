"""Whitening against a full eigendecomposition, on small made-up vectors."""

import numpy as np

from taxrecon.llm import whitening

VECTORS = "key long, vector array<long>, n string"


def made_up(count, size, seed=4):
    random = np.random.default_rng(seed)
    turned = np.linalg.qr(random.normal(size=(size, size)))[0]
    return np.rint(random.normal(size=(count, size)) * np.geomspace(900, 300, size) @ turned).astype(int) + 5000


def frame(spark, rows, first=0):
    return spark.createDataFrame([(first + i, r.tolist(), "x") for i, r in enumerate(rows)], VECTORS)


def test_whitened_coordinates_equal_a_full_decomposition(spark):
    rows = made_up(400, 20)
    n, total = len(rows), rows.sum(axis=0)
    centred = rows - total / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    got = whitening.whiten(frame(spark, rows), "key", "vector").orderBy("key", "component").toPandas()
    white = got["whitened"].to_numpy().reshape(n, 8)
    true = centred @ vectors / np.sqrt(values)
    assert np.abs(white * np.sign((white * true).sum(axis=0)) - true).max() < 1e-9
    assert got["deviation"].tolist() == np.repeat(((n * rows - total) ** 2).sum(axis=1), 8).tolist()
    assert np.allclose(got["explained"][:8], values / np.trace(covariance), rtol=1e-12)
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-12


def test_eigenvectors_of_close_and_equal_values():
    random = np.random.default_rng(6)
    turned = np.linalg.qr(random.normal(size=(90, 90)))[0]
    true = np.array([5, 5, 4.999, 3, 3 - 1e-6, *np.linspace(2.9, 0, 85)])
    passes = []
    values, vectors = whitening.leading_eigenvectors(lambda x: passes.append(1) or (turned * true) @ (turned.T @ x), 90, 5)
    assert np.allclose(values, true[:5], atol=1e-13)
    assert np.abs((turned * true) @ (turned.T @ vectors) - vectors * values).max() < 1e-13
    assert np.allclose(vectors.T @ vectors, np.eye(5), atol=1e-13) and len(passes) < 400


def test_odd_vectors(spark):
    rows = made_up(30, 3)
    odd = [(90, None, "x"), (91, [1, None, 2], "x"), (92, [], "x"), (93, [7, 7], "x"), (None, rows[0].tolist(), "x")]
    got = whitening.whiten(frame(spark, rows).union(spark.createDataFrame(odd, VECTORS)), "key", "vector").collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.key, []).append(r)
    assert by_key.keys() == {*range(30), 93, None} and all(len(by_key[i]) == 3 for i in range(30))
    assert by_key[0][0].n == 31 and np.isclose(by_key[None][0].whitened, by_key[0][0].whitened)
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in by_key[93]] == [(1, 0, None, None)] * 2
    assert whitening.whiten(frame(spark, rows).limit(0), "key", "vector").count() == 0


def test_vectors_on_one_line_and_sums_beyond_a_long(spark):
    rows = np.array([[i * 3, 0, i * 4] for i in range(-10, 11)])
    got = whitening.whiten(frame(spark, rows), "key", "vector").orderBy("key", "component").toPandas()
    first = got[got["component"] == 1]
    assert np.allclose(np.abs(first["whitened"]), np.abs(np.arange(-10, 11)) / np.sqrt(110 / 3))
    assert got[got["component"] > 1]["whitened"].isna().all() and first["identity_error"].max() < 1e-12
    far = whitening.whiten(frame(spark, rows * 10**9), "key", "vector").where("component = 1").orderBy("key").collect()
    assert far[0].deviation is None and far[10].deviation == 0
