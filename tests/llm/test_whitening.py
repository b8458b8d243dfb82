"""Whitening against an eigenvalue decomposition of the covariance matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from markbook.llm import whitening


def _table(spark, vectors, first=0):
    vectors = [None if v is None else list(map(lambda x: None if x is None else int(x), v)) for v in vectors]
    return spark.createDataFrame(pa.table({
        "vec_id": pa.array(range(first, first + len(vectors)), pa.int64()), "vector": pa.array(vectors, pa.list_(pa.int64())),
        "n": ["extra"] * len(vectors),
    }))


def _vectors(n=500, dim=12):
    random = np.random.default_rng(2)
    x = random.standard_normal((n, dim)) @ np.diag(2.0 ** -np.arange(dim)) @ random.standard_normal((dim, dim))
    return np.floor(5000 * x).astype(np.int64) + 1_000_000


def test_components_equal_eigenvectors(spark):
    x = _vectors()
    odd = [None, [None] * 12, [1, 2], []]
    got = whitening.whiten(_table(spark, [*x, *odd]).repartition(5), components=10).toPandas()
    assert sorted(set(got["vec_id"])) == list(range(500)) and len(got) == 5000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    whitened = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = centred @ axes[:, :10] / np.sqrt(values[:10])
    signs = np.sign((whitened * expected).sum(axis=0))
    assert np.abs(whitened * signs - expected).max() < 1e-7
    first = got[got["vec_id"] == 0].sort_values("component")
    assert np.allclose(first["explained"], values[:10] / values.sum(), rtol=1e-9)
    exact = len(x) * x - x.sum(axis=0)
    assert dict(zip(got["vec_id"], got["deviation"])) == dict(enumerate((exact**2).sum(axis=1).tolist()))
    assert set(got["n"]) == {500} and got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9


def test_dependent_and_constant_dimensions(spark):
    x = _vectors(dim=3)
    x = np.c_[x, x[:, 0] + x[:, 1], np.full(len(x), 7)]
    got = whitening.whiten(_table(spark, x)).toPandas()
    assert set(got["component"]) == {1, 2, 3} and got["identity_error"][0] < 1e-7


def test_tables_without_variance(spark):
    for rows in ([], [[1, 2]], [[1, 2]] * 5, [None]):
        got = whitening.whiten(_table(spark, rows))
        assert got.collect() == [] and got.columns[:2] == ["vec_id", "component"]


def test_deviation_beyond_64_bits_is_null(spark):
    got = whitening.whiten(_table(spark, [[2**33, 0], [-(2**33), 0], [0, 0], [0, 1]])).toPandas()
    assert got[got["vec_id"] == 0]["deviation"].isna().all() and (got[got["vec_id"] == 3]["deviation"] == 9).all()
