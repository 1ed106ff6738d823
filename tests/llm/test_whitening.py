"""Whitening against numpy's own eigenvalues, on vectors that the tests build."""

import os

import numpy as np
import pytest

from clickpulse.llm import whitening


def table(spark, scratch, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string, n string").write.parquet(
        os.path.join(scratch, "embeddings.parquet")
    )
    return whitening.whitened_embeddings(spark, scratch).toPandas()


def test_components_equal_those_of_the_covariance(spark, scratch):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    vectors[:, 5] = vectors[:, 4]  # spans five dimensions only
    vectors[7] = vectors[6]
    rows = [(i, v.tolist(), "x", None) for i, v in enumerate(vectors)]
    odd = [(900, None, None, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "", ""), (902, [float("nan")] * 6, "", ""), (903, [1.0], "", "")]
    found = table(spark, scratch, rows + odd)

    x = np.floor(64 * vectors.astype(np.float64)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    assert len(found) == 300 * 5 and set(found["n"]) == {n}
    wide = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (x - total / n) @ axes / np.sqrt(values)
    assert np.allclose(np.abs(wide), np.abs(want), atol=1e-7)
    assert found["identity_error"].max() < 1e-9
    assert np.allclose(found[found.vec_id == 0]["explained"], values / np.cov(x.T, bias=True).trace(), rtol=1e-9)
    deviation = found.drop_duplicates("vec_id").set_index("vec_id")["deviation"]
    assert deviation.to_dict() == dict(enumerate(((n * x - total) ** 2).sum(axis=1).tolist()))


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.5], "", "")], [(1, [0.5, 0.5], "", ""), (2, [0.5, 0.5], "", "")]])
def test_without_variance_there_are_no_components(spark, scratch, rows):
    assert table(spark, scratch, rows).empty


def test_small_eigenvalues_keep_their_digits():
    scales = np.array([1e6, 1.0, 1e-3, 1e-6])
    rng = np.random.default_rng(1)
    mixed = rng.normal(size=(4, 4)) * scales[:, None]
    matrix = (mixed @ mixed.T).astype(np.longdouble)
    axes = whitening.orthogonal_columns(whitening.pivoted_cholesky(matrix))
    assert np.allclose((axes @ axes.T / matrix).astype(float), 1, rtol=1e-10)
    want = np.sort(np.linalg.svd(mixed, compute_uv=False))[::-1]
    assert np.allclose(np.sort(np.sqrt((axes**2).sum(axis=0)).astype(float))[::-1], want, rtol=1e-6)
