import numpy as np
import pytest
from pyspark.sql import functions as F

from agora.llm import jobs, whitening


def symmetric(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0].astype(np.longdouble)
    turn = turn @ (1.5 * np.eye(len(values)) - turn.T @ turn / 2)
    matrix = turn * np.asarray(values, np.longdouble) @ turn.T
    return (matrix + matrix.T) / 2, turn


@pytest.mark.parametrize("values", [
    np.arange(1, 41), 1 + 1e-9 * np.arange(30), np.r_[[5] * 7, 5 + 1e-10, 1, 1 + 1e-7, 1 + 2e-7], np.ones(6),
    np.r_[1e6, 1, 1e-6, 0, 0], [3.0]])
def test_eigenvectors_to_double_precision(values):
    matrix, turn = symmetric(values)
    vectors = whitening.refine(matrix)
    size = float(abs(matrix).max())
    inner = vectors.T @ matrix @ vectors
    assert abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-17 * len(matrix)
    assert abs(inner - np.diag(np.diag(inner))).max() < 1e-17 * len(matrix) * size
    found, made = whitening.eigen(matrix)
    assert np.allclose(found, np.sort(np.asarray(values, float))[::-1], rtol=0, atol=1e-14 * size)
    for k, value in enumerate(np.asarray(values, float)):
        if sum(abs(values - value) <= 1e-10 * size) == 1:
            at = np.argmin(abs(found - value))
            assert abs(made[:, at] @ turn[:, k].astype(float)) > 1 - 1e-12


def test_whitened_vectors_are_uncorrelated(spark):
    random = np.random.default_rng(1)
    values = (random.normal(size=(400, 5)) @ random.normal(size=(5, 5)) * 50).astype(int) + 10 ** 6
    rows = [(k, v.tolist(), "old") for k, v in enumerate(values)]
    odd = [(900, None, "old"), (901, [], "old"), (902, [1, None, 1, 1, 1], "old"), (903, [1, 2], "old")]
    table = spark.createDataFrame(rows + odd, "id int, v array<bigint>, Whitened string").repartition(5)
    model = whitening.fit(table, "v")
    assert (model.n, model.sums) == (400, tuple(map(int, values.sum(axis=0))))
    got = {r.id: r.whitened for r in whitening.whiten(table, "v", model).collect()}
    assert [got[k] for k in range(900, 904)] == [None] * 4
    white = np.array([got[k] for k in range(400)])
    assert abs(np.cov(white.T, bias=True) - np.eye(5)).max() < 1e-12
    assert whitening.identity_error(table, "v", model) < 1e-12
    plain, directions = np.linalg.eigh(np.cov(values.T, bias=True))
    expected = (values - values.mean(axis=0)) @ directions[:, ::-1] / np.sqrt(plain[::-1])
    assert np.allclose(abs(white), abs(expected), atol=1e-9)


def test_vectors_without_variance_and_empty_tables(spark):
    table = spark.createDataFrame([([1.5, float(k), 2.0 * k],) for k in range(4)] + [([float("nan"), 1.0, 1.0],)],
                                  "v array<double>")
    model = whitening.fit(table, "v")
    assert model.projection.shape == (3, 1) and model.n == 4
    same = whitening.fit(table.limit(1), "v")
    assert same.projection.shape == (3, 0)
    assert whitening.whiten(table.limit(1), "v", same).first().whitened == []
    none = whitening.fit(table.where("false"), "v")
    assert none.n == 0 and whitening.identity_error(table, "v", none) == 0
    assert whitening.whiten(table, "v", none).where(F.col("whitened").isNotNull()).count() == 0


def test_every_embedding_has_its_components(spark, sf0001, tmp_path):
    got = jobs.whitened_embeddings(spark, sf0001)
    vectors = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    vectors.where("false").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = got.groupBy("vec_id").agg(F.count("*").alias("n"), F.sum("explained").alias("share")).collect()
    assert len(rows) == vectors.count() and {r.n for r in rows} == {32} and all(0 < r.share < 1 for r in rows)
    x = np.floor(np.array([r.embedding for r in vectors.orderBy("vec_id").collect()]) * 64).astype(int) + 10 ** 6
    exact = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    first = got.where("component = 1").orderBy("vec_id").collect()
    assert jobs.whitened_embeddings(spark, str(tmp_path)).count() == 0
    assert [r.deviation for r in first] == exact.tolist() and first[0].identity_error < 1e-10
