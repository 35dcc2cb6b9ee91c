import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.whitening import components_of, fit_whitening, in_steps


def matrices():
    chance = np.random.default_rng(1)
    turn, _ = np.linalg.qr(chance.standard_normal((40, 40)))
    yield from (x.T @ x for x in (chance.standard_normal((60, d)) for d in (1, 2, 7, 40)))
    yield from (turn * values @ turn.T for values in (np.repeat([5.0, 1.0], 20), 10.0 ** -np.arange(40), np.r_[1e6, np.arange(39.0)]))
    yield from (np.eye(5) * 3, np.zeros((4, 4)), np.diag([1.0, 2.0, 3.0]))  # the middle one is the mean


@pytest.mark.parametrize("matrix", list(matrices()))
def test_components(matrix):
    values, vectors = components_of(matrix)
    scale = np.linalg.norm(matrix) or 1
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13 * scale, rtol=0)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * scale, rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-13)


def test_whitening_far_from_zero(spark):
    chance = np.random.default_rng(2)
    vectors = (chance.standard_normal((300, 6)) * [90, 40, 20, 9, 5, 3]).astype(int) + 1_000_000
    vectors[:100] = vectors[0]  # copies count once
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(vectors)] + [(-1, None)], "id long, vector array<long>")
    fitted = fit_whitening(rows, "vector", 4)
    fit = np.unique(vectors, axis=0)
    away = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(away.T @ away / len(fit))
    want = np.abs((vectors - fit.mean(axis=0)) @ axes[:, :1:-1] / np.sqrt(values[:1:-1]))
    assert fitted.n == len(fit) and fitted.identity_error < 1e-10
    assert np.allclose(fitted.explained, values[:1:-1] / values.sum(), rtol=1e-10)
    found = rows.select("id", fitted.apply(F.col("vector")).alias("f")).orderBy("id").select("f.*").collect()
    assert found[0]["deviation"] is None and found[0]["whitened"] is None
    assert np.allclose(np.abs([r["whitened"] for r in found[1:]]), want, atol=1e-9)
    assert [r["deviation"] for r in found[1:]] == ((len(fit) * vectors - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_few_or_flat_vectors(spark):
    rows = spark.createDataFrame([([5, 1],), ([5, 3],), ([5, 3],)], "vector array<long>")
    flat = fit_whitening(rows, "vector", 16)
    assert flat.n == 2 and flat.matrix.shape == (2, 1) and flat.explained.tolist() == [1.0]
    for few in (rows.where("vector[1] = 3"), rows.where("false")):
        fitted = fit_whitening(few, "vector", 16)
        assert fitted.matrix.shape[1] == 0
        assert [r["f"]["whitened"] for r in few.select(fitted.apply(F.col("vector")).alias("f")).collect()] == [[]] * few.count()


def test_steps_of_odd_vectors(spark):
    rows = [([0.5, -0.01],), (None,), ([1.0, None],), ([float("nan")],), ([float("-inf"), 1.0],)]
    table = spark.createDataFrame(rows, "vector array<float>")
    assert [r[0] for r in table.select(in_steps(F.col("vector"), 64)).collect()] == [[32, -1], None, None, None, None]


def test_deviations_beyond_a_long_are_null(spark):
    rows = spark.createDataFrame([([i * 2**29],) for i in range(4)], "vector array<long>")
    fitted = fit_whitening(rows, "vector", 1)
    found = [r["f"]["deviation"] for r in rows.select(fitted.apply(F.col("vector")).alias("f")).collect()]
    assert found == [None, 2**60, 2**60, None]
