import numpy as np
import pytest

from fleetlake.llm.whitening import leading_eigenpairs, whiten

from .rows import with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("width, spread", [(1, 1), (6, 1), (64, 1), (64, 7), (200, 2)])
def test_eigenpairs_equal_a_dense_solution(width, spread):
    rng = np.random.default_rng(width)
    x = rng.standard_normal((900, width)) * np.linspace(1, spread, width)
    matrix = x.T @ x / len(x)
    values, vectors = leading_eigenpairs(lambda block: matrix @ block, width, 16)
    wanted = np.linalg.eigvalsh(matrix)[::-1][:16]
    assert values == pytest.approx(wanted, rel=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * values[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_whitened_rows(spark):
    rng = np.random.default_rng(3)
    made = rng.standard_normal((400, 20)) * np.linspace(0.1, 0.4, 20)
    rows = [(i, v) for i, v in enumerate(made.tolist())] + [(1000 + i, made[0].tolist()) for i in range(200)]  # copies
    odd = [(2000, None), (2001, [None] * 20), (2002, [float("nan")] * 20), (2003, [float("-inf")] * 20), (None, made[1].tolist())]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    found = whiten(with_clashing_columns(df)).toPandas()
    assert len(found) == 16 * (len(rows) + 1)

    x = np.floor(64 * made.astype(np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    variances, axes = (a[..., ::-1] for a in np.linalg.eigh(centred.T @ centred / n))
    assert (found.n == n).all() and found.identity_error.max() < 1e-9
    for component, own in found.dropna(subset="vec_id").groupby("component"):
        own = own[own.vec_id < 400].sort_values("vec_id")
        want = (x - sums / n) @ axes[:, component - 1] / np.sqrt(variances[component - 1])
        got = own.whitened.to_numpy()
        assert np.abs(got * np.sign(got @ want) - want).max() < 1e-8
        assert own.explained.to_numpy() == pytest.approx(variances[component - 1] / variances.sum(), rel=1e-9)
        assert [int(d) for d in own.deviation] == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_few_or_equal_vectors(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [])], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0]), (2, [0.5, 1.0])], SCHEMA)).count() == 0
    short = whiten(spark.createDataFrame([(1, [0.5]), (1, [0.5, 1.0]), (2, [0.5, 2.0])], SCHEMA)).collect()
    assert sorted((r.vec_id, r.component) for r in short) == [(1, 1), (1, 1), (2, 1)]


def test_deviations_beyond_64_bits_are_exact(spark):
    rows = [(i, [float(i * 2000)]) for i in range(500)] * 2
    found = {r.vec_id: int(r.deviation) for r in whiten(spark.createDataFrame(rows, SCHEMA), scale=6400).collect()}
    x = [i * 2000 * 6400 for i in range(500)]
    assert found == {i: (500 * v - sum(x)) ** 2 for i, v in enumerate(x)}
