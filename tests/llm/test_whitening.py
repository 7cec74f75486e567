"""Whitening of embeddings against NumPy on all rows at once."""

from __future__ import annotations

import numpy as np

from emberstack.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, component int, x string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "extra", 7, "y") for i, v in enumerate(vectors)], SCHEMA)


def whitened(spark, vectors, **options):
    rows = whitening.whiten(whitening.whole_steps(table(spark, vectors).repartition(3)), **options).toPandas()
    return rows, rows.pivot(index="vec_id", columns="component", values="whitened")


def test_equals_numpy_and_counts_copies_once(spark):
    rng = np.random.default_rng(4)
    spread = rng.normal(size=(6, 6))
    data = [[float(np.float32(c)) for c in row] for row in rng.normal(size=(80, 6)) @ spread]
    vectors = [*data, *[data[3]] * 40, None, [0.1, None, 0.2, 0.3, 0.4, 0.5], [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5]
    steps = np.floor(np.array(data) * 64).astype(int) + 1_000_000
    for weigh, fitted in ((False, steps), (True, np.concatenate([steps, np.repeat(steps[3:4], 40, 0)]))):
        rows, values = whitened(spark, vectors, weigh_copies=weigh)
        n, total = len(fitted), fitted.sum(0)
        e, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
        wanted = (steps - total / n) @ axes[:, ::-1] / np.sqrt(e[::-1])
        got = values.to_numpy()
        assert values.index.tolist() == list(range(120)) and set(rows.n) == {n}
        np.testing.assert_allclose(np.abs(got[:80]), np.abs(wanted), atol=1e-8)
        np.testing.assert_array_equal(got[80:], np.repeat(got[3:4], 40, 0))
        explained = rows[rows.vec_id == 0].sort_values("component").explained
        np.testing.assert_allclose(explained, e[::-1] / e.sum(), rtol=1e-9)
        deviation = rows[rows.component == 1].set_index("vec_id").deviation.sort_index()
        assert deviation.tolist()[:80] == ((n * steps - total) ** 2).sum(1).tolist()
        assert rows.identity_error.max() < 1e-9


def test_fewer_components_and_odd_tables(spark):
    rows, _ = whitened(spark, [[1.0, 2.0, 0.5], [1.0, 4.0, 0.5], [1.0, 3.0, 0.5], [9.0]])
    assert set(rows.component) == {1} and set(rows.vec_id) == {0, 1, 2} and set(rows.explained) == {1.0}
    for vectors in ([], [None], [[1.0, 2.0]] * 3, [[]]):
        assert whitened(spark, vectors)[0].empty


def test_deviation_beyond_64_bits_is_masked():
    model = whitening.Whitener(10 ** 9, np.array([0]), np.ones(1), np.ones((1, 1)), 1.0)
    assert model.deviation(np.array([[2], [100]])).tolist() == [4 * 10 ** 18, None]
