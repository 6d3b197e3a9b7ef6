import numpy as np
import pytest
from pyspark.sql import functions as F

from vela.llm import whitening


def table(spark, rows):
    return spark.createDataFrame([(i, r, None) for i, r in enumerate(rows)], "id long, x array<long>, component int").repartition(3)


def plain(x, k):
    """Variances and directions from the full covariance matrix."""
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    return values[::-1][:k], vectors[:, ::-1][:, :k]


def made_up(n, width, seed=3):
    rng = np.random.default_rng(seed)
    return np.floor(rng.normal(size=(n, width)) @ np.diag(np.linspace(60, 5, width)) @ rng.normal(size=(width, width))).astype(int) + 1_000_000


def test_directions_match_the_covariance_matrix(spark):
    x = made_up(300, 12)
    rows = [*x.tolist(), x[0].tolist()]
    model = whitening.fit(table(spark, rows), "x", 5)
    x = np.array(rows)
    values, vectors = plain(x, 5)
    np.testing.assert_allclose(model.variances, values, rtol=1e-10)
    np.testing.assert_allclose(np.abs(model.directions.T @ vectors), np.eye(5), atol=1e-9)
    assert model.total == pytest.approx(x.var(axis=0).sum()) and model.identity_error < 1e-9

    found = table(spark, rows).select("id", whitening.whiten(F.col("x"), model).alias("w")).select("id", "w.*").orderBy("id").toPandas()
    expected = (x - x.mean(axis=0)) @ model.directions / np.sqrt(values)
    np.testing.assert_allclose(np.stack(found.whitened), expected, atol=1e-9)
    assert found.deviation.tolist() == [sum(int(d) ** 2 for d in len(x) * r - x.sum(axis=0)) for r in x]


def test_fewer_steps_than_entries_where_few_directions_stand_out():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 60)) * np.append([900, 400, 150], np.full(57, 1e-3))
    calls = []

    def forth_and_back(v):
        calls.append(v)
        return np.append((x @ v) @ x, np.square(x @ v).sum())

    start = rng.normal(size=60)
    values, vectors, _ = whitening.bidiagonalise(forth_and_back, start / np.linalg.norm(start), np.zeros((60, 0)), 3, 1e-10)
    np.testing.assert_allclose(values, np.linalg.svd(x)[1][:3], rtol=1e-10)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(3), atol=1e-10)
    assert len(calls) < 30


def test_directions_of_equal_variance_are_all_found(spark):
    corners = np.eye(4, dtype=int) * 7
    model = whitening.fit(table(spark, [*corners.tolist(), *(-corners).tolist()]), "x", 3)
    assert model.variances == pytest.approx([98 / 8] * 3) and model.identity_error < 1e-12


def test_rows_without_spread_have_no_direction(spark):
    assert whitening.fit(table(spark, [[1, 2]]).where("false"), "x", 4) is None
    for rows in ([[5, 6, 7]], [[5, 6, 7]] * 4):
        model = whitening.fit(table(spark, rows), "x", 4)
        assert (model.n, len(model.variances)) == (len(rows), 0)
        assert table(spark, rows).select(whitening.whiten(F.col("x"), model).alias("w")).first().w == (0, [])
    line = whitening.fit(table(spark, [[0, 0, 3], [2, 0, 3], [4, 0, 3]]), "x", 4)
    assert line.variances == pytest.approx([8 / 3]) and abs(line.directions[0, 0]) == pytest.approx(1)


def test_incomplete_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [[1.0, 2.0], None, [1.0, None], [nan, 1.0], [1.0, -inf], [inf, 0.0], [nan, inf], []]
    found = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id int, v array<float>").where(whitening.complete(F.col("v")))
    assert sorted(r.id for r in found.collect()) == [0, 7]
    cut = spark.createDataFrame([([0.5, -0.01],)], "v array<float>").select(whitening.quantised(F.col("v"), 64, 100))
    assert cut.first()[0] == [132, 99]


def test_vectors_of_different_widths_are_an_error(spark):
    with pytest.raises(Exception, match="same width"):
        whitening.fit(spark.createDataFrame([([1, 2],), ([1],)], "x array<long>").coalesce(1), "x", 1)
