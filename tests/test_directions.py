"""Main directions against NumPy's covariance matrix."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from vela.operators import directions
from vela.operators.directions import main_directions
from vela.plans import queries as q
from vela.plans.workspace import Workspace


SCHEMA = StructType([StructField("features", VectorUDT()), StructField("indices", ArrayType(IntegerType())), StructField("vals", ArrayType(DoubleType()))])


def table(spark, x):
    sparse = [Vectors.sparse(x.shape[1], {int(j): float(r[j]) for j in np.flatnonzero(r)}) for r in x]
    return spark.createDataFrame([(v, v.indices.tolist(), v.values.tolist()) for v in sparse], SCHEMA)


@pytest.mark.parametrize("dense, far", [(True, 1e7), (False, 0.0)])
def test_directions_match_numpy(spark, dense, far):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(80, 5)) * [9, 5, 3, 1, 0], 2) * (rng.random((80, 5)) < 0.6) + [far, far, 0, 0, 0]
    found = main_directions(table(spark, x), 4, dense)
    values, vectors = np.linalg.eigh(np.cov(x.T))
    np.testing.assert_allclose(found.variances, values[::-1][:4], rtol=1e-6)
    np.testing.assert_allclose(np.abs(found.loadings @ vectors[:, ::-1][:, :4]), np.eye(4), atol=1e-6)
    assert found.shares.sum() == pytest.approx(1)
    rows = table(spark, x).select(found.coordinates(F.col("indices"), F.col("vals")).alias("c")).toPandas()
    np.testing.assert_allclose(np.cov(np.stack(rows.c).T), np.diag(found.variances), atol=1e-5)
    np.testing.assert_allclose(np.stack(rows.c).mean(axis=0), 0, atol=1e-6)


def test_nothing_to_find(spark):
    one = table(spark, np.array([[1.0, 2.0]]))
    assert main_directions(one, 2, True) is None and main_directions(one.union(one), 2, False) is None
    flat = main_directions(table(spark, np.array([[0.0, 1.0], [0.0, 4.0], [0.0, 1.0]])), 9, False)
    assert flat.variances.tolist() == pytest.approx([3, 0]) and flat.shares.tolist() == pytest.approx([1, 0])


def test_coordinates_of_all_examples_are_written(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = q.pca_job(spark, root).toPandas()
    ws = Workspace.of(spark, root)
    written = spark.read.parquet(ws.written("coordinates-10")).toPandas()
    assert len(written) == ws.usable().count()
    for ds, rows in written.groupby("dataset_id"):
        along = found[found.dataset_id == ds].sort_values("component")
        np.testing.assert_allclose(np.stack(rows.coordinates).var(axis=0, ddof=1), along.variance, rtol=1e-6, atol=1e-6)
        loadings = np.stack(along.loadings)
        np.testing.assert_allclose(loadings @ loadings.T, np.eye(len(along)), atol=1e-9)


def test_products_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(directions, "BLOCK_CELLS", 12)
    x = np.arange(70.0).reshape(14, 5) % 4
    centred = x - [1, 0, 2, 0, 5]
    np.testing.assert_allclose(directions.products(table(spark, x).repartition(3), np.array([1.0, 0, 2, 0, 5])), centred.T @ centred)
