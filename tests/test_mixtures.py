"""Gaussian mixtures against MLlib's own rounds and scores."""

import numpy as np
import pytest
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from vela.operators import cluster


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(4)
    x = np.vstack([rng.normal(m, s, size=(150, 3)) for m, s in ((0, 1), (6, 2), (-9, 0.5))] + [np.full((1, 3), 500.0)])
    return spark.createDataFrame([(i, 1, [0, 1, 2], v.tolist(), Vectors.dense(v)) for i, v in enumerate(x)], ["example_id", "dataset_id", "indices", "vals", "features"]).cache()


def test_rounds_match_those_of_mllib(points):
    expected = GaussianMixture(k=5, seed=3, maxIter=6, tol=1e-4).fit(points)
    model, likelihood = cluster.fit_gmm(points, k=5, seed=3, max_iter=6)
    assert likelihood == pytest.approx(expected.summary.logLikelihood, rel=1e-9)
    assert model.getK() == 5 and model.getMaxIter() == 6
    for mine, theirs in zip(cluster._components(model), cluster._components(expected)):
        assert np.allclose(mine, theirs, rtol=1e-6, atol=1e-8)


def test_posteriors_match_those_of_mllib(points):
    model, _ = cluster.fit_gmm(points, k=5, seed=3, max_iter=2)
    expected = model.transform(points).select("example_id", "prediction", vector_to_array("probability").alias("p")).collect()
    found = {r.example_id: r for r in cluster.posteriors(points, {1: model}, ["example_id"]).collect()}
    assert len(found) == len(expected) == 451
    for r in expected:
        assert found[r.example_id].prediction == r.prediction
        assert found[r.example_id].probability == max(found[r.example_id].probabilities)
        assert np.allclose(found[r.example_id].probabilities, r.p, atol=1e-12)
