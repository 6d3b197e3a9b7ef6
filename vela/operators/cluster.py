"""k-means and Gaussian mixtures with assignment and scoring of any rows.

k-means is MLlib's distributed k-means|| and Lloyd iterations. Mixtures start from MLlib's
choice of components; their rounds are passes of matrix products over the rows. Assignment is a
projection: a data set's centres (k x d doubles) go to the tasks that read its rows, so it
needs no shuffle and costs k * nnz per row.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import GaussianMixture, GaussianMixtureModel, KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.mllib.linalg import Matrices, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vela.functions import blocks, normals
from vela.functions.vectors import squared_norm
from vela.session import fresh_dir

KMEANS_K = 200
KMEANS_MAX_ITER = 20
KMEANS_TOL = 1e-4
GMM_K = 200
GMM_MAX_ITER = 10
GMM_TOL = 1e-4
SEED = 1


def fit_kmeans(train: DataFrame, k: int = KMEANS_K, seed: int = SEED, max_iter: int = KMEANS_MAX_ITER, tol: float = KMEANS_TOL):
    """k-means|| initialisation and Lloyd rounds (MLlib).

    The row-wise solver is used: it returns fewer than k centres when the training
    part has fewer distinct vectors than k, where the blocked solver fails.
    """
    km = KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", distanceMeasure="euclidean", solver="row"
    )
    return km.fit(train)


def centre_rows(dataset_id: int, model) -> list[tuple]:
    """(dataset_id, cluster, centre, squared norm) for every returned centre, in fit order."""
    out = []
    for i, c in enumerate(model.clusterCenters()):
        arr = [float(x) for x in c]
        out.append((dataset_id, i, arr, float(sum(x * x for x in arr))))
    return out


CENTRE_SCHEMA = "dataset_id int, cluster int, centre array<double>, nn double"


def assign(rows: DataFrame, centres: DataFrame, keep: list[str]) -> DataFrame:
    """Nearest centre (ties to the lowest id) and its squared Euclidean distance.

    ``rows``: dataset_id, indices, vals (ascending, non-zero) plus ``keep`` columns; those of
    data sets without centres are left out. ``centres`` come to the driver, which held them
    when they were fitted.
    """
    models: dict[int, np.ndarray] = {}
    table = centres.select("dataset_id", "cluster", "centre").toPandas().sort_values(["dataset_id", "cluster"])
    for i, of_one in table.groupby("dataset_id"):
        models[int(i)] = of_one.cluster.to_numpy(np.int32), np.stack(of_one.centre.to_list())

    def nearest(model, sparse, _):
        clusters, points = model
        norms = np.square(points).sum(axis=1)
        best = np.argmin(norms - 2.0 * sparse.times(points.T), axis=1)
        # The difference to the chosen centre alone, which loses no digits to large norms.
        there = points[best[sparse.row], sparse.index]
        distance = norms[best] + sparse.sums(np.square(sparse.value - there) - np.square(there))
        return [clusters[best], np.maximum(distance, 0.0)]

    return blocks.score(rows, keep, models, "cluster int, distance double", nearest)


def silhouette(rows: DataFrame, widths: DataFrame) -> DataFrame:
    """Mean silhouette per data set under squared Euclidean distance.

    ``rows``: dataset_id, cluster, indices, vals. ``widths``: dataset_id, n_features.
    Per cluster only the count, the coordinate sums and the summed squared norms are
    needed, because the mean squared distance from x to a cluster C is
    |x|^2 - 2 x.S_C / N_C + Q_C / N_C. Those sums (clusters x features, one grouped
    aggregation) come to the driver and go to the tasks; no pair of rows is ever formed.
    Columns: dataset_id, n, n_clusters, silhouette (null with fewer than 2 clusters).
    """
    entries = rows.select("dataset_id", "cluster", F.explode(F.arrays_zip("indices", "vals")).alias("e"))
    sums = entries.groupBy("dataset_id", "cluster", F.col("e.indices").alias("i")).agg(F.sum("e.vals").alias("s")).toPandas()
    sizes = rows.groupBy("dataset_id", "cluster").agg(F.count(F.lit(1)).alias("n"), F.sum(squared_norm("vals")).alias("q")).toPandas()
    width = dict(widths.toPandas().itertuples(index=False))
    models = {}
    for i, of_one in sizes.sort_values("cluster").groupby("dataset_id"):
        clusters, n = of_one.cluster.to_numpy(), of_one.n.to_numpy(float)
        means, own = np.zeros((width[i], len(n))), sums[sums.dataset_id == i]
        means[own.i, np.searchsorted(clusters, own.cluster)] = own.s
        models[int(i)] = clusters, n, means / n, of_one.q.to_numpy() / n

    def scores(model, sparse, batch):
        clusters, n, means, norms = model
        distances = np.maximum(sparse.sums(np.square(sparse.value))[:, None] - 2.0 * sparse.times(means) + norms, 0.0)
        own = np.arange(sparse.n), np.searchsorted(clusters, batch.column("cluster").to_numpy())
        within = distances[own] * n[own[1]] / np.maximum(n[own[1]] - 1, 1)
        distances[own] = np.inf
        between = distances.min(axis=1)
        largest = np.maximum(within, between)
        counts = (n[own[1]] > 1) & (largest > 0) & np.isfinite(largest)
        return [np.divide(between - within, largest, out=np.zeros(sparse.n), where=counts)]

    scored = blocks.score(rows, ["dataset_id", "cluster"], models, "score double", scores)
    found = scored.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("s"))
    clusters = rows.sparkSession.createDataFrame([(i, len(m[0])) for i, m in models.items()], "dataset_id int, n_clusters bigint")
    return found.join(F.broadcast(clusters), "dataset_id").select("dataset_id", "n", "n_clusters", F.when(F.col("n_clusters") >= 2, F.col("s")).alias("silhouette"))


# --------------------------------------------------------------------------- Gaussian mixtures
def fit_gmm(train: DataFrame, k: int = GMM_K, seed: int = SEED, max_iter: int = GMM_MAX_ITER, tol: float = GMM_TOL) -> tuple[GaussianMixtureModel, float]:
    """A mixture with full covariances, and the log-likelihood of ``train`` in its last expectation step.

    MLlib picks the components to start from. Each round of expectation-maximisation is one pass
    over the rows: whole batches meet all components as matrix products, and only the sums for
    each component (their number doesn't depend on the rows) are shuffled and come to the driver.
    """
    rows = train.select("features").cache()
    try:
        start = GaussianMixture(k=k, seed=seed, maxIter=0, tol=tol, featuresCol="features").fit(rows)
        weights = np.asarray(start.weights, dtype=float)
        means = np.stack([g.mean.toArray() for g in start.gaussians])
        covs = np.stack([g.cov.toArray() for g in start.gaussians])
        points, likelihood = rows.select(vector_to_array("features").alias("x")), -math.inf
        for _ in range(max_iter):
            before = likelihood
            weights, means, covs, likelihood = _mixture_round(points, weights, means, covs)
            if not np.all(np.isfinite(weights)):
                raise ValueError("mixture weights are not finite")
            if abs(likelihood - before) <= tol:
                break
    finally:
        rows.unpersist()
    return _as_model(start.copy({start.maxIter: max_iter}), weights, means, covs), likelihood


def _mixture_round(points: DataFrame, weights: np.ndarray, means: np.ndarray, covs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Weights, means and covariances after one round over ``points`` (x), and their log-likelihood before it."""
    parts, (i, j) = normals.densities(weights, means, covs), np.triu_indices(means.shape[1])

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, likelihood = np.zeros((len(weights), 1 + means.shape[1] + len(i))), 0.0
        for batch in batches:
            for x in normals.blocks_of(batch.column("x").flatten().to_numpy().reshape(-1, means.shape[1])):
                shares, density = normals.shares(parts, x)
                likelihood += np.log(density).sum()
                sums += shares.T @ np.hstack([np.ones((len(x), 1)), x, x[:, i] * x[:, j]])
        yield table(range(len(sums)), [likelihood] * len(sums), sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = np.column_stack([batch.column("likelihood").to_numpy(), batch.column("sums").flatten().to_numpy().reshape(batch.num_rows, -1)])
            for component, row in zip(batch.column("component").to_pylist(), rows):
                found[component] = found[component] + row if component in found else row
        if found:
            total = np.stack(list(found.values()))
            yield table(found, total[:, 0], total[:, 1:])

    def table(components: Iterable[int], likelihoods: Iterable[float], sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(components)), pa.array(likelihoods), blocks.lists(sums)], ["component", "likelihood", "sums"])

    fields = "component long, likelihood double, sums array<double>"
    found = points.mapInArrow(expect, fields).repartition("component").mapInArrow(add, fields).toPandas().sort_values("component")
    sums = np.stack(found.sums.to_list())
    held, d = sums[:, 0], means.shape[1]
    means = sums[:, 1 : d + 1] / held[:, None]
    covs = np.empty((len(held), d, d))
    covs[:, i, j] = covs[:, j, i] = sums[:, d + 1 :] / held[:, None] - means[:, i] * means[:, j]
    return held / held.sum(), means, covs, float(found.likelihood.iloc[0])


def _as_model(like: GaussianMixtureModel, weights: np.ndarray, means: np.ndarray, covs: np.ndarray) -> GaussianMixtureModel:
    """An MLlib mixture with the settings of ``like`` and these components, by way of MLlib's saved form."""
    spark = like.gaussiansDF.sparkSession
    old, new = fresh_dir(spark, "mixture-start"), fresh_dir(spark, "mixture")
    like.write().save(old)
    spark.read.text(f"{old}/metadata").coalesce(1).write.text(f"{new}/metadata")
    d = means.shape[1]
    row = weights.tolist(), [Vectors.dense(m) for m in means], [Matrices.dense(d, d, c.ravel().tolist()) for c in covs]
    spark.createDataFrame([row], spark.read.parquet(f"{old}/data").schema).coalesce(1).write.parquet(f"{new}/data")
    return GaussianMixtureModel.read().session(spark).load(new)


def component_rows(dataset_id: int, model) -> list[tuple]:
    """(dataset_id, component, weight, mean, cov row-major) per component."""
    out = []
    for i, (w, g) in enumerate(zip(model.weights, model.gaussians)):
        mean = [float(x) for x in g.mean]
        cov = np.asarray(g.cov.toArray(), dtype=float)
        out.append((dataset_id, i, float(w), mean, [float(x) for x in cov.reshape(-1)]))
    return out


COMPONENT_SCHEMA = "dataset_id int, component int, weight double, mean array<double>, cov array<double>"


def _components(model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights, means and covariances of an MLlib mixture."""
    return np.asarray(model.weights, dtype=float), np.stack([g.mean.toArray() for g in model.gaussians]), np.stack([g.cov.toArray() for g in model.gaussians])


def posteriors(rows: DataFrame, models: dict, keep: list[str]) -> DataFrame:
    """The likeliest component of rows (dataset_id, indices, vals) and the shares of all, as MLlib's mixtures give them.

    Returns ``keep`` columns plus prediction (ties to the lowest), probability and probabilities.
    """

    def explain(parts, sparse, _):
        x = sparse.dense(parts[1].shape[1])
        shares = np.vstack([normals.shares(parts, some)[0] for some in normals.blocks_of(x)])
        best = shares.argmax(axis=1)
        return [best.astype(np.int32), shares[np.arange(len(x)), best], blocks.lists(shares)]

    found = {i: normals.densities(*_components(m)) for i, m in models.items()}
    return blocks.score(rows, keep, found, "prediction int, probability double, probabilities array<double>", explain)


def log_densities(rows: DataFrame, models: dict, keep: list[str]) -> DataFrame:
    """How well mixtures explain rows (dataset_id, indices, vals): ``models`` are MLlib mixtures by data set.

    Returns ``keep`` columns plus log_density, ln(sum_i w_i N(x; mean_i, cov_i)), and
    max_log_density, the largest term's logarithm. Both stay finite however far a row lies
    from all components, as the densities themselves are never formed.
    """

    def explain(parts, sparse, _):
        logs = normals.log_terms(parts, sparse.dense(parts[1].shape[1]))
        largest = logs.max(axis=1)
        return [largest + np.log(np.exp(logs - largest[:, None]).sum(axis=1)), largest]

    found = {i: normals.densities(*_components(m)) for i, m in models.items()}
    return blocks.score(rows, keep, found, "log_density double, max_log_density double", explain)
