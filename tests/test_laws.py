"""Properties of the model queries, checked by independent re-computation.

Runs on the smallest scale folder so every model family fits quickly.
"""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from vela.plans import queries as q

SF = os.environ.get("LAWS_SF", "sf0.001")


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/{SF}"


def _dense(indices, vals, size):
    x = np.zeros(size)
    x[list(indices)] = vals
    return x


def test_split_sizes_within_law(spark, root):
    for r in q.split_counts(spark, root).collect():
        assert r.n_train + r.n_test == r.n_rows
        assert abs(r.n_train - 0.7 * r.n_rows) <= 4 * math.sqrt(0.21 * r.n_rows) + 1


def test_tree_nodes_and_walk(spark, root):
    nodes = q.tree_fit(spark, root).collect()
    by = {}
    for n in nodes:
        by.setdefault(n.dataset_id, {})[n.node_id] = n
    counts = q.split_counts(spark, root).collect()
    labelled_train = {
        r.dataset_id: r["count"]
        for r in q.label_index_apply(spark, root)
        .join(q.train_test_split(spark, root), ["example_id", "dataset_id"])
        .where(F.col("part") == "train")
        .groupBy("dataset_id")
        .count()
        .collect()
    }
    assert counts
    for ds, tree in by.items():
        assert tree[0].n == labelled_train[ds]
        for n in tree.values():
            assert n.depth <= 5
            if n.feature_index is None:
                continue
            assert tree[n.left_id].n + tree[n.right_id].n == n.n
            assert n.impurity > 0
    widths = {r.dataset_id: r.n_features for r in spark.read.parquet(f"{root}/datasets.parquet").collect()}
    preds = q.tree_predict(spark, root).join(
        spark.read.parquet(f"{root}/examples.parquet").dropDuplicates(["example_id"]).select("example_id", "indices", "vals"),
        "example_id",
    )
    for r in preds.collect():
        x = _dense(r.indices, r.vals, widths[r.dataset_id])
        n = by[r.dataset_id][0]
        while n.feature_index is not None:
            n = by[r.dataset_id][n.left_id if x[n.feature_index] <= n.threshold else n.right_id]
        assert n.prediction == r.prediction
        assert 0 < r.confidence <= 1


def test_forest_nodes(spark, root):
    nodes = q.forest_fit(spark, root).collect()
    by = {}
    for n in nodes:
        by.setdefault((n.dataset_id, n.tree_id), {})[n.node_id] = n
    assert {t for _, t in by} <= {0, 1, 2}
    for tree in by.values():
        for n in tree.values():
            assert n.depth <= 4
            if n.feature_index is not None:
                assert tree[n.left_id].n + tree[n.right_id].n == n.n
    for r in q.forest_predict(spark, root).collect():
        assert 0 < r.confidence <= 1


def test_classifier_reports_agree(spark, root):
    acc = {(r.dataset_id, r.model): r for r in q.accuracy(spark, root).collect()}
    cm = q.confusion_matrix(spark, root).groupBy("dataset_id", "model").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("label_index") == F.col("prediction"), F.col("n"))).alias("c")
    )
    for r in cm.collect():
        a = acc[(r.dataset_id, r.model)]
        assert r.n == a.n_test and (r.c or 0) == a.n_correct
    for r in q.class_metrics(spark, root).groupBy("dataset_id", "model").agg(
        F.sum("support").alias("s"), F.sum(F.col("recall") * F.col("support")).alias("w")
    ).collect():
        a = acc[(r.dataset_id, r.model)]
        assert r.s == a.n_test and abs(r.w / r.s - a.accuracy) < 1e-9
    for r in q.tree_feature_importance(spark, root).groupBy("dataset_id").agg(F.sum("importance").alias("s")).collect():
        assert abs(r.s - 1) < 1e-9


def test_kmeans_cost_and_assignment(spark, root):
    fit = {r.dataset_id: r for r in q.kmeans_fit(spark, root).collect()}
    centres = {}
    for r in q.kmeans_centers(spark, root).collect():
        centres.setdefault(r.dataset_id, {}).setdefault(r.cluster, {})[r.feature_index] = r.value
    mats = {ds: np.array([[c[i] for i in sorted(c)] for _, c in sorted(cs.items())]) for ds, cs in centres.items()}
    for ds, f in fit.items():
        assert 1 <= f.k_found <= f.k and mats[ds].shape[0] == f.k_found
    ex = spark.read.parquet(f"{root}/examples.parquet").dropDuplicates(["example_id"]).select("example_id", "indices", "vals", "size")
    split = q.train_test_split(spark, root)
    cost = {}
    for r in split.join(ex, "example_id").collect():
        x = _dense(r.indices, r.vals, r.size)
        d = ((mats[r.dataset_id] - x) ** 2).sum(axis=1)
        if r.part == "train":
            cost[r.dataset_id] = cost.get(r.dataset_id, 0.0) + d.min()
    for ds, f in fit.items():
        assert abs(cost[ds] - f.cost) <= 1e-6 * max(1.0, f.cost)
    assigned = q.kmeans_assign(spark, root).join(ex, "example_id").collect()
    for r in assigned:
        d = ((mats[r.dataset_id] - _dense(r.indices, r.vals, r.size)) ** 2).sum(axis=1)
        assert r.cluster == int(np.argmin(d)) or abs(d[r.cluster] - d.min()) < 1e-9
        assert abs(r.distance - d.min()) <= 1e-6 * max(1.0, d.min())
    sizes = q.kmeans_cluster_sizes(spark, root).groupBy("dataset_id").agg(F.sum("n_train").alias("t"), F.sum("n_test").alias("s"))
    counts = {r.dataset_id: r for r in q.split_counts(spark, root).collect()}
    for r in sizes.collect():
        assert r.t == counts[r.dataset_id].n_train and r.s == counts[r.dataset_id].n_test


def test_gmm_laws(spark, root):
    comps = q.gmm_fit(spark, root).collect()
    by = {}
    for c in comps:
        by.setdefault(c.dataset_id, []).append(c)
    for ds, cs in by.items():
        assert abs(sum(c.weight for c in cs) - 1) < 1e-9
        for c in cs:
            d = len(c.mean)
            cov = np.array(c.cov).reshape(d, d)
            assert np.allclose(cov, cov.T) and (np.diag(cov) >= 0).all()
    for r in q.gmm_assign(spark, root).collect():
        assert abs(sum(r.probabilities) - 1) < 1e-9
        assert r.probability == max(r.probabilities)
    counts = {r.dataset_id: r.n_train for r in q.split_counts(spark, root).collect()}
    for r in q.gmm_cluster_sizes(spark, root).groupBy("dataset_id").agg(F.sum("n").alias("n"), F.count("*").alias("k")).collect():
        assert r.n == counts[r.dataset_id] and r.k == 200


def test_sketch_bounds(spark, root):
    usable = q.train_test_split(spark, root).select("example_id").join(
        spark.read.parquet(f"{root}/examples.parquet").dropDuplicates(["example_id"]), "example_id"
    )
    vecs = {}
    for r in usable.collect():
        pairs = tuple(sorted((i, v + 0.0) for i, v in zip(r.indices, r.vals) if v != 0))
        vecs.setdefault(r.dataset_id, []).append(pairs)
    for r in q.approx_distinct_vectors(spark, root).collect():
        true = len(set(vecs[r.dataset_id]))
        assert abs(r.distinct_estimate - true) <= 0.02 * true
    widths = {r.dataset_id: r.n_features for r in spark.read.parquet(f"{root}/datasets.parquet").collect()}
    dense = {ds: np.array([_dense([i for i, _ in p], [v for _, v in p], widths[ds]) for p in ps]) for ds, ps in vecs.items()}
    for r in q.approx_feature_quantiles(spark, root).collect():
        col = np.sort(dense[r.dataset_id][:, r.feature_index])
        n = len(col)
        ranks = np.flatnonzero(col == r.value) + 1
        assert len(ranks), (r, "value not contributed")
        assert np.min(np.abs(ranks - r.q * n)) <= 0.01 * n + 1
    for r in q.vector_index(spark, root).collect():
        col = dense[r.dataset_id][:, r.feature_index] + 0.0
        values = sorted(set(col.tolist()))
        assert len(values) <= 20 and r.value in values
        order = ([0.0] if 0.0 in values else []) + [v for v in values if v != 0.0]
        assert order.index(r.value) == r.category
