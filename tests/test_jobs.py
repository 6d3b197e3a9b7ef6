"""The end-to-end jobs write the tables that they name, and a restart uses them as they are."""

import pytest
from pyspark.sql import functions as F

from vela.plans import queries as q
from vela.plans.workspace import Workspace


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def table(spark, root, name):
    return spark.read.parquet(Workspace.of(spark, root).written(name))


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_invalid_examples_are_set_aside(spark, root):
    found = q.invalid_examples(spark, root)
    assert rows(table(spark, root, "invalid-examples"), "example_id") == rows(found, "example_id") != []


def test_kmeans_job_writes_centres_that_survive_a_restart(spark, root):
    found = {r.dataset_id: r.k_found for r in q.kmeans_job(spark, root).collect()}
    before = rows(table(spark, root, "kmeans-centres-200"), "dataset_id", "cluster")
    assert {ds: sum(r[0] == ds for r in before) for ds in found} == found
    Workspace._cache.clear()
    assert rows(q._centres(Workspace.of(spark, root)), "dataset_id", "cluster") == before


def test_mixture_job_writes_sizes_and_assignments(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    report = {r.dataset_id: r for r in q.gmm_job(spark, root).collect()}
    assert report
    sizes = table(spark, root, "mixture-sizes").groupBy("dataset_id").agg(F.sum("n").alias("n"), F.count("*").alias("k"))
    assert {r.dataset_id: (r.n, r.k) for r in sizes.collect()} == {ds: (r.n_train, r.k) for ds, r in report.items()}
    assigned = table(spark, root, "mixture-assignments")
    assert {r.dataset_id: r["count"] for r in assigned.groupBy("dataset_id").count().collect()} == {ds: r.n_test for ds, r in report.items()}
    likeliest = F.array_position("probabilities", F.array_max("probabilities")) - 1
    assert assigned.where(F.col("prediction") != likeliest).count() == 0


def test_a_tree_job_fits_no_other_classifier(spark, root):
    Workspace._cache.clear()
    q.tree_job(spark, root).collect()
    fitted = {k[1] for k in Workspace.of(spark, root)._memo if k[0] == "models"}
    assert fitted <= {"tree"}


@pytest.mark.parametrize("model", ["tree", "forest"])
def test_job_reports_match_their_predictions(spark, root, model):
    job, predict = {"tree": (q.tree_job, q.tree_predict), "forest": (q.forest_job, q.forest_predict)}[model]
    found = predict(spark, root).toPandas()
    right = (found.prediction == found.label_index).groupby(found.dataset_id).mean()
    for r in job(spark, root).collect():
        assert r.n_train + r.n_test == r.n_rows and r.n_test == (found.dataset_id == r.dataset_id).sum()
        assert r.accuracy == pytest.approx(right[r.dataset_id]) and r.test_error == pytest.approx(1 - r.accuracy)
