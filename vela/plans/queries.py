"""Named queries over a folder of tables: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding ``<table>.parquet`` for the tables ``datasets``,
``examples``, ``feature_names``, ``label_names``, ``svm_files`` and ``svm_lines``.
Shared steps (preparation, split, label dictionary, fitted models) come from the
:class:`~vela.plans.workspace.Workspace` of that folder, so they run once per session.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import NaiveBayesModel
from pyspark.ml.clustering import GaussianMixtureModel, KMeansModel, LocalLDAModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vela.operators import bayes, cluster, evaluate, prepare, profile, trees
from vela.operators.directions import main_directions
from vela.plans.workspace import FIT_THREADS, FitFailed, Workspace
from vela.functions import libsvm as libsvm_fx
from vela.sources import landing, libsvm
from vela.session import fresh_dir, work_dir


def _ws(spark: SparkSession, root: str) -> Workspace:
    return Workspace.of(spark, root)


def _catalog_df(ws: Workspace, kind: str | None = None) -> DataFrame:
    cat = ws.table("datasets").select("dataset_id", "kind", "n_features", "n_classes", "name")
    return cat if kind is None else cat.where(F.col("kind") == kind)


# --------------------------------------------------------------------------- preparation
def invalid_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct example whose vector breaks validation, with the first failing rule.

    The list is written to the work folder as the quarantine ``invalid-examples``.
    """
    ws = _ws(spark, root)
    return ws.saved("invalid-examples", lambda: prepare.invalid_examples(ws.table("examples"), ws.table("datasets")))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Each usable example's part, 'train' (about 70%) or 'test', fixed by its id and the seed."""
    return _ws(spark, root).usable().select("example_id", "dataset_id", "part")


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Usable rows per data set in train and test."""
    return prepare.split_counts(_ws(spark, root).usable())


def label_index_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per data set label dictionary, most frequent label first."""
    return _ws(spark, root).dictionary()


def label_index_apply(spark: SparkSession, root: str) -> DataFrame:
    """Labelled usable examples with their class index."""
    return _ws(spark, root).labelled().select("example_id", "dataset_id", "label", "label_index")


def label_decode(spark: SparkSession, root: str) -> DataFrame:
    """Class index back to the original label and its readable name."""
    ws = _ws(spark, root)
    return prepare.label_decode(ws.dictionary(), ws.table("label_names"))


def preview_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` usable examples of each data set in example_id order."""
    return prepare.preview_rows(_ws(spark, root).usable(), n)


def split_class_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How the split divides each class, flagging classes missing from train or test."""
    ws = _ws(spark, root)
    return prepare.split_class_coverage(ws.usable(), ws.dictionary())


# --------------------------------------------------------------------------- Naive Bayes
def _bayes_model(ws: Workspace) -> DataFrame:
    def build():
        train = ws.labelled().where((F.col("part") == "train") & (F.col("kind") == "count"))
        return bayes.fit(bayes.reject_negative(train), _catalog_df(ws, "count"))

    return ws.saved("bayes-model", build)


def bayes_fit(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed log priors and per-class log feature frequencies for each count data set."""
    return _bayes_model(_ws(spark, root))


def bayes_predict(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes class and its posterior share for each labelled test example of a count data set."""
    found = _predictions(_ws(spark, root), "bayes").drop("model", "scores")
    return found.withColumnRenamed("confidence", "probability")


def _job_report(ws: Workspace, predictions: DataFrame, kind: str | None) -> DataFrame:
    """Per data set with training rows: labelled row counts, accuracy and test error."""
    rows = ws.labelled()
    if kind is not None:
        rows = rows.where(F.col("kind") == kind)
    counts = rows.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("part") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("part") == "test", 1)).alias("n_test"),
    ).where(F.col("n_train") > 0)
    acc = predictions.groupBy("dataset_id").agg(
        F.avg((F.col("prediction") == F.col("label_index")).cast("double")).alias("accuracy")
    )
    return counts.join(acc, "dataset_id", "left").select(
        "dataset_id",
        "n_rows",
        "n_train",
        "n_test",
        F.when(F.col("n_test") > 0, F.col("accuracy")).alias("accuracy"),
        F.when(F.col("n_test") > 0, F.lit(1.0) - F.col("accuracy")).alias("test_error"),
    )


def bayes_job(spark: SparkSession, root: str) -> DataFrame:
    """Index labels, split, fit Naive Bayes on train, score test; report counts, accuracy and error."""
    ws = _ws(spark, root)
    return _job_report(ws, bayes_predict(spark, root), "count")


# --------------------------------------------------------------------------- trees and forests
FAMILIES = {
    "tree": (trees.fit_tree, trees.load_tree),
    "forest": (trees.fit_forest, trees.load_forest),
    "bayes": (bayes.fit_model, NaiveBayesModel.load),
}


def _fit_classifier(ws: Workspace, kind: str) -> dict:
    """Per data set (model, saved path) of one classifier, fitted once for the present input, in whatever session.

    Data sets without training rows are skipped, and so are signed ones for Naive Bayes.
    """
    train, load = FAMILIES[kind]

    def fit(ds):
        i = ds["dataset_id"]
        return ws.kept_model(f"model-{kind}-{i}", lambda: train(ws.fit_frame(i, "train", labelled=True)), load)

    todo = [d for d in ws.datasets("count" if kind == "bayes" else None) if ws.train_classes().get(d["dataset_id"])]
    return ws.fit_all(kind, todo, fit)


def _fitted(models: dict) -> dict:
    return {k: v for k, v in models.items() if not isinstance(v, FitFailed)}


def fit_errors(models: dict) -> list[str]:
    """Messages of the data sets whose fit failed."""
    return [str(v) for v in models.values() if isinstance(v, FitFailed)]


_TREE_SCHEMA = (
    "dataset_id int, tree_id int, node_id int, depth int, feature_index int, threshold double, "
    "left_id int, right_id int, n bigint, impurity double, prediction int"
)


def _nodes(ws: Workspace, kind: str) -> DataFrame:
    def build():
        rows = []
        for ds_id, (model, path) in sorted(_fitted(_fit_classifier(ws, kind)).items()):
            rows += [(ds_id, *r) for r in trees.saved_nodes(ws.spark, path, forest=(kind == "forest"))]
        return ws.spark.createDataFrame(rows, _TREE_SCHEMA)

    return ws.memo(("nodes", kind), build)


def tree_fit(spark: SparkSession, root: str) -> DataFrame:
    """Nodes of each data set's depth-5 gini decision tree."""
    return _nodes(_ws(spark, root), "tree").drop("tree_id")


def forest_fit(spark: SparkSession, root: str) -> DataFrame:
    """Nodes of every tree of each data set's 3-tree random forest."""
    return _nodes(_ws(spark, root), "forest")


def saved_classifiers(ws: Workspace, kind: str) -> dict:
    """Per data set (model, saved path) of one classifier; see :func:`_fit_classifier`."""
    return _fitted(_fit_classifier(ws, kind))


def score_classifier(ws: Workspace, kind: str, dataset_id: int, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Rows with ``features``, scored by the saved model: ``keep``, prediction, confidence, and scores by class for Naive Bayes."""
    model, _ = _fit_classifier(ws, kind)[dataset_id]
    if kind == "bayes":
        return bayes.predictions(model, ws.train_classes()[dataset_id], rows, keep)
    return trees.predictions(model, rows, keep).withColumn("scores", F.lit(None).cast("array<double>"))


def _classifier_predictions(ws: Workspace, kind: str) -> DataFrame:
    keep = ["example_id", "dataset_id", "label_index"]
    parts = []
    for ds_id in sorted(_fitted(_fit_classifier(ws, kind))):
        test = ws.vectors(ds_id, "test").where("label_index IS NOT NULL")
        parts.append(score_classifier(ws, kind, ds_id, test, keep))
    return _union(parts, "example_id bigint, dataset_id int, label_index int, prediction int, confidence double, scores array<double>", ws.spark)


def tree_predict(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled test example walked down its data set's decision tree."""
    return _predictions(_ws(spark, root), "tree").drop("model", "scores")


def forest_predict(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled test example scored by soft vote of its data set's forest."""
    return _predictions(_ws(spark, root), "forest").drop("model", "scores")


def tree_job(spark: SparkSession, root: str) -> DataFrame:
    """Index labels, split, fit a decision tree on train, score test; report counts and error."""
    ws = _ws(spark, root)
    return _job_report(ws, _predictions(ws, "tree"), None)


def forest_job(spark: SparkSession, root: str) -> DataFrame:
    """Index labels, split, fit a random forest on train, score test; report counts and error."""
    ws = _ws(spark, root)
    return _job_report(ws, _predictions(ws, "forest"), None)


def _predictions(ws: Workspace, model: str) -> DataFrame:
    """Test predictions of one classifier (tree, forest or bayes), which alone is fitted; written once."""

    def build():
        found = _classifier_predictions(ws, model)
        return found.select("example_id", "dataset_id", F.lit(model).alias("model"), "label_index", "prediction", "confidence", "scores")

    return ws.saved(f"predictions-{model}", build)


def _all_predictions(ws: Workspace) -> DataFrame:
    """Test predictions of the three classifiers."""
    return _union([_predictions(ws, m).drop("scores") for m in FAMILIES], "", ws.spark)


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of test examples each classifier predicts correctly, per data set and model."""
    return evaluate.accuracy(_all_predictions(_ws(spark, root)))


def test_error(spark: SparkSession, root: str) -> DataFrame:
    """Misclassification rate per data set and classifier."""
    return evaluate.test_error(_all_predictions(_ws(spark, root)))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Test rows by true and predicted class, per data set and classifier."""
    return evaluate.confusion_matrix(_all_predictions(_ws(spark, root)))


def class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per class precision, recall and F1 of each classifier."""
    return evaluate.class_metrics(confusion_matrix(spark, root))


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The three classifiers' test error on one shared split, with the best marked."""
    from pyspark.sql import Window

    ws = _ws(spark, root)
    err = evaluate.test_error(_all_predictions(ws))
    train = ws.labelled().where(F.col("part") == "train").groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_train"))
    cat = _catalog_df(ws).select("dataset_id", "n_features", "n_classes")
    best = Window.partitionBy("dataset_id")
    return (
        err.join(train, "dataset_id", "left")
        .join(F.broadcast(cat), "dataset_id")
        .select(
            "dataset_id",
            "n_features",
            "n_classes",
            "model",
            F.coalesce("n_train", F.lit(0).cast("bigint")).alias("n_train"),
            "n_test",
            "test_error",
            (F.col("test_error") == F.min("test_error").over(best)).alias("best"),
        )
    )


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """How well each classifier ranks the larger label above the other, for data sets with two labels.

    Trees and forests rank by the probability of the larger label, Naive Bayes by the difference of
    its log scores, which does not round to 0 or 1. Null where a class is missing from train or test.
    """
    ws = _ws(spark, root)
    two = ws.dictionary().groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"), F.max_by("label_index", "label").alias("larger"), F.collect_set("label_index").alias("classes")).where("n = 2")
    pairs = {r.dataset_id: r for r in two.collect()}
    both = [ds for ds in pairs if len(ws.train_classes().get(ds, [])) == 2]
    asked = [(d["dataset_id"], m) for d in ws.datasets() if d["dataset_id"] in pairs for m in FAMILIES if m != "bayes" or d["kind"] == "count"]
    larger = spark.createDataFrame([(ds, r.larger) for ds, r in pairs.items()], "dataset_id int, larger int")
    tests = ws.labelled().where("part = 'test'").join(larger, "dataset_id").groupBy("dataset_id")
    counts = tests.agg(F.count_if(F.col("label_index") == F.col("larger")).alias("n_positive"), F.count_if(F.col("label_index") != F.col("larger")).alias("n_negative"))

    share = F.when(F.col("prediction") == F.col("larger"), F.col("confidence")).otherwise(1 - F.col("confidence"))
    margin = F.get("scores", F.col("larger")) - F.get("scores", 1 - F.col("larger"))
    models = sorted({m for _, m in asked})
    scored = _union([_predictions(ws, m) for m in models], "dataset_id int, model string, label_index int, prediction int, confidence double, scores array<double>", spark)
    scored = scored.where(F.col("dataset_id").isin(both)).join(larger, "dataset_id")
    scored = scored.select("dataset_id", "model", (F.col("label_index") == F.col("larger")).alias("positive"), F.coalesce(margin, share).alias("score"))
    found = evaluate.roc_auc(scored, ["dataset_id", "model"]).select("dataset_id", "model", "auc")
    asked = spark.createDataFrame(asked, "dataset_id int, model string")
    zero = F.lit(0).cast("bigint")
    return asked.join(counts, "dataset_id", "left").join(found, ["dataset_id", "model"], "left").select(
        "dataset_id", "model", F.coalesce("n_positive", zero).alias("n_positive"), F.coalesce("n_negative", zero).alias("n_negative"), "auc"
    )


def preview_predictions(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` test predictions of each classifier per data set, by example_id."""
    preds = _all_predictions(_ws(spark, root))
    return prepare.top_rows_per_group(preds, ["dataset_id", "model"], [F.col("example_id").asc()], n).select(
        "dataset_id", "model", "rank", "example_id", "label_index", "prediction", "confidence"
    )


def tree_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Share of impurity reduction each feature earns in each data set's tree."""
    return trees.feature_importance(_nodes(_ws(spark, root), "tree"), per_tree=False)


def forest_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Share of impurity reduction each feature earns across each data set's forest."""
    return trees.feature_importance(_nodes(_ws(spark, root), "forest"), per_tree=True)


# --------------------------------------------------------------------------- k-means
def _kmeans_models(ws: Workspace, k: int = cluster.KMEANS_K) -> dict:
    def fit(ds):
        return cluster.fit_kmeans(ws.fit_frame(ds["dataset_id"], "train"), k=k)

    todo = [d for d in ws.datasets() if ws.counts().get(d["dataset_id"], {}).get("n_train", 0) > 0]
    return ws.fit_all(("kmeans", k), todo, fit)


def _centres(ws: Workspace, k: int = cluster.KMEANS_K) -> DataFrame:
    """Every centre with its data set's number of rounds. Later sessions find them here and fit nothing."""

    def build():
        rows = []
        for ds_id, model in sorted(_fitted(_kmeans_models(ws, k)).items()):
            rows += [(*row, int(model.summary.numIter)) for row in cluster.centre_rows(ds_id, model)]
        return ws.spark.createDataFrame(rows, cluster.CENTRE_SCHEMA + ", iterations int")

    return ws.saved(f"kmeans-centres-{k}", build)


def _assigned(ws: Workspace, k: int = cluster.KMEANS_K) -> DataFrame:
    """Every usable row (train and test) with its nearest centre, persisted."""

    def build():
        return cluster.assign(ws.usable(), _centres(ws, k), ["example_id", "dataset_id", "label", "part", "indices", "vals"])

    return ws.saved(f"kmeans-assign-{k}", build)


def kmeans_fit(spark: SparkSession, root: str) -> DataFrame:
    """k-means (k 200, seed 1) per data set: centres found, rounds run and training cost."""
    ws = _ws(spark, root)
    return _kmeans_report(ws, cluster.KMEANS_K)


def _kmeans_report(ws: Workspace, k: int) -> DataFrame:
    info = _centres(ws, k).groupBy("dataset_id").agg(
        F.lit(k).alias("k"), F.count(F.lit(1)).cast("int").alias("k_found"), F.max("iterations").alias("iterations")
    )
    cost = (
        _assigned(ws, k).where(F.col("part") == "train").groupBy("dataset_id").agg(F.sum("distance").alias("cost"))
    )
    return info.join(cost, "dataset_id", "left").select(
        "dataset_id", "k", "k_found", "iterations", F.coalesce("cost", F.lit(0.0)).alias("cost")
    )


def kmeans_assign(spark: SparkSession, root: str) -> DataFrame:
    """Nearest k-means centre and squared distance for each usable test example."""
    return (
        _assigned(_ws(spark, root))
        .where(F.col("part") == "test")
        .select("example_id", "dataset_id", "cluster", "distance")
    )


def kmeans_centers(spark: SparkSession, root: str) -> DataFrame:
    """Every k-means centre, one coordinate per row."""
    return _centres(_ws(spark, root)).select(
        "dataset_id", "cluster", F.posexplode("centre").alias("feature_index", "value")
    ).select("dataset_id", "cluster", F.col("feature_index").cast("int"), "value")


def kmeans_cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Training and test rows nearest to each centre, empty clusters included."""
    ws = _ws(spark, root)
    counts = _assigned(ws).groupBy("dataset_id", "cluster").agg(
        F.count(F.when(F.col("part") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("part") == "test", 1)).alias("n_test"),
    )
    ids = _centres(ws).select("dataset_id", "cluster")
    return ids.join(counts, ["dataset_id", "cluster"], "left").select(
        "dataset_id",
        "cluster",
        F.coalesce("n_train", F.lit(0).cast("bigint")).alias("n_train"),
        F.coalesce("n_test", F.lit(0).cast("bigint")).alias("n_test"),
    )


def _widths(ws: Workspace) -> DataFrame:
    return ws.table("datasets").select("dataset_id", "n_features")


def _test_silhouette(ws: Workspace, k: int) -> DataFrame:
    test = _assigned(ws, k).where(F.col("part") == "test")
    return cluster.silhouette(test, _widths(ws))


def kmeans_job(spark: SparkSession, root: str) -> DataFrame:
    """Split, fit k-means on train, assign test rows; report counts, centres found, cost, silhouette.

    The centres are written to the work folder as ``kmeans-centres-<k>``, the assignments as ``kmeans-assign-<k>``.
    """
    ws = _ws(spark, root)
    report = _kmeans_report(ws, cluster.KMEANS_K)
    counts = prepare.split_counts(ws.usable())
    sil = _test_silhouette(ws, cluster.KMEANS_K).select("dataset_id", "silhouette")
    return (
        counts.join(report, "dataset_id")
        .join(sil, "dataset_id", "left")
        .select("dataset_id", "n_rows", "n_train", "n_test", "k_found", "cost", "silhouette")
    )


def silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Mean silhouette of the labelled usable rows, taking each label as a cluster."""
    ws = _ws(spark, root)
    rows = ws.labelled().select("dataset_id", F.col("label_index").alias("cluster"), "indices", "vals")
    return cluster.silhouette(rows, _widths(ws))


KMEANS_SWEEP_KS = (2, 5, 10, 20, 50, 100, 200)


def kmeans_k_sweep(spark: SparkSession, root: str, ks: tuple[int, ...] = KMEANS_SWEEP_KS) -> DataFrame:
    """k-means for a range of k per data set: training cost and test silhouette, to choose k."""
    ws = _ws(spark, root)
    out = None
    for k in ks:
        rep = _kmeans_report(ws, k).join(
            _test_silhouette(ws, k).select("dataset_id", "silhouette"), "dataset_id", "left"
        ).select("dataset_id", "k", "k_found", "cost", "silhouette")
        out = rep if out is None else out.unionByName(rep)
    return out


def cluster_label_purity(spark: SparkSession, root: str) -> DataFrame:
    """How well k-means clusters agree with the known labels on the test part."""
    rows = _assigned(_ws(spark, root)).where((F.col("part") == "test") & F.col("label").isNotNull())
    per_label = rows.groupBy("dataset_id", "cluster", "label").agg(F.count(F.lit(1)).alias("m"))
    per_cluster = per_label.groupBy("dataset_id", "cluster").agg(F.max("m").alias("majority"), F.sum("m").alias("n"))
    return per_cluster.groupBy("dataset_id").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("n_clusters"),
        (F.sum("majority") / F.sum("n")).alias("purity"),
    )


def kmeans_outliers(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` test rows per data set farthest from their nearest centre."""
    test = kmeans_assign(spark, root)
    return prepare.top_rows_per_group(
        test, ["dataset_id"], [F.col("distance").desc(), F.col("example_id").asc()], n
    ).select("dataset_id", "rank", "example_id", "cluster", "distance")


# --------------------------------------------------------------------------- main directions
def pca_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each data set's ``k`` main directions: variance, share of the whole variance, and loadings.

    The coordinates of every usable example along them are written to the work folder as
    ``coordinates-<k>`` (example_id, dataset_id, coordinates).
    """
    ws = _ws(spark, root)
    found = ws.fit_all(("directions", k), ws.datasets(), lambda d: main_directions(ws.vectors(d["dataset_id"]), k, dense=d["kind"] == "real"))
    found = {ds: f for ds, f in _fitted(found).items() if f}

    def coordinates():
        rows = {ds: ws.usable().where(F.col("dataset_id") == ds) for ds in found}
        parts = [rows[ds].select("example_id", "dataset_id", f.coordinates(F.col("indices"), F.col("vals")).alias("coordinates")) for ds, f in sorted(found.items())]
        return _union(parts, "example_id bigint, dataset_id int, coordinates array<double>", spark)

    ws.saved(f"coordinates-{k}", coordinates)
    rows = [(ds, i + 1, *row) for ds, f in sorted(found.items()) for i, row in enumerate(zip(f.variances.tolist(), f.shares.tolist(), f.loadings.tolist()))]
    return spark.createDataFrame(rows, "dataset_id int, component int, variance double, share double, loadings array<double>")


# --------------------------------------------------------------------------- Gaussian mixtures
def _gmm_models(ws: Workspace) -> dict:
    def fit(ds):
        i = ds["dataset_id"]
        return ws.kept_model(f"model-gmm-{i}", lambda: cluster.fit_gmm(ws.fit_frame(i))[0], GaussianMixtureModel.load)[0]

    todo = [d for d in ws.datasets("real") if ws.counts().get(d["dataset_id"], {}).get("n_train", 0) > 0]
    return ws.fit_all("gmm", todo, fit)


def gmm_fit_errors(spark: SparkSession, root: str) -> list[str]:
    """Messages of the real-valued data sets whose mixture fit failed."""
    return fit_errors(_gmm_models(_ws(spark, root)))


def gmm_fit(spark: SparkSession, root: str) -> DataFrame:
    """Every component (weight, mean, row-major covariance) of each fitted mixture."""
    ws = _ws(spark, root)

    def build():
        rows = []
        for ds_id, model in sorted(_fitted(_gmm_models(ws)).items()):
            rows += cluster.component_rows(ds_id, model)
        return ws.spark.createDataFrame(rows, cluster.COMPONENT_SCHEMA)

    return ws.memo("gmm-components", build)


def _gmm_scored(ws: Workspace, part: str) -> DataFrame:
    rows = ws.usable().where(F.col("part") == part)
    return cluster.posteriors(rows, _fitted(_gmm_models(ws)), ["example_id", "dataset_id"])


def gmm_assign(spark: SparkSession, root: str) -> DataFrame:
    """Component posteriors and the likeliest component for each usable test row of a fitted mixture."""
    ws = _ws(spark, root)
    columns = ["example_id", "dataset_id", "prediction", "probability", "probabilities"]
    return ws.saved("mixture-assignments", lambda: _gmm_scored(ws, "test").select(*columns))


def project_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Mixture test predictions narrowed to the vector and the assigned component."""
    found = gmm_assign(spark, root).select("example_id", "prediction")
    rows = _ws(spark, root).usable().where("part = 'test' AND kind = 'real'").join(found, "example_id")
    return rows.select("example_id", "dataset_id", "indices", "vals", "prediction")


def gmm_summary(spark: SparkSession, root: str) -> DataFrame:
    """Components requested and mixing weights held by each fitted mixture."""
    ws = _ws(spark, root)
    rows = [
        (ds, int(m.getK()), len(m.weights)) for ds, m in sorted(_fitted(_gmm_models(ws)).items())
    ]
    return spark.createDataFrame(rows, "dataset_id int, k int, n_weights int")


def gmm_cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Training rows whose likeliest component is each component, empty ones included."""
    ws = _ws(spark, root)

    def build():
        counts = _gmm_scored(ws, "train").groupBy("dataset_id", F.col("prediction").alias("component")).agg(
            F.count(F.lit(1)).alias("n")
        )
        ids = gmm_fit(spark, root).select("dataset_id", "component")
        return ids.join(counts, ["dataset_id", "component"], "left").select(
            "dataset_id", "component", F.coalesce("n", F.lit(0).cast("bigint")).alias("n")
        )

    return ws.saved("mixture-sizes", build)


def gmm_log_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Total log-likelihood of each data set's training rows under its fitted mixture.

    One more expectation step with the fitted components, summed from logarithms: the fit's
    own figure adds a small constant to every density, which hides how far off a row is.
    """
    ws = _ws(spark, root)

    def build():
        train = ws.usable().where("part = 'train'")
        found = cluster.log_densities(train, _fitted(_gmm_models(ws)), ["dataset_id"])
        return found.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_train"), F.sum("log_density").alias("log_likelihood"))

    return ws.saved("mixture-likelihoods", build)


def gmm_components(spark: SparkSession, root: str) -> DataFrame:
    """Each component's weight, mean and covariance in long form (component, i, j)."""
    comps = gmm_fit(spark, root)
    d = F.expr("cast(sqrt(size(cov)) AS int)")
    return comps.select(
        "dataset_id", "component", "weight", "mean", "cov", F.posexplode("cov").alias("t", "cov_ij")
    ).select(
        "dataset_id",
        "component",
        (F.col("t") / d).cast("int").alias("i"),
        (F.col("t") % d).cast("int").alias("j"),
        "weight",
        F.col("mean")[(F.col("t") / d).cast("int")].alias("mean_i"),
        "cov_ij",
    )


def gmm_job(spark: SparkSession, root: str) -> DataFrame:
    """Split, fit a 200-component mixture on train; report the training summary per data set.

    Training cluster sizes and test assignments are written to the work folder as
    ``mixture-sizes`` and ``mixture-assignments``.
    """
    ws = _ws(spark, root)
    gmm_cluster_sizes(spark, root)
    gmm_assign(spark, root)
    counts = prepare.split_counts(ws.usable())
    summ = gmm_summary(spark, root).join(gmm_log_likelihood(spark, root).drop("n_train"), "dataset_id")
    return counts.join(summ, "dataset_id").select(
        "dataset_id", "n_rows", "n_train", "n_test", "k", "n_weights", "log_likelihood"
    )


def gmm_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Test rows no component explains: the posterior is spread evenly over all components."""
    ws = _ws(spark, root)
    even = F.lit(1.0) / F.size("probabilities") + F.lit(1e-9)
    found = gmm_assign(spark, root).where(F.col("probability") <= even).select("example_id", "probability")
    rows = ws.usable().where("part = 'test' AND kind = 'real'").join(found, "example_id")
    scored = cluster.log_densities(rows, _fitted(_gmm_models(ws)), ["example_id", "dataset_id", "probability"])
    return scored.drop("log_density")


def _union(parts: list[DataFrame], empty_schema: str, spark: SparkSession) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], empty_schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LDA_SWEEP_KS = (2, 5, 10, 20)


# --------------------------------------------------------------------------- profiles
def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw, distinct, usable and labelled counts, density and largest index per data set."""
    ws = _ws(spark, root)
    return profile.dataset_profile(ws.table("examples"), ws.usable(), _catalog_df(ws))


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Usable examples per class, flagging classes the catalogue does not declare."""
    ws = _ws(spark, root)
    return profile.label_distribution(ws.usable(), ws.table("label_names"))


def feature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-feature count, non-zeros, mean, sample deviation, min and max (absent = 0)."""
    ws = _ws(spark, root)
    return profile.feature_stats(ws.usable(), _catalog_df(ws))


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of every feature (absent = 0) within 1% rank error."""
    ws = _ws(spark, root)
    return profile.approx_feature_quantiles(ws.usable(), _catalog_df(ws))


def duplicate_examples(spark: SparkSession, root: str) -> DataFrame:
    """Example ids delivered more than once."""
    return profile.duplicate_examples(_ws(spark, root).table("examples"))


def conflicting_labels(spark: SparkSession, root: str) -> DataFrame:
    """Identical feature vectors carrying different labels within a data set."""
    return profile.conflicting_labels(_ws(spark, root).usable())


def late_examples(spark: SparkSession, root: str) -> DataFrame:
    """Per data set and observation day: examples landing more than a day after observation."""
    return profile.late_examples(_ws(spark, root).table("examples"))


def approx_distinct_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct feature vectors per data set."""
    return profile.approx_distinct_vectors(_ws(spark, root).usable())


def approx_top_terms(spark: SparkSession, root: str, m: int = 20) -> DataFrame:
    """The ``m`` most frequent terms of each count data set by total count."""
    ws = _ws(spark, root)
    return profile.top_terms(ws.usable().where(F.col("kind") == "count"), m)


def vector_index(spark: SparkSession, root: str, max_categories: int = 20) -> DataFrame:
    """Low-cardinality features with a category code per value."""
    ws = _ws(spark, root)
    return profile.vector_index(ws.usable(), _catalog_df(ws), max_categories)


def bayes_top_features(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` features with the highest log frequency in each Naive Bayes class, named."""
    ws = _ws(spark, root)
    names = ws.table("feature_names").select("dataset_id", "feature_index", "name").dropDuplicates(
        ["dataset_id", "feature_index"]
    )
    top = prepare.top_rows_per_group(
        _bayes_model(ws), ["dataset_id", "label_index"], [F.col("log_theta").desc(), F.col("feature_index").asc()], n
    )
    return top.join(names, ["dataset_id", "feature_index"], "left").select(
        "dataset_id", "label_index", "rank", "feature_index", "log_theta", "name"
    )


# --------------------------------------------------------------------------- LIBSVM deliveries
def libsvm_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery read on its own as labelled sparse vectors; a bad line fails its delivery."""
    ws = _ws(spark, root)
    rows, _failures = libsvm.scan(ws.table("svm_files"), ws.table("svm_lines"))
    return rows


def libsvm_scan_failures(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that failed the scan, with their first bad line number."""
    ws = _ws(spark, root)
    return libsvm.scan(ws.table("svm_files"), ws.table("svm_lines"))[1]


def load_landed(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    """The deliveries of ``root`` and the store of their vectors, with all that has landed since the last run."""
    ws = _ws(spark, root)
    files, store = ws.table("svm_files"), f"{work_dir(spark)}/vela-landing-{hashlib.sha1(ws.root.encode()).hexdigest()[:16]}"
    landing.load(files, ws.table("svm_lines"), store)
    return files, store


def libsvm_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The curated vector table loaded from the latest delivery of each file name; only new deliveries are parsed."""
    curated = landing.curated(*load_landed(spark, root))
    return curated.select("file_name", "line_no", "file_id", "dataset_id", "label", "size", "indices", "vals")


def libsvm_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Bad lines of the latest deliveries, with file_id, line_no and raw text."""
    return landing.quarantine(*load_landed(spark, root)).select("file_id", "line_no", "line")


def file_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Good, bad and skipped lines of every delivery against its announced count, plus its width."""
    ws = _ws(spark, root)
    return libsvm.reconcile(ws.table("svm_files"), ws.table("svm_lines"))


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """File names delivered more than once and whether the deliveries are identical."""
    ws = _ws(spark, root)
    return libsvm.redelivered(ws.table("svm_files"), ws.table("svm_lines"))
