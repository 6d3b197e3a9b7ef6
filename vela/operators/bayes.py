"""Multinomial Naive Bayes as DataFrame aggregations.

Training has a closed form, so it is one distributed aggregation over all data sets
at once (partial sums per partition, then a shuffle of the small
(data set, class, feature) keys):

    log_prior_c   = ln((n_c + 1) / (N + C))           C = classes present in train
    log_theta_cj  = ln((S_cj + 1) / (S_c + d))        d = the data set's n_features

Scoring adds ``log_prior_c + sum(value * log_theta_cj)`` over a row's non-zero
entries. The per-data-set parameter block (classes x features, bounded by the
catalogue's n_classes * n_features) travels with the tasks, and rows are scored batch by
batch with a sparse-dense matrix product, with no shuffle.
Predictions are class indices of the data set's dictionary, so a class missing from
train never shifts the others.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vela.functions import blocks

SMOOTHING = 1.0


def reject_negative(train: DataFrame) -> DataFrame:
    """Fail fast on negative or non-finite counts, which multinomial NB cannot use."""
    bad = train.where(F.expr("exists(vals, v -> v < 0D OR isnan(v) OR abs(v) = double('infinity'))"))
    if bad.limit(1).count() > 0:
        raise ValueError("Naive Bayes needs non-negative finite counts; quarantine invalid examples first")
    return train


def fit(train: DataFrame, catalog: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Model table: dataset_id, label_index, feature_index, log_prior, log_theta.

    ``train``: labelled usable training rows (dataset_id, label_index, indices, vals).
    ``catalog``: dataset_id, n_features for the data sets to fit.
    """
    lam = float(smoothing)
    catalog = F.broadcast(catalog.select("dataset_id", "n_features"))  # one row per data set
    train = train.select("dataset_id", "label_index", "indices", "vals").join(catalog, "dataset_id")
    entries = train.select(
        "dataset_id", "label_index", F.explode(F.arrays_zip("indices", "vals")).alias("e")
    ).select("dataset_id", "label_index", F.col("e.indices").alias("feature_index"), F.col("e.vals").alias("v"))
    sums = entries.groupBy("dataset_id", "label_index", "feature_index").agg(F.sum("v").alias("s"))
    classes = train.groupBy("dataset_id", "label_index", "n_features").agg(F.count(F.lit(1)).alias("n_c"))
    per_ds = Window.partitionBy("dataset_id")
    classes = classes.select(
        "*",
        F.sum("n_c").over(per_ds).alias("n_total"),
        F.count(F.lit(1)).over(per_ds).alias("n_classes"),
    )
    totals = sums.groupBy("dataset_id", "label_index").agg(F.sum("s").alias("s_c"))
    grid = classes.select(
        "dataset_id",
        "label_index",
        "n_features",
        F.log((F.col("n_c") + lam) / (F.col("n_total") + F.col("n_classes") * lam)).alias("log_prior"),
        F.explode(F.sequence(F.lit(0), F.col("n_features") - 1)).alias("feature_index"),
    )
    return (
        grid.join(totals, ["dataset_id", "label_index"], "left")
        .join(sums, ["dataset_id", "label_index", "feature_index"], "left")
        .select(
            F.col("dataset_id").cast("int"),
            F.col("label_index").cast("int"),
            F.col("feature_index").cast("int"),
            "log_prior",
            F.log(
                (F.coalesce(F.col("s"), F.lit(0.0)) + lam)
                / (F.coalesce(F.col("s_c"), F.lit(0.0)) + F.col("n_features") * lam)
            ).alias("log_theta"),
        )
    )


def fit_model(train: DataFrame, smoothing: float = SMOOTHING):
    """The same model as an MLlib one, of one data set's rows with ``label_index`` and ``features``.

    It numbers the classes that occur in train, in ascending order.
    """
    return NaiveBayes(featuresCol="features", labelCol="label_index", modelType="multinomial", smoothing=smoothing).fit(train)


def predictions(model, classes: list[int], rows: DataFrame, keep: list[str]) -> DataFrame:
    """Class index with the highest posterior (ties to the lowest), its probability, and all log scores by class.

    ``classes`` are the class indices that occur in train, ascending.
    """
    place = F.col("prediction").cast("int")
    index = F.get(F.lit(classes).cast("array<int>"), place)
    scored = model.transform(rows)
    return scored.select(*keep, index.alias("prediction"), vector_to_array("probability")[place].alias("confidence"), vector_to_array("rawPrediction").alias("scores"))


def predict(rows: DataFrame, model: DataFrame, keep: list[str]) -> DataFrame:
    """Score rows (dataset_id, indices, vals, ...) of any data sets with the model table.

    Returns ``keep`` columns plus prediction (highest posterior, ties to the lowest class
    index) and probability (its softmax share); rows of data sets without a model are left out.
    The parameters come to the driver: classes x features of each data set.
    """
    table = model.toPandas().sort_values(["dataset_id", "label_index", "feature_index"])
    models = {}
    for i, of_one in table.groupby("dataset_id"):
        classes, first = np.unique(of_one.label_index, return_index=True)
        theta = of_one.log_theta.to_numpy().reshape(len(classes), -1)
        models[int(i)] = classes.astype(np.int32), of_one.log_prior.to_numpy()[first], theta.T.copy()

    def classify(model, sparse, _):
        classes, priors, theta = model
        scores = sparse.times(theta) + priors
        return [classes[scores.argmax(axis=1)], 1.0 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)]

    return blocks.score(rows, keep, models, "prediction int, probability double", classify)
