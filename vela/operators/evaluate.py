"""Quality measures over scored rows, as grouped aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vela.operators.running import running_totals


def accuracy(preds: DataFrame) -> DataFrame:
    """Per data set and model: n_test, n_correct, accuracy."""
    return preds.groupBy("dataset_id", "model").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(F.col("prediction") == F.col("label_index"), 1)).alias("n_correct"),
    ).select("dataset_id", "model", "n_test", "n_correct", (F.col("n_correct") / F.col("n_test")).alias("accuracy"))


def test_error(preds: DataFrame) -> DataFrame:
    return accuracy(preds).select(
        "dataset_id", "model", "n_test", ((F.col("n_test") - F.col("n_correct")) / F.col("n_test")).alias("test_error")
    )


def confusion_matrix(preds: DataFrame) -> DataFrame:
    """Occupied cells of (true class, predicted class) per data set and model."""
    return preds.groupBy("dataset_id", "model", "label_index", "prediction").agg(F.count(F.lit(1)).alias("n"))


def class_metrics(confusion: DataFrame) -> DataFrame:
    """Per class precision, recall and F1; ratios with a zero denominator are 0."""
    support = confusion.groupBy("dataset_id", "model", "label_index").agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("label_index") == F.col("prediction"), F.col("n"))).alias("tp")
    )
    predicted = confusion.groupBy("dataset_id", "model", F.col("prediction").alias("label_index")).agg(
        F.sum("n").alias("n_pred")
    )
    both = support.join(predicted, ["dataset_id", "model", "label_index"], "full")
    zero = F.lit(0).cast("bigint")
    tp = F.coalesce("tp", zero)
    sup = F.coalesce("support", zero)
    npred = F.coalesce("n_pred", zero)
    precision = F.when(npred > 0, tp / npred).otherwise(F.lit(0.0))
    recall = F.when(sup > 0, tp / sup).otherwise(F.lit(0.0))
    out = both.select(
        "dataset_id",
        "model",
        F.col("label_index").cast("int").alias("label_index"),
        sup.alias("support"),
        tp.alias("tp"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    return out.withColumn(
        "f1",
        F.when(
            (F.col("precision") + F.col("recall")) > 0,
            2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
        ).otherwise(F.lit(0.0)),
    )


def roc_auc(scored: DataFrame, group: list[str]) -> DataFrame:
    """Per group the share of (positive, negative) pairs in which the positive scores higher; a tie counts half.

    ``scored``: the group's columns, ``positive`` and ``score``. Equal scores are counted first,
    and each then meets the number of negatives below it, so no pair is formed and no task
    holds a whole group. Columns: group, n_positive, n_negative, auc (null without both).
    """
    counts = scored.groupBy(*group, "score").agg(F.count_if("positive").alias("p"), F.count_if(~F.col("positive")).alias("n"))
    ranked = running_totals(counts, group, ["score"], {"p": "p", "n": "n"})
    won = F.sum(F.col("p") * (F.col("n_before") + F.col("n") / 2))
    sums = ranked.groupBy(*group).agg(F.max("p_total").alias("n_positive"), F.max("n_total").alias("n_negative"), won.alias("won"))
    pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    return sums.select(*group, "n_positive", "n_negative", F.when(pairs > 0, F.col("won") / pairs).alias("auc"))
