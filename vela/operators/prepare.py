"""Preparation of the curated examples table.

Every job works on *usable* examples: one row per distinct ``example_id`` (exact copies
collapse), vector valid under :mod:`vela.functions.validation`, entries normalised to
ascending indices with zero values removed. Each usable example carries its keyed
train/test part and, when labelled, its class index from the data set's label
dictionary (most frequent label first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vela.functions.labels import label_text, normalised_label
from vela.functions.split import DEFAULT_SEED, part_of
from vela.functions.validation import invalid_reason
from vela.functions.vectors import normalise


def distinct_examples(examples: DataFrame) -> DataFrame:
    """One row per example_id. Rows sharing an example_id are exact copies."""
    return examples.dropDuplicates(["example_id"])


def checked_examples(examples: DataFrame, datasets: DataFrame) -> DataFrame:
    """Distinct examples with their data set's kind and the first broken rule (or null)."""
    catalog = F.broadcast(datasets.select("dataset_id", "kind", "n_features"))  # one row per data set
    return (
        distinct_examples(examples)
        .join(catalog, "dataset_id", "left")
        .withColumn("reason", invalid_reason("kind"))
    )


def invalid_examples(examples: DataFrame, datasets: DataFrame) -> DataFrame:
    """Quarantine list: every distinct example whose vector breaks a rule, with the first reason."""
    return (
        checked_examples(examples, datasets)
        .where(F.col("reason").isNotNull())
        .select("example_id", "dataset_id", "reason")
    )


def usable_examples(examples: DataFrame, datasets: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Usable examples, normalised, with their keyed train/test part.

    Columns: example_id, dataset_id, kind, n_features, label, size, indices, vals, part.
    """
    checked = checked_examples(examples, datasets).where(F.col("reason").isNull())
    return normalise(checked).select(
        "example_id",
        "dataset_id",
        "kind",
        "n_features",
        normalised_label("label"),
        "size",
        "indices",
        "vals",
        part_of("example_id", seed).alias("part"),
    )


def label_index_fit(usable: DataFrame) -> DataFrame:
    """Per data set label dictionary over labelled usable rows, before any split.

    Index 0 is the most frequent label; ties go by the label's text form in code-point
    order (so 10.0 precedes 2.0). Columns: dataset_id, label, n, label_index.
    """
    counts = usable.where(F.col("label").isNotNull()).groupBy("dataset_id", "label").count()
    order = Window.partitionBy("dataset_id").orderBy(F.col("count").desc(), label_text("label").asc())
    return counts.select(
        "dataset_id",
        "label",
        F.col("count").alias("n"),
        (F.row_number().over(order) - 1).cast("int").alias("label_index"),
    )


def label_index_apply(usable: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Labelled usable rows with their class index; unlabelled rows are left out."""
    return usable.join(dictionary.select("dataset_id", "label", "label_index"), ["dataset_id", "label"], "inner")


def label_decode(dictionary: DataFrame, label_names: DataFrame) -> DataFrame:
    """Map each class index back to its label and readable class name (null when unnamed)."""
    names = label_names.select("dataset_id", normalised_label("label"), "label_name").dropDuplicates(
        ["dataset_id", "label"]
    )
    return dictionary.join(names, ["dataset_id", "label"], "left").select(
        "dataset_id", "label_index", "label", "label_name"
    )


def split_counts(usable: DataFrame) -> DataFrame:
    """Rows of each data set in train and in test, in one aggregation pass."""
    return usable.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("part") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("part") == "test", 1)).alias("n_test"),
    )


def top_rows_per_group(df: DataFrame, group: list[str], order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered from 1.

    Spark plans the window filter as a per-partition group limit before the shuffle,
    so each task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def preview_rows(usable: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` usable examples with the smallest example_id per data set."""
    return top_rows_per_group(usable, ["dataset_id"], [F.col("example_id").asc()], n).select(
        "dataset_id", "rank", "example_id", "label", "indices", "vals"
    )


def split_class_coverage(usable: DataFrame, dictionary: DataFrame) -> DataFrame:
    """How the split divides each class; flags classes missing from train or test."""
    per_class = (
        usable.where(F.col("label").isNotNull())
        .groupBy("dataset_id", "label")
        .agg(
            F.count(F.when(F.col("part") == "train", 1)).alias("n_train"),
            F.count(F.when(F.col("part") == "test", 1)).alias("n_test"),
        )
    )
    return per_class.join(dictionary.select("dataset_id", "label", "label_index"), ["dataset_id", "label"]).select(
        "dataset_id",
        "label",
        "label_index",
        "n_train",
        "n_test",
        F.when(F.col("n_train") == 0, F.lit("train"))
        .when(F.col("n_test") == 0, F.lit("test"))
        .alias("missing"),
    )
