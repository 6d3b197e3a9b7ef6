"""The six modelling jobs on a caller's own labelled vectors, with the caller's own settings.

    vectors = LabelledVectors.from_libsvm(spark, "s3a://bucket/letters/*.txt")
    report = vectors.run("tree", max_depth=8)
    report.value                 # test error
    report.model.transform(...)  # the fitted MLlib model
    vectors.rejected().show()    # what doesn't fit, and why

A data set is checked, split and stored once; every job then reads only what it needs.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vela.functions import libsvm
from vela.functions.labels import normalised_label
from vela.functions.split import DEFAULT_SEED, TRAIN_SHARE, part_of
from vela.functions.validation import invalid_reason
from vela.functions.vectors import normalise, read_vectors, stored_vector
from vela.operators import bayes, cluster, topics, trees
from vela.plans.workspace import NUMERICAL
from vela.session import fresh_dir

log = logging.getLogger(__name__)
MEASURES = {
    "tree": "test_error",
    "forest": "test_error",
    "bayes": "test_error",
    "kmeans": "silhouette",
    "gmm": "log_likelihood",
    "lda": "log_perplexity",
}
KINDS = {"count": ["tree", "forest", "bayes", "kmeans", "lda"], "real": ["tree", "forest", "kmeans", "gmm"]}


@dataclass
class Report:
    """A job's row counts, its quality measure (None where it is undefined), and the model."""

    job: str
    n_rows: int
    n_train: int
    n_test: int
    measure: str
    value: float | None
    model: Any


class LabelledVectors:
    """One data set of labelled sparse vectors, on which all jobs share a split."""

    def __init__(self, rows: DataFrame, n_features: int | None = None, kind: str = "real", seed: int = DEFAULT_SEED, train_share: float = TRAIN_SHARE):
        """``rows``: label, indices (from 0) and vals; all other columns identify a row.

        The row's identity and the seed alone decide whether it is in train. Without
        ``n_features`` the largest index gives the width. Vectors that are no vectors of this
        width, or hold negative values where ``kind`` is 'count', are set aside.
        """
        spark = rows.sparkSession
        key = [c for c in rows.columns if c not in ("label", "indices", "vals", "reason")]
        if not key:
            raise ValueError("rows need a column that identifies them, beside label, indices and vals")
        if n_features is None:
            n_features = (rows.agg(F.max(F.array_max("indices"))).first()[0] or 0) + 1
        unread = F.col("reason") if "reason" in rows.columns else F.lit(None).cast("string")
        named = rows.select(F.struct(*key).alias("row"), F.concat_ws(":", *[F.col(c).cast("string") for c in key]).alias("name"), normalised_label(), "indices", "vals", unread.alias("unread"))
        checked = named.withColumns({"size": F.lit(n_features).cast("int"), "kind": F.lit(kind)})
        reason = F.coalesce("unread", F.when(F.col("indices").isNull() | F.col("vals").isNull(), "no_vector"), invalid_reason())
        checked = checked.withColumn("reason", reason)
        good = F.col("reason").isNull()
        path = fresh_dir(spark, "labelled-vectors")
        normalise(checked.withColumns({c: F.when(good, F.col(c)) for c in ("indices", "vals")})).select(
            F.when(~good, F.col("row")).alias("row"),
            "reason",
            "label",
            part_of("name", seed, train_share).alias("part"),
            F.when(good, stored_vector("size")).alias("features"),
        ).write.parquet(path)
        self.spark, self.kind, self.n_features, self.seed = spark, kind, n_features, seed
        self.stored = read_vectors(spark, path)

    @classmethod
    def from_libsvm(cls, spark: SparkSession, path: str | list[str], n_features: int | None = None, **settings) -> LabelledVectors:
        """Read LIBSVM text at any path that Spark reads: a file, a folder, a pattern or a list of them.

        Blank lines and comments are skipped; other lines that don't parse are set aside with
        the rest. Lines have no numbers here, so a file's equal lines are in the same part.
        """
        lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"), F.lit(n_features).cast("int").alias("num_features"))
        parsed = libsvm.parse(lines).where("status != 'skipped'")
        unread = F.when(F.col("status") == "bad", "unreadable_line")
        return cls(parsed.select("file_name", "line", "label", "indices", "vals", unread.alias("reason")), n_features, **settings)

    def rejected(self) -> DataFrame:
        """Rows that no job uses: the columns that identify them, and the first reason."""
        return self.stored.where(F.col("reason").isNotNull()).select("row.*", "reason")

    def rows(self, part: str | None = None) -> DataFrame:
        """label, part and features (an MLlib vector) of the rows that jobs use."""
        found = self.stored.where(F.col("reason").isNull()).select("label", "part", "features")
        return found if part is None else found.where(F.col("part") == part)

    @cached_property
    def counts(self) -> dict[str, int]:
        return {r.part: r["count"] for r in self.rows().groupBy("part").count().collect()}

    def run(self, job: str, **settings) -> Report:
        """Fit one job's model on train and report its measure.

        ``job`` and its settings, by default those of the jobs over the catalogue:

        * ``tree``: max_depth, max_bins, seed
        * ``forest``: num_trees, max_depth, max_bins, seed
        * ``bayes``: smoothing
        * ``kmeans``: k, seed, max_iter, tol
        * ``gmm``: k, seed, max_iter, tol
        * ``lda``: k, max_iter, seed

        The measure is undefined without train rows, where nothing can be measured, and for
        data that the solver can't fit.
        """
        n_train, n_test = self.counts.get("train", 0), self.counts.get("test", 0)
        model = value = None
        if n_train:
            try:
                model, value = getattr(self, f"_{job}")(**settings)
            except Exception as error:
                if not NUMERICAL.search(str(error)) and "not finite" not in str(error):
                    raise
                log.warning("%s can't be fitted: %s", job, str(error)[:500])
        value = None if value is None or not math.isfinite(value) else float(value)
        return Report(job, n_train + n_test, n_train, n_test, MEASURES[job], value, model)

    # ------------------------------------------------------------------ classifiers
    @cached_property
    def classes(self):
        """The labels by index, most frequent first, as a fitted StringIndexer; None without labels."""
        labelled = self.rows().where("label IS NOT NULL")
        if labelled.isEmpty():
            return None
        return StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc").fit(labelled)

    def _labelled(self, part: str) -> DataFrame:
        return self.classes.transform(self.rows(part).where("label IS NOT NULL"))

    def _classify(self, fit, score) -> tuple[Any, float | None]:
        if self.classes is None or (train := self._labelled("train")).isEmpty():
            return None, None
        model = fit(train)
        wrong = score(model, self._labelled("test"), ["label_index"]).select((F.col("prediction") != F.col("label_index")).cast("int").alias("wrong"))
        return model, wrong.agg(F.avg("wrong")).first()[0]

    def _tree(self, **settings):
        return self._classify(lambda train: trees.fit_tree(train, **settings), trees.predictions)

    def _forest(self, **settings):
        return self._classify(lambda train: trees.fit_forest(train, **settings), trees.predictions)

    def _bayes(self, **settings):
        def score(model, rows, keep):
            present = sorted(int(r.label_index) for r in self._labelled("train").select("label_index").distinct().collect())
            return bayes.predictions(model, present, rows, keep)

        return self._classify(lambda train: bayes.fit_model(train, **settings), score)

    # ------------------------------------------------------------------ clusters and topics
    def _kmeans(self, **settings):
        model = cluster.fit_kmeans(self.rows("train"), **settings)
        found = model.transform(self.rows("test"))
        if found.select("prediction").distinct().limit(2).count() < 2:
            return model, None
        return model, ClusteringEvaluator().evaluate(found)

    def _gmm(self, **settings):
        return cluster.fit_gmm(self.rows("train"), **settings)

    def _lda(self, **settings):
        train = self.rows("train").cache()  # every round samples it
        try:
            return (model := topics.fit_lda(train, **settings)), topics.log_perplexity(model, self.rows())
        finally:
            train.unpersist()
