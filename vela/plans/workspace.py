"""Workspace: prepared tables and fitted models shared by the jobs over one input folder.

The examples table is read, de-duplicated, validated, normalised and split once; the
result is written to the shared work folder partitioned by ``dataset_id`` so that

* every later job (and a restart) reuses the same split without recomputing it, and
* a per-data-set model fit reads only its own partition (partition pruning).

Models are fitted per data set (the catalogue is small: one row per data set) on
that data set's rows, concurrently from a thread pool so a cluster is kept busy, and
kept in memory for scoring.
"""

from __future__ import annotations

import hashlib
import logging
import math
import re
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import Any, Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vela.functions.split import DEFAULT_SEED
from vela.functions.vectors import compact, read_vectors, stored_vector
from vela.operators import prepare
from vela.session import complete_outputs, input_version, read_table, work_dir

# Layout of a model-fitting input. The input of every fit is hash partitioned on
# example_id into max(MIN_FIT_PARTITIONS, ceil(rows / ROWS_PER_FIT_PARTITION))
# partitions and sorted within them. Trees expand every row to the full width, so their
# partitions hold CELLS_PER_TREE_PARTITION cells at most, however wide the rows are. All these
# numbers are constants, so the layout (and with it seeded sampling inside MLlib) depends on
# the data alone, never on how the input arrived or on the cluster's size.
ROWS_PER_FIT_PARTITION = 200_000
CELLS_PER_TREE_PARTITION = 64_000_000
MIN_FIT_PARTITIONS = 8
FIT_THREADS = 6
# Prepared tables are small for the work that models do on them. Spark divides a file between
# tasks by its row groups, so these are kept small enough for every core to get some.
ROW_GROUP_BYTES = 8 << 20
# Tables that prepared data and models derive from.
INPUTS = ["examples", "datasets"]
# Errors of the solvers on data that they can't fit, reported for each data set.
NUMERICAL = re.compile("MatrixNotSymmetric|MatrixSingular|NotConverged|did not converge|not positive definite|DPPTRF|dpptrf")


log = logging.getLogger(__name__)


class FitFailed(Exception):
    """A model could not be fitted for one data set."""


class Workspace:
    _cache: dict[tuple, "Workspace"] = {}
    _lock = threading.Lock()

    def __init__(self, spark: SparkSession, root: str, seed: int = DEFAULT_SEED, version: str | None = None):
        self.version = version or input_version(spark, root, INPUTS)
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        self._memo: dict[Any, Any] = {}
        self._memo_lock = threading.RLock()

    @classmethod
    def of(cls, spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> "Workspace":
        version = input_version(spark, root, INPUTS)
        key = (spark.sparkContext.applicationId, id(spark), root.rstrip("/"), seed, version)
        with cls._lock:
            ws = cls._cache.get(key)
            if ws is None:
                ws = cls._cache[key] = Workspace(spark, root, seed, version)
            return ws

    # ------------------------------------------------------------------ helpers
    def memo(self, key: Any, build: Callable[[], Any]) -> Any:
        with self._memo_lock:
            if key in self._memo:
                return self._memo[key]
            lock = self._memo.setdefault(("lock", key), threading.Lock())
        with lock:
            with self._memo_lock:
                if key in self._memo:
                    return self._memo[key]
            value = build()
            with self._memo_lock:
                self._memo[key] = value
            return value

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def catalog(self) -> list[dict]:
        """The data set catalogue (one small row per data set)."""
        return self.memo(
            "catalog",
            lambda: [r.asDict() for r in self.table("datasets").orderBy("dataset_id").collect()],
        )

    def datasets(self, kind: str | None = None) -> list[dict]:
        return [d for d in self.catalog() if kind is None or d["kind"] == kind]

    def _digest(self) -> str:
        return hashlib.sha1(f"{self.root}|{self.seed}|{self.version}".encode()).hexdigest()[:16]

    def saved(self, name: str, build: Callable[[], DataFrame], partition_by: str | None = None) -> DataFrame:
        """Write ``build()`` once under the work folder and read it back.

        A complete earlier write of the same input files and seed is reused, so restarts
        see exactly the same rows, and input that has changed is prepared anew. An
        interrupted write is never read; the next run writes once more, beside it.
        """

        def run() -> DataFrame:
            path = f"{work_dir(self.spark)}/vela-{name}-{self._digest()}"
            if written := self.written(name):
                return self.spark.read.parquet(written)
            path = f"{path}-{uuid.uuid4().hex[:12]}"
            writer = build().write.mode("errorifexists").option("parquet.block.size", ROW_GROUP_BYTES)
            if partition_by:
                writer = writer.partitionBy(partition_by)
            writer.parquet(path)
            return self.spark.read.parquet(path)

        return self.memo(("persist", name), run)

    def written(self, name: str) -> str | None:
        """The folder with the finished table ``name`` for the present input, if there is one."""
        found = complete_outputs(self.spark, f"{work_dir(self.spark)}/vela-{name}-{self._digest()}-*")
        return found[0] if found else None

    # ------------------------------------------------------------------ prepared tables
    def usable(self) -> DataFrame:
        """Usable examples with their part, persisted and partitioned by dataset_id."""
        return self.saved(
            "usable",
            lambda: prepare.usable_examples(self.table("examples"), self.table("datasets"), self.seed),
            partition_by="dataset_id",
        )

    def dictionary(self) -> DataFrame:
        """Label dictionary per data set (label_index_fit), persisted."""
        return self.saved("labels", lambda: prepare.label_index_fit(self.usable()).coalesce(1))

    def labelled(self) -> DataFrame:
        """Labelled usable rows with their class index."""
        return prepare.label_index_apply(self.usable(), self.dictionary())

    def counts(self) -> dict[int, dict]:
        """Per data set usable, train and test counts (a handful of rows)."""

        def build():
            rows = prepare.split_counts(self.usable()).collect()
            return {r.dataset_id: r.asDict() for r in rows}

        return self.memo("counts", build)

    def num_classes(self) -> dict[int, int]:
        def build():
            rows = self.dictionary().groupBy("dataset_id").count().collect()
            return {r.dataset_id: int(r["count"]) for r in rows}

        return self.memo("num_classes", build)

    def fit_frame(self, dataset_id: int, part: str | None = "train", labelled: bool = False) -> DataFrame:
        """One data set's rows as MLlib input: example_id, [label_index], features.

        The rows are hash partitioned on example_id and sorted within partitions, so
        seeded sampling inside MLlib does not depend on how the input arrived. Each
        MLlib fit caches its own input for its passes and releases it afterwards, so
        no frame stays pinned in executor memory for the life of the session.
        """
        key = ("fit_frame", dataset_id, part, labelled)
        return self.memo(key, lambda: self._fit_frame(dataset_id, part, labelled))

    def _fit_frame(self, dataset_id: int, part: str | None, labelled: bool) -> DataFrame:
        rows = self.vectors(dataset_id, part)
        if labelled:
            # Nominal metadata tells MLlib the class count, so 100+ classes train.
            classes = max(1, self.num_classes().get(dataset_id, 1))
            meta = {"ml_attr": {"type": "nominal", "num_vals": classes}}
            rows = rows.where("label_index IS NOT NULL").withColumn("label_index", F.col("label_index").cast("double").alias("label_index", metadata=meta))
        parts = max(MIN_FIT_PARTITIONS, math.ceil(self.counts().get(dataset_id, {}).get("n_rows", 0) / ROWS_PER_FIT_PARTITION))
        if labelled:
            parts = max(parts, self.tree_partitions(dataset_id))
        rows = rows.repartition(parts, "example_id").sortWithinPartitions("example_id")
        return compact(rows, self._width(dataset_id))

    def _width(self, dataset_id: int) -> int:
        return next(int(d["n_features"]) for d in self.catalog() if d["dataset_id"] == dataset_id)

    def tree_partitions(self, dataset_id: int) -> int:
        """How many partitions hold a data set's rows when trees have expanded them to the full width."""
        n = self.counts().get(dataset_id, {}).get("n_rows", 0)
        return math.ceil(n * self._width(dataset_id) / CELLS_PER_TREE_PARTITION)

    def vectors(self, dataset_id: int, part: str | None = None) -> DataFrame:
        """One data set's usable rows as MLlib vectors, read as they are stored: nothing is shuffled or expanded.

        Columns: example_id, label, label_index (null without a label), part, features, dataset_id.
        """

        def build():
            classes = self.dictionary().select("dataset_id", "label", "label_index")
            rows = self.usable().join(classes, ["dataset_id", "label"], "left")
            return rows.select("example_id", "label", "label_index", "part", stored_vector("n_features").alias("features"), "dataset_id")

        self.saved("vectors", build, partition_by="dataset_id")
        rows = self.memo("vectors", lambda: read_vectors(self.spark, self.written("vectors"))).where(F.col("dataset_id") == dataset_id)
        return rows if part is None else rows.where(F.col("part") == part)

    def train_classes(self) -> dict[int, list[int]]:
        """Per data set the class indices that occur in train, ascending."""

        def build():
            rows = self.labelled().where("part = 'train'").select("dataset_id", "label_index").distinct().collect()
            return {ds: sorted(r.label_index for r in rows if r.dataset_id == ds) for ds in {r.dataset_id for r in rows}}

        return self.memo("train_classes", build)

    # ------------------------------------------------------------------ models
    def kept_model(self, name: str, fit: Callable[[], Any], load: Callable[[str], Any]) -> tuple[Any, str]:
        """The model saved under this name for the present input, or else a new one, which is saved; and its folder.

        A save that a stop has interrupted lacks the model's data, which come last, and is not used.
        """
        pattern = f"{work_dir(self.spark)}/vela-{name}-{self._digest()}"
        if found := complete_outputs(self.spark, f"{pattern}-*/data"):
            path = found[0].removesuffix("/data")
            return load(path), path
        path = f"{pattern}-{uuid.uuid4().hex[:12]}"
        model = fit()
        model.write().save(path)
        return model, path

    def fit_all(self, kind: str, datasets: list[dict], fit: Callable[[dict], Any]) -> dict[int, Any]:
        """Fit one model per data set concurrently; failures are kept as FitFailed."""

        def build():
            def one(ds):
                try:
                    return ds["dataset_id"], fit(ds)
                except Exception as exc:
                    if not NUMERICAL.search(str(exc)):
                        raise  # a lost executor or a fault in the code is no property of the data
                    log.warning("%s fit failed for data set %s: %s", kind, ds["dataset_id"], str(exc)[:500])
                    return ds["dataset_id"], FitFailed(f"{kind} fit failed for data set {ds['dataset_id']}: {exc}")

            with ThreadPoolExecutor(max_workers=FIT_THREADS) as pool:
                return dict(pool.map(one, datasets))

        return self.memo(("models", kind), build)
