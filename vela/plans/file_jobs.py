"""Jobs on landed LIBSVM files: modelling them as they are, and scoring them with saved classifiers."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vela.functions.validation import invalid_reason
from vela.functions.vectors import read_vectors, stored_vector
from vela.plans import queries as q
from vela.plans.vector_jobs import KINDS, LabelledVectors
from vela.plans.workspace import FIT_THREADS, Workspace
from vela.session import complete_outputs, fresh_dir, work_dir
from vela.sources import landing

SCORES = "file_name string, line_no int, file_id long, dataset_id int, model string, prediction double, confidence double, run string"


def libsvm_file_jobs(spark: SparkSession, root: str, settings: dict[str, dict] | None = None) -> DataFrame:
    """All six jobs on the landed files of each data set, with each job's counts and quality measure.

    ``settings`` gives a job's parameters by its name, such as ``{"kmeans": {"k": 50}}``. Labels
    count as written. Lines that don't fit their data set are set aside.
    """
    ws = Workspace.of(spark, root)
    landed = landing.curated(*q.load_landed(spark, root)).select("file_name", "line_no", "dataset_id", "label", "indices", "vals").checkpoint()

    def model(dataset: dict) -> list[tuple]:
        rows = landed.where(F.col("dataset_id") == dataset["dataset_id"]).drop("dataset_id")
        vectors = LabelledVectors(rows, int(dataset["n_features"]), dataset["kind"])
        if not vectors.counts:
            return []
        reports = [vectors.run(job, **(settings or {}).get(job, {})) for job in KINDS[dataset["kind"]]]
        return [(dataset["dataset_id"], r.job, r.n_rows, r.n_train, r.n_test, r.measure, r.value) for r in reports]

    with ThreadPoolExecutor(FIT_THREADS) as pool:
        found = [row for rows in pool.map(model, ws.datasets()) for row in rows]
    return spark.createDataFrame(found, "dataset_id int, job string, n_rows bigint, n_train bigint, n_test bigint, measure string, value double")


def _score_run(ws: Workspace, store: str, run: str, out: str) -> None:
    """Score what one run has loaded; lines that the models can't take go to ``rejected``."""
    spark = ws.spark
    rows = spark.read.schema(landing.CURATED).parquet(f"{store}/curated").where(F.col("run") == run).drop("size")
    catalogue = ws.table("datasets").select("dataset_id", "kind", F.col("n_features").alias("size"))
    rows = rows.join(F.broadcast(catalogue), "dataset_id").withColumn("reason", invalid_reason())  # one row a data set
    attempt = uuid.uuid4().hex[:12]
    names = ["file_name", "line_no", "file_id", "dataset_id"]
    rows.where("reason IS NOT NULL").select(*names, "reason").write.parquet(f"{out}/rejected/run={run}/attempt={attempt}")
    path = fresh_dir(spark, "file-vectors")
    rows.where("reason IS NULL").select(*names, stored_vector("size").alias("features")).write.parquet(path)
    vectors, parts = read_vectors(spark, path), []
    for kind in q.FAMILIES:
        for ds in sorted(q.saved_classifiers(ws, kind)):
            scored = q.score_classifier(ws, kind, ds, vectors.where(F.col("dataset_id") == ds), names)
            parts.append(scored.select(*names, F.lit(kind).alias("model"), F.col("prediction").alias("label_index"), "confidence"))
    classes = ws.dictionary().select("dataset_id", "label_index", F.col("label").alias("prediction"))
    scores = q._union(parts, "file_name string, line_no int, file_id long, dataset_id int, model string, label_index int, confidence double", spark)
    scores = scores.join(classes, ["dataset_id", "label_index"])
    scores.select(*names, "model", "prediction", "confidence").write.parquet(f"{out}/scores/run={run}/attempt={attempt}")


def file_score_job(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line scored by the saved classifiers of its data set: the label and its probability.

    Models that an earlier session has saved are loaded, not fitted; only where there are none
    for the present examples are they trained first. A run scores only what has landed since the
    last one. Scores are kept in the work folder beside those of earlier deliveries, and a file
    name's latest delivery is what counts.
    """
    ws = Workspace.of(spark, root)
    files, store = q.load_landed(spark, root)
    out = f"{work_dir(spark)}/vela-file-scores-{ws._digest()}"
    finished = complete_outputs(spark, f"{out}/scores/run=*/attempt=*")
    for run in landing.runs(spark, store):
        if not any(f"/run={run}/" in path for path in finished):
            _score_run(ws, store, run, out)
    finished = complete_outputs(spark, f"{out}/scores/run=*/attempt=*")
    if not finished:
        return spark.createDataFrame([], SCORES).drop("file_id", "run")
    once = {path.rsplit("/attempt=", 1)[0]: path for path in finished}  # two sessions may have scored a run at once
    scores = spark.read.schema(SCORES).option("basePath", f"{out}/scores").parquet(*once.values())
    return landing.current(scores, files, store).select("file_name", "line_no", "dataset_id", "model", "prediction", "confidence")
