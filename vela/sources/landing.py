"""The curated vectors of landed LIBSVM files, kept from run to run.

A store is a folder with the tables ``curated``, ``quarantine`` and ``log``, each with one
part a run. A run parses only deliveries that the log doesn't hold yet, or whose lines have
grown since, and writes its part of the log last: what a stopped run has left is never read,
and the next run loads those deliveries anew. Nothing is deleted; readers take each file name's
latest delivery from the latest run that loaded it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vela.session import complete_outputs
from vela.sources import libsvm

LOG = "file_id long, n_lines long, run string"
CURATED = "file_name string, line_no int, file_id long, label double, size int, indices array<int>, vals array<double>, run string, dataset_id int"
QUARANTINE = "file_id long, line_no int, line string, run string"


def _log(spark: SparkSession, store: str) -> DataFrame:
    runs = complete_outputs(spark, f"{store}/log/run=*")
    if not runs:
        return spark.createDataFrame([], LOG)
    return spark.read.schema(LOG).option("basePath", f"{store}/log").parquet(*runs)


def load(files: DataFrame, lines: DataFrame, store: str) -> str | None:
    """Parse the deliveries that are new to the store; the name of the run, or None if there are none."""
    spark = files.sparkSession
    sizes = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    new = libsvm.latest_deliveries(files).select("file_id").join(sizes, "file_id").join(_log(spark, store), ["file_id", "n_lines"], "left_anti")
    new = new.checkpoint()
    if new.isEmpty():
        return None
    run = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    only = lines.join(new, "file_id", "left_semi")
    libsvm.ingest_staged(files, only).write.parquet(f"{store}/staged/run={run}")
    curated, quarantine = libsvm.ingest_from_staged(spark.read.parquet(f"{store}/staged/run={run}"))
    curated.write.partitionBy("dataset_id").parquet(f"{store}/curated/run={run}")
    quarantine.write.parquet(f"{store}/quarantine/run={run}")
    new.write.parquet(f"{store}/log/run={run}")
    return run


def runs(spark: SparkSession, store: str) -> list[str]:
    """Names of the finished runs."""
    return [path.rsplit("run=", 1)[1] for path in complete_outputs(spark, f"{store}/log/run=*")]


def current(rows: DataFrame, files: DataFrame, store: str) -> DataFrame:
    """Of rows with ``run`` and ``file_id``, those of the latest deliveries, each from its latest run."""
    latest = _log(files.sparkSession, store).groupBy("file_id").agg(F.max("run").alias("run"))
    return rows.join(latest.join(libsvm.latest_deliveries(files), "file_id", "left_semi"), ["file_id", "run"], "left_semi")


def curated(files: DataFrame, store: str) -> DataFrame:
    """The vectors of good lines."""
    return current(files.sparkSession.read.schema(CURATED).parquet(f"{store}/curated"), files, store)


def quarantine(files: DataFrame, store: str) -> DataFrame:
    """The bad lines, with ``file_id``, ``line_no`` and their text."""
    return current(files.sparkSession.read.schema(QUARANTINE).parquet(f"{store}/quarantine"), files, store)
