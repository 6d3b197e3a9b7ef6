"""Session helpers: where intermediate tables live and how tables are read."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for persisted intermediate tables and saved models.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir`` or the one set on
    the SparkContext). The library never picks a machine-local folder on its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir (or "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the work folder for one run's output."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def complete_outputs(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write has finished, in the order of their names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern + "/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def input_version(spark: SparkSession, root: str, names: list[str]) -> str:
    """What identifies the present content of these tables: their files, sizes and times of change."""
    jvm, found = spark.sparkContext._jvm, []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if system.exists(path):
            files = system.listFiles(path, True)
            while files.hasNext():
                f = files.next()
                found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")

