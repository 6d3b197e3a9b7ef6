"""LIBSVM deliveries: per-file scans, the curated ingest, reconciliation and redeliveries.

Deliveries are described by ``svm_files`` (one row per delivery) and their text by
``svm_lines`` (one row per line). Lines are parsed by SQL expressions in parallel;
per-delivery facts (width, first bad line, counts) are grouped aggregations keyed by
file_id, and the latest delivery of each file name is picked with a window over the
small delivery catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vela.functions import libsvm as fx

LINE_COLUMNS = ["file_id", "line_no", "line"]


def parsed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line with its delivery's facts and its parse."""
    meta = files.select("file_id", "dataset_id", "file_name", "received_at", "num_features")
    return fx.parse(lines.select(*LINE_COLUMNS).join(meta, "file_id"))


def latest_deliveries(files: DataFrame) -> DataFrame:
    """The latest delivery of each file name: largest received_at, then largest file_id."""
    w = Window.partitionBy("file_name").orderBy(F.col("received_at").desc(), F.col("file_id").desc())
    return files.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r")


def _with_width(parsed: DataFrame) -> DataFrame:
    widths = parsed.where(F.col("status") == "good").groupBy("file_id").agg(F.max("max_index").alias("__w"))
    return parsed.join(widths, "file_id", "left").withColumn(
        "size", F.coalesce(F.col("num_features"), F.col("__w"), F.lit(0)).cast("int")
    )


def ingest_staged(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parsed non-skipped lines of the latest delivery of every file name.

    Meant to be written once; :func:`ingest_from_staged` then derives the curated rows
    and the quarantine from the written table, so every line is parsed exactly once.
    """
    latest = latest_deliveries(files).select("file_id")
    current = lines.join(latest, "file_id", "left_semi")
    return parsed_lines(files, current).where(F.col("status") != "skipped").select(
        "file_name", "line_no", "file_id", "dataset_id", "num_features", "status", "label", "max_index", "indices", "vals", "line"
    )


def ingest_from_staged(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated rows, quarantined lines) from the staged parse."""
    good = staged.where(F.col("status") == "good")
    widths = good.groupBy("file_id").agg(F.max("max_index").alias("__w"))
    curated = good.join(widths, "file_id").select(
        "file_name",
        "line_no",
        "file_id",
        "dataset_id",
        "label",
        F.coalesce(F.col("num_features"), F.col("__w"), F.lit(0)).cast("int").alias("size"),
        "indices",
        "vals",
    )
    quarantine = staged.where(F.col("status") == "bad").select("file_id", "line_no", "line")
    return curated, quarantine


def ingest(files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated rows, quarantined lines) from the latest delivery of every file name."""
    return ingest_from_staged(ingest_staged(files, lines))


def scan(files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of clean deliveries, failed deliveries with their first bad line number).

    Each delivery is read on its own; one bad line fails the whole delivery, as a
    plain LIBSVM reader would.
    """
    parsed = _with_width(parsed_lines(files, lines))
    failures = (
        parsed.where(F.col("status") == "bad")
        .groupBy("file_id")
        .agg(F.min("line_no").alias("first_bad_line"), F.count(F.lit(1)).alias("n_bad"))
    )
    rows = (
        parsed.where(F.col("status") == "good")
        .join(failures.select("file_id"), "file_id", "left_anti")
        .select("file_id", "line_no", "label", "size", "indices", "vals")
    )
    return rows, failures


def reconcile(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Good, bad and skipped lines of every delivery against its announced count."""
    parsed = parsed_lines(files, lines)
    per = parsed.groupBy("file_id").agg(
        F.count(F.when(F.col("status") == "good", 1)).alias("n_good"),
        F.count(F.when(F.col("status") == "bad", 1)).alias("n_bad"),
        F.count(F.when(F.col("status") == "skipped", 1)).alias("n_skipped"),
        F.max(F.when(F.col("status") == "good", F.col("max_index"))).alias("__w"),
    )
    zero = F.lit(0).cast("bigint")
    out = files.join(per, "file_id", "left").select(
        "file_id",
        "dataset_id",
        "file_name",
        F.coalesce("n_good", zero).alias("n_good"),
        F.coalesce("n_bad", zero).alias("n_bad"),
        F.coalesce("n_skipped", zero).alias("n_skipped"),
        "declared_lines",
        F.coalesce(F.col("num_features"), F.when(F.col("__w") > 0, F.col("__w"))).cast("int").alias("width"),
    )
    return out.withColumn(
        "complete",
        F.coalesce(F.col("declared_lines") == (F.col("n_good") + F.col("n_bad")), F.lit(False)),
    ).select("file_id", "dataset_id", "file_name", "n_good", "n_bad", "n_skipped", "declared_lines", "complete", "width")


def redelivered(files: DataFrame, lines: DataFrame) -> DataFrame:
    """File names delivered more than once, and whether all deliveries carry the same lines.

    Each delivery is reduced to a fingerprint (line count plus two independent
    order-free hashes of (line_no, line)); deliveries are identical when their
    fingerprints agree.
    """
    prints = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr("bit_xor(xxhash64(line_no, line))").alias("h1"),
        F.expr("bit_xor(hash(line_no, line))").alias("h2"),
    )
    per = files.join(prints, "file_id", "left").select(
        "file_name",
        "file_id",
        "dataset_id",
        "received_at",
        F.struct(F.coalesce("n", F.lit(0).cast("bigint")), F.coalesce("h1", F.lit(0).cast("bigint")), F.coalesce("h2", F.lit(0))).alias("fp"),
    )
    return (
        per.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.max_by(F.struct("file_id", "dataset_id"), F.struct("received_at", "file_id")).alias("latest"),
            F.count_distinct("fp").alias("n_prints"),
        )
        .where(F.col("n_deliveries") >= 2)
        .select(
            "file_name",
            F.col("latest.dataset_id").alias("dataset_id"),
            "n_deliveries",
            "first_received_at",
            "last_received_at",
            F.col("latest.file_id").alias("latest_file_id"),
            (F.col("n_prints") == 1).alias("identical"),
        )
    )
