"""Jobs on LIBSVM text: plain files, landed deliveries, redeliveries and restarts."""

import os
import random

import pytest
from pyspark.sql import functions as F

from vela.plans import file_jobs
from vela.plans import queries as q
from vela.plans.vector_jobs import KINDS, LabelledVectors
from vela.plans.workspace import Workspace


@pytest.fixture(scope="module")
def letters(tmp_path_factory):
    """Two made-up classes that feature 1 tells apart, with lines that don't fit among them."""
    rng = random.Random(6)
    lines = [f"{y} 1:{5 * y + rng.randint(1, 3)} 2:{rng.randint(1, 9)} 4:{rng.randint(1, 4)}" for y in (rng.randint(0, 1) for _ in range(400))]
    lines += ["# comment", "", "NA 1:2", "1 0:3", "1 9:1", "0 1:-4", "1 3:x", "1"]
    rng.shuffle(lines)
    folder = tmp_path_factory.mktemp("letters")
    (folder / "a.txt").write_text("\n".join(lines[:300]))
    (folder / "b.txt").write_text("\n".join(lines[300:]) + "\n")
    return str(folder)


def test_jobs_run_on_plain_files(spark, letters):
    vectors = LabelledVectors.from_libsvm(spark, letters, n_features=4, kind="count")
    rejected = {r.line: r.reason for r in vectors.rejected().collect()}
    assert rejected == {"NA 1:2": "unreadable_line", "1 0:3": "unreadable_line", "1 9:1": "unreadable_line", "1 3:x": "unreadable_line", "0 1:-4": "negative_count"}
    reports = {job: vectors.run(job, **({"k": 3} if job == "kmeans" else {})) for job in KINDS["count"]}
    assert {(r.n_rows, r.n_train, r.n_test) for r in reports.values()} == {(401, reports["tree"].n_train, 401 - reports["tree"].n_train)}
    assert 250 < reports["tree"].n_train < 310
    assert reports["tree"].value <= 0.02 and reports["forest"].value <= 0.05 and reports["bayes"].value < 0.2
    assert 0 < reports["kmeans"].value < 1 and reports["lda"].value > 0
    assert reports["tree"].model.transform(vectors.rows("test")).count() == reports["tree"].n_test


def test_settings_reach_the_models(spark, letters):
    vectors = LabelledVectors.from_libsvm(spark, letters)
    assert vectors.n_features == 9  # the largest index in the files
    assert vectors.run("tree", max_depth=1).model.depth == 1
    assert len(vectors.run("forest", num_trees=7).model.trees) == 7
    assert len(vectors.run("kmeans", k=4).model.clusterCenters()) == 4
    assert vectors.run("gmm", k=2).model.getK() == 2
    other = LabelledVectors.from_libsvm(spark, letters, seed=2, train_share=0.5)
    assert other.run("tree").n_train < vectors.run("tree").n_train


def test_jobs_run_on_any_table(spark):
    rows = [(f"r{i}", float(i % 2), [1, 0], [0.0, 3.0 - 2 * (i % 2)]) for i in range(60)]
    rows += [("null", 1.0, None, None), ("short", 1.0, [0], []), ("twice", 1.0, [0, 0], [1.0, 2.0]), ("nan", 1.0, [0], [float("nan")]), ("none", None, [0], [1.0])]
    table = spark.createDataFrame(rows, "name string, label double, indices array<int>, vals array<double>")
    vectors = LabelledVectors(table, 2)
    assert {r.name: r.reason for r in vectors.rejected().collect()} == {"null": "no_vector", "short": "length_mismatch", "twice": "repeated_index", "nan": "non_finite"}
    report = vectors.run("tree")
    assert (report.n_rows, report.value) == (61, 0)
    nothing = LabelledVectors(table.where("false"), 2)
    assert [(r.n_rows, r.value) for r in map(nothing.run, ["tree", "kmeans", "lda"])] == [(0, None)] * 3
    unlabelled = LabelledVectors(table.withColumn("label", F.lit(None).cast("double")), 2)
    assert unlabelled.run("bayes").value is None


def test_a_class_that_train_lacks_keeps_the_others_in_place(spark):
    rows = [(i, float(i % 3), [i % 3], [9.0]) for i in range(90)]
    vectors = LabelledVectors(spark.createDataFrame(rows, "id int, label double, indices array<int>, vals array<double>"), 3, "count")
    stored = vectors.stored
    vectors.stored = stored.where("NOT (label = 0 AND part = 'train')")
    expected = vectors.rows("test").where("label = 0").count() / vectors.rows("test").count()
    assert vectors.run("bayes").value == pytest.approx(expected)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def root(data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    for name in ("datasets", "label_names", "examples"):
        os.symlink(f"{source}/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def land(spark, data_dir, root, condition):
    """Deliver the files for which the condition holds, with their lines."""
    files = spark.read.parquet(f"{data_dir}/sf0.001/svm_files.parquet").where(condition)
    files.write.mode("append").parquet(f"{root}/svm_files.parquet")
    lines = spark.read.parquet(f"{data_dir}/sf0.001/svm_lines.parquet").join(files, "file_id", "left_semi")
    lines.write.mode("append").parquet(f"{root}/svm_lines.parquet")


def no_fit(*_, **__):
    raise AssertionError("a model was fitted")


def test_deliveries_are_loaded_and_scored_once(spark, data_dir, root, monkeypatch):
    from vela.sources import libsvm

    land(spark, data_dir, root, "file_id % 2 = 0")
    before = q.libsvm_ingest(spark, root).count()
    scored = file_jobs.file_score_job(spark, root).count()

    land(spark, data_dir, root, "file_id % 2 = 1")
    Workspace._cache.clear()  # as after a restart
    monkeypatch.setattr(q, "FAMILIES", {kind: (no_fit, load) for kind, (_, load) in q.FAMILIES.items()})
    parsed, stage = [], libsvm.ingest_staged
    monkeypatch.setattr(libsvm, "ingest_staged", lambda files, lines: parsed.append(lines.select("file_id").distinct().count()) or stage(files, lines))
    whole = f"{data_dir}/sf0.001"
    ingest = rows_of(q.libsvm_ingest(spark, root))
    scores = rows_of(file_jobs.file_score_job(spark, root))
    assert parsed and parsed[0] < spark.read.parquet(f"{root}/svm_lines.parquet").select("file_id").distinct().count()
    q.libsvm_quarantine(spark, root).collect()
    assert len(parsed) == 1
    assert before < len(ingest) and scored < len(scores)
    monkeypatch.undo()
    assert ingest == rows_of(q.libsvm_ingest(spark, whole))
    assert scores == rows_of(file_jobs.file_score_job(spark, whole))


def test_a_redelivery_replaces_its_scores(spark, data_dir, root):
    land(spark, data_dir, root, "true")
    scores = file_jobs.file_score_job(spark, root)
    name = scores.groupBy("file_name").count().orderBy(F.desc("count")).first().file_name
    latest = spark.read.parquet(f"{root}/svm_files.parquet").where(F.col("file_name") == name).orderBy(F.desc("received_at")).limit(1)
    again = latest.withColumns({"file_id": F.lit(10**12).cast("long"), "received_at": F.expr("received_at + interval 1 day")})
    others = rows_of(scores.where(F.col("file_name") != name))
    line = spark.createDataFrame([(10**12, 10**12, 7, "1 1:2")], "line_id long, file_id long, line_no int, line string")
    again.write.mode("append").parquet(f"{root}/svm_files.parquet")
    line.write.mode("append").parquet(f"{root}/svm_lines.parquet")
    found = file_jobs.file_score_job(spark, root)
    assert {r.line_no for r in found.where(F.col("file_name") == name).collect()} == {7}
    assert rows_of(found.where(F.col("file_name") != name)) == others


def test_jobs_on_landed_files_share_their_counts(spark, data_dir):
    found = file_jobs.libsvm_file_jobs(spark, f"{data_dir}/sf0.001", {"kmeans": {"k": 5}, "gmm": {"k": 2}}).toPandas()
    usable = q.libsvm_ingest(spark, f"{data_dir}/sf0.001").toPandas().groupby("dataset_id").size()
    assert (found.n_train + found.n_test == found.n_rows).all()
    for ds, jobs in found.groupby("dataset_id"):
        assert len(jobs[["n_rows", "n_train"]].drop_duplicates()) == 1 and jobs.n_rows.iloc[0] <= usable[ds]
    assert set(found.job) == {"tree", "forest", "bayes", "kmeans", "gmm", "lda"}
