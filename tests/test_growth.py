"""Tables that grow, arrive in several files, or were half written before a restart."""

import os

import pytest
from pyspark.sql import functions as F

from vela.functions import libsvm
from vela.operators import cluster
from vela.plans import queries as q
from vela.plans.workspace import Workspace
from vela.session import complete_outputs, work_dir
from vela.streaming import runner


@pytest.fixture
def root(spark, data_dir, tmp_path):
    """A folder with the catalogue and the later half of the examples."""
    source = f"{data_dir}/sf0.001"
    for name in ("datasets", "label_names", "feature_names"):
        os.symlink(f"{source}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{source}/examples.parquet").where("example_id % 2 = 1").write.parquet(f"{tmp_path}/examples.parquet")
    return str(tmp_path)


def grow(spark, data_dir, root):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/examples.parquet").where("example_id % 2 = 0")
    rows.repartition(3).write.mode("append").parquet(f"{root}/examples.parquet")


def total(spark, root):
    return q.split_counts(spark, root).agg(F.sum("n_rows")).first()[0]


def test_growth_and_restarts(spark, data_dir, root):
    before = total(spark, root)
    grow(spark, data_dir, root)
    assert total(spark, root) > 1.5 * before
    assert total(spark, root) == total(spark, f"{data_dir}/sf0.001")

    # A restart finds the finished write and no other.
    pattern = f"{work_dir(spark)}/vela-usable-{Workspace.of(spark, root)._digest()}-*"
    (finished,) = complete_outputs(spark, pattern)
    spark.range(3).write.parquet(pattern.replace("*", "0"))
    os.remove(pattern.replace("*", "0") + "/_SUCCESS")
    Workspace._cache.clear()
    assert total(spark, root) == total(spark, f"{data_dir}/sf0.001")
    assert complete_outputs(spark, pattern) == [finished]


def test_a_batch_that_was_cut_off_is_written_again_once(spark, tmp_path):
    out = str(tmp_path / "out")
    spark.range(10).write.parquet(f"{out}/batch_id=0/try=a")
    os.remove(f"{out}/batch_id=0/try=a/_SUCCESS")
    for _ in range(2):
        runner.write_batch(spark.range(10), out, 0)
    assert runner.read_batches(spark, out, "id long").count() == 10


def test_other_line_ends_make_a_line_bad(spark):
    lines = spark.createDataFrame([("1 1:2\u0085", None), ("1 1:2 ", None), ("1 1:2", None)], "line string, num_features int")
    assert [r.status for r in libsvm.parse(lines).collect()] == ["bad", "bad", "good"]
