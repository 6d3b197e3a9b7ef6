"""How work on large data sets is divided."""

from vela.operators import cluster
from vela.plans import queries as q
from vela.plans import workspace
from vela.plans.workspace import Workspace


def test_trees_get_partitions_by_width(spark, data_dir, monkeypatch):
    ws = Workspace(spark, f"{data_dir}/sf0.001")
    ds = max(ws.datasets(), key=lambda d: d["n_features"])
    rows = ws.counts()[ds["dataset_id"]]["n_rows"]
    assert ws.fit_frame(ds["dataset_id"], "train", labelled=True).rdd.getNumPartitions() == workspace.MIN_FIT_PARTITIONS
    monkeypatch.setattr(workspace, "CELLS_PER_TREE_PARTITION", rows * ds["n_features"] // 20)
    assert ws._fit_frame(ds["dataset_id"], "train", labelled=True).rdd.getNumPartitions() >= 20
