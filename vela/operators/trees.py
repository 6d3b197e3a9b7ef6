"""Decision trees and random forests (MLlib), their node tables and their scores.

Fits use MLlib's distributed tree learner: rows are binned once, class histograms
are aggregated level by level across the cluster, and only the tree itself (at
most 2^(depth+1) - 1 nodes) lives on the driver. Node tables are read from the
model's saved form, which is public, versioned Parquet.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vela.session import fresh_dir

TREE_DEPTH = 5
FOREST_DEPTH = 4
FOREST_TREES = 3
MAX_BINS = 32
SEED = 1

NODE_COLUMNS = [
    "node_id",
    "depth",
    "feature_index",
    "threshold",
    "left_id",
    "right_id",
    "n",
    "impurity",
    "prediction",
]


def fit_tree(train: DataFrame, max_depth: int = TREE_DEPTH, max_bins: int = MAX_BINS, seed: int = SEED):
    """Gini decision tree on continuous features; label_index carries nominal metadata."""
    dt = DecisionTreeClassifier(
        labelCol="label_index",
        featuresCol="features",
        impurity="gini",
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
    )
    return dt.fit(train)


def fit_forest(
    train: DataFrame,
    num_trees: int = FOREST_TREES,
    max_depth: int = FOREST_DEPTH,
    max_bins: int = MAX_BINS,
    seed: int = SEED,
):
    """Bagged gini trees, sqrt(d) candidate features per node ('auto' with several trees)."""
    rf = RandomForestClassifier(
        labelCol="label_index",
        featuresCol="features",
        impurity="gini",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy="sqrt" if num_trees > 1 else "all",
        bootstrap=True,
        subsamplingRate=1.0,
        seed=seed,
    )
    return rf.fit(train)


def _node_rows(nodes: list[dict]) -> list[tuple]:
    """Depth-annotated node tuples from saved node records of one tree."""
    by_id = {r["id"]: r for r in nodes}
    depth = {}
    children = set()
    for r in nodes:
        for c in (r["leftChild"], r["rightChild"]):
            if c is not None and c >= 0:
                children.add(c)
    roots = [i for i in by_id if i not in children]
    stack = [(roots[0], 0)] if roots else []
    while stack:
        i, d = stack.pop()
        depth[i] = d
        r = by_id[i]
        for c in (r["leftChild"], r["rightChild"]):
            if c is not None and c >= 0:
                stack.append((c, d + 1))
    out = []
    for r in sorted(nodes, key=lambda x: x["id"]):
        leaf = r["leftChild"] is None or r["leftChild"] < 0
        split = r["split"]
        out.append(
            (
                int(r["id"]),
                int(depth.get(r["id"], 0)),
                None if leaf else int(split["featureIndex"]),
                None if leaf else float(split["leftCategoriesOrThreshold"][0]),
                None if leaf else int(r["leftChild"]),
                None if leaf else int(r["rightChild"]),
                int(round(sum(r["impurityStats"]))),
                float(r["impurity"]),
                int(r["prediction"]),
            )
        )
    return out


def saved_nodes(spark: SparkSession, path: str, forest: bool) -> list[tuple]:
    """Node tuples (tree_id, *NODE_COLUMNS) of a saved tree or forest model.

    The node count is bounded by num_trees * (2^(depth+1) - 1), so it is read to the
    driver, where the tree already lives.
    """
    data = spark.read.parquet(f"{path}/data")
    if forest:
        rows = data.select("treeID", "nodeData.*").collect()
        per_tree: dict[int, list[dict]] = {}
        for r in rows:
            d = r.asDict(recursive=True)
            per_tree.setdefault(int(d.pop("treeID")), []).append(d)
        return [(t, *node) for t, nodes in sorted(per_tree.items()) for node in _node_rows(nodes)]
    rows = [r.asDict(recursive=True) for r in data.collect()]
    return [(0, *node) for node in _node_rows(rows)]


def predictions(model, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Class index and its probability (leaf share, or forest average) for each row."""
    scored = model.transform(rows)
    return scored.select(
        *keep,
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[F.col("prediction").cast("int")].alias("confidence"),
    )


def predictions_by_depth(model, rows: DataFrame, depths: list[int], keep: list[str]) -> DataFrame:
    """Columns ``keep`` of each row, and the array ``predictions`` of trees grown to each of ``depths``.

    Trees grow level by level, so a shallower one is the top of a deeper one: ``model`` is a
    tree grown to the largest depth, and each row goes down it once.
    """
    path = fresh_dir(rows.sparkSession, "tree")
    model.write().save(path)
    above: dict[int, list[int]] = {}
    leaves = []
    for _, node, depth, _, _, left, right, _, _, prediction in saved_nodes(rows.sparkSession, path, forest=False):
        # Parents come before their children. A node below a tree's depth has the class of its ancestor there.
        mine = [old if depth > d else prediction for d, old in zip(depths, above.get(node, depths))]
        if left is None:
            leaves.append(mine)
        else:
            above[left] = above[right] = mine
    leaf = F.col("leaf").cast("int")
    found = [F.get(F.lit(list(of_depth)), leaf) for of_depth in zip(*leaves)]
    return model.copy().setLeafCol("leaf").transform(rows).select(*keep, F.array(*found).alias("predictions"))


def load_tree(path: str, spark: SparkSession | None = None):
    reader = DecisionTreeClassificationModel.read()
    return (reader.session(spark) if spark is not None else reader).load(path)


def load_forest(path: str, spark: SparkSession | None = None):
    reader = RandomForestClassificationModel.read()
    return (reader.session(spark) if spark is not None else reader).load(path)


def feature_importance(nodes: DataFrame, per_tree: bool) -> DataFrame:
    """Share of impurity reduction each feature earns.

    ``nodes``: dataset_id, tree_id, node_id, feature_index, left_id, right_id, n,
    impurity. Each internal node adds n*imp - n_l*imp_l - n_r*imp_r to its feature;
    totals are normalised per tree, summed over trees and normalised again.
    """
    child = nodes.select(
        "dataset_id", "tree_id", F.col("node_id").alias("cid"), F.col("n").alias("cn"), F.col("impurity").alias("ci")
    )
    left = child.withColumnRenamed("cid", "left_id").withColumnRenamed("cn", "ln").withColumnRenamed("ci", "li")
    right = child.withColumnRenamed("cid", "right_id").withColumnRenamed("cn", "rn").withColumnRenamed("ci", "ri")
    internal = (
        nodes.where(F.col("feature_index").isNotNull())
        .join(left, ["dataset_id", "tree_id", "left_id"])
        .join(right, ["dataset_id", "tree_id", "right_id"])
        .select(
            "dataset_id",
            "tree_id",
            "feature_index",
            (F.col("n") * F.col("impurity") - F.col("ln") * F.col("li") - F.col("rn") * F.col("ri")).alias("gain"),
        )
    )
    per_feature = internal.groupBy("dataset_id", "tree_id", "feature_index").agg(F.sum("gain").alias("g"))
    from pyspark.sql import Window

    if per_tree:
        tree_total = Window.partitionBy("dataset_id", "tree_id")
        per_feature = per_feature.withColumn("tree_sum", F.sum("g").over(tree_total)).where(
            F.col("tree_sum") > 0
        ).select("dataset_id", "feature_index", (F.col("g") / F.col("tree_sum")).alias("g"))
    summed = per_feature.groupBy("dataset_id", "feature_index").agg(F.sum("g").alias("g"))
    total = Window.partitionBy("dataset_id")
    return (
        summed.withColumn("total", F.sum("g").over(total))
        .where((F.col("g") > 0) & (F.col("total") > 0))
        .select("dataset_id", "feature_index", (F.col("g") / F.col("total")).alias("importance"))
    )
