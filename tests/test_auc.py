"""Ranking quality against a count of all pairs."""

import random

import pytest

from vela.operators.evaluate import roc_auc
from vela.plans import queries as q


def by_pairs(rows):
    positive, negative = ([s for p, s in rows if p == side] for side in (True, False))
    won = sum((a > b) + (a == b) / 2 for a in positive for b in negative)
    return len(positive), len(negative), won / (len(positive) * len(negative)) if positive and negative else None


def test_auc_matches_a_count_of_pairs(spark):
    rng = random.Random(8)
    groups = {
        "ties": [(rng.random() < 0.3, rng.choice([0.1, 0.5, 0.9])) for _ in range(300)],
        "spread": [(rng.random() < 0.5, rng.gauss(0, 1)) for _ in range(200)],
        "equal": [(i < 3, 1.0) for i in range(9)],
        "one class": [(True, 0.1), (True, 0.2)],
        "extremes": [(True, 700.0), (False, -700.0), (True, -800.0)],
    }
    rows = [(g, p, s) for g, some in groups.items() for p, s in some]
    found = roc_auc(spark.createDataFrame(rows, "g string, positive boolean, score double").repartition(4), ["g"])
    found = {r.g: (r.n_positive, r.n_negative, r.auc) for r in found.collect()}
    assert found == {g: (p, n, auc if auc is None else pytest.approx(auc)) for g, (p, n, auc) in ((g, by_pairs(some)) for g, some in groups.items())}


def test_classifiers_of_two_classes(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = {(r.dataset_id, r.model): r for r in q.roc_auc(spark, root).collect()}
    classes = {}
    for r in q.label_index_fit(spark, root).collect():
        classes.setdefault(r.dataset_id, []).append((r.label, r.label_index))
    two = {ds: max(labels)[1] for ds, labels in classes.items() if len(labels) == 2}
    assert {ds for ds, _ in found} == set(two) != set()
    for model, predict in (("tree", q.tree_predict), ("forest", q.forest_predict)):
        for ds, larger in two.items():
            rows = predict(spark, root).where(f"dataset_id = {ds}").collect()
            ranked = [(r.label_index == larger, r.confidence if r.prediction == larger else 1 - r.confidence) for r in rows]
            assert tuple(found[ds, model])[2:] == pytest.approx(by_pairs(ranked))
    assert all(r.auc > 0.95 for (_, model), r in found.items() if model == "bayes")
