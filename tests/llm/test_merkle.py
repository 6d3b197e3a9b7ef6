"""Manifests against a plain version that builds whole trees."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from vela.llm import merkle


def joined(nodes):
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def leaf(*values):
    texts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    return joined(texts)


def tree_of(nodes):
    """The top, and for each leaf its run on every level with its place there."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, way in enumerate(ways):
            first = at[i] // 8 * 8
            way.append((nodes[first : first + 8], at[i] - first))
            at[i] //= 8
        nodes = [joined(nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], ways


def plain(rows):
    """(id, leaf, subroot, root, proof, folded root) of rows (lang, id, text, received)."""
    groups = {}
    for lang, i, text, received in rows:
        groups.setdefault(lang, []).append((i is not None, i or 0, leaf(i, text), i, received))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for lang in order:
        groups[lang].sort(key=lambda r: r[:3])
        trees[lang] = tree_of([r[2] for r in groups[lang]])
    root, above = tree_of([trees[g][0] for g in order])
    found = []
    for lang, outer in zip(order, above):
        subroot, ways = trees[lang]
        for (*_, own, i, received), way in zip(groups[lang], ways):
            beside, node = [], received or own
            for run, place in [*way, *outer]:
                beside += run[:place] + run[place + 1 :]
                node = joined([*run[:place], node, *run[place + 1 :]])
            found.append((i, own, subroot, root, joined(beside), node, node == root))
    return found


def made_up(n, seed=1):
    rng = random.Random(seed)
    langs = ["en"] * 6 + ["de", "", None, "日本", "fr"]
    return [(rng.choice(langs), i, rng.choice([None, "", "Aé", "x" * 50_000, f"text {i}"]), leaf("other") if i % 3 == 0 else None) for i in range(n)]


def found(spark, rows, height):
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "lang string, doc_id long, text string, received string, position int, node string")
    return merkle.manifest(docs.repartition(4), "lang", "doc_id", ["doc_id", "text"], F.col("received"), height)


@pytest.mark.parametrize("n, height", [(1, 1), (8, 1), (9, 1), (700, 1), (700, 2), (60, 4)])
def test_manifest(spark, n, height):
    rows = made_up(n)
    assert sorted(map(tuple, found(spark, rows, height).collect())) == sorted(plain(rows))


def test_only_altered_rows_fail(spark):
    rows = [(lang, i, text, leaf(i, text) if i % 2 else received) for lang, i, text, received in made_up(50)]
    checked = {r.doc_id: r.verified for r in found(spark, rows, 1).collect()}
    assert checked == {i: i % 2 == 1 or i % 3 != 0 for i in range(50)}


def test_repeated_and_missing_keys_are_leaves_of_their_own(spark):
    rows = [("en", 5, "a", None)] * 20 + [("en", None, "b", None), ("en", None, "c", None), (None, 2**60 + 1, "d", None)]
    result = found(spark, rows, 1).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    assert sorted(map(tuple, result), key=key) == sorted(plain(rows), key=key)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, doc_id int, text string")
    empty = merkle.manifest(docs, "lang", "doc_id", ["text"])
    assert empty.collect() == [] and empty.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]


def test_groups_more_than_a_superblock(spark):
    rows = [(f"{i:03}", i, "t", None) for i in range(90)]
    assert sorted(map(tuple, found(spark, rows, 1).collect())) == sorted(plain(rows))
