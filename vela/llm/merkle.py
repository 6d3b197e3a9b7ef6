"""A Merkle manifest of a data set: one digest for all rows, and a proof for each.

The rows of a group are the leaves of a tree in the order of a key, ``FAN`` nodes a parent;
the groups' tops are the leaves of one more tree, whose top is the data set's digest. Whoever
holds that digest can check any row that they receive by the digests beside its way up.

Leaves are numbered across the cluster and cut into superblocks, whole subtrees of equal
height. Tasks reduce superblocks to their tops, which form a tree of their own, a few thousand
times smaller. The nodes that proofs need from outside a superblock come back to it as one
row, and leaves and that row are cogrouped: the same task reduces the superblock, joins inner
and outer parts of each proof, and folds each received leaf up to the root.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vela.operators.running import running_totals

FAN = 8
HEIGHT = 4  # of a superblock: 4096 leaves
WAY = "tree string, position long, befores array<string>, afters array<string>, top string, root string"
PROOF = "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest(*columns: Column) -> Column:
    """SHA-256 of values, as lowercase hex: each is ``-`` if null, else its size in bytes, ``:`` and its text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _levels(nodes: list[str], height: int | None) -> list[list[str]]:
    """Nodes level by level: up to a single one, or exactly ``height`` levels where the tree goes on above."""
    levels = [nodes]
    while len(levels) <= height if height is not None else len(levels[-1]) > 1:
        levels.append([_joined(levels[-1][i : i + FAN]) for i in range(0, len(levels[-1]), FAN)])
    return levels


def _beside(levels: list[list[str]], i: int) -> tuple[list[str], list[str]]:
    """What stands before and after node ``i`` and the nodes above it, each in its run, as joined digests."""
    befores, afters = [], []
    for level in levels[:-1]:
        first = i - i % FAN
        befores.append("".join(level[first:i]))
        afters.append("".join(level[i + 1 : first + FAN]))
        i //= FAN
    return befores, afters


def _fold(node: str, befores: list[str], afters: list[str]) -> str:
    for before, after in zip(befores, afters):
        node = _joined([before, node, after])
    return node


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("position") / FAN**height).cast("long"))


def _reduced(block: pd.DataFrame, height: int) -> list[list[str]]:
    return _levels(list(block.node), height if block["size"].iloc[0] > FAN**height else None)


def _ways(nodes: DataFrame, height: int, above: Callable[[DataFrame], DataFrame], finish: Callable | None = None, schema: str = WAY) -> DataFrame:
    """For each node of some trees what stands beside its way up to the root.

    ``nodes``: tree, position from 0, size of the tree's level, node. ``above`` gives the ways
    of the trees' tops. ``finish`` makes the result of a superblock from its nodes and ways.
    """
    nodes = _blocks(nodes, height)

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        size = -(-int(block["size"].iloc[0]) // FAN**height)
        return pd.DataFrame({"tree": block.tree[:1], "position": block.block[:1], "size": size, "node": _reduced(block, height)[-1][0]})

    parts = nodes.select("tree", "position", "size", "node", "block").groupBy("tree", "block")
    tops = parts.applyInPandas(top, "tree string, position long, size long, node string").checkpoint()
    single = tops.where("size > 1").isEmpty()
    outer = above(tops) if single else _ways(tops, height, above)

    def join(block: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        block, beyond = block.sort_values("position"), outside.iloc[0]
        levels = _reduced(block, height)
        ways = [[[*inner, *rest] for inner, rest in zip(_beside(levels, i), (beyond.befores, beyond.afters))] for i in range(len(block))]
        if finish:
            return finish(block, ways, beyond)
        befores, afters = zip(*ways)
        return pd.DataFrame({"tree": block.tree, "position": block.position, "befores": befores, "afters": afters, "top": beyond.top, "root": beyond.root})

    outer = outer.withColumnRenamed("position", "block")
    return nodes.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(join, schema)


def _end(tops: DataFrame) -> DataFrame:
    nothing = F.array().cast("array<string>")
    return tops.select("tree", "position", nothing.alias("befores"), nothing.alias("afters"), F.col("node").alias("top"), F.col("node").alias("root"))


def _numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    found = running_totals(rows, group, order, {"n": "1L"})
    return found.withColumnsRenamed({"n_before": "position", "n_total": "size"})


def _across(tops: DataFrame, height: int) -> DataFrame:
    """Ways from the tops of the groups' trees to the root of all, which they are the leaves of."""
    leaves = _numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node"), ["tree"], ["group"])
    ways = _ways(leaves.select("tree", "position", "size", "node"), height, _end).select("position", "befores", "afters", "root")
    found = leaves.select("position", "group", "node").join(ways, "position")
    return found.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), "befores", "afters", F.col("node").alias("top"), "root")


def _proofs(leaves: pd.DataFrame, ways: list[tuple[list[str], list[str]]], beyond: pd.Series) -> pd.DataFrame:
    received = leaves.received.where(leaves.received.notna(), leaves.node)
    folded = [_fold(node, *way) for node, way in zip(received, ways)]
    return pd.DataFrame(
        {
            "key": leaves.key,
            "leaf": leaves.node,
            "subroot": beyond.top,
            "root": beyond.root,
            "proof_sha256": [_joined([x for level in zip(*way) for x in level]) for way in ways],
            "folded_root": folded,
            "verified": [root == beyond.root for root in folded],
        }
    )


def manifest(rows: DataFrame, group: str, key: str, columns: list[str], received: Column | None = None, height: int = HEIGHT) -> DataFrame:
    """``key, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row.

    A row's leaf is the :func:`digest` of ``columns``. Leaves of a ``group`` ascend by ``key``,
    groups by their text; null comes first in both. Repeated rows and keys are leaves of their
    own, in the order of their digests. ``proof_sha256`` is the digest of all digests beside
    the leaf's way up, from below and from left to right. ``received`` is the digest of the row
    as it arrived somewhere, where it did; it is folded up to the root in the leaf's place, and
    the row is verified if that gives the root. An empty table has no rows and no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    received = F.lit(None).cast("string") if received is None else received
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), digest(*map(F.col, columns)).alias("node"), received.alias("received"))
    leaves = _numbered(leaves.checkpoint(), ["tree"], ["key", "node"]).withColumn("key", F.col("key").cast("string"))
    found = _ways(leaves, height, lambda tops: _across(tops, height), _proofs, PROOF)
    return found.select(F.col("key").cast(rows.schema[key].dataType).alias(key), *[c for c in found.columns if c != "key"])
