"""Near duplicates by SimHash: fingerprints that differ in a few bits are linked.

Candidates come from an embedding: the 64 bits are cut into 32 segments of two, and a
fingerprint's coordinates are the numbers of set bits in its segments. One differing bit
moves one coordinate by one at most, so the Manhattan distance of two embeddings never
exceeds the number of differing bits. Close points are found on a grid over groups of
coordinates and then compared bit by bit.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vela.llm.components import components

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
FIRST_OF_PAIR = 0x5555555555555555  # the lower bit of each two-bit segment
AGREEING = 3  # coordinate groups that a grid cell fixes


def fingerprint_of(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles, repeats included; a bit is set when over half of them set it."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    parts = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(parts), 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(p, seed) for p in parts[i : i + (1 << 16)]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(parts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """SimHash of a text column as a signed long; null and word-less texts give zero."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), shingle, seed) for t in texts], type=pa.int64())

    return run(text)


def embedding(bits: Column) -> Column:
    """Set bits of each two-bit segment, written in unary (00, 01, 11).

    In this form the Manhattan distance of two embeddings is ``bit_count(a ^ b)``.
    """
    upper, low = F.shiftrightunsigned(bits, 1), F.lit(FIRST_OF_PAIR)
    return bits.bitwiseOR(upper).bitwiseAND(low).bitwiseOR(F.shiftleft(bits.bitwiseAND(upper).bitwiseAND(low), 1))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``a < b`` of the distinct fingerprints in ``prints(fp)`` that differ in at most ``distance`` bits.

    The coordinates fall into ``distance + 3`` groups. Points within the distance agree in
    three groups or more, so they share a grid cell that fixes three. A pair is met in the
    cell of its first three agreeing groups only. No link is lost, at any distance of cells.
    """
    groups = np.array_split(np.arange(32), distance + AGREEING)
    masks = [_signed(sum(3 << 2 * int(s) for s in g)) for g in groups]
    at = embedding(F.col("fp"))
    cells = F.array(
        *[
            F.struct(F.lit(k).alias("k"), F.lit(c[-1]).alias("last"), at.bitwiseAND(F.lit(reduce(int.__or__, (masks[g] for g in c)))).alias("cell"))
            for k, c in enumerate(combinations(range(len(masks)), AGREEING))
        ]
    )
    points = prints.select("fp").where("fp is not null").distinct().select("fp", F.explode(cells).alias("c")).select("fp", "c.*")
    a, b = points.alias("a"), points.alias("b")
    apart = embedding(F.col("a.fp")).bitwiseXOR(embedding(F.col("b.fp")))
    earlier = sum(((F.lit(g) < F.col("a.last")) & (apart.bitwiseAND(F.lit(m)) == 0)).cast("int") for g, m in enumerate(masks))
    near = (
        (F.col("a.k") == F.col("b.k"))
        & (F.col("a.cell") == F.col("b.cell"))
        & (F.col("a.fp") < F.col("b.fp"))
        & (F.bit_count(apart) <= distance)
        & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= distance)
        & (earlier == AGREEING - 1)
    )
    return a.join(b, near).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, fp, component_id`` of every document.

    Documents are near duplicates when their fingerprints differ in at most ``distance``
    bits, also through others; ``component_id`` is the smallest id in such a group. Null,
    empty and word-less texts share the fingerprint zero and are linked like any other. A
    document without an id counts as a link but names no group; a group of such documents
    has a null id.
    """
    prints = docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fp")).checkpoint()
    groups = components(links(prints, distance)).withColumnsRenamed({"node": "fp"})
    joined = prints.join(groups, "fp", "left").select("doc_id", "fp", F.coalesce("component", "fp").alias("component"))
    firsts = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return joined.join(firsts, "component").select("doc_id", "fp", "component_id")
