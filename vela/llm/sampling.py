"""Document fingerprints by consistent weighted sampling.

Each of a fingerprint's samples picks one of the text's words, weighted by how often it
occurs: two gamma-distributed numbers and a uniform one, drawn from the word's hash, give
the word's level for its weight, and the lowest level wins. Two texts pick the same word
at the same level with a probability equal to their generalised Jaccard similarity, so
the share of equal samples estimates it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
PER_ROW = 4  # samples that one row draws; code for many at once is too long for Java to compile
WORD_BREAK = r"[\x00-\x20]+"
UNIFORM_BITS = 21
LEVEL_SCALE = float(1 << 27)  # levels are compared to within this fraction
NAME_BITS = 28  # of a sample's word and step, kept below the level


def _uniforms(term: Column, seed: Column) -> list[Column]:
    """Three numbers inside (0, 1) from one hash of the term."""
    bits, mask = F.xxhash64(term, seed), (1 << UNIFORM_BITS) - 1
    return [(F.shiftrightunsigned(bits, k * UNIFORM_BITS).bitwiseAND(F.lit(mask)) + 0.5) / float(mask + 1) for k in range(3)]


def sample(term: Column, log_weight: Column, k: Column) -> Column:
    """Sample ``k`` of one weighted term: its level above, the name of term and step below, as one long.

    Of all terms of a text the smallest value wins. A level is the logarithm of
    ``c / (y e^r)`` with r and c from the gamma distribution of shape 2 and y the largest
    value of the grid ``e^(r (step - b))``, b uniform, that the weight reaches.
    """
    u, v, b = _uniforms(term, 2 * k)
    s, t, _ = _uniforms(term, 2 * k + 1)
    r = -F.ln(u * v)
    step = F.floor(log_weight / r + b)
    level = F.ln(-F.ln(s * t)) - r * (step - b + 1)
    name = F.xxhash64(term, step).bitwiseAND(F.lit((1 << NAME_BITS) - 1))
    return F.shiftleft((level * LEVEL_SCALE).cast("long"), NAME_BITS).bitwiseOR(name)


def fingerprints(parts: DataFrame, keys: list[str], text: str = "text", versions: list[str] | None = None, samples: int = SAMPLES) -> DataFrame:
    """``keys`` and a fingerprint (``array<int>``) of every distinct key.

    Rows with the same key are parts of one text, cut between words. Texts that share parts
    are fingerprinted together: ``versions`` names boolean columns that say which texts a
    part belongs to, and the result has a fingerprint under each of these names. Words that
    weigh the same in all versions are then sampled once. Without it there is one text a
    key, and its fingerprint is called ``samples``.

    Partition the input by some of the keys: both aggregations then run where the rows are,
    and words are never shuffled. Null and word-less texts have a fingerprint of zeros.
    """
    flags = {v: F.col(v).cast("int") for v in versions} if versions else {"samples": F.lit(1)}
    columns = [f"_n{i}" for i in range(len(flags))]
    found = parts.select(*keys, *[f.alias(c) for c, f in zip(columns, flags.values())], F.explode(F.split(F.coalesce(F.col(text), F.lit("")), WORD_BREAK)).alias("_word"))
    counted = [F.sum(F.when(F.col("_word") != "", F.col(c)).otherwise(0)).alias(c) for c in columns]
    weights = found.groupBy(*keys, F.xxhash64("_word").alias("_term")).agg(*counted)
    weights = weights.select(*keys, "_term", *columns, F.explode(F.array_distinct(F.array(*columns))).alias("_n")).where("_n > 0 OR _term = xxhash64('')")
    drawn = weights.select(*keys, *columns, "_n", "_term", F.ln("_n").alias("_w"), F.explode(F.sequence(F.lit(0), F.lit(samples - 1), F.lit(PER_ROW))).alias("_k"))
    drawn = drawn.select(*keys, *columns, "_n", "_k", *[sample(F.col("_term"), F.col("_w"), F.col("_k") + j).alias(f"_s{j}") for j in range(PER_ROW)])
    lowest = drawn.groupBy(*keys, "_k").agg(*[F.min(F.when(F.col(c) == F.col("_n"), F.col(f"_s{j}"))).alias(f"{c}_{j}") for c in columns for j in range(PER_ROW)])

    def names(column: str) -> Column:
        return F.array(*[F.coalesce(F.col(f"{column}_{j}").bitwiseAND(F.lit((1 << NAME_BITS) - 1)), F.lit(0)).cast("int") for j in range(PER_ROW)])

    found = lowest.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_k", *[names(c).alias(c) for c in columns]))).alias("_all"))
    return found.select(*keys, *[F.slice(F.flatten(F.col("_all")[c]), 1, samples).alias(v) for c, v in zip(columns, flags)])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples of two fingerprints, which estimates the generalised Jaccard similarity."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return same / F.size(a)


def as_text(samples: Column) -> Column:
    """A fingerprint as hexadecimal digits, seven a sample."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(x)), 7, "0")), "")
