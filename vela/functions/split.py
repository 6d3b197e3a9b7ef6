"""Keyed train/test split.

A row trains when the first 8 hex digits of ``md5("<seed>:<key>")``, read as an
unsigned 32-bit fraction of 2^32, fall below the train share. The decision depends on
the key and the seed alone, so reruns, row order, copies and partitioning never move
an example between parts, and no sort or sample is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN_SHARE = 0.7
DEFAULT_SEED = 1


def hash_fraction(key: str, seed: int = DEFAULT_SEED) -> Column:
    """A number in [0, 1) fixed by (seed, key)."""
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def part_of(key: str = "example_id", seed: int = DEFAULT_SEED, train_share: float = TRAIN_SHARE) -> Column:
    """'train' or 'test' for each row."""
    return F.when(hash_fraction(key, seed) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
