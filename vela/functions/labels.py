"""Label helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalised_label(col: str = "label") -> Column:
    """The label with -0.0 folded into 0.0, so that classes compare as numbers."""
    return (F.col(col) + F.lit(0.0)).alias(col)


def label_text(col: str = "label") -> Column:
    """Shortest round-trip decimal text of a label, with a fractional digit (``10.0``).

    Used to break frequency ties between labels in code-point order, so ``10.0``
    sorts before ``2.0``.
    """
    return F.col(col).cast("string")
