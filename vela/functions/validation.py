"""Validation rules for stored example vectors.

Rules are checked in a fixed order and the first broken one is the reason:

1. ``length_mismatch``    indices and vals differ in length
2. ``index_out_of_range`` an index below 0 or at least the declared size
3. ``repeated_index``     an index occurs more than once
4. ``non_finite``         a NaN or infinite value
5. ``negative_count``     a negative value in a data set of kind ``count``

Index order, explicit zeros, empty vectors and null labels are not errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REASONS = (
    "length_mismatch",
    "index_out_of_range",
    "repeated_index",
    "non_finite",
    "negative_count",
)


def invalid_reason(kind: str = "kind") -> Column:
    """The first broken rule, or null for a usable vector.

    Written with compiled array functions (min, max, distinct, compact) rather than
    per-element lambdas: NaN sorts above every number, so it shows up as the maximum.
    """
    return F.expr(
        f"""CASE
          WHEN size(indices) != size(vals) THEN 'length_mismatch'
          WHEN size(array_compact(indices)) != size(indices)
            OR array_min(indices) < 0 OR array_max(indices) >= size THEN 'index_out_of_range'
          WHEN size(array_distinct(indices)) != size(indices) THEN 'repeated_index'
          WHEN size(array_compact(vals)) != size(vals) OR isnan(array_max(vals))
            OR array_max(vals) = double('infinity') OR array_min(vals) = double('-infinity') THEN 'non_finite'
          WHEN {kind} = 'count' AND array_min(vals) < 0D THEN 'negative_count'
        END"""
    )
