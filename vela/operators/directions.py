"""Main directions of variation (principal components) of feature vectors.

Every task sums the products of all features over its rows, in blocks that a matrix product
takes at once. The matrix has the square of the width, whatever the number of rows, and its
eigenvectors are found on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vela.functions.blocks import SparseRows, lists
from vela.functions.vectors import entries

BLOCK_CELLS = 2_000_000  # rows x features that are expanded at a time
NOTHING = 1e-9  # of the whole variance; what is below it counts as none


@dataclass
class Directions:
    """Variance along each component, its share of the whole, and unit-length loadings, one row a component."""

    variances: np.ndarray
    shares: np.ndarray
    loadings: np.ndarray
    mean: np.ndarray

    def coordinates(self, indices: Column, vals: Column) -> Column:
        """Each sparse row's distance from the mean along every component, as ``array<double>``."""
        across, offset = self.loadings.T.copy(), self.loadings @ self.mean

        @F.arrow_udf("array<double>")
        def run(indices: pa.Array, vals: pa.Array) -> pa.Array:
            return lists(SparseRows(indices, vals).times(across) - offset)

        return run(indices, vals)


def products(rows: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Sum over all vectors ``features`` of (x - centre)(x - centre)', a features x features matrix."""
    width = len(centre)
    step = max(1, BLOCK_CELLS // width)

    def of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                some = batch.slice(at, step)
                block = SparseRows(some.column("indices"), some.column("vals")).dense(width) - centre
                total += block.T @ block
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), lists(total)], ["feature", "sums"])

    def add(parts: pa.Table) -> pa.Table:
        sums = parts.column("sums").combine_chunks().flatten().to_numpy().reshape(-1, width).sum(axis=0)
        return pa.table({"feature": parts.column("feature")[:1], "sums": lists(sums[None])})

    schema = "feature int, sums array<double>"
    parts = rows.select(entries("features").alias("e")).select("e.*").mapInArrow(of_part, schema)
    found = parts.groupBy("feature").applyInArrow(add, schema).toPandas().sort_values("feature")
    return np.stack(found.sums.to_list())


def main_directions(rows: DataFrame, k: int, dense: bool) -> Directions | None:
    """Up to ``k`` main directions of the vectors ``features``; None for fewer than two rows or no variation.

    ``dense`` vectors are centred before they are multiplied, which keeps full precision for
    values far from zero. The means of others, mostly zeros, are subtracted from the sums of products.
    """
    rows = rows.select("features")
    stats = rows.select(Summarizer.metrics("count", "mean", "std").summary(F.col("features")).alias("s")).first().s
    n = stats["count"]
    if n < 2 or not stats.std.toArray().any():
        return None
    mean = stats.mean.toArray()
    if dense:
        covariance = products(rows, mean) / (n - 1)
    else:
        covariance = (products(rows, np.zeros(len(mean))) - n * np.outer(mean, mean)) / (n - 1)
    values, vectors = np.linalg.eigh(covariance)
    total = np.square(stats.std.toArray()).sum()
    largest = values[::-1][:k]
    variances = np.where(largest > NOTHING * total, largest, 0.0)
    return Directions(variances, variances / total, vectors[:, ::-1][:, :k].T, mean)
