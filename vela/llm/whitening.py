"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Let X be the centred rows. Starting from a unit vector v, products Xv and X'u alternate and
are kept orthogonal to all earlier ones, which turns X into a small bidiagonal matrix. Its
singular values are the deviations of the rows along their main directions, and its right
singular vectors, taken back, are those directions. X'X is never built.

The long vectors u have an entry for each row and are never stored or sent: each is X times
a short vector p, so that products with u follow from X'u and p. One pass over the rows gives
a whole step, and a lost executor costs its tasks of that pass only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TINY = 1e-13  # of the rows' size; what is below it is rounding
SEED = 1


@dataclass
class Whitening:
    """Directions (as columns) with the variance along each, largest first, and how rows are centred."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float = 0.0
    identity_error: float = 0.0  # largest difference of the whitened rows' covariance from the identity

    @property
    def explained(self) -> np.ndarray:
        """Share of each direction in the whole variance."""
        return self.variances / self.total

    @property
    def scaled(self) -> np.ndarray:
        return self.directions / np.sqrt(self.variances)

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Whole numbers minus their mean, exact up to the last division."""
        return (self.n * rows - self.sums) / self.n


def complete(vector: Column) -> Column:
    """Whether a vector is there and has neither null nor infinite nor undefined entries."""
    v = vector.cast("array<double>")
    top, low = F.array_max(v), F.array_min(v)
    finite = F.coalesce(~F.isnan(top) & (top < float("inf")) & (low > float("-inf")), F.lit(True))
    return vector.isNotNull() & (F.size(F.array_compact(v)) == F.size(v)) & finite


def quantised(vector: Column, scale: int, offset: int) -> Column:
    """Entries as whole numbers, ``floor(scale * entry) + offset``, so that their sums are exact."""
    return F.transform(vector.cast("array<double>"), lambda c: F.floor(c * scale).cast("long") + offset)


def _matrix(vectors: pa.Array) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if (sizes != sizes[0]).any():
        raise ValueError("all vectors must have the same width")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of what ``part`` gives for a batch: a flat array of fixed size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(_matrix(batch.column(0)))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    sums = rows.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([value for _, value in sorted(sums.collect())])


def _clear_of(v: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """What is left of a vector outside these orthogonal columns; twice, for full precision."""
    for _ in range(2):
        for o in others:
            v = v - o @ (o.T @ v)
    return v


def bidiagonalise(
    forth_and_back: Callable[[np.ndarray], np.ndarray], start: np.ndarray, settled: np.ndarray, wanted: int, least: float
) -> tuple[np.ndarray, np.ndarray, bool]:
    """The ``wanted`` largest singular values of X outside the settled directions, with their right vectors.

    ``forth_and_back`` gives X'(Xv) and, as a last entry, the square of Xv's length. Lengths up
    to ``least`` count as zero. Also tells whether the steps have gone through all directions.
    """
    width = len(start)
    right = start[:, None]  # all v
    short, back = np.zeros((width, 0)), np.zeros((width, 0))  # all p with u = Xp, and X'u
    diagonal, beside = [], []
    while True:
        p = right[:, -1]
        for _ in range(2):
            *returned, square = forth_and_back(p)
            along = short.T @ returned
            p, returned, left = p - short @ along, returned - back @ along, square - along @ along
            if left > 0.01 * square:
                break  # else most of it was cut away: measure the rest by itself
        length = np.sqrt(max(left, 0.0))
        ended = length <= least
        if not ended:
            short, back = np.column_stack([short, p / length]), np.column_stack([back, returned / length])
            following = _clear_of(back[:, -1], right, settled)
            diagonal.append(length)
            beside.append(np.linalg.norm(following))
            ended = beside[-1] <= least or right.shape[1] + settled.shape[1] == width
        if not diagonal:
            return np.zeros(0), np.zeros((width, 0)), False
        small = np.zeros((len(diagonal), right.shape[1] + 1))
        np.fill_diagonal(small, diagonal)
        np.fill_diagonal(small[:, 1:], beside)
        lefts, values, rights = np.linalg.svd(small[:, : right.shape[1]], full_matrices=False)
        unsure = beside[-1] * np.abs(lefts[-1, :wanted])
        if ended or (len(values) >= wanted and unsure.max() <= TINY * values[0]):
            return values[:wanted], right @ rights[:wanted].T, right.shape[1] + settled.shape[1] == width
        right = np.column_stack([right, following / beside[-1]])


def fit(rows: DataFrame, vector: str, components: int) -> Whitening | None:
    """Main directions of vectors of whole numbers (``array<long>``), ``components`` at most.

    All rows count, repeated ones as often as they occur; other columns are not read.
    Directions without variance are left out, so rows that are all equal have none. None for
    an empty table. Vectors of different widths are an error, and so are null ones.

    The centred rows are written once and read once a step. There are about as many steps as
    a vector has entries at most, and far fewer where the first directions stand out. A run
    sees one of several directions of equal variance, so further runs follow until one finds
    nothing larger than what is known.
    """
    rows = rows.select(F.col(vector))
    found = _summed(rows, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(found):
        return None
    width = len(found) - 1
    model = Whitening(int(found[-1]), found[:-1], np.zeros((width, 0)), np.zeros(0))

    @F.arrow_udf("array<double>")
    def centre(vectors: pa.Array) -> pa.Array:
        return _lists(model.centred(_matrix(vectors)))

    centred = rows.select(centre(F.col(vector))).checkpoint()

    def forth_and_back(v: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            u = x @ v
            return np.append(u @ x, u @ u)

        return _summed(centred, part, "double")

    square = float(_summed(centred, lambda x: np.array([np.square(x).sum()]), "double")[0])
    least, random = TINY * np.sqrt(square), np.random.default_rng(SEED)
    values, directions, whole = np.zeros(0), model.directions, not square
    while not whole and directions.shape[1] < width:
        start = _clear_of(random.normal(size=width), directions)
        wanted = components if len(values) < components else 1
        new, vectors, whole = bidiagonalise(forth_and_back, start / np.linalg.norm(start), directions, wanted, least)
        if not len(new) or (len(values) >= components and new[0] <= values[components - 1]):
            break
        values, directions = np.append(values, new), np.column_stack([directions, vectors])
        order = np.argsort(-values, kind="stable")
        values, directions = values[order], directions[:, order]
    kept = int((values[:components] > least).sum())
    model.directions, model.variances, model.total = directions[:, :kept], values[:kept] ** 2 / model.n, square / model.n
    if kept:
        scaled = model.scaled
        covariance = _summed(centred, lambda x: ((x @ scaled).T @ (x @ scaled)).ravel(), "double").reshape(kept, kept) / model.n
        model.identity_error = float(np.abs(covariance - np.eye(kept)).max())
    return model


def whiten(vector: Column, model: Whitening) -> Column:
    """``struct<deviation, whitened>`` of each vector of whole numbers.

    ``whitened`` has one entry a component. ``deviation`` is the squared distance from the
    mean times n², a whole number; one beyond 64 bits is an error.
    """
    scaled = model.scaled

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def run(vectors: pa.Array) -> pa.Array:
        rows = _matrix(vectors)
        spread = model.n * rows - model.sums
        if np.square(spread.astype(float)).sum(axis=1).max() >= 2.0**63:
            raise OverflowError("a deviation exceeds 64 bits; quantise on a smaller scale")
        return pa.StructArray.from_arrays([pa.array(np.square(spread).sum(axis=1)), _lists(model.centred(rows) @ scaled)], ["deviation", "whitened"])

    return run(vector)
