"""Sparse rows against fitted models, one Arrow batch at a time.

Spark partitions the rows. A model (centres, class parameters, mixture components) is as
large as the fit that produced it on the driver, whatever the number of rows, and travels
with the task. Each batch becomes a few NumPy products; no Python code runs for each row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Largest gathered (entries x columns) product per step, in doubles.
_MAX_CELLS = 4_000_000
# Up to so many cells for each entry, expanded rows and a matrix product take less time than gathering.
_DENSE = 64


class SparseRows:
    """Sparse vectors as flat entries: the row, index and value of each."""

    def __init__(self, indices: pa.Array, vals: pa.Array):
        """``indices`` (from 0) and ``vals`` are parallel lists."""
        self.n = len(indices)
        lengths = pc.fill_null(pc.list_value_length(indices), 0).to_numpy(zero_copy_only=False)
        self.row = np.repeat(np.arange(self.n), lengths)
        self.index = indices.flatten().to_numpy(zero_copy_only=False)
        self.value = vals.flatten().to_numpy(zero_copy_only=False)

    def times(self, columns: np.ndarray) -> np.ndarray:
        """The rows' products with every column of a (width x columns) matrix."""
        out, width = np.zeros((self.n, columns.shape[1])), len(columns)
        if self.n * width <= _DENSE * len(self.row):
            ends = np.searchsorted(self.row, np.arange(self.n + 1))
            step = max(1, _MAX_CELLS // width)
            for lo in range(0, self.n, step):
                hi = min(lo + step, self.n)
                some = slice(ends[lo], ends[hi])
                block = np.zeros((hi - lo, width))
                block[self.row[some] - lo, self.index[some]] = self.value[some]
                out[lo:hi] = block @ columns
            return out
        step = max(1, _MAX_CELLS // max(1, columns.shape[1]))
        for lo in range(0, len(self.row), step):
            rows = self.row[lo : lo + step]
            part = columns[self.index[lo : lo + step]] * self.value[lo : lo + step, None]
            heads = np.flatnonzero(np.diff(rows, prepend=-1))
            out[rows[heads]] += np.add.reduceat(part, heads, axis=0)
        return out

    def sums(self, of_entries: np.ndarray) -> np.ndarray:
        """Sum of one number an entry, for each row."""
        return np.bincount(self.row, weights=of_entries, minlength=self.n)

    def dense(self, width: int) -> np.ndarray:
        out = np.zeros((self.n, width))
        out[self.row, self.index] = self.value
        return out


def lists(rows: np.ndarray) -> pa.Array:
    """A matrix as a column of lists, one for each row."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def score(rows: DataFrame, keep: list[str], models: dict[int, Any], fields: str, by: Callable[[Any, SparseRows, pa.RecordBatch], list[np.ndarray]]) -> DataFrame:
    """Columns ``keep`` of every row whose data set has a model, and the ``fields`` that ``by`` finds with it.

    ``rows`` hold dataset_id, indices and vals. ``by`` gets the model, the sparse rows and all
    their columns, and returns an array for each of the fields.
    """
    columns = list(dict.fromkeys([*keep, "dataset_id", "indices", "vals"]))
    known = rows.where(F.col("dataset_id").isin(list(models))).select(*columns)
    schema = StructType([known.schema[c] for c in keep] + StructType.fromDDL(fields).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("dataset_id").to_numpy()
            for i in np.unique(ids):
                part = batch.filter(pa.array(ids == i))
                found = by(models[int(i)], SparseRows(part.column("indices"), part.column("vals")), part)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *map(pa.array, found)], schema.names)

    return known.mapInArrow(run, schema)
