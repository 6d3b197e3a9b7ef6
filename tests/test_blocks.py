"""Products of sparse rows, expanded or gathered."""

import numpy as np
import pyarrow as pa
import pytest

from vela.functions import blocks


@pytest.mark.parametrize("width", [3, 5000])
def test_products_match_numpy(monkeypatch, width):
    monkeypatch.setattr(blocks, "_MAX_CELLS", 2 * width)  # several steps
    x = np.zeros((7, width))
    x[[0, 0, 2, 5, 6], [0, 2, 1, width - 1, 0]] = [1.5, -2, 3, 4, 0.5]
    rows = [np.flatnonzero(r) for r in x]
    sparse = blocks.SparseRows(pa.array([r.tolist() for r in rows], pa.list_(pa.int32())), pa.array([x[i, r].tolist() for i, r in enumerate(rows)], pa.list_(pa.float64())))
    columns = np.random.default_rng(1).normal(size=(width, 4))
    np.testing.assert_allclose(sparse.times(columns), x @ columns)


def test_narrow_rows_are_multiplied_as_a_matrix(monkeypatch):
    """Gathering a matrix row for each entry takes far longer than a matrix product for nearly full rows."""
    monkeypatch.setattr(blocks.np, "add", None)  # used by the gathering path only
    sparse = blocks.SparseRows(pa.array([[0, 1], [1]], pa.list_(pa.int32())), pa.array([[2.0, 3.0], [4.0]]))
    assert sparse.times(np.eye(2)).tolist() == [[2, 3], [0, 4]]
