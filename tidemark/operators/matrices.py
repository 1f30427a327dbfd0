"""Conversions between Arrow list columns and NumPy matrices, for use on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray


def to_matrix(
    positions: ListColumn,
    values: ListColumn,
    axis: np.ndarray | None = None,
    missing: float = 0.0,
) -> np.ndarray:
    """Build a dense matrix with a row per sparse series and a column per position in ``axis``.

    ``axis`` must be sorted and defaults to the distinct positions in the input.
    """
    flat_positions = pc.list_flatten(positions).to_numpy()
    if axis is None:
        axis = np.unique(flat_positions)
    lengths = pc.list_value_length(positions).to_numpy()
    matrix = np.full((len(lengths), len(axis)), missing)
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    matrix[row_idx, np.searchsorted(axis, flat_positions)] = pc.list_flatten(
        values
    ).to_numpy()
    return matrix


def dense_to_matrix(vectors: ListColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
