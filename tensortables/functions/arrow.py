"""Zero-copy moves between Arrow list columns and NumPy inside Arrow tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def list_values(col: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, values)`` of a list column: row ``i`` is ``values[offsets[i]:offsets[i+1]]``.

    Null rows read as empty slices; callers check ``col.is_null()`` where it matters.
    """
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    offsets = col.offsets.to_numpy()
    values = col.values.to_numpy(zero_copy_only=False)
    return offsets, values


def list_array(chunks: list[np.ndarray], value_type: pa.DataType) -> pa.Array:
    """A list column from per-row NumPy arrays."""
    lengths = np.fromiter((c.size for c in chunks), dtype=np.int64, count=len(chunks))
    offsets = np.zeros(len(chunks) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    values = np.concatenate(chunks) if chunks else np.zeros(0)
    if offsets[-1] < 2**31:
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32), pa.int32()), pa.array(values, value_type))
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), pa.array(values, value_type))


def matrix(col: pa.Array) -> np.ndarray:
    """A list column whose rows all have the same length, as a matrix of doubles."""
    return np.asarray(col.flatten(), dtype=np.float64).reshape(len(col), -1)
