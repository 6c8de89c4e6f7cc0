"""Scoring noised tensors with any noise predictor, in Arrow batches.

A model is any picklable object with ``predict(x, t) -> noise``, where ``x`` is a
float array of shape ``(B, C, H, W)`` and ``t`` an int array of shape ``(B,)``
(the channel-first layout a U-Net takes). It is shipped to each task once with
the closure and called once per batch of rows that share a shape, so a network
runs vectorized over many rows at a time. ``AffinePredictor`` is the stored
affine model in this form; the SQL path (``models.predict_noise``) and this path
give the same numbers for it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import arrow
from ..functions.schedules import DEFAULT_STEPS


class AffinePredictor:
    """``scale[k]·x + shift[k]`` with ``k = floor(10·t/T)``."""

    def __init__(self, scale, shift, steps: int = DEFAULT_STEPS):
        self.scale = np.asarray(scale, dtype=np.float64)
        self.shift = np.asarray(shift, dtype=np.float64)
        self.steps = steps

    def predict(self, x: np.ndarray, t: np.ndarray) -> np.ndarray:
        k = np.minimum(len(self.scale) - 1, (len(self.scale) * t) // self.steps)
        shape = (-1,) + (1,) * (x.ndim - 1)
        return self.scale[k].reshape(shape) * x + self.shift[k].reshape(shape)


def _scorer(model):
    def run(batches):
        for batch in batches:
            ids = batch.column("tensor_id").to_numpy(zero_copy_only=False)
            ts = batch.column("t").to_numpy(zero_copy_only=False).astype(np.int64)
            hs = batch.column("height").to_numpy(zero_copy_only=False)
            ws = batch.column("width").to_numpy(zero_copy_only=False)
            cs = batch.column("channels").to_numpy(zero_copy_only=False)
            off, values = arrow.list_values(batch.column("x_t"))
            out = [None] * batch.num_rows
            groups: dict[tuple[int, int, int], list[int]] = {}
            for i in range(batch.num_rows):
                groups.setdefault((int(hs[i]), int(ws[i]), int(cs[i])), []).append(i)
            for (h, w, c), rows in groups.items():
                x = np.stack([values[off[i]:off[i + 1]] for i in rows]).reshape(len(rows), h, w, c)
                pred = model.predict(np.ascontiguousarray(x.transpose(0, 3, 1, 2)), ts[rows])
                flat = np.asarray(pred, dtype=np.float64).transpose(0, 2, 3, 1).reshape(len(rows), -1)
                for j, i in enumerate(rows):
                    out[i] = flat[j]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(ts.astype(np.int32), pa.int32()), arrow.list_array(out, pa.float64())],
                names=["tensor_id", "t", "eps_hat"],
            )
    return run


def predict_with(diffused: DataFrame, tensors: DataFrame, model) -> DataFrame:
    """``tensor_id, t, eps_hat`` from any model; shapes come from the tensor rows."""
    shapes = tensors.select(
        "tensor_id", F.col("image.height").alias("height"), F.col("image.width").alias("width"), F.col("image.channels").alias("channels")
    )
    rows = diffused.select("tensor_id", "t", "x_t").join(shapes, "tensor_id")
    rows = rows.where(F.size("x_t") == F.col("height") * F.col("width") * F.col("channels"))
    return rows.select("tensor_id", "t", "height", "width", "channels", "x_t").mapInArrow(
        _scorer(model), "tensor_id bigint, t int, eps_hat array<double>"
    )
