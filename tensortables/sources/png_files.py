"""PNG export: encode image rows in Arrow tasks and write one file per row.

Encoding (``encode_*``) is a pure, lazy DataFrame transformation giving
``file_name, png`` columns, so the bytes can be inspected or stored as a table.
``write_png_files`` is the action that writes them, through ``sources.file_sink``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import arrays, arrow, png
from .file_sink import write_files


def _encode_pixel_batches(batches):
    for batch in batches:
        cols = batch.to_pydict()
        encoded = []
        for h, w, pixels in zip(cols["height"], cols["width"], cols["pixels"]):
            encoded.append(png.encode_rgb(np.frombuffer(pixels, dtype=np.uint8).reshape(h, w, 3)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(cols["row_id"], pa.int64()), pa.array(cols["file_name"], pa.string()), pa.array(encoded, pa.binary())],
            names=["row_id", "file_name", "png"],
        )


def encode_pixel_rows(rows: DataFrame, id_col: str, prefix: str = "") -> DataFrame:
    """``<id_col>, file_name, png`` for rows with ``height, width, pixels`` (RGB bytes).

    Rows whose pixel count is not ``height·width·3`` are rejected.
    """
    ok = rows.where(F.col("pixels").isNotNull() & (F.length("pixels") == F.col("height") * F.col("width") * 3))
    named = ok.select(
        F.col(id_col).cast("long").alias("row_id"),
        F.concat(F.lit(prefix), F.col(id_col).cast("string"), F.lit(".png")).alias("file_name"),
        "height",
        "width",
        "pixels",
    )
    out = named.mapInArrow(_encode_pixel_batches, "row_id bigint, file_name string, png binary")
    return out.withColumnRenamed("row_id", id_col)


def _tensor_pixel_batches(batches):
    for batch in batches:
        # Values are read in place: as Python numbers they would take many times the memory.
        offsets, values = arrow.list_values(batch.column("data"))
        encoded = []
        for h, w, start, stop in zip(batch.column("height").to_pylist(), batch.column("width").to_pylist(), offsets, offsets[1:]):
            v = values[start:stop].astype(np.float64)
            b = np.floor(np.clip((v + 1.0) / 2.0, 0.0, 1.0) * 255.0 + 0.5).astype(np.uint8)
            encoded.append(png.encode_rgb(b.reshape(h, w, 3)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("tensor_id"), batch.column("file_name"), pa.array(encoded, pa.binary())],
            names=["tensor_id", "file_name", "png"],
        )


def encode_tensor_previews(tensors: DataFrame) -> DataFrame:
    """``tensor_id, file_name, png`` for valid RGB tensor rows, rounded to the nearest byte."""
    img = F.col("image")
    ok = tensors.where(
        img.isNotNull()
        & img["data"].isNotNull()
        & (img["channels"] == 3)
        & (F.size(img["data"]) == img["height"] * img["width"] * 3)
        & arrays.all_finite(img["data"])
    )
    named = ok.select(
        "tensor_id",
        F.concat(F.col("tensor_id").cast("string"), F.lit(".png")).alias("file_name"),
        img["height"].alias("height"),
        img["width"].alias("width"),
        img["data"].alias("data"),
    )
    return named.mapInArrow(_tensor_pixel_batches, "tensor_id bigint, file_name string, png binary")


def write_png_files(encoded: DataFrame, folder: str) -> None:
    """Write every ``file_name, png`` row as a file in ``folder``, which may be on any filesystem."""
    write_files(encoded.select("file_name", F.col("png").alias("content")), folder)
