"""Writes: versioned tables, build-once materialization, validated tensor writes, PNG export."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tensortables.functions import png
from tensortables.sources import png_files, tables


def _fresh():
    return tempfile.mkdtemp(prefix="tensortables-write-")


def test_png_export_decodes_to_the_pixels(spark):
    rng = np.random.default_rng(1)
    px = rng.integers(0, 256, size=(3, 5, 3), dtype=np.uint8)
    rows = [(7, 3, 5, px.tobytes()), (8, 2, 2, b"\x00" * 5)]
    df = spark.createDataFrame(rows, "sample_id bigint, height int, width int, pixels binary")
    encoded = png_files.encode_pixel_rows(df, "sample_id", "progress")
    out = _fresh()
    png_files.write_png_files(encoded, out)
    assert os.listdir(out) == ["progress7.png"]
    with open(os.path.join(out, "progress7.png"), "rb") as fh:
        img = png.decode(fh.read())
    assert np.array_equal(png.stored_to_rgb(img.pixels), px)


def test_tensor_previews_round_trip_bytes(spark):
    p = np.arange(48) * 5 % 256
    data = (p / 255.0 * 2 - 1).astype(np.float32).tolist()
    schema = "tensor_id bigint, image struct<height:int,width:int,channels:int,data:array<float>>"
    df = spark.createDataFrame([(1, (4, 4, 3, data)), (2, (4, 4, 3, [float("nan")] * 48))], schema)
    got = {r.tensor_id: r.png for r in png_files.encode_tensor_previews(df).collect()}
    assert list(got) == [1]
    img = png.decode(bytes(got[1]))
    assert png.stored_to_rgb(img.pixels).reshape(-1).tolist() == p.tolist()
