"""Atlas: integer placement of 2-D points, the painted mosaic, and PNG tiles.

The canvas has no size bound, so nothing here builds it whole. The mosaic is a
table of covered pixels: each sample's pixels are emitted at their canvas
positions inside Arrow tasks and the top sample per pixel (largest id, since
samples are painted in ascending id order) is chosen by a ``max_by`` aggregation
that combines map-side, so even a pixel covered by a third of all samples costs
one partial row per task. Tiles group pixels by ``(tx, ty)``; a tile holds at
most ``L²`` pixel rows whatever the data size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import png

SCALE = 400
DEFAULT_MARGIN = 256
DEFAULT_TILE = 256


def activation_points(samples: DataFrame) -> DataFrame:
    """Stand-in 2-D points ``sample_id, px, py``: the first two activation values."""
    rows = usable_activations(samples)
    return rows.select("sample_id", F.get("activation", 0).cast("double").alias("px"), F.get("activation", 1).cast("double").alias("py"))


def usable_activations(samples: DataFrame) -> DataFrame:
    """Samples whose activation is present and holds no NaN."""
    act = F.col("activation")
    return samples.where(act.isNotNull() & ~F.exists(act, lambda v: F.isnan(v)))


def atlas_layout(points: DataFrame, margin: int = DEFAULT_MARGIN, scale: float = SCALE) -> DataFrame:
    """``sample_id, x, y, canvas_width, canvas_height`` from ``sample_id, px, py``.

    ``x = round(px·scale)`` (halves to even) minus the minimum over all points, the
    same for y; the canvas is the maximum plus ``margin`` per axis. The global
    minima and maxima are one aggregated row, read back as four scalars.
    """
    placed = points.select(
        "sample_id",
        F.bround(F.col("px") * scale).cast("long").alias("_x"),
        F.bround(F.col("py") * scale).cast("long").alias("_y"),
    )
    bounds = placed.agg(F.min("_x"), F.min("_y"), F.max("_x"), F.max("_y")).first()
    if bounds is None or bounds[0] is None:
        schema = "sample_id bigint, x int, y int, canvas_width int, canvas_height int"
        return points.sparkSession.createDataFrame([], schema)
    min_x, min_y, max_x, max_y = (int(v) for v in bounds)
    return placed.select(
        "sample_id",
        (F.col("_x") - min_x).cast("int").alias("x"),
        (F.col("_y") - min_y).cast("int").alias("y"),
        F.lit(max_x - min_x + margin).cast("int").alias("canvas_width"),
        F.lit(max_y - min_y + margin).cast("int").alias("canvas_height"),
    )


_PIXEL_SCHEMA = "cx int, cy int, sample_id bigint, rgb int"


def _emit_pixels(batches):
    for batch in batches:
        cols = batch.to_pydict()
        out_cx, out_cy, out_id, out_rgb = [], [], [], []
        for sid, x0, y0, w, h, cw, ch, pixels in zip(
            cols["sample_id"], cols["x"], cols["y"], cols["width"], cols["height"],
            cols["canvas_width"], cols["canvas_height"], cols["pixels"],
        ):
            if pixels is None or len(pixels) != w * h * 3:
                continue
            img = np.frombuffer(pixels, dtype=np.uint8).reshape(h, w, 3)
            ys, xs = np.mgrid[0:h, 0:w]
            cx = xs + x0
            cy = ys + y0
            inside = (cx >= 0) & (cx < cw) & (cy >= 0) & (cy < ch)
            if not inside.any():
                continue
            out_cx.append(cx[inside].astype(np.int32))
            out_cy.append(cy[inside].astype(np.int32))
            out_id.append(np.full(int(inside.sum()), sid, dtype=np.int64))
            out_rgb.append(img[inside].astype(np.int32) @ np.array([1 << 16, 1 << 8, 1], dtype=np.int32))
        if out_cx:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(v)) for v in (out_cx, out_cy, out_id, out_rgb)],
                names=["cx", "cy", "sample_id", "rgb"],
            )


def atlas_mosaic(layout: DataFrame, samples: DataFrame) -> DataFrame:
    """``cx, cy, sample_id, r, g, b`` per covered canvas pixel; uncovered pixels give no row."""
    placed = layout.join(samples.select("sample_id", "height", "width", "pixels"), "sample_id")
    exploded = placed.select("sample_id", "x", "y", "width", "height", "canvas_width", "canvas_height", "pixels").mapInArrow(
        _emit_pixels, _PIXEL_SCHEMA
    )
    # Plain numbers are aggregated by hash; a struct per pixel would make Spark sort all pixels.
    top = exploded.groupBy("cx", "cy").agg(F.max("sample_id").alias("sample_id"), F.max_by("rgb", "sample_id").alias("rgb"))
    channel = lambda shift: F.shiftright("rgb", shift).bitwiseAND(F.lit(255))
    return top.select("cx", "cy", "sample_id", channel(16).alias("r"), channel(8).alias("g"), channel(0).alias("b"))


def _tile_painter(side: int):
    def paint(key, pdf):
        import pandas as pd

        tx, ty = int(key[0]), int(key[1])
        width = int(pdf["tile_w"].iloc[0])
        height = int(pdf["tile_h"].iloc[0])
        canvas = np.zeros((height, width, 3), dtype=np.uint8)
        px = pdf[pdf["cx"] >= 0]
        if len(px):
            lx = px["cx"].to_numpy() - tx * side
            ly = px["cy"].to_numpy() - ty * side
            canvas[ly, lx, 0] = px["r"].to_numpy()
            canvas[ly, lx, 1] = px["g"].to_numpy()
            canvas[ly, lx, 2] = px["b"].to_numpy()
        return pd.DataFrame(
            {
                "tx": [tx],
                "ty": [ty],
                "width": [width],
                "height": [height],
                "file_name": [f"atlas_{tx}_{ty}.png"],
                "png": [png.encode_rgb(canvas)],
            }
        )
    return paint


def atlas_tiles(mosaic: DataFrame, canvas_width: int, canvas_height: int, side: int = DEFAULT_TILE) -> DataFrame:
    """``tx, ty, width, height, file_name, png`` for every tile of the canvas, covered or not.

    Every tile gets one sentinel row so empty tiles are painted black; a tile's
    group holds at most ``side²`` pixel rows plus that sentinel.
    """
    spark = mosaic.sparkSession
    n_tx = -(-canvas_width // side)
    n_ty = -(-canvas_height // side)
    grid = spark.range(n_tx * n_ty).select(
        (F.col("id") % n_tx).cast("int").alias("tx"), (F.col("id") / n_tx).cast("int").alias("ty")
    )
    grid = grid.select(
        "tx",
        "ty",
        F.lit(-1).alias("cx"),
        F.lit(-1).alias("cy"),
        F.lit(0).alias("r"),
        F.lit(0).alias("g"),
        F.lit(0).alias("b"),
    )
    pixels = mosaic.select(
        F.floor(F.col("cx") / side).cast("int").alias("tx"),
        F.floor(F.col("cy") / side).cast("int").alias("ty"),
        "cx", "cy", "r", "g", "b",
    )
    rows = pixels.unionByName(grid)
    rows = rows.withColumn("tile_w", F.least(F.lit(side), F.lit(canvas_width) - F.col("tx") * side).cast("int"))
    rows = rows.withColumn("tile_h", F.least(F.lit(side), F.lit(canvas_height) - F.col("ty") * side).cast("int"))
    return rows.groupBy("tx", "ty").applyInPandas(
        _tile_painter(side), "tx int, ty int, width int, height int, file_name string, png binary"
    )


# Reference SQL (DuckDB) over generated_samples: stand-in points, margin 256.
ATLAS_LAYOUT_SQL = """
WITH p AS (SELECT sample_id, activation[1]::DOUBLE AS px, activation[2]::DOUBLE AS py FROM generated_samples
           WHERE activation IS NOT NULL AND NOT coalesce(list_bool_or(list_transform(activation, lambda v: isnan(v))), false)),
q AS (SELECT sample_id, round_even(px * 400, 0)::BIGINT AS x, round_even(py * 400, 0)::BIGINT AS y FROM p)
SELECT sample_id, (x - min(x) OVER ())::INT AS x, (y - min(y) OVER ())::INT AS y,
       (max(x) OVER () - min(x) OVER () + 256)::INT AS canvas_width,
       (max(y) OVER () - min(y) OVER () + 256)::INT AS canvas_height
FROM q
"""

ATLAS_MOSAIC_SQL = f"""
WITH l AS ({ATLAS_LAYOUT_SQL}),
s AS (SELECT sample_id, height, width, hex(pixels) AS hx FROM generated_samples WHERE octet_length(pixels) = height * width * 3),
e AS (SELECT l.sample_id, l.x, l.y, l.canvas_width AS cw, l.canvas_height AS ch, s.width, s.hx,
             unnest(range(0, s.height * s.width)) AS i
      FROM l JOIN s ON l.sample_id = s.sample_id),
p AS (SELECT sample_id, (x + i % width)::INT AS cx, (y + i // width)::INT AS cy, cw, ch,
             ('0x' || substr(hx, 6 * i + 1, 2))::INT AS r, ('0x' || substr(hx, 6 * i + 3, 2))::INT AS g,
             ('0x' || substr(hx, 6 * i + 5, 2))::INT AS b
      FROM e)
SELECT cx, cy, max(sample_id) AS sample_id, arg_max(r, sample_id) AS r, arg_max(g, sample_id) AS g, arg_max(b, sample_id) AS b
FROM p WHERE cx < cw AND cy < ch GROUP BY cx, cy
"""
