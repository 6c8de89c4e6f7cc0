"""Tensor-table operators: layout changes, value maps, validation and rerun removal.

A tensor row is ``tensor_id, origin, image struct<height, width, channels,
data array<float>>, written_at``. All of these are JVM-side projections or
aggregations; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import arrays

REASONS = ["null_image", "bad_shape", "non_finite", "out_of_range", "ok"]


def _shape_ok(image: Column) -> Column:
    h, w, c, data = image["height"], image["width"], image["channels"], image["data"]
    return h.isNotNull() & w.isNotNull() & c.isNotNull() & (F.size(data) == h * w * c)


def transpose_layout(tensors: DataFrame, direction: str = "hwc_to_chw") -> DataFrame:
    """``tensor_id, out``: the data moved between channel-last and channel-first layout."""
    img = F.col("image")
    rows = tensors.where(img.isNotNull() & img["data"].isNotNull() & _shape_ok(img))
    if direction == "hwc_to_chw":
        out = arrays.hwc_to_chw(img["data"], img["height"], img["width"], img["channels"])
    elif direction == "chw_to_hwc":
        out = arrays.chw_to_hwc(img["data"], img["height"], img["width"], img["channels"])
    else:
        raise ValueError(f"unknown direction {direction!r}; expected 'hwc_to_chw' or 'chw_to_hwc'")
    return rows.select("tensor_id", out.alias("out"))


def channel_first_rows(tensors: DataFrame) -> DataFrame:
    """The training row transform: ``tensor_id, height, width, channels, data_chw``.

    A null image gives null fields; a data length other than H*W*C gives null data.
    """
    img = F.col("image")
    chw = arrays.hwc_to_chw(img["data"], img["height"], img["width"], img["channels"])
    return tensors.select(
        "tensor_id",
        img["height"].alias("height"),
        img["width"].alias("width"),
        img["channels"].alias("channels"),
        F.when(img.isNotNull() & img["data"].isNotNull() & _shape_ok(img), chw).alias("data_chw"),
    )


def denormalize_tensors(tensors: DataFrame) -> DataFrame:
    """``tensor_id, data01`` with values mapped from [-1, 1] to [0, 1] and clamped."""
    img = F.col("image")
    rows = tensors.where(img.isNotNull() & img["data"].isNotNull())
    return rows.select("tensor_id", arrays.denormalize(img["data"]).alias("data01"))


def tensor_to_pixels(denormalized: DataFrame, rounding: str = "truncate") -> DataFrame:
    """``tensor_id, pixels``: one byte per [0, 1] value; any NaN gives null pixels."""
    return denormalized.select("tensor_id", arrays.to_pixel_bytes(F.col("data01"), rounding).alias("pixels"))


def failure_reason(image: Column, side: int, channels: int = 3) -> Column:
    """The first validation rule a row breaks, or 'ok'."""
    data = image["data"]
    bad_shape = ~(
        (image["height"] == side) & (image["width"] == side) & (image["channels"] == channels) & _shape_ok(image)
    )
    non_finite = ~arrays.all_finite(data)
    out_of_range = F.exists(data, lambda v: (v < -1.0) | (v > 1.0))
    # Most rows pass, and both extremes are found many times as fast as each value is judged; NaN counts as the largest.
    in_range = (F.array_min(data) >= -1.0) & (F.array_max(data) <= 1.0)
    return (
        F.when(image.isNull() | data.isNull(), F.lit("null_image"))
        .when(F.coalesce(bad_shape, F.lit(True)), F.lit("bad_shape"))
        .when(in_range, F.lit("ok"))
        .when(non_finite, F.lit("non_finite"))
        .when(out_of_range, F.lit("out_of_range"))
        .otherwise(F.lit("ok"))
    )


def tensor_quality_report(tensors: DataFrame, side: int = 16, channels: int = 3) -> DataFrame:
    """``reason, n_rows`` for all five reasons, zero counts included."""
    counts = tensors.select(failure_reason(F.col("image"), side, channels).alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    spark = tensors.sparkSession
    all_reasons = spark.createDataFrame([(r,) for r in REASONS], "reason string")
    return all_reasons.join(F.broadcast(counts), "reason", "left").select(
        "reason", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )


def dedupe_reruns(tensors: DataFrame) -> DataFrame:
    """``tensor_id, origin, written_at``: one row per non-null origin (latest write wins).

    Ties on ``written_at`` go to the larger id. Rows without an origin are all
    kept. ``max_by`` is combined map-side, so a hot origin does not gather in one
    task.
    """
    keyed = tensors.where(F.col("origin").isNotNull()).groupBy("origin").agg(
        F.max_by(F.struct("tensor_id", "written_at"), F.struct("written_at", "tensor_id")).alias("kept")
    )
    kept = keyed.select(F.col("kept.tensor_id").alias("tensor_id"), "origin", F.col("kept.written_at").alias("written_at"))
    orphans = tensors.where(F.col("origin").isNull()).select("tensor_id", "origin", "written_at")
    return kept.unionByName(orphans)


# Reference SQL (DuckDB) over the train_tensors table (side 16).
DEDUPE_TENSOR_RERUNS_SQL = """
SELECT tensor_id, origin, written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY origin ORDER BY written_at DESC, tensor_id DESC) AS rn
  FROM train_tensors WHERE origin IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT tensor_id, origin, written_at FROM train_tensors WHERE origin IS NULL
"""

TENSOR_QUALITY_REPORT_SQL = """
WITH r AS (
  SELECT CASE
    WHEN image IS NULL OR image.data IS NULL THEN 'null_image'
    WHEN coalesce(NOT (image.height = 16 AND image.width = 16 AND image.channels = 3
                       AND len(image.data) = image.height * image.width * image.channels), true) THEN 'bad_shape'
    WHEN coalesce(list_bool_or(list_transform(image.data, lambda v: isnan(v) OR isinf(v))), false) THEN 'non_finite'
    WHEN coalesce(list_bool_or(list_transform(image.data, lambda v: v < -1 OR v > 1)), false) THEN 'out_of_range'
    ELSE 'ok' END AS reason
  FROM train_tensors),
reasons AS (SELECT * FROM (VALUES ('null_image'), ('bad_shape'), ('non_finite'), ('out_of_range'), ('ok')) t(reason))
SELECT reasons.reason, count(r.reason) AS n_rows FROM reasons LEFT JOIN r ON r.reason = reasons.reason GROUP BY reasons.reason
"""

DENORMALIZE_TENSORS_SQL = """
SELECT tensor_id,
       list_transform(image.data, lambda v: CASE WHEN isnan(v) THEN v
                                            ELSE least(greatest((v::DOUBLE + 1) / 2, 0), 1)::FLOAT END) AS data01
FROM train_tensors WHERE image IS NOT NULL AND image.data IS NOT NULL
"""

TRANSPOSE_LAYOUT_SQL = """
WITH t AS (SELECT tensor_id, image.height AS h, image.width AS w, image.channels AS c, image.data AS d
           FROM train_tensors WHERE image IS NOT NULL AND image.data IS NOT NULL
             AND len(image.data) = image.height * image.width * image.channels)
SELECT tensor_id, list_transform(range(0, len(d)), lambda j: d[((j % (h * w)) * c + j // (h * w)) + 1]) AS out FROM t
"""

READ_TENSOR_TABLE_SQL = """
SELECT tensor_id, image.height AS height, image.width AS width, image.channels AS channels,
       CASE WHEN image IS NOT NULL AND image.data IS NOT NULL
                 AND len(image.data) = image.height * image.width * image.channels
            THEN list_transform(range(0, len(image.data)), lambda j: image.data[((j % (image.height * image.width)) * image.channels
                                                                         + j // (image.height * image.width)) + 1])
       END AS data_chw
FROM train_tensors
"""

TENSOR_TO_PIXELS_SQL = f"""
WITH d AS ({DENORMALIZE_TENSORS_SQL})
SELECT tensor_id,
       CASE WHEN coalesce(list_bool_or(list_transform(data01, lambda v: isnan(v))), false) THEN NULL
            ELSE unhex(array_to_string(list_transform(data01, lambda v: lpad(to_hex(floor(least(greatest(v::DOUBLE, 0), 1) * 255)::INT), 2, '0')), ''))
       END AS pixels
FROM d
"""
