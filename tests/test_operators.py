"""Operator behaviour on small rows built here, including odd rows."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tensortables.operators import atlas, cleaning, metrics, tensors

TENSOR_SCHEMA = "tensor_id bigint, origin string, image struct<height:int,width:int,channels:int,data:array<float>>, written_at timestamp"


def _tensors(spark, n=40, side=4):
    rng = np.random.default_rng(0)
    rows = []
    t0 = dt.datetime(2022, 1, 1)
    for i in range(n):
        data = rng.uniform(-1, 1, side * side * 3).astype(np.float32).tolist()
        rows.append((i + 1, f"file:/x/{i}.png", (side, side, 3, data), t0))
    rows.append((n + 1, None, None, t0))
    return spark.createDataFrame(rows, TENSOR_SCHEMA)


def test_epoch_loss_is_unweighted(spark):
    batch = spark.createDataFrame([(0, 0, 0, 16, 16, 1.0), (0, 0, 1, 16, 16, 1.0), (0, 0, 2, 3, 3, 4.0)],
                                  "epoch int, shard int, batch_id int, rows bigint, n_elements bigint, mse double")
    assert metrics.epoch_loss(batch).first().loss == pytest.approx(2.0)
    with pytest.raises(ValueError):
        metrics.epoch_loss(batch.where("false"))


def test_atlas_layout_example(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.5, 0.25), (3, -0.25, 1.0)], "sample_id bigint, px double, py double")
    got = {r.sample_id: (r.x, r.y, r.canvas_width, r.canvas_height) for r in atlas.atlas_layout(pts).collect()}
    assert got == {1: (100, 0, 556, 656), 2: (300, 100, 556, 656), 3: (0, 400, 556, 656)}


def test_mosaic_later_sample_covers_earlier(spark):
    layout = spark.createDataFrame([(1, 0, 0, 20, 20), (2, 3, 2, 20, 20)], "sample_id bigint, x int, y int, canvas_width int, canvas_height int")
    px1 = bytes([10, 20, 30] * 16)
    px2 = bytes([200, 100, 50] * 16)
    samples = spark.createDataFrame([(1, 4, 4, px1), (2, 4, 4, px2)], "sample_id bigint, height int, width int, pixels binary")
    m = {(r.cx, r.cy): (r.sample_id, r.r) for r in atlas.atlas_mosaic(layout, samples).collect()}
    assert m[(3, 2)] == (2, 200) and m[(0, 0)] == (1, 10) and m[(2, 3)] == (1, 10)
    assert len(m) == 16 + 16 - 2


def test_mosaic_does_not_sort_pixels(spark, capsys):
    layout = spark.createDataFrame([(1, 0, 0, 20, 20)], "sample_id bigint, x int, y int, canvas_width int, canvas_height int")
    samples = spark.createDataFrame([(1, 1, 1, bytes([255, 0, 254]))], "sample_id bigint, height int, width int, pixels binary")
    mosaic = atlas.atlas_mosaic(layout, samples)
    assert mosaic.collect() == [(0, 0, 1, 255, 0, 254)]
    mosaic.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_quality_report_counts_each_row_once(spark):
    t0 = dt.datetime(2022, 1, 1)
    good = [0.0] * 48
    rows = [
        (1, "a", (4, 4, 3, good), t0),
        (2, "b", None, t0),
        (3, "c", (4, 4, 1, [0.0] * 16), t0),
        (4, "d", (4, 4, 3, [float("nan")] + good[1:]), t0),
        (5, "e", (4, 4, 3, [1.5] + good[1:]), t0),
    ]
    df = spark.createDataFrame(rows, TENSOR_SCHEMA)
    got = {r.reason: r.n_rows for r in tensors.tensor_quality_report(df, side=4).collect()}
    assert got == {"null_image": 1, "bad_shape": 1, "non_finite": 1, "out_of_range": 1, "ok": 1}


def test_transpose_round_trip(spark):
    df = _tensors(spark, n=5)
    chw = tensors.transpose_layout(df)
    back = chw.join(df, "tensor_id").select(
        "tensor_id", F.struct(F.col("image.height").alias("height"), F.col("image.width").alias("width"),
                              F.col("image.channels").alias("channels"), F.col("out").alias("data")).alias("image"))
    again = {r.tensor_id: r.out for r in tensors.transpose_layout(back, "chw_to_hwc").collect()}
    orig = {r.tensor_id: r.image.data for r in df.where("image is not null").collect()}
    assert again == orig


def test_duplicate_artist_rules(spark):
    def files(names):
        return spark.createDataFrame([(f"file:/f/{n}", 1) for n in names], "path string, length bigint")

    keys = cleaning.file_artist_keys(files(["Albrecht_1.jpg", "Albrecht_Durer_1.jpg", "Albrecht_Durer_2.jpg", "README.txt", "_hidden_1.jpg"]))
    assert {r.path: r.artist_key for r in keys.collect()}["file:/f/README.txt"] is None
    equal = {r.path: r.removed for r in cleaning.mark_duplicate_artist(keys).collect()}
    assert equal == {"file:/f/Albrecht_1.jpg": True, "file:/f/Albrecht_Durer_1.jpg": False, "file:/f/Albrecht_Durer_2.jpg": False, "file:/f/README.txt": False}
    contains = {r.path: r.removed for r in cleaning.mark_duplicate_artist(keys, match="contains").collect()}
    assert contains["file:/f/Albrecht_Durer_1.jpg"] is True
    three = cleaning.file_artist_keys(files(["Albrecht_1.jpg", "Albrecht_B_1.jpg", "Albrecht_C_1.jpg"]))
    assert not any(r.removed for r in cleaning.mark_duplicate_artist(three).collect())
    keys_ex = cleaning.file_artist_keys(files(["William_Turner_44.jpg", "A_1_22.jpg", "A_2b.jpg", "Master_of_1487_5.jpg", "Quellmoss_44 (1).jpg", "untitled-90003.jpg"]))
    assert {r.file_name: r.artist_key for r in keys_ex.collect()} == {
        "William_Turner_44.jpg": "William_Turner", "A_1_22.jpg": "A_1", "A_2b.jpg": "A",
        "Master_of_1487_5.jpg": "Master_of_1487", "Quellmoss_44 (1).jpg": "Quellmoss", "untitled-90003.jpg": None,
    }


def test_tiles_decode_to_the_mosaic(spark):
    from tensortables.functions import png

    layout = spark.createDataFrame([(1, 0, 0, 7, 5), (2, 4, 1, 7, 5)], "sample_id bigint, x int, y int, canvas_width int, canvas_height int")
    px1 = bytes([10, 20, 30] * 9)
    px2 = bytes([200, 100, 50] * 9)
    samples = spark.createDataFrame([(1, 3, 3, px1), (2, 3, 3, px2)], "sample_id bigint, height int, width int, pixels binary")
    mosaic = atlas.atlas_mosaic(layout, samples)
    covered = {(r.cx, r.cy): (r.r, r.g, r.b) for r in mosaic.collect()}
    tiles = {(r.tx, r.ty): r for r in atlas.atlas_tiles(mosaic, 7, 5, side=4).collect()}
    assert sorted(tiles) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    for (tx, ty), t in tiles.items():
        img = png.stored_to_rgb(png.decode(bytes(t.png)).pixels)
        assert img.shape == (t.height, t.width, 3) == (min(4, 5 - ty * 4), min(4, 7 - tx * 4), 3)
        for ly in range(t.height):
            for lx in range(t.width):
                want = covered.get((tx * 4 + lx, ty * 4 + ly), (0, 0, 0))
                assert tuple(int(v) for v in img[ly, lx]) == want
