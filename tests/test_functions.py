"""Formula-level checks: schedules, encodings, resampling, PNG codec, value maps."""

import math
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tensortables.functions import arrays, png
from tensortables.functions.schedules import cosine_schedule, linear_schedule, schedule, sinusoidal_encoding

SCHEDULE_POINTS = {
    0: (4.128422482e-05, 1.0, 1.0e-04, 9.999e-01),
    1: (4.614175274e-05, 9.999587158e-01, 1.099099099e-04, 9.997901011e-01),
    5: (6.557410596e-05, 9.997450274e-01, 1.495495495e-04, 9.992515840e-01),
    500: (3.155691442e-03, 4.938435904e-01, 5.054954955e-03, 2.743088881e-01),
    998: (7.499993929e-01, 9.715044036e-06, 9.990090090e-03, 6.365403810e-03),
    999: (9.999e-01, 2.428766907e-06, 1.0e-02, 6.301749772e-03),
}


def test_schedules_match_closed_forms(spark):
    cos = {r.t: r for r in cosine_schedule(spark).collect()}
    lin = {r.t: r for r in linear_schedule(spark).collect()}
    assert len(cos) == 1000 and len(lin) == 1000
    for t, (cb, ca, lb, la) in SCHEDULE_POINTS.items():
        assert cos[t].beta == pytest.approx(cb, rel=1e-8)
        assert cos[t].alpha_bar == pytest.approx(ca, rel=1e-8)
        assert lin[t].beta == pytest.approx(lb, rel=1e-8)
        assert lin[t].alpha_bar == pytest.approx(la, rel=1e-8)
    assert cos[0].alpha_bar == 1.0 and cos[0].sqrt_one_minus_alpha_bar == 0.0
    abar = [cos[t].alpha_bar for t in range(1000)]
    assert all(a > b for a, b in zip(abar, abar[1:]))


def test_unknown_schedule_kind_is_an_error(spark):
    with pytest.raises(ValueError):
        schedule(spark, "quadratic")


def test_sinusoidal_encoding(spark):
    df = spark.range(1).select(sinusoidal_encoding(F.lit(5), 4).alias("e4"), sinusoidal_encoding(F.lit(5), 5).alias("e5"))
    r = df.first()
    assert r.e4 == pytest.approx([-0.958924, 0.049979, 0.283662, 0.998750], abs=1e-6)
    assert r.e5 == pytest.approx([-0.958924, 0.125264, 0.003155, 0.283662, 0.992123], abs=1e-6)


def test_value_maps(spark):
    df = spark.createDataFrame([([0, 51, 255], [-2.0, 0.0, 2.0, float("nan")], [0.0, 0.5, 1.0])], "b array<int>, t array<float>, u array<float>")
    r = df.select(
        arrays.normalize_bytes(F.col("b")).alias("n"),
        arrays.denormalize(F.col("t")).alias("d"),
        arrays.to_pixel_bytes(F.col("u")).alias("p"),
        arrays.to_pixel_bytes(F.col("t")).alias("nan_pixels"),
    ).first()
    assert r.n == pytest.approx([-1.0, -0.6, 1.0], abs=1e-7)
    assert r.d[:3] == [0.0, 0.5, 1.0] and math.isnan(r.d[3])
    assert list(r.p) == [0, 127, 255]
    assert r.nan_pixels is None


def test_nearest_rounding_round_trips_every_byte(spark):
    df = spark.createDataFrame([([p / 255.0 for p in range(256)],)], "u array<double>")
    r = df.select(arrays.to_pixel_bytes(F.col("u"), "nearest").alias("p")).first()
    assert list(r.p) == list(range(256))


def _png(width, height, color_type, rows, filters):
    """A PNG with explicit per-row filter bytes (rows already filtered)."""
    raw = b"".join(bytes([f]) + bytes(r) for f, r in zip(filters, rows))

    def chunk(t, b):
        return struct.pack(">I", len(b)) + t + b + struct.pack(">I", zlib.crc32(t + b) & 0xFFFFFFFF)

    ihdr = struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0)
    return png.SIGNATURE + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def _filter(rows, bpp, ftype):
    out, prev = [], [0] * len(rows[0])
    for row in rows:
        f = []
        for i, x in enumerate(row):
            a = row[i - bpp] if i >= bpp else 0
            b = prev[i]
            c = prev[i - bpp] if i >= bpp else 0
            if ftype == 0:
                pred = 0
            elif ftype == 1:
                pred = a
            elif ftype == 2:
                pred = b
            elif ftype == 3:
                pred = (a + b) // 2
            else:
                p = a + b - c
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                pred = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
            f.append((x - pred) % 256)
        out.append(f)
        prev = row
    return out


@pytest.mark.parametrize("ftype", [0, 1, 2, 3, 4])
def test_png_filters_decode(ftype):
    rng = np.random.default_rng(ftype)
    rgb = rng.integers(0, 256, size=(5, 7, 3), dtype=np.uint8)
    rows = [[int(v) for v in r.reshape(-1)] for r in rgb]
    buf = _png(7, 5, 2, _filter(rows, 3, ftype), [ftype] * 5)
    img = png.decode(buf)
    assert (img.height, img.width, img.channels, img.mode) == (5, 7, 3, 16)
    assert np.array_equal(img.pixels, rgb[:, :, ::-1])


def test_png_layouts_and_invalid_bytes():
    rgb = np.arange(18, dtype=np.uint8).reshape(2, 3, 3) + 1
    img = png.decode(png.encode_rgb(rgb))
    assert img.pixels.reshape(-1)[:6].tolist() == [3, 2, 1, 6, 5, 4]
    gray = _png(2, 1, 0, [[10, 200]], [0])
    g = png.decode(gray)
    assert (g.channels, g.mode, g.pixels.reshape(-1).tolist()) == (1, 0, [10, 200])
    rgba = _png(1, 1, 6, [[1, 2, 3, 4]], [0])
    a = png.decode(rgba)
    assert (a.channels, a.mode, a.pixels.reshape(-1).tolist()) == (4, 24, [3, 2, 1, 4])
    assert png.decode(b"") is None
    assert png.decode(b"This file is not an image") is None
    assert png.decode(png.encode_rgb(rgb)[:-30]) is None
    assert png.stored_to_rgb(a.pixels).reshape(-1).tolist() == [1, 2, 3]


def test_step_encodings_match_numpy(spark, sf01):
    from tensortables.plans import jobs

    rows = jobs.step_encodings(spark, sf01, dim=6).limit(20).collect()
    for r in rows:
        w = 10000.0 ** (-2.0 * np.arange(3) / 6)
        assert r.encoding == pytest.approx(np.concatenate([np.sin(r.t * w), np.cos(r.t * w)]).tolist(), abs=1e-12)
