"""Element-wise tensor expressions over ``array<float>`` columns.

These are higher-order Spark SQL functions, so they run in the JVM and need no
Python worker. Tensors are flat, row-major, channel-last (HWC) arrays; element
``(y, x, c)`` sits at ``(y*width + x)*channels + c``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_bytes(values: Column) -> Column:
    """Byte values 0..255 to floats in [-1, 1]: ``v/255*2 - 1``."""
    return F.transform(values, lambda v: (v.cast("double") / 255.0 * 2.0 - 1.0).cast("float"))


def denormalize(values: Column, as_type: str = "float") -> Column:
    """``clamp((v + 1)/2, 0, 1)``; NaN stays NaN instead of becoming a bound."""
    def one(v: Column) -> Column:
        half = (v.cast("double") + 1.0) / 2.0
        clamped = F.least(F.greatest(half, F.lit(0.0)), F.lit(1.0))
        return F.when(F.isnan(v), v.cast("double")).otherwise(clamped).cast(as_type)
    return F.transform(values, one)


def any_nan(values: Column) -> Column:
    return F.exists(values, lambda v: F.isnan(v))


def all_finite(values: Column) -> Column:
    return F.forall(values, lambda v: ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))


def bytes_from_ints(values: Column) -> Column:
    """Pack an array of ints 0..255 into a binary column, one byte each."""
    return F.unhex(F.array_join(F.transform(values, lambda v: F.lpad(F.hex(v), 2, "0")), ""))


def unit_to_byte(v: Column, rounding: str = "truncate") -> Column:
    """A [0, 1] value to a byte: ``floor(v*255)`` or, for 'nearest', ``floor(v*255 + 0.5)``."""
    clamped = F.least(F.greatest(v.cast("double"), F.lit(0.0)), F.lit(1.0))
    if rounding == "truncate":
        return F.floor(clamped * 255.0).cast("int")
    if rounding == "nearest":
        return F.floor(clamped * 255.0 + 0.5).cast("int")
    raise ValueError(f"unknown rounding {rounding!r}; expected 'truncate' or 'nearest'")


def to_pixel_bytes(values: Column, rounding: str = "truncate") -> Column:
    """[0, 1] floats to a binary of bytes; any NaN element gives null."""
    packed = bytes_from_ints(F.transform(values, lambda v: unit_to_byte(v, rounding)))
    return F.when(any_nan(values), F.lit(None).cast("binary")).otherwise(packed)


def hwc_to_chw(data: Column, height: Column, width: Column, channels: Column) -> Column:
    """Channel-last to channel-first: ``out[c*H*W + y*W + x] = data[(y*W + x)*C + c]``."""
    hw = height * width
    return F.transform(data, lambda _v, j: F.get(data, F.pmod(j, hw) * channels + F.floor(j / hw).cast("int")))


def chw_to_hwc(data: Column, height: Column, width: Column, channels: Column) -> Column:
    """Channel-first to channel-last: ``out[(y*W + x)*C + c] = data[c*H*W + y*W + x]``."""
    hw = height * width
    return F.transform(data, lambda _v, j: F.get(data, F.pmod(j, channels) * hw + F.floor(j / channels).cast("int")))


def sum_squared_difference(a: Column, b: Column) -> Column:
    """``sum_i (a[i] - b[i])²`` in double; NaN anywhere gives NaN."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.pow(x.cast("double") - y.cast("double"), 2)), F.lit(0.0), lambda acc, v: acc + v)
