"""Noise schedules and the sinusoidal step encoding.

A schedule is a small dimension table keyed by step ``t`` (``T`` rows, 1,000 by
default), so it is joined to tensor rows with a broadcast hash join whose size
is bounded by the step count, never by the data.

Columns: ``t int, beta, alpha_bar, sqrt_alpha_bar, sqrt_one_minus_alpha_bar``.

* cosine (the default): ``f(t) = cos²(((t/T + s)/(1 + s))·π/2)``,
  ``alpha_bar = f(t)/f(0)`` and ``beta = clip(1 - f(t+1)/f(t), 0, 0.9999)``, so
  ``alpha_bar`` at step 0 is exactly 1.
* linear: ``beta = b0 + t·(b1 - b0)/(T - 1)`` and ``alpha_bar`` the running
  product of ``1 - beta`` up to and including ``t``.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_STEPS = 1000
COSINE_OFFSET = 0.008
LINEAR_RANGE = (1e-4, 1e-2)
BETA_MAX = 0.9999


def _cosine_f(t: Column, steps: int, s: float) -> Column:
    angle = ((t.cast("double") / steps + s) / (1 + s)) * (math.pi / 2)
    return F.pow(F.cos(angle), 2)


def cosine_schedule(spark: SparkSession, steps: int = DEFAULT_STEPS, s: float = COSINE_OFFSET) -> DataFrame:
    t = F.col("id")
    f_t = _cosine_f(t, steps, s)
    f_next = _cosine_f(t + 1, steps, s)
    f_0 = _cosine_f(F.lit(0), steps, s)
    beta = F.least(F.greatest(1 - f_next / f_t, F.lit(0.0)), F.lit(BETA_MAX))
    return _finish(spark.range(steps).select(t.cast("int").alias("t"), beta.alias("beta"), (f_t / f_0).alias("alpha_bar")))


def cosine_arrays(steps: int = DEFAULT_STEPS, s: float = COSINE_OFFSET) -> tuple[np.ndarray, np.ndarray]:
    """``beta`` and ``alpha_bar`` of the cosine schedule for every step, for loops inside tasks."""
    f = np.cos((np.arange(steps + 1) / steps + s) / (1 + s) * np.pi / 2) ** 2
    return np.clip(1 - f[1:] / f[:-1], 0.0, BETA_MAX), f[:-1] / f[0]


def linear_schedule(spark: SparkSession, steps: int = DEFAULT_STEPS, beta_range: tuple[float, float] = LINEAR_RANGE) -> DataFrame:
    b0, b1 = beta_range
    d = (b1 - b0) / (steps - 1)
    t = F.col("id")
    beta = F.lit(b0) + t.cast("double") * d
    # Running product of (1 - beta_i) for i <= t, evaluated per step row.
    alpha_bar = F.aggregate(
        F.sequence(F.lit(0), t.cast("int")),
        F.lit(1.0),
        lambda acc, i: acc * (1 - (F.lit(b0) + i.cast("double") * d)),
    )
    return _finish(spark.range(steps).select(t.cast("int").alias("t"), beta.alias("beta"), alpha_bar.alias("alpha_bar")))


def _finish(df: DataFrame) -> DataFrame:
    return df.select(
        "t",
        "beta",
        "alpha_bar",
        F.sqrt("alpha_bar").alias("sqrt_alpha_bar"),
        F.sqrt(F.greatest(1 - F.col("alpha_bar"), F.lit(0.0))).alias("sqrt_one_minus_alpha_bar"),
    )


def schedule(spark: SparkSession, kind: str = "cosine", steps: int = DEFAULT_STEPS) -> DataFrame:
    """The schedule table of a kind; an unknown kind is a ``ValueError``."""
    if kind == "cosine":
        return cosine_schedule(spark, steps)
    if kind == "linear":
        return linear_schedule(spark, steps)
    raise ValueError(f"unknown schedule kind {kind!r}; expected 'cosine' or 'linear'")


def sinusoidal_encoding(t: Column, dim: int) -> Column:
    """Encode a step column as ``sin(t·w_i)`` for all i, then ``cos(t·w_i)``.

    ``w_i = 10000^(-2i/dim)`` for ``i < ceil(dim/2)``; an odd ``dim`` drops the last
    cosine so the result has exactly ``dim`` values.
    """
    half = (dim + 1) // 2
    freqs = [10000.0 ** (-2.0 * i / dim) for i in range(half)]
    w = F.array(*[F.lit(v) for v in freqs])
    td = t.cast("double")
    sines = F.transform(w, lambda v: F.sin(td * v))
    cosines = F.slice(F.transform(w, lambda v: F.cos(td * v)), 1, dim - half)
    return F.concat(sines, cosines)
