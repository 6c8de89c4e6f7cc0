"""Reverse diffusion: sampling images from noise with an affine noise predictor.

Each sample request (``sample_id, model_id, seed, height, width``) runs the whole
reverse chain ``t = T-1 … 0`` inside one Arrow task, vectorized over the requests
of a batch that share a shape; the step loop never becomes a chain of Spark
plans. Only the chosen frames are emitted (``keep_steps``), each denormalized to
[0, 1], so a 1,000-step trajectory never materializes. Model parameters join the
requests on ``model_id`` as one row of 20 values per model.

Draws use NumPy's Philox generator keyed on the request's seed, so reruns with
the same seed (and model and shape) reproduce the same images and activations.

The frame "at step t" is the state after the update of step t, so ``t = 0`` is
the last frame and ``t = 1`` the one before it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import arrow
from ..functions.noise import noise_blocks
from ..functions.schedules import COSINE_OFFSET, DEFAULT_STEPS, LINEAR_RANGE
from .models import N_BUCKETS, affine_params
from .network import groups
from .partitioning import spread

FRAME_SCHEMA = "sample_id bigint, t int, frame array<float>"


def _schedule_arrays(kind: str, steps: int) -> tuple[np.ndarray, np.ndarray]:
    t = np.arange(steps, dtype=np.float64)
    if kind == "cosine":
        def f(v):
            return np.cos(((v / steps + COSINE_OFFSET) / (1 + COSINE_OFFSET)) * np.pi / 2) ** 2
        alpha_bar = f(t) / f(0.0)
        beta = np.clip(1 - f(t + 1) / f(t), 0.0, 0.9999)
    elif kind == "linear":
        b0, b1 = LINEAR_RANGE
        beta = b0 + t * (b1 - b0) / (steps - 1)
        alpha_bar = np.cumprod(1 - beta)
    else:
        raise ValueError(f"unknown schedule kind {kind!r}; expected 'cosine' or 'linear'")
    return beta, alpha_bar


def _sampler(steps: int, kind: str, keep: tuple[int, ...], model=None):
    beta, alpha_bar = _schedule_arrays(kind, steps)
    one_minus = 1 - alpha_bar
    coef = np.where(one_minus > 0, beta / np.sqrt(np.where(one_minus > 0, one_minus, 1.0)), 0.0)
    inv = 1 / np.sqrt(1 - beta)
    keep_set = set(keep)

    def affine_states(x, gens, a, b):
        """The states at the kept steps. As each step is affine, all steps in between add up in one product."""
        bucket = np.minimum(N_BUCKETS - 1, N_BUCKETS * np.arange(steps) // steps)
        factor, summand = (1 - coef * a[:, bucket]) * inv, -coef * inv * b[:, bucket]
        t = steps - 1
        for noise in noise_blocks(gens, x.shape[1:], steps - 1):
            while noise.shape[1]:
                last = max([k for k in keep_set if k <= t] + [t - noise.shape[1] + 1])
                done = np.arange(t, last - 1, -1)
                # What the steps after each of these multiply its result by.
                later = np.cumprod(np.hstack([np.ones((len(x), 1)), factor[:, done[:0:-1]]]), axis=1)[:, ::-1]
                x = x * (later[:, :1] * factor[:, t:t + 1]) + (later * summand[:, done]).sum(axis=1, keepdims=True)
                x += ((later * np.sqrt(beta[done]))[:, None, :] @ noise[:, :len(done)])[:, 0]
                yield last, x
                noise, t = noise[:, len(done):], last - 1
        yield 0, x * factor[:, :1] + summand[:, :1]

    def model_states(x, gens, h, w):
        noise = (block[:, k] for block in noise_blocks(gens, x.shape[1:], steps - 1) for k in range(block.shape[1]))
        for t in range(steps - 1, -1, -1):
            chw = x.reshape(len(x), h, w, 3).transpose(0, 3, 1, 2)
            pred = model.predict(np.ascontiguousarray(chw), np.full(len(x), t, dtype=np.int64))
            eps_hat = np.asarray(pred, dtype=np.float64).transpose(0, 2, 3, 1).reshape(len(x), -1)
            x = (x - coef[t] * eps_hat) * inv[t]
            if t > 0:
                x += np.sqrt(beta[t]) * next(noise)
            yield t, x

    def run(batches):
        for batch in batches:
            ids = batch.column("sample_id").to_numpy(zero_copy_only=False)
            seeds = batch.column("seed").to_numpy(zero_copy_only=False)
            if model is None:
                s_off, scales = arrow.list_values(batch.column("scale"))
                h_off, shifts = arrow.list_values(batch.column("shift"))
            out_id, out_t, frames = [], [], []
            for h, w, rows in groups(batch):
                if model is None:
                    a = np.stack([scales[s_off[i]:s_off[i + 1]] for i in rows]).astype(np.float64)
                    b = np.stack([shifts[h_off[i]:h_off[i + 1]] for i in rows]).astype(np.float64)
                gens = [np.random.Generator(np.random.Philox(key=int(seeds[i]) & ((1 << 64) - 1))) for i in rows]
                x = np.stack([g.standard_normal(h * w * 3) for g in gens])
                for t, x in affine_states(x, gens, a, b) if model is None else model_states(x, gens, h, w):
                    if t in keep_set:
                        frame = np.clip((x + 1) / 2, 0.0, 1.0)
                        for j, i in enumerate(rows):
                            out_id.append(int(ids[i])); out_t.append(t)
                            frames.append(frame[j].astype(np.float32))
            if out_id:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(out_id, pa.int64()),
                        pa.array(out_t, pa.int32()),
                        arrow.list_array(frames, pa.float32()),
                    ],
                    names=["sample_id", "t", "frame"],
                )
    return run


def model_rows(model_weights: DataFrame) -> DataFrame:
    """One row per model: ``model_id, scale array<double>, shift array<double>`` (10 each)."""
    params = affine_params(model_weights)
    return params.groupBy("model_id").agg(
        F.sort_array(F.collect_list(F.struct("k", "scale", "shift"))).alias("p")
    ).select("model_id", F.col("p.scale").alias("scale"), F.col("p.shift").alias("shift"))


def sample(requests: DataFrame, model_weights: DataFrame, keep_steps: tuple[int, ...] = (1, 0),
           steps: int = DEFAULT_STEPS, kind: str = "cosine") -> DataFrame:
    """``sample_id, t, frame`` for each request and kept step.

    A request for a model that is not stored is an error.
    """
    models = model_rows(model_weights)
    compact = spread(requests.select("sample_id", "model_id", "seed", "height", "width"), "sample_id", 64)
    joined = compact.join(F.broadcast(models), "model_id", "left")
    unknown = F.raise_error(F.concat(F.lit("no stored model "), F.coalesce(F.col("model_id").cast("string"), F.lit("null"))))
    joined = joined.withColumn("scale", F.coalesce("scale", unknown.cast("array<double>")))
    return joined.select("sample_id", "seed", "height", "width", "scale", "shift").mapInArrow(
        _sampler(steps, kind, tuple(sorted(set(keep_steps), reverse=True))), FRAME_SCHEMA
    )


def sample_with(requests: DataFrame, model, keep_steps: tuple[int, ...] = (1, 0),
                steps: int = DEFAULT_STEPS, kind: str = "cosine") -> DataFrame:
    """As ``sample``, with any model object exposing ``predict(x[B,C,H,W], t[B])``.

    The model is shipped to each task with the closure; requests need
    ``sample_id, seed, height, width``.
    """
    compact = spread(requests.select("sample_id", "seed", "height", "width"), "sample_id", 64)
    return compact.mapInArrow(_sampler(steps, kind, tuple(sorted(set(keep_steps), reverse=True)), model), FRAME_SCHEMA)


def sample_trajectories(requests: DataFrame, model_weights: DataFrame, keep_steps: tuple[int, ...] = (999, 500, 100, 10, 5, 1, 0),
                        steps: int = DEFAULT_STEPS) -> DataFrame:
    """``sample_id, t, frame``: the denormalized frames at ``keep_steps``."""
    return sample(requests, model_weights, keep_steps, steps).select("sample_id", "t", "frame")


def pick_frame(trajectories: DataFrame, keep_t: int = 1) -> DataFrame:
    """``sample_id, pixels``: the frame at ``keep_t`` as bytes ``floor(v·255)``."""
    from ..functions.arrays import to_pixel_bytes

    chosen = trajectories.where(F.col("t") == F.lit(int(keep_t)))
    return chosen.select("sample_id", to_pixel_bytes(F.col("frame"), "truncate").alias("pixels"))
