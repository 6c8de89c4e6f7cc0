"""Jobs of a bottleneck network over tables: loading, sampling, variations, errors.

The network (see ``functions.bottleneck``) is a few thousand numbers and travels with
the tasks. A task works on many images at once, kept as patches from the first step to
the last. All noise comes from generators keyed by a seed, so neither the order of rows
nor a repeated task changes a result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import arrow
from ..functions.bottleneck import PATCH, BottleneckNetwork, flat_activation, to_images, to_patches
from ..functions.noise import noise_blocks
from ..functions.schedules import DEFAULT_STEPS, cosine_arrays
from ..session import materialize
from .partitioning import spread

#: Numbers that one group of images may hold while a task works on it.
GROUP_VALUES = 1 << 16
NETWORK_SCHEMA = "layer string, n_out int, n_in int, values array<double>"


def load(network_weights: DataFrame, network_id: int) -> BottleneckNetwork:
    """The stored network of this id; an unknown one is an error."""
    stored = network_weights.where(F.col("network_id") == network_id).groupBy("layer").agg(F.min(F.struct("n_out", "n_in", "values")).alias("w")).collect()
    if not stored:
        raise ValueError(f"network_id {network_id} is not in the network table")
    return BottleneckNetwork({r.layer: np.reshape(r.w["values"], (r.w["n_out"], r.w["n_in"])) for r in stored})


def as_table(spark: SparkSession, network: BottleneckNetwork) -> DataFrame:
    """``layer, n_out, n_in, values``, row-major."""
    return spark.createDataFrame([(name, *w.shape, w.ravel().tolist()) for name, w in network.layers.items()], NETWORK_SCHEMA)


def _key(seed: int, row: int) -> np.ndarray:
    return np.array([k & (2**64 - 1) for k in (seed, row)]).astype(np.uint64)


def generator(seed: int, row: int = 0) -> np.random.Generator:
    """Random draws that depend on a seed and a row's id, and nothing else."""
    return np.random.Generator(np.random.Philox(key=_key(seed, row)))


def generators(seed: int, rows: Iterable[int]) -> Iterator[np.random.Generator]:
    """``generator(seed, row)`` for each row in turn: one generator that is set anew, as making one takes longer than its use."""
    shared = generator(seed)
    state = shared.bit_generator.state
    for row in rows:
        state["state"]["key"] = _key(seed, row)
        shared.bit_generator.state = state
        yield shared


def to_bytes(images: np.ndarray) -> np.ndarray:
    """Values in [-1, 1], clamped, as bytes, rounded down."""
    return np.floor(np.clip((images + 1) / 2, 0, 1) * 255).astype(np.uint8)


def reverse(network: BottleneckNetwork, x: np.ndarray, draws: list[np.random.Generator], first: int, last: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Denoise patches from step ``first`` to ``last``: each step with the state it reads and its bottleneck.

    The state after the last step comes at the end, as step ``last - 1`` with no bottleneck.
    All steps use the same memory: copy what is needed beyond its step.
    """
    beta, alpha_bar = cosine_arrays(DEFAULT_STEPS)
    noise = (block[:, k] for block in noise_blocks(draws, x.shape[1:], first - max(last, 1) + 1) for k in range(block.shape[1]))
    x, h, correction = x.copy(), None, None
    for t in range(first, last - 1, -1):
        h = network.bottleneck(x, np.array([t]), h)
        yield t, x, h
        scale = beta[t] / np.sqrt(1 - alpha_bar[t]) if alpha_bar[t] < 1 else 0.0
        # The predicted noise is x and a correction, so both are scaled once.
        correction = network.correction(h, correction, -scale / np.sqrt(1 - beta[t]))
        x *= (1 - scale) / np.sqrt(1 - beta[t])
        x += correction
        if t > 0:
            added = next(noise)
            added *= np.sqrt(beta[t])
            x += added
    yield last - 1, x, None


def groups(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
    """Row numbers of images of one size, few enough to work on together."""
    heights, widths = (batch.column(c).to_numpy() for c in ("height", "width"))
    for height, width in sorted(set(zip(heights.tolist(), widths.tolist()))):
        rows = np.flatnonzero((heights == height) & (widths == width))
        together = max(1, GROUP_VALUES // (height * width * 3))
        for k in range(0, len(rows), together):
            yield height, width, rows[k : k + together]


def sample(requests: DataFrame, network: BottleneckNetwork) -> DataFrame:
    """Images sampled from noise: ``sample_id, x_t, activation, pixels`` per request.

    A request has ``sample_id, seed, height, width, hook_step``. ``x_t`` is the state that
    the network reads at ``hook_step``, ``activation`` its flattened bottleneck there, and
    ``pixels`` the finished image as RGB bytes. All are null unless the sides are
    positive multiples of 4 and ``hook_step`` is one of the 1,000 steps. Requests that
    are alike but for their id are sampled once.
    """
    key = ["seed", "height", "width", "hook_step"]
    sides = [(F.col(side) > 0) & (F.col(side) % PATCH == 0) for side in ("height", "width")]
    possible = requests.where(sides[0] & sides[1] & F.col("hook_step").between(0, DEFAULT_STEPS - 1))
    distinct = possible.select(*key).distinct().withColumn("request", F.xxhash64(*key))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for height, width, rows in groups(batch):
                part = batch.take(pa.array(rows))
                hooks = part.column("hook_step").to_numpy()
                draws = [generator(seed) for seed in part.column("seed").to_pylist()]
                x = np.stack([g.standard_normal((height * width // PATCH**2, PATCH**2 * 3)) for g in draws])
                seen, active = [None] * len(rows), [None] * len(rows)
                for t, x, h in reverse(network, x, draws, DEFAULT_STEPS - 1, 0):
                    for i in np.flatnonzero(hooks == t) if t >= 0 else ():
                        seen[i], active[i] = to_images(x[i : i + 1], height, width).flatten(), flat_activation(h[i : i + 1])[0].copy()
                pixels = [image.tobytes() for image in to_bytes(to_images(x, height, width))]
                columns = [part.column(c) for c in key] + [arrow.list_array(seen, pa.float64()), arrow.list_array(active, pa.float64()), pa.array(pixels)]
                yield pa.RecordBatch.from_arrays(columns, names=[*key, "x_t", "activation", "pixels"])

    types = dict(requests.select(*key).dtypes)
    schema = ", ".join(f"{c} {types[c]}" for c in key) + ", x_t array<double>, activation array<double>, pixels binary"
    sampled = materialize(spread(distinct, "request", 64).mapInArrow(run, schema), "network-samples")
    return requests.select("sample_id", *key).join(sampled, key, "left").select("sample_id", "x_t", "activation", "pixels")


def vary(tensors: DataFrame, network: BottleneckNetwork, start: int = 300, seed: int = 42) -> DataFrame:
    """Noise every image to step ``start`` and denoise it anew: ``tensor_id, x_s, pixels``.

    ``x_s`` is the noised image and ``pixels`` the variation after step 1, as RGB bytes.
    """
    if not 1 <= start < DEFAULT_STEPS:
        raise ValueError(f"start step {start} is outside 1 ... {DEFAULT_STEPS - 1}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, alpha_bar = cosine_arrays(DEFAULT_STEPS)
        for batch in batches:
            for height, width, rows in groups(batch):
                part = batch.take(pa.array(rows))
                draws = [generator(seed, i) for i in part.column("tensor_id").to_pylist()]
                images = _images(part, height, width)
                noise = np.stack([g.standard_normal(images.shape[1:]) for g in draws])
                noised = np.sqrt(alpha_bar[start]) * images + np.sqrt(1 - alpha_bar[start]) * noise
                for _, x, _ in reverse(network, to_patches(noised), draws, start, 1):
                    pass
                pixels = [image.tobytes() for image in to_bytes(to_images(x, height, width))]
                columns = [part.column("tensor_id"), arrow.list_array(list(noised.reshape(len(rows), -1)), pa.float64()), pa.array(pixels)]
                yield pa.RecordBatch.from_arrays(columns, names=["tensor_id", "x_s", "pixels"])

    return spread(_flat(tensors), "tensor_id", 128).mapInArrow(run, "tensor_id bigint, x_s array<double>, pixels binary")


def errors(tensors: DataFrame, network: BottleneckNetwork, every: int = 10, seed: int = 42) -> DataFrame:
    """Mean squared error of the predicted noise of each image over every ``every``-th step: ``tensor_id, mse``.

    All steps of an image share one draw of noise.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, alpha_bar = cosine_arrays(DEFAULT_STEPS)
        steps = range(0, DEFAULT_STEPS, every)
        for batch in batches:
            for height, width, rows in groups(batch):
                part = batch.take(pa.array(rows))
                images = to_patches(_images(part, height, width))
                noise = np.stack([generator(seed, i).standard_normal(images.shape[1:]) for i in part.column("tensor_id").to_pylist()])
                total = np.zeros(len(rows))
                for t in steps:
                    x = np.sqrt(alpha_bar[t]) * images + np.sqrt(1 - alpha_bar[t]) * noise
                    total += np.mean((network.predict(x, network.bottleneck(x, np.array([t]))) - noise) ** 2, axis=(1, 2))
                yield pa.RecordBatch.from_arrays([part.column("tensor_id"), pa.array(total / len(steps))], names=["tensor_id", "mse"])

    return spread(_flat(tensors), "tensor_id", 512).mapInArrow(run, "tensor_id bigint, mse double")


def _flat(tensors: DataFrame) -> DataFrame:
    return tensors.select("tensor_id", F.col("image.height").alias("height"), F.col("image.width").alias("width"), F.col("image.data").alias("data"))


def _images(batch: pa.RecordBatch, height: int, width: int) -> np.ndarray:
    return np.asarray(batch.column("data").flatten(), dtype=np.float64).reshape(-1, height, width, 3)
