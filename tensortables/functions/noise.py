"""Repeatable random draws as Spark SQL expressions.

Spark's ``rand``/``randn`` depend on the partition a row lands in, so a retried or
re-partitioned job would draw different noise. Every draw here is instead a pure
function of ``(seed, purpose, key columns, element position)`` built on Spark's
built-in ``xxhash64``: results do not depend on partitioning, row order or task
retries, and the expressions stay inside the JVM.

One 64-bit hash gives two independent 32-bit uniforms; Box-Muller turns them into
one standard normal value.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def key_hash(seed: int, purpose: str, *keys: Column) -> Column:
    """64-bit hash of a seed, a purpose tag and key columns."""
    return F.xxhash64(F.lit(int(seed)).cast("long"), F.lit(purpose), *keys)


def _hi_uniform(h: Column) -> Column:
    return (F.shiftrightunsigned(h, 32).cast("double") + 0.5) / TWO_POW_32


def _lo_uniform(h: Column) -> Column:
    return (h.bitwiseAND(F.lit(0xFFFFFFFF)).cast("double") + 0.5) / TWO_POW_32


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform double in (0, 1) keyed on the seed, purpose and keys."""
    return _hi_uniform(key_hash(seed, purpose, *keys))


def standard_normal(seed: int, purpose: str, *keys: Column) -> Column:
    """One standard normal double keyed on the seed, purpose and keys (Box-Muller)."""
    h = key_hash(seed, purpose, *keys)
    u1 = _hi_uniform(h)
    u2 = _lo_uniform(h)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def uniform_step(seed: int, purpose: str, steps: int, *keys: Column) -> Column:
    """An integer step uniform on ``0 .. steps-1``."""
    return F.pmod(key_hash(seed, purpose, *keys), F.lit(int(steps))).cast("int")


def normal_like(array_col: Column, seed: int, purpose: str, *keys: Column) -> Column:
    """An array of standard normals with the length of ``array_col``, one per position."""
    return F.transform(array_col, lambda _v, i: standard_normal(seed, purpose, *keys, i))


def normals(key: int, n: int) -> np.ndarray:
    """What ``standard_normal`` gives at positions 0 to ``n - 1``, in NumPy, for large arrays.

    ``key`` is the ``key_hash`` of all keys before the position; XXH64 continues from it.
    """
    p1, p2, p3, p5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
    h = np.arange(n, dtype=np.uint64) * p1
    h ^= np.uint64((key + int(p5) + 4) % (1 << 64))
    h = ((h << np.uint64(23)) | (h >> np.uint64(41))) * p2 + p3
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    h ^= h >> np.uint64(32)
    u1, u2 = (((part.astype(np.float64)) + 0.5) / TWO_POW_32 for part in (h >> np.uint64(32), h & np.uint64(0xFFFFFFFF)))
    return np.sqrt(-2.0 * np.log(u1)) * np.cos(2.0 * math.pi * u2)


#: Drawn values that are held at a time; they and the images they belong to stay near the processor.
DRAWN_VALUES = 1 << 18


def noise_blocks(draws: list[np.random.Generator], shape: tuple[int, ...], steps: int) -> Iterator[np.ndarray]:
    """Standard normals for ``steps`` steps, some steps at a time: images, steps, then ``shape``.

    Each generator gives the same values as if it were asked at every step. The memory is
    used again, so a block holds until the next one is asked for and may be changed till then.
    """
    at_once = max(1, min(steps, DRAWN_VALUES // (len(draws) * math.prod(shape))))
    drawn = np.empty((len(draws), at_once, *shape))
    for done in range(0, steps, at_once):
        count = min(at_once, steps - done)
        for generator, own in zip(draws, drawn):
            generator.standard_normal(out=own[:count])
        yield drawn[:, :count]
