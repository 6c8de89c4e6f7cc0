"""A 2-D layout of activation vectors that keeps neighbours together.

Neighbours are what the layout is about, so it follows the method of McInnes, Healy and
Melville (2018): near vectors are tied by fuzzy weights, points of tied vectors attract
each other, and all points repel each other.

Only a bounded sample of landmarks is moved that way, all at once as matrices. Every
vector then finds its nearest landmarks and takes its place among their points, in one
pass over the table, whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import arrow
from ..functions.distances import nearest, squared_distances
from .partitioning import spread

#: Vectors that the layout is made from; all others are placed among them.
LANDMARKS = 1500
#: Points at distance d are tied by 1 / (1 + CURVE d^2), the best fit to exp(0.1 - d) beyond the minimum distance 0.1.
CURVE = 1.56
#: Repulsion on a point, as a multiple of its ties.
REPULSION = 5.0


def fuzzy_weights(distances: np.ndarray) -> np.ndarray:
    """Ties to the nearest vectors, one row each: 1 for the nearest, and log2(columns) in sum.

    A tie is ``exp(-rate * (distance - nearest distance))``. The sum falls with the rate and
    is convex, so Newton's method climbs to the right rate from 0 without overshooting, for
    all rows at once. Where too many vectors are equally near, only those are tied.
    """
    beyond = distances - distances.min(axis=1, keepdims=True)
    beyond = beyond / np.maximum(beyond.mean(axis=1, keepdims=True), 1e-300)
    rate, wanted = np.zeros((len(beyond), 1)), np.log2(max(2, beyond.shape[1]))
    for _ in range(40):
        ties = np.exp(-rate * beyond)
        slope = (ties * beyond).sum(axis=1, keepdims=True)
        rate += np.maximum(ties.sum(axis=1, keepdims=True) - wanted, 0) / np.maximum(slope, 1e-12)
    return np.exp(-rate * beyond)


def place_landmarks(vectors: np.ndarray, n_neighbors: int = 15, rounds: int = 200) -> np.ndarray:
    """A point for each of the vectors, starting from their principal components."""
    n = len(vectors)
    centred = vectors - vectors.mean(axis=0)
    _, axes = np.linalg.eigh(centred.T @ centred)
    points = centred @ axes[:, ::-1][:, :2]
    points = np.pad(points, ((0, 0), (0, 2 - points.shape[1]))) * (10 / max(np.abs(points).max(initial=0), 1e-12))
    if n < 3:
        return points
    apart = squared_distances(vectors, vectors)
    np.fill_diagonal(apart, np.inf)
    index, distance = nearest(apart, min(n_neighbors, n - 1))
    ties = np.zeros((n, n))
    np.put_along_axis(ties, index, fuzzy_weights(np.sqrt(distance)), axis=1)
    ties = ties + ties.T - ties * ties.T
    repulsion = (REPULSION * ties.sum(axis=1, keepdims=True) / n).astype(np.float32)
    ties, points = ties.astype(np.float32), points.astype(np.float32)
    for r in range(rounds):
        between = squared_distances(points, points)
        # Tied points pull with CURVE times their tie, all points push with the inverse square of their distance.
        force = (repulsion / (between + 0.001) - CURVE * ties) / (1 + CURVE * between)
        step = force.sum(axis=1, keepdims=True) * points - force @ points
        points = points + np.clip(step, -4, 4) * np.float32(0.5 * (1 - r / rounds))
    return points.astype(np.float64)


def manifold_layout(vectors: DataFrame, n_neighbors: int = 15, landmarks: int = LANDMARKS) -> DataFrame:
    """``sample_id, x, y`` for ``sample_id, vec``; equal vectors share a point.

    The landmarks are the distinct vectors with the smallest hashes, so the order of rows
    doesn't matter.
    """
    chosen = vectors.select("vec").distinct().orderBy(F.xxhash64("vec"), "vec").limit(landmarks).collect()
    known = np.array([r.vec for r in chosen], dtype=np.float64)
    if not len(known):
        return vectors.select("sample_id", F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    points = place_landmarks(known, n_neighbors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, distance = nearest(squared_distances(arrow.matrix(batch.column("vec")), known), min(n_neighbors, len(known)))
            weights = fuzzy_weights(np.sqrt(distance))
            # A landmark's own point, without its neighbours' pull.
            weights[distance[:, 0] <= 1e-12 * (1 + np.square(known).sum(axis=1).max())] = np.eye(1, weights.shape[1])
            placed = (weights[:, :, None] * points[index]).sum(axis=1) / weights.sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([batch.column("sample_id"), pa.array(placed[:, 0]), pa.array(placed[:, 1])], names=["sample_id", "x", "y"])

    return spread(vectors.select("sample_id", "vec"), "sample_id", 5000).mapInArrow(run, "sample_id bigint, x double, y double")
