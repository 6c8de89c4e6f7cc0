"""Training a bottleneck network on a tensor table, data-parallel, one job per epoch.

The rows are dealt to workers once, by id, and kept there. In every epoch each worker
goes through its rows in a new order and updates its own copy of the network after
every batch; then the copies are averaged, weighted by rows. So workers talk once an
epoch, not once a batch, whatever the number of rows.

Which rows a worker has, their order and their noise follow from ids and seeds alone, and
averages are summed in the workers' order. A checkpoint holds everything else, so a run
that was stopped and resumed ends with the same network.
"""

from __future__ import annotations

import math
import os
import time
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, fields

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import arrow
from ..functions.bottleneck import LAYERS, BottleneckNetwork, to_patches
from ..functions.schedules import DEFAULT_STEPS, cosine_arrays
from .network import generators

#: Results of workers that are added up together.
FAN_IN = 64
_DECAY = (0.9, 0.999)
_SUMS = "worker long, rows long, batches long, loss double, updates long, values array<double>"


@dataclass
class TrainingState:
    """What a run needs to go on: all numbers of the network and of the optimizer."""

    values: list[float]  # layers, their mean gradients, their mean squared gradients
    workers: int
    lr: float = 1e-3
    best_loss: float = math.inf
    bad_epochs: int = 0
    updates: int = 0
    next_epoch: int = 0
    loss: float = math.nan
    seconds: float = 0.0


@dataclass
class TrainingPlan:
    epochs: int = 100
    batch_rows: int = 16
    patience: int = 3
    factor: float = 0.1
    seed: int = 42
    shapes: dict[str, tuple[int, int]] = field(default_factory=dict)


def train(tensors: DataFrame, start: BottleneckNetwork, folder: str, plan: TrainingPlan | None = None, workers: int | None = None, lr: float = 1e-3) -> BottleneckNetwork:
    """Train until ``plan.epochs`` epochs are done, going on after the last checkpoint in ``folder``.

    ``tensors`` has ``tensor_id`` and ``image``, all of one size. ``folder`` gets one Parquet file per
    epoch, with the epoch's loss, rate and seconds. The rate falls by ``factor`` after more than
    ``patience`` epochs without a lower loss. No rows are an error.
    """
    plan = plan or TrainingPlan()
    plan.shapes = {name: start.layers[name].shape for name in LAYERS}
    state = last_checkpoint(folder)
    if state is None:
        weights = np.concatenate([start.layers[name].ravel() for name in LAYERS])
        state = TrainingState(np.concatenate([weights, 0 * weights, 0 * weights]).tolist(), workers or tensors.sparkSession.sparkContext.defaultParallelism, lr)
    rows = tensors.select("tensor_id", "image.height", "image.width", "image.data").repartition(state.workers, "tensor_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for epoch in range(state.next_epoch, plan.epochs):
            state = _epoch(rows, state, plan, epoch)
            _save(folder, state)
    finally:
        rows.unpersist()
    return _network(np.array(state.values), plan.shapes)


def _epoch(rows: DataFrame, state: TrainingState, plan: TrainingPlan, epoch: int) -> TrainingState:
    begun = time.monotonic()
    order = F.xxhash64(F.lit(plan.seed), F.lit(epoch), "tensor_id")
    results = rows.withColumn("worker", F.spark_partition_id().cast("long")).sortWithinPartitions(order, "tensor_id").mapInArrow(_worker(state, plan, epoch), _SUMS)
    groups = state.workers
    while groups > FAN_IN:
        groups = -(-groups // FAN_IN)
        results = results.withColumn("worker", F.floor(F.col("worker") / FAN_IN)).groupBy("worker").applyInPandas(_added, _SUMS)
    parts = results.toPandas()
    if parts.empty:
        raise ValueError("no rows to train on")
    total = _added(parts).iloc[0]
    loss = total["loss"] / total["batches"]
    better = loss < state.best_loss
    bad_epochs = 0 if better else state.bad_epochs + 1
    slower = bad_epochs > plan.patience
    return TrainingState(
        values=(total["values"] / total["rows"]).tolist(),
        workers=state.workers,
        lr=state.lr * plan.factor if slower else state.lr,
        best_loss=min(loss, state.best_loss),
        bad_epochs=0 if slower else bad_epochs,
        updates=int(total["updates"]),
        next_epoch=epoch + 1,
        loss=loss,
        seconds=time.monotonic() - begun,
    )


def _added(parts: pd.DataFrame) -> pd.DataFrame:
    """One row for all: sums in the workers' order, and the most updates."""
    parts = parts.sort_values("worker")
    values = np.sum(np.stack(parts["values"].to_list()), axis=0)
    sums = {name: [parts[name].sum()] for name in ("rows", "batches", "loss")}
    return pd.DataFrame({"worker": [parts["worker"].iloc[0]], **sums, "updates": [parts["updates"].max()], "values": [values]})


def _network(values: np.ndarray, shapes: dict[str, tuple[int, int]]) -> BottleneckNetwork:
    ends = np.cumsum([math.prod(shape) for shape in shapes.values()])
    return BottleneckNetwork({name: part.reshape(shapes[name]) for name, part in zip(shapes, np.split(values[: ends[-1]], ends[:-1]))})


def _worker(state: TrainingState, plan: TrainingPlan, epoch: int):
    """One worker's part of an epoch: its network after its last batch, times its rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, alpha_bar = cosine_arrays(DEFAULT_STEPS)
        weights, mean, square = np.split(np.array(state.values), 3)
        updates, rows, losses, worker = state.updates, 0, [], None
        for ids, images, worker in _minibatches(batches, plan.batch_rows):
            steps, noise = np.empty(len(ids), dtype=np.int64), np.empty(images.shape)
            for i, draws in enumerate(generators(plan.seed + epoch, ids)):
                steps[i] = draws.integers(DEFAULT_STEPS)
                draws.standard_normal(out=noise[i])
            kept = alpha_bar[steps][:, None, None]
            loss, gradients = _network(weights, plan.shapes).loss_and_gradients(np.sqrt(kept) * images + np.sqrt(1 - kept) * noise, steps, noise)
            gradient = np.concatenate([gradients[name].ravel() for name in plan.shapes])
            updates += 1
            mean = _DECAY[0] * mean + (1 - _DECAY[0]) * gradient
            square = _DECAY[1] * square + (1 - _DECAY[1]) * gradient**2
            weights = weights - state.lr * (mean / (1 - _DECAY[0] ** updates)) / (np.sqrt(square / (1 - _DECAY[1] ** updates)) + 1e-8)
            rows += len(ids)
            losses.append(loss)
        if losses:
            values = np.concatenate([weights, mean, square]) * rows
            result = {"worker": worker, "rows": rows, "batches": len(losses), "loss": sum(losses), "updates": updates, "values": values}
            yield pa.RecordBatch.from_pandas(pd.DataFrame([result]), preserve_index=False)

    return run


def _minibatches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list[int], np.ndarray, int]]:
    """Ids and patches of ``size`` rows at a time, the last ones fewer, whatever the Arrow batches."""
    ids, images, worker = [], [], None
    patches = lambda: to_patches(np.stack(images).astype(np.float64))
    for batch in batches:
        heights, widths, workers, own = (batch.column(c).to_pylist() for c in ("height", "width", "worker", "tensor_id"))
        offsets, values = arrow.list_values(batch.column("data"))
        for row, (height, width, worker) in enumerate(zip(heights, widths, workers)):
            ids.append(own[row])
            images.append(values[offsets[row] : offsets[row + 1]].reshape(height, width, 3))
            if len(ids) == size:
                yield ids, patches(), worker
                ids, images = [], []
    if ids:
        yield ids, patches(), worker


def _save(folder: str, state: TrainingState) -> None:
    """Write a checkpoint under a hidden name first, so that a stopped write is never read."""
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    hidden = os.path.join(root, f".{uuid.uuid4().hex}")
    with files.open_output_stream(hidden) as out:
        pq.write_table(pa.Table.from_pylist([asdict(state)]), out)
    files.move(hidden, os.path.join(root, f"epoch-{state.next_epoch:06d}.parquet"))


def last_checkpoint(folder: str) -> TrainingState | None:
    """The state after the last finished epoch in ``folder``, if there is one."""
    files, root = fs.FileSystem.from_uri(folder)
    found = files.get_file_info(fs.FileSelector(root, allow_not_found=True))
    names = sorted(f.path for f in found if f.base_name.startswith("epoch-"))
    if not names:
        return None
    with files.open_input_file(names[-1]) as stored:
        row = pq.read_table(stored).to_pylist()[0]
    return TrainingState(**{f.name: row[f.name] for f in fields(TrainingState)})
