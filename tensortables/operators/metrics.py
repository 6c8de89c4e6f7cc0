"""Noise-prediction error: per batch, per epoch, and per block of steps.

Errors are sums of squared differences over all elements divided by the element
count, in double. Per-row sums are array aggregates in the JVM and the group-bys
are combined map-side; NaN anywhere in a group gives NaN for that group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import arrays


def noise_mse(batches: DataFrame, diffused: DataFrame, predicted: DataFrame | None = None) -> DataFrame:
    """``epoch, shard, batch_id, rows, n_elements, mse`` per mini-batch.

    ``predicted`` holds ``tensor_id, eps_hat``; without it the identity predictor
    (``eps_hat = x_t``) is used.
    """
    if predicted is None:
        scored = diffused.select("tensor_id", F.col("x_t").alias("eps_hat"), "eps")
    else:
        scored = predicted.select("tensor_id", "eps_hat").join(diffused.select("tensor_id", "eps"), "tensor_id")
    per_row = scored.select(
        "tensor_id",
        arrays.sum_squared_difference(F.col("eps_hat"), F.col("eps")).alias("sse"),
        F.size("eps").cast("long").alias("n"),
    )
    joined = batches.join(per_row, "tensor_id")
    return joined.groupBy("epoch", "shard", "batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("n").alias("n_elements"),
        (F.sum("sse") / F.sum("n")).alias("mse"),
    )


def epoch_loss(batch_losses: DataFrame) -> DataFrame:
    """``epoch, n_batches, loss``: the unweighted mean of batch losses over all shards.

    An empty input is an error rather than an empty result.
    """
    if batch_losses.limit(1).count() == 0:
        raise ValueError("epoch_loss needs at least one batch")
    return batch_losses.groupBy("epoch").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.avg("mse").alias("loss"),
    )


def error_by_step_block(diffused: DataFrame, block: int = 100) -> DataFrame:
    """``block, images, mse`` of the identity predictor per block of ``block`` steps."""
    per_row = diffused.select(
        F.floor(F.col("t") / F.lit(block)).cast("int").alias("block"),
        arrays.sum_squared_difference(F.col("x_t"), F.col("eps")).alias("sse"),
        F.size("x_t").cast("long").alias("n"),
    )
    return per_row.groupBy("block").agg(
        F.count(F.lit(1)).alias("images"),
        (F.sum("sse") / F.sum("n")).alias("mse"),
    )
