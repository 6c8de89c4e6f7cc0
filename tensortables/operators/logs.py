"""Training logs and checkpoints: cleaned epoch history, run summaries, restarts, resume.

Lines may be resent (identical rows), repeated by a resumed run with new values,
or arrive days late; "latest" is always decided by the logged or saved time,
never by arrival order or by the printed epoch number. Picking a row per key
uses ``max_by`` over an ordering struct, which aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ["run_id", "epoch", "loss", "lr", "epoch_seconds", "running_seconds", "logged_at", "worker"]
BASE_LR = 0.001


def epoch_history(epoch_log: DataFrame) -> DataFrame:
    """One line per ``(run_id, epoch)``: the latest ``logged_at`` wins (ties: larger running_seconds).

    Remaining ties are broken by the other fields so the choice is deterministic;
    identical resent lines are the same row either way.
    """
    order = F.struct("logged_at", "running_seconds", "epoch_seconds", "lr", "loss", "worker")
    picked = epoch_log.groupBy("run_id", "epoch").agg(F.max_by(F.struct(*HISTORY_COLUMNS[2:]), order).alias("line"))
    return picked.select("run_id", "epoch", *[F.col(f"line.{c}").alias(c) for c in HISTORY_COLUMNS[2:]])


def run_summary(history: DataFrame) -> DataFrame:
    """Per run: ``n_epochs, last_epoch, final_loss, final_lr, best_loss, lr_drops, total_seconds, diverged``.

    ``lr_drops`` counts rows whose lr is below the lr of the run's row with the
    next smaller epoch.
    """
    w = Window.partitionBy("run_id").orderBy("epoch")
    flagged = history.withColumn("_prev_lr", F.lag("lr").over(w))
    clean_loss = F.when(F.isnan("loss"), F.lit(None).cast("double")).otherwise(F.col("loss"))
    return flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_epochs"),
        F.max("epoch").alias("last_epoch"),
        F.max_by("loss", "epoch").alias("final_loss"),
        F.max_by("lr", "epoch").alias("final_lr"),
        F.min(clean_loss).alias("best_loss"),
        F.count(F.when(F.col("lr") < F.col("_prev_lr"), F.lit(1))).alias("lr_drops"),
        F.sum("epoch_seconds").alias("total_seconds"),
        F.coalesce(F.bool_or(F.isnan("loss")), F.lit(False)).alias("diverged"),
    )


def run_restarts(checkpoints: DataFrame) -> DataFrame:
    """Per run: ``n_checkpoints, restarts, last_epoch, first_saved_at, last_saved_at``.

    Rows are ordered by ``(saved_at, checkpoint_id)``; a restart is a row whose
    epoch is not greater than the previous row's.
    """
    w = Window.partitionBy("run_id").orderBy("saved_at", "checkpoint_id")
    flagged = checkpoints.withColumn("_prev_epoch", F.lag("epoch").over(w))
    return flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_checkpoints"),
        F.count(F.when(F.col("epoch") <= F.col("_prev_epoch"), F.lit(1))).alias("restarts"),
        F.max_by("epoch", F.struct("saved_at", "checkpoint_id")).alias("last_epoch"),
        F.min("saved_at").alias("first_saved_at"),
        F.max("saved_at").alias("last_saved_at"),
    )


def resume_points(checkpoints: DataFrame, reset_lr: bool = False, base_lr: float = BASE_LR) -> DataFrame:
    """Per run, the latest complete state and how to continue from it.

    ``run_id, checkpoint_id, next_epoch, lr, best_loss, bad_epochs, model_state``;
    the state is the latest ``saved_at`` among rows with a model state (ties: larger
    id). The rate is the saved one, or ``base_lr`` when reset or missing.
    """
    fields = ["checkpoint_id", "epoch", "lr", "best_loss", "bad_epochs", "model_state"]
    latest = checkpoints.where(F.col("model_state").isNotNull()).groupBy("run_id").agg(
        F.max_by(F.struct(*fields), F.struct("saved_at", "checkpoint_id")).alias("s")
    )
    lr = F.lit(base_lr) if reset_lr else F.coalesce(F.col("s.lr"), F.lit(base_lr))
    return latest.select(
        "run_id",
        F.col("s.checkpoint_id").alias("checkpoint_id"),
        (F.col("s.epoch") + 1).cast("int").alias("next_epoch"),
        lr.cast("double").alias("lr"),
        F.col("s.best_loss").alias("best_loss"),
        F.col("s.bad_epochs").alias("bad_epochs"),
        F.col("s.model_state").alias("model_state"),
    )


# Reference SQL (DuckDB) over the epoch_log and checkpoints tables.
EPOCH_HISTORY_SQL = """
SELECT run_id, epoch, loss, lr, epoch_seconds, running_seconds, logged_at, worker FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, epoch
      ORDER BY logged_at DESC, running_seconds DESC, epoch_seconds DESC, lr DESC, loss DESC, worker DESC) AS rn
  FROM epoch_log) WHERE rn = 1
"""

TRAINING_RUN_SUMMARY_SQL = f"""
WITH h AS ({EPOCH_HISTORY_SQL}),
f AS (SELECT *, lag(lr) OVER (PARTITION BY run_id ORDER BY epoch) AS prev_lr FROM h)
SELECT run_id, count(*) AS n_epochs, max(epoch) AS last_epoch,
       (list(loss ORDER BY epoch DESC))[1] AS final_loss, (list(lr ORDER BY epoch DESC))[1] AS final_lr,
       min(CASE WHEN isnan(loss) THEN NULL ELSE loss END) AS best_loss,
       count(*) FILTER (WHERE lr < prev_lr) AS lr_drops, sum(epoch_seconds) AS total_seconds,
       coalesce(bool_or(isnan(loss)), false) AS diverged
FROM f GROUP BY run_id
"""

RUN_RESTARTS_SQL = """
WITH c AS (SELECT *, lag(epoch) OVER (PARTITION BY run_id ORDER BY saved_at, checkpoint_id) AS prev FROM checkpoints)
SELECT run_id, count(*) AS n_checkpoints, count(*) FILTER (WHERE epoch <= prev) AS restarts,
       (list(epoch ORDER BY saved_at DESC, checkpoint_id DESC))[1] AS last_epoch,
       min(saved_at) AS first_saved_at, max(saved_at) AS last_saved_at
FROM c GROUP BY run_id
"""

RESUME_TRAINING_SQL = """
SELECT run_id, checkpoint_id, epoch + 1 AS next_epoch, coalesce(lr, 0.001) AS lr, best_loss, bad_epochs, model_state FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY saved_at DESC, checkpoint_id DESC) AS rn
  FROM checkpoints WHERE model_state IS NOT NULL) WHERE rn = 1
"""
