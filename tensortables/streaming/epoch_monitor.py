"""Follow the epoch log as a stream and keep a summary row per training run.

Each micro-batch is merged in ``foreachBatch``: the cleaned epoch history (one
line per run and epoch, latest ``logged_at`` wins) is updated for the runs the
batch touches, and their summary rows are recomputed and upserted. Because the
history keeps every (run, epoch) line, lines that arrive days late still count
and may replace an earlier line, and identical resent lines collapse. History
and summary are versioned tables named after the batch id, so a replayed batch
after a restart finds its completed output and writes nothing twice; the
stream's own checkpoint records which input files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.logs import HISTORY_COLUMNS, epoch_history, run_summary
from ..sources import tables

HISTORY_SCHEMA = (
    "run_id bigint, epoch int, loss double, lr double, epoch_seconds double, running_seconds double, "
    "logged_at timestamp, worker string"
)
SUMMARY_SCHEMA = (
    "run_id bigint, n_epochs bigint, last_epoch int, final_loss double, final_lr double, best_loss double, "
    "lr_drops bigint, total_seconds double, diverged boolean"
)


def _locations(state_dir: str) -> tuple[str, str]:
    root = state_dir.rstrip("/")
    return f"{root}/history", f"{root}/summary"


def _current(spark: SparkSession, location: str, schema: str) -> DataFrame:
    path = tables.latest_complete(spark, location)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def _version_done(spark: SparkSession, location: str, batch_id: int) -> bool:
    prefix = f"{tables.VERSION_PREFIX}{batch_id:012d}"
    return any(v.rsplit("/", 1)[-1].startswith(prefix) and tables.is_complete(spark, v) for v in tables.versions(spark, location))


def _write(df: DataFrame, location: str, batch_id: int) -> None:
    import uuid

    target = f"{location.rstrip('/')}/{tables.VERSION_PREFIX}{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(target)


def merge_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Merge one micro-batch of epoch-log lines into the history and summary tables."""
    spark = batch.sparkSession
    history_at, summary_at = _locations(state_dir)
    if _version_done(spark, summary_at, batch_id):
        return
    lines = batch.select(*HISTORY_COLUMNS)
    touched = lines.select("run_id").distinct()
    history = _current(spark, history_at, HISTORY_SCHEMA)
    kept = history.join(touched, "run_id", "left_anti")
    redone = epoch_history(history.join(touched, "run_id", "left_semi").unionByName(lines))
    new_history = kept.unionByName(redone.select(*HISTORY_COLUMNS))
    if not _version_done(spark, history_at, batch_id):
        _write(new_history, history_at, batch_id)
    merged = _current(spark, history_at, HISTORY_SCHEMA)
    summary = _current(spark, summary_at, SUMMARY_SCHEMA)
    fresh = run_summary(merged.join(touched, "run_id", "left_semi"))
    upserted = summary.join(touched, "run_id", "left_anti").unionByName(fresh.select(*summary.columns))
    _write(upserted, summary_at, batch_id)


def start_monitor(lines: DataFrame, state_dir: str, checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    """Start the monitor on a streaming DataFrame of epoch-log lines."""
    writer = lines.writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, state_dir)).option(
        "checkpointLocation", checkpoint_location
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current per-run summary table."""
    return _current(spark, _locations(state_dir)[1], SUMMARY_SCHEMA)


def epoch_log_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Epoch-log lines arriving as Parquet files in ``folder``, oldest file first."""
    return (
        spark.readStream.schema(HISTORY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
        .withColumn("run_id", F.col("run_id").cast("long"))
    )
