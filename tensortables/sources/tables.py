"""Versioned Parquet tables with completion markers.

A table location holds one folder per completed write, named
``_v-<UTC time>-<id>``; each is written by Spark's committer, which puts
``_SUCCESS`` in the folder only after every task has committed. The current table
is the newest version that has its marker, so a stopped write (no marker) is
ignored and rebuilt, readers never see partial output, and an "overwrite" never
deletes anything: it adds a newer version. A location that itself holds
``_SUCCESS`` (a plain Spark write) also counts as complete.

Version folders start with '_', so plain Spark readers of the location skip them.
Marker checks use the Hadoop FileSystem API on the driver, so any filesystem
Spark can write works (local, HDFS, object stores).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_SUCCESS"
VERSION_PREFIX = "_v-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/{MARKER}")


def versions(spark: SparkSession, location: str) -> list[str]:
    """Version folders of a location, oldest first (complete or not)."""
    fs, p = _fs(spark, location)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(f"{location.rstrip('/')}/{n}" for n in names if n.startswith(VERSION_PREFIX))


def latest_complete(spark: SparkSession, location: str) -> str | None:
    """The folder of the current complete table at ``location``, or ``None``."""
    for v in reversed(versions(spark, location)):
        if is_complete(spark, v):
            return v
    if is_complete(spark, location):
        return location
    return None


def new_version_path(location: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{location.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


ROW_GROUP_BYTES = 16 << 20
#: Parquet options of stored tables; tensors take about a quarter less disk with zstd than with Spark's default.
WRITE_OPTIONS = {"parquet.block.size": str(ROW_GROUP_BYTES), "compression": "zstd"}
READER_BUDGET_VALUES = 1 << 22
WIDE_ROW_VALUES = 1 << 14


def limit_reader_batch(spark: SparkSession, values_per_row: int) -> None:
    """Lower the session's Parquet reader batch so one batch of wide rows stays near 16 MB.

    The vectorized reader reads 4,096 rows per batch by default; for tensor rows of
    ~200k values that is gigabytes per task. The batch is only ever lowered, and
    for rows too wide for any small batch the nested-column vectorized reader is
    turned off so such rows are read one at a time.
    """
    rows = max(16, min(4096, READER_BUDGET_VALUES // max(1, int(values_per_row))))
    current = int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize", "4096"))
    if rows < current:
        spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(rows))
    if values_per_row > WIDE_ROW_VALUES:
        # Rows this wide overflow even a 16-row column batch; read nested columns row by row.
        spark.conf.set("spark.sql.parquet.enableNestedColumnVectorizedReader", "false")


def write_version(df: DataFrame, location: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``location``; returns the version folder.

    Row groups are kept small (16 MB) so that many concurrent writers of wide rows
    fit in executor memory.
    """
    target = new_version_path(location)
    writer = df.write.mode("errorifexists").options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_current(spark: SparkSession, location: str) -> DataFrame:
    """Read the current complete table; a location without one is an error."""
    current = latest_complete(spark, location)
    if current is None:
        raise FileNotFoundError(f"no completed table at {location}")
    return spark.read.parquet(current)


BATCH_PREFIX = "_b-"


def _batch_dirs(spark: SparkSession, location: str) -> dict[int, str]:
    """Completed batch folders of an appended table, one per batch id (latest attempt)."""
    fs, p = _fs(spark, location)
    if not fs.exists(p):
        return {}
    found: dict[int, str] = {}
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(BATCH_PREFIX)):
            continue
        full = f"{location.rstrip('/')}/{name}"
        if not is_complete(spark, full):
            continue
        batch_id = int(name[len(BATCH_PREFIX):].split("-")[0])
        if batch_id not in found or full > found[batch_id]:
            found[batch_id] = full
    return found


def write_batch(df: DataFrame, location: str, batch_id: int) -> str | None:
    """Append one stream micro-batch exactly once: a completed batch is never written again.

    A replayed batch whose earlier attempt did not complete is written under a
    new attempt folder; readers take the latest completed attempt per batch.
    """
    spark = df.sparkSession
    if batch_id in _batch_dirs(spark, location):
        return None
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    target = f"{location.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}-{stamp}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).parquet(target)
    return target


def read_batches(spark: SparkSession, location: str, schema: str | None = None) -> DataFrame:
    """All completed micro-batches of an appended table."""
    dirs = [d for _, d in sorted(_batch_dirs(spark, location).items())]
    if not dirs:
        if schema is None:
            raise FileNotFoundError(f"no completed batches at {location}")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*dirs)
