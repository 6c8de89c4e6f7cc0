"""Spreading CPU-heavy rows over enough tasks before an Arrow stage.

File scans split by bytes, so a table of compressed images (or of small sampling
requests) can arrive in a few partitions although each row costs milliseconds of
NumPy work and expands many times on output. ``spread`` hash-partitions such
rows on a unique key into about ``rows_per_task`` rows per task, so the work
and the output writers run on every core. It is applied to the compact input
(PNG bytes, request ids), never to the expanded tensors, and hashing a unique
key keeps the tasks balanced whatever the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """``df`` hash-partitioned on ``key`` into about ``rows / rows_per_task`` partitions when that is more.

    The count is rounded up to whole waves of the session's task slots (and to at
    least one wave when there are enough rows), so no last wave runs one task alone.
    """
    n = df.count()
    slots = max(1, df.sparkSession.sparkContext.defaultParallelism)
    wanted = max(1, -(-n // max(1, rows_per_task)))
    if n >= slots:
        wanted = -(-wanted // slots) * slots
    if wanted <= df.rdd.getNumPartitions():
        return df
    return df.repartition(wanted, key)
