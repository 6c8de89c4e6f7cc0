"""Connected components of a table of links, without bringing it to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensortables.session import materialize


#: Rows of a small table that one task writes, and the tasks that any table may take.
TASK_ROWS, LEAST_TASKS = 50_000, 8


def in_few_tasks(rows: DataFrame, most: int, each: int = TASK_ROWS) -> DataFrame:
    """The same rows in no more partitions than ``most`` rows need, as every file written costs its own time."""
    return rows.coalesce(LEAST_TASKS + most // each)


def connect(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected to: ``node, group``.

    ``links`` has columns ``a`` and ``b``. Each round first hangs every node's larger
    neighbours, then its smaller ones, under the smallest node in sight, so paths
    shrink quickly; it ends when every node has one link, to a node that has none itself.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    count = links.count()
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        joined = links.join(least, "a")
        links = joined.select("b", "low").where("b <> low").union(least.select("a", "low")).distinct().toDF("a", "b")
        links = materialize(in_few_tasks(links, 2 * count), "components")
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("b", F.lit(0), F.lit(1)))
        ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if ends.where("up + down > 1").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("group"))
