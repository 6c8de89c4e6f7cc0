"""Exact top-k search by inner product, as a join of Voronoi cells.

Pivots are fitted to a bounded sample. Every query joins the group of its nearest
pivot, so a group is described by its pivot, its radius, and a score that the k-th
best partner of each of its queries is known to reach. From these summaries follows
which data vectors a group can need at all; only those are sent to it, and groups
are solved on their own, block by block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tensortables.session import materialize

#: Vectors that pivots and least scores are derived from, about.
SAMPLE_ROWS = 4096
#: Queries per group, most queries in one block of a group, and data vectors per block, about.
GROUP_QUERIES, BLOCK_QUERIES, BLOCK_ROWS = 256, 1024, 16_384
MOST_PIVOTS = 1024


def quantized(vector: Column, scale: int = 64) -> Column:
    """Each component times ``scale``, rounded down; null for vectors with null or non-finite components."""
    exact = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(exact, lambda x: F.floor(x * scale)))


def _matrix(column, width: int) -> np.ndarray:
    """Rows of integer vectors; shorter ones are filled with zeros, which add nothing to a product."""
    rows = [np.asarray(v, dtype=np.int64) for v in column]
    out = np.zeros((len(rows), width), dtype=np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _once(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows by id, each repeated row once."""
    if not rows["vec_id"].is_unique:
        rows = rows[~rows.assign(vector=[np.asarray(v).tobytes() for v in rows["vector"]]).duplicated(["vec_id", "vector"])]
    return rows.sort_values("vec_id", ignore_index=True)


def _pivots(sample: np.ndarray, n: int, rounds: int = 5) -> np.ndarray:
    """``n`` centres of the sample at most, by k-means from rows spread evenly over it."""
    centres = np.unique(sample[:: max(1, len(sample) // n)][:n], axis=0)
    for _ in range(rounds):
        near = _nearest(sample, centres)
        centres = np.stack([sample[near == c].mean(axis=0) if (near == c).any() else centres[c] for c in range(len(centres))])
    return centres


def _nearest(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return ((pivots**2).sum(axis=1) - 2 * vectors @ pivots.T).argmin(axis=1)


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row, itself excluded.

    ``vectors`` has ``vec_id`` and ``vector``, an array of long; ``is_query`` marks the
    queries among them. Ties go to the smaller ``vec_id``; a query with fewer partners
    gets them all. Null vectors take no part; repeated rows count once. Products must fit a long. Returns
    ``query_id, rank, vec_id, score``.
    """
    spark = vectors.sparkSession
    rows = materialize(vectors.where("vector is not null").select(F.col("vec_id").cast("long"), "vector", F.coalesce(is_query, F.lit(False)).alias("query")), "vectors")
    result = "query_id long, vec_id long, score long"
    facts = rows.agg(F.count("*").alias("rows"), F.count_if("query").alias("queries"), F.max(F.size("vector")).alias("width")).first()
    if not facts.queries or not facts.width:
        return _ranked(spark.createDataFrame([], result), k)
    width, share = facts.width, SAMPLE_ROWS / facts.rows
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(min(1.0, share) * 1_000_000)).select("vec_id", "vector").distinct().toPandas()
    sample = _matrix(sample["vector"], width).astype(float)
    count = min(MOST_PIVOTS, -(-facts.queries // GROUP_QUERIES))
    pivots = _pivots(sample, count) if len(sample) else np.zeros((1, width))

    def summarise(batches):
        """Of each query: its pivot, its distance to it, and a score its k-th best partner reaches."""
        for batch in batches:
            q = _matrix(batch.column("vector").to_pylist(), width).astype(float)
            near = _nearest(q, pivots)
            # The (k + 1)-th best of any part of the data, as the query itself may be in it.
            reached = np.partition(q @ sample.T, len(sample) - k - 1, axis=1)[:, len(sample) - k - 1] if len(sample) > k else np.full(len(q), -np.inf)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), pa.array(near, pa.int32()), pa.array(np.linalg.norm(q - pivots[near], axis=1)), pa.array(reached)], ["vec_id", "vector", "pivot", "distance", "reached"])

    queries = rows.where("query").select("vec_id", "vector").mapInArrow(summarise, "vec_id long, vector array<long>, pivot int, distance double, reached double")
    summary = queries.groupBy("pivot").agg(F.count("*").alias("n"), F.max("distance").alias("radius"), F.min("reached").alias("reached")).toPandas()
    centre, radius, reached = pivots[summary["pivot"]], summary["radius"].to_numpy(), summary["reached"].to_numpy()
    # A pivot may hold any share of the queries: its group is solved in several blocks.
    parts = {int(p): -(-int(n) // BLOCK_QUERIES) for p, n in zip(summary["pivot"], summary["n"])}
    blocks = max(1, facts.rows // BLOCK_ROWS)

    def send(batches):
        """Each data vector to every group that may need it: no query there scores above its pivot's score plus radius times length."""
        for batch in batches:
            v = _matrix(batch.column("vector").to_pylist(), width).astype(float)
            bound = v @ centre.T + np.linalg.norm(v, axis=1)[:, None] * radius
            needed = bound >= reached - 1e-6 * (1 + np.abs(reached))
            for group, pivot in enumerate(summary["pivot"]):
                taken = pa.array(np.flatnonzero(needed[:, group]))
                for part in range(parts[int(pivot)]):
                    same = lambda x: pa.array(np.full(len(taken), x, dtype=np.int32))
                    yield pa.RecordBatch.from_arrays([same(pivot), same(part), batch.column("vec_id").take(taken), batch.column("vector").take(taken)], ["pivot", "part", "vec_id", "vector"])

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    data = rows.select("vec_id", "vector").mapInArrow(send, "pivot int, part int, vec_id long, vector array<long>").select("*", block)
    part_count = F.element_at(F.create_map(*(F.lit(x) for pair in parts.items() for x in pair)), F.col("pivot"))
    asked = queries.select("pivot", F.pmod(F.xxhash64("vec_id"), part_count).cast("int").alias("part"), "vec_id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))

    def solve(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        left, right = _once(left), _once(right)  # copies of a row always meet in one block
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        q, v = _matrix(left["vector"], width), _matrix(right["vector"], width)
        exact = float(np.abs(q).max()) * float(np.abs(v).max()) * width < 2**53
        ids, found = right["vec_id"].to_numpy(), []
        for start in range(0, len(q), 128):
            part = q[start : start + 128]
            scores = (part.astype(float) @ v.T.astype(float)).astype(np.int64) if exact else part @ v.T
            for query_id, line in zip(left["vec_id"].iloc[start : start + 128], scores):
                other = np.flatnonzero(ids != query_id)
                line = line[other]
                if len(line) > k:  # all that beat the k-th score, then its ties by id
                    last = np.partition(line, len(line) - k)[len(line) - k]
                    above, ties = np.flatnonzero(line > last), np.flatnonzero(line == last)
                    best = np.concatenate([above, ties[: k - len(above)]])
                else:
                    best = np.arange(len(line))
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[other[best]], "score": line[best]}))
        return pd.concat(found)

    keys = ["pivot", "part", "block"]
    return _ranked(asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(solve, result), k)


def _ranked(partners: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partners.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
