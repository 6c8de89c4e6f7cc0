"""Mixing sources to target weights: which documents to take, and how often.

Each source gets a budget of words. What is left of it after whole passes over the
source is filled with a subset of its documents. Only their lengths matter for that, so
the documents of each length are counted, the same share of every length is taken, and
a knapsack over the lengths still free fits the rest of the budget, often to the word.
Then a seeded order among documents of equal length decides which ones are taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tensortables.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Budget in words that the knapsack fits at most; whole documents fill what is above.
KNAPSACK = 100_000
#: Documents of one source and length that are put in order together.
ORDERED_ROWS = 10_000


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: int = 2, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    ``weights`` has a positive ``weight`` for each ``source``. The mix has ``share``
    times the words of all documents, dealt to the sources by weight. No source gets
    more than ``most`` times its own words; what is above goes to the others by weight.

    Returns ``doc_id, size`` (words of the text), ``source_size``, ``target`` (both of
    its source) and ``taken`` (the words, repeats counted). A null source is a source
    of its own, a null text has no words, and sources without a weight are not taken.
    The same rows and seed give the same mix in any order. Repeated rows are
    documents of their own. Other columns are ignored; an empty table gives an empty
    result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    sized = materialize(sized, "mix-sizes")
    lengths = materialize(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mix-lengths")
    targets = share_out(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, share, most)
    fitted = _null_safe_join(lengths, targets, ["source"]).groupBy("source").applyInPandas(
        _fit_source, "source string, source_size long, target double, passes long, size long, n long, extra long"
    )
    return _select(sized, materialize(fitted, "mix-plan"))


def share_out(sources: DataFrame, weights: DataFrame, share: float, most: int) -> DataFrame:
    """Add each source's ``target`` to ``source, source_size``."""
    weighted = _null_safe_join(sources, weights.select("source", F.col("weight").cast("double").alias("weight")), ["source"], "left").fillna(0.0, ["weight"])
    weighted = materialize(weighted, "mix-sources")
    limit = F.col("source_size") * most
    budget = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    per_weight, full = 0.0, -1
    while True:  # each turn fills at least one more source, or ends
        over = F.col("weight") * per_weight > limit
        now = weighted.agg(F.count_if(over), F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight")))).first()
        if now[0] == full or not now[2]:
            break
        full, per_weight = now[0], (budget - (now[1] or 0)) / now[2]
    return weighted.select("source", "source_size", F.least(F.col("weight") * per_weight, limit.cast("double")).alias("target"))


def fit(sizes: np.ndarray, counts: np.ndarray, budget: int, knapsack: int = KNAPSACK) -> np.ndarray:
    """How many documents of each size to take so that their words come closest to ``budget``."""
    whole = int(np.dot(sizes, counts))
    if budget <= 0 or whole == 0:
        return np.zeros_like(counts)
    taken = np.array([int(n) * min(budget, whole) // whole for n in counts], dtype=np.int64)
    left = budget - int(np.dot(sizes, taken))
    for i in np.argsort(-sizes):
        if left <= knapsack or not sizes[i]:
            break
        more = min(int(counts[i] - taken[i]), left // int(sizes[i]), -(-(left - knapsack) // int(sizes[i])))
        taken[i] += more
        left -= more * int(sizes[i])
    return taken + _closest_sum(sizes, counts - taken, left)


def _closest_sum(sizes: np.ndarray, free: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack: how many of each size, at most ``free``, add up closest to ``budget``."""
    top = 2 * budget
    usable = [int(i) for i in np.argsort(-sizes) if 0 < sizes[i] <= top and free[i] > 0]
    reached = np.zeros(top + 1, dtype=bool)
    reached[0] = True
    parts, by = [], np.full(top + 1, -1, dtype=np.int32)  # the part that first reached each sum
    for i in usable:
        many, bundle = min(int(free[i]), top // int(sizes[i])), 1
        while many > 0 and not reached[budget]:
            bundle = min(bundle, many)
            words = bundle * int(sizes[i])
            if words <= top:
                new = words + np.flatnonzero(reached[: top + 1 - words] & ~reached[words:])
                reached[new] = True
                by[new] = len(parts)
            parts.append((i, bundle, words))
            many, bundle = many - bundle, bundle * 2
    sums = np.flatnonzero(reached)
    rest = int(sums[np.argmin(np.abs(sums - budget))])
    chosen = np.zeros_like(free)
    while rest:
        i, bundle, words = parts[by[rest]]
        chosen[i] += bundle
        rest -= words
    return chosen


def _fit_source(lengths: pd.DataFrame) -> pd.DataFrame:
    """Whole passes over a source, and how many documents of each length are taken once more."""
    whole, target = int(lengths["source_size"].iloc[0]), float(lengths["target"].iloc[0])
    passes = int(target // whole) if whole else 0
    lengths = lengths.sort_values("size")
    extra = fit(lengths["size"].to_numpy(), lengths["n"].to_numpy(), round(target - passes * whole))
    return lengths.assign(passes=passes, extra=extra)[["source", "source_size", "target", "passes", "size", "n", "extra"]]


def _select(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Take ``extra`` documents of each source and length, the first ones by their draw.

    A third of all documents may share a source and length, so their order is made of
    blocks of draws, each ordered by itself.
    """
    keys = ["source", "size", "block"]
    block = F.pmod("draw", F.floor(F.col("n") / ORDERED_ROWS) + 1)
    drawn = _null_safe_join(sized, plan, ["source", "size"]).withColumn("block", block).repartition(*keys)
    counts = drawn.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    before = counts.select(*keys, (F.sum("rows").over(Window.partitionBy("source", "size").orderBy("block")) - F.col("rows")).alias("before"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy("draw", "doc_id"))
    ranked = _null_safe_join(drawn.withColumn("within", within), before, keys)
    times = F.col("passes") + F.when(F.col("before") + F.col("within") <= F.col("extra"), 1).otherwise(0)
    return ranked.select("doc_id", "size", "source_size", "target", (F.col("size") * times).cast("long").alias("taken"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where null equals null."""
    renamed = right.select(*(F.col(c).alias(f"right_{c}" if c in keys else c) for c in right.columns))
    matches = [F.col(k).eqNullSafe(F.col(f"right_{k}")) for k in keys]
    return left.join(renamed, matches, how).drop(*(f"right_{k}" for k in keys))
