"""Best-fit packing of tokenized documents into fixed-length training sequences.

Documents longer than a sequence are cut into full sequences and one shorter first
piece; no other document is cut. The pieces are dealt at random into groups that
fit a task. Each group is packed best-fit decreasing and then improved by a local
search that empties its least filled sequences by moving pieces, exchanging one for
one, or two for one. What a group leaves unfilled meets the leftovers of other
groups in the next round, until one group holds them all.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensortables.llm import tokenizer
from tensortables.session import materialize

#: Pieces packed in one task at a time.
GROUP_PIECES = 8192
#: Least filled bins that each underfull bin looks for exchanges in.
GIVERS = 16
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long, full boolean"


def cut(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """The pieces of every document: its ids and ``end_id``, cut only where longer than ``capacity``.

    A null text counts as empty, so its piece holds the end id alone. ``start`` is
    the number of the document's ids before the piece.
    """
    end = tokenizer.id_bytes([end_id])

    def pieces(batches):
        from zlib import crc32

        encoder = tokenizer.load(tokenizer_path)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids += end
                n = len(ids) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc, k, a, b - a, crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"piece": "int32"}), preserve_index=False)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest items first, each into the fullest bin that still takes it."""
    by_gap: dict[int, list[list[int]]] = {}
    open_gaps = 0  # bit g is set when some bin has a gap of g
    bins = []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n = lengths[item]
        fitting = open_gaps >> n
        if fitting:
            gap = n + (fitting & -fitting).bit_length() - 1
            target = by_gap[gap].pop()
            if not by_gap[gap]:
                open_gaps ^= 1 << gap
        else:
            gap, target = capacity, []
            bins.append(target)
        target.append(item)
        by_gap.setdefault(gap - n, []).append(target)
        open_gaps |= 1 << gap - n
    return bins


def _exchange(giver: list[int], taker: list[int], gap: int, lengths: list[int]) -> tuple[int, tuple[int, ...], tuple[int, ...]]:
    """The exchange that adds most to ``taker`` within its gap: gain, items it gets, items it gives."""
    singles = sorted((lengths[i], (i,)) for i in giver)
    pairs = sorted((lengths[i] + lengths[j], (i, j)) for k, i in enumerate(giver) for j in giver[k + 1 :])
    nothing, each = [(0, ())], [(lengths[i], (i,)) for i in taker]
    best = (0, (), ())
    for offers, returns in ((singles, nothing + each), (pairs, each)):  # a move or one for one; two for one
        for back, given in returns:
            k = bisect_right(offers, back + gap, key=lambda o: o[0]) - 1
            if k >= 0 and offers[k][0] - back > best[0]:
                best = (offers[k][0] - back, offers[k][1], given)
    return best


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Exchange items between underfull bins until nothing helps, and leave out the bins that this empties.

    Each step moves length from a less filled to a more filled bin, so the sum of
    squared fills rises and the search ends. It also ends once no bin can be saved.
    """
    fill = lambda b: sum(lengths[i] for i in b)
    full = [b for b in bins if fill(b) == capacity]
    rest = [b for b in bins if fill(b) < capacity]
    moved = True
    while moved and sum(map(fill, rest)) <= capacity * (len(rest) - 1):
        moved = False
        rest.sort(key=fill, reverse=True)
        for k, taker in enumerate(rest):
            for giver in rest[max(k + 1, len(rest) - GIVERS) :]:
                gap = capacity - fill(taker)
                gain, gets, gives = _exchange(giver, taker, gap, lengths) if gap and giver else (0, (), ())
                if gain > fill(giver) - fill(taker):
                    giver[:] = [i for i in giver if i not in gets] + list(gives)
                    taker[:] = [i for i in taker if i not in gives] + list(gets)
                    moved = moved or gain > 0
        rest = [b for b in rest if b]
    return full + rest


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Place pieces in as few sequences as the search finds: adds ``sequence_id`` and ``offset``.

    ``pieces`` has the columns of ``cut`` and is stored first, since it is read
    several times. Offsets leave no gap from 0, and every piece is placed once,
    repeated rows too. A piece longer than ``capacity`` is an error.
    """
    stored = materialize(pieces, "pieces")
    alone = F.col("length") >= capacity
    if stored.where(F.col("length") > capacity).limit(1).count():
        raise ValueError(f"a piece is longer than {capacity}")
    single = stored.where(alone).withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    done, rest = [single], stored.where(~alone)
    count, first, level = rest.count(), 0, 0
    while True:
        groups = max(1, -(-count // GROUP_PIECES))
        placed = materialize(_pack_groups(rest, groups, first, capacity, level), "packed")
        first += groups
        # The last group has nothing left to meet, and lengths that never fill a sequence gain nothing from new company.
        left = placed.where("not full").count() if groups > 1 else 0
        if groups == 1 or left > 0.9 * count:
            return _union(done + [placed.drop("full")])
        done.append(placed.where("full").drop("full"))
        rest, count, level = placed.where("not full").drop("full", "sequence_id", "offset"), left, level + 1


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _pack_groups(pieces: DataFrame, groups: int, first: int, capacity: int, level: int) -> DataFrame:
    """Pack random groups of pieces, numbered from ``first``, each in one task."""

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        lengths = rows["length"].tolist()
        bins = improve(best_fit(lengths, capacity), lengths, capacity)
        order = np.array([i for b in bins for i in b], dtype=int)
        fills = [sum(lengths[i] for i in b) for b in bins]
        out = rows.iloc[order].drop(columns="group")
        out["sequence_id"] = ((first + int(key[0])) << 32) + np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        out["offset"] = out.groupby("sequence_id")["length"].cumsum() - out["length"]
        out["full"] = np.repeat([f == capacity for f in fills], [len(b) for b in bins])
        return out

    group = F.pmod(F.xxhash64("doc_id", "piece", F.lit(level)), F.lit(groups))
    return pieces.withColumn("group", group).groupBy("group").applyInPandas(pack_group, PLACED)
