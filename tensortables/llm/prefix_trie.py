"""The trie of conversation beginnings: how much a cache of shared prefixes would save.

A node of the trie is a sequence of first turns, and every conversation that begins
with it is a member. The trie is found from its deepest level up. The nodes of a level
are those left from the level below and the conversations that end there; their last
turn is cut off, and grouping what remains gives the next level. Everything a node
tells of its subtree is a sum over its children, so it is complete once the node is
found.

Conversations are sorted by their turns over many tasks, and each task peels its own
range. Only beginnings of a range's first and last conversation can reach into other
ranges. What a task knows of those is peeled once more, together: a few rows a task.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensortables.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Turns that one task peels.
TASK_TURNS = 100_000
#: Conversations whose ids are joined into one string, as a power of two.
_CHUNK_BITS = 13
_KNOWN = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
_NODES = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "depth", "parent_conv_id")]
    + [("ends_sha256", pa.string()), ("node", pa.binary()), ("parent", pa.binary()), ("turns", pa.list_(pa.binary())), ("words", pa.list_(pa.int64()))]
)
_NODES_SQL = (
    "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, depth long, parent_conv_id long,"
    " ends_sha256 string, node binary, parent binary, turns array<binary>, words array<long>"
)


def prefix_trie(talks: DataFrame, task_turns: int = TASK_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations ``conv_id, turns``.

    ``turns`` is an array of structs with ``role`` and ``text``; in both, null counts as
    empty, and so does a null array. A conversation without turns is a member of the
    root only. Rows are conversations of their own, also where they share a
    ``conv_id``; those without one count as members but name no node. Other columns are
    ignored, and an empty table has no nodes.

    Returns ``conv_id``, the smallest member; ``depth``, the number of turns;
    ``parent_conv_id``; ``n_convs``, the members; ``n_children``; ``n_leaves``, the
    childless nodes of the subtree; ``saved_tokens``, the words that members share with
    another one, summed over the subtree; and ``ends_sha256``, the digest of the
    comma-joined ids, in order, of the conversations that end in the node.
    """
    ended = _ended(talks)
    tasks = (ended.agg(F.sum(F.size("turns"))).first()[0] or 0) // task_turns + 1
    peeled = materialize(ended.repartitionByRange(tasks, "turns").mapInArrow(_peel_range, _NODES_SQL), "trie-ranges")
    complete, open_ends = peeled.where("turns is null"), peeled.where("turns is not null")
    shared = materialize(open_ends.repartition(1).mapInArrow(_peel_rest, _NODES_SQL), "trie-shared")
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_parent"))
    return complete.join(parents, "parent", "left").unionByName(shared.withColumn("shared_parent", F.lit(None).cast("long"))).select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def _ended(talks: DataFrame) -> DataFrame:
    """One row per distinct conversation: digests and words of its ``turns``, and its members."""
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))

    def digest(t: Column) -> Column:
        # The role's length keeps role and text apart.
        return F.unhex(F.sha2(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)), 256))

    given = F.coalesce("turns", F.array().cast(talks.schema["turns"].dataType))
    words = F.transform(given, lambda t: F.regexp_count(text(t), F.lit(WORD)).cast("long"))
    paths = talks.select("conv_id", F.transform(given, digest).alias("turns"), words.alias("words"))
    whole = F.unhex(F.sha2(F.array_join(F.transform("turns", F.hex), ""), 256))
    paths = materialize(paths.withColumn("talk", whole), "trie-paths")
    distinct = paths.groupBy("talk").agg(
        F.any_value("turns").alias("turns"), F.any_value("words").alias("words"), F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    return materialize(distinct.join(_digests_of_ids(paths), "talk", "left").drop("talk"), "trie-ended")


@dataclass(slots=True)
class _Node:
    """What is known of a node so far; ``turns`` and ``words`` may reach below it."""

    turns: list[bytes]  # digests of all turns so far, each with those before it
    words: list[int]
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends_sha256: str | None = None

    def add(self, other: _Node) -> None:
        self.conv_id = min((i for i in (self.conv_id, other.conv_id) if i is not None), default=None)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.ends_sha256 = self.ends_sha256 or other.ends_sha256


def _peel(ended: Iterable[tuple[int, _Node]], shared: set[bytes]) -> Iterator[dict]:
    """Complete nodes, and what is known of the ``shared`` ones, from nodes and the depths they end at."""
    starts = defaultdict(list)
    for depth, node in ended:
        starts[depth].append(node)
    surviving, below = [], []
    for depth in range(max(starts, default=-1), -1, -1):
        level = {}
        for node in starts.pop(depth, []) + surviving:
            key = node.turns[depth]
            if key in level:
                level[key].add(node)
            else:
                level[key] = node
        for child in below:  # complete but for the name of their parent
            parent = level[child["parent"]]
            yield child | {"parent_conv_id": None if child["parent"] in shared else parent.conv_id}
        surviving, below = [], []
        for key, node in level.items():
            known = {name: getattr(node, name) for name in _KNOWN}
            if key in shared:
                if node.n_convs:
                    yield known | {"depth": depth, "turns": node.turns[: depth + 1], "words": node.words[: depth + 1]}
                surviving.append(_Node(node.turns, node.words))
                continue
            known["n_leaves"] = node.n_leaves or 1
            known["saved_tokens"] += (node.n_convs - 1) * node.words[depth]
            below.append(known | {"depth": depth, "node": key, "parent": node.turns[depth - 1] if depth else None})
            surviving.append(_Node(node.turns, node.words, node.conv_id, node.n_convs, 1, known["n_leaves"], known["saved_tokens"]))
    yield from below


def _batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(batch, _NODES)


def _peel_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel a range of distinct conversations, which other ranges precede and follow."""
    ended, outermost = [], []
    for row in (row for batch in batches for row in batch.to_pylist()):
        beginnings = [b""]
        for turn in row["turns"]:
            beginnings.append(hashlib.sha256(beginnings[-1] + turn).digest())
        ended.append((len(row["turns"]), _Node(beginnings, [0, *row["words"]], row["conv_id"], row["n_convs"], ends_sha256=row["ends_sha256"])))
        outermost.append((row["turns"], beginnings))
        outermost = [min(outermost), max(outermost)]
    return _batches(_peel(ended, {key for _, beginnings in outermost for key in beginnings}))


def _peel_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel what the ranges know of the nodes they share."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return _batches(_peel(((row["depth"], _Node(row["turns"], row["words"], *(row[name] for name in _KNOWN))) for row in rows), set()))


def _digests_of_ids(paths: DataFrame) -> DataFrame:
    """``talk, ends_sha256``: one digest over all ids of equal conversations, in order.

    A hash runs over its input in order, but any number of conversations may be equal.
    So tasks sort and join the ids in chunks, and the chunks pass one by one through
    the hash, never held together.
    """
    keys = ["talk", "conv_id"]
    ids = paths.where("conv_id is not null").select(*keys).repartitionByRange(*keys).sortWithinPartitions(*keys)
    chunk = F.shiftright(F.monotonically_increasing_id(), _CHUNK_BITS).alias("chunk")
    chunks = ids.withColumn("chunk", chunk).groupBy("talk", "chunk").agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return chunks.repartition("talk").sortWithinPartitions("talk", "chunk").mapInPandas(_hash_chunks, "talk binary, ends_sha256 string")


def _hash_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    talk, running = None, hashlib.sha256()
    for batch in batches:
        done = []
        for key, ids in zip(batch["talk"], batch["ids"]):
            if key == talk:
                running.update(b",")
            else:
                if talk is not None:
                    done.append((talk, running.hexdigest()))
                talk, running = key, hashlib.sha256()
            running.update(ids.encode())
        yield pd.DataFrame(done, columns=["talk", "ends_sha256"])
    if talk is not None:
        yield pd.DataFrame([(talk, running.hexdigest())], columns=["talk", "ends_sha256"])
