"""Shards by weighted hash draws down a tree of regions, racks and shards.

A document descends the tree from its root. At each level every child draws a
number, and the smallest draw wins. A shard's draw is a hash of the document and the
shard, scaled by the shard's weight; a rack or region draws the smallest number of
its shards, which falls in proportion to their summed weight. So when weights
change, documents move only into shards that gained weight or out of those that lost
it. In particular, a new shard takes documents from the others, and nothing moves
between those, wherever in the tree it stands.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one shard that are numbered together.
SLOT_ROWS = 20_000


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. Shards have no children; other weights are the sum of theirs."""

    name: str
    children: tuple["Node", ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def tree(shards: int, racks: int = 2, per_rack: int = 2) -> Node:
    """Equal shards, filled into racks of ``per_rack`` and regions of ``racks`` racks in order."""
    leaves = [Node(f"shard-{s}", shard=s) for s in range(shards)]
    level = leaves
    for kind, width in (("rack", per_rack), ("region", racks)):
        level = [Node(f"{kind}-{i // width}", tuple(level[i : i + width])) for i in range(0, len(level), width)]
    return Node("root", tuple(level))


def shard_of(key: Column, node: Node) -> Column:
    """The shard that ``key`` reaches from ``node``; a null key is a key of its own."""
    if not node.children:
        return F.lit(node.shard)

    def draw(child: Node) -> Column:
        if child.children:
            draws = [draw(c) for c in child.children if c.weight > 0]
            return F.least(*draws) if len(draws) > 1 else draws[0]
        # Exponential with the shard's weight as its rate, from 53 hash bits: the smallest wins in proportion to weight.
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(child.name), key), 11)
        return -F.log((bits + 0.5) / F.lit(2.0**53)) / child.weight

    alive = [c for c in node.children if c.weight > 0]
    if len(alive) == 1:
        return shard_of(key, alive[0])
    winner = F.least(*(F.struct(draw(c).alias("draw"), F.lit(i).alias("child")) for i, c in enumerate(alive)))["child"]
    reached = shard_of(key, alive[-1])
    for i, child in enumerate(alive[:-1]):
        reached = F.when(winner == i, shard_of(key, child)).otherwise(reached)
    return reached


def place(docs: DataFrame, shards: Node, grown: Node) -> DataFrame:
    """Put every document into a shard, with its place there and its shard in a grown tree.

    Only ``doc_id`` and the trees decide. ``size`` is the text's UTF-8 bytes plus 1
    (a null text has none), ``slot`` numbers a shard's documents from 0 without gaps.
    Repeated rows share a shard and each get a slot. Returns ``doc_id, size,
    text_crc32, law, shard, slot, grown_shard``.
    """
    blocks = max(1, docs.count() // (SLOT_ROWS * 2))
    key = F.col("doc_id")
    located = docs.select("doc_id", "text").withColumn("shard", shard_of(key, shards))
    # A shard may hold any share of all rows, so its slots are numbered block by block.
    located = located.withColumn("block", F.pmod(F.xxhash64(key, F.lit("block")), F.lit(blocks)))
    sized = located.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        "shard",
        shard_of(key, grown).alias("grown_shard"),
        "block",
    )
    counts = located.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("shard", "block", (F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")) - 1
    slots = sized.withColumn("within", within).join(before, ["shard", "block"])
    return slots.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("before") + F.col("within")).alias("slot"), "grown_shard")
