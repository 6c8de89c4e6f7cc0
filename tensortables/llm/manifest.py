"""A hash tree over a corpus, with a proof for every document.

Each document has a leaf, the SHA-256 digest of its fields. The leaves of a source, in
order of ``doc_id``, are hashed together in runs of 16, the resulting digests again,
and so on up to the source's own root. The roots of all sources, in order of source,
are treated alike and give the root of the corpus. Whoever knows that root can check a
single document from its text and its proof, the digests beside its way up.

A node's position is written in digits of base 16. Within blocks of 256 nodes the
digits are grouped away one by one, each group nesting the structs below it; the
blocks' digests are rolled up in the same way until one is left. On the way down, every
block takes the steps above it along, one row per block, and unfolds them to its nodes.
So no task ever holds more than a block of a tree, whatever a source's size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tensortables.session import materialize

#: Nodes that are hashed together.
RUN = 16
#: Digits that are grouped away within one block.
DIGITS = 2
#: Stands for the root of a tree where other nodes have their position.
WHOLE = -1
_PARTITION_BITS = 33


def leaf(doc_id: Column, source: Column, lang: Column, n_chars: Column, text: Column) -> Column:
    """SHA-256, in hex, of the fields, each as ``<bytes>:<value>`` or ``-`` for null."""

    def field(value: Column) -> Column:
        written = value.cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(written).cast("string"), F.lit(":"), written))

    return F.sha2(F.concat(*map(field, (doc_id, source, lang, n_chars, text))), 256)


def prove(leaves: DataFrame, digits: int = DIGITS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows of ``source, doc_id, leaf`` and other columns.

    ``proof`` lists the steps from the leaf to the root: the digests ``before`` and
    ``after`` the node in its run, each a string of joined digests, often empty. A null
    source is a source of its own and comes first, as a null ``doc_id`` does; rows that
    share a ``doc_id`` are ordered by leaf. Repeated rows are leaves of their own. An
    empty table gives an empty result. Other columns are kept, but those named like the
    three new ones are replaced.
    """
    tree = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source")))
    rows = leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), F.struct(*(c for c in leaves.columns if c not in ("subroot", "root", "proof"))).alias("carried"))
    proven = _climb(_numbered(rows, ["doc_id", "digest"]), digits, _prove_sources(digits))
    return proven.select("carried.*", "subroot", "root", "proof")


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def verify_received(docs: DataFrame, received: str) -> DataFrame:
    """Check the texts in column ``received`` against the hash tree of the documents as they were.

    Returns ``doc_id, leaf, subroot, root, proof_sha256`` of the original documents,
    ``folded_root``, where the received text leads, and ``verified``, whether that is
    the root. ``proof_sha256`` is the digest of all the proof's digests in order.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("source", "doc_id", leaf(*fields, F.col("text")).alias("leaf"), leaf(*fields, F.col(received)).alias("received_leaf"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    checked = prove(leaves).select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), fold(F.col("received_leaf"), F.col("proof")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``position`` in its tree, from 0, and the tree's ``size``.

    Rows are sorted over all tasks, so a tree may be of any size. A running number
    parts rows that are equal, so that many of them don't meet in one task.
    """
    keys = ["tree", *order, "tie"]
    placed = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = materialize(placed.drop("tie").withColumn("row", F.monotonically_increasing_id()), "manifest-order")
    placed = placed.withColumn("part", F.shiftright("row", _PARTITION_BITS))
    runs = placed.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    whole = Window.partitionBy("tree")
    offsets = runs.select(
        "tree",
        "part",
        (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("offset"),
        F.sum("n").over(whole).alias("size"),
    )
    return placed.join(offsets, ["tree", "part"]).withColumn("position", F.col("row") + F.col("offset"))


def _rolled(nodes: DataFrame, digits: int) -> DataFrame:
    """One row per block of nodes: ``tree, size, block, digest`` and the nested nodes ``below``."""
    digit = [F.pmod(F.floor(F.col("position") / RUN**k), F.lit(RUN)).cast("int").alias(f"digit{k}") for k in range(digits)]
    block = F.floor(F.col("position") / RUN**digits).alias("block")
    # All groupings below contain these two columns, so the nodes are shuffled once.
    rolled = nodes.select("tree", "size", block, *digit, "digest", F.col("carried").alias("below")).repartition("tree", "block")
    for k in range(digits):
        left = [f"digit{i}" for i in range(k + 1, digits)]
        run = F.sort_array(F.collect_list(F.struct(f"digit{k}", "digest", "below"))).alias("below")
        rolled = rolled.groupBy("tree", "size", "block", *left).agg(run)
        # A node that is alone in its tree is the root already.
        joined = F.sha2(F.array_join("below.digest", ""), 256)
        rolled = rolled.withColumn("digest", F.when(F.col("size") > RUN**k, joined).otherwise(F.get("below.digest", F.lit(0))))
    return rolled


def _unfolded(blocks: DataFrame, digits: int) -> DataFrame:
    """The nodes of blocks that know the ``proof`` above them, each with its own steps added."""
    nodes = blocks.withColumn("position", F.col("block"))
    for k in reversed(range(digits)):

        def child(node: Column, i: Column) -> Column:
            digests = F.col("below.digest")
            before, after = F.slice(digests, F.lit(1), i), F.slice(digests, i + 2, F.lit(RUN))
            step = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
            proof = F.when(F.col("size") > RUN**k, F.concat(F.array(step), F.col("proof"))).otherwise(F.col("proof"))
            return F.struct((F.col("position") * RUN + i).alias("position"), node["below"].alias("below"), proof.alias("proof"))

        nodes = nodes.select("tree", "size", "subroot", "root", F.inline(F.transform("below", child)))
    return nodes.withColumnRenamed("below", "carried")


def _climb(nodes: DataFrame, digits: int, prove_trees) -> DataFrame:
    """``carried, subroot, root, proof`` of every node; ``prove_trees`` does it for the trees' own roots."""
    width = RUN**digits
    storeys = []
    while not storeys or not nodes.isEmpty():
        storeys.append(materialize(_rolled(nodes, digits), "manifest-blocks"))
        taller = storeys[-1].where(F.col("size") > width)
        nodes = taller.select("tree", F.ceil(F.col("size") / width).alias("size"), F.col("block").alias("position"), "digest", F.lit(None).cast("int").alias("carried"))
    roots = reduce(DataFrame.unionByName, [s.where(F.col("size") <= width).select("tree", "digest") for s in storeys])
    tops = prove_trees(roots)
    # A block that is all of its tree takes over from the tree's root, others from their node in the storey above.
    above = tops
    for storey in reversed(storeys):
        node = F.when(F.col("size") <= width, F.lit(WHOLE)).otherwise(F.col("block"))
        proven = _unfolded(storey.withColumn("node", node).join(above, ["tree", "node"]), digits)
        above = proven.select("tree", F.col("position").alias("node"), "subroot", "root", "proof").unionByName(tops)
    return proven


def _prove_sources(digits: int):
    """How the roots of all sources are proven: as the nodes of one more tree."""

    def single(roots: DataFrame) -> DataFrame:
        no_steps = F.array().cast("array<struct<before: string, after: string>>")
        return roots.select("tree", F.lit(WHOLE).cast("long").alias("node"), F.col("digest").alias("subroot"), F.col("digest").alias("root"), no_steps.alias("proof"))

    def sources(roots: DataFrame) -> DataFrame:
        rows = roots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest", F.struct("tree", "digest").alias("carried"))
        proven = _climb(_numbered(rows, ["source"]), digits, single)
        return proven.select("carried.tree", F.lit(WHOLE).cast("long").alias("node"), F.col("carried.digest").alias("subroot"), "root", "proof")

    return sources
