"""The hash tree of a corpus and the trie of conversation beginnings, on made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tensortables.llm import manifest, prefix_trie

DOCS = "doc_id long, source string, lang string, n_chars int, text string, root string, tree int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(digests):
    while len(digests) > 1:
        digests = [digest(*digests[i : i + 16]) for i in range(0, len(digests), 16)]
    return digests[0]


@pytest.mark.parametrize("digits", [1, 2])
def test_every_proof_leads_to_the_root(spark, digits):
    # 300 rows of one source need three storeys of one-digit blocks; 20 more sources need two.
    rows = [(i, "big", "en", i % 7, "Text %d" % i, "x", 1) for i in range(300)]
    rows += [(1000 + i, "s%d" % i, None, None, None, "x", 1) for i in range(19)] + [(None, None, None, 3, "", "x", 1)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    leaves = docs.withColumn("leaf", manifest.leaf(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text"))))
    proven = manifest.prove(leaves, digits).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(proven) == len(rows)
    by_source = {}
    for r in sorted(proven, key=lambda r: r.doc_id or 0):
        by_source.setdefault(r.source, []).append(r)
    subroots = {s: plain_root([r.leaf for r in group]) for s, group in by_source.items()}
    root = plain_root([subroots[s] for s in sorted(subroots, key=lambda s: s or "")])
    assert all(r.subroot == subroots[r.source] and r.root == r.folded == root and r.tree == 1 for r in proven)


def test_only_changed_copies_fail(spark):
    rows = [(1, "a", "en", 2, "Same", "x", 1), (2, "a", "en", 2, "Other", "x", 1), (2, "a", "en", 2, "Other", "x", 1), (3, None, None, None, None, "x", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    checked = manifest.verify_received(docs.withColumn("copy", F.when(F.col("doc_id") == 1, "same").otherwise(F.col("text"))), "copy")
    assert sorted((r.doc_id, r.verified) for r in checked.collect()) == [(1, False), (2, True), (2, True), (3, True)]
    assert manifest.verify_received(docs.limit(0).withColumn("copy", F.col("text")), "copy").count() == 0


def test_one_document_is_its_own_root(spark):
    row = manifest.verify_received(spark.createDataFrame([(5, "a", "en", 1, "é", "x", 1)], DOCS), "text").first()
    assert row.leaf == row.subroot == row.root == row.folded_root == digest("1:5", "1:a", "2:en", "1:1", "2:é")
    assert row.proof_sha256 == digest()


@pytest.mark.parametrize("task_turns", [3, 100_000])
def test_trie_of_odd_conversations(spark, task_turns):
    # Made-up turns: a common greeting, a null role and text, a repeated conversation and one without turns.
    hi, why = ("user", "hi there"), ("user", "why")
    talks = [(4, [hi, ("bot", "a b c")]), (3, [hi, ("bot", "a b c")]), (9, [hi]), (7, [why, (None, None)]), (7, [why, ("", "")]), (8, []), (2, None)]
    schema = "conv_id long, turns array<struct<role: string, text: string>>, depth int"
    nodes = prefix_trie.prefix_trie(spark.createDataFrame([(*t, 0) for t in talks], schema), task_turns)
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in nodes.collect()}
    assert got == {
        (2, 0): (None, 7, 2, 2, 2 * 2 + 3 + 1, digest("2,8")),
        (3, 1): (2, 3, 1, 1, 2 * 2 + 3, digest("9")),
        (3, 2): (3, 2, 0, 1, 3, digest("3,4")),
        (7, 1): (2, 2, 1, 1, 1, digest()),
        (7, 2): (7, 2, 0, 1, 0, digest("7,7")),
    }
    assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0


def test_many_equal_and_one_long_conversation(spark):
    # 20,000 equal conversations fill several chunks of ids; one conversation has 500 turns.
    turn = F.struct(F.lit("user").alias("role"), F.lit("one two").alias("text"))
    equal = spark.range(20_000).select(F.col("id").alias("conv_id"), F.array(turn).alias("turns"))
    long = spark.range(1).select(F.lit(-1).cast("long").alias("conv_id"), F.array_repeat(turn, 500).alias("turns"))
    nodes = {r.depth: r for r in prefix_trie.prefix_trie(equal.unionByName(long).repartition(7)).collect()}
    assert sorted(nodes) == list(range(501))
    assert (nodes[1].n_convs, nodes[1].saved_tokens, nodes[2].n_convs) == (20_001, 40_000, 1)
    assert nodes[1].ends_sha256 == digest(",".join(map(str, range(20_000))))
