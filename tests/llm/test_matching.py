"""Joins on similarity against brute force over all pairs."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tensortables.llm import components, contamination, knn_join, near_duplicates


def _words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x20\x09-\x0d]+", low)


def _shingles(text):
    w = _words(text)
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def _groups(docs):
    sets = {d: _shingles(t) for d, t in docs}
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {d: (len(sets[d]), root(d)) for d in ids}


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    line = [rng.choice(vocabulary) for _ in range(40)]  # a passage that many made-up texts share
    docs = [(0, None), (1, ""), (2, " \t\n"), (3, "one two"), (4, "ONE\ttwo"), (5, "one two three"), (6, "É a b c d"), (7, "é a b c d")]
    for size in (12, 60, 130, 160, 400):
        base = [rng.choice(vocabulary) for _ in range(size)]
        for copy in range(45):  # near copies on both sides of the limit, and exact ones
            docs.append((len(docs), _edited(rng, base, rng.choice([0, 1, size // 45, size // 25]))))
    docs += [(len(docs) + i, " ".join(line + [rng.choice(vocabulary) for _ in range(rng.choice([2, 6, 60]))])) for i in range(90)]
    monkeypatch.setattr(near_duplicates, "STAR_ROWS", 16)
    table = spark.createDataFrame([(d, t, 9, "x") for d, t in docs], "doc_id long, text string, node int, size string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(table).collect()}
    want = _groups(docs)
    assert len(set(want.values())) > 20
    assert got == want
    assert near_duplicates.near_duplicates(table.limit(0)).count() == 0


def test_large_sets_equal_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    passages = [[f"p{i}x{j}" for j in range(30)] for i in range(6)]  # made-up passages that unrelated texts share
    docs = []
    for size in (900, 1100, 2600, 5200):
        for _ in range(5):
            base = [f"w{rng.randrange(10**6)}" for _ in range(size)] + rng.choice(passages) + rng.choice(passages)
            docs += [(len(docs) + i, _edited(rng, base, edits)) for i, edits in enumerate([0, size // 60, size // 40])]
    monkeypatch.setattr(near_duplicates, "STAR_TURNS", 0)  # all open pairs meet in the last join
    got = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == _groups(docs)


def test_wide_parity_counts_as_sketches_do(spark):
    rng = np.random.default_rng(6)
    sets = [np.unique(rng.integers(0, 2**63, n, dtype=np.uint64)) for n in (2000, 2100, 4000)]
    bits = [near_duplicates.wide_parity(s) for s in sets]
    rows = [(i, j, bits[i].tolist(), bits[j].tolist()) for i in range(3) for j in range(3)]
    for r in spark.createDataFrame(rows, "i int, j int, a array<long>, b array<long>").withColumn("n", near_duplicates._differing("a", "b")).collect():
        x, y = (near_duplicates.parity(sets[k], 64 * min(len(bits[r.i]), len(bits[r.j]))) for k in (r.i, r.j))
        assert r.n == int(np.bitwise_count(x ^ y).sum())


def test_index_keys_meet_for_every_link():
    rng = np.random.default_rng(4)
    for n in (2, 5, 40, 110, 127, 128, 129, 150, 300):
        for _ in range(40):
            a = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64))
            b = np.unique(np.concatenate([a[rng.random(len(a)) > 0.09], rng.integers(0, 2**63, n // 12, dtype=np.uint64)]))
            common = rng.permutation(np.union1d(a, b))[: rng.integers(0, n + 1)]
            frequent = np.zeros(len(common), dtype=[("token", np.uint64), ("sorted", np.uint64), ("order", np.int64)])
            frequent["token"], frequent["order"] = common, np.argsort(common)
            frequent["sorted"] = common[frequent["order"]]
            assert near_duplicates.may_link(near_duplicates.sketch(a), near_duplicates.sketch(b)) or not near_duplicates.linked(a, b)
            if len(b) > 1 and near_duplicates.linked(a, b):
                assert set(near_duplicates.index_keys(a, frequent)) & set(near_duplicates.index_keys(b, frequent))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(139, 90), (7, 7), (60, 60)]
    got = {r.node: r.group for r in components.connect(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {n: g for n, g in got.items() if n != g} == {i: 0 for i in range(1, 41)} | {i: 90 for i in range(100, 140)}


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(5)
    draw = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    items = {i: draw(rng.randrange(14, 50)) for i in range(30)}
    docs, want = [(900, None), (901, ""), (902, "w1 w2")], set()
    for d in range(300):
        words = draw(rng.randrange(1, 400))
        if d % 3 == 0:
            item = rng.randrange(30)
            copy = list(items[item])
            for k in range(rng.randrange(9), len(copy), 9):  # every ninth word changed, dropped or added to
                copy[k] = rng.choice(["", "other", copy[k] + " more"])
            at = rng.randrange(len(words))
            words[at:at] = copy
            want.add((d, item))
        docs.append((d, " ".join(w for w in words if w).title()))
    table = spark.createDataFrame(docs + docs[5:6], "doc_id long, text string").withColumn("score", F.lit("x"))
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(50, None), (51, "")], "item_id long, text string")
    rows = contamination.find_items(table, bench).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want and len(rows) == len(want)
    assert contamination.find_items(table, bench.limit(0)).count() == 0
    assert contamination.find_items(table.limit(0), bench).count() == 0


def test_items_with_many_changed_words_are_found(spark):
    rng = random.Random(11)
    items = [[f"w{rng.randrange(400)}" for _ in range(rng.randrange(15, 40))] for _ in range(60)]
    docs = []
    for i, item in enumerate(items):
        step = 5 + i % 3  # every fifth to seventh word changed
        copy = [f"new{k}" if k % step == step - 1 else w for k, w in enumerate(item)]
        docs.append((i, " ".join([f"w{rng.randrange(400)}" for _ in range(50)] + copy + ["end"] * 20)))
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    rows = contamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(i, i) for i in range(60)}


def test_alignment_equals_the_cell_by_cell_table():
    rng = random.Random(6)
    for _ in range(60):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(1, 15))] for _ in range(2))
        h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                h[i][j] = max(0, h[i - 1][j - 1] + (2 if a[i - 1] == b[j - 1] else -1), h[i - 1][j] - 1, h[i][j - 1] - 1)
        assert contamination.align(a, np.array(b))[0] == max(map(max, h))


def test_top_products_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[i % 6] + 0.3 * rng.normal(size=8)).tolist() for i in range(900)]
    vectors[100:400] = [vectors[100]] * 300  # copies, so that scores tie
    vectors[5], vectors[6], vectors[7], vectors[8] = None, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [1.0, 2.0]
    monkeypatch.setattr(knn_join, "GROUP_QUERIES", 20)
    monkeypatch.setattr(knn_join, "BLOCK_QUERIES", 16)
    monkeypatch.setattr(knn_join, "BLOCK_ROWS", 200)
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = knn_join.top_products(table.select("vec_id", knn_join.quantized(F.col("embedding")).alias("vector")), F.col("vec_id") % 5 == 0, k=20)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    usable = {i: np.floor(64 * np.array((v + [0.0] * 8)[:8])).astype(int) for i, v in enumerate(vectors) if i not in (5, 6, 7)}
    want = {}
    for q in usable:
        if q % 5 == 0:
            best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:20]
            want |= {(q, k): (i, -s) for k, (s, i) in enumerate(best, 1)}
    assert got == want


def test_repeated_vectors_count_once(spark):
    rows = [(i, [i % 7, i % 5]) for i in range(60)]
    same = lambda table: sorted(tuple(r) for r in knn_join.top_products(table, F.col("vec_id") % 4 == 0, k=5).collect())
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert same(table.unionByName(table).unionByName(table.where("vec_id < 20"))) == same(table)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [3]), (1, [2]), (2, [4])], "vec_id long, vector array<long>")
    rows = knn_join.top_products(table, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(rows, key=lambda r: r["rank"])] == [(1, 2, 12), (2, 1, 6)]
    assert knn_join.top_products(table.limit(0), F.lit(True)).count() == 0
