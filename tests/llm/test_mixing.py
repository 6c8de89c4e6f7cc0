"""Budgets of sources, and the documents that fill them."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tensortables.llm import mixing

DOCS = "doc_id long, source string, text string, target string, n int"


def mixed(spark, rows, weights, **options):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)
    return mixing.mix(docs, spark.createDataFrame(weights, "source string, weight int"), **options).collect()


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(0, 12), st.integers(1, 4), min_size=1, max_size=5), st.integers(0, 60), st.sampled_from([5, 1000]))
def test_fit_comes_closest_to_the_budget(lengths, budget, knapsack):
    sizes, counts = np.array(sorted(lengths)), np.array([lengths[s] for s in sorted(lengths)])
    taken = mixing.fit(sizes, counts, budget, knapsack)
    assert (0 <= taken).all() and (taken <= counts).all()
    sums = {0}
    for size, count in zip(sizes, counts):
        sums = {s + k * int(size) for s in sums for k in range(count + 1)}
    # Documents that the even share already took stay taken, so small sources may miss by one document.
    assert abs(int(taken @ sizes) - min(budget, max(sums))) <= max(sizes)


def test_budgets_are_met_to_the_word(spark):
    rng = np.random.default_rng(5)
    rows = [(i, "abc"[i % 3], "w " * int(n)) for i, n in enumerate(rng.integers(0, 60, 3000))]
    got = mixed(spark, rows, [("a", 5), ("b", 2), ("c", 1)], share=1.5)
    total = sum(r.size for r in got)
    sources = defaultdict(list)
    for r in got:
        sources[rows[r.doc_id][1]].append(r)
    whole = {s: sum(r.size for r in g) for s, g in sources.items()}
    left = 1.5 * total - 2 * whole["a"]  # source a would get more than twice its words
    for s, target in {"a": 2 * whole["a"], "b": left * 2 / 3, "c": left / 3}.items():
        assert {(r.source_size, round(r.target, 3)) for r in sources[s]} == {(whole[s], round(target, 3))}
        assert abs(sum(r.taken for r in sources[s]) - target) <= 0.5
    assert all(r.taken in (0, r.size, 2 * r.size) for r in got)
    again = mixed(spark, rows[::-1], [("c", 1), ("b", 2), ("a", 5)], share=1.5)
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in got)


def test_hot_length_is_ordered_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ORDERED_ROWS", 50)
    got = mixed(spark, [(i, "a", "one two") for i in range(1000)], [("a", 1)], share=0.3)
    assert sum(r.taken for r in got) == 600
    other = mixed(spark, [(i, "a", "one two") for i in range(1000)], [("a", 1)], share=0.3, seed=1)
    assert {r.doc_id for r in got if r.taken} != {r.doc_id for r in other if r.taken}


@pytest.mark.parametrize("share", [0.5, 2.0, 5.0])
def test_odd_rows(spark, share):
    # Null source, id and text, empty texts, repeated rows, a source without weight, a very long text.
    rows = [(1, None, "a b"), (None, None, None), (2, "x", "\t \n"), (3, "x", "a"), (3, "x", "a"), (4, "none", "a b c"), (5, "long", "w " * 200_000)]
    got = mixed(spark, rows, [(None, 1), ("x", 1), ("long", 1)], share=share)
    assert len(got) == len(rows)
    assert all(r.taken <= 2 * r.size for r in got)
    assert [r.taken for r in got if r.doc_id == 4] == [0]
    if share == 5.0:
        assert sum(r.taken for r in got) == 2 * (2 + 2 + 200_000)
    assert mixed(spark, [], [("x", 1)]) == []
