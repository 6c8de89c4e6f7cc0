"""Documents that hold benchmark items, also where the copy was edited.

Every word sequence that a document shares with a test item leads to a passage that
may be a copy. If enough of the item's words occur there at all, Smith-Waterman
alignment compares the passage with the whole item, so changed, missing and added
words cost a little instead of hiding the copy.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in a sequence. A copy is found if it keeps one sequence as it was.
GRAM = 4
#: Alignment score of a word that agrees, a word that differs, and a word left out or added.
AGREE, DIFFER, GAP = 2, -1, -1
#: Test items searched for in one pass over the documents.
BLOCK_ITEMS = 5_000

_WORD = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def grams(of: list[str]) -> list[tuple[str, ...]]:
    """The word sequences in order; fewer words than a sequence has are one of their own."""
    return list(zip(*(of[k:] for k in range(GRAM)))) if len(of) >= GRAM else [tuple(of)]


def align(item: list[int], passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment of the item's words with the passage: its score, and its last word in the passage."""
    above = np.zeros(len(passage) + 1, dtype=np.int64)
    steps = np.arange(len(passage) + 1) * -GAP
    best = (0, 0)
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, AGREE, DIFFER))
        # A gap in the item carries a score to the right at GAP a word.
        row = np.maximum.accumulate(row + steps) - steps
        end = int(row.argmax())
        best = max(best, (int(row[end]), end))
        above = row
    return best


def find_items(docs: DataFrame, items: DataFrame, least: float = 0.5) -> DataFrame:
    """Every document and test item that it holds: ``doc_id, item_id, score, last_word``.

    ``score`` is the alignment's share of a perfect copy's, from ``least`` to 1, and
    ``last_word`` the number of the passage's last word in the document. Items and
    documents that are null or have no words match nothing; repeated rows are
    reported once. Items are searched for in blocks that fit every task.
    """
    items = items.select("item_id", "text").where("text is not null").distinct()
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = None
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = _find_block(docs, [(r.item_id, words(r.text)) for r in held if words(r.text)], least)
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "last_word")).alias("best")).select("doc_id", "item_id", "best.*")


def _find_block(docs: DataFrame, items: list[tuple[int, list[str]]], least: float) -> DataFrame:
    places = defaultdict(list)  # of each sequence: the items that have it, and where
    for k, (_, text) in enumerate(items):
        for at, gram in enumerate(grams(text)):
            places[gram].append((k, at))
    lengths = sorted({len(gram) for gram in places})

    def compare(batches):
        for batch in batches:
            rows = [(doc, *hit) for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()) for hit in _aligned(words(text), places, lengths, items, least)]
            yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "item_id", "score", "last_word"), r)) for r in rows], schema=pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("last_word", pa.int64())]))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compare, "doc_id long, item_id long, score double, last_word long")


def _aligned(text: list[str], places: dict, lengths: list[int], items: list, least: float):
    """The items that the text holds: item, score and last word of the best passage."""
    spans = defaultdict(list)
    for n in lengths:
        if places.keys().isdisjoint(zip(*(text[k:] for k in range(n)))):
            continue
        for at, gram in enumerate(zip(*(text[k:] for k in range(n)))):
            for item, place in places.get(gram, ()):
                slack = len(items[item][1]) // 2
                spans[item].append((max(0, at - place - slack), at - place + len(items[item][1]) + slack))
    numbers: dict[str, int] = {}
    coded = np.array([numbers.setdefault(w, len(numbers)) for w in text]) if spans else None
    for item, found in spans.items():
        item_id, item_words = items[item]
        best, last = 0, 0
        found.sort()
        begin, end = found[0]
        for a, b in [*found[1:], (float("inf"), 0)]:  # passages that overlap are compared as one
            if a <= end:
                end = max(end, b)
                continue
            here = set(text[begin:end])
            if sum(w in here for w in item_words) >= least * len(item_words):  # fewer can't reach the score
                score, at = align([numbers.get(w, -1) for w in item_words], coded[begin:end])
                if score > best:
                    best, last = score, begin + at - 1
            begin, end = a, b
        share = best / (AGREE * len(item_words))
        if share >= least:
            yield item_id, share, last
