"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Sets are ordered by one global order, rare shingles first. Two sets that overlap
enough share a shingle near their beginnings, and a second one slightly later. So
rare shingles at the beginning are indexed alone, while frequent ones, which far too
many documents share, are indexed in pairs. Documents that meet in the index are
candidates; every link is verified on whole texts.

A group of copies is never expanded into all its pairs. Equal sets count as one
node, and index entries with the same nodes as one entry. Then each entry's nodes are
compared with the one that has most frequent shingles, as an original among edited
copies does, and a few times with another, which connects most groups. Last come only
those pairs that share an entry but are not connected yet. Short sketches of the sets
rule most pairs out, so few texts travel.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tensortables.llm.components import connect, in_few_tasks
from tensortables.session import materialize

#: Words of a shingle, and the least overlap of linked sets in hundredths of their union.
SHINGLE_WORDS, LEAST_PERCENT = 5, 80
#: Shingles that so many documents share are frequent; so many of these are told apart at most.
FREQUENT, MOST_FREQUENT = 32, 200_000
#: Sets up to this size index frequent shingles in pairs; larger ones, whose pairs would be too many, one by one.
PAIRED_SIZE = 128
#: Shingles that a task counts together, and the least count that it reports.
COUNT_GROUP, LEAST_COUNT = 4_000_000, 4
#: 64-bit words of the parity bits that nodes of one entry are compared by before they count as a pair.
PARITY_WORDS = 16
#: Sets above this size fill those bits, so they carry one or two bits per shingle besides.
PARITY_SIZE = 1_800
#: While entries leave more open pairs than this for each of their rows, they are compared with another of their nodes, so many times at most.
OPEN_PAIRS, STAR_TURNS = 20, 3
#: Pairs that are sent to all tasks, about 50 bytes each, so that texts stay where they are; more are joined by a shuffle.
SENT_PAIRS = 500_000
#: Members compared with one copy of an entry's first node.
STAR_ROWS = 512
#: Pairs that one task compares, where there are more partitions than these need.
TASK_PAIRS = 2_000

_rng = np.random.Generator(np.random.PCG64(5))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z read as a-z
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_PLACE = _rng.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """The text's distinct shingles as sorted 64-bit hashes; of fewer words, the whole sequence as one."""
    raw = np.frombuffer((text or "").encode(), dtype=np.uint8)
    blank = _SPACE[raw]
    begins = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]])) if len(raw) else np.array([], dtype=int)
    if not len(begins):
        return np.array([], dtype=np.uint64)
    starts = np.zeros(len(raw), dtype=int)
    starts[begins] = begins
    at = np.arange(len(raw)) - np.maximum.accumulate(starts)  # place in the word
    letters = np.where(blank, np.uint64(0), _mix(_BYTE[raw] + at.astype(np.uint64) * _STEP))
    words = _mix(np.add.reduceat(letters, begins))
    k = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - k + 1, k, dtype=np.uint64)
    for i in range(k):
        total = _mix(total + words[i : len(words) - k + 1 + i] * _PLACE[i])
    return np.unique(total)


def _node(found: np.ndarray) -> int:
    """One number for a whole set, so that equal sets are one node."""
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared > 0 and 100 * shared >= LEAST_PERCENT * (len(a) + len(b) - shared)


def sketch(found: np.ndarray) -> bytes:
    """The set's size, and in 2 to 4 bits per shingle the parity of how many hash to each bit."""
    bits = 1 << max(6, (2 * len(found)).bit_length())
    return len(found).to_bytes(4, "little") + parity(found, bits).tobytes()


def wide_parity(found: np.ndarray) -> np.ndarray | None:
    """The parity bits, as 64-bit words, of a set that is too large for the usual number of them."""
    return parity(found, 1 << len(found).bit_length()).view(np.int64) if len(found) > PARITY_SIZE else None


def parity(found: np.ndarray, bits: int) -> np.ndarray:
    """One bit for each of ``bits`` hash classes: whether it holds an odd number of the shingles."""
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8))


def may_link(a: bytes, b: bytes) -> bool:
    """False only for sets that aren't linked: every bit that differs stands for a shingle that only one of them has."""
    size = int.from_bytes(a[:4], "little") + int.from_bytes(b[:4], "little")
    x, y = (np.frombuffer(s, dtype=np.uint8, offset=4) for s in (a, b))
    while len(x) != len(y):  # the longer one, folded, is the sketch that fewer bits would have made
        x, y = (x, y) if len(x) > len(y) else (y, x)
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    return int(np.bitwise_count(x ^ y).sum()) * (100 + LEAST_PERCENT) <= (100 - LEAST_PERCENT) * size


def index_keys(found: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The keys under which a set is indexed; linked sets that differ share one at least.

    ``frequent`` lists frequent shingles, the most frequent last. A set's order is
    its other shingles by hash, then these by frequency.
    """
    n = len(found)
    begin = n - -(-LEAST_PERCENT * n // 100) + 1  # linked sets share a shingle up to here, and a second one up to the next
    place = _places(found, frequent)
    rare, common = found[place < 0], np.sort(place[place >= 0])
    keys = [rare[:begin]]
    if n <= PAIRED_SIZE:
        late = frequent["token"][common[: max(0, begin + 1 - len(rare))]]
        i, j = np.triu_indices(len(late), 1)
        keys.append(_mix(late[i] * _PLACE[0] + late[j] * _PLACE[1]))
    if 100 * n > LEAST_PERCENT * PAIRED_SIZE:  # sets near the limit may be linked across it
        keys.append(frequent["token"][common[: max(0, begin - len(rare))]])
    return np.concatenate(keys)


def _places(found: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The place of each shingle in ``frequent``, or -1."""
    if not len(frequent):
        return np.full(len(found), -1)
    order = frequent["order"]
    at = np.minimum(np.searchsorted(frequent["sorted"], found), len(frequent) - 1)
    return np.where(frequent["sorted"][at] == found, order[at], -1)


def _describe(batches):
    """A row for every document, and rows for shingles that a task meets repeatedly."""
    names = ["doc_id", "n_shingles", "node", "sketch", "parity", "wide", "shingle", "count"]
    held: list[np.ndarray] = []

    def repeated():
        tokens, counts = np.unique(np.concatenate(held), return_counts=True) if held else (np.array([], dtype=np.uint64), np.array([], dtype=int))
        often = counts >= LEAST_COUNT
        held.clear()
        blank = [pa.nulls(int(often.sum()), kind) for kind in (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays([*blank, pa.array(tokens[often].view(np.int64)), pa.array(counts[often], pa.int64())], names)

    size = 0
    for batch in batches:
        sets = [shingles(t) for t in batch.column("text").to_pylist()]
        blank = pa.nulls(len(sets), pa.int64())
        nodes = pa.array((_node(s) if len(s) else None for s in sets), pa.int64())
        sketches = [pa.array(map(sketch, sets), pa.binary()), pa.array((parity(s, 64 * PARITY_WORDS).view(np.int64) for s in sets), pa.list_(pa.int64()))]
        sketches.append(pa.array(map(wide_parity, sets), pa.list_(pa.int64())))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), nodes, *sketches, blank, blank], names)
        for s in sets:
            held.append(s)
            size += len(s)
            if size >= COUNT_GROUP:
                yield repeated()
                size = 0
    yield repeated()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document's group: ``doc_id, n_shingles, component_id``.

    Two documents link when their sets of 5-word shingles overlap in at least 80% of
    their union; words are split at ASCII white space and A-Z read as a-z.
    ``component_id`` is the smallest ``doc_id`` that links lead to, its own included.
    Null, empty and blank texts have no shingles and no links. Repeated rows each
    keep their row.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    described = materialize(texts.mapInArrow(_describe, "doc_id long, n_shingles long, node long, sketch binary, parity array<long>, wide array<long>, shingle long, count long"), "shingle-counts")
    documents = described.where("n_shingles is not null").select("doc_id", "n_shingles", "node")
    counted = described.where("shingle is not null").groupBy("shingle").agg(F.sum("count").alias("n")).where(F.col("n") >= FREQUENT)
    top = counted.orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).toPandas()
    tokens = top["shingle"].to_numpy(np.int64).view(np.uint64)[::-1]  # the most frequent last
    frequent = np.zeros(len(tokens), dtype=[("token", np.uint64), ("sorted", np.uint64), ("order", np.int64)])
    frequent["token"], frequent["order"] = tokens, np.argsort(tokens)
    frequent["sorted"] = tokens[frequent["order"]]

    def index(batches):
        seen: set[int] = set()
        for batch in batches:
            nodes, sizes, own, keys = [], [], [], []
            for text in batch.column("text").to_pylist():
                found = shingles(text)
                node = _node(found)
                if len(found) > 1 and node not in seen:  # a set of one is linked only to its equals
                    if len(seen) < 1_000_000:
                        seen.add(node)
                    nodes.append(node)
                    sizes.append(len(found))
                    own.append(100 * np.mean(_places(found, frequent) < 0))
                    keys.append(index_keys(found, frequent))
            each = list(map(len, keys))
            columns = [np.concatenate([*keys, np.array([], dtype=np.uint64)]).view(np.int64), np.repeat(np.array(nodes, dtype=np.int64), each), np.repeat(np.array(sizes, dtype=np.int32), each), np.repeat(np.array(own, dtype=np.int8), each)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "node", "size", "own"])

    # Entries of two nodes or more, with the first node of each: the one with the smallest share of rare shingles of its own.
    # Copies of a node follow each other. Entries of the same nodes, as the shingles of one shared passage make them, become one.
    entry = Window.partitionBy("key").orderBy("own", "node")
    entries = texts.mapInArrow(index, "key long, node long, size int, own byte")
    entries = entries.select("*", F.first(F.struct("node", "size")).over(entry.rowsBetween(Window.unboundedPreceding, 0)).alias("first"), F.lag("node").over(entry).alias("before"), F.lead("node").over(entry).alias("after"))
    entries = entries.where("(before is null or before <> node) and (first.node <> node or after is not null)")
    whole = Window.partitionBy("key")
    entries = entries.select("*", F.bit_xor(F.xxhash64("node")).over(whole).alias("nodes"), F.count("*").over(whole).alias("n")).where("n > 1")
    entries = entries.select(F.col("nodes").alias("key"), "node", "size", F.col("first.node").alias("first"), F.col("first.size").alias("first_size")).distinct()
    entries = materialize(entries, "entries", compression="zstd")

    star = entries.where("first <> node").where(_sizes_allow("size", "first_size")).select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    # One document for each node that any comparison may need.
    members = entries.select("node").distinct().join(documents.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "node")
    sketches = described.select("doc_id", "node", "sketch", "parity", "wide").join(members, ["doc_id", "node"]).dropDuplicates(["doc_id", "node"])
    sketches = materialize(sketches, "sketches")
    groups = connect(materialize(_verified(star, sketches, texts), "links"))
    entries = _open_entries(entries.select("key", "node", "size", (F.col("first") == F.col("node")).alias("is_first")), groups)

    # Other nodes take the first one's place in turn, among entries whose nodes are not all connected yet.
    # A turn that leaves most pairs open shows that these are not near copies, which further turns would not change.
    before = float("inf")
    for turn in range(STAR_TURNS):
        left = _open_pairs(entries)
        if left <= OPEN_PAIRS or left > before / 2:
            break
        before = left
        centres = entries.groupBy("key").agg(F.min_by(F.struct("node", "size", "group"), F.xxhash64("node", F.lit(turn))).alias("centre"))
        star = entries.join(centres, "key").where("group <> centre.group").where(_sizes_allow("size", "centre.size"))
        star = star.select(F.least("centre.node", "node").alias("a"), F.greatest("centre.node", "node").alias("b")).distinct()
        groups = _connect_more(groups, _verified(star, sketches, texts))
        entries = _open_entries(entries.drop("group", "first_group"), groups)

    # Of each entry, nodes outside the first one's group meet all that are not in theirs.
    # Their parity bits differ in too many places for a link in most cases, so few of these become pairs.
    bits = [F.get("parity", F.lit(i)).alias(f"bits{i}") for i in range(PARITY_WORDS)]
    apart = entries.where("group <> first_group").select("key", "node", F.col("size").alias("other_size"), F.col("group").alias("other_group"))
    apart = apart.join(sketches.select("node", F.col("wide").alias("other_wide"), *(b.alias(f"other_bits{i}") for i, b in enumerate(bits))), "node").withColumnRenamed("node", "other")
    met = entries.where("not is_first").select("key", "node", "size", "group").join(sketches.select("node", "wide", *bits), "node")
    differing = sum((F.bit_count(F.col(f"bits{i}").bitwiseXOR(F.col(f"other_bits{i}"))) for i in range(PARITY_WORDS)), F.lit(0))
    most = (F.col("size") + F.col("other_size")) * (100 - LEAST_PERCENT)
    near = (differing * (100 + LEAST_PERCENT) <= most) & F.coalesce(_differing("wide", "other_wide") * (100 + LEAST_PERCENT) <= most, F.lit(True))
    open_pairs = apart.join(met, (apart["key"] == met["key"]) & (F.col("group") != F.col("other_group")) & _sizes_allow("size", "other_size") & near)
    pairs = open_pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    groups = _connect_more(groups, _verified(pairs, sketches, texts))

    labelled = documents.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    first = labelled.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(first, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _differing(a: str, b: str) -> Column:
    """Bits in which two sets' parities differ, the longer one folded to the shorter; null without both.

    Linked sets are of similar size, so one of them has at most twice the other's bits.
    """

    def folded(bits: str, other: str) -> Column:
        half = (F.size(bits) / 2).cast("int")
        halves = F.zip_with(F.slice(bits, F.lit(1), half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bits) > F.size(other), halves).otherwise(F.col(bits))

    words = F.zip_with(folded(a, b), folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(words, F.lit(0), lambda total, n: total + n)


def _open_entries(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Entries whose nodes are not all connected, each row with its node's ``group`` and the first node's, ``first_group``."""
    grouped = entries.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    spans = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max(F.when(F.col("is_first"), F.col("group"))).alias("first_group"))
    still_open = grouped.join(spans.where("low <> high").select("key", "first_group"), "key")
    return materialize(in_few_tasks(still_open, entries.count()), "open-entries", compression="zstd")


def _connect_more(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups that further links ``a, b`` make of these."""
    return connect(groups.toDF("a", "b").unionByName(materialize(links, "links")))


def _open_pairs(entries: DataFrame) -> float:
    """Pairs of nodes that share an entry but no group, for each row of the entries."""
    parts = entries.groupBy("key", "group").agg(F.count("*").cast("double").alias("n"))
    entries = parts.groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("joined"))
    return entries.agg(F.sum(F.col("n") * F.col("n") - F.col("joined")) / 2 / F.sum("n")).first()[0] or 0.0


def _sizes_allow(a: str, b: str) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * LEAST_PERCENT


def _verified(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose texts are linked. Sketches rule most others out before whole texts travel."""

    def own_shingles(node: int, text: str | None) -> np.ndarray | None:
        found = shingles(text)
        return found if _node(found) == node else None  # another text under a repeated doc_id

    ids = sketches.select("node", "doc_id")
    possible = _compared(pairs, sketches.select("node", F.col("sketch").alias("data")), "node", lambda wanted: wanted, lambda node, data: data, may_link)
    return _compared(possible, texts.select("doc_id", F.col("text").alias("data")), "doc_id", lambda wanted: wanted.join(ids, "node"), own_shingles, linked)


def _compared(pairs: DataFrame, sources: DataFrame, by: str, located, read, test) -> DataFrame:
    """The pairs whose data, once read, pass the test.

    ``located`` adds the column ``by``, under which ``sources`` keeps a node's data.
    Each ``b`` travels to its ``a``; an ``a`` with many partners is sent to several
    tasks, and a task holds two nodes' data at a time.
    """
    pairs = materialize(pairs, "pairs")
    count = pairs.count()
    sent = F.broadcast if count <= SENT_PAIRS else lambda rows: rows
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / STAR_ROWS).alias("parts"))
    pairs = pairs.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), "parts").alias("part"))
    centres = pairs.select("a", "part", F.lit(None).cast("long").alias("b"), F.col("a").alias("node")).distinct()
    rows = sources.join(sent(located(centres.unionByName(pairs.withColumn("node", F.col("b"))))), by)

    def compare(batches):
        centre, own = None, None
        for batch in batches:
            kept = []
            for a, part, b, data in zip(*(batch.column(c).to_pylist() for c in ("a", "part", "b", "data"))):
                if b is not None and centre != (a, part):
                    continue
                found = read(a if b is None else b, data)
                if found is None:
                    continue
                if b is None:
                    centre, own = (a, part), found
                elif test(own, found):
                    kept.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array((p[i] for p in kept), pa.int64()) for i in (0, 1)], ["a", "b"])

    placed = rows.select("a", "part", "b", "data").repartition("a", "part").sortWithinPartitions("a", "part", F.asc_nulls_first("b"))
    return in_few_tasks(placed.mapInArrow(compare, "a long, b long"), count, TASK_PAIRS)
