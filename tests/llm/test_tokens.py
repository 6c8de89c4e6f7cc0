"""Token ids, counts, files and packing against direct calls of the tokenizer."""

import os
import zlib

import numpy as np
import pytest

from tensortables.llm import packing, token_counts, token_files, tokenizer
from tensortables.session import work_dir

# Made-up texts with odd white space, special strings, accents and control characters.
TEXTS = ["", " ", "a", "It's  two   blanks\n\n and \t tabs ", "end<|endoftext|> \n next", "über wide  gap\x1c. x", "l'été dernier, 12 345 €!\n", "\n lead", "tail \n", "no_break" * 400, "!'s ain't 'tis x's", "e\u0301a\u0300. b2b A1\nB.\nc² ½x", "\0 a\0b", "a\xa0b", "same text twice", "same text twice", None]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    return [plain.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.fixture
def docs(spark):
    rows = [(i * 7 % 17, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, part int")


def test_word_cache_gives_the_tokenizers_ids(path, expected):
    for kept in (0, 1_000_000):
        encoder = tokenizer.load(path)
        encoder = tokenizer.WordEncoder(encoder._encode_texts, encoder._known._encode_letters, kept)
        for _ in range(2):
            assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode([t or "" for t in TEXTS])] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizers_encode_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    got = [np.frombuffer(b, "<u4").tolist() for b in tokenizer.load(path).encode(["Two words.", ""])]
    assert len(got[0]) >= 2 and got[1] == []


def test_counts_come_from_the_cache(spark, docs, path, expected):
    cache = work_dir(spark, "test-counts")
    for _ in range(2):
        rows = {r.doc_id: r for r in token_counts.count_tokens(docs, path, cache, limit=5).collect()}
        for i, (text, ids) in enumerate(zip(TEXTS, expected)):
            r = rows[i * 7 % 17]
            assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((text or "").encode()), len(ids), len(ids) > 5)
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})
    assert token_counts.count_tokens(docs.limit(0), path, cache).count() == 0


def test_rows_without_an_id_are_counted(spark, path):
    rows = [(None, "only here"), (None, "only here"), (None, "shared"), (1, "shared"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cache = work_dir(spark, "test-counts")
    for _ in range(2):
        got = token_counts.count_tokens(docs, path, cache).collect()
        assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens > 0) for r in got) == [(0, 0, False), (0, 6, True), (0, 9, True), (0, 9, True), (1, 6, True)]
        assert spark.read.parquet(cache).count() == 3


def test_repeated_rows_are_encoded_once(spark, path):
    rows = [(1, "always repeated")] * 3 + [(2, "also alone")] * 2 + [(3, "also alone"), (None, None), (None, None)]
    cache = work_dir(spark, "test-counts")
    got = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), path, cache).collect()
    assert sorted((r.doc_id or 0, r.n_bytes) for r in got) == [(0, 0)] * 2 + [(1, 15)] * 3 + [(2, 10)] * 2 + [(3, 10)]
    assert spark.read.parquet(cache).count() == 3


def test_variable_length_code_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], dtype=np.uint32)
    for n in range(len(values) + 1):
        control, data = token_files.pack(values[:n])
        assert len(control) == -(-n // 4)
        assert token_files.unpack(control, data, n).tolist() == values[:n].tolist()


def test_token_files_hold_every_id_in_order(spark, docs, path, expected):
    folder = work_dir(spark, "test-files")
    token_files.write_token_files(docs, path, folder)
    rows = token_files.with_starts(token_files.read_token_files(spark, folder), folder).orderBy("doc_id").collect()
    start = 0
    for r, (_, ids) in zip(rows, sorted((i * 7 % 17, ids) for i, ids in enumerate(expected)), strict=True):
        assert np.frombuffer(r.ids, "<u4").tolist() == ids + [2]
        assert (r.start, r.n_tokens) == (start, len(ids) + 1)
        start += r.n_tokens
    empty = work_dir(spark, "test-files")
    token_files.write_token_files(docs.limit(0), path, empty)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_packing_places_every_piece_once(spark, docs, path, expected):
    capacity = 16
    placed = packing.pack(packing.cut(docs, path, capacity), capacity).collect()
    want = {i * 7 % 17: np.array(ids + [2], "<u4") for i, ids in enumerate(expected)}
    sequences = {}
    for doc, ids in want.items():
        pieces = sorted((r for r in placed if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // capacity)))
        assert all(r.length == capacity for r in pieces[1:])
        at = 0
        for r in pieces:
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) == -(-sum(map(len, want.values())) // capacity)
    assert packing.pack(packing.cut(docs.limit(0), path), 1024).count() == 0


def test_local_search_empties_a_bin():
    for lengths, bins in (([7, 2, 6, 3, 2], [[0, 1], [2, 3], [4]]), ([4, 3, 3, 6, 4], [[0, 1], [2, 4], [3]])):
        packed = packing.improve(bins, lengths, 10)
        assert sorted(i for b in packed for i in b) == list(range(5)) and len(packed) == 2
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 1024, 3000).tolist()
    packed = packing.improve(packing.best_fit(lengths, 1024), lengths, 1024)
    assert max(sum(lengths[i] for i in b) for b in packed) <= 1024
    assert len(packed) <= 1.01 * sum(lengths) / 1024


def test_many_groups_meet_again(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 150)
    lengths = np.random.default_rng(2).integers(1, 100, 600).tolist()
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)], packing.PIECES)
    rows = packing.pack(pieces, 100).collect()
    assert sorted(r.doc_id for r in rows) == list(range(600))
    assert len({r.sequence_id for r in rows}) <= 1.02 * sum(lengths) / 100 + 1
