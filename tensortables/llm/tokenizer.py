"""Token ids of whole texts, asking the tokenizer for each distinct word once per worker.

A byte-level BPE tokenizer never merges across the point where white space
follows other text, so a text's ids are the ids of its words (each with the white
space before it) in a row. Words repeat, so workers keep the ids of the words they
have met, in a table of bounded size. Tokenizers with other rules encode each text
in one call.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import struct
from collections.abc import Iterator

#: Words a worker keeps the ids of; about 200 bytes each.
KEPT_WORDS = 700_000

# Unicode white space, as the tokenizer's split pattern understands it.
_RARE = r"\t\v\f\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[ \\n{_RARE}]*[^ \\n{_RARE}]+|[ \\n{_RARE}]+")
_RARE_SPACE = re.compile(f"[{_RARE}]")
# A word that starts with letters, after one line break at most.
_PARTS = re.compile(r"(\n?)( ?[^\W\d_]+)(.*)", re.DOTALL)
#: Marks a key of the word table that is a piece of text as it stands; other keys have lost the blank before them.
_VERBATIM = "\0"


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Any function from texts to id lists, one call per group of texts."""

    def __init__(self, encode_texts):
        self._encode_texts = encode_texts

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, in order, as ``id_bytes``."""
        for text in texts:
            yield id_bytes(self._encode_texts([text])[0])


class WordEncoder(TextEncoder):
    """A byte-level BPE tokenizer behind a table of known words."""

    def __init__(self, encode_texts, encode_letters, kept: int = KEPT_WORDS):
        super().__init__(encode_texts)
        self._known = _Words(encode_texts, encode_letters, kept)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        ids_of = self._known.__getitem__
        for text in texts:
            yield b"".join(map(ids_of, _keys(text)))


class _Words(dict):
    """The ids of words by key; unknown ones are encoded when asked for."""

    def __init__(self, encode_texts, encode_letters, kept: int):
        self._encode_texts, self._encode_letters, self._kept = encode_texts, encode_letters, kept

    def __missing__(self, key: str) -> bytes:
        word = key[1:] if key[:1] == _VERBATIM else key if key[:1] == "\n" else " " + key
        parts = _PARTS.fullmatch(word)
        if parts and parts[2].lstrip(" ").isalpha():
            # Letters are one unit to the tokenizer, whatever follows them, so its model can take them directly.
            line, letters, rest = parts.groups()
            if line or rest:
                ids = self[_VERBATIM + line] + self[letters[1:] if letters[0] == " " else _VERBATIM + letters] + self[_VERBATIM + rest]
            else:
                ids = id_bytes(self._encode_letters(letters))
        else:
            ids = id_bytes(self._encode_texts([word])[0])
        if len(self) < self._kept:
            self[key] = ids
        return ids


def _keys(text: str) -> list[str]:
    """The text cut before every white space that follows other text, as keys of the word table."""
    if "  " in text or "\n " in text or " \n" in text or "\n\n" in text or _VERBATIM in text or _RARE_SPACE.search(text):
        return [_VERBATIM + word for word in _WORD.findall(text)]
    # Single blanks and line breaks only, the usual case: plain splits do the same much faster.
    keys = text.replace("\n", " \n").split(" ")
    keys[0] = _VERBATIM + keys[0]
    return keys


def _byte_letters() -> dict[int, int]:
    """The printable character that byte-level vocabularies write for each byte: itself, or else the next from 256 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


def _splits_on_words(config: dict) -> bool:
    pre = config.get("pre_tokenizer") or {}
    plain = all(not (t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"])) for t in config.get("added_tokens", []))
    return plain and not config.get("normalizer") and pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space") and pre.get("use_regex", True)


@functools.lru_cache(maxsize=2)
def load(path: str) -> TextEncoder:
    """The encoder of a tokenizer file: ``.json`` (tokenizers) or ``.model`` (sentencepiece)."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return TextEncoder(lambda texts: [model.encode(t) for t in texts])
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    model = tokenizer.model

    def encode_letters(word: str) -> list[int]:
        return [t.id for t in model.tokenize(word.encode().decode("latin-1").translate(_BYTE_LETTERS))]

    with open(path, encoding="utf-8") as f:
        config = json.load(f)
    return WordEncoder(encode_texts, encode_letters) if _splits_on_words(config) else TextEncoder(encode_texts)


def version(path: str) -> str:
    """Digest of the tokenizer file, which changes whenever its ids may."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()
