"""File-name expressions for image folders.

A folder listing has the ``binaryFile`` layout (``path, modification_time, length,
content``). Paths are compared as stored: no trimming, case folding, percent
decoding or Unicode normalization, so composed and decomposed accents stay
different keys, and ordering is UTF-8 byte order (Spark's string order).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The artist key is the longest prefix of the file name that is directly followed
# by an underscore and an ASCII digit.
ARTIST_KEY_PATTERN = r"(?s)^(.*)_[0-9]"


def file_name(path: Column) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(path, "/", -1)


def is_hidden(name: Column) -> Column:
    """Names starting with '_' or '.' are hidden, as Spark's file sources treat them."""
    return name.startswith("_") | name.startswith(".")


def artist_key(name: Column) -> Column:
    """The artist key of a file name, or null when no '_' is followed by a digit."""
    return F.nullif(F.regexp_extract(name, ARTIST_KEY_PATTERN, 1), F.lit(""))
