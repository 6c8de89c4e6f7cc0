"""Cleaning an image-folder listing: artist keys, duplicate artists, identical files.

The listing has the ``binaryFile`` layout (``path, modification_time, length,
content``). Hidden files (name starting with '_' or '.') are ignored, as Spark's
file sources ignore them. Nothing here deletes a file: removals are returned as
rows (and written as listings by the plans), never applied to the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import paths
from ..session import materialize

DEFAULT_NEEDLE = "Albrecht"


def visible_files(files: DataFrame) -> DataFrame:
    """Rows of non-hidden files, with ``file_name`` added."""
    named = files.withColumn("file_name", paths.file_name(F.col("path")))
    return named.where(~paths.is_hidden(F.col("file_name")))


def file_artist_keys(files: DataFrame) -> DataFrame:
    """``path, file_name, artist_key`` for every visible file (null key when none)."""
    return visible_files(files).select("path", "file_name", paths.artist_key(F.col("file_name")).alias("artist_key"))


def distinct_artist_keys(keys: DataFrame) -> DataFrame:
    """``artist_key, first_path, n_files`` per non-null key; first is the smallest path."""
    return keys.where(F.col("artist_key").isNotNull()).groupBy("artist_key").agg(
        F.min("path").alias("first_path"),
        F.count(F.lit(1)).alias("n_files"),
    )


def keys_matching(distinct_keys: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Distinct keys containing ``needle`` (case-sensitive, bytes as stored)."""
    return distinct_keys.where(F.col("artist_key").contains(F.lit(needle)))


def duplicate_decision(keys: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """A one-row table ``n_matches, loser``: the loser is set only for exactly two matches."""
    matching = keys_matching(distinct_artist_keys(keys), needle)
    decision = matching.agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.min_by("artist_key", "first_path").alias("first_key"),
    )
    return decision.select("n_matches", F.when(F.col("n_matches") == 2, F.col("first_key")).alias("loser"))


def mark_duplicate_artist(keys: DataFrame, needle: str = DEFAULT_NEEDLE, match: str = "equal") -> DataFrame:
    """``path, artist_key, removed`` for every visible file.

    When exactly two distinct keys contain ``needle``, the one owning the smaller
    first path loses; with ``match='equal'`` files whose key equals the loser are
    marked, with ``'contains'`` files whose key contains it. Otherwise nothing is.
    The decision is a single aggregated row, broadcast to the listing.
    """
    loser = duplicate_decision(keys, needle).where(F.col("loser").isNotNull()).select("loser")
    if match == "equal":
        cond = F.col("artist_key") == F.col("loser")
    elif match == "contains":
        cond = F.col("artist_key").contains(F.col("loser"))
    else:
        raise ValueError(f"unknown match {match!r}; expected 'equal' or 'contains'")
    joined = keys.join(F.broadcast(loser), cond, "left")
    return joined.select("path", "artist_key", F.col("loser").isNotNull().alias("removed"))


def identical_files(files: DataFrame) -> DataFrame:
    """Groups of two or more visible, non-empty files with equal bytes.

    Rows: ``first_path, n_files, length, paths`` (paths ascending). Files are
    grouped on ``(length, sha-256 of content)``. The digests are computed in one
    scan of the contents and stored as a small table under the checkpoint
    folder; both group-bys then read that table, so file bytes are read once and
    never shuffled, and only groups with copies collect their paths.
    """
    keyed = materialize(
        visible_files(files).where(F.col("length") > 0).select("path", "length", F.sha2(F.col("content"), 256).alias("digest")),
        "file-digests",
    )
    copied = keyed.groupBy("length", "digest").agg(F.count(F.lit(1)).alias("n_files")).where(F.col("n_files") >= 2)
    members = keyed.join(copied.select("length", "digest"), ["length", "digest"], "left_semi")
    groups = members.groupBy("length", "digest").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.min("path").alias("first_path"),
        F.sort_array(F.collect_list("path")).alias("paths"),
    )
    return groups.select("first_path", "n_files", "length", "paths")


# Reference SQL (DuckDB) over the image_files table, with the default needle.
FILE_ARTIST_KEY_SQL = """
WITH f AS (SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM image_files)
SELECT path, file_name, nullif(regexp_extract(file_name, '(?s)^(.*)_[0-9]', 1), '') AS artist_key
FROM f WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
"""

DISTINCT_ARTIST_KEYS_SQL = f"""
WITH k AS ({FILE_ARTIST_KEY_SQL})
SELECT artist_key, min(path) AS first_path, count(*) AS n_files FROM k WHERE artist_key IS NOT NULL GROUP BY artist_key
"""

KEYS_MATCHING_NEEDLE_SQL = f"""
SELECT * FROM ({DISTINCT_ARTIST_KEYS_SQL}) WHERE contains(artist_key, 'Albrecht')
"""

DROP_DUPLICATE_ARTIST_SQL = f"""
WITH k AS ({FILE_ARTIST_KEY_SQL}),
m AS ({KEYS_MATCHING_NEEDLE_SQL}),
l AS (SELECT arg_min(artist_key, first_path) AS loser FROM m HAVING count(*) = 2)
SELECT path, artist_key, coalesce(artist_key = (SELECT loser FROM l), false) AS removed FROM k
"""

FIND_IDENTICAL_FILES_SQL = """
WITH f AS (SELECT path, length, content, regexp_extract(path, '[^/]*$') AS file_name FROM image_files),
v AS (SELECT * FROM f WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')) AND length > 0)
SELECT min(path) AS first_path, count(*) AS n_files, min(length) AS length, list_sort(list(path)) AS paths
FROM v GROUP BY content HAVING count(*) >= 2
"""

LIST_IMAGE_FILES_SQL = """
WITH f AS (SELECT path, length, regexp_extract(path, '[^/]*$') AS file_name FROM image_files)
SELECT path, file_name, length FROM f WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
"""
