"""How the metadata sheet, the image folder and the tensor table match by artist."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions import paths
from .cleaning import file_artist_keys


@F.pandas_udf(StringType())
def _composed(keys: pd.Series) -> pd.Series:
    return keys.map(lambda key: unicodedata.normalize("NFC", key), na_action="ignore")


def normalized_key(key: Column) -> Column:
    """A key without spaces at its ends, with '_' for other spaces and composed accents."""
    return _composed(F.replace(F.trim(key), F.lit(" "), F.lit("_")))


def artist_coverage(artists: DataFrame, files: DataFrame, tensors: DataFrame) -> DataFrame:
    """``artist_key, artist_id, name, genre, nationality, n_files, n_tensors`` per key of any input.

    Hidden files are ignored. Files and tensors without a key share one row with a
    null key. Of several sheet rows with one key, the smallest ``artist_id`` counts.
    Stored keys are counted before they are normalized, so Python sees each key once per table.
    """
    n_files = file_artist_keys(files).groupBy("artist_key").agg(F.count("*").alias("n_files"), F.lit(0).cast("long").alias("n_tensors"))
    n_tensors = tensors.select(_origin_key()).groupBy("artist_key").agg(F.lit(0).cast("long").alias("n_files"), F.count("*").alias("n_tensors"))
    counted = n_files.unionByName(n_tensors).withColumn("artist_key", normalized_key(F.col("artist_key")))
    counted = counted.groupBy("artist_key").agg(F.sum("n_files").alias("n_files"), F.sum("n_tensors").alias("n_tensors"))

    return counted.join(_sheet(artists), "artist_key", "full").select(
        "artist_key", "artist.*", F.coalesce("n_files", F.lit(0)).alias("n_files"), F.coalesce("n_tensors", F.lit(0)).alias("n_tensors")
    )


def _origin_key() -> Column:
    return paths.artist_key(paths.file_name(F.col("origin"))).alias("artist_key")


def _sheet(artists: DataFrame) -> DataFrame:
    """One ``artist`` per normalized key."""
    sheet = artists.where("name is not null").select(normalized_key(F.col("name")).alias("artist_key"), F.struct("artist_id", "name", "genre", "nationality").alias("artist"))
    return sheet.groupBy("artist_key").agg(F.min("artist").alias("artist"))


def mean_by_genre(values: DataFrame, tensors: DataFrame, artists: DataFrame) -> DataFrame:
    """``genre, n_images, mean`` of ``tensor_id, value`` over the images of each genre.

    An image has the genres of its artist, a comma-separated list, and counts once in
    each. Images without any share one row with a null genre.
    """
    entries = F.array_distinct(F.filter(F.transform(F.split("artist.genre", ","), lambda g: F.trim(g)), lambda g: g != ""))
    genres = _sheet(artists).select("artist_key", entries.alias("genres"))
    keyed = values.join(tensors.select("tensor_id", _origin_key()), "tensor_id")
    # Sums by stored key come first, so only a few rows per artist are matched and spread over genres.
    sums = keyed.groupBy("artist_key").agg(F.count("*").alias("n"), F.sum("value").alias("sum")).withColumn("artist_key", normalized_key(F.col("artist_key")))
    listed = sums.join(genres, "artist_key", "left").select(F.explode_outer("genres").alias("genre"), "n", "sum")
    return listed.groupBy("genre").agg(F.sum("n").alias("n_images"), (F.sum("sum") / F.sum("n")).alias("mean"))


ARTIST_COVERAGE_SQL = r"""
WITH named AS (
  SELECT regexp_extract(path, '[^/]*$') AS file_name, 1 AS n_files, 0 AS n_tensors FROM image_files
  WHERE NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]')
  UNION ALL
  SELECT regexp_extract(origin, '[^/]*$'), 0, 1 FROM train_tensors
), counted AS (
  SELECT nfc_normalize(replace(trim(nullif(regexp_extract(file_name, '^(.*)_[0-9]', 1), '')), ' ', '_')) AS artist_key,
         sum(n_files) AS n_files, sum(n_tensors) AS n_tensors
  FROM named GROUP BY 1
), sheet AS (
  SELECT nfc_normalize(replace(trim(name), ' ', '_')) AS artist_key, artist_id, name, genre, nationality
  FROM artists WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY artist_key ORDER BY artist_id) = 1
)
SELECT coalesce(c.artist_key, s.artist_key) AS artist_key, artist_id, name, genre, nationality,
       CAST(coalesce(n_files, 0) AS BIGINT) AS n_files, CAST(coalesce(n_tensors, 0) AS BIGINT) AS n_tensors
FROM counted c FULL JOIN sheet s ON c.artist_key = s.artist_key
"""
