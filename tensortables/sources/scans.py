"""Stored images of any format: decoded by Spark's image source, then made tensors.

A table of files holds bytes, but Spark's image source, which knows JPEG, BMP, GIF and
all kinds of PNG, reads folders. So the bytes are written side by side into a working
folder and read from there. A file's name there spells its path, so an image finds its
origin again without a join that would shuffle pixels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.cleaning import visible_files
from ..operators.images import DEFAULT_SIDE, preprocess_decoded, tensor_rows
from . import tables
from .file_sink import write_files
from .images import read_with_image_source

#: Longest part of a path, in characters, that goes into one folder or file name.
_NAME_CHARS = 200
#: Folders that the files are spread over.
_FOLDERS = 1024


def _working_name(path: Column, content: Column) -> Column:
    """A relative file name that spells ``path``; the content's hash keeps repeated paths apart."""
    spelled = F.translate(F.base64(F.encode(path, "UTF-8")), "+/=\r\n", "-_.")
    parts = F.regexp_replace(spelled, f"(.{{{_NAME_CHARS}}})(?=.)", "$1/n")
    folder = F.pmod(F.xxhash64(path), F.lit(_FOLDERS)).cast("string")
    return F.concat(F.lit("d"), folder, F.lit("/n"), parts, F.lit("/c"), F.hex(F.xxhash64(content)))


def _spelled_path(origin: Column) -> Column:
    """The path behind a working name."""
    spelled = F.replace(F.regexp_extract(origin, r"/d\d+((?:/n[^/]*)+)/c[0-9A-F]+$", 1), F.lit("/n"), F.lit(""))
    return F.decode(F.unbase64(F.translate(spelled, "-_.", "+/=")), "UTF-8")


def decode_files(files: DataFrame, folder: str) -> DataFrame:
    """Every visible file that is an image: ``origin, height, width, n_channels, mode, data``.

    ``files`` has ``path`` and ``content``; the content decides the format. ``folder`` is a
    new working folder that all executors share. Empty, damaged and other files give no row.
    A row repeated in ``files`` counts once.
    """
    found = visible_files(files).where("length(content) > 0")
    write_files(found.select(_working_name(F.col("path"), F.col("content")).alias("file_name"), "content"), folder)
    images = read_with_image_source(files.sparkSession, folder, recursiveFileLookup=True, ignoreCorruptFiles=True)
    return images.withColumn("origin", _spelled_path(F.col("origin")))


def ingest_scans(files: DataFrame, target: str, working_folder: str, side: int = DEFAULT_SIDE) -> tuple[DataFrame, DataFrame]:
    """Write the tensor table of all images in ``files``, and the visible files that are none.

    Returns both tables: ``origin, height, width, channels, data`` with images resized to
    ``side`` and scaled to [-1, 1], and ``path, length, reason`` of the files set aside,
    ``empty`` or ``undecodable``. Each visible file is in one of them.
    """
    spark = files.sparkSession
    tables.limit_reader_batch(spark, side * side * 3)
    images = preprocess_decoded(decode_files(files, working_folder), side, as_stored=True)
    tensors = tensor_rows(spark.read.parquet(tables.write_version(images, f"{target.rstrip('/')}/tensors")))
    size = F.coalesce(F.length("content"), F.lit(0)).cast("long")
    rest = visible_files(files).select("path", size.alias("length")).join(tensors.select(F.col("origin").alias("path")), "path", "left_anti")
    set_aside = rest.withColumn("reason", F.when(F.col("length") == 0, "empty").otherwise("undecodable"))
    return tensors, spark.read.parquet(tables.write_version(set_aside, f"{target.rstrip('/')}/set_aside"))
