"""A real folder of images in several formats becomes a tensor table without losing one."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tensortables.functions import png
from tensortables.plans import generation
from tensortables.sources import file_sink, scans
from tensortables.session import read_table


def test_jobs_reuse_a_finished_table(spark, sf01, tmp_path):
    target = tmp_path / "tensors"
    first = generation.materialize_tensors_once(spark, sf01, side=4, target=str(target)).count()
    files = sorted(target.rglob("*"))
    assert generation.materialize_tensors_once(spark, sf01, side=4, target=str(target)).count() == first > 0
    assert generation.ingest_image_folder(spark, sf01, side=4, target=str(target)).count() == first
    assert sorted(target.rglob("*")) == files


def test_paths_of_any_length_and_letters_survive(spark, tmp_path):
    # A made-up picture under odd names: long, accented, with signs that URLs escape, and twice with other bytes.
    pixels = [np.full((2, 2, 3), v, dtype=np.uint8) for v in (10, 200)]
    names = ["file:/s/" + "long%20name+é " * 60 + ".png", "file:/s/a b%41.jpg", "x"]
    rows = [(n, png.encode_rgb(pixels[0])) for n in names] + [("x", png.encode_rgb(pixels[1])), ("none", None)]
    got = scans.decode_files(spark.createDataFrame(rows, "path string, content binary"), str(tmp_path / "work"))
    assert sorted((r.origin, bytes(r.data)[0]) for r in got.collect()) == sorted([(n, 10) for n in names] + [("x", 200)])


def test_failed_write_leaves_no_file(spark, tmp_path):
    rows = spark.range(40).repartition(4).select(F.concat(F.lit("sub/"), "id").alias("file_name"), F.encode(F.col("id").cast("string"), "UTF-8").alias("content"))
    file_sink.write_files(rows, f"file:{tmp_path}/good")
    assert {p.name: p.read_text() for p in (tmp_path / "good" / "sub").iterdir()} == {str(i): str(i) for i in range(40)}
    broken = rows.withColumn("content", F.when(F.col("file_name") == "sub/17", F.raise_error(F.lit("broken row")).cast("binary")).otherwise(F.col("content")))
    with pytest.raises(Exception, match="broken row"):
        file_sink.write_files(broken, f"{tmp_path}/bad")
    assert [p for p in (tmp_path / "bad").rglob("*") if p.is_file()] == []
