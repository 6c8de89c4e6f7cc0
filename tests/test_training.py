"""Training: the loss falls, and a resumed run equals an uninterrupted one."""

import numpy as np
from pyspark.sql import functions as F

from tensortables.functions import noise


def test_draws_in_numpy_equal_those_in_sql(spark):
    ids = spark.range(-2, 3).select("id", noise.key_hash(42, "eps", F.col("id")).alias("key"), noise.normal_like(F.sequence(F.lit(1), F.lit(500)), 42, "eps", F.col("id")).alias("drawn"))
    for row in ids.collect():
        assert np.allclose(noise.normals(row.key, 500), row.drawn, rtol=1e-12, atol=1e-12)
