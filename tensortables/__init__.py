"""Spark-native data pipeline for image-diffusion training sets.

The package turns a folder of paintings into a normalized tensor table, adds
repeatable scheduled noise, shards and batches the rows for training, scores and
fits noise predictors, samples new images, and lays samples out on a 2-D atlas.
Every operator is a function from DataFrames to a DataFrame, so plans compose
with ``DataFrame.transform`` and stay visible to Catalyst.

Subpackages:

* ``functions``: column expressions (noise draws, schedules, array maths) and the
  small NumPy helpers that run inside Arrow tasks (PNG codec, resampling).
* ``sources``: readers and writers for image folders, CSV sheets, tensor tables
  and PNG files.
* ``operators``: the table-to-table operators.
* ``plans``: end-to-end jobs that read a folder of tables and compose operators.
* ``streaming``: Structured Streaming versions of the ingest and monitoring jobs.
"""

__version__ = "0.1.0"
