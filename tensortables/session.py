"""Session helpers: shipping the package to Python workers and shared scratch space.

Operators that run NumPy inside Arrow tasks pickle functions of this package, so
the Python workers must be able to import it. ``ship_package`` zips the package
once per SparkContext and adds it with ``addPyFile``; on a cluster where the
package is installed on every node this is a no-op in effect.

Jobs that need scratch or output space use ``work_dir``, which always lives under
the session's ``spark.checkpoint.dir`` (the shared folder a cluster names for
checkpoints). Only when that setting is absent, as on a laptop or in tests, is a
fresh temporary folder created and registered as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

def _package_root() -> str:
    return os.path.dirname(os.path.abspath(__file__))


def ship_package(spark: SparkSession) -> None:
    """Make ``tensortables`` importable on Python workers (idempotent per context)."""
    sc = spark.sparkContext
    if getattr(sc, "_tensortables_shipped", False):
        return
    root = _package_root()
    out_dir = tempfile.mkdtemp(prefix="tensortables-pkg-")
    archive = os.path.join(out_dir, "tensortables.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    rel = os.path.relpath(full, os.path.dirname(root))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    sc._tensortables_shipped = True


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating a local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tensortables-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder URI under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tensortables/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Filesystem path of a ``file:`` URI (or a plain path), for Python-side file IO."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def table_path(base: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str):
    """Read one named Parquet table of a table folder (and ship the package)."""
    ship_package(spark)
    return spark.read.parquet(table_path(base, name))


def materialize(df, purpose: str, **options: str):
    """Write ``df`` to a new Parquet folder under the checkpoint root and read it back.

    ``options`` go to the Parquet writer.

    Unlike ``DataFrame.checkpoint``, the result's plan is a plain file scan with no
    memory of the plan that produced it, so iterative jobs keep constant-size plans.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.mode("errorifexists").options(**options).parquet(path)
    return spark.read.parquet(path)
