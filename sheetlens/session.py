"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "sheetlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the operators are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time; skew-join splitting guards against a hot key.  Timestamps
    are read as wall-clock values, so the session zone is pinned to UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh private folder, so that a laptop run
    works out of the box; a cluster session must name a shared folder.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get(CHECKPOINT_CONF, None) or conf.get(CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
        path = tempfile.mkdtemp(prefix="sheetlens-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd"))
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the working folder for one run of a job."""
    return os.path.join(work_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of a local-mode session.

    Jobs that run Python inside tasks (the workbook decoder) need the package
    on the workers.  On a cluster it is installed there or passed with
    ``--py-files``; in local mode it is zipped once into the working folder
    and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if not (sc.master or "").startswith("local") or getattr(sc, "_sheetlens_shipped", False):
        return
    import zipfile
    root = os.path.dirname(os.path.abspath(__file__))
    folder = fresh_dir(spark, "pyfiles")
    os.makedirs(folder)
    target = os.path.join(folder, "sheetlens.zip")
    with zipfile.ZipFile(target, "w") as z:
        for dirpath, _, names in os.walk(root):
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(dirpath, n)
                    z.write(full, os.path.join("sheetlens", os.path.relpath(full, root)))
    sc.addPyFile(target)
    sc._sheetlens_shipped = True
