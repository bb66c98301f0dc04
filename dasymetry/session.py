"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "dasymetry") -> SparkSession:
    """A session with adaptive execution and skew-join splitting switched on.

    On a cluster, leave `master` unset and let spark-submit decide; the
    shuffle partition count should then be sized so that one partition of
    the parcel table (the largest input) fits comfortably in a task.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def spread_over_cores(df: DataFrame) -> DataFrame:
    """`df` over at least one task per core, for map-side work such as Python geometry.

    A scan yields one task per file split, so a few large files (or a file of
    one row group) would leave map-only plans on a few cores. Only then are
    the rows dealt round-robin over the default parallelism; a large input,
    already split into thousands of scan tasks, passes through unshuffled.
    Filters and column pruning still reach the scan below the repartition.

    Meant for frames read straight from files: their partition count is
    known when the scan is planned, while a frame after a shuffle would have
    to run its earlier stages to report one.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, taken from `spark.checkpoint.dir`.

    When the session names none, a local run (master `local[...]`, as in
    tests) gets a fresh folder registered as the checkpoint directory; a
    cluster run fails, since a folder on one machine is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        current = tempfile.mkdtemp(prefix="dasymetry-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/dasymetry/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a file: scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark application).

    Python UDFs run in worker processes that only see what Spark ships to
    them; the package is zipped on the driver and added with `addPyFile`,
    which copies it to every executor.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="dasymetry-pkg-")
    zpath = os.path.join(out, "dasymetry.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(app)
