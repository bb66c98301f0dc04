"""Writing result tables.

Tables are Parquet folders written through Spark's file committer: task
output is staged and only moved into place when the whole job commits, so a
failed or retried task never leaves partial files in the table.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SAVE_MODES = ("error", "errorifexists", "overwrite", "append", "ignore")


def save(df: DataFrame, path: str, mode: str = "error", partition_by: str | list | None = None) -> None:
    """Write `df` as a Parquet table at `path` with an explicit save mode.

    'error' fails when the table exists, 'overwrite' replaces it, 'append'
    adds the rows. Overwriting the same path twice leaves one copy.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {SAVE_MODES}")
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    w.parquet(path)


def save_and_read(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Store `df` and return the stored table; reading back also cuts the lineage."""
    save(df, path, mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: str | StructType, **options) -> DataFrame | None:
    """The Parquet table at `path`, or None if nothing is stored there."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _current_folders(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """Number of the latest change to a table, and its row folders; (0, []) before the first.

    Changes apply in the order of number and folder. Writers that saw the same
    table give their changes the same number, and none of them is lost.
    """
    changes = read_if_exists(spark, f"{path}/versions", "number long, folders array<string>, mode string",
                             recursiveFileLookup=True)
    number, folders = 0, []
    for change in [] if changes is None else sorted(changes.collect(), key=lambda c: (c["number"], c["folders"])):
        number = change["number"]
        if change["mode"] == "append":
            folders = [*folders, *change["folders"]]
        elif change["mode"] != "error" or not folders:
            folders = change["folders"]
    return number, folders


def read_version(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of the table that `save_version` stored at `path`, as it is now."""
    _, folders = _current_folders(spark, path)
    if not folders:
        raise FileNotFoundError(f"no table is stored at {path}")
    return spark.read.schema(schema).parquet(*(f"{path}/{folder}" for folder in folders))


def save_version(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Store `df` as the next version of the table at `path` and return the table.

    Rows go to a folder of their own, which the table takes up only once it
    is complete. A run that fails leaves the table as it was, and DataFrames
    read from earlier versions stay valid. 'error' fails if the table exists,
    'overwrite' replaces its rows, 'append' adds to them. Writers can work at
    the same time: all their appends stay, of several 'error' runs one wins
    and the others fail, and the table is as if the runs had followed each
    other. Folders of replaced versions stay until the table's owner removes them.
    """
    if mode not in ("error", "overwrite", "append"):
        raise ValueError(f"unknown save mode {mode!r}; use error, overwrite or append")
    spark = df.sparkSession
    if mode == "error" and _current_folders(spark, path)[1]:
        raise FileExistsError(f"a table is stored at {path}")
    folder = f"rows-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}")
    # Rows can take long to write, so the number is taken afterwards.
    number, _ = _current_folders(spark, path)
    _add_change(spark, path, number + 1, folder, mode)
    if mode == "error" and folder not in _current_folders(spark, path)[1]:
        raise FileExistsError(f"another run stored a table at {path}")
    return read_version(spark, path, df.schema)


def _add_change(spark: SparkSession, path: str, number: int, folder: str, mode: str) -> None:
    """One file in a folder of its own: jobs that commit to one folder at once would remove each other's staged files."""
    change = spark.createDataFrame([(number, [folder], mode)], "number long, folders array<string>, mode string")
    change.coalesce(1).write.parquet(f"{path}/versions/{folder}")


def overwrite_partitions(df: DataFrame, path: str, partition_col: str | list) -> None:
    """Replace only the partitions present in `df`; other partitions of the table stay.

    Uses dynamic partition overwrite, so a rerun rewrites the same partition
    and leaves exactly one copy of its rows.
    """
    cols = [partition_col] if isinstance(partition_col, str) else list(partition_col)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def log(spark: SparkSession, message: str) -> None:
    """Record a job message in the driver's log, tagged with the Spark application id."""
    logging.getLogger("dasymetry").info("[%s] %s", spark.sparkContext.applicationId, message)

