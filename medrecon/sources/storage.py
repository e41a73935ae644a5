"""File-system helpers that work on any Hadoop-compatible store (HDFS, object stores, local)."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Folders that ``stored`` made since the innermost ``stored_alone`` began, in this thread.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system API."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed: its ``_SUCCESS`` marker exists."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), which the cluster shares.

    A session that runs in one process may name none: a fresh local folder is then made and
    set, so later calls agree on it.  On a cluster that folder would be invisible to the
    executors, so a session without shared storage fails here.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current is None:
        folder = context.getConf().get("spark.checkpoint.dir")
        if folder is None:
            if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that the driver and all executors share"
                )
            folder = tempfile.mkdtemp(prefix="medrecon-")
        context.setCheckpointDir(folder)
        current = context.getCheckpointDir()
    return current.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` once to the session's checkpoint folder (reliable storage) and returns a
    DataFrame reading it, so a table reused by several branches of a plan is computed once
    and lost executors do not force recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as Parquet to a new folder under the checkpoint folder and reads it back:
    like ``materialize``, but compressed and with column pruning for later readers."""
    path = new_work_folder(df.sparkSession, label)
    made = _made.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, make: Callable[[], DataFrame], label: str) -> DataFrame:
    """Stores the result of ``make`` and removes the folders that ``stored`` made on the way to it.

    Nothing else may read what ``make`` stored.  After a failure the folders stay."""
    made: list[str] = []
    outer = _made.set(made)
    try:
        result = make()
    finally:
        _made.reset(outer)
    kept = stored(result, label)
    for path in made:
        fs, folder = _fs_path(spark, path)
        fs.delete(folder, True)
    return kept


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
