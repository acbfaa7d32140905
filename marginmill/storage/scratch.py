"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# (file system, path) pairs for the tables staged in the innermost active workspace.
_staged: ContextVar[list[tuple] | None] = ContextVar("staged", default=None)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a session in local mode may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="marginmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like :func:`checkpoint`, but as Parquet so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate, which every join inflates. Iterative results and lookup
    tables are staged so that Spark chooses between broadcast and shuffle joins based on actual size. The table
    is deleted when the enclosing :func:`workspace` exits, or on application exit if there is no workspace.
    """
    return _stage(df, _staged.get())


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables staged inside the ``with`` block on exit.

    Yields a function that stages a DataFrame in the parent scope, for results that must outlive the block.
    """
    parent_paths, staged_paths = _staged.get(), []
    token = _staged.set(staged_paths)
    try:
        yield lambda df: _stage(df, parent_paths)
    finally:
        _staged.reset(token)
        for fs, hadoop_path in staged_paths:
            fs.delete(hadoop_path, True)


def _stage(df: DataFrame, staged_paths: list[tuple] | None) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    # The write fails if the path exists, so only a directory created here is ever registered for cleanup.
    df.write.parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if staged_paths is None:
        fs.deleteOnExit(hadoop_path)
    else:
        staged_paths.append((fs, hadoop_path))
    return spark.read.schema(df.schema).parquet(path)
