"""Intermediate results, written to the folder that the cluster names in ``spark.checkpoint.dir``.

Unlike cached rows, written rows survive the loss of executors and are the same however often they
are read. They also have a measured size where their plan had only an estimate.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from farelake.sources.files import HadoopFileSystem, write_parquet

_folders_in_scope: ContextVar[list[str]] = ContextVar("folders_in_scope")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that all executors can access.

    If no checkpoint directory is set, local mode falls back to a temporary directory that is
    deleted on exit. On a cluster this raises instead, because executors do not share a local disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="farelake-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to Parquet and read them back. Cleanup is automatic only in ``scratch_scope``."""
    scratch_path = new_scratch_path(rows.sparkSession, "rows")
    write_parquet(rows, scratch_path)
    _folders_in_scope.get([]).append(scratch_path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)
    _materialized_paths[materialized_df] = scratch_path
    return materialized_df


def release_materialized(materialized_df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result. Call only once it is no longer needed."""
    scratch_path = _materialized_paths.pop(materialized_df)
    HadoopFileSystem(materialized_df.sparkSession, scratch_path).remove(scratch_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created inside the block."""
    scratch_paths: list[str] = []
    token = _folders_in_scope.set(scratch_paths)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for scratch_path in scratch_paths:
            HadoopFileSystem(spark, scratch_path).remove(scratch_path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch files."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, compute())
