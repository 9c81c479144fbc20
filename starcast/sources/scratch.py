"""Intermediate tables in the shared directory set by ``spark.checkpoint.dir``.

Materializing a table truncates its lineage and lets it survive executor loss. It also gives Spark
accurate size statistics, so it is broadcast only when under
``spark.sql.autoBroadcastJoinThreshold``.
"""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starcast.concurrency import run_concurrently
from starcast.sources.filesystem import resolve_hadoop_path
from starcast.sources.outputs import write_table

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared scratch directory."""
    path = f"{_scratch_root(spark)}/starcast-{label}-{uuid.uuid4().hex}"
    scoped_paths = _scoped_scratch_paths.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to a scratch table, and return a DataFrame that reads that table."""
    return write_table(rows, new_scratch_path(rows.sparkSession, label))


def materialize_all(**tables: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = (
        functools.partial(materialize, df, label) for label, df in tables.items()
    )
    return run_concurrently(spark, *write_tasks)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories that were created inside the block.

    DataFrames built inside the block may read those directories, so consume them before it exits.
    """
    scoped_paths: list[str] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scoped_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return _local_scratch_root()


@functools.cache
def _local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="starcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"
