"""Parquet table writers. An existing table is never overwritten."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.filesystem import (
    exists,
    list_completed_folders,
    is_finished,
    mark_completed,
    rename,
)
from starcast.sources.fingerprints import (
    Fingerprint,
    record_source,
    require_matching_source,
)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new path, and return a DataFrame that reads the written table."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_or_write_folder(
    spark: SparkSession, path: str, source: Fingerprint, write: Callable[[str], None]
) -> str:
    """Populate a directory with ``write`` unless an earlier run already has, and return its path.

    Output goes to a staging directory that is renamed once complete, so partial output from a crash
    is harmless. The source fingerprint is stored with it, and a run on a different source raises
    ``SourceMismatchError``.
    """
    if is_finished(spark, path):
        require_matching_source(spark, path, source)
        return path
    if exists(spark, path):
        raise FileExistsError(f"{path} holds something other than a finished table")
    parent, separator, name = path.rstrip("/").rpartition("/")
    staging_path = f"{parent}{separator}_{name}-{uuid.uuid4().hex}"
    write(staging_path)
    record_source(spark, staging_path, source)
    mark_completed(spark, staging_path)
    rename(spark, staging_path, path)
    return path


def get_or_compute_table(
    spark: SparkSession,
    path: str,
    source: Fingerprint,
    compute: Callable[[], DataFrame],
) -> DataFrame:
    """Read the table at a path, first computing it via ``get_or_write_folder`` if it is missing."""
    get_or_write_folder(
        spark, path, source, lambda staging_path: compute().write.parquet(staging_path)
    )
    return spark.read.parquet(path)


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Return a completed subdirectory of ``path``, calling ``write`` to create one if none exists.

    Use this for artifacts that should outlive their input, such as a streaming job's model. Each
    attempt writes to its own subdirectory, so partial output from a crash is harmless.
    """
    if completed_dirs := list_completed_folders(spark, path):
        return completed_dirs[0]
    attempt_dir = f"{path}/{uuid.uuid4().hex}"
    write(attempt_dir)
    mark_completed(spark, attempt_dir)
    return attempt_dir
