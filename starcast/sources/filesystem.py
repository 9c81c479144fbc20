"""File system helpers that use the session's Hadoop configuration, so any URI scheme works."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# The empty marker file that Spark creates in a directory after a successful write.
_SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists and is not a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths under a directory that match a glob pattern, sorted by name."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{escape_glob(directory)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the subdirectories that have a ``_SUCCESS`` marker, sorted by name."""
    return [
        marker.rpartition("/")[0]
        for marker in glob(spark, parent, f"*/{_SUCCESS_MARKER}")
    ]


def is_finished(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory has a ``_SUCCESS`` marker."""
    return exists(spark, f"{directory}/{_SUCCESS_MARKER}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory within one file system. The destination must not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, resolve_hadoop_path(spark, new_path)[1]
    ):
        raise FileExistsError(f"{path} cannot become {new_path}")


def mark_completed(spark: SparkSession, directory: str) -> None:
    """Create a ``_SUCCESS`` marker to record that all tables in a directory are fully written."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{directory}/{_SUCCESS_MARKER}")
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file. The path must not exist."""
    parent, separator, name = path.rpartition("/")
    temp_path = f"{parent}{separator}.{name}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
