"""Session settings that control partitioning, skew handling and micro-batching."""

import math

from pyspark.sql import SparkSession

HOT_KEY_MIN_ROWS = "spark.starcast.hotKeyMinRows"
TILE_SIZE = "spark.starcast.tileSize"
ROWS_PER_BUCKET = "spark.starcast.rowsPerBucket"
FILES_PER_BATCH = "spark.starcast.stream.filesPerBatch"
POLL_INTERVAL = "spark.starcast.stream.pollInterval"

_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 10_000_000


def hot_key_min_rows(spark: SparkSession) -> int:
    """Return the row count at which a join key is considered skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_MIN_ROWS, "50000"))


def tile_size(spark: SparkSession) -> int:
    """Return how many rows of a group a task pairs at once; larger groups are split into tiles."""
    return int(spark.conf.get(TILE_SIZE, "128"))


def rows_per_bucket(spark: SparkSession) -> int:
    """Return the target maximum number of rows per bucket; lookups read whole buckets."""
    return int(spark.conf.get(ROWS_PER_BUCKET, "1000000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def loop_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for iteratively read data: one per core, within task size limits.

    The data is cached, so adaptive query execution cannot coalesce small partitions. Counts above
    the number of cores are rounded up to full waves, or each iteration would end with most cores
    idle.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / _MAX_ROWS_PER_TASK / n_cores)
    return max(1, min(n_waves * n_cores, math.ceil(n_rows / _MIN_ROWS_PER_TASK)))


def files_per_batch(spark: SparkSession) -> int:
    """Return the maximum number of input files per micro-batch."""
    return int(spark.conf.get(FILES_PER_BATCH, "1000"))


def poll_interval(spark: SparkSession) -> str | None:
    """Return the stream trigger interval. If unset, streams process available data and stop."""
    return spark.conf.get(POLL_INTERVAL, None)
