"""Parquet tables hash-partitioned by a key, so that key lookups benefit from partition pruning.

The bucket count scales with table size and is always a power of two. It is encoded in the name of
the partition column, as in ``bucket_of_64=17``, so the layout is self-describing and needs no
metastore. A table that fits in one bucket is written as unpartitioned Parquet. Within a bucket,
rows are sorted by the key.
"""

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.settings import rows_per_bucket

_BUCKET_COLUMN_PREFIX = "bucket_of_"

# This also bounds the number of bucket ids that a reader collects to the driver.
_MAX_BUCKETS = 2**14


class BucketFilter:
    """The bucket ids of a DataFrame's keys, for pruning any table bucketed by that key.

    The ids are collected once, and only if a table has more than one bucket.
    """

    def __init__(self, df: DataFrame, key: str):
        self._numbers = df.select(_hash_bucket(key, _MAX_BUCKETS)).distinct()

    def among(self, n_buckets: int) -> list[int]:
        return sorted({bucket_id % n_buckets for bucket_id in self._finest})

    @cached_property
    def _finest(self) -> list[int]:
        return [bucket_id for (bucket_id,) in self._numbers.collect()]


def build_bucket_filter(df: DataFrame | None, key: str) -> BucketFilter | None:
    """Build a bucket filter from the keys in ``df``. Return None (no pruning) if ``df`` is None."""
    return None if df is None else BucketFilter(df, key)


def write_bucketed(
    df: DataFrame, path: str, key: str, n_rows: int | None = None
) -> None:
    """Write a bucketed table to a new path. Counts ``df`` unless ``n_rows`` gives an estimate."""
    min_buckets = (df.count() if n_rows is None else n_rows) / rows_per_bucket(
        df.sparkSession
    )
    if min_buckets <= 1:
        df.write.parquet(path)
        return
    n_buckets = min(_MAX_BUCKETS, 2 ** math.ceil(math.log2(min_buckets)))
    bucket_col = f"{_BUCKET_COLUMN_PREFIX}{n_buckets}"
    # Rebalancing sends each bucket to one task, but splits buckets skewed by a hot key.
    bucketed = df.withColumn(bucket_col, _hash_bucket(key, n_buckets)).hint(
        "rebalance", F.col(bucket_col)
    )
    bucketed.sortWithinPartitions(bucket_col, key).write.partitionBy(
        bucket_col
    ).parquet(path)


def read_bucketed(
    spark: SparkSession, path: str, bucket_filter: BucketFilter | None = None
) -> DataFrame:
    """Read a bucketed table, pruning buckets if a filter is given.

    A pruned read returns all rows for the filter's keys, plus other rows in the same buckets.
    """
    df = spark.read.parquet(path)
    bucket_col = df.columns[-1]
    if not bucket_col.startswith(_BUCKET_COLUMN_PREFIX):
        return df
    if bucket_filter is not None:
        df = df.filter(
            F.col(bucket_col).isin(
                bucket_filter.among(int(bucket_col.removeprefix(_BUCKET_COLUMN_PREFIX)))
            )
        )
    return df.drop(bucket_col)


def _hash_bucket(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")
