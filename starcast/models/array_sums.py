"""Distributed element-wise summation of fixed-shape arrays, such as histograms."""

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Collect up to this many partial sums directly. Above this, merge them with a shuffle first.
_MAX_DIRECT_PARTITIONS = 16

# Maximum partial sums of an array merged by one task. Larger inputs need multiple merge levels.
_MERGE_FAN_IN = 256

_PARTIAL_SUM_SCHEMA = "slot INT, n_bytes BIGINT, cells BINARY"

# Most cells are zero or hold a small count, so compress partial sums for transfer.
_CODEC = "zstd"

Batches = Iterator[pa.RecordBatch]


def sum_arrays(
    df: DataFrame,
    n_partitions: int,
    measure: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
) -> list[np.ndarray]:
    """Apply ``measure`` to each batch and return the flattened element-wise sum of each array.

    Each task emits one copy of each array regardless of its row count, and holds at most one while
    merging. ``n_partitions`` is the number of partitions in ``df``.
    """

    def aggregate_partition(batches: Batches) -> Batches:
        indexed_arrays = (
            item for batch in batches for item in enumerate(measure(batch))
        )
        return _encode(_sum_by_slot(indexed_arrays))

    def merge_partition(batches: Batches) -> Batches:
        return _encode(_sum_by_slot(_decode(batches)))

    sums_df = df.mapInArrow(aggregate_partition, _PARTIAL_SUM_SCHEMA)
    n_partials = n_partitions
    while n_partials > _MAX_DIRECT_PARTITIONS:
        n_partials = -(-n_partials // _MERGE_FAN_IN)
        grouped_df = sums_df.withColumn("group", F.spark_partition_id() % n_partials)
        sums_df = grouped_df.repartition("slot", "group").mapInArrow(
            merge_partition, _PARTIAL_SUM_SCHEMA
        )
    totals = _sum_by_slot(_decode(sums_df.toArrow().to_batches()))
    return [totals[slot] for slot in range(len(totals))]


def add_up(parts: Iterable[Iterable[np.ndarray]]) -> list[np.ndarray]:
    """Sum the arrays at each position across all parts and return the flattened totals."""
    return list(
        _sum_by_slot(item for part in parts for item in enumerate(part)).values()
    )


def _sum_by_slot(
    indexed_arrays: Iterable[tuple[int, np.ndarray]],
) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for slot, array in indexed_arrays:
        totals[slot] = totals.get(slot, 0.0) + array.ravel()
    return totals


def _encode(totals: dict[int, np.ndarray]) -> Batches:
    buffers = [total.tobytes() for total in totals.values()]
    yield pa.record_batch(
        {
            "slot": pa.array(list(totals), pa.int32()),
            "n_bytes": pa.array(map(len, buffers), pa.int64()),
            "cells": pa.array(
                [pa.compress(buf, _CODEC, asbytes=True) for buf in buffers], "binary"
            ),
        }
    )


def _decode(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["slot"], np.frombuffer(
                pa.decompress(row["cells"], row["n_bytes"], _CODEC)
            )
