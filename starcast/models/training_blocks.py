"""Bin, aggregate and pack training rows into blocks for fast training passes.

Rows with identical bins follow the same path through any tree, so their count and label sum are
sufficient statistics. A block stores many aggregated rows as arrays in a single binary cell. Spark
then makes one copy per block in each pass instead of converting every row again.

Rows are sorted by bin before chunking, with the most informative features first because trees
mostly split on those. As the dataset grows, each feature has fewer distinct values per block and
fewer splits divide a block's rows; both make a pass cheaper. The sort order does not affect sums.
"""

import math
import pickle
import sys
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.models.array_sums import Batches
from starcast.models.trees import BinnedRows, Tree, predict_ensemble, bin_features

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLD = "fold"

# Target rows per block: large enough to amortize call overhead, small enough to fit in CPU cache.
_BLOCK_ROWS = 60_000

# Every pass transfers all blocks to Python, which takes longer than decompressing them there.
_CODEC = "zstd"
_SIZE_BYTES = 8


class TrainingView(NamedTuple):
    """The features, optional held-out fold and label column used to train one model."""

    features: tuple[str, ...]
    held_out: int | None
    label: str


def pack_blocks(
    df: DataFrame,
    views: Sequence[TrainingView],
    edges: Mapping[str, Sequence[float]],
    n_tasks: int,
    relevance: Mapping[str, float] | None = None,
) -> DataFrame:
    """Pack rows into a column of blocks in ``n_tasks`` partitions. Each block covers all views.

    ``relevance`` scores how informative each feature is about the labels.
    """
    view_counts = Counter(name for view in views for name in set(view.features))

    def sort_key(name: str) -> tuple:
        relevance_per_bit = (
            relevance[name] / math.log2(len(edges[name]) + 2) if relevance else 0
        )
        return -view_counts[name], -relevance_per_bit, len(edges[name]), name

    features = sorted(view_counts, key=sort_key)
    aliases = {view.label: f"label_{i}" for i, view in enumerate(views)}
    sum_exprs = (
        F.sum(F.col(label).cast("double")).alias(name)
        for label, name in aliases.items()
    )
    aggregated_df = (
        df.select(_pack_bins(features, edges), FOLD, *aliases)
        .groupBy("bins", FOLD)
        .agg(F.count("*").alias("n"), *sum_exprs)
        # Views with fewer features aggregate further, but only over duplicates in the same block.
        .repartitionByRange(n_tasks, "bins")
    )

    # A row appears once per fold until each view aggregates across its training folds.
    chunk_rows = _BLOCK_ROWS * math.ceil(len({view.held_out for view in views}) / 2)

    def pack_partition(batches: Batches) -> Batches:
        for chunk in _chunk_batches(batches, chunk_rows):
            bins = np.frombuffer(b"".join(chunk["bins"].to_numpy()), np.int8)
            bins = dict(zip(features, bins.reshape(len(chunk), -1).T))
            counts = chunk["n"].to_numpy()
            folds = chunk[FOLD].combine_chunks().to_numpy()
            sums = {label: chunk[name].to_numpy() for label, name in aliases.items()}
            arrays_by_view = {}
            for names, held_out in {view[:2] for view in views}:
                view_bins = np.array([bins[name] for name in names])
                view_bins, (view_counts_per_row, *view_sums) = (
                    _aggregate_duplicate_rows(
                        view_bins,
                        np.flatnonzero(folds != held_out),
                        [counts, *sums.values()],
                    )
                )
                view_counts_per_row = view_counts_per_row.astype(
                    np.min_scalar_type(view_counts_per_row.max(initial=0))
                )
                for label, label_sums in zip(sums, view_sums):
                    arrays_by_view[names, held_out, label] = (
                        view_bins,
                        view_counts_per_row,
                        label_sums,
                    )
            yield _serialize_block([arrays_by_view[view] for view in views])

    blocks = aggregated_df.sortWithinPartitions("bins").mapInArrow(
        pack_partition, "block BINARY"
    )
    # Adjacent blocks are expensive in the same passes, so spread them across tasks to avoid skew.
    return blocks.repartition(n_tasks)


def unpack_blocks(batch: pa.RecordBatch) -> Iterator[list[tuple[np.ndarray, ...]]]:
    """Yield each block as a list of ``(bins, counts, label_sums)`` tuples, one per view."""
    return (_deserialize_block(block.as_buffer()) for block in batch["block"])


def subtract_trees(blocks: DataFrame, trees: Sequence[Sequence[Tree]]) -> DataFrame:
    """Return the blocks with the predictions of each view's trees subtracted from its labels.

    Label arrays stay shared across views. Each view adds only its low-cardinality predictions,
    which are subtracted on deserialization.
    """

    def subtract_predictions(batches: Batches) -> Batches:
        for block in (block for batch in batches for block in unpack_blocks(batch)):
            yield _serialize_block(
                [
                    (
                        bins,
                        counts,
                        labels,
                        *_dictionary_encode(
                            predict_ensemble(BinnedRows(bins), view_trees)
                        ),
                    )
                    for (bins, counts, labels), view_trees in zip(block, trees)
                ]
            )

    return blocks.mapInArrow(subtract_predictions, blocks.schema)


def _pack_bins(features: Sequence[str], edges: Mapping[str, Sequence[float]]) -> Column:
    """Build the binary ``bins`` column, one byte per feature. Training needs no raw values."""

    @F.arrow_udf("binary")
    def pack(*values: pa.Array) -> pa.Array:
        bins = bin_features(values, [edges[name] for name in features])
        buffers = [None, pa.py_buffer(bins.T.tobytes())]
        return pa.Array.from_buffers(pa.binary(len(bins)), bins.shape[1], buffers).cast(
            pa.binary()
        )

    return pack(*features).alias("bins")


def _chunk_batches(batches: Batches, n_rows: int) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= n_rows:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def _aggregate_duplicate_rows(
    bins: np.ndarray, indices: np.ndarray, measures: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Group the rows at ``indices`` by their bins; return the distinct bins and measure sums."""
    indices = indices[np.lexsort(bins.take(indices, axis=1))]
    is_first = np.full(len(indices), True)
    is_first[1:] = np.diff(bins.take(indices, axis=1)).any(axis=0)
    starts = np.flatnonzero(is_first)
    # Shuffle the rows: consecutive updates to the same histogram cell would stall the CPU pipeline.
    permutation = np.random.default_rng(0).permutation(len(starts))
    sums = [
        np.add.reduceat(measure[indices], starts)[permutation] for measure in measures
    ]
    return bins.take(indices[starts[permutation]], axis=1), sums


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dictionary of distinct values and each value's index into it."""
    encoded = pa.array(values).dictionary_encode()
    dictionary = encoded.dictionary.to_numpy()
    return dictionary, encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(dictionary))
    )


def _serialize_block(view_arrays: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Serialize and compress the arrays of all views into one row, storing shared arrays once."""
    raw = pickle.dumps(view_arrays, protocol=5)
    block = len(raw).to_bytes(_SIZE_BYTES, "little") + pa.compress(
        raw, _CODEC, asbytes=True
    )
    return pa.record_batch({"block": pa.array([block], pa.binary())})


def _deserialize_block(block: pa.Buffer) -> list[tuple[np.ndarray, ...]]:
    """Return each view's bins, counts and label sums, minus any dictionary-encoded predictions."""
    n_bytes = int.from_bytes(block[:_SIZE_BYTES].to_pybytes(), "little")
    view_arrays = pickle.loads(pa.decompress(block[_SIZE_BYTES:], n_bytes, _CODEC))
    return [
        (
            bins,
            counts,
            labels - np.take(*predicted, mode="wrap") * counts if predicted else labels,
        )
        for bins, counts, labels, *predicted in view_arrays
    ]
