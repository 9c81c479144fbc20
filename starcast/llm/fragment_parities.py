"""A lower bound on the symmetric difference of two sets, from 2,048-bit parity bitmaps.

Each bit records whether the set has an odd number of shingles in one fine-grained fragment. Every
differing bit implies a differing shingle. Sets with many thousands of shingles saturate the bitmap
and always pass the filter.
"""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starcast.llm.shingles import assign_fragments
from starcast.llm.text_arrays import (
    Batches,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)

_PARITY_WORDS = 32
_PAIR_BATCH_SIZE = 4096

_FIELDS = ["node", "size", "rest"]
_CANDIDATE_SCHEMA = (
    "node LONG, size LONG, rest LONG, other STRUCT<node: LONG, size: LONG, rest: LONG>"
)


def compute_parity_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return a bitmap, as a list of 64-bit words, for each consecutive set of the given sizes."""
    offsets = np.arange(len(sizes) + 1) * _PARITY_WORDS
    bit_indices = np.repeat(64 * offsets[:-1], sizes) + assign_fragments(
        hashes, 64 * _PARITY_WORDS
    )
    words = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(words, bit_indices >> 6, 1 << (bit_indices & 63))
    return pa.ListArray.from_arrays(offsets, words)


def filter_by_parity(tiles: DataFrame, min_percent: int) -> DataFrame:
    """Return ``(node, size, rest, other)`` for the pairs that may still reach the threshold.

    Each tile pairs two short lists, ``ours`` and ``theirs``, of ``(node, size, rest, label,
    parities)``. Pairs with the same label are skipped, and the smaller ``rest`` is an upper bound
    on a pair's overlap.
    """

    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from _filter_tile_pairs(
                _TileSide(batch["ours"]), _TileSide(batch["theirs"]), min_percent
            )

    return tiles.select("ours", "theirs").mapInArrow(filter_batches, _CANDIDATE_SCHEMA)


class _TileSide:
    def __init__(self, lists: pa.Array):
        *scalar_fields, parities = lists.flatten().flatten()
        self.lengths = pc.list_value_length(lists).to_numpy()
        self.node, self.size, self.rest, self.label = (
            field.to_numpy() for field in scalar_fields
        )
        self.parities = (
            parities.flatten().to_numpy().view(np.uint64).reshape(-1, _PARITY_WORDS)
        )

    def fields(self, indices: np.ndarray) -> list[np.ndarray]:
        return [self.node[indices], self.size[indices], self.rest[indices]]


def _filter_tile_pairs(left: _TileSide, right: _TileSide, min_percent: int) -> Batches:
    pair_counts = np.repeat(right.lengths, left.lengths)
    right_offsets = np.repeat(sizes_to_offsets(right.lengths)[:-1], left.lengths)
    starts = run_starts(sizes_to_offsets(pair_counts)[:-1] // _PAIR_BATCH_SIZE)
    for start, end in itertools.pairwise([*starts.tolist(), len(pair_counts)]):
        a = np.repeat(np.arange(start, end), pair_counts[start:end])
        b = concat_ranges(right_offsets[start:end], pair_counts[start:end])
        total = left.size[a] + right.size[b]
        min_overlap = -(-min_percent * total // (100 + min_percent))
        is_candidate = left.label[a] != right.label[b]
        is_candidate &= np.minimum(left.rest[a], right.rest[b]) >= min_overlap
        a = a[is_candidate]
        b = b[is_candidate]
        max_distance = (total - 2 * min_overlap)[is_candidate]
        passes = (
            np.bitwise_count(left.parities[a] ^ right.parities[b]).sum(axis=1)
            <= max_distance
        )
        if passes.any():
            other = pa.StructArray.from_arrays(right.fields(b[passes]), _FIELDS)
            yield pa.record_batch([*left.fields(a[passes]), other], [*_FIELDS, "other"])
