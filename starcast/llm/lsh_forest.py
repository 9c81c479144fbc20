"""MinHash signatures, and an LSH forest over them (Bawa, Condie and Ganesan, 2005).

Each tree is a sort order of all signatures, rotated to start at a tree-specific digit. Similar sets
tend to share longer prefixes, so a set's candidates are its neighbours in these sort orders. A
*region* is an LSH bucket: a run of sorted keys that share a prefix of the minimum depth. In an
oversized region, the depth increases until at most ``leaf_size`` sets share the prefix. The number
of candidate pairs is therefore linear in the number of sets, however similar the sets are.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.text_arrays import mix_hashes, sizes_to_offsets, utf8_bytes

_DIGIT_DTYPE = np.dtype("<u2")

# Offset between the starting digits of consecutive trees. Region prefixes are never longer than
# this, so false negatives are independent across trees.
_DIGITS_PER_TREE = 8

# Number of signature digits in a sort key, after the tree index.
_MAX_DEPTH = 11

_SKETCH_WORD_BITS = 64

_ENTRY_SCHEMA = "region LONG, node LONG, is_open BOOLEAN, neighbours ARRAY<LONG>"


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest configured to find pairs with a similarity of at least ``min_percent``.

    Attributes:
        min_percent: The minimum Jaccard similarity of a match, in percent.
        n_trees: The number of trees (sort orders), a multiple of 8.
        leaf_size: The maximum number of sets that can share a prefix before the depth increases.
        max_miss: The maximum false negative probability for a pair exactly at ``min_percent``.
            This budget is split evenly between the minimum depth and the sketch distance filter.
        seed: The seed of the hash functions.
    """

    min_percent: int = 80
    n_trees: int = 32
    leaf_size: int = 4
    max_miss: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.min_percent <= 100 or self.leaf_size < 2 or self.n_trees % 8:
            raise ValueError(
                "need a percentage from 1 to 100, leaves of 2 sets, and trees by 8"
            )
        if not self.min_depth:
            raise ValueError(
                f"{self.n_trees} trees miss too many links of {self.min_percent}%"
            )

    @property
    def n_hashes(self) -> int:
        return self.n_trees * _DIGITS_PER_TREE

    @property
    def min_depth(self) -> int:
        """The longest prefix that matching sets share in some tree with high probability."""
        collision_probs = (
            (self.min_percent / 100) ** depth
            for depth in range(1, _DIGITS_PER_TREE + 1)
        )
        return sum(
            (1 - prob) ** self.n_trees <= self.max_miss / 2 for prob in collision_probs
        )

    @property
    def max_distance(self) -> int:
        """A high-probability bound on the Hamming distance between sketches of matching sets."""
        n = self.n_hashes
        mismatch_prob = (1 - self.min_percent / 100) / 2
        binomial_pmf = itertools.accumulate(
            range(n),
            lambda prev, k: prev
            * (n - k)
            / (k + 1)
            * mismatch_prob
            / (1 - mismatch_prob),
            initial=(1 - mismatch_prob) ** n,
        )
        return sum(
            cdf < 1 - self.max_miss / 2 for cdf in itertools.accumulate(binomial_pmf)
        )

    def sign(
        self, hashes: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute a row of signature digits and a row of sketch words for each set.

        ``hashes`` holds the concatenated sets, and ``sizes`` their lengths. Each digit is 16 bits
        of a set's minimum under one hash function. The sketch holds another bit of each minimum.
        """
        multipliers = (
            np.random.default_rng(self.seed).integers(2**32, size=self.n_hashes) | 1
        )
        values = (mix_hashes(hashes) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(sizes), self.n_hashes), np.uint64)
        min_hashes[sizes > 0] = np.transpose(
            [
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )
                for multiplier in multipliers.astype(np.uint32)
            ]
        )
        bits = mix_hashes(min_hashes) >> np.uint64(47)
        sketches = np.packbits((bits & np.uint64(1)).astype(bool), axis=1).view(
            np.int64
        )
        return (bits >> np.uint64(1)).astype(_DIGIT_DTYPE), sketches

    def distance(self, sketch: Column, other: Column) -> Column:
        """Return the Hamming distance of two sketches: about half the MinHash mismatch count."""
        word_indices = range(self.n_hashes // _SKETCH_WORD_BITS)
        return sum(F.bit_count(sketch[i].bitwiseXOR(other[i])) for i in word_indices)

    def entries(self, signatures: DataFrame) -> DataFrame:
        """Index ``(node, signature)`` rows in every tree and list each node's neighbours.

        Returns ``(region, node, is_open, neighbours)`` for each node that may share its region with
        another. ``neighbours`` holds the subsequent nodes in its leaf, or else the next node in its
        region. These cover all pairs in a region unless ``is_open`` is set, meaning that the region
        is oversized or touches a batch boundary. Keys are range-partitioned evenly, so a region
        does not have to fit in one task.
        """
        doubled_signature = F.concat("signature", "signature")

        def build_sort_key(tree_index: int) -> Column:
            start = tree_index * _DIGITS_PER_TREE * _DIGIT_DTYPE.itemsize
            digits = F.substring(
                "circle", start + 1, _MAX_DEPTH * _DIGIT_DTYPE.itemsize
            )
            return F.concat(
                F.lit(tree_index.to_bytes(_DIGIT_DTYPE.itemsize, "big")), digits
            )

        keys = F.explode(F.array(*map(build_sort_key, range(self.n_trees))))
        return (
            signatures.select("node", doubled_signature.alias("circle"))
            .select(keys.alias("key"), "node")
            .repartitionByRange("key", "node")
            .sortWithinPartitions("key", "node")
            .mapInArrow(lambda batches: map(self._scan, batches), _ENTRY_SCHEMA)
        )

    def _scan(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Build the forest entries for a sorted batch of keys."""
        keys = utf8_bytes(batch["key"])[0].view(_DIGIT_DTYPE).reshape(len(batch), -1)
        nodes = batch["node"].to_numpy()
        min_depth = self.min_depth
        prefix_lengths = np.append(
            -1, np.logical_and.accumulate(keys[1:] == keys[:-1], axis=1).sum(1) - 1
        )
        regions, region_sizes = _group_by_prefix(prefix_lengths, min_depth)
        is_open = (region_sizes > self.leaf_size) | np.isin(regions, regions[[0, -1]])

        depths = np.full(len(batch), min_depth)
        for depth in range(min_depth, _MAX_DEPTH + 1):
            depths += _group_by_prefix(prefix_lengths, depth)[1] > self.leaf_size
        leaves = np.cumsum(prefix_lengths < depths)

        entry_indices = np.flatnonzero(is_open | (region_sizes > 1))
        next_indices = entry_indices[:, None] + np.arange(1, self.leaf_size)
        is_neighbour = (
            leaves.take(next_indices, mode="clip") == leaves[entry_indices, None]
        )
        is_neighbour[:, 0] = (
            regions.take(next_indices[:, 0], mode="clip") == regions[entry_indices]
        )
        is_neighbour &= next_indices < len(batch)
        neighbours = pa.ListArray.from_arrays(
            sizes_to_offsets(is_neighbour.sum(1)), nodes[next_indices[is_neighbour]]
        )

        region_hashes = np.zeros(len(entry_indices), np.uint64)
        for digits in keys[entry_indices, : min_depth + 1].T:
            region_hashes = mix_hashes(region_hashes + digits)
        columns = [
            region_hashes.view(np.int64),
            nodes[entry_indices],
            is_open[entry_indices],
            neighbours,
        ]
        return pa.record_batch(columns, ["region", "node", "is_open", "neighbours"])


def _group_by_prefix(
    prefix_lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group sorted keys by their first ``depth`` digits and return each key's group id and size.

    ``prefix_lengths`` holds the length of each key's longest common prefix with the previous key.
    """
    group_ids = np.cumsum(prefix_lengths < depth)
    return group_ids, np.bincount(group_ids)[group_ids]
