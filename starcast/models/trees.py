"""Fitted regression trees, with scoring as Spark columns and serialization to DataFrames."""

import sys
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import groupby, islice, repeat
from operator import attrgetter, or_
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_BINS = 32
LAST_BIN = N_BINS - 1

# Bin for null and NaN values.
MISSING_BIN = -1

# Maximum number of entries in each BinnedRows instance's LRU cache of derived arrays.
_CACHE_SIZE = 16

# Trees scored together: enough to amortize call overhead, few enough to fit in CPU cache.
_TREE_BATCH_SIZE = 8

# Ordered (group index, split) pairs. Each splits a group of rows; its right side is a new group.
Splits = tuple[tuple[int, tuple[int, int, bool]], ...]


def bin_features(
    features: Sequence[pa.Array], edges: Sequence[Sequence[float]]
) -> np.ndarray:
    """Return a features-by-rows array of bins. A value's bin is the number of edges below it."""
    values = [feature.to_numpy(zero_copy_only=False) for feature in features]
    bins = np.array(list(map(np.searchsorted, edges, values)), np.int8)
    bins[np.isnan(values)] = MISSING_BIN
    return bins


class Coded(NamedTuple):
    """A dictionary-encoded column, where ``places`` holds each row's index into ``values``."""

    places: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "Coded":
        """Select the rows at the given indices."""
        return Coded(self.places.take(indices), self.values)


class BinnedRows:
    """A features-by-rows array of bins. Each row represents ``counts`` identical input rows."""

    def __init__(self, bins: np.ndarray, counts: np.ndarray | None = None):
        self.bins = bins
        self.n_rows = bins.shape[1]
        self.counts = np.ones(self.n_rows) if counts is None else counts.astype(float)
        self.all = np.packbits(np.full(self.n_rows, True))
        self._lowest = bins.min(axis=1, initial=LAST_BIN).tolist()
        self._highest = np.maximum(
            bins.max(axis=1, initial=MISSING_BIN), self._lowest
        ).tolist()
        self._right: dict[tuple[int, int, bool], np.ndarray] = {}
        self._slots: dict[int, Coded] = {}
        self._recent: dict[Hashable, Any] = {}

    def remembered(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        """Return the value for ``key`` from the LRU cache, calling ``compute`` on a miss."""
        self._recent[key] = self._recent.pop(key) if key in self._recent else compute()
        if len(self._recent) > _CACHE_SIZE:
            del self._recent[next(iter(self._recent))]
        return self._recent[key]

    def places(self, splits: Splits) -> np.ndarray:
        """Return each row's group index after applying the splits."""
        return self.remembered(splits, lambda: self._cut(splits))

    def side(self, feature: int, threshold: int, missing_right: bool) -> bool | None:
        """Return True if all rows go right, False if all go left, or None if they may diverge."""
        if self._lowest[feature] > threshold:
            return True
        has_missing_right = missing_right and self._lowest[feature] == MISSING_BIN
        return (
            None if has_missing_right or self._highest[feature] > threshold else False
        )

    def right_of(self, feature: int, threshold: int, missing_right: bool) -> np.ndarray:
        """Return a bitset of the rows that a split sends right, cached on first use."""
        split = feature, threshold, missing_right
        if split not in self._right:
            goes_right = self.bins[feature] > threshold
            if missing_right:
                goes_right |= self.bins[feature] == MISSING_BIN
            self._right[split] = np.packbits(goes_right)
        return self._right[split]

    def slots(self, features: Sequence[int]) -> list[Coded]:
        """Return each row's histogram slot for each feature. Slot 0 holds missing values."""
        for feature in set(features) - set(self._slots):
            min_bin = self._lowest[feature]
            max_bin = self._highest[feature]
            codes = (self.bins[feature] - min_bin).astype(np.uint16)
            self._slots[feature] = Coded(
                codes, np.arange(min_bin, max_bin + 1) - MISSING_BIN
            )
        return [self._slots[feature] for feature in features]

    def _cut(self, splits: Splits) -> np.ndarray:
        masks = [self.all]
        for group_id, split in splits:
            masks.append(masks[group_id] & self.right_of(*split))
            masks[group_id] = masks[group_id] ^ masks[-1]
        group_ids = np.zeros(self.n_rows, np.uint8)
        for bit in reversed(range(len(splits).bit_length())):
            bit_plane = reduce(
                or_, (mask for i, mask in enumerate(masks) if i >> bit & 1)
            )
            group_ids += group_ids
            group_ids += np.unpackbits(bit_plane, count=self.n_rows)
        return group_ids


@dataclass
class Tree:
    """A complete binary tree, stored level by level.

    A row goes right if its feature's bin exceeds the node's threshold, so a non-splitting node
    has the threshold ``LAST_BIN``. A row with a missing value goes right if the node's
    ``missing_right`` flag is set. Each level lists all left children, then all right children.
    ``leaf_rows`` holds the number of training rows in each leaf.
    """

    features: list[int] = field(default_factory=list)
    thresholds: list[int] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)
    leaf_values: list[float] = field(default_factory=lambda: [0.0])
    missing_right: list[bool] = field(default_factory=list)
    leaf_rows: list[int] = field(default_factory=lambda: [0])

    @property
    def depth(self) -> int:
        return len(self.features).bit_length()

    def leaves(self, rows: BinnedRows) -> np.ndarray:
        """Return the leaf index of each row."""
        return compute_leaf_indices([self], rows)[0].astype(np.intp)

    def route(self, rows: BinnedRows) -> Coded:
        """Return each row's leaf, encoded over the reachable leaves. Efficient for similar rows."""
        splits, leaves = self.cuts(rows)
        return Coded(rows.places(splits), leaves)

    def cuts(self, rows: BinnedRows) -> tuple[Splits, np.ndarray]:
        """Return the splits that may divide the rows, and the leaf of each resulting group."""
        splits = []
        nodes = [0]
        missing_right = self.missing_right or [False] * len(self.features)
        for level in range(self.depth):
            width = 2**level
            for group_id in range(len(nodes)):
                node_idx = width - 1 + nodes[group_id]
                split = (
                    self.features[node_idx],
                    self.thresholds[node_idx],
                    missing_right[node_idx],
                )
                side = rows.side(*split)
                if side is None:
                    splits.append((group_id, split))
                    nodes.append(nodes[group_id] + width)
                elif side:
                    nodes[group_id] += width
        return tuple(splits), np.array(nodes)

    def outputs(self, leaves: Coded) -> np.ndarray:
        """Return each row's leaf value, given the leaf assignments from ``route``."""
        return self.values(leaves.values).take(leaves.places, mode="wrap")

    def values(self, leaves: np.ndarray) -> np.ndarray:
        """Look up the values of the given leaves."""
        return np.array(self.leaf_values).take(leaves, mode="clip")

    def level_sums(self, per_leaf: Sequence[float]) -> list[np.ndarray]:
        """Roll up per-leaf values into node sums, one array per level starting at the root."""
        return [
            np.reshape(per_leaf, (-1, 2**level)).sum(axis=0)
            for level in range(self.depth + 1)
        ]

    def splits(self) -> list[tuple[int, int, bool]]:
        """Return each node's feature, threshold and missing-value direction."""
        return list(
            zip(self.features, self.thresholds, self.missing_right or repeat(False))
        )


def compute_leaf_indices(trees: Sequence[Tree], rows: BinnedRows) -> np.ndarray:
    """Return each row's leaf index in each tree, in one traversal. Trees must have equal depth."""
    right_masks = np.array(
        [[rows.right_of(*split) for split in tree.splits()] for tree in trees]
    )
    node_masks = rows.all[None, None]
    leaves = np.zeros((len(trees), rows.n_rows), np.uint8)
    for level in range(trees[0].depth):
        width = 2**level
        goes_right = node_masks & right_masks[:, width - 1 : 2 * width - 1]
        direction_bits = np.bitwise_or.reduce(goes_right, axis=1)
        leaves += np.unpackbits(direction_bits, axis=1, count=rows.n_rows) * width
        if level + 1 < trees[0].depth:
            node_masks = np.concatenate([node_masks ^ goes_right, goes_right], axis=1)
    return leaves


def predict_ensemble(
    rows: BinnedRows, trees: Sequence[Tree], base: float = 0.0
) -> np.ndarray:
    """Return the base score plus the sum of tree outputs for each row.

    Trees that split the rows identically are summed first, and trees that do not split them need
    no per-row work.
    """
    values_by_splits = {(): base}
    for tree in trees:
        splits, leaves = tree.cuts(rows)
        values_by_splits[splits] = values_by_splits.get(splits, 0.0) + tree.values(
            leaves
        )
    predicted = np.full(rows.n_rows, values_by_splits.pop(()))
    for splits, values in values_by_splits.items():
        predicted += values.take(rows.places(splits), mode="wrap")
    return predicted


def compute_residuals(
    rows: BinnedRows, labels: np.ndarray, trees: Sequence[Tree], base: float = 0.0
) -> np.ndarray:
    """Return each row's label sum minus its count-weighted ensemble prediction."""
    predicted = predict_ensemble(rows, trees, base)
    predicted *= rows.counts
    return np.subtract(labels, predicted, out=predicted)


@dataclass(frozen=True)
class TreeEnsemble:
    """A base score plus the sum of trees over named features, binned at the given edges."""

    features: Sequence[str]
    edges: Sequence[Sequence[float]]
    base: float
    trees: Sequence[Tree]

    def first(self, n_trees: int) -> "TreeEnsemble":
        """Return the model truncated to its first ``n_trees`` trees."""
        return replace(self, trees=self.trees[:n_trees])

    def prediction(self, inputs: Sequence[Column] | None = None) -> Column:
        """Build the unclamped prediction from ``inputs``, which default to the feature columns."""

        @F.arrow_udf("double")
        def predict(*features: pa.Array) -> pa.Array:
            return pa.array(sum(self._contributions(features), self.base))

        return predict(*(inputs or self.features))

    def staged_predictions(self) -> Column:
        """Build an array column of the unclamped predictions after each boosting iteration."""

        @F.arrow_udf("array<double>")
        def predict_stages(*features: pa.Array) -> pa.Array:
            stages = self.base + np.cumsum(list(self._contributions(features)), axis=0)
            offsets = np.arange(0, stages.size + 1, len(self.trees), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, stages.T.ravel())

        return predict_stages(*self.features)

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain, or all 0 if no tree splits."""
        gains = dict.fromkeys(self.features, 0.0)
        for tree in self.trees:
            for feature, gain in zip(tree.features, tree.gains):
                gains[self.features[feature]] += gain
        total = sum(gains.values()) or 1.0
        return {name: gain / total for name, gain in gains.items()}

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame that is readable without this library."""
        schema = (
            "features ARRAY<STRING>, edges ARRAY<ARRAY<DOUBLE>>, base DOUBLE, "
            "trees ARRAY<STRUCT<features ARRAY<INT>, thresholds ARRAY<INT>, "
            "gains ARRAY<DOUBLE>, leaf_values ARRAY<DOUBLE>, "
            "missing_right ARRAY<BOOLEAN>, leaf_rows ARRAY<BIGINT>>>"
        )
        row = {**vars(self), "trees": [vars(tree) for tree in self.trees]}
        return spark.createDataFrame(pa.Table.from_pylist([row]), schema)

    @classmethod
    def from_table(cls, df: DataFrame) -> "TreeEnsemble":
        """Deserialize a model from the output of ``to_table``."""
        row = df.first()
        return cls(
            row.features,
            row.edges,
            row.base,
            [Tree(**tree.asDict()) for tree in row.trees],
        )

    def _contributions(self, features: Sequence[pa.Array]) -> Iterator[np.ndarray]:
        rows = BinnedRows(bin_features(features, self.edges))
        for _, same_depth_trees in groupby(self.trees, attrgetter("depth")):
            while trees := list(islice(same_depth_trees, _TREE_BATCH_SIZE)):
                yield from map(Tree.values, trees, compute_leaf_indices(trees, rows))
