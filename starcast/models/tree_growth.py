"""Compute per-pass statistics for a boosted model and grow its trees from the aggregates."""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

from starcast.models.block_sums import (
    N_SLOTS,
    Reach,
    Residuals,
    split_into_balanced_groups,
)
from starcast.models.trees import (
    LAST_BIN,
    N_BINS,
    BinnedRows,
    Coded,
    Tree,
    compute_residuals,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Leaf indices must fit in one byte.
MAX_DEPTH = 8

# Model values are rounded to multiples of this step. Sums of up to about 10^8 star-rating residuals
# are then exact, so the model is independent of partitioning and task completion order.
_QUANTIZATION_STEP = 2.0**-24

# Cap on the combined learning rate of the trees that start in the same pass.
_MAX_LEARNING_RATE_PER_PASS = 0.5
_MAX_TREES_PER_PASS = 30

# Minimum rows per cell for a joint histogram to be worthwhile. Cell indices must fit in two bytes.
_ROWS_PER_CELL = 2
_MAX_CELLS = 2**15


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting with squared error loss.

    Attributes:
        n_trees: The number of trees.
        max_depth: The maximum number of splits from root to leaf.
        learning_rate: The shrinkage factor applied to each leaf's mean residual.
        overlap: Whether trees may start before earlier ones are final. If false, boosting is
            exact and takes one pass over the data per tree level. If true, up to 30 trees start
            in each pass, fewer at high learning rates, and choose splits on provisional residuals.
        l1: The L1 penalty on leaf values; it shrinks each leaf's residual sum towards 0.
        l2: The L2 penalty on leaf values; it is added to each leaf's row count.
        min_leaf_rows: The minimum number of rows on each side of a split.
        feature_fraction: The fraction of features randomly sampled for each tree level.
        seed: The random seed for sampling.
        trees_per_grid: If positive, the number of trees grown sequentially in each pass, all
            splitting at the thresholds of one random grid. Mutually exclusive with ``overlap``.
    """

    n_trees: int = 600
    max_depth: int = 5
    learning_rate: float = 0.015
    overlap: bool = False
    l1: float = 0.0
    l2: float = 1.0
    min_leaf_rows: int = 20
    feature_fraction: float = 0.5
    seed: int = 100
    trees_per_grid: int = 0

    def __post_init__(self):
        if self.trees_per_grid < 0 or (self.trees_per_grid and self.overlap):
            raise ValueError(
                "trees_per_grid must not be negative, nor be combined with overlap"
            )
        if min(self.n_trees, self.min_leaf_rows) < 1:
            raise ValueError("n_trees and min_leaf_rows must be at least 1")
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must lie between 1 and {MAX_DEPTH}")
        if not 0 < self.learning_rate <= 1:
            raise ValueError("learning_rate must be positive and at most 1")
        if min(self.l1, self.l2) < 0 or not 0 < self.feature_fraction <= 1:
            raise ValueError(
                "penalties must not be negative; feature_fraction must be in (0, 1]"
            )

    @property
    def trees_per_pass(self) -> int:
        """The number of overlapping trees started in each pass."""
        return max(
            1,
            min(
                _MAX_TREES_PER_PASS,
                int(_MAX_LEARNING_RATE_PER_PASS / self.learning_rate),
            ),
        )


class GrowingModel:
    """Training state: finished trees, followed by open trees that each grow one level per pass.

    Without overlap, one tree is open at a time and its leaf values are final at full depth. With
    overlap, open trees hold provisional leaf values, so each chooses its splits on the current
    residuals of the preceding trees. Once at full depth, such a tree gets its final values from
    the exact residuals of all earlier trees.
    """

    def __init__(self, params: BoostingParams, n_features: int, mean_label: float):
        self.params = params
        self.n_features = n_features
        self.base = float(_quantize(mean_label))
        self.finished: list[Tree] = []
        self._open: list[Tree] = []
        self._n_finished = 0
        self._drawn: list[list[int]] = []
        self._prepare_pass()

    @property
    def is_finished(self) -> bool:
        return self._n_finished == self.params.n_trees

    def hand_over(self) -> list[Tree]:
        """Pop the finished trees. The caller must subtract their predictions from later labels."""
        finished, self.finished = self.finished, []
        return finished

    def measure(self, rows: BinnedRows, labels: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array of additive statistics per open tree, given rows and their label sums."""
        residuals = Residuals(rows, self._residuals(rows, labels))
        earlier_leaves = []
        leaf_rows = []
        for tree, features in zip(self._open, self._drawn):
            reach = Reach.of(rows, tree)
            n_leaves = len(tree.leaf_values)
            if tree.depth < self.params.max_depth:
                yield residuals.histograms(reach, n_leaves, features)
            else:
                counts, sums = residuals.histograms(reach, n_leaves, [0])[0].sum(axis=2)
                overlaps = _leaf_overlap_counts(
                    reach, earlier_leaves, np.reshape(leaf_rows, (-1, n_leaves))
                )
                yield np.concatenate([counts, sums, overlaps.swapaxes(1, 2).ravel()])
                earlier_leaves.append(tree.route(rows))
                leaf_rows.append(counts)
            residuals.subtract(reach, tree)

    def advance(self, totals: Iterator[np.ndarray]) -> None:
        """Grow or finalize each open tree using the output of ``measure`` summed over all rows."""
        leaf_deltas, n_final = np.empty(0), 0
        prior_effects = np.zeros((self.n_features, N_SLOTS))
        for tree, features in zip(self._open, self._drawn):
            if tree.depth < self.params.max_depth:
                self._deepen(tree, features, next(totals), prior_effects)
                n_final += (
                    tree.depth == self.params.max_depth and not self.params.overlap
                )
                continue
            # Residuals were computed from provisional leaf values that have since been updated.
            stats = next(totals).reshape(-1, len(tree.leaf_values))
            values = self._leaf_values(stats[0], stats[1] - leaf_deltas @ stats[2:])
            leaf_deltas = np.append(leaf_deltas, values - tree.leaf_values)
            tree.leaf_values = values.tolist()
            n_final += 1
        self.finished += self._open[:n_final]
        self._open = self._open[n_final:]
        self._n_finished += n_final
        self._prepare_pass()

    def _residuals(self, rows: BinnedRows, labels: np.ndarray) -> np.ndarray:
        """Return the residuals after the base score and the finished trees."""
        return compute_residuals(rows, labels, self.finished, self.base)

    def _prepare_pass(self) -> None:
        """Start new trees and sample the candidate features for each open tree's next level."""
        params = self.params
        n_allowed = params.trees_per_pass if params.overlap else 1 - len(self._open)
        n_remaining = params.n_trees - self._n_finished - len(self._open)
        self._open += [Tree() for _ in range(min(n_allowed, n_remaining))]
        indexed_trees = enumerate(self._open, self._n_finished)
        self._drawn = [
            self._draw(tree_no, tree.depth) for tree_no, tree in indexed_trees
        ]

    def _draw(self, tree_no: int, depth: int) -> list[int]:
        """Sample the candidate split features for one level of one tree."""
        n_sampled = math.ceil(self.params.feature_fraction * self.n_features)
        rng = np.random.default_rng([self.params.seed, tree_no, depth])
        return rng.permutation(self.n_features)[:n_sampled].tolist()

    def _deepen(
        self,
        tree: Tree,
        features: list[int],
        histograms: np.ndarray,
        prior_effects: np.ndarray,
    ) -> None:
        """Split each leaf of a tree and assign provisional values to the new leaves.

        The histograms predate the splits made by earlier trees in this pass, so without correction
        all trees would pick the same splits. ``prior_effects`` holds their mean effect per feature
        and bin. It is subtracted from the histograms, then updated in place with this tree's effect.
        """
        nodes = np.arange(len(tree.leaf_values))
        counts, sums = histograms.reshape(-1, 2, len(nodes), N_SLOTS).transpose(
            1, 2, 0, 3
        )
        sums = sums - counts * _center_bin_values(prior_effects[features], counts)
        feature_idx, thresholds, missing_right, gains = self._best_splits(counts, sums)

        hist = np.stack([counts, sums])[:, nodes, feature_idx]
        goes_right = np.column_stack(
            [missing_right, np.arange(N_BINS) > thresholds[:, None]]
        )
        child_stats = np.hstack(
            [hist.sum(axis=2, where=mask) for mask in (~goes_right, goes_right)]
        )
        left, right = np.split(self._leaf_values(*child_stats), 2)

        split_features = np.take(features, feature_idx)
        effect = _center_bin_values(
            np.where(goes_right, right[:, None], left[:, None]), hist[0]
        )
        bin_fraction = hist[0] / np.maximum(counts.sum(axis=0)[feature_idx], 1)
        np.add.at(prior_effects, split_features, effect * bin_fraction)

        tree.features += split_features.tolist()
        tree.thresholds += thresholds.tolist()
        tree.gains += gains.tolist()
        tree.missing_right += missing_right.tolist()
        tree.leaf_values = [*left.tolist(), *right.tolist()]
        tree.leaf_rows = child_stats[0].astype(np.int64).tolist()

    def _best_splits(
        self, counts: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the feature, threshold, missing-value direction and gain of each node's best split.

        The input axes are node, feature and slot. Every threshold is evaluated with missing values
        on either side; they go left unless right has a higher gain (Chen and Guestrin, 2016).
        """
        cumulative = np.stack([counts, sums]).cumsum(axis=3)[:, :, None]
        missing = cumulative[..., :1]
        total = cumulative[..., -1:]
        left = cumulative[..., 1:]
        if missing.any():
            left = np.concatenate([left, left - missing], axis=2)
        right = total - left
        gains = self._fit(*left) + self._fit(*right) - self._fit(*total)
        gains[np.minimum(left[0], right[0]) < self.params.min_leaf_rows] = 0

        flat_gains = gains.reshape(len(counts), -1)
        side, feature_idx, thresholds = np.unravel_index(
            flat_gains.argmax(axis=1), gains.shape[1:]
        )
        best = flat_gains.max(axis=1)
        return (
            feature_idx,
            np.where(best > 0, thresholds, LAST_BIN),
            (best > 0) & (side == 1),
            best,
        )

    def _fit(self, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return self._shrunk(sums) ** 2 / np.maximum(counts + self.params.l2, 1)

    def _leaf_values(self, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
        means = self._shrunk(sums) / np.maximum(counts + self.params.l2, 1)
        return _quantize(self.params.learning_rate * means)

    def _shrunk(self, sums: np.ndarray) -> np.ndarray:
        return sums - np.clip(sums, -self.params.l1, self.params.l1)


def compute_histograms(
    leaves: Coded,
    n_leaves: int,
    slots: Sequence[Coded],
    residuals: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Compute the row count and residual sum for each feature, leaf and slot.

    Each input entry aggregates ``counts`` rows, and its residual is the sum over those rows.
    """
    return _crosstab_sums(leaves, n_leaves, slots, N_SLOTS, [counts, residuals])


def _leaf_overlap_counts(
    reach: Reach, earlier: list[Coded], leaf_rows: np.ndarray
) -> np.ndarray:
    """Count rows by earlier tree, current leaf and earlier leaf (whose sizes are ``leaf_rows``)."""
    n_leaves = leaf_rows.shape[1]
    if tally := reach.tally:
        columns = [
            tree.take(tally.inside) if len(tree.values) > 1 else tree
            for tree in earlier
        ]
        other_leaves = Coded(tally.places, reach.others)
        overlaps = _crosstab_sums(
            other_leaves, n_leaves, columns, n_leaves, [tally.counts]
        )[:, 0]
    else:
        overlaps = np.zeros((len(earlier), n_leaves, n_leaves))
    overlaps[:, reach.large] = leaf_rows - overlaps[:, reach.others].sum(axis=1)
    return overlaps


def _crosstab_sums(
    leaves: Coded,
    n_leaves: int,
    columns: Sequence[Coded],
    width: int,
    measures: Sequence[np.ndarray],
) -> np.ndarray:
    """Return sums indexed by column, measure, leaf and column value (less than ``width``).

    One scan of the rows builds a joint histogram of several columns, whose marginals are the
    per-column sums. The lower the columns' cardinality in these rows, the more fit in one histogram.
    """
    n_reached = len(leaves.values)
    sizes = [len(column.values) for column in columns]
    cell_budget = min(_MAX_CELLS, len(leaves.places) // _ROWS_PER_CELL) // n_reached
    leaf_sums = np.zeros((len(columns), len(measures), n_reached, width))
    for group in split_into_balanced_groups(sizes, cell_budget):
        cells = leaves.places.astype(np.uint16)
        for col in group:
            if sizes[col] > 1:
                cells *= sizes[col]
                cells += columns[col].places
        cells = cells.astype(np.intp)
        n_cells = n_reached * math.prod(sizes[i] for i in group)
        for measure_idx, measure in enumerate(measures):
            joint = np.bincount(cells, measure, n_cells)
            for col in group:
                marginal = joint = joint.reshape(n_reached, sizes[col], -1)
                if col != group[-1]:
                    marginal = joint @ np.ones(joint.shape[2])
                    joint = np.ones(sizes[col]) @ joint
                leaf_sums[col, measure_idx][:, columns[col].values] = marginal.reshape(
                    n_reached, -1
                )
    sums = np.zeros((len(columns), len(measures), n_leaves, width))
    sums[:, :, leaves.values] = leaf_sums
    return sums


def _center_bin_values(per_bin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Subtract the count-weighted mean from per-bin values."""
    total, n_rows = (
        cells.sum(axis=-1, keepdims=True) for cells in (per_bin * counts, counts)
    )
    return per_bin - total / np.maximum(n_rows, 1)


def _quantize(values: np.ndarray | float) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
