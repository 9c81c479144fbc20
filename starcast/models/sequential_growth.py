"""Two sequential boosting strategies that avoid building a histogram from rows for every node."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import cloudpickle

from starcast.models.block_sums import N_SLOTS, Tally
from starcast.models.tree_growth import BoostingParams, GrowingModel, compute_histograms
from starcast.models.trees import MISSING_BIN, N_BINS, BinnedRows

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of grid cells. Each task emits two values per cell on every pass.
_GRID_CELLS = 2**15


def init_model(
    params: BoostingParams, n_bins: Sequence[int], mean_label: float
) -> GrowingModel:
    """Create an empty model with the growth strategy in ``params``. ``n_bins`` is per feature."""
    if params.trees_per_grid:
        return GridModel(params, n_bins, mean_label)
    return (GrowingModel if params.overlap else HistogramSubtractionModel)(
        params, len(n_bins), mean_label
    )


class HistogramSubtractionModel(GrowingModel):
    """Exact boosting that builds histograms only for the smaller child of each split.

    The larger child's histograms are its parent's minus its sibling's. All sums are exact, so the
    trees are identical to those from aggregating both children. A node's histograms cover the
    features sampled for its level and all deeper levels, because its descendants subtract from them.
    """

    def __init__(self, params: BoostingParams, n_features: int, mean_label: float):
        super().__init__(params, n_features, mean_label)
        self._parents = np.empty(0)

    def __getstate__(self) -> dict:
        """Exclude the parent histograms when pickling, since tasks only call ``measure``."""
        return {**vars(self), "_parents": None}

    def measure(self, rows: BinnedRows, labels: np.ndarray) -> Iterator[np.ndarray]:
        (tree,), (nodes, features) = self._open, self._measured
        splits, leaves = tree.cuts(rows)
        # A child's index is its parent's plus one high bit that encodes left or right.
        parents = leaves & (len(nodes) - 1)
        is_selected = nodes[parents] == leaves
        sums = np.zeros((len(features), 2, len(nodes), N_SLOTS))
        if is_selected.any():
            tally = Tally.of(rows, splits, is_selected)
            parents = parents[is_selected]
            sums[:, 0, parents] = tally.count_sums.take(features, axis=0)
            sums[:, 1, parents] = tally.sums(
                tally.picked(self._residuals(rows, labels)), features
            )
        yield sums

    def advance(self, totals: Iterator[np.ndarray]) -> None:
        (tree,), (nodes, features) = self._open, self._measured
        level_histograms = np.zeros(
            (self.n_features, 2, len(tree.leaf_values), N_SLOTS)
        )
        node_histograms = np.zeros_like(level_histograms[:, :, nodes])
        node_histograms[features] = next(totals).reshape(
            len(features), 2, len(nodes), N_SLOTS
        )
        level_histograms[:, :, nodes] = node_histograms
        if tree.depth:
            level_histograms[:, :, nodes ^ len(nodes)] = self._parents - node_histograms
        self._parents = level_histograms
        super().advance(iter([level_histograms[self._drawn[0]]]))

    def _prepare_pass(self) -> None:
        super()._prepare_pass()
        if self._open:
            self._measured = self._measured_nodes(), self._measured_features()

    def _measured_nodes(self) -> np.ndarray:
        """Return the nodes to aggregate: the root, or the smaller child of each parent."""
        (tree,) = self._open
        if not tree.depth:
            return np.zeros(1, int)
        left_counts, right_counts = np.split(np.array(tree.leaf_rows), 2)
        return np.arange(len(left_counts)) + len(left_counts) * (
            right_counts < left_counts
        )

    def _measured_features(self) -> list[int]:
        depths = range(self._open[0].depth, self.params.max_depth)
        return sorted(
            {
                feature
                for depth in depths
                for feature in self._draw(self._n_finished, depth)
            }
        )


class GridModel(GrowingModel):
    """Boosting that fits several complete trees per pass while keeping them strictly sequential.

    Each pass samples a subset of features and a few thresholds for each, then aggregates row counts
    and residual sums per cell of the resulting grid. A tree that splits only at those thresholds is
    constant within each cell, so the aggregates are sufficient statistics: the tree is fitted to
    them, its predictions are subtracted, and the next tree starts from exact residuals. Only the
    candidate thresholds are restricted, and they are resampled on every pass (as in Geurts, Ernst
    and Wehenkel, 2006). Missing values always go left.
    """

    def __init__(
        self, params: BoostingParams, n_bins: Sequence[int], mean_label: float
    ):
        self._n_bins = list(n_bins)
        super().__init__(params, len(n_bins), mean_label)

    def measure(self, rows: BinnedRows, labels: np.ndarray) -> Iterator[np.ndarray]:
        cell_ids, n_cells = np.zeros(rows.n_rows, np.intp), 1
        for feature, upper_bins in self._grid(self._n_finished).items():
            intervals = np.searchsorted(upper_bins[:-1], np.arange(MISSING_BIN, N_BINS))
            cell_ids = (
                cell_ids * len(upper_bins) + intervals[rows.bins[feature] - MISSING_BIN]
            )
            n_cells *= len(upper_bins)
        residuals = self._residuals(rows, labels)
        yield np.stack(
            [
                np.bincount(cell_ids, weights, n_cells)
                for weights in (rows.counts, residuals)
            ]
        )

    def advance(self, totals: Iterator[np.ndarray]) -> None:
        grid = self._grid(self._n_finished)
        cell_stats = next(totals).reshape(2, -1)
        non_empty_ids = np.flatnonzero(cell_stats[0])
        counts, residual_sums = cell_stats[:, non_empty_ids]
        bins = np.zeros((self.n_features, len(non_empty_ids)), np.int8)
        for feature, intervals in zip(
            grid, np.unravel_index(non_empty_ids, [*map(len, grid.values())])
        ):
            bins[feature] = grid[feature][intervals]
        cells = BinnedRows(bins)
        slots = cells.slots(list(grid))

        for _ in range(
            min(self.params.trees_per_grid, self.params.n_trees - self._n_finished)
        ):
            (tree,) = self._open
            for depth in range(self.params.max_depth):
                histograms = compute_histograms(
                    tree.route(cells), 2**depth, slots, residual_sums, counts
                )
                super().advance(iter([histograms]))
            residual_sums = residual_sums - counts * tree.outputs(tree.route(cells))

    def _draw(self, tree_index: int, depth: int) -> list[int]:
        return list(self._grid(tree_index))

    def _grid(self, tree_index: int) -> dict[int, np.ndarray]:
        """Return a tree's grid, mapping each sampled feature to the last bin of each interval."""
        grid_index = tree_index // self.params.trees_per_grid
        rng = np.random.default_rng([self.params.seed, grid_index, 1])
        features = sorted(super()._draw(grid_index, 0), key=self._n_bins.__getitem__)
        grid, cell_budget = {}, _GRID_CELLS
        for i, feature in enumerate(features):
            last_bin = self._n_bins[feature] - 1
            n_thresholds = min(
                last_bin, int(cell_budget ** (1 / (len(features) - i))) - 1
            )
            thresholds = np.sort(rng.permutation(last_bin)[:n_thresholds])
            grid[feature] = np.append(thresholds, last_bin)
            cell_budget //= n_thresholds + 1
        return grid
