"""Histograms over regions of a block, with indices cached across trees that share splits."""

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from starcast.models.trees import N_BINS, BinnedRows, Splits, Tree

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One histogram slot for missing values, followed by one per bin.
N_SLOTS = N_BINS + 1

# Maximum number of cells per region in a joint histogram shared by several features.
_TABLE_CELLS = 2**12

# Rows sampled to estimate a block's largest leaf. The choice affects speed only, not the sums.
_SAMPLE_ROWS = 256


class Tally:
    """Builds histograms for the rows in selected regions of a block.

    Regions are the row subsets defined by a set of splits. One scan fills a joint histogram of
    several features, and the per-feature histograms are its marginals.

    Attributes:
        inside: Indices of the selected rows in the block, or None if all rows are selected.
        places: Each selected row's region, as an index into the selected regions.
        counts: The number of identical rows that each selected row represents.
        count_sums: Histograms of ``counts`` for all features, as computed by ``sums``.
    """

    def __init__(self, rows: BinnedRows, splits: Splits, is_selected: np.ndarray):
        self._shape = len(rows.bins), int(is_selected.sum()), N_SLOTS
        self.inside = None
        self.places = rows.places(splits)
        if not is_selected.all():
            self.inside = np.flatnonzero(_is_among(self.places, is_selected))
            region_ids = self.picked(self.places)
            self.places = np.zeros(len(self.inside), np.uint8)
            for region_id in np.flatnonzero(is_selected)[1:].tolist():
                self.places += (region_ids >= region_id).view(np.uint8)
        self.counts = self.picked(rows.counts)

        self._tables = []
        for slot_ranges, size, cell_ids in rows.remembered(
            "tables", lambda: _build_joint_tables(rows)
        ):
            n_cells = self._shape[1] * size
            offsets = self.places.astype(np.min_scalar_type(n_cells)) * size
            self._tables.append((slot_ranges, n_cells, offsets + self.picked(cell_ids)))
        self.count_sums = self.sums(self.counts, range(len(rows.bins)))

    @classmethod
    def of(cls, rows: BinnedRows, splits: Splits, is_selected: np.ndarray) -> "Tally":
        """Return the ``Tally`` for the selected regions, reusing a cached one if available."""
        return rows.remembered(
            (splits, is_selected.tobytes()), lambda: cls(rows, splits, is_selected)
        )

    def picked(self, column: np.ndarray) -> np.ndarray:
        """Filter a column of the block to the selected rows."""
        return column if self.inside is None else column.take(self.inside, mode="wrap")

    def sums(self, weights: np.ndarray, features: Sequence[int]) -> np.ndarray:
        """Sum one weight per selected row by feature, selected region and slot."""
        histograms = np.zeros(self._shape)
        n_regions = self._shape[1]
        for slot_ranges, n_cells, cell_ids in self._tables:
            if slot_ranges.keys().isdisjoint(features):
                continue
            joint = np.bincount(cell_ids.astype(np.intp), weights, n_cells)
            ones = np.ones(_TABLE_CELLS)
            for feature, slot_range in slot_ranges.items():
                joint = joint.reshape(n_regions, slot_range.stop - slot_range.start, -1)
                histograms[feature, :, slot_range] = joint @ ones[: joint.shape[2]]
                joint = ones[: joint.shape[1]] @ joint
        return histograms.take(features, axis=0)


class Reach(NamedTuple):
    """The leaves a block's rows reach: the estimated largest (``large``) and the ``others``."""

    large: int
    others: np.ndarray
    tally: Tally | None

    @classmethod
    def of(cls, rows: BinnedRows, tree: Tree) -> "Reach":
        """Find the reachable leaves and build a ``Tally`` for the rows outside the largest."""
        splits, leaves = tree.cuts(rows)
        if not splits:
            return cls(leaves[0], leaves[1:], None)
        largest = leaves[np.bincount(rows.places(splits)[:_SAMPLE_ROWS]).argmax()]
        return cls(
            largest,
            leaves[leaves != largest],
            Tally.of(rows, splits, leaves != largest),
        )


class Residuals:
    """A block's residuals, updated incrementally as each tree is subtracted.

    Most rows of a block fall into one leaf of a tree and are never scanned. That leaf's histograms
    are derived by subtracting the other leaves' from the block totals, and its value is applied as
    a single offset shared by all rows.
    """

    def __init__(self, rows: BinnedRows, residuals: np.ndarray):
        self._unshifted, self._shift = residuals, 0.0
        tally = Tally.of(rows, (), np.full(1, True))
        self._whole = np.hstack(
            [tally.count_sums, tally.sums(residuals, range(len(rows.bins)))]
        )

    def histograms(
        self, reach: Reach, n_leaves: int, features: list[int]
    ) -> np.ndarray:
        """Return row counts and residual sums by feature, leaf and slot."""
        sums = np.zeros((len(features), 2, n_leaves, N_SLOTS))
        remainder = self._whole[features]
        if tally := reach.tally:
            counts = tally.count_sums[features]
            residual_sums = tally.sums(tally.picked(self._unshifted), features)
            other_leaf_sums = np.stack(
                [counts, residual_sums - self._shift * counts], axis=1
            )
            sums[:, :, reach.others] = other_leaf_sums
            remainder -= other_leaf_sums.sum(axis=2)
        sums[:, :, reach.large] = remainder
        return sums

    def subtract(self, reach: Reach, tree: Tree) -> None:
        """Subtract a tree's predictions from the residuals."""
        shift = tree.leaf_values[reach.large]
        self._shift += shift
        self._whole[:, 1] -= shift * self._whole[:, 0]
        if tally := reach.tally:
            deltas = tree.values(reach.others) - shift
            row_deltas = (
                deltas.take(tally.places, mode="wrap") if len(deltas) > 1 else deltas[0]
            )
            np.subtract.at(self._unshifted, tally.inside, row_deltas * tally.counts)
            self._whole[:, 1] -= deltas @ tally.count_sums


def split_into_balanced_groups(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Greedily pack the indices of ``sizes`` into a small number of balanced groups.

    The product of a group's sizes is at most ``capacity``, unless one size alone exceeds it.
    """
    order = sorted(range(len(sizes)), key=lambda index: -sizes[index])
    n_groups = min(len(sizes), math.ceil(math.log(math.prod(sizes), max(capacity, 2))))
    groups = [[] for _ in range(n_groups)]
    products = [1] * n_groups
    for index in order:
        if not groups or min(products) * sizes[index] > max(
            capacity, sizes[index], min(products)
        ):
            groups.append([])
            products.append(1)
        smallest_group = products.index(min(products))
        groups[smallest_group].append(index)
        products[smallest_group] *= sizes[index]
    return [group for group in groups if group]


def _is_among(region_ids: np.ndarray, is_selected: np.ndarray) -> np.ndarray:
    """Compute ``is_selected[region_ids]`` with a few comparisons, much faster than indexing."""
    invert = 2 * is_selected.sum() > len(is_selected)
    first_id, *other_ids = np.flatnonzero(is_selected != invert).tolist()
    mask = region_ids == first_id
    for region_id in other_ids:
        mask |= region_ids == region_id
    return ~mask if invert else mask


def _build_joint_tables(
    rows: BinnedRows,
) -> list[tuple[dict[int, slice], int, np.ndarray]]:
    """Return the slot ranges, joint table size and per-row cell IDs of each feature group."""
    columns = rows.slots(range(len(rows.bins)))
    tables = []
    for group in split_into_balanced_groups(
        [len(column.values) for column in columns], _TABLE_CELLS
    ):
        slot_ranges = {}
        size = 1
        cell_ids = np.zeros(rows.n_rows, np.uint16)
        for feature in group:
            slot_indices, slots = columns[feature]
            slot_ranges[feature] = slice(int(slots[0]), int(slots[-1]) + 1)
            size = size * len(slots)
            cell_ids = cell_ids * len(slots) + slot_indices
        tables.append((slot_ranges, size, cell_ids))
    return tables
