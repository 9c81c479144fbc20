"""Per-feature contributions to the predictions of boosted trees.

A node's *expectation* is the tree's mean output over the training rows that reach it. At each split
on a row's decision path, the change in expectation is attributed to the split feature. Summed over
all trees, the contributions equal the row's output minus the mean output over the training rows.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.models.trees import BinnedRows, Tree, TreeEnsemble, bin_features

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def base_value(model: TreeEnsemble) -> float:
    """Return the model's mean unclamped output over its training rows."""
    return model.base + sum(
        float(_compute_node_expectations(tree)[0][0]) for tree in model.trees
    )


def feature_contributions(
    model: TreeEnsemble, inputs: Sequence[Column] | None = None
) -> Column:
    """Return an array column of contributions in model feature order, looked up by leaf."""
    leaf_tables = [
        _compute_leaf_contributions(tree, len(model.features)) for tree in model.trees
    ]

    @F.arrow_udf("array<double>")
    def explain(*features: pa.Array) -> pa.Array:
        rows = BinnedRows(bin_features(features, model.edges))
        totals = sum(
            table[tree.leaves(rows)] for tree, table in zip(model.trees, leaf_tables)
        )
        offsets = np.arange(0, totals.size + 1, len(features), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, totals.ravel())

    return explain(*(inputs or model.features))


def top_contributing_feature(contributions: Column, features: Sequence[str]) -> Column:
    """Return the name of the feature with the largest absolute contribution (first on ties)."""
    magnitudes = F.transform(contributions, F.abs)
    position = F.array_position(magnitudes, F.array_max(magnitudes)).cast("int")
    return F.element_at(F.lit(list(features)), position)


def _compute_node_expectations(tree: Tree) -> list[np.ndarray]:
    """Return each node's expectation by tree level, using 0 for unreachable nodes."""
    totals = tree.level_sums(np.multiply(tree.leaf_values, tree.leaf_rows))
    return [
        total / np.maximum(n, 1)
        for total, n in zip(totals, tree.level_sums(tree.leaf_rows))
    ]


def _compute_leaf_contributions(tree: Tree, n_features: int) -> np.ndarray:
    """Return an ``(n_leaves, n_features)`` array of contributions along each leaf's path."""
    expectations = _compute_node_expectations(tree)
    contributions = np.zeros((1, n_features))
    for parents, children in zip(expectations, expectations[1:]):
        split_features = tree.features[len(parents) - 1 : len(children) - 1]
        contributions = np.tile(contributions, (2, 1))
        contributions[
            np.arange(len(children)), split_features * 2
        ] += children - np.tile(parents, 2)
    return contributions
