"""Export boosted trees as a flat node table that any system can use for auditing and scoring.

``tree_no`` is 1-based. The root has ``node_no`` 1, and node n routes a row to node 2n if its
``feature`` is at most ``threshold``, otherwise to 2n + 1. A prediction is ``base_score`` plus the
``leaf_value`` of the leaf that the row reaches in each tree. ``n_rows`` is the number of training
rows that reached a node.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.numeric import EPSILON
from starcast.models.profile_model import ProfileModel
from starcast.models.tree_growth import BoostingParams
from starcast.models.trees import Tree, TreeEnsemble
from starcast.operators.imputation import filled

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODE_SCHEMA = pa.schema(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "n_rows": pa.int64(),
        "leaf_value": pa.float64(),
    }
)


def export_model(
    spark: SparkSession, model: ProfileModel, params: BoostingParams, path: str
) -> None:
    """Write the ``nodes`` and ``fill_values`` tables under ``path``. Neither may already exist."""
    build_node_table(spark, model.trees, params).write.parquet(f"{path}/nodes")
    features, values = zip(*model.fill_values.items())
    fill_values = {"feature": features, "fill_value": values}
    spark.createDataFrame(pa.table(fill_values)).coalesce(1).write.parquet(
        f"{path}/fill_values"
    )


def build_node_table(
    spark: SparkSession, model: TreeEnsemble, params: BoostingParams
) -> DataFrame:
    """Return one row per node reached in training, with the parameters behind its leaf value."""
    if any(any(tree.missing_right) for tree in model.trees):
        raise ValueError(
            "a table of nodes describes filled features; save this model instead"
        )
    nodes = [
        {"tree_no": tree_no, **node}
        for tree_no, tree in enumerate(model.trees, start=1)
        for node in _iter_node_records(model, tree)
    ]
    settings = {
        "base_score": model.base,
        "learning_rate": params.learning_rate,
        "l2_penalty": params.l2,
    }
    nodes_df = spark.createDataFrame(
        pa.Table.from_pylist(nodes, _NODE_SCHEMA)
    ).coalesce(1)
    return nodes_df.withColumns(
        {name: F.lit(float(value)) for name, value in settings.items()}
    )


def exported_prediction_expr(spark: SparkSession, path: str) -> Column:
    """Build the unclamped prediction from the feature columns, using only the exported tables."""
    fill_values = dict(spark.read.parquet(f"{path}/fill_values").collect())
    nodes = spark.read.parquet(f"{path}/nodes").toArrow().to_pandas()
    base_score = nodes.base_score[0]
    nodes["place"] = nodes.feature.map({name: i for i, name in enumerate(fill_values)})
    trees = np.full((nodes.tree_no.max(), 3, nodes.node_no.max() + 1), np.nan)
    trees[nodes.tree_no - 1, :, nodes.node_no] = nodes[
        ["place", "threshold", "leaf_value"]
    ]

    @F.arrow_udf("double")
    def predict(*features: pa.Array) -> pa.Array:
        values = np.array([feature.to_numpy() for feature in features])
        return pa.array(
            sum((_leaf_values(values, *tree) for tree in trees), base_score)
        )

    return predict(*(filled(name, value) for name, value in fill_values.items()))


def verify_export(df: DataFrame, model: ProfileModel, path: str) -> None:
    """Raise ``ValueError`` unless the exported tables reproduce the model's output on every row."""
    abs_error = F.abs(
        exported_prediction_expr(df.sparkSession, path) - model.raw_output()
    )
    if n_mismatches := df.where(abs_error > EPSILON).count():
        raise ValueError(
            f"the tables in {path} miss the model's output for {n_mismatches} rows"
        )


def _iter_node_records(model: TreeEnsemble, tree: Tree) -> Iterator[dict]:
    """Yield a record per node, replacing each non-splitting internal node with its only child."""
    n_rows = tree.level_sums(tree.leaf_rows)
    stack = [(1, 0, 0)]
    while stack:
        node_no, level, offset = stack.pop()
        node, width = {
            "node_no": node_no,
            "n_rows": int(n_rows[level][offset]),
        }, 2**level
        if level == tree.depth:
            yield {**node, "leaf_value": tree.leaf_values[offset]}
        elif not n_rows[level + 1][offset + width]:
            stack.append((node_no, level + 1, offset))
        else:
            feature = tree.features[width - 1 + offset]
            split_bin = tree.thresholds[width - 1 + offset]
            name = model.features[feature]
            threshold = model.edges[feature][split_bin]
            yield {**node, "feature": name, "threshold": threshold}
            stack += [
                (2 * node_no + side, level + 1, offset + side * width)
                for side in (1, 0)
            ]


def _leaf_values(
    values: np.ndarray,
    feature_ids: np.ndarray,
    thresholds: np.ndarray,
    leaf_values: np.ndarray,
) -> np.ndarray:
    """Score a features-by-rows array with one tree, whose arrays are indexed by node number."""
    is_leaf = np.isnan(feature_ids)
    feature_ids = np.nan_to_num(feature_ids).astype(np.intp)
    rows = np.arange(values.shape[1])
    nodes = np.ones(values.shape[1], np.intp)
    while not (at_leaf := is_leaf[nodes]).all():
        goes_right = values[feature_ids[nodes], rows] > thresholds[nodes]
        nodes = np.where(at_leaf, nodes, 2 * nodes + goes_right)
    return leaf_values[nodes]
