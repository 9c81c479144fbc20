"""Connected components of an edge list with integer node ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, NEIGHBOUR_KEY
from starcast.llm.stored import MaterializedTable, store
from starcast.llm.text_arrays import Batches
from starcast.operators.components import connected_components

_LABEL_SCHEMA = "node LONG, label LONG"


def label_components(edges: DataFrame) -> MaterializedTable:
    """Return ``(node, label)`` for both endpoints of every edge ``(a, b)``.

    The label is the smallest node id in the component. Each batch of edges is first contracted to
    star graphs rooted at its local minimum nodes. If the result is small enough to broadcast, a
    single task finishes the contraction; otherwise the shuffle-based algorithm is used.
    """
    stars = store(
        edges.toDF("node", "label").mapInArrow(_contract_each_batch, _LABEL_SCHEMA),
        "stars",
    )
    if stars.is_small:
        return store(
            stars.rows.coalesce(1).mapInArrow(_contract_all_batches, _LABEL_SCHEMA),
            "labels",
        )
    nodes = stars.rows.select(F.col("node").alias(BUSINESS)).distinct()
    components = connected_components(nodes, stars.rows.toDF(*NEIGHBOUR_KEY))
    return store(
        components.select(BUSINESS, "component_id").toDF("node", "label"), "labels"
    )


def _contract_each_batch(batches: Batches) -> Batches:
    return (_contract_to_stars(batch) for batch in batches)


def _contract_all_batches(batches: Batches) -> Batches:
    if batches := list(batches):
        yield _contract_to_stars(pa.Table.from_batches(batches))


def _contract_to_stars(edges: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    """Attach each root to its smallest adjacent root and compress paths, until convergence."""
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    a, b = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return pa.record_batch({"node": nodes, "label": nodes[roots]})
