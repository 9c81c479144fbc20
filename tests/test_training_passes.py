"""Training passes skip redundant work without changing the aggregated statistics."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from starcast.models import array_sums, boosting, training_blocks
from starcast.models.tree_growth import N_SLOTS, compute_histograms
from starcast.models.trees import BinnedRows, Tree, TreeEnsemble


def make_random_tree(rng):
    splits = rng.integers(0, 3, 15).tolist(), rng.integers(0, 32, 15).tolist()
    return Tree(
        *splits, [0.0] * 15, rng.random(16).tolist(), (rng.random(15) < 0.5).tolist()
    )


def test_routing_considers_only_reachable_leaves():
    rng = np.random.default_rng(0)
    for min_bin, max_bin in [(-1, -1), (-1, 2), (4, 9), (31, 31), (-1, 31)] * 20:
        tree = make_random_tree(rng)
        rows = BinnedRows(rng.integers(min_bin, max_bin + 1, (3, 101)).astype(np.int8))
        indices, reachable_leaves = tree.route(rows)
        assert np.array_equal(reachable_leaves[indices], tree.leaves(rows))
    assert len(tree.route(BinnedRows(np.full((3, 101), 7))).values) == 1


@pytest.mark.parametrize("n_values, n_sweeps", [(3, 2), (30, 6)])
def test_low_cardinality_features_share_a_scan(monkeypatch, n_values, n_sweeps):
    rng = np.random.default_rng(0)
    rows = BinnedRows(
        rng.integers(-1, n_values - 1, (6, 9000)), rng.integers(1, 4, 9000)
    )
    tree = Tree([0], [0], [1.0], [0.0, 0.0], [True])
    residuals = rng.integers(-9, 9, 9000) / 4
    expected = np.zeros((6, 2, 2, N_SLOTS))
    for feature, bins in enumerate(rows.bins):
        for stat_index, weights in enumerate([rows.counts, residuals]):
            np.add.at(
                expected[feature, stat_index], (tree.leaves(rows), bins + 1), weights
            )

    calls, bincount = [], np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(1) or bincount(*args)
    )
    actual = compute_histograms(
        tree.route(rows), 2, rows.slots(range(6)), residuals, rows.counts
    )
    assert np.array_equal(actual, expected) and len(calls) == n_sweeps


def test_skips_residuals_for_rows_outside_scanned_child_nodes(monkeypatch):
    bins = np.array([[0] * 30 + [1] * 70])
    model = boosting.init_model(boosting.EXACT_BOOSTING, [2], 0.7)
    model.advance(model.measure(BinnedRows(bins), bins[0] * 1.0))
    monkeypatch.setattr(model, "_residuals", lambda *_: pytest.fail("scored in vain"))
    (sums,) = model.measure(BinnedRows(bins[:, 30:]), np.ones(70))
    assert not sums.any()


def test_models_with_same_training_data_share_binned_rows(monkeypatch):
    part = np.arange(100, dtype=np.int8)[None] % 2, np.ones(100), np.arange(100.0)
    block = training_blocks._serialize_block([part, part])
    instances = []

    def record_binned_rows(*arrays):
        instances.append(BinnedRows(*arrays))
        return instances[-1]

    monkeypatch.setattr(boosting, "BinnedRows", record_binned_rows)
    monkeypatch.setattr(
        boosting, "sum_arrays", lambda rows, _, compute_stats: compute_stats(rows)
    )
    param_grid = (replace(boosting.EXACT_BOOSTING, max_depth=depth) for depth in (3, 5))
    boosting._run_pass(
        block, 1, dict(enumerate(boosting.init_model(p, [2], 0) for p in param_grid))
    )
    assert len(instances) == 1


def test_blocks_cluster_similar_rows(spark):
    df = spark.range(3200).selectExpr(
        "id % 32 AS a", "id div 400 AS b", "0 AS fold", "1 AS y"
    )
    edges = {"a": np.arange(31) + 0.5, "b": np.arange(7) + 0.5}
    view = training_blocks.TrainingView(("a", "b"), None, "y")
    table = training_blocks.pack_blocks(df, [view], edges, 4).toArrow()
    blocks = [part for (part,) in training_blocks.unpack_blocks(table)]
    assert sum(counts.sum() for _, counts, _ in blocks) == 3200
    assert all(np.ptp(bins[1]) <= 3 for bins, _, _ in blocks)


def test_sparse_sums_are_encoded_compactly_and_losslessly():
    sums = np.zeros(100_000)
    sums[::1000] = np.random.default_rng(0).normal(size=100)
    (batch,) = array_sums._encode({3: sums})
    ((slot, decoded),) = array_sums._decode([batch, *array_sums._encode({})])
    assert (
        slot == 3 and np.array_equal(decoded, sums) and batch.nbytes < sums.nbytes / 50
    )


def record_scanned_row_counts(monkeypatch):
    """Patch ``np.bincount`` and return a list that records the row count of each call."""
    row_counts, bincount = [], np.bincount

    def bincount_spy(indices, *args):
        row_counts.append(len(indices))
        return bincount(indices, *args)

    monkeypatch.setattr(np, "bincount", bincount_spy)
    return row_counts


def test_models_with_same_splits_share_row_counts(monkeypatch):
    bins = np.random.default_rng(0).integers(-1, 32, (2, 9000))
    rows = BinnedRows(bins)
    labels = (bins[0] > 20) * 4.0
    param_grid = (
        replace(boosting.EXACT_BOOSTING, l1=l1, feature_fraction=1) for l1 in (0, 1, 10)
    )
    models = [
        boosting.init_model(params, [32, 32], labels.mean()) for params in param_grid
    ]
    for model in models:
        model.advance(model.measure(rows, labels))
    scanned_counts = record_scanned_row_counts(monkeypatch)
    for model in models:
        model.advance(model.measure(rows, labels))
    assert scanned_counts == [(bins[0] > 20).sum()] * (1 + len(models))


def test_blocks_stay_compact_after_subtracting_trees_of_many_models(spark):
    columns = "id % 32 AS a", "id div 32 % 32 AS b", "id div 1024 AS c", "0 AS fold"
    df = spark.range(32**3).selectExpr(*columns, "pmod(hash(id), 5) AS y")
    edges = dict.fromkeys("abc", np.arange(31) + 0.5)
    views = [training_blocks.TrainingView(tuple("abc"), None, "y")] * 4
    trees = [make_random_tree(np.random.default_rng(seed)) for seed in range(4)]
    blocks = training_blocks.pack_blocks(df, views, edges, 1)
    table = training_blocks.subtract_trees(blocks, [[tree] for tree in trees]).toArrow()
    (before,), (after,) = map(training_blocks.unpack_blocks, (blocks.toArrow(), table))
    for tree, (bins, _, labels), (_, _, residuals) in zip(
        trees, before, after, strict=True
    ):
        assert np.array_equal(
            residuals, labels - tree.values(tree.leaves(BinnedRows(bins)))
        )
    assert table.nbytes < 8 * 32**3


def test_blocks_are_partitioned_by_most_informative_feature(spark, monkeypatch):
    df = spark.range(40_000).selectExpr(
        "id % 32 AS a", "id div 5000 AS b", "id % 32 AS score"
    )
    tables = []
    monkeypatch.setattr(
        boosting, "_grow", lambda blocks, *_: [tables.append(blocks.toArrow())]
    )
    boosting.fit_trees(df, ["a", "b"], boosting.EXACT_BOOSTING)
    blocks = [part for (part,) in training_blocks.unpack_blocks(tables[0])]
    assert sum(counts.sum() for _, counts, _ in blocks) == 40_000
    assert all(np.ptp(bins[0]) <= 10 for bins, _, _ in blocks)


def test_overlapping_trees_aggregate_all_rows_without_scanning_large_leaves(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    bins = rng.integers(-1, 32, (2, 9000))
    rows = BinnedRows(bins, rng.integers(1, 4, 9000))
    labels = rows.counts * (3 * (bins[0] > 28) + (bins[1] > 29))
    params = replace(boosting.HYBRID_BOOSTING, max_depth=2, feature_fraction=1)
    model = boosting.init_model(params, [32, 32], 0.5)
    for _ in range(2):
        model.advance(iter(list(model.measure(rows, labels))))

    residuals, prior_leaves, expected = labels - 0.5 * rows.counts, [], []
    for tree, features in zip(model._open, model._drawn):
        leaves = tree.leaves(rows)
        if tree.depth < 2:
            args = tree.route(rows), 2**tree.depth, rows.slots(features)
            expected.append(compute_histograms(*args, residuals, rows.counts))
        else:
            leaf_sums = [
                np.bincount(leaves, weights, 4) for weights in (rows.counts, residuals)
            ]
            joint_counts = [
                np.bincount(4 * other + leaves, rows.counts, 16)
                for other in prior_leaves
            ]
            expected.append(np.concatenate(leaf_sums + joint_counts))
            prior_leaves.append(leaves)
        residuals = residuals - rows.counts * tree.values(leaves)

    scanned_counts = record_scanned_row_counts(monkeypatch)
    for actual_sums, expected_sums in zip(
        model.measure(rows, labels), expected, strict=True
    ):
        assert np.array_equal(actual_sums, expected_sums)
    assert len(prior_leaves) == 30 and sum(scanned_counts) < 9000 * len(expected) / 2


def test_trees_of_equal_depth_are_evaluated_together(monkeypatch):
    rng = np.random.default_rng(0)
    bins = rng.integers(-1, 32, (3, 101))
    trees = [Tree(leaf_values=[0.5]), *(make_random_tree(rng) for _ in range(19))]
    expected = [tree.outputs(tree.route(BinnedRows(bins))) for tree in trees]
    model = TreeEnsemble(list("abc"), [np.arange(31) + 0.5] * 3, 0.0, trees)
    features = [pa.array(np.where(column < 0, np.nan, column)) for column in bins]

    calls, unpackbits = [], np.unpackbits
    monkeypatch.setattr(
        np, "unpackbits", lambda *a, **kw: calls.append(1) or unpackbits(*a, **kw)
    )
    assert np.array_equal(list(model._contributions(features)), expected)
    assert len(calls) < len(trees)
