"""Test missing values, optimized sequential boosting, export, explanations and star probabilities."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starcast.models import explanations, tree_export
from starcast.models.boosting import fit_trees
from starcast.models.profile_model import ProfileModel
from starcast.models.sequential_growth import GridModel, HistogramSubtractionModel
from starcast.models.star_chances import StarChances
from starcast.models.tree_growth import BoostingParams, GrowingModel
from starcast.models.trees import MISSING_BIN, N_BINS, BinnedRows
from tests.comparison import run_sql
from tests.tiny_model import TINY_BOOSTING_PARAMS

NO_SAMPLING_PARAMS = BoostingParams(
    n_trees=4, max_depth=3, learning_rate=0.3, feature_fraction=1.0
)
N_ROWS = 4000


@pytest.fixture(scope="module")
def gappy():
    """Return binned rows and labels. Missing values act as high in one feature, low in another."""
    rng = np.random.default_rng(0)
    bins = rng.integers(0, N_BINS, (5, N_ROWS)).astype(np.int8)
    bins[:3][rng.random((3, N_ROWS)) < 0.2] = MISSING_BIN
    missing = bins == MISSING_BIN
    signal = (
        2.0 * ((bins[0] > 20) | missing[0])
        + (bins[1] > 9)
        + missing[2]
        + bins[3] / N_BINS
    )
    return BinnedRows(bins), np.rint(signal + rng.normal(0, 0.5, N_ROWS))


def run_training_passes(model, rows, labels):
    """Train a model to completion and return the statistics computed in each pass."""
    pass_stats = []
    while not model.is_finished:
        pass_stats.append(list(model.measure(rows, labels)))
        model.advance(iter(pass_stats[-1]))
    return pass_stats


def to_sorted_pandas(table):
    return table.to_pandas().sort_values("line_no", ignore_index=True)


def compute_relative_error(predictions, data):
    """Return the holdout RMSE relative to a baseline that always predicts the mean score."""
    scored = predictions.merge(run_sql("holdout_truth", data).to_pandas())
    mean = np.mean(run_sql("clean_ratings", data)["score"])
    return np.linalg.norm(scored.prediction - scored.truth) / np.linalg.norm(
        mean - scored.truth
    )


def test_splits_with_missing_values_match_exhaustive_search(gappy):
    rows, labels = gappy
    model = HistogramSubtractionModel(NO_SAMPLING_PARAMS, len(rows.bins), labels.mean())
    run_training_passes(model, rows, labels)
    residuals = labels - model.base

    def goes_right(feature, threshold, missing_right):
        bins = rows.bins[feature]
        return np.where(bins == MISSING_BIN, bool(missing_right), bins > threshold)

    def compute_gain(mask, split):
        child_masks = mask & goes_right(*split), mask & ~goes_right(*split)
        right, left, parent = (
            residuals[m].sum() ** 2 / (m.sum() + 1) for m in (*child_masks, mask)
        )
        return (
            right + left - parent
            if min(map(np.sum, child_masks)) >= NO_SAMPLING_PARAMS.min_leaf_rows
            else 0
        )

    for tree in model.finished:
        node_masks = [np.ones(N_ROWS, bool)]
        splits = zip(tree.features, tree.thresholds, tree.missing_right)
        for _ in range(NO_SAMPLING_PARAMS.max_depth):
            right_masks = []
            for mask, split in zip(node_masks, splits):
                best_gain = max(
                    compute_gain(mask, candidate)
                    for candidate in np.ndindex(len(rows.bins), N_BINS, 2)
                )
                assert compute_gain(mask, split) == pytest.approx(best_gain)
                right_masks.append(mask & goes_right(*split))
            node_masks = [
                mask & ~right for mask, right in zip(node_masks, right_masks)
            ] + right_masks
        assert tree.leaf_rows == [mask.sum() for mask in node_masks]
        assert np.array_equal(tree.leaves(rows), np.argmax(node_masks, axis=0))
        residuals -= tree.values(tree.leaves(rows))

    first_tree = model.finished[0]
    learned_splits = set(
        zip(first_tree.features, first_tree.thresholds, first_tree.missing_right)
    )
    assert {(0, 20, True), (1, 9, False), (2, N_BINS - 1, True)} <= learned_splits


@pytest.mark.parametrize("feature_fraction", [1.0, 0.4])
def test_histogram_subtraction_builds_same_trees_scanning_only_smaller_children(
    gappy, feature_fraction
):
    rows, labels = gappy
    params = replace(
        NO_SAMPLING_PARAMS,
        n_trees=10,
        max_depth=5,
        l1=1.0,
        feature_fraction=feature_fraction,
    )
    baseline, optimized = (
        cls(params, 5, labels.mean())
        for cls in (GrowingModel, HistogramSubtractionModel)
    )
    run_training_passes(baseline, rows, labels)
    scanned_counts = [
        histograms[0, 0].sum()
        for (histograms,) in run_training_passes(optimized, rows, labels)
    ]
    assert optimized.finished == baseline.finished

    expected = []
    for tree in baseline.finished:
        child_counts = tree.level_sums(tree.leaf_rows)[1:-1]
        expected += [
            N_ROWS,
            *(level.reshape(2, -1).min(axis=0).sum() for level in child_counts),
        ]
    assert scanned_counts == expected and sum(scanned_counts) < 0.55 * N_ROWS * len(
        scanned_counts
    )


def test_grid_model_fits_exact_sequential_residuals_in_few_passes(gappy):
    rows, labels = gappy
    params = BoostingParams(n_trees=23, learning_rate=0.1, trees_per_grid=5)
    model = GridModel(params, [N_BINS] * 5, labels.mean())
    assert (
        len(run_training_passes(model, rows, labels)) == 5 and len(model.finished) == 23
    )

    residuals = labels - model.base
    for tree in model.finished:
        leaves = tree.leaves(rows)
        n_rows, sums = (
            np.bincount(leaves, weights, 32) for weights in (None, residuals)
        )
        assert tree.leaf_rows == n_rows.tolist()
        assert tree.leaf_values == pytest.approx(0.1 * sums / (n_rows + 1), abs=1e-7)
        residuals -= tree.values(leaves)
    assert residuals.std() < 0.7 * labels.std()


def test_null_and_nan_split_direction_is_learned_and_saved(spark, tmp_path):
    x = F.expr("CASE id % 8 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE id % 8 END")
    score = F.when((F.col("id") % 8).isin(0, 1, 7), 5.0).otherwise(1.0)
    columns = {"x": x, "never": F.lit(None).cast("long"), "score": score}
    df = spark.range(800).withColumns(columns)
    params = replace(
        NO_SAMPLING_PARAMS, n_trees=1, max_depth=1, learning_rate=1.0, l2=0.0
    )
    model = ProfileModel.fit_rows(df, dict.fromkeys(["x", "never"]), params)
    model.save(spark, f"{tmp_path}/model")
    loaded = ProfileModel.load(spark, f"{tmp_path}/model")
    assert loaded == model and loaded.trees.trees[0].missing_right == [True]
    assert df.where(loaded.prediction() != F.col("score")).isEmpty()
    with pytest.raises(ValueError, match="filled features"):
        tree_export.build_node_table(spark, model.trees, params)


def test_model_without_splits_has_zero_feature_contributions(spark):
    df = spark.range(50).withColumns(
        {"b": F.col("id"), "a": F.lit(1), "score": F.lit(4.0)}
    )
    model = fit_trees(df, ["b", "a"], TINY_BOOSTING_PARAMS)
    contributions_df = df.select(
        explanations.feature_contributions(model).alias("credits")
    )
    top_feature = explanations.top_contributing_feature(
        F.col("credits"), model.features
    )
    assert contributions_df.select("credits", top_feature).distinct().collect() == [
        ([0, 0], "b")
    ]
    assert explanations.base_value(model) == 4


def test_unseen_star_levels_get_small_nonzero_probability(spark):
    df = spark.range(40).withColumns({"x": F.lit(1), "score": F.col("id") % 2 * 9.0})
    probabilities = StarChances.fit(df, ["x"], TINY_BOOSTING_PARAMS).predict(df).first()
    assert (
        probabilities.p_1 == probabilities.p_5 > 0.49 and 0 < probabilities.p_3 < 0.01
    )
    assert probabilities.likeliest_stars == 1
