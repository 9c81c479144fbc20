"""Test gradient-boosted trees against brute force and MLlib, and under different partitioning."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from starcast.functions.numeric import rmse
from starcast.models import array_sums, boosting, training_blocks
from starcast.models.array_sums import sum_arrays
from starcast.models.boosting import (
    Candidate,
    compute_bin_edges,
    fit_candidates,
    fit_trees,
)
from starcast.models.profile_model import ProfileModel
from starcast.models.tree_growth import BoostingParams, GrowingModel
from starcast.models.trees import N_BINS, BinnedRows

FEATURES = ["smooth", "steps", "flag", "noise", "constant"]
OVERLAP_PARAMS = BoostingParams(
    n_trees=12, max_depth=3, learning_rate=0.2, overlap=True, l1=2.0
)
SEQUENTIAL_PARAMS = replace(
    OVERLAP_PARAMS, n_trees=5, overlap=False, feature_fraction=1.0
)


def make_examples(n_rows, seed):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {
            "smooth": rng.normal(size=n_rows),
            "steps": rng.integers(0, 5, n_rows).astype(float),
            "flag": rng.integers(0, 2, n_rows).astype(float),
            "noise": rng.lognormal(size=n_rows),
            "constant": 7.0,
            "fold": rng.integers(0, 3, n_rows),
        }
    )
    signal = 2.5 + 0.8 * pdf.smooth + 0.4 * pdf.steps * pdf.flag
    return pdf.assign(score=(signal + rng.normal(0, 0.5, n_rows)).round().clip(1, 5))


@pytest.fixture(scope="module")
def examples():
    return make_examples(24_000, seed=1)


@pytest.fixture(scope="module")
def rows(spark, examples):
    return spark.createDataFrame(examples)


@pytest.fixture(scope="module")
def model(rows):
    return fit_trees(rows, FEATURES, OVERLAP_PARAMS)


def bin_examples(model, examples):
    columns = [
        np.searchsorted(edges, examples[name])
        for name, edges in zip(FEATURES, model.edges)
    ]
    return BinnedRows(np.stack(columns))


def soft_threshold(total, penalty):
    return np.sign(total) * max(abs(total) - penalty, 0)


@pytest.mark.parametrize(
    "params", [OVERLAP_PARAMS, SEQUENTIAL_PARAMS], ids=["overlapped", "exact"]
)
def test_each_tree_fits_residuals_of_previous_trees(params, rows, examples):
    model = fit_trees(rows, FEATURES, params)
    residuals = examples.score.to_numpy() - examples.score.mean()
    assert len(model.trees) == params.n_trees
    for tree in model.trees:
        leaves = tree.leaves(bin_examples(model, examples))
        for leaf, value in enumerate(tree.leaf_values):
            leaf_residuals = residuals[leaves == leaf]
            step = soft_threshold(leaf_residuals.sum(), OVERLAP_PARAMS.l1) / (
                len(leaf_residuals) + OVERLAP_PARAMS.l2
            )
            assert value == pytest.approx(OVERLAP_PARAMS.learning_rate * step, abs=1e-6)
        residuals -= tree.values(leaves)
    error = rows.agg(rmse(model.prediction(), F.col("score"))).first()[0]
    assert error == pytest.approx(np.sqrt(np.mean(residuals**2)))


def test_split_gains_match_exhaustive_search(rows, examples):
    model = fit_trees(rows, FEATURES, SEQUENTIAL_PARAMS)
    binned = bin_examples(model, examples)
    bins, residuals = binned.bins, examples.score.to_numpy() - model.base

    def node_score(mask):
        total = soft_threshold(residuals[mask].sum(), SEQUENTIAL_PARAMS.l1)
        return total**2 / (mask.sum() + SEQUENTIAL_PARAMS.l2)

    def split_gain(mask, feature, threshold):
        right = mask & (bins[feature] > threshold)
        children = right, mask & ~right
        has_min_rows = (
            min(child.sum() for child in children) >= SEQUENTIAL_PARAMS.min_leaf_rows
        )
        return sum(map(node_score, children)) - node_score(mask) if has_min_rows else 0

    for tree in model.trees:
        node_masks, splits = [np.ones(len(examples), bool)], iter(
            zip(tree.features, tree.thresholds)
        )
        for _ in range(SEQUENTIAL_PARAMS.max_depth):
            right_masks = []
            for mask, (feature, threshold) in zip(node_masks, splits):
                best_gain = max(
                    split_gain(mask, f, t)
                    for f in range(len(bins))
                    for t in range(N_BINS)
                )
                assert split_gain(mask, feature, threshold) == pytest.approx(best_gain)
                right_masks.append(mask & (bins[feature] > threshold))
            node_masks = [
                mask & ~right for mask, right in zip(node_masks, right_masks)
            ] + right_masks
        residuals -= tree.values(tree.leaves(binned))


def test_overlapping_thirty_trees_stays_close_to_sequential_rmse(model, examples):
    holdout = make_examples(8000, seed=2)
    binned_train = bin_examples(model, examples[:8000])
    labels = examples.score.to_numpy()[:8000]
    binned_holdout = bin_examples(model, holdout)

    def holdout_rmse(params):
        booster = GrowingModel(params, len(FEATURES), labels.mean())
        residuals = labels.copy()
        errors = holdout.score.to_numpy() - booster.base
        while not booster.is_finished:
            booster.advance(iter(list(booster.measure(binned_train, residuals))))
            for tree in booster.hand_over():
                residuals -= tree.values(tree.leaves(binned_train))
                errors -= tree.values(tree.leaves(binned_holdout))
        return np.sqrt(np.mean(errors**2))

    hybrid_params = boosting.HYBRID_BOOSTING
    assert hybrid_params.trees_per_pass == 30
    assert holdout_rmse(hybrid_params) < 1.01 * holdout_rmse(
        replace(hybrid_params, overlap=False)
    )


def test_rewriting_labels_as_residuals_does_not_change_model(model, rows, monkeypatch):
    monkeypatch.setattr(boosting, "_SCORINGS_PER_REWRITE", 3)
    other = Candidate(FEATURES[1:], replace(OVERLAP_PARAMS, n_trees=2))
    assert (
        fit_candidates(rows, [other, Candidate(FEATURES, OVERLAP_PARAMS)])[1] == model
    )


def test_holdout_rmse_is_comparable_to_mllib(spark, rows):
    holdout = spark.createDataFrame(make_examples(8000, seed=2))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTRegressor(labelCol="score", maxIter=20, maxDepth=3, stepSize=0.2, seed=1)
    scored_df = gbt.fit(assembler.transform(rows)).transform(
        assembler.transform(holdout)
    )
    model = fit_trees(
        rows,
        FEATURES,
        replace(OVERLAP_PARAMS, n_trees=20, l1=0.0, feature_fraction=1.0),
    )
    predictions = model.prediction(), F.col("prediction")
    model_rmse, mllib_rmse = scored_df.agg(
        *(rmse(p, F.col("score")) for p in predictions)
    ).first()
    assert model_rmse < 1.03 * mllib_rmse


def test_model_does_not_depend_on_partitioning(model, rows):
    assert fit_trees(rows.repartition(5, "steps"), FEATURES, OVERLAP_PARAMS) == model


def test_joint_training_matches_individual_training(model, rows):
    shallow = Candidate(FEATURES[:2], replace(OVERLAP_PARAMS, n_trees=3, max_depth=1))
    more_trees = Candidate(FEATURES, replace(OVERLAP_PARAMS, n_trees=18))
    models = fit_candidates(
        rows, [shallow, Candidate(FEATURES, OVERLAP_PARAMS), more_trees]
    )
    assert models[0] == fit_trees(rows, shallow.features, shallow.params)
    assert models[1] == models[2].first(OVERLAP_PARAMS.n_trees) == model


def test_held_out_labels_do_not_leak_into_training(rows):
    candidates = [Candidate(FEATURES, replace(OVERLAP_PARAMS, n_trees=4), held_out=1)]
    corrupted_df = rows.withColumn(
        "score", F.when(F.col("fold") == 1, 99.0).otherwise(F.col("score"))
    )
    assert fit_candidates(corrupted_df, candidates) == fit_candidates(rows, candidates)


def test_large_l1_penalty_produces_constant_model(rows, examples):
    constant_model = fit_trees(
        rows, FEATURES, replace(OVERLAP_PARAMS, n_trees=4, l1=1e9)
    )
    (row,) = rows.select(constant_model.prediction()).distinct().collect()
    assert row[0] == pytest.approx(examples.score.mean())
    assert set(constant_model.importances().values()) == {0}


def test_informative_features_have_higher_importance(model):
    importances = model.importances()
    assert sum(importances.values()) == pytest.approx(1)
    assert (
        importances["smooth"]
        > importances["flag"]
        > importances["noise"]
        >= importances["constant"]
        == 0
    )


def test_bins_are_per_value_for_low_cardinality_and_equal_frequency_otherwise(
    rows, examples
):
    edges = compute_bin_edges(rows, FEATURES)
    assert (edges["constant"], edges["steps"]) == ([], [0.5, 1.5, 2.5, 3.5])
    bin_counts = np.bincount(np.searchsorted(edges["smooth"], examples.smooth))
    assert len(bin_counts) == N_BINS and bin_counts.max() < 1.2 * bin_counts.min()


def test_model_save_load_round_trip(spark, model, tmp_path):
    fitted = ProfileModel(model, dict.fromkeys(FEATURES, 0.1))
    fitted.save(spark, f"{tmp_path}/model")
    assert ProfileModel.load(spark, f"{tmp_path}/model") == fitted


def test_rejects_empty_training_data(rows):
    with pytest.raises(ValueError, match="without training rows"):
        fit_trees(rows.limit(0), FEATURES, OVERLAP_PARAMS)


@pytest.mark.parametrize(
    "field",
    [
        {"n_trees": 0},
        {"max_depth": 9},
        {"learning_rate": 1.5},
        {"overlap": True, "trees_per_grid": 5},
    ],
)
def test_rejects_invalid_params(field):
    with pytest.raises(ValueError):
        BoostingParams(**field)


@pytest.mark.parametrize("n_partitions", [3, 20, 40])
def test_array_sums_are_correct_after_task_retries(spark, monkeypatch, n_partitions):
    monkeypatch.setattr(array_sums, "_MERGE_FAN_IN", 2)

    def compute_partial_sums(batch):
        yield np.bincount(batch["id"].to_numpy() % 4, minlength=4)
        if (
            TaskContext.get().partitionId() == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("made-up loss of an executor")
        yield np.array([len(batch)])

    sums = sum_arrays(
        spark.range(0, 200_000, 1, n_partitions), n_partitions, compute_partial_sums
    )
    assert [total.tolist() for total in sums] == [[50_000] * 4, [200_000]]


def test_training_passes_read_few_blocks_of_preaggregated_rows(
    rows, examples, monkeypatch
):
    pass_inputs = []

    def spy_sum_arrays(blocks, n_partitions, measure):
        pass_inputs.append(blocks.toArrow())
        return sum_arrays(blocks, n_partitions, measure)

    monkeypatch.setattr(boosting, "sum_arrays", spy_sum_arrays)
    stump = replace(SEQUENTIAL_PARAMS, n_trees=1, max_depth=1)
    fit_candidates(
        rows, [Candidate(["steps", "flag"], stump, 1), Candidate(FEATURES, stump)]
    )
    (table,) = pass_inputs
    assert len(table) <= 3
    narrow_blocks, wide_blocks = zip(*training_blocks.unpack_blocks(table))
    assert sum(len(counts) for _, counts, _ in narrow_blocks) <= 12
    assert (
        sum(counts.sum() for _, counts, _ in narrow_blocks)
        == (examples.fold != 1).sum()
    )
    assert sum(labels.sum() for _, _, labels in wide_blocks) == examples.score.sum()


@pytest.mark.parametrize(
    "params",
    [OVERLAP_PARAMS, SEQUENTIAL_PARAMS, replace(SEQUENTIAL_PARAMS, trees_per_grid=2)],
)
def test_preaggregated_rows_produce_same_trees_as_raw_rows(params):
    rng = np.random.default_rng(0)
    bins = rng.integers(-1, 6, (3, 20_000))
    labels = rng.integers(1, 6, 20_000).astype(float)
    unique_bins, inverse, counts = np.unique(
        bins, axis=1, return_inverse=True, return_counts=True
    )

    def train(*blocks):
        model = boosting.init_model(params, [6] * 3, labels.mean())
        while not model.is_finished:
            model.advance(
                iter(array_sums.add_up(model.measure(*block) for block in blocks))
            )
        return model.finished

    aggregated_block = BinnedRows(unique_bins, counts), np.bincount(inverse, labels)
    empty_block = BinnedRows(bins[:, :0]), labels[:0]
    assert train(aggregated_block, empty_block) == train((BinnedRows(bins), labels))


def test_rejects_null_labels(rows):
    with pytest.raises(ValueError, match="null labels"):
        fit_trees(
            rows.withColumn("score", F.nullif("score", F.lit(1.0))),
            FEATURES,
            OVERLAP_PARAMS,
        )
