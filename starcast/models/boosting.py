"""Gradient-boosted regression trees, trained with aggregation passes over the full dataset.

MLlib's ``GBTRegressor`` does not regularise leaf values and fits one model at a time. Here each
pass aggregates histograms for all candidate models, so a cross-validated search needs no more
passes than a single model: one per tree and level. For models with hundreds of trees,
``BoostingParams.overlap`` reduces that from 3,000 passes to 25 at the cost of approximate splits,
while ``trees_per_grid`` reduces it to about 100 and keeps the trees strictly sequential.

A pass depends only on the cached row blocks and the latest trees, so lost partitions can be
recomputed. Finished trees are periodically subtracted from the labels in a copy of the blocks so
that later passes do not have to score them. Only histograms are collected to the driver, and their
size depends on the hyperparameters rather than the row count.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.numeric import null_if_nan
from starcast.models.array_sums import add_up, sum_arrays
from starcast.models.sequential_growth import init_model
from starcast.models.training_blocks import (
    FOLD,
    TrainingView,
    pack_blocks,
    subtract_trees,
    unpack_blocks,
)
from starcast.models.tree_growth import BoostingParams, GrowingModel
from starcast.models.trees import N_BINS, BinnedRows, Tree, TreeEnsemble
from starcast.settings import loop_partitions

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LABEL = "score"

# Hyperparameters for the prediction models.
HYBRID_BOOSTING = BoostingParams(n_trees=600, overlap=True)
STANDALONE_BOOSTING = BoostingParams(n_trees=500, overlap=True)

# Strictly sequential variant of the main model, so each tree can be audited against the data.
SEQUENTIAL_BOOSTING = BoostingParams(n_trees=600, trees_per_grid=5)

# A small, exact model for searches and diagnostics, where the fitted model itself is the output.
EXACT_BOOSTING = BoostingParams(n_trees=40, learning_rate=0.2)

# Approximate fixed cost of rewriting the blocks, in tree scorings, excluding the subtracted trees.
_SCORINGS_PER_REWRITE = 25


@dataclass(frozen=True)
class Candidate:
    """A model to fit to ``label``, excluding rows whose ``fold`` equals ``held_out``."""

    features: Sequence[str]
    params: BoostingParams
    held_out: int | None = None
    label: str = LABEL


def fit_trees(
    df: DataFrame, features: Sequence[str], params: BoostingParams
) -> TreeEnsemble:
    """Fit one model to the ``score`` column. Splits learn a default direction for null and NaN."""
    return fit_candidates(df, [Candidate(features, params)])[0]


def fit_candidates(
    df: DataFrame, candidates: Sequence[Candidate]
) -> list[TreeEnsemble]:
    """Fit several models in shared passes, with the same results as fitting each separately."""
    if all(candidate.held_out is None for candidate in candidates):
        df = df.withColumn(FOLD, F.lit(0))
    labels = sorted({candidate.label for candidate in candidates})
    label_sums = (F.sum(label).alias(label) for label in labels)
    n_unlabelled = sum(F.count_if(F.isnull(label)) for label in labels).alias(
        "n_unlabelled"
    )
    fold_stats = (
        df.groupBy(FOLD)
        .agg(F.count("*").alias("n"), n_unlabelled, *label_sums)
        .collect()
    )
    if any(fold.n_unlabelled for fold in fold_stats):
        raise ValueError("cannot fit trees to null labels")
    features = sorted({name for candidate in candidates for name in candidate.features})
    edges = compute_bin_edges(df, features)

    models = []
    for candidate in candidates:
        train_folds = [fold for fold in fold_stats if fold[FOLD] != candidate.held_out]
        if not train_folds:
            raise ValueError("cannot fit trees without training rows")
        mean = sum(fold[candidate.label] for fold in train_folds) / sum(
            fold.n for fold in train_folds
        )
        n_bins = [len(edges[name]) + 1 for name in candidate.features]
        models.append(init_model(candidate.params, n_bins, mean))

    n_partitions = loop_partitions(df.sparkSession, sum(fold.n for fold in fold_stats))
    views = [TrainingView(tuple(c.features), c.held_out, c.label) for c in candidates]
    blocks_df = pack_blocks(
        df, views, edges, n_partitions, _compute_feature_r2(df, features, labels[0])
    )
    trees_by_model = _grow(blocks_df, n_partitions, models)
    return [
        TreeEnsemble(
            list(c.features), [edges[name] for name in c.features], model.base, trees
        )
        for c, model, trees in zip(candidates, models, trees_by_model)
    ]


def compute_bin_edges(df: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    """Compute up to ``N_BINS`` quantile bins per feature, returning all but the last upper edge.

    Values are counted exactly in log-scale buckets a few tenths of a percent wide. The bucket count
    is bounded by the range of a double, and unlike a quantile sketch the result is independent of
    row order. Each edge is the midpoint of two adjacent values, so rounding cannot move a row into
    another bin. Missing values are ignored.
    """
    values_df = df.select(
        F.posexplode(F.array(*(F.col(name).cast("double") for name in features))).alias(
            "f", "x"
        )
    )
    buckets = (
        values_df.dropna()
        .groupBy("f", F.signum("x"), F.ceil(F.log2(F.abs("x")) * 256))
        .agg(
            F.min("x").alias("bottom"), F.max("x").alias("top"), F.count("*").alias("n")
        )
        .select("f", "bottom", "top", "n")
        .toArrow()
        .to_pandas()
    )
    edges = {name: [] for name in features}
    for index, feature_buckets in buckets.sort_values("top").groupby("f"):
        ranks = feature_buckets["n"].cumsum().to_numpy()
        bin_ends = np.arange(len(feature_buckets))
        if len(bin_ends) > N_BINS:
            quantile_ranks = ranks[-1] * np.arange(1, N_BINS + 1) // N_BINS
            bin_ends = np.unique(np.searchsorted(ranks, quantile_ranks))
        lower = feature_buckets["top"]
        upper = feature_buckets["bottom"].shift(-1)
        midpoints = lower / 2 + upper / 2
        edges[features[index]] = (
            midpoints.where(midpoints < upper, lower).iloc[bin_ends[:-1]].tolist()
        )
    return edges


def _compute_feature_r2(
    df: DataFrame, features: Sequence[str], label: str
) -> dict[str, float]:
    """Return the R-squared of a univariate linear regression of the label on each feature."""
    feature_cols = (null_if_nan(F.col(name).cast("double")) for name in features)
    r2_cols = (
        null_if_nan(F.regr_r2(F.col(label).cast("double"), x)) for x in feature_cols
    )
    return dict(zip(features, df.agg(*map(F.zeroifnull, r2_cols)).first()))


def _grow(
    blocks_df: DataFrame, n_partitions: int, models: list[GrowingModel]
) -> list[list[Tree]]:
    """Run training passes until all models are finished, and return each model's trees."""
    applied_trees: list[list[Tree]] = [[] for _ in models]
    current_df, n_scorings = blocks_df.persist(), 0
    try:
        while active_models := {
            index: m for index, m in enumerate(models) if not m.is_finished
        }:
            n_scorings += max(len(model.finished) for model in active_models.values())
            if n_scorings > _SCORINGS_PER_REWRITE + max(map(len, applied_trees)):
                applied_trees = [
                    trees + model.hand_over()
                    for trees, model in zip(applied_trees, models)
                ]
                if current_df is not blocks_df:
                    current_df.unpersist()
                # Rebuild from the original blocks to keep the lineage short without checkpointing.
                current_df, n_scorings = (
                    subtract_trees(blocks_df, applied_trees).persist(),
                    0,
                )
            _run_pass(current_df, n_partitions, active_models)
    finally:
        current_df.unpersist()
        blocks_df.unpersist()
    return [trees + model.finished for trees, model in zip(applied_trees, models)]


def _run_pass(
    blocks_df: DataFrame, n_partitions: int, models: dict[int, GrowingModel]
) -> None:
    def aggregate_block(block: list[tuple[np.ndarray, ...]]) -> Iterator[np.ndarray]:
        # Models with the same training rows share one BinnedRows, including its cached splits.
        rows_cache: dict[int, BinnedRows] = {}
        for index, model in models.items():
            bins, counts, labels = block[index]
            if id(bins) not in rows_cache:
                rows_cache[id(bins)] = BinnedRows(bins, counts)
            yield from model.measure(rows_cache[id(bins)], labels)

    def aggregate_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        return add_up(map(aggregate_block, unpack_blocks(batch)))

    totals = iter(sum_arrays(blocks_df, n_partitions, aggregate_batch))
    for model in models.values():
        model.advance(totals)
