"""Evaluate predictions against ground-truth ratings.

Reports take a *labelled* DataFrame: predictions with a ``truth`` column that is null where no label
is known. Labels are joined by id, never by row position, and duplicate requests are each counted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.columns import PAIR_KEY
from starcast.functions.numeric import round_for_comparison, rmse, snap_to_zero
from starcast.operators.item_cf import BRANCHES
from starcast.operators.profiling import approx_percentiles
from starcast.operators.skew import look_up
from starcast.operators.tabulate import tabulate

# Error histogram buckets: [0, 1), [1, 2), [2, 3), [3, 4) and [4, inf).
ERROR_BUCKETS = range(5)


def with_ground_truth(df: DataFrame, truth_df: DataFrame) -> DataFrame:
    """Add the ``truth`` column from ``truth_df``, which must have one row per pair."""
    return look_up(df, (PAIR_KEY, truth_df.select(*PAIR_KEY, "truth")))


def filter_labelled(labelled_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``truth``."""
    return labelled_df.filter(F.col("truth").isNotNull())


def with_errors(labelled_df: DataFrame) -> DataFrame:
    """Return the rows that have a label, adding ``residual`` and its square, ``sq_error``."""
    residual = snap_to_zero(_residual())
    return filter_labelled(labelled_df).withColumns(
        {"residual": residual, "sq_error": residual * residual}
    )


def accuracy_report(labelled_df: DataFrame) -> DataFrame:
    """Return one row: RMSE, squared-error histogram, and mean and stddev of predictions and labels."""
    scored_prediction = F.when(F.col("truth").isNotNull(), F.col("prediction"))
    bucket_counts = (
        F.count_if(F.col("squared") == bucket).alias(f"n_{bucket}")
        for bucket in ERROR_BUCKETS
    )
    return _with_error_buckets(labelled_df).agg(
        F.count("truth").alias("n_scored"),
        F.count_if(F.col("truth").isNull()).alias("n_unlabelled"),
        _rmse_of(F.col("prediction")).alias("rmse"),
        *bucket_counts,
        F.avg(scored_prediction).alias("predicted_mean"),
        F.stddev_samp(scored_prediction).alias("predicted_std"),
        F.avg("truth").alias("actual_mean"),
        F.stddev_samp("truth").alias("actual_std"),
    )


def error_distribution(labelled_df: DataFrame) -> DataFrame:
    """Return ``(measure, bucket, n)`` for squared and absolute errors, with 0 for empty buckets."""
    row_specs = [
        {
            "measure": measure,
            "bucket": bucket,
            "n": F.count_if(F.col(measure) == bucket),
        }
        for measure in ("squared", "absolute")
        for bucket in ERROR_BUCKETS
    ]
    return tabulate(_with_error_buckets(labelled_df), row_specs)


def rmse_by_branch(labelled_df: DataFrame) -> DataFrame:
    """Return ``(branch, n_requests, n_scored, rmse)`` for each item-CF branch and for ``all``."""
    branch_conditions = {branch: F.col("branch") == branch for branch in BRANCHES} | {
        "all": F.lit(True)
    }
    row_specs = [
        {
            "branch": branch,
            "n_requests": F.count_if(condition),
            "n_scored": F.count(F.when(condition, F.col("truth"))),
            "rmse": _rmse_of(F.when(condition, F.col("prediction"))),
        }
        for branch, condition in branch_conditions.items()
    ]
    return tabulate(labelled_df, row_specs)


def error_by_truth(labelled_df: DataFrame) -> DataFrame:
    """Return ``(truth, n, mean_prediction, rmse, n_within_one)`` for each true rating."""
    return (
        filter_labelled(labelled_df)
        .groupBy("truth")
        .agg(
            F.count("*").alias("n"),
            F.avg("prediction").alias("mean_prediction"),
            snap_to_zero(_rmse_of(F.col("prediction"))).alias("rmse"),
            F.count_if(round_for_comparison(F.abs(_residual())) < 1).alias(
                "n_within_one"
            ),
        )
    )


def error_percentiles(
    labelled_df: DataFrame, group_col: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate error percentiles as ``(group_col, percentile, n_scored, abs_error)``."""
    errors = filter_labelled(labelled_df).select(
        group_col, round_for_comparison(F.abs(_residual())).alias("value")
    )
    report = approx_percentiles(errors, group_col, percentiles)
    return report.toDF(group_col, "percentile", "n_scored", "abs_error")


def compare_predictors(
    labelled_df: DataFrame,
    predictors: Mapping[str | int, Column],
    name_col: str = "predictor",
) -> DataFrame:
    """Return ``(name_col, n_scored, rmse)`` for each predictor, computed in a single pass."""
    column_names = {
        name: f"prediction_{index}" for index, name in enumerate(predictors)
    }
    predictions = filter_labelled(labelled_df).withColumns(
        {column_names[name]: expr for name, expr in predictors.items()}
    )
    row_specs = [
        {name_col: name, "n_scored": F.count("truth"), "rmse": _rmse_of(F.col(column))}
        for name, column in column_names.items()
    ]
    return tabulate(predictions, row_specs)


def _residual() -> Column:
    return F.col("prediction") - F.col("truth")


def _rmse_of(prediction: Column) -> Column:
    return rmse(prediction, F.col("truth"))


def _with_error_buckets(labelled_df: DataFrame) -> DataFrame:
    def bucketize(error: Column) -> Column:
        return F.when(error >= ERROR_BUCKETS[-1], ERROR_BUCKETS[-1]).otherwise(
            F.floor(round_for_comparison(error))
        )

    errors = {"squared": _residual() * _residual(), "absolute": F.abs(_residual())}
    return labelled_df.withColumns(
        {measure: bucketize(error) for measure, error in errors.items()}
    )
