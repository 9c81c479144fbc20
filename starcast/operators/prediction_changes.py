"""Detect predictions that changed between two runs of a predictor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.columns import PAIR_KEY
from starcast.functions.numeric import EPSILON


def compare_predictions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each request's ``prediction`` and ``branch`` in both runs, with an ``is_changed`` flag.

    The flag is set if the branches differ, only one run has a prediction, or the predictions differ
    by more than the floating-point tolerance. Requests are joined on their unique ``line_no``.
    """
    old_value = F.col("old_prediction")
    new_value = F.col("prediction")
    values_differ = F.coalesce(
        F.abs(new_value - old_value) > EPSILON, old_value.isNull() != new_value.isNull()
    )
    is_changed = values_differ | (F.col("old_branch") != F.col("branch"))
    old_df = old_df.withColumnsRenamed(
        {"prediction": "old_prediction", "branch": "old_branch"}
    )
    return (
        old_df.select("line_no", *PAIR_KEY, old_value, "old_branch")
        .join(new_df.select("line_no", new_value, "branch"), "line_no")
        .withColumn("is_changed", is_changed)
    )
