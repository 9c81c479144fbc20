"""Impute missing feature values with column means."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.numeric import null_if_nan
from starcast.operators.tabulate import tabulate

logger = logging.getLogger(__name__)

FillValues = Mapping[str, float | None]


def compute_column_means(
    df: DataFrame,
    columns: Sequence[str],
    default: float | None = 0.0,
    copies: Column | int = 1,
) -> FillValues:
    """Compute the mean of each column, ignoring missing values and weighting rows by ``copies``.

    A column with no values gets ``default``, and a warning is logged unless the input is empty.
    """
    means = (_mean_or_default(name, None, copies) for name in columns)
    n_rows, *means = df.agg(F.sum(F.lit(copies)), *means).first()
    for name, mean in zip(columns, means):
        if n_rows and mean is None:
            warn_missing_feature(name, n_rows)
    return {
        name: default if mean is None else mean for name, mean in zip(columns, means)
    }


def warn_missing_feature(feature: str, n_rows: int) -> None:
    """Warn that a feature is missing in every row, which usually means a misnamed source field."""
    logger.warning(
        "feature %s is missing in all %d rows; is a field misnamed?", feature, n_rows
    )


def filled(name: str, fill_value: float | None) -> Column:
    """Cast a column to double and replace null and NaN with ``fill_value``."""
    return F.coalesce(_as_nullable_double(name), F.lit(fill_value))


def fill_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Cast each column in ``fill_values`` to double and replace null and NaN with its fill value."""
    return df.withColumns(
        {name: filled(name, value) for name, value in fill_values.items()}
    )


def fill_with_means(
    df: DataFrame, columns: Sequence[str], default: float | None = 0.0
) -> DataFrame:
    """Impute columns with their means over ``df`` itself, so frequent ids carry more weight."""
    return fill_missing(df, compute_column_means(df, columns, default))


def count_missing(columns: Sequence[str]) -> Column:
    """Count how many of the given columns are null or NaN in each row."""
    return sum(
        (_as_nullable_double(name).isNull().cast("int") for name in columns), F.lit(0)
    )


def missing_value_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(feature, n_rows, n_missing, fill_value)`` per column, computed in a single pass."""
    row_specs = [
        {
            "feature": name,
            "n_rows": F.count("*"),
            "n_missing": F.count_if(_as_nullable_double(name).isNull()),
            "fill_value": _mean_or_default(name, 0.0),
        }
        for name in columns
    ]
    return tabulate(df, row_specs)


def coverage_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(feature, n_rows, n_missing, mean_value, is_wholly_missing)`` for each column."""
    all_missing = F.col("n_missing") == F.col("n_rows")
    return missing_value_report(df, columns).select(
        "feature",
        "n_rows",
        "n_missing",
        F.when(~all_missing, F.col("fill_value")).alias("mean_value"),
        (all_missing & (F.col("n_rows") > 0)).alias("is_wholly_missing"),
    )


def _as_nullable_double(name: str) -> Column:
    return null_if_nan(F.col(name).cast("double"))


def _mean_or_default(
    name: str, default: float | None, copies: Column | int = 1
) -> Column:
    value = _as_nullable_double(name)
    weighted_mean = F.sum(value * copies) / F.sum(F.when(value.isNotNull(), copies))
    # Floating-point error can shift the mean of equal values, making a constant column vary.
    mean = F.when(F.min(value) == F.max(value), F.min(value)).otherwise(
        null_if_nan(weighted_mean)
    )
    return F.coalesce(mean, F.lit(default))
