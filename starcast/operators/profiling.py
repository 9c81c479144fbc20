"""Profile numeric columns: summary statistics, histograms, percentiles and correlations."""

from collections.abc import Mapping, Sequence
from itertools import compress, product

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.numeric import (
    clamp,
    round_for_comparison,
    null_if_nan,
    snap_to_zero,
)
from starcast.operators.tabulate import tabulate
from starcast.sources.scratch import materialize

# The relative rank error of an approximate percentile is about 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def summary_stats(df: DataFrame, series: Mapping[str, str]) -> DataFrame:
    """Return the count, mean, both standard deviations and range per ``{series name: column}``."""
    row_specs = [
        {
            "series": name,
            "n": F.count(column),
            "mean_value": F.avg(column),
            "std_pop": F.stddev_pop(column),
            "std_samp": F.stddev_samp(column),
            "min_value": F.min(column),
            "max_value": F.max(column),
        }
        for name, column in series.items()
    ]
    return tabulate(df, row_specs)


def histogram(df: DataFrame, column: str, n_bins: int = 10) -> DataFrame:
    """Return ``(bin, lo, hi, n)`` for equal-width bins from min to max; the last bin includes max.

    A constant column gets a range of width 1 around its value. An empty or all-null one gives no rows.
    """
    values_df = materialize(df.select(F.col(column).alias("value")).dropna(), "values")
    min_value, max_value = values_df.agg(F.min("value"), F.max("value")).first()
    margin = 0.5 if min_value == max_value else 0.0
    low = F.lit(min_value).cast("double") - margin
    high = F.lit(max_value).cast("double") + margin

    bin_index = F.floor(
        round_for_comparison(n_bins * (F.col("value") - low) / (high - low))
    )
    binned_df = values_df.select(F.least(bin_index, F.lit(n_bins - 1)).alias("bin"))
    edges = [snap_to_zero(low + i * (high - low) / n_bins) for i in range(n_bins + 1)]
    row_specs = [
        {
            "bin": b,
            "lo": edges[b],
            "hi": edges[b + 1],
            "n": F.count_if(F.col("bin") == b),
        }
        for b in range(n_bins)
    ]
    return tabulate(binned_df, row_specs).filter(F.col("lo").isNotNull())


def approx_percentiles(
    df: DataFrame, group_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of ``value`` as ``(group_col, percentile, n_rows, quantile_value)``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("value", probabilities, _PERCENTILE_ACCURACY)
    quantile_map = F.map_from_arrays(F.lit(list(percentiles)), "found")
    return (
        df.groupBy(group_col)
        .agg(F.count("*").alias("n_rows"), quantiles.alias("found"))
        .select(
            group_col,
            "n_rows",
            F.explode(quantile_map).alias("percentile", "quantile_value"),
        )
        .select(group_col, "percentile", "n_rows", "quantile_value")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(feature_a, feature_b, correlation)`` of non-null columns; null if either is constant."""
    is_varying = df.agg(*(F.min(name) < F.max(name) for name in columns)).first()
    varying_cols = list(compress(columns, is_varying))
    correlations = {}
    if varying_cols:
        vectors_df = VectorAssembler(
            inputCols=varying_cols, outputCol="vector"
        ).transform(df)
        matrix = Correlation.corr(vectors_df, "vector").first()[0].toArray()
        correlations = dict(
            zip(product(varying_cols, repeat=2), matrix.ravel().tolist())
        )

    rows = [
        (*col_pair, correlations.get(col_pair))
        for col_pair in product(columns, repeat=2)
    ]
    schema = "feature_a STRING, feature_b STRING, correlation DOUBLE"
    correlation = snap_to_zero(clamp(null_if_nan(F.col("correlation")), -1.0, 1.0))
    return df.sparkSession.createDataFrame(rows, schema).withColumn(
        "correlation", correlation
    )
