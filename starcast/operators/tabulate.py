"""Helpers for building small reports with a fixed set of rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tabulate(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column | str | float]]
) -> DataFrame:
    """Compute one output row per mapping of labels and aggregates, in a single pass over ``df``.

    Unlike a grouped aggregation, this emits a row even when no input rows contribute to it.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    return df.agg(F.array(*structs).alias("lines")).select(F.inline("lines"))


def mark_best(report_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``is_best`` to a parameter search report, flagging rows with the minimum ``order_by``."""
    sort_key = F.struct(*order_by)
    aggregated_df = report_df.agg(
        F.collect_list(F.struct("*")).alias("lines"), F.min(sort_key).alias("best")
    )
    exploded_df = aggregated_df.select(F.inline("lines"), "best")
    return exploded_df.select(
        *report_df.columns, (sort_key == F.col("best")).alias("is_best")
    )


def union_with_label(
    label_col: str, tables: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union tables with the same columns, prepending each table's name as ``label_col``."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
