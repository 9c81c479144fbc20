"""Ranking and running-total operators that avoid shuffling a large group to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.settings import hot_key_min_rows
from starcast.sources.scratch import materialize


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first k rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task sends at most k rows per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_cols`` values."""
    return top_k(df, key_cols, [F.desc(name) for name in order_cols], 1, "_rank").drop(
        "_rank"
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    terms: Mapping[str, Column],
) -> DataFrame:
    """Add the cumulative sum of each non-null term within its group, including the current row.

    Rows are range-partitioned evenly, regardless of group size. Each partition is summed separately,
    and a group that spans several partitions is offset by its totals from the preceding ones.
    """
    partition_cols = [*group_cols, "_range"]
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    )

    # This window holds one row per range, so its size is bounded by the number of partitions.
    preceding_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = {
        f"_carry_{name}": F.sum(name).over(preceding_window) for name in terms
    }
    offsets_df = (
        partitioned_df.groupBy(partition_cols)
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .withColumns(offset_cols)
        .select(*partition_cols, *offset_cols)
        .dropna(how="all", subset=list(offset_cols))
    )

    return (
        windowed_running_totals(partitioned_df, partition_cols, order_cols, terms)
        .join(offsets_df, partition_cols, "left")
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"_carry_{name}") for name in terms}
        )
        .select(*df.columns, *terms)
    )


def running_totals_by_group_size(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    terms: Mapping[str, Column],
    size_col: str,
) -> DataFrame:
    """Compute ``running_totals``, range-partitioning only the groups with a large ``size_col``."""
    df = materialize(df, "groups")
    is_large = F.col(size_col) > hot_key_min_rows(df.sparkSession)
    small_df = windowed_running_totals(
        df.filter(~is_large), group_cols, order_cols, terms
    )
    large_df = df.filter(is_large)
    return (
        small_df
        if large_df.isEmpty()
        else small_df.union(running_totals(large_df, group_cols, order_cols, terms))
    )


def windowed_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    terms: Mapping[str, Column],
) -> DataFrame:
    """Compute ``running_totals`` with a single window. Each group must fit in one task."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(term).over(window) for name, term in terms.items()}
    )
