"""Skew-resistant joins for tables dominated by a single user, business or pair.

Adaptive query execution cannot split a skewed join whose other side ends in an aggregate, which is
the common case here. These joins count key frequencies first and salt the hot keys. Broadcast
decisions are left to Spark's size estimate, unless row replication would invalidate it.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starcast.settings import (
    hot_key_min_rows,
    loop_partitions,
    shuffle_partitions,
    tile_size,
)
from starcast.sources.scratch import materialize

Key = str | Sequence[str]

# A key value is hot when its row count exceeds one slice: a quarter of an average partition.
_SLICES_PER_PARTITION = 4

# Salts hash to arbitrary partitions, so the load only balances if each partition gets many.
_SALTS_PER_SLICE = 4

# Maximum number of rows that salting may add to a table before broadcasting it is disabled.
_MAX_BROADCAST_COPIES = 100_000


class _HotValues(NamedTuple):
    columns: tuple[str, ...]
    digests: tuple[int, ...]


@dataclass(frozen=True)
class JoinKey:
    """Join columns, their hot values in a given table, and the number of salts to use.

    A key planned on one table can be reused for tables derived from it. Salting only redistributes
    rows across tasks, so the join result does not depend on which values are treated as hot.
    """

    parts: tuple[_HotValues, ...]
    salts: int

    @property
    def columns(self) -> list[str]:
        return [name for part in self.parts for name in part.columns]

    def renamed(self, column: str) -> "JoinKey":
        """Return a copy of this single-column key with a different column name."""
        (part,) = self.parts
        return replace(self, parts=(part._replace(columns=(column,)),))

    def __add__(self, other: "JoinKey") -> "JoinKey":
        """Return the composite key, which can be hot only where both components are hot."""
        return JoinKey(self.parts + other.parts, min(self.salts, other.salts))

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df``, which may be skewed on this key, to a table with few rows per key."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a salted join cannot be a {how} join")
        df, lookup_df, salt_cols = self.spread(df, lookup_df, "_salt")
        if (
            self.salts * math.prod(len(part.digests) for part in self.parts)
            > _MAX_BROADCAST_COPIES
        ):
            lookup_df = _force_shuffle_join(lookup_df)
        return df.join(lookup_df, self.columns + salt_cols, how).drop(*salt_cols)

    @contextmanager
    def kept_together(
        self, df: DataFrame
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Cache ``df`` partitioned by this key and yield a left join that does not reshuffle it."""
        salted_df, _, salt_cols = self.spread(df, df, "_salt")
        join_cols = self.columns + salt_cols
        n_partitions = loop_partitions(df.sparkSession, df.count())
        cached_df = (
            salted_df.repartition(n_partitions, *join_cols)
            .sortWithinPartitions(join_cols)
            .persist()
        )

        def left_join(lookup_df: DataFrame) -> DataFrame:
            # If the lookup table had more partitions, Spark would reshuffle the cached side to match.
            lookup_df = self.spread(df, lookup_df, "_salt")[1].repartition(
                n_partitions, *join_cols
            )
            lookup_df = _force_shuffle_join(lookup_df) if salt_cols else lookup_df
            return cached_df.join(lookup_df, join_cols, "left").drop(*salt_cols)

        try:
            yield left_join
        finally:
            cached_df.unpersist()

    def is_hot(self) -> Column:
        """Return a boolean column that is true for rows with a hot key value."""
        is_hot = F.lit(self.salts > 1)
        for part in self.parts:
            is_hot &= F.xxhash64(*part.columns).isin(*part.digests)
        return is_hot

    def spread(
        self, skewed_df: DataFrame, replicated_df: DataFrame, salt_col: str
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt the hot rows of one side and replicate those of the other side once per salt."""
        if self.salts == 1:
            return skewed_df, replicated_df, []
        is_hot = self.is_hot()
        # IDs and counts are deterministic across task retries; floating-point sums may not be.
        deterministic_cols = [
            name for name, dtype in skewed_df.dtypes if dtype in ("string", "bigint")
        ]
        row_salt = F.when(
            is_hot, _hash_bucket(deterministic_cols, F.lit(self.salts))
        ).otherwise(0)
        max_salt = F.when(is_hot, self.salts - 1).otherwise(0)
        return (
            skewed_df.withColumn(salt_col, row_salt),
            replicated_df.withColumn(
                salt_col, F.explode(F.sequence(F.lit(0), max_salt))
            ),
            [salt_col],
        )


@dataclass(frozen=True)
class ManyToManyKey:
    """Join key for a many-to-many join.

    A value is considered hot based on its output row count, which can be huge even if neither input
    is skewed on it. For each hot value, the larger side is salted and the smaller side replicated.
    """

    larger_left: JoinKey
    larger_right: JoinKey

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Inner-join the two sides, salting hot keys."""
        left, right, left_salt_cols = self.larger_left.spread(left, right, "_left_salt")
        right, left, right_salt_cols = self.larger_right.spread(
            right, left, "_right_salt"
        )
        salt_cols = left_salt_cols + right_salt_cols
        right = _force_shuffle_join(right) if salt_cols else right
        return left.join(right, self.larger_left.columns + salt_cols).drop(*salt_cols)


def plan_join_keys(df: DataFrame, *keys: Key) -> list[JoinKey]:
    """Detect the hot values of several join keys in a single pass over ``df``."""
    spark = df.sparkSession
    key_columns = [_key_columns(key) for key in keys]

    # The trailing constant provides the total row count. Each key has fewer hot values than there
    # are slices, so the most frequent values collected here include all of them.
    digests = [F.xxhash64(*columns) for columns in key_columns] + [
        F.lit(0).cast("long")
    ]
    top_values = (
        df.select(F.posexplode(F.array(*digests)).alias("key", "digest"))
        .groupBy("key", "digest")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > hot_key_min_rows(spark))
        .orderBy(F.desc("n"))
        .take(_n_slices(spark) * len(keys) + 1)
    )
    threshold = _hot_key_threshold(spark, top_values[0].n if top_values else 0)
    return [
        _build_join_key(
            columns,
            [v for v in top_values if v.key == index and v.n > threshold],
            threshold,
        )
        for index, columns in enumerate(key_columns)
    ]


def counted_join_key(counts: DataFrame, key: str, count: str, n_rows: int) -> JoinKey:
    """Build the join key for a table of ``n_rows`` rows from precomputed per-value counts."""
    threshold = _hot_key_threshold(counts.sparkSession, n_rows)
    digest_counts = counts.select(
        F.xxhash64(key).alias("digest"), F.col(count).alias("n")
    )
    return _build_join_key(
        (key,), digest_counts.filter(F.col("n") > threshold).collect(), threshold
    )


def plan_many_to_many_join(
    left: DataFrame, key: Key, match_count_col: str
) -> ManyToManyKey:
    """Plan a many-to-many join from each left row's precomputed count of matching right rows."""
    spark = left.sparkSession
    columns = _key_columns(key)
    left_is_larger = F.count("*") >= F.max(match_count_col)
    top_values = (
        left.groupBy(F.xxhash64(*columns).alias("digest"))
        .agg(F.sum(match_count_col).alias("n"), left_is_larger.alias("left_is_larger"))
        .filter(F.col("n") > hot_key_min_rows(spark))
        .orderBy(F.desc("n"))
        .take(_n_slices(spark))
    )
    threshold = _hot_key_threshold(
        spark, left.agg(F.sum(match_count_col)).first()[0] if top_values else 0
    )
    hot_values = [value for value in top_values if value.n > threshold]
    return ManyToManyKey(
        _build_join_key(
            columns, [value for value in hot_values if value.left_is_larger], threshold
        ),
        _build_join_key(
            columns,
            [value for value in hot_values if not value.left_is_larger],
            threshold,
        ),
    )


def look_up(df: DataFrame, *lookups: tuple[Key, DataFrame]) -> DataFrame:
    """Left-join ``df`` to each ``(key, table)`` lookup, keeping the columns of ``df`` first."""
    joined_df = df
    for key, (_, lookup_df) in zip(
        plan_join_keys(df, *(key for key, _ in lookups)), lookups
    ):
        joined_df = key.join(
            joined_df, prefilter_lookup_table(lookup_df, df, key.columns)
        )
    return joined_df.select(
        *df.columns, *(c for c in joined_df.columns if c not in df.columns)
    )


def prefilter_lookup_table(lookup_df: DataFrame, df: DataFrame, key: Key) -> DataFrame:
    """Filter a large lookup table to the keys in ``df`` if those are small enough to broadcast.

    The result of the subsequent join is unchanged. Spark cannot broadcast the preserved side of an
    outer join, so even a small batch would shuffle the entire lookup table. A semi-join can
    broadcast the batch, provided it is under the broadcast threshold.
    """
    columns = list(_key_columns(key))
    keys_df = df.select(columns)
    if is_broadcastable(lookup_df) or not is_broadcastable(keys_df):
        return lookup_df
    return lookup_df.join(keys_df, columns, "left_semi").select(lookup_df.columns)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def tiled_self_join(
    members: DataFrame, group: str, member: str, size: Column, wanted: str | None = None
) -> DataFrame:
    """Self-join each group into pairs of structs ``a`` and ``b``, where ``a.member <= b.member``.

    A group of ``size`` members is split into blocks of roughly the tile size, and each pair of
    blocks (a tile) gets its own join key. A task therefore holds at most two blocks of a group at
    a time. A null size means the group fits in a single block.

    If ``wanted`` names a boolean column, one side of the join is filtered on it, so every pair
    contains at least one flagged member.
    """
    tile_key = [group, "_low", "_high"]

    def partition_by_tile(df: DataFrame) -> DataFrame:
        # The join output is far larger than its input, so partitions must not be coalesced by size.
        n_partitions = shuffle_partitions(df.sparkSession)
        return _replicate_to_tiles(df, member, size).repartition(
            n_partitions, *tile_key
        )

    belongs_to_tile = (F.col("a._block") != F.col("b._block")) | (
        F.col("_low") == F.col("_high")
    )
    is_ordered = F.col(f"a.{member}") <= F.col(f"b.{member}")
    left = right = partition_by_tile(members)
    is_canonical_pair, is_swapped = is_ordered, F.lit(False)
    if wanted:
        left = partition_by_tile(members.filter(wanted))
        is_canonical_pair, is_swapped = is_ordered | ~F.col(f"b.{wanted}"), ~is_ordered

    def build_member_struct(side: str, other_side: str) -> Column:
        def select_field(name: str) -> Column:
            return F.when(is_swapped, F.col(f"{other_side}.{name}")).otherwise(
                F.col(f"{side}.{name}")
            )

        field_names = members.drop(group).columns
        return F.struct(
            *(select_field(name).alias(name) for name in field_names)
        ).alias(side)

    pairs_df = left.alias("a").join(_force_shuffle_join(right.alias("b")), tile_key)
    pairs_df = pairs_df.filter(belongs_to_tile & is_canonical_pair)
    return pairs_df.select(
        group, build_member_struct("a", "b"), build_member_struct("b", "a")
    )


def with_later_members(
    members: DataFrame, group: str, member: str, size: str, n_partitions: int
) -> DataFrame:
    """Add ``later``, a non-empty struct array of the group members that sort after each member.

    Groups are tiled as in ``tiled_self_join``, so a member of a large group gets one array per
    block. The tiles are materialized, so rereading the result requires no shuffle.
    """
    tile_key = [group, "_low", "_high"]
    fields = [member, *members.drop(group, member, size).columns]
    tiles_df = (
        _replicate_to_tiles(members.dropna(subset=group), member, F.col(size))
        .repartition(n_partitions, *tile_key)
        .groupBy(tile_key)
        .agg(F.sort_array(F.collect_list(F.struct(*fields, "_block"))).alias("_all"))
    )
    exploded_df = materialize(tiles_df, "tiles").select(
        "*", F.posexplode("_all").alias("_place", "_own")
    )
    successors = F.slice("_all", F.col("_place") + 2, F.size("_all"))
    cross_block_successors = F.filter(
        successors, lambda other: other["_block"] != F.col("_own._block")
    )
    is_diagonal = F.col("_low") == F.col("_high")
    member_cols = [f"_own.{name}" for name in fields]
    same_block_df = exploded_df.filter(is_diagonal).select(
        group, *member_cols, successors.alias("later")
    )
    cross_block_df = exploded_df.filter(~is_diagonal).select(
        group, *member_cols, cross_block_successors.alias("later")
    )
    return same_block_df.union(cross_block_df).filter(F.size("later") > 0)


def _replicate_to_tiles(members: DataFrame, member: str, size: Column) -> DataFrame:
    """Assign each member a ``_block`` and replicate it to that block's ``(_low, _high)`` tiles."""
    n_blocks = F.coalesce(
        F.ceil(size / tile_size(members.sparkSession)).cast("int"), F.lit(1)
    )
    block = F.col("_block")
    partner_block = F.col("_partner")
    return (
        members.withColumn("_block", _hash_bucket([member], n_blocks))
        .withColumn("_partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {
                "_low": F.least(block, partner_block),
                "_high": F.greatest(block, partner_block),
            }
        )
    )


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force a sort-merge join, since Spark's size estimates ignore rows added by ``explode``."""
    return df.hint("merge")


def _key_columns(key: Key) -> tuple[str, ...]:
    return (key,) if isinstance(key, str) else tuple(key)


def _n_slices(spark: SparkSession) -> int:
    return _SLICES_PER_PARTITION * shuffle_partitions(spark)


def _hot_key_threshold(spark: SparkSession, n_rows: float) -> int:
    """Return the row count above which a key value is considered hot."""
    return max(hot_key_min_rows(spark), math.ceil(n_rows / _n_slices(spark)))


def _build_join_key(
    columns: tuple[str, ...], hot_values: list[Row], threshold: int
) -> JoinKey:
    n_salts = max(
        (math.ceil(_SALTS_PER_SLICE * value.n / threshold) for value in hot_values),
        default=1,
    )
    return JoinKey(
        (_HotValues(columns, tuple(value.digest for value in hot_values)),), n_salts
    )


def _hash_bucket(columns: Sequence[str], n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(*columns), n_buckets).cast("int")
