"""The sparse user-by-business rating matrix and its statistics.

A pair may be rated more than once. User statistics include every rating, because each reflects the
user's rating behaviour. Business statistics use only the latest rating from each user.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, NEIGHBOUR, PAIR_KEY, USER
from starcast.concurrency import run_concurrently
from starcast.operators.skew import JoinKey, counted_join_key
from starcast.sources.buckets import BucketFilter, read_bucketed, write_bucketed
from starcast.sources.outputs import write_table
from starcast.sources.scratch import materialize, materialize_all

# The bucketing column of each saved table, which is the id that requests use to look it up.
_BUCKET_KEYS = {"latest": USER, "history": USER, "users": USER, "businesses": BUSINESS}

# Maps each score that cleaning can produce to the column counting a pair's ratings with that score.
_SCORE_COUNT_COLUMNS = {float(digit): f"n_{digit}" for digit in range(10)}


@dataclass(frozen=True)
class RatingMatrix:
    """Long-format tables for collaborative filtering. Row size is independent of history length.

    Attributes:
        latest: ``(user_id, business_id, score)``, one row per rated pair.
        history: ``(user_id, business_id, score, copies)``, all ratings with duplicates counted.
        users: ``(user_id, n_businesses, n_ratings, score_total, user_mean)``.
        businesses: ``(business_id, n_raters, score_total, business_mean)``.
        totals: One row with the ``mean`` of all ratings and the number of rated pairs, ``n_pairs``.
    """

    latest: DataFrame
    history: DataFrame
    users: DataFrame
    businesses: DataFrame
    totals: DataFrame

    @classmethod
    def of(cls, ratings_df: DataFrame) -> "RatingMatrix":
        """Build the matrix from ``(line_no, user_id, business_id, score)`` rows.

        One aggregation yields both ``latest`` and ``history`` by counting each pair's ratings per
        score from 0 to 9. A second scan is needed only if other scores are present.
        """
        score = F.col("score")
        count_aggs = (
            F.count_if(score == digit).alias(name)
            for digit, name in _SCORE_COUNT_COLUMNS.items()
        )
        pair_stats_df = ratings_df.groupBy(PAIR_KEY).agg(
            _latest_score(),
            F.count("*").alias("n"),
            F.sum(score).alias("total"),
            *count_aggs,
        )
        pair_stats_df = materialize(pair_stats_df, "matrix")
        users_df = pair_stats_df.groupBy(USER).agg(
            F.count("*").alias("n_businesses"),
            F.sum("n").alias("n_ratings"),
            F.sum("total").alias("score_total"),
            (F.sum("total") / F.sum("n")).alias("user_mean"),
        )
        businesses_df = pair_stats_df.groupBy(BUSINESS).agg(
            F.count("*").alias("n_raters"),
            F.sum("score").alias("score_total"),
            F.avg("score").alias("business_mean"),
        )
        stats_tables = {"users": users_df, "businesses": businesses_df}
        non_digit_df = pair_stats_df.filter(
            F.col("n") > sum(map(F.col, _SCORE_COUNT_COLUMNS.values()))
        )
        (users_df, businesses_df), has_only_digits = run_concurrently(
            ratings_df.sparkSession,
            lambda: materialize_all(**stats_tables),
            non_digit_df.isEmpty,
        )
        history_df = _unpivot_score_counts(pair_stats_df)
        if not has_only_digits:
            history_df = history_df.union(
                _count_ratings_by_score(
                    ratings_df.filter(~score.isin(*_SCORE_COUNT_COLUMNS))
                )
            )
        totals_df = users_df.agg(
            (F.sum("score_total") / F.sum("n_ratings")).alias("mean"),
            F.zeroifnull(F.sum("n_businesses")).alias("n_pairs"),
        )
        return cls(
            pair_stats_df.select(*PAIR_KEY, score),
            history_df,
            users_df,
            businesses_df,
            totals_df,
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        bucket_filters: Mapping[str, BucketFilter | None],
    ) -> "RatingMatrix":
        """Load a saved matrix, reading only the buckets that match each id column's filter."""
        tables = {
            name: read_bucketed(spark, f"{path}/{name}", bucket_filters.get(key))
            for name, key in _BUCKET_KEYS.items()
        }
        return cls(**tables, totals=spark.read.parquet(f"{path}/totals"))

    def save(self, path: str) -> None:
        """Write each table to a subdirectory of ``path`` named after the table."""
        row_estimates = dict.fromkeys(["latest", "history"], self._totals.n_pairs)
        for name, key in _BUCKET_KEYS.items():
            write_bucketed(
                getattr(self, name), f"{path}/{name}", key, row_estimates.get(name)
            )
        write_table(self.totals, f"{path}/totals")

    @property
    def global_mean(self) -> Column:
        """The mean of all ratings as a literal column; null if there are no ratings."""
        return F.lit(self._totals.mean).cast("double")

    @cached_property
    def by_user(self) -> JoinKey:
        return self.key_of(self.users, USER, "n_businesses")

    @cached_property
    def by_business(self) -> JoinKey:
        return self.key_of(self.businesses, BUSINESS, "n_raters")

    @property
    def by_neighbour(self) -> JoinKey:
        return self.by_business.renamed(NEIGHBOUR)

    def key_of(self, counts_df: DataFrame, key_col: str, count_col: str) -> JoinKey:
        """Build a join key from a table that counts this matrix's rated pairs per key value."""
        return counted_join_key(counts_df, key_col, count_col, self._totals.n_pairs)

    @cached_property
    def _totals(self) -> Row:
        return self.totals.first()


def latest_per_pair(ratings_df: DataFrame) -> DataFrame:
    """Return each pair's latest rating as ``(business_id, user_id, score, line_no, n_ratings)``."""
    return ratings_df.groupBy(BUSINESS, USER).agg(
        _latest_score(),
        F.max("line_no").alias("line_no"),
        F.count("*").alias("n_ratings"),
    )


def score_stats(ratings_df: DataFrame, key_col: str, count_col: str) -> DataFrame:
    """Return ``(key_col, count_col, mean_score, std_score)`` with the population standard deviation.

    It is computed from plain sums, which are exact for star ratings, so equal scores give exactly 0.
    """
    score, n = F.col("score"), F.count("*")
    scaled_variance = F.greatest(
        n * F.sum(score * score) - F.sum(score) * F.sum(score), F.lit(0.0)
    )
    return ratings_df.groupBy(key_col).agg(
        n.alias(count_col),
        F.avg(score).alias("mean_score"),
        (F.sqrt(scaled_variance) / n).alias("std_score"),
    )


def build_rater_maps(matrix: RatingMatrix, shard_size: int = 1000) -> DataFrame:
    """Return ``(business_id, n_shards, shard, scores)`` with about ``shard_size`` raters per map.

    A rater's score is in shard ``crc32(user_id) mod n_shards``, which any client can compute.
    """
    n_shards = F.ceil(F.col("n_raters") / shard_size).alias("n_shards")
    scores = F.map_from_entries(F.sort_array(F.collect_list(F.struct(USER, "score"))))
    return (
        matrix.by_business.join(
            matrix.latest, matrix.businesses.select(BUSINESS, n_shards)
        )
        .groupBy(BUSINESS, "n_shards", F.pmod(F.crc32(USER), "n_shards").alias("shard"))
        .agg(scores.alias("scores"))
    )


def build_history_shards(matrix: RatingMatrix, shard_size: int = 1000) -> DataFrame:
    """Return ``(user_id, n_shards, shard, history)`` with about ``shard_size`` businesses per shard.

    Each shard is a sorted array of ``(business_id, score, copies)``, so a pair's duplicate ratings
    share one entry. A business is in shard ``crc32(business_id) mod n_shards``.
    """
    n_shards = F.ceil(F.col("n_businesses") / shard_size).alias("n_shards")
    return (
        matrix.by_user.join(matrix.history, matrix.users.select(USER, n_shards))
        .groupBy(USER, "n_shards", F.pmod(F.crc32(BUSINESS), "n_shards").alias("shard"))
        .agg(
            F.sort_array(F.collect_list(F.struct(BUSINESS, "score", "copies"))).alias(
                "history"
            )
        )
    )


def build_history_lists(ratings_df: DataFrame) -> DataFrame:
    """Return ``(user_id, history, n_ratings, n_businesses)`` with all ratings in one sorted array.

    This is an export format, and the only place where a full history is collected into one row;
    prefer ``build_history_shards`` if a history may be too large for one task. Duplicate ratings
    are shuffled as one entry with a count and expanded only in the final projection.
    """
    entries_df = (
        _count_ratings_by_score(ratings_df)
        .groupBy(USER)
        .agg(
            F.sort_array(F.collect_list(F.struct(BUSINESS, "score", "copies"))).alias(
                "entries"
            ),
            F.sum("copies").alias("n_ratings"),
        )
    )

    def expand_copies(entry: Column) -> Column:
        return F.array_repeat(entry.dropFields("copies"), entry["copies"].cast("int"))

    return entries_df.select(
        USER,
        F.flatten(F.transform("entries", expand_copies)).alias("history"),
        "n_ratings",
        F.size(F.array_distinct(F.col("entries")[BUSINESS]))
        .cast("long")
        .alias("n_businesses"),
    )


def _latest_score() -> Column:
    return F.max_by("score", "line_no").alias("score")


def _unpivot_score_counts(pair_stats_df: DataFrame) -> DataFrame:
    stack_args = (
        arg
        for digit, name in _SCORE_COUNT_COLUMNS.items()
        for arg in (F.lit(digit), name)
    )
    stacked = F.stack(F.lit(len(_SCORE_COUNT_COLUMNS)), *stack_args).alias(
        "score", "copies"
    )
    return pair_stats_df.select(*PAIR_KEY, stacked).filter(F.col("copies") > 0)


def _count_ratings_by_score(ratings_df: DataFrame) -> DataFrame:
    return ratings_df.groupBy(*PAIR_KEY, "score").agg(F.count("*").alias("copies"))
