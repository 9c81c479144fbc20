"""Aggregate the ratings that a user's friends gave to a business."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, PAIR_KEY, USER
from starcast.operators.matrix import RatingMatrix
from starcast.operators.skew import plan_join_keys, look_up, plan_many_to_many_join
from starcast.sources.scratch import materialize

FRIEND = "friend_id"


def extract_friendships(profiles: DataFrame) -> DataFrame:
    """Explode each friend list into distinct, directed ``(user_id, friend_id)`` edges.

    Entries are trimmed. Empty strings, the literal ``None`` and self-references are dropped.
    """
    entries = F.transform(F.split("friends", ","), lambda entry: F.trim(entry))
    friend_ids = F.array_except(entries, F.array(F.lit(""), F.lit("None"), F.col(USER)))
    return profiles.select(USER, F.explode(friend_ids).alias(FRIEND))


def with_friend_ratings(
    df: DataFrame, friendships: DataFrame, matrix: RatingMatrix
) -> DataFrame:
    """Add ``n_friends``, plus the count (``n_friend_raters``) and ``friend_mean`` of their scores.

    For each pair, this intersects the user's friends with the business's raters. The shorter list
    is expanded and the longer one probed, which limits fan-out for users with many friends and
    businesses with many raters.
    """
    friendships = materialize(friendships, "friendships")
    friend_counts = materialize(
        friendships.groupBy(USER).agg(F.count("*").alias("n_friends")), "counts"
    )
    rater_counts = matrix.businesses.select(BUSINESS, "n_raters")
    pairs = look_up(
        df.select(PAIR_KEY).distinct(), (USER, friend_counts), (BUSINESS, rater_counts)
    )
    pairs = materialize(pairs, "pairs")
    friend_ratings = matrix.latest.withColumnRenamed(USER, FRIEND)
    fewer_friends_df, fewer_raters_df = (
        pairs.filter(f"n_friends {op} n_raters") for op in ("<=", ">")
    )
    friend_stats = (
        _intersect_lists(
            fewer_friends_df, USER, "n_friends", friendships, friend_ratings
        )
        .unionByName(
            _intersect_lists(
                fewer_raters_df, BUSINESS, "n_raters", friend_ratings, friendships
            )
        )
        .groupBy(PAIR_KEY)
        .agg(F.count("*").alias("n_friend_raters"), F.avg("score").alias("friend_mean"))
    )
    pair_stats = pairs.drop("n_raters").join(friend_stats, PAIR_KEY, "left")
    return look_up(
        df, (PAIR_KEY, pair_stats.fillna(0, ["n_friends", "n_friend_raters"]))
    )


def _intersect_lists(
    pairs: DataFrame,
    key: str,
    size_col: str,
    expand_df: DataFrame,
    lookup_df: DataFrame,
) -> DataFrame:
    """Expand each pair to its ``size_col`` rows in ``expand_df``, keeping those in ``lookup_df``."""
    candidates = plan_many_to_many_join(pairs, key, size_col).join(
        pairs.select(PAIR_KEY), expand_df
    )
    (join_key,) = plan_join_keys(candidates, lookup_df.drop("score").columns)
    return join_key.join(candidates, lookup_df, "inner")
