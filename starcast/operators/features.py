"""Derive model features from profiles, ratings and reviews."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, PAIR_KEY, USER
from starcast.concurrency import run_concurrently
from starcast.functions import profile
from starcast.functions.numeric import leave_one_out_mean, null_if_nan
from starcast.operators.imputation import (
    FillValues,
    compute_column_means,
    fill_with_means,
)
from starcast.operators.matrix import latest_per_pair, score_stats
from starcast.operators.skew import look_up, plan_many_to_many_join
from starcast.sources.buckets import build_bucket_filter, read_bucketed, write_bucketed
from starcast.sources.scratch import materialize, materialize_all

# All profile features, in the order they appear in every feature vector.
FEATURE_ORDER = [
    "business_stars",
    "business_review_count",
    "business_is_open",
    "user_average_stars",
    "user_review_count",
    "useful",
    "votes",
    "elite_entries",
    "elite_years",
    "friend_entries",
    "friend_marks",
    "account_age",
    "compliment_funny",
    "fans",
    "checkin",
]

# Each preset is defined as (features added, features dropped) relative to the previous preset.
_PRESET_CHANGES = {
    "base": (
        [
            "business_stars",
            "business_review_count",
            "user_average_stars",
            "user_review_count",
            "useful",
        ],
        [],
    ),
    "checkin": (["checkin"], []),
    "elite": (["elite_entries"], []),
    "friends": (["friend_entries"], []),
    "age": (["account_age"], []),
    "compliment": (["compliment_funny"], []),
    "open": (
        ["business_is_open", "elite_years", "friend_marks"],
        ["elite_entries", "friend_entries"],
    ),
    "fans": (["fans"], []),
    "final": (["votes"], ["fans", "useful"]),
}


def _build_presets() -> dict[str, list[str]]:
    presets, selected = {}, set()
    for name, (added, dropped) in _PRESET_CHANGES.items():
        selected = selected.union(added).difference(dropped)
        presets[name] = sorted(selected, key=FEATURE_ORDER.index)
    return presets


PRESETS = _build_presets()
BASE_FEATURES = PRESETS["base"]
FINAL_FEATURES = PRESETS["final"]

# An experiment scales these features down for ratings of at most LOW_SCORE stars.
STAR_FEATURES = ["business_stars", "user_average_stars"]
LOW_SCORE = 2


@dataclass(frozen=True)
class ProfileFeatures:
    """Business and user feature tables, each with one row per id."""

    businesses: DataFrame
    users: DataFrame

    @classmethod
    def of(
        cls, businesses: DataFrame, users: DataFrame, checkins: DataFrame | None
    ) -> "ProfileFeatures":
        """Derive the features from the business, user and check-in tables."""
        return cls(
            derive_business_features(businesses, checkins), derive_user_features(users)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, only_for: DataFrame | None = None
    ) -> "ProfileFeatures":
        """Read the tables written by ``save``, pruning buckets to the ``only_for`` pairs if given."""
        return cls(
            read_bucketed(
                spark, f"{path}/businesses", build_bucket_filter(only_for, BUSINESS)
            ),
            read_bucketed(spark, f"{path}/users", build_bucket_filter(only_for, USER)),
        )

    def save(self, path: str) -> None:
        """Write both tables under an unused path, each bucketed by its id."""
        write_bucketed(self.businesses, f"{path}/businesses", BUSINESS)
        write_bucketed(self.users, f"{path}/users", USER)

    def stored(self, features: Sequence[str]) -> "ProfileFeatures":
        """Materialize only the given features, since profiles are wide and expensive to reparse."""
        businesses = _select_available_features(self.businesses, BUSINESS, features)
        users = _select_available_features(self.users, USER, features)
        return ProfileFeatures(*materialize_all(businesses=businesses, users=users))

    def attach(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Left-join features by business and user id. Rows without a profile get nulls."""
        return look_up(
            df,
            (BUSINESS, _select_available_features(self.businesses, BUSINESS, features)),
            (USER, _select_available_features(self.users, USER, features)),
        ).select(*df.columns, *features)

    def means(self, df: DataFrame, features: Sequence[str]) -> FillValues:
        """Compute each feature's mean over ``df``, using per-id counts to avoid a row-level join."""

        def compute_weighted_means(key: str, feature_df: DataFrame) -> FillValues:
            feature_df = _select_available_features(feature_df, key, features)
            weighted_df = (
                df.groupBy(key)
                .agg(F.count("*").alias("n_rows"))
                .join(feature_df, key, "left")
            )
            return compute_column_means(
                weighted_df, feature_df.columns[1:], copies=F.col("n_rows")
            )

        business_means, user_means = run_concurrently(
            df.sparkSession,
            lambda: compute_weighted_means(BUSINESS, self.businesses),
            lambda: compute_weighted_means(USER, self.users),
        )
        return business_means | user_means

    def filled(
        self, df: DataFrame, features: Sequence[str], with_ids: bool = True
    ) -> DataFrame:
        """Join features as in ``attach``, then impute missing values with their means over ``df``.

        The joined rows are materialized. The ids account for most of their size and are not needed
        for training, so ``with_ids=False`` drops them first.
        """
        joined_df = self.attach(df, features)
        joined_df = materialize(
            joined_df if with_ids else joined_df.drop(*PAIR_KEY), "features"
        )
        return fill_with_means(joined_df, features)


def derive_business_features(
    businesses: DataFrame, checkins: DataFrame | None
) -> DataFrame:
    """Derive features for businesses with a profile or check-ins. No check-ins gives null, not 0."""
    features = businesses.select(
        BUSINESS,
        null_if_nan(F.col("stars")).alias("business_stars"),
        F.col("review_count").alias("business_review_count"),
        F.col("is_open").alias("business_is_open"),
    )
    if checkins is None:
        return features
    checkin_totals = checkins.select(
        BUSINESS, profile.checkin_total(F.col("time_slots")).alias("checkin")
    )
    return features.join(checkin_totals, BUSINESS, "full")


def derive_user_features(profiles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive features for each user profile, passing through ``keep`` columns. Nulls propagate."""
    elite, friends = F.col("elite"), F.col("friends")
    return profiles.select(
        USER,
        null_if_nan(F.col("average_stars")).alias("user_average_stars"),
        F.col("review_count").alias("user_review_count"),
        "useful",
        profile.vote_total(F.col("useful"), F.col("funny"), F.col("cool")).alias(
            "votes"
        ),
        profile.count_elite_years(elite).alias("elite_years"),
        profile.list_length(elite).alias("elite_entries"),
        profile.friend_count_proxy(friends).alias("friend_marks"),
        profile.list_length(friends).alias("friend_entries"),
        profile.account_age(F.col("member_since")).alias("account_age"),
        "compliment_funny",
        "fans",
        *keep,
    )


def build_preset_vectors(df: DataFrame) -> DataFrame:
    """Explode to one row per ``preset`` with its ``features`` array. Requires all feature columns."""
    vectors = [
        F.struct(F.lit(name).alias("preset"), F.array(*features).alias("features"))
        for name, features in PRESETS.items()
    ]
    return df.select("*", F.inline(F.array(*vectors))).drop(*FEATURE_ORDER)


def scale_where(
    df: DataFrame, condition: Column, columns: Sequence[str], factor: float = 0.8
) -> DataFrame:
    """Multiply columns by ``factor`` where the condition is true, flagging those rows ``scaled``."""
    multiplier = F.when(condition, factor).otherwise(1.0)
    scaled_columns = {name: F.col(name) * multiplier for name in columns}
    return df.withColumns({**scaled_columns, "scaled": condition.eqNullSafe(True)})


def adjusted_user_average() -> Column:
    """Return the user's published average, leaving out one rating equal to ``business_stars``."""
    count = F.col("user_review_count")
    average = F.col("user_average_stars")
    return leave_one_out_mean(count, average, F.col("business_stars")).alias(
        "adjusted_average"
    )


class RatingStatFeatures:
    """Features computed from the training ratings instead of the published profiles."""

    def __init__(self, ratings: DataFrame):
        user_stats = score_stats(ratings, USER, "n").select(
            USER,
            F.col("mean_score").alias("user_mean"),
            F.col("std_score").alias("user_std"),
        )
        business_stats = score_stats(latest_per_pair(ratings), BUSINESS, "n").select(
            BUSINESS, F.col("mean_score").alias("business_mean")
        )
        self.users = materialize(user_stats, "user-stats")
        self.businesses = materialize(business_stats, "business-stats")

    def filled(self, df: DataFrame) -> DataFrame:
        """Add ``user_mean, user_std, business_mean``; only the means are imputed for unseen ids."""
        joined_df = look_up(df, (USER, self.users), (BUSINESS, self.businesses))
        return fill_with_means(joined_df, ["user_mean", "business_mean"], default=None)


def with_review_lengths(ratings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``review_id`` and ``review_length``, returning one row per rating and matching review.

    Lengths are computed first to avoid shuffling review text. Ratings without a review are kept,
    with nulls in both columns.
    """
    review_lengths = reviews.select(
        *PAIR_KEY, "review_id", F.length("text").alias("review_length")
    )
    review_lengths = materialize(review_lengths.distinct(), "review-lengths")
    ratings_with_counts = look_up(
        ratings,
        (
            PAIR_KEY,
            review_lengths.groupBy(PAIR_KEY).agg(F.count("*").alias("n_reviews")),
        ),
    )
    ratings_with_counts = materialize(ratings_with_counts, "review-counts")
    has_reviews = F.col("n_reviews").isNotNull()
    matched_df = ratings_with_counts.filter(has_reviews)
    unmatched_df = ratings_with_counts.filter(~has_reviews)
    matched_df = plan_many_to_many_join(matched_df, PAIR_KEY, "n_reviews").join(
        matched_df, review_lengths
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True).select(
        *ratings.columns, "review_id", "review_length"
    )


def _select_available_features(
    df: DataFrame, key: str, features: Sequence[str]
) -> DataFrame:
    return df.select(key, *(name for name in features if name in df.columns))
