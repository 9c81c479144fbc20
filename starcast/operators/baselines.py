"""Baseline predictors that do not use similarity: a mean-based fallback and a bias model."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, USER
from starcast.functions.numeric import clamp, snap_to_zero
from starcast.operators.id_codes import build_matrix_encodings
from starcast.operators.matrix import RatingMatrix
from starcast.operators.skew import look_up
from starcast.sources.scratch import materialize, materialize_all


def fallback_prediction(global_mean: Column) -> Column:
    """Return the midpoint of ``user_mean`` and ``business_mean``.

    Falls back to the user's mean if the business is unknown, and to the global mean if the user is
    unknown, even when the business is known.
    """
    midpoint = (F.col("user_mean") + F.col("business_mean")) / 2
    return F.coalesce(midpoint, "user_mean", global_mean)


def with_rating_means(df: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Add ``user_mean`` and ``business_mean``, which are null for ids without ratings."""
    return look_up(
        df,
        (USER, matrix.users.select(USER, "user_mean")),
        (BUSINESS, matrix.businesses.select(BUSINESS, "business_mean")),
    )


def predict_from_means(requests: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Add the fallback ``prediction`` and a ``basis`` column naming the mean that was used."""
    basis = (
        F.when(F.col("user_mean").isNull(), "global_mean")
        .when(F.col("business_mean").isNull(), "user_mean")
        .otherwise("midpoint")
    )
    return with_rating_means(requests, matrix).select(
        *requests.columns,
        fallback_prediction(matrix.global_mean).alias("prediction"),
        basis.alias("basis"),
    )


@dataclass(frozen=True)
class BiasModel:
    """Global mean plus per-user and per-business bias offsets, fitted by alternating updates.

    Each offset is the mean residual after subtracting the global mean and the other side's offsets.
    Damping regularizes it as if the id had that many extra ratings with zero residual, which
    shrinks ids with few ratings towards the global mean (Koren, 2010).
    """

    mean: Column
    users: DataFrame
    businesses: DataFrame

    @classmethod
    def fit(
        cls,
        matrix: RatingMatrix,
        sweeps: int = 10,
        business_damping: float = 5,
        user_damping: float = 2,
    ) -> "BiasModel":
        """Fit on the latest rating per pair. Each sweep updates business, then user offsets."""
        if sweeps < 1:
            raise ValueError("sweeps must be at least 1")
        global_mean = F.lit(matrix.latest.agg(F.avg("score")).first()[0]).cast("double")
        user_encoding, business_encoding = build_matrix_encodings(matrix)
        centred = (F.col("score") - global_mean).alias("centred")
        centred = matrix.latest.select(
            user_encoding.code, business_encoding.code, centred
        )

        def compute_offsets(df: DataFrame, key: str, damping: float) -> DataFrame:
            offset = F.sum(F.col("centred") - F.col("offset")) / (
                F.count("*") + damping
            )
            return df.groupBy(key).agg(offset.alias("offset"))

        # Keep a copy of the ratings per join key, so a sweep shuffles only offsets and partial sums.
        with (
            user_encoding.key.kept_together(centred) as join_user_offsets,
            business_encoding.key.kept_together(centred) as join_business_offsets,
        ):
            ratings = centred.withColumn("offset", F.lit(0.0))
            for _ in range(sweeps):
                business_offsets = materialize(
                    compute_offsets(ratings, BUSINESS, business_damping), "offsets"
                )
                user_offsets = compute_offsets(
                    join_business_offsets(business_offsets), USER, user_damping
                )
                ratings = join_user_offsets(user_offsets)
            fitted_offsets = materialize_all(
                users=user_encoding.decoded(user_offsets).toDF(USER, "user_offset"),
                businesses=business_encoding.decoded(business_offsets).toDF(
                    BUSINESS, "business_offset"
                ),
            )
        return cls(global_mean, *fitted_offsets)

    def with_estimate(self, df: DataFrame) -> DataFrame:
        """Add both offsets (0 for ids without ratings) and the unclamped ``estimate``."""
        offsets = {
            name: snap_to_zero(F.zeroifnull(name))
            for name in ("user_offset", "business_offset")
        }
        return (
            look_up(df, (USER, self.users), (BUSINESS, self.businesses))
            .withColumns(offsets)
            .withColumn(
                "estimate", self.mean + F.col("user_offset") + F.col("business_offset")
            )
        )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add both offsets and a ``prediction`` clamped to the rating scale."""
        estimates = self.with_estimate(requests)
        return estimates.withColumn("prediction", clamp(F.col("estimate"))).drop(
            "estimate"
        )
