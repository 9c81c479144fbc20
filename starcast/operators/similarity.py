"""Pearson similarity between businesses, in three variants."""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, NEIGHBOUR_KEY, NEIGHBOUR, USER
from starcast.functions.pearson import all_ratings_weight, corated_weight, correlation
from starcast.operators.co_ratings import MIN_SUPPORT, CoRatings, symmetrize_links
from starcast.operators.matrix import RatingMatrix
from starcast.operators.rater_lists import RaterLists
from starcast.sources.scratch import materialize


class WeightingStrategy(Enum):
    """Strategy for computing candidate weights from the common raters of two businesses."""

    CORATED = "corated"
    """One weight, centred on the means of the common raters."""

    ALL_RATINGS = "all-ratings"
    """One weight, centred on the means of all raters, so one common rater is enough."""

    RUNNING = "running"
    """One weight per common rater: the running correlation up to and including that rater."""

    @property
    def default_min_support(self) -> int:
        return 1 if self is WeightingStrategy.ALL_RATINGS else MIN_SUPPORT


def corated_similarity(
    matrix: RatingMatrix,
    min_support: int = MIN_SUPPORT,
    business_filter: DataFrame | None = None,
) -> DataFrame:
    """Return ``(business_id, neighbour_id, support, weight)`` per link meeting ``min_support``."""
    return corated_weights(
        drop_self_loops(
            CoRatings(matrix, min_support, business_filter).supported_sums()
        )
    )


def all_ratings_similarity(matrix: RatingMatrix, min_support: int = 1) -> DataFrame:
    """Like ``corated_similarity``, with each business centred on its overall mean."""
    sums = CoRatings(matrix, min_support).supported_sums(with_totals=True)
    return _weights_from_overall_means(drop_self_loops(sums))


def running_similarity(
    matrix: RatingMatrix, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Compute the ``running_weights`` of every link that meets ``min_support``."""
    return _centered_products(
        RaterLists(matrix, min_support).totals_so_far(_centred_products())
    )


def corated_weights(sums: DataFrame) -> DataFrame:
    """Compute each link's support and co-rated weight from its sums."""
    return sums.select(*NEIGHBOUR_KEY, "support", corated_weight().alias("weight"))


def all_ratings_weights(sums: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Compute each link's support and weight from its sums, centred on the overall means."""
    totals = matrix.businesses.select(BUSINESS, F.struct("n_raters", "score_total"))
    sums = matrix.by_business.join(sums, totals.toDF(BUSINESS, "own"), "inner")
    sums = matrix.by_neighbour.join(sums, totals.toDF(NEIGHBOUR, "other"), "inner")
    return _weights_from_overall_means(sums)


def running_weights(sums: DataFrame, co_ratings: CoRatings) -> DataFrame:
    """Return one row per link and common rater, with both scores and the running weight.

    Rows are accumulated in user order. Scores are centred on their means over all common raters, so
    a link's final weight equals its co-rated weight. Deviations are scaled by the support to keep
    them integers; the factor cancels out in the correlation.
    """
    links = materialize(
        sums.select(*NEIGHBOUR_KEY, "support", "sum_x", "sum_y"), "supported-links"
    )
    return _centered_products(co_ratings.running_totals(links, _centred_products()))


def positive_neighbours(similarity: DataFrame) -> DataFrame:
    """Return the links with a positive weight, in both directions."""
    return symmetrize_links(similarity.filter(F.col("weight") > 0))


def drop_self_loops(links: DataFrame) -> DataFrame:
    """Drop links from a business to itself."""
    return links.filter(F.col(BUSINESS) != F.col(NEIGHBOUR))


def _centred_products() -> dict[str, Column]:
    dx = F.col("support") * F.col("x") - F.col("sum_x")
    dy = F.col("support") * F.col("y") - F.col("sum_y")
    return {"xy": dx * dy, "xx": dx * dx, "yy": dy * dy}


def _centered_products(totals: DataFrame) -> DataFrame:
    return totals.select(
        *NEIGHBOUR_KEY,
        "support",
        USER,
        F.col("x").alias("business_score"),
        F.col("y").alias("neighbour_score"),
        correlation(F.col("xy"), F.col("xx"), F.col("yy")).alias("weight"),
    )


def _weights_from_overall_means(sums: DataFrame) -> DataFrame:
    weight = all_ratings_weight(F.col("own"), F.col("other"))
    return sums.select(*NEIGHBOUR_KEY, "support", weight.alias("weight"))
