"""Pearson similarity of two businesses, computed from six additive sums over their co-raters.

``x`` is a user's rating of the business and ``y`` is their rating of the neighbour. The sums allow
map-side aggregation and are exact for whole and half stars, so constant ratings have a variance of
exactly 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.numeric import snap_to_zero

SUM_COLUMNS = ["support", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy"]


def co_rating_terms(x: Column, y: Column) -> list[Column]:
    """Return one co-rater's contribution to each sum in ``SUM_COLUMNS``."""
    return [F.lit(1), x, y, x * x, y * y, x * y]


def co_rating_sums(x: Column, y: Column) -> list[Column]:
    """Return the aggregate expressions for ``SUM_COLUMNS``."""
    return [
        F.sum(term).alias(name)
        for term, name in zip(co_rating_terms(x, y), SUM_COLUMNS)
    ]


def correlation(xy: Column, xx: Column, yy: Column) -> Column:
    """Compute the correlation from centred sums of products, or 0 if either variance is zero."""
    ratio = F.coalesce(F.try_divide(xy, F.sqrt(xx * yy)), F.lit(0.0))
    return snap_to_zero(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))


def corated_weight() -> Column:
    """Compute the Pearson weight, centring each business on its mean over the co-raters."""
    return correlation(*_scaled_central_moments())


def all_ratings_weight(business: Column, neighbour: Column) -> Column:
    """Compute the Pearson weight, centring each business on the mean of all its ratings.

    Both arguments are structs of ``n_raters`` and ``score_total``. Recentring adds the product of
    the two mean shifts to each moment. This form avoids catastrophic cancellation between nearly
    equal fractions.
    """

    def scaled_mean_shift(sum_column: str, stats: Column) -> Column:
        numerator = (
            F.col(sum_column) * stats["n_raters"]
            - F.col("support") * stats["score_total"]
        )
        return numerator / stats["n_raters"]

    xy, xx, yy = _scaled_central_moments()
    dx = scaled_mean_shift("sum_x", business)
    dy = scaled_mean_shift("sum_y", neighbour)
    return correlation(xy + dx * dy, xx + dx * dx, yy + dy * dy)


def _scaled_central_moments() -> tuple[Column, Column, Column]:
    """Return the centred sums of xy, xx and yy, scaled by the support to avoid a division."""
    n, x, y, xx, yy, xy = (F.col(name) for name in SUM_COLUMNS)
    zero = F.lit(0.0)
    return (
        n * xy - x * y,
        F.greatest(n * xx - x * x, zero),
        F.greatest(n * yy - y * y, zero),
    )
