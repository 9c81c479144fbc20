"""Top-N business recommendations and the ranking metrics used to evaluate them."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, NEIGHBOUR, PAIR_KEY, USER
from starcast.functions.numeric import round_for_comparison
from starcast.operators.item_cf import N_NEIGHBOURS, neighbour_average
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ranking import (
    running_totals,
    running_totals_by_group_size,
    top_k,
)
from starcast.operators.similarity import positive_neighbours
from starcast.operators.skew import look_up
from starcast.operators.tabulate import tabulate
from starcast.sources.scratch import materialize

RANK = "recommendation_rank"

# Minimum star rating for a business to count as liked.
MIN_LIKED_STARS = 4


def nearest_neighbours(similarity: DataFrame, k: int = N_NEIGHBOURS) -> DataFrame:
    """Return each business's top k neighbours by positive weight, with their ``neighbour_rank``."""
    order = [round_for_comparison(F.col("weight")).desc(), NEIGHBOUR]
    ranked = top_k(
        positive_neighbours(similarity), [BUSINESS], order, k, "neighbour_rank"
    )
    return ranked.select(BUSINESS, "neighbour_rank", NEIGHBOUR, "support", "weight")


def recommend(matrix: RatingMatrix, neighbours: DataFrame, n: int = 10) -> DataFrame:
    """Recommend each user's top n unrated businesses among the neighbours of those they rated.

    Each rating contributes its score to the neighbours of the rated business. ``prediction`` is the
    weighted mean of these contributions, and ``evidence``, the sum of the weights, breaks ties.
    """
    neighbour_lists = F.collect_list(F.struct(NEIGHBOUR, "weight")).alias("neighbours")
    neighbour_lists = materialize(
        neighbours.groupBy(BUSINESS).agg(neighbour_lists), "neighbours"
    )

    # Each rating also emits a null-weight row for its own business to flag it as rated. A single
    # shuffle by user then covers aggregation, filtering out rated businesses, and ranking.
    rated_marker = F.array(
        F.struct(F.col(BUSINESS).alias(NEIGHBOUR), F.lit(None).alias("weight"))
    )
    exploded_neighbours = F.inline(
        F.coalesce(F.concat("neighbours", rated_marker), rated_marker)
    )
    contributions = matrix.by_business.join(matrix.latest, neighbour_lists).select(
        USER, "score", exploded_neighbours
    )
    contributions = contributions.withColumnRenamed(NEIGHBOUR, BUSINESS)
    contributions, _, salt = matrix.by_user.spread(
        contributions, contributions, "_salt"
    )
    unrated = (
        contributions.repartition(USER, *salt)
        .groupBy(*PAIR_KEY, *salt)
        .agg(
            neighbour_average().alias("prediction"),
            F.sum("weight").alias("evidence"),
            F.bool_or(F.isnull("weight")).alias("is_rated"),
        )
        .filter(~F.col("is_rated"))
    )
    order = [
        round_for_comparison(F.col("prediction")).desc(),
        round_for_comparison(F.col("evidence")).desc(),
        BUSINESS,
    ]
    ranked = top_k(unrated, [USER], order, n, RANK)
    return ranked.select(USER, RANK, BUSINESS, "prediction", "evidence")


def recommend_popular(matrix: RatingMatrix, users: DataFrame, n: int = 10) -> DataFrame:
    """Recommend the n most rated businesses each user has not rated. ``users`` must be distinct.

    This avoids a cross join of users and businesses. The popularity rank of a user's j-th unrated
    business is j plus the number of rated businesses ahead of it, which is counted from the user's
    own ratings.
    """
    ranked = matrix.businesses.withColumns(
        {"chart": F.lit(0), "rarity": -F.col("n_raters")}
    )
    ranked = running_totals(
        ranked, ["chart"], ["rarity", BUSINESS], {"place": F.lit(1)}
    )
    popularity_ranks = materialize(ranked.select(BUSINESS, "place"), "popularity")

    history_lengths = matrix.users.select(USER, "n_businesses").join(
        users, USER, "left_semi"
    )
    rated = matrix.by_business.join(
        matrix.by_user.join(matrix.latest, history_lengths, "inner"), popularity_ranks
    )
    rated = rated.filter(F.col("place") < F.col("n_businesses") + n)
    counter = {"nth": F.lit(1)}
    rated = running_totals_by_group_size(
        rated, [USER], ["place"], counter, "n_businesses"
    )
    n_unrated_before = F.col("place") - F.col("nth")
    n_skipped = F.array(
        *(F.count_if(n_unrated_before <= offset) for offset in range(n))
    )
    recommendations = (
        users.select(USER)
        .join(rated.groupBy(USER).agg(n_skipped.alias("n_skipped")), USER, "left")
        .withColumn(RANK, F.explode(F.sequence(F.lit(1), F.lit(n))))
        .withColumn(
            "place", F.col(RANK) + F.zeroifnull(F.element_at("n_skipped", F.col(RANK)))
        )
    )
    recommendations = look_up(
        materialize(recommendations.drop("n_skipped"), "places"),
        ("place", popularity_ranks),
    )
    return recommendations.dropna().select(USER, RANK, BUSINESS)


def find_newly_liked_pairs(ground_truth: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Return previously unrated pairs whose held-out ``truth`` is at least ``MIN_LIKED_STARS``."""
    liked = ground_truth.filter(F.col("truth") >= MIN_LIKED_STARS)
    return liked.join(matrix.latest, PAIR_KEY, "left_anti").select(PAIR_KEY)


def compute_ranking_metrics(
    recommendations: DataFrame, liked: DataFrame, ks: Sequence[int]
) -> DataFrame:
    """Compute coverage, precision, recall and NDCG of the top k recommendations for each k.

    Every user with a ``liked`` pair is evaluated, and users without recommendations score 0.
    """
    users = liked.groupBy(USER).agg(F.count("*").alias("n_liked"))
    entries = recommendations.select(*PAIR_KEY, RANK).join(users, USER, "left_semi")
    entries = materialize(
        entries.join(liked.withColumn("hit", F.lit(1)), PAIR_KEY, "left"), "entries"
    )
    hits = F.collect_list(F.col(RANK) * F.col("hit")).alias("hits")
    user_hits = users.join(entries.groupBy(USER).agg(hits), USER, "left")
    best_ranks = entries.groupBy(BUSINESS).agg(F.min(RANK).alias("best_rank"))
    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(position + 2) for position in range(max(ks))))
    )

    def metrics_at_k(k: int) -> dict:
        hits = F.filter("hits", lambda rank: rank <= k)
        n_users = F.count(USER)
        n_hits = F.array_size(hits)
        dcg = F.aggregate(
            hits, F.lit(0.0), lambda acc, rank: acc + 1 / F.log2(rank + 1)
        )
        ideal_dcg = F.element_at(ideal_dcgs, F.least("n_liked", F.lit(k)).cast("int"))
        user_metrics = {
            "mean_precision": n_hits / k,
            "mean_recall": n_hits / F.col("n_liked"),
            "mean_ndcg": dcg / ideal_dcg,
        }
        return {
            "k": k,
            "n_users": n_users,
            "n_served": F.count("hits"),
            "n_businesses": F.count_if(F.col("best_rank") <= k),
            "n_hits": F.zeroifnull(F.sum(n_hits)),
            **{
                name: F.try_divide(F.zeroifnull(F.sum(metric)), n_users)
                for name, metric in user_metrics.items()
            },
        }

    return tabulate(
        user_hits.unionByName(best_ranks, allowMissingColumns=True),
        map(metrics_at_k, ks),
    )
