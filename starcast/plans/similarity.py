"""Jobs for item-item similarity between businesses and the recommendations based on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.columns import PAIR_KEY, USER
from starcast.functions.numeric import round_for_comparison
from starcast.operators.audience import find_shared_audience_links
from starcast.operators.components import connected_components
from starcast.operators.matrix import RatingMatrix
from starcast.operators.numbering import IdIndexer
from starcast.operators.recommendations import (
    nearest_neighbours,
    find_newly_liked_pairs,
    compute_ranking_metrics,
    recommend,
    recommend_popular,
)
from starcast.operators.similarity import (
    all_ratings_similarity,
    all_ratings_weights,
    corated_similarity,
    running_similarity,
    drop_self_loops,
)
from starcast.operators.tabulate import union_with_label
from starcast.plans.inputs import Data, Inputs
from starcast.sources.outputs import write_table
from starcast.sources.scratch import materialize, new_scratch_path


def item_similarity_corated(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write the Pearson similarity of each business pair with at least ten co-raters."""
    similarity = corated_similarity(Inputs(spark, data).matrix)
    return write_table(similarity, output or new_scratch_path(spark, "similarity"))


def item_similarity_all_ratings(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the similarity of each co-rated business pair, centred on their overall means.

    The output size is quadratic in the longest user history. Predictions need only the pairs
    from ``requested_similarity_all_ratings``.
    """
    return all_ratings_similarity(Inputs(spark, data).matrix)


def requested_similarity_all_ratings(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each requested business's similarity to those rated by its requesting users.

    Scores are centred on each business's overall mean.
    """
    requested = Inputs(spark, data).numbered_pairs
    weights = all_ratings_weights(
        drop_self_loops(requested.needed_sums()), requested.matrix
    )
    return requested.numbering.named(materialize(weights, "weights"))


def running_pearson_weights(spark: SparkSession, data: Data) -> DataFrame:
    """Return the running similarity after each co-rater, for business pairs with enough support."""
    return running_similarity(Inputs(spark, data).matrix).drop("support")


def similar_businesses_top_k(spark: SparkSession, data: Data) -> DataFrame:
    """Return the seven nearest neighbours of each business."""
    return nearest_neighbours(corated_similarity(Inputs(spark, data).matrix))


def top_recommendations(spark: SparkSession, data: Data) -> DataFrame:
    """Recommend up to ten unrated businesses to each user, from neighbours of the rated ones."""
    matrix = Inputs(spark, data).matrix
    return recommend(matrix, nearest_neighbours(corated_similarity(matrix)))


def recommendation_quality_job(spark: SparkSession, data: Data) -> DataFrame:
    """Evaluate the recommendations and a popularity baseline on the liked pairs in the holdout."""
    inputs = Inputs(spark, data)
    truth = materialize(inputs.truth.select(*PAIR_KEY, "truth"), "truth")
    indexer = IdIndexer(inputs.ratings, truth)
    matrix = RatingMatrix.of(indexer.numbered(inputs.ratings))
    liked = materialize(
        find_newly_liked_pairs(indexer.numbered(truth), matrix), "liked"
    )
    recommendations = {
        "neighbours": recommend(matrix, nearest_neighbours(corated_similarity(matrix))),
        "popular": recommend_popular(matrix, liked.select(USER).distinct()),
    }
    metrics = {
        name: compute_ranking_metrics(ranked, liked, (1, 5, 10))
        for name, ranked in recommendations.items()
    }
    return union_with_label("recommender", metrics)


def similarity_components(
    spark: SparkSession, data: Data, min_weight: float = 0.7
) -> DataFrame:
    """Find connected components of the thresholded similarity graph, to reveal separate markets."""
    matrix = Inputs(spark, data).matrix
    strong_edges = corated_similarity(matrix).filter(
        round_for_comparison(F.col("weight")) >= min_weight
    )
    return connected_components(matrix.businesses, strong_edges)


def approx_shared_audience_pairs(spark: SparkSession, data: Data) -> DataFrame:
    """Find business pairs that share at least 20% of their raters, without an all-pairs count."""
    return find_shared_audience_links(Inputs(spark, data).matrix)
