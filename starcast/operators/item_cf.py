"""Item-based collaborative filtering: predict from similar businesses that a user has rated."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, NEIGHBOUR_KEY, NEIGHBOUR, PAIR_KEY, USER
from starcast.functions.numeric import round_for_comparison, snap_to_zero
from starcast.operators.baselines import fallback_prediction
from starcast.operators.co_ratings import (
    MIN_SUPPORT,
    CoRatings,
    symmetrize_links,
    canonicalize_links,
)
from starcast.operators.matrix import RatingMatrix
from starcast.operators.numbering import has_string_ids
from starcast.operators.ranking import top_k
from starcast.operators.requested_pairs import (
    IndexedPairs,
    RequestedPairs,
    plan_history_join,
    with_history,
)
from starcast.operators.similarity import (
    WeightingStrategy,
    all_ratings_weights,
    corated_weights,
    positive_neighbours,
    running_weights,
)
from starcast.operators.skew import prefilter_lookup_table
from starcast.settings import hot_key_min_rows
from starcast.sources.buckets import build_bucket_filter, read_bucketed, write_bucketed
from starcast.sources.outputs import write_table
from starcast.sources.scratch import materialize

N_NEIGHBOURS = 7

# Possible values of a prediction's ``branch`` column, in evaluation order.
BRANCHES = ["cold_user", "cold_item", "low_support", "zero_weight", "neighbours"]


@dataclass(frozen=True)
class ItemCF:
    """A fitted item-based collaborative filtering model.

    A request is predicted from its neighbours only if *every* business in the user's history has
    a link to the requested business. Other requests fall back to the user and business means.

    Attributes:
        matrix: The rating matrix.
        links: ``(business_id, neighbour_id, support, weights)`` for the links with enough common
            raters, stored in both directions. ``weights`` holds the link's top candidate weights.
        k: The number of neighbours used for a prediction.
    """

    matrix: RatingMatrix
    links: DataFrame
    k: int

    @classmethod
    def fit(
        cls,
        matrix: RatingMatrix,
        weighting: WeightingStrategy = WeightingStrategy.CORATED,
        k: int = N_NEIGHBOURS,
        min_support: int | None = None,
        only_for: RequestedPairs | None = None,
    ) -> "ItemCF":
        """Compute weights for the links that have at least ``min_support`` common raters.

        ``only_for`` limits the search to links of the requested businesses, so the model must not
        be used for other pairs. Without it, a ``min_support`` of 1 links every pair of businesses
        in every user's history.
        """
        if min_support is None:
            min_support = weighting.default_min_support
        if k < 1 or min_support < 1:
            raise ValueError("k and min_support must be at least 1")

        if only_for and min_support == 1 and weighting is not WeightingStrategy.RUNNING:
            return cls.from_sums(matrix, only_for.needed_sums(), weighting, k)
        co_ratings = CoRatings(matrix, min_support, only_for and only_for.businesses())
        sums_df = co_ratings.supported_sums()
        if weighting is not WeightingStrategy.RUNNING:
            return cls.from_sums(matrix, sums_df, weighting, k)

        if only_for:
            sums_df = _filter_used_link_sums(only_for, materialize(sums_df, "sums"))
        top_df = top_k(
            running_weights(sums_df, co_ratings),
            NEIGHBOUR_KEY,
            [F.desc("weight")],
            k,
            "place",
        )
        links_df = top_df.groupBy(*NEIGHBOUR_KEY, "support").agg(
            F.collect_list("weight").alias("weights")
        )
        return cls(matrix, materialize(symmetrize_links(links_df), "links"), k)

    @classmethod
    def from_sums(
        cls,
        matrix: RatingMatrix,
        sums_df: DataFrame,
        weighting: WeightingStrategy,
        k: int = N_NEIGHBOURS,
    ) -> "ItemCF":
        """Build a model from precomputed link sums, which work for any weighting but ``RUNNING``."""
        if weighting is WeightingStrategy.RUNNING:
            raise ValueError(
                "running weights need the common raters, not only their sums"
            )
        is_corated = weighting is WeightingStrategy.CORATED
        weights_df = (
            corated_weights(sums_df)
            if is_corated
            else all_ratings_weights(sums_df, matrix)
        )
        links_df = weights_df.select(
            *NEIGHBOUR_KEY, "support", F.array("weight").alias("weights")
        )
        return cls(matrix, materialize(symmetrize_links(links_df), "links"), k)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, only_for: DataFrame | None = None
    ) -> "ItemCF":
        """Load a saved model, optionally reading only the buckets the ``only_for`` requests need."""
        k = spark.read.parquet(f"{path}/settings").first().k
        bucket_filters = {key: build_bucket_filter(only_for, key) for key in PAIR_KEY}
        links_df = read_bucketed(spark, f"{path}/links", bucket_filters[BUSINESS])
        return cls(RatingMatrix.load(spark, path, bucket_filters), links_df, k)

    def save(self, path: str) -> None:
        """Write the matrix, links and settings to a new directory."""
        self.matrix.save(path)
        write_bucketed(self.links, f"{path}/links", BUSINESS)
        settings_df = self.links.sparkSession.range(1).select(F.lit(self.k).alias("k"))
        write_table(settings_df, f"{path}/settings")

    def predict(self, requested: RequestedPairs) -> DataFrame:
        """Return the requests with an unclamped ``prediction``, its ``support`` and ``branch``."""
        return requested.answer(self.predict_pairs(requested))

    def predict_pairs(self, requested: RequestedPairs) -> DataFrame:
        """Return the results of ``predict`` with one row per distinct pair."""
        estimates_df = (
            self.top_neighbours(requested)
            .groupBy(PAIR_KEY)
            .agg(
                neighbour_average().alias("estimate"),
                F.min("least_support").alias("support"),
            )
        )
        branch = (
            F.when(F.col("user_mean").isNull(), "cold_user")
            .when(F.col("business_mean").isNull(), "cold_item")
            .when(F.col("support").isNull(), "low_support")
            .when(F.col("estimate").isNull(), "zero_weight")
            .otherwise("neighbours")
        )
        prediction = F.coalesce(
            "estimate", fallback_prediction(self.matrix.global_mean)
        )
        return requested.pairs.join(estimates_df, PAIR_KEY, "left").select(
            *PAIR_KEY,
            prediction.alias("prediction"),
            F.zeroifnull("support").alias("support"),
            branch.alias("branch"),
        )

    def top_neighbours(self, requested: RequestedPairs) -> DataFrame:
        """Return the top k ratings by signed weight for each fully supported pair.

        Columns: the pair key, ``least_support``, ``neighbour_rank``, ``neighbour_id``, and that
        neighbour's ``score``, ``weight`` and ``support``. A business rated twice can count twice.
        """
        history_df = prefilter_lookup_table(self.matrix.history, requested.pairs, USER)
        capped_copies = F.least("copies", F.lit(self.k)).cast("int")
        weight = F.explode(F.flatten(F.array_repeat("weights", capped_copies)))
        candidates_df = _join_fully_supported_pairs(
            requested, history_df, self.links
        ).select(
            *PAIR_KEY,
            "least_support",
            NEIGHBOUR,
            "score",
            "support",
            weight.alias("weight"),
        )
        return _top_k_neighbours(candidates_df, self.k)


def predict_item_cf(
    requests_df: DataFrame,
    ratings_df: DataFrame,
    weighting: WeightingStrategy = WeightingStrategy.CORATED,
    k: int = N_NEIGHBOURS,
    min_support: int | None = None,
) -> DataFrame:
    """Fit a model for one batch of requests and return its predictions; see ``ItemCF.predict``."""
    if has_string_ids(requests_df) and has_string_ids(ratings_df):
        requested = IndexedPairs(requests_df, ratings_df)
    else:
        requested = RequestedPairs(requests_df, RatingMatrix.of(ratings_df))
    return ItemCF.fit(requested.matrix, weighting, k, min_support, requested).predict(
        requested
    )


def predict_from_positive_neighbours(
    requested: RequestedPairs, similarity_df: DataFrame, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Add ``prediction`` and ``n_neighbours`` to the requests, skipping weak and negative links.

    Unlike in ``ItemCF``, one rarely rated business does not disqualify the user's whole history,
    and the prediction stays within the range of the user's own scores.
    """
    links_df = materialize(positive_neighbours(similarity_df), "positive-links")
    estimates_df = (
        _top_k_neighbours(requested.rated_neighbours(links_df), k)
        .groupBy(PAIR_KEY)
        .agg(neighbour_average().alias("estimate"), F.count("*").cast("int").alias("n"))
    )
    prediction = F.coalesce(
        "estimate", fallback_prediction(requested.matrix.global_mean)
    )
    return requested.answer(
        requested.pairs.join(estimates_df, PAIR_KEY, "left").select(
            *PAIR_KEY,
            prediction.alias("prediction"),
            F.zeroifnull("n").alias("n_neighbours"),
        )
    )


def support_report(
    requested: RequestedPairs, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Report how far each pair is from full support: ``(n_history, min_support, n_weak, passed)``."""
    supports_df = requested.needed_sums().select(*NEIGHBOUR_KEY, "support")
    link_stats_df = (
        requested.rated_neighbours(
            materialize(symmetrize_links(supports_df), "supports")
        )
        .groupBy(PAIR_KEY)
        .agg(
            F.count("*").alias("n_linked"),
            F.count_if(F.col("support") >= min_support).alias("n_strong"),
            F.min("support").alias("least_support"),
        )
    )
    n_history = F.zeroifnull("n_businesses")
    n_weak = n_history - F.zeroifnull("n_strong")
    least_support = F.when(
        F.col("n_linked") == n_history, F.col("least_support")
    ).otherwise(0)
    return requested.pairs.join(link_stats_df, PAIR_KEY, "left").select(
        *PAIR_KEY,
        n_history.alias("n_history"),
        least_support.alias("min_support"),
        n_weak.alias("n_weak"),
        ((n_history > 0) & (n_weak == 0)).alias("passed"),
    )


def neighbour_average(k: int | None = None) -> Column:
    """Aggregate the top k neighbours into a weighted mean score; null if all weights are zero."""
    weight = F.col("weight")
    if k is not None:
        weight = F.when(F.col("neighbour_rank") <= k, weight)
    return snap_to_zero(
        F.try_divide(F.sum(weight * F.col("score")), F.sum(F.abs(weight)))
    )


def _join_fully_supported_pairs(
    requested: RequestedPairs, ratings_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Join ratings and links to the pairs that have a link to every business in the user's history.

    Returns one row per pair and rating, with the pair's ``least_support``. This check and any later
    ranking share one shuffle by pair. Only histories too long for one task need a second join.
    """
    # A history with more businesses than the business has links cannot pass, so prune it early.
    candidates_df = requested.with_link_counts(links_df).filter(
        "n_businesses <= n_links"
    )
    candidates_df = candidates_df.select(*PAIR_KEY, "n_businesses")
    user_join_key = plan_history_join(candidates_df)

    def join_history_and_links(pairs_df: DataFrame, history_df: DataFrame) -> DataFrame:
        return requested.with_links(
            with_history(pairs_df, history_df, user_join_key), links_df
        )

    has_long_history = F.col("n_businesses") > hot_key_min_rows(links_df.sparkSession)
    pair_window = Window.partitionBy(PAIR_KEY)
    supported_df = (
        join_history_and_links(candidates_df.filter(~has_long_history), ratings_df)
        .withColumn("n_linked", F.dense_rank().over(pair_window.orderBy(NEIGHBOUR)))
        .withColumn("n_linked", F.max("n_linked").over(pair_window))
        .withColumn("least_support", F.min("support").over(pair_window))
        .filter("n_linked = n_businesses")
    )
    if candidates_df.filter(has_long_history).isEmpty():
        return supported_df
    long_history_pairs_df = (
        join_history_and_links(
            candidates_df.filter(has_long_history), requested.matrix.latest
        )
        .groupBy(*PAIR_KEY, "n_businesses")
        .agg(F.count("*").alias("n_linked"), F.min("support").alias("least_support"))
        .filter("n_linked = n_businesses")
    )
    return supported_df.unionByName(
        join_history_and_links(long_history_pairs_df, ratings_df)
    )


def _filter_used_link_sums(requested: RequestedPairs, sums_df: DataFrame) -> DataFrame:
    """Keep only the sums of links used by at least one fully supported request."""
    links_df = symmetrize_links(sums_df.select(*NEIGHBOUR_KEY, "support"))
    used_df = canonicalize_links(
        _join_fully_supported_pairs(requested, requested.matrix.latest, links_df)
    )
    return sums_df.join(used_df, NEIGHBOUR_KEY, "left_semi")


def _top_k_neighbours(candidates_df: DataFrame, k: int) -> DataFrame:
    order_cols = [round_for_comparison(F.col("weight")).desc(), NEIGHBOUR, "score"]
    return top_k(candidates_df, PAIR_KEY, order_cols, k, "neighbour_rank")
