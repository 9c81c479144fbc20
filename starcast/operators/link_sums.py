"""Compute co-rating sums over the common raters of a given set of links.

Each rating is shuffled to its business once, with the rest of its user's sorted history (the stripes
pattern of Lin and Dyer, 2010). All links of the business are aggregated there, then filtered to the
requested ones. Shuffle size therefore depends neither on the number of requested links nor on their
number of raters. Very long histories would produce too many large stripes, so they use bitmap lookups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, NEIGHBOUR_KEY, NEIGHBOUR, PAIR_KEY, USER
from starcast.functions.pearson import SUM_COLUMNS, co_rating_sums
from starcast.operators.co_ratings import (
    LARGE_GROUP_TILES,
    distinct_endpoints,
    estimate_co_rating_partitions,
)
from starcast.operators.matrix import RatingMatrix
from starcast.operators.rater_bitmaps import join_common_ratings
from starcast.settings import tile_size
from starcast.sources.scratch import materialize


def compute_link_sums(matrix: RatingMatrix, links_df: DataFrame) -> DataFrame:
    """Return ``SUM_COLUMNS`` for links with a common rater. Links must be distinct, smaller id first."""
    spark = links_df.sparkSession
    ratings_df = matrix.latest.dropna(subset=PAIR_KEY)
    if links_df.count() < matrix.businesses.count():
        endpoints_df = materialize(distinct_endpoints(links_df), "ends")
        ratings_df = matrix.by_business.join(ratings_df, endpoints_df, "left_semi")

    neighbours = F.array(NEIGHBOUR).alias("neighbours")
    stripes_df = links_df.select(BUSINESS, neighbours)
    heavy_users_df = matrix.users.filter(
        F.col("n_businesses") > LARGE_GROUP_TILES * tile_size(spark)
    )
    if not heavy_users_df.isEmpty():
        heavy_users_df = materialize(heavy_users_df.select(USER), "giant-users")
        heavy_ratings_df = matrix.by_user.join(
            ratings_df, heavy_users_df, "left_semi"
        ).withColumn("line_no", F.lit(0))
        ratings_df = matrix.by_user.join(ratings_df, heavy_users_df, "left_anti")
        co_ratings_df = join_common_ratings(RatingMatrix.of(heavy_ratings_df), links_df)
        co_ratings_df = co_ratings_df.select(
            BUSINESS, neighbours, "x", F.array("y").alias("ys")
        )
        stripes_df = stripes_df.unionByName(co_ratings_df, allowMissingColumns=True)
    stripes_df = stripes_df.unionByName(
        _build_stripes(ratings_df), allowMissingColumns=True
    )

    # Hot businesses are salted. Only one salt gets a link's request row, so filter after merging.
    join_key = matrix.by_business
    salt = F.when(
        join_key.is_hot(), F.pmod(F.xxhash64(USER, "neighbours"), F.lit(join_key.salts))
    )
    is_request = F.isnull("ys")
    _, *sum_aggs = co_rating_sums(F.col("x"), F.col("ys")[F.col("place")])
    partial_sums_df = (
        stripes_df.withColumn("slice", salt)
        # Stripes explode into far more rows, so partitions must not be coalesced by size.
        .repartition(estimate_co_rating_partitions(matrix), BUSINESS, "slice")
        .select(
            BUSINESS,
            "slice",
            "x",
            "ys",
            F.posexplode("neighbours").alias("place", NEIGHBOUR),
        )
        .groupBy(*NEIGHBOUR_KEY, "slice")
        .agg(
            F.bool_or(is_request).alias("wanted"),
            F.count_if(~is_request).alias("support"),
            *sum_aggs
        )
    )
    is_unsalted = F.isnull("slice")
    is_match = F.col("wanted") & (F.col("support") > 0)
    partial_sums_df = materialize(
        partial_sums_df.filter(is_match | ~is_unsalted), "summed-links"
    )
    merge_aggs = F.bool_or("wanted").alias("wanted"), *(
        F.sum(name).alias(name) for name in SUM_COLUMNS
    )
    merged_df = (
        partial_sums_df.filter(~is_unsalted).groupBy(NEIGHBOUR_KEY).agg(*merge_aggs)
    )
    unsalted_df = partial_sums_df.filter(is_unsalted).drop("slice")
    return (
        unsalted_df.unionByName(merged_df)
        .filter(is_match)
        .select(*NEIGHBOUR_KEY, *SUM_COLUMNS)
    )


def _build_stripes(ratings_df: DataFrame) -> DataFrame:
    """Pair each score ``x`` with the user's ``neighbours`` and scores ``ys`` from that business on."""
    history = F.sort_array(F.collect_list(F.struct(BUSINESS, "score")))
    history_arrays = history[BUSINESS].alias("neighbours"), history["score"].alias("ys")
    position = F.col("place")
    suffixes = (
        F.slice(name, position + 1, F.size(name)).alias(name)
        for name in ("neighbours", "ys")
    )
    return (
        ratings_df.repartition(USER)
        .groupBy(USER)
        .agg(*history_arrays)
        .select("*", F.posexplode("neighbours").alias("place", BUSINESS))
        .select(USER, BUSINESS, F.col("ys")[position].alias("x"), *suffixes)
    )
