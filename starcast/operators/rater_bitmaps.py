"""Find the common raters of given links by intersecting the rater sets of their endpoints.

A self-join on user finds all links at once, but is quadratic in history length no matter how few
links are needed. Instead, users get integer indices and each business stores its raters as a
compressed bitmap: the non-empty 64-bit words, each with the scores of its set bits in order. For
each link, the raters of the smaller endpoint probe the bitmap of the larger one. The cost per link
is bounded by the smaller endpoint's rater count, regardless of history length, and only the
requested links are generated.

Bitmaps are split into shards of bounded size, and the probe lists are sharded the same way. Row
size does not grow with business popularity, and each shard is shuffled once, not once per link.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, NEIGHBOUR_KEY, NEIGHBOUR, USER
from starcast.operators.matrix import RatingMatrix
from starcast.operators.skew import plan_join_keys, look_up, plan_many_to_many_join
from starcast.sources.scratch import materialize, materialize_all

# Upper bound on the average number of raters per shard.
_SHARD_RATERS = 256

# Shard counts are powers of this factor, which limits the distinct shardings needed per business.
_SHARD_GROWTH_FACTOR = 4

_WORD_BITS = 64


def join_common_ratings(matrix: RatingMatrix, links: DataFrame) -> DataFrame:
    """Return one row per link and common rater, with the endpoint scores ``x`` and ``y``."""
    links = _orient_links_by_size(matrix, links)
    probes, bitmaps = _build_lists_and_bitmaps(matrix, links)

    link_probes = plan_many_to_many_join(links, ["small", "n_shards"], "n_probes").join(
        links, probes
    )
    (by_large,) = plan_join_keys(links, "large")
    link_probes, bitmaps, salt = by_large.spread(link_probes, bitmaps, "_salt")
    joined = link_probes.join(
        bitmaps.hint("merge") if salt else bitmaps, ["large", "shard", *salt]
    )

    rater, word = F.col("rater"), F.col("word")
    mask = F.get("masks", word)
    bit = (rater % _WORD_BITS).cast("int")
    lower_bits = F.bitwise_not(
        F.call_function("shiftleft", F.lit(-1).cast("long"), bit)
    )
    small_score = F.col("scores")[F.col("place")]
    large_score = F.col("word_scores")[word][F.bit_count(mask.bitwiseAND(lower_bits))]

    def restore_link_order(small: Column, large: Column) -> list[Column]:
        orderings = (small, large), (large, small)
        return [
            F.when(F.col("is_small_first"), first).otherwise(second)
            for first, second in orderings
        ]

    endpoints = (F.col("small"), F.col("large"))
    scores = (small_score, large_score)
    return (
        joined.select("*", F.posexplode("raters").alias("place", "rater"))
        .withColumn(
            "word", (F.array_position("word_nos", _word_index(rater)) - 1).cast("int")
        )
        .filter(F.bit_get(mask, bit).eqNullSafe(1))
        .select(*restore_link_order(*endpoints), *restore_link_order(*scores))
        .toDF(*NEIGHBOUR_KEY, "x", "y")
    )


def _orient_links_by_size(matrix: RatingMatrix, links: DataFrame) -> DataFrame:
    """Label each link's endpoints ``small`` and ``large`` by rater count, dropping unrated ones.

    The large endpoint has ``n_shards`` shards, and the small endpoint's raters fall into at most
    ``n_probes`` of them.
    """
    rater_counts = matrix.businesses.select(BUSINESS, "n_raters")
    with_counts = look_up(
        links.select(NEIGHBOUR_KEY),
        *((key, rater_counts.toDF(key, f"n_{key}")) for key in NEIGHBOUR_KEY),
    )
    business, neighbour = (
        F.struct(F.col(f"n_{key}").alias("n"), F.col(key).alias("id"))
        for key in NEIGHBOUR_KEY
    )
    small = F.least(business, neighbour)
    large = F.greatest(business, neighbour)
    exponent = F.greatest(
        F.ceil(F.log(float(_SHARD_GROWTH_FACTOR), large["n"] / _SHARD_RATERS)), F.lit(0)
    )
    n_shards = F.pow(F.lit(_SHARD_GROWTH_FACTOR), exponent).cast("long")
    oriented = with_counts.dropna().select(
        small["id"].alias("small"),
        large["id"].alias("large"),
        (large["id"] == F.col(NEIGHBOUR)).alias("is_small_first"),
        n_shards.alias("n_shards"),
        F.least(small["n"], n_shards).alias("n_probes"),
    )
    return materialize(oriented, "oriented-links")


def _build_lists_and_bitmaps(matrix: RatingMatrix, links: DataFrame) -> list[DataFrame]:
    """Build bitmaps for the large endpoints and matching sharded probe lists for the small ones."""
    endpoint_structs = (
        F.struct(
            F.col(side).alias(BUSINESS),
            "n_shards",
            F.lit(side == "large").alias("is_large"),
        )
        for side in ("small", "large")
    )
    endpoints, rater_indices = materialize_all(
        ends=links.select(F.inline(F.array(*endpoint_structs))).distinct(),
        raters=matrix.users.select(
            USER, F.monotonically_increasing_id().alias("rater")
        ),
    )
    ratings = matrix.by_user.join(
        matrix.by_business.join(matrix.latest, endpoints, "left_semi"), rater_indices
    )
    ratings = matrix.by_business.join(
        materialize(ratings.drop(USER), "numbered"), endpoints, "inner"
    )
    ratings = ratings.withColumn("word_no", _word_index(F.col("rater")))
    ratings = ratings.withColumn("shard", F.pmod(F.xxhash64("word_no"), "n_shards"))

    sorted_ratings = F.sort_array(F.collect_list(F.struct("rater", "score")))
    probes = (
        ratings.filter(~F.col("is_large"))
        .groupBy(F.col(BUSINESS).alias("small"), "n_shards", "shard")
        .agg(
            sorted_ratings["rater"].alias("raters"),
            sorted_ratings["score"].alias("scores"),
        )
    )
    bit = F.expr(f"shiftleft(1L, int(rater % {_WORD_BITS}))")
    words = F.collect_list(F.struct("word_no", "mask", "scores"))
    bitmaps = (
        ratings.filter("is_large")
        .groupBy(F.col(BUSINESS).alias("large"), "shard", "word_no")
        .agg(F.bit_or(bit).alias("mask"), sorted_ratings["score"].alias("scores"))
        .groupBy("large", "shard")
        .agg(
            words["word_no"].alias("word_nos"),
            words["mask"].alias("masks"),
            words["scores"].alias("word_scores"),
        )
    )
    return materialize_all(probes=probes, bitmaps=bitmaps)


def _word_index(rater: Column) -> Column:
    return F.shiftright(rater, _WORD_BITS.bit_length() - 1)
