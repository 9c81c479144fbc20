"""Businesses with largely the same raters, found by MinHash banding and verified exactly.

Businesses and raters travel as numbers, and a business's raters as lists of bounded size.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, NEIGHBOUR_KEY, USER
from starcast.operators.matrix import RatingMatrix
from starcast.operators.skew import tiled_self_join
from starcast.sources.scratch import materialize, materialize_all

_HASHES_PER_BAND = 2

# Signatures are aggregated a few bands per row, which keeps the aggregate within code generation.
_BANDS_PER_ROW = 16

# A list of a business's raters has up to so many on average.
_SHARD_RATERS = 1024

# What travels with a business, in the order by which two of them are compared.
_BUSINESS_METADATA_COLUMNS = ["n_raters", "number", "n_shards"]


def find_shared_audience_links(
    matrix: RatingMatrix,
    min_jaccard: float = 0.2,
    min_raters: int = 10,
    recall: float = 0.998,
) -> DataFrame:
    """``(business_id, neighbour_id, support, jaccard)`` where the raters overlap enough.

    Every returned figure is exact. A link right at ``min_jaccard`` is found with probability
    ``recall``, and a stronger one more surely.
    """
    if not (0 < min_jaccard < 1 and 0 < recall < 1):
        raise ValueError("min_jaccard and recall must lie strictly between 0 and 1")
    n_bands = math.log(1 - recall) / math.log(1 - min_jaccard**_HASHES_PER_BAND)
    n_shards = F.pow(
        F.lit(2), F.ceil(F.log2(F.ceil(F.col("n_raters") / _SHARD_RATERS)))
    )
    number = F.monotonically_increasing_id()
    businesses, users = materialize_all(
        businesses=matrix.businesses.filter(F.col("n_raters") >= min_raters).select(
            BUSINESS,
            number.alias("number"),
            "n_raters",
            n_shards.cast("int").alias("n_shards"),
        ),
        raters=matrix.users.select(USER, number.alias("rater_no")),
    )
    rated = matrix.by_user.join(matrix.latest.select(USER, BUSINESS), users)
    rated = matrix.by_business.join(rated, businesses, "inner")
    shards = materialize(_shard_raters(rated), "audiences")
    buckets = _assign_lsh_buckets(shards, math.ceil(n_bands))
    candidates = materialize(_candidates(buckets, min_jaccard), "audience-candidates")

    jaccard = F.col("support") / (F.col("n_fewer") + F.col("n_more") - F.col("support"))
    links = _count_common_raters(candidates, shards).withColumn("jaccard", jaccard)
    links = links.filter(F.col("jaccard") >= min_jaccard)
    for end, name in zip(("small", "large"), NEIGHBOUR_KEY):
        links = links.join(businesses.select("number", BUSINESS).toDF(end, name), end)
    links = links.select(
        F.least(*NEIGHBOUR_KEY), F.greatest(*NEIGHBOUR_KEY), "support", "jaccard"
    )
    return links.toDF(*NEIGHBOUR_KEY, "support", "jaccard")


def _shard_raters(rated: DataFrame) -> DataFrame:
    """The ``raters`` of each business, dealt out over its ``n_shards`` rows by their hashes."""
    return (
        rated.withColumn("shard", F.pmod(F.xxhash64(USER), "n_shards").cast("int"))
        .repartition("number", "shard")
        .groupBy("number", "shard", "n_raters", "n_shards")
        .agg(
            F.collect_list(USER).alias("users"),
            F.collect_list("rater_no").alias("raters"),
        )
    )


def _assign_lsh_buckets(shards: DataFrame, n_bands: int) -> DataFrame:
    """Each business once per band, with the ``bucket`` that its raters put it in.

    A shard's raters lie together, so they leave one partial signature to shuffle.
    """
    parts = F.sequence(F.lit(1), F.lit(math.ceil(n_bands / _BANDS_PER_ROW)))
    raters = shards.select(*_BUSINESS_METADATA_COLUMNS, F.explode("users").alias(USER))
    raters = raters.withColumn("part", F.explode(parts))
    raters = raters.withColumn("rater", F.xxhash64(USER, "part"))
    minima = [
        F.min(F.xxhash64("rater", F.lit(seed)))
        for seed in range(_BANDS_PER_ROW * _HASHES_PER_BAND)
    ]
    bands = [
        F.xxhash64(*minima[band::_BANDS_PER_ROW]) for band in range(_BANDS_PER_ROW)
    ]
    return (
        raters.groupBy(*_BUSINESS_METADATA_COLUMNS, "part")
        .agg(F.array(*bands).alias("buckets"))
        .select(F.explode("buckets").alias("bucket"), *_BUSINESS_METADATA_COLUMNS)
    )


def _candidates(buckets: DataFrame, min_jaccard: float) -> DataFrame:
    """Businesses of comparable size that share a bucket, the one with fewer raters first."""
    sized = buckets.withColumn("size", F.count("*").over(Window.partitionBy("bucket")))
    shared = materialize(sized.filter("size > 1"), "buckets")
    a, b = (
        F.struct(*(f"{side}.{name}" for name in _BUSINESS_METADATA_COLUMNS))
        for side in "ab"
    )
    small, large = F.least(a, b), F.greatest(a, b)
    return (
        tiled_self_join(shared, "bucket", "number", F.col("size"))
        .filter((a != b) & (small["n_raters"] / large["n_raters"] >= min_jaccard))
        .select(
            *(
                end[name]
                for end in (small, large)
                for name in _BUSINESS_METADATA_COLUMNS
            )
        )
        .toDF("n_fewer", "small", "small_shards", "n_more", "large", "large_shards")
        .distinct()
    )


def _count_common_raters(candidates: DataFrame, shards: DataFrame) -> DataFrame:
    """Intersect each shard of a candidate's larger business with one of its smaller business.

    Numbers of shards are powers of two, so no other shard can have any of the same raters.
    """
    met = candidates.withColumn(
        "large_shard", F.explode(F.sequence(F.lit(0), F.col("large_shards") - 1))
    ).withColumn("small_shard", F.col("large_shard") % F.col("small_shards"))
    for end in ("small", "large"):
        key = [end, f"{end}_shard"]
        met = met.join(
            shards.select("number", "shard", "raters").toDF(*key, f"{end}_raters"), key
        )
    n_common = F.size(F.array_intersect("small_raters", "large_raters"))
    return met.groupBy("small", "large", "n_fewer", "n_more").agg(
        F.sum(n_common).alias("support")
    )
