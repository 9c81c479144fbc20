"""Input counts and data quality checks to compute before a run."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, PAIR_KEY, USER
from starcast.operators.ids import mentioned_ids
from starcast.operators.tabulate import union_with_label, tabulate
from starcast.sources.scratch import materialize

# Theta sketches keep 2^14 hashes: exact up to that many distinct values, about 0.8% error beyond.
_SKETCH_SIZE_LOG2 = 14


def integrity_counts(
    raw_df: DataFrame,
    is_valid: Column,
    foreign_keys: Mapping[str, tuple[str, DataFrame]],
) -> DataFrame:
    """Return one row with ``n_rows``, ``n_kept``, ``n_repeats`` and counts of unmatched valid rows.

    ``foreign_keys`` maps the name of each unmatched count to an id column and the table it
    references. Rows are aggregated by id before the join, so a hot key joins as a single row.
    """
    valid_counts_df = (
        raw_df.filter(is_valid).groupBy(PAIR_KEY).agg(F.count("*").alias("n"))
    )
    pair_counts_df = materialize(valid_counts_df, "pair-counts")

    def sum_counts(counts_df: DataFrame, offset: int = 0) -> Column:
        return counts_df.agg(F.zeroifnull(F.sum(F.col("n") - offset))).scalar()

    def count_unmatched(key: str, reference_df: DataFrame) -> DataFrame:
        return (
            pair_counts_df.groupBy(key)
            .agg(F.sum("n").alias("n"))
            .join(reference_df, key, "left_anti")
        )

    return raw_df.agg(F.count("*").alias("n_rows")).select(
        "n_rows",
        sum_counts(pair_counts_df).alias("n_kept"),
        sum_counts(pair_counts_df, offset=1).alias("n_repeats"),
        *(
            sum_counts(count_unmatched(*reference)).alias(name)
            for name, reference in foreign_keys.items()
        ),
    )


def matrix_summary(ratings_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return one row with exact rating, pair, id and cold-start counts, and the global mean."""
    is_user = F.col("kind") == "user"
    is_cold_start = ~F.col("in_ratings")
    id_counts_df = mentioned_ids(ratings_df, requests_df).agg(
        F.struct(
            F.count_if(is_user).alias("n_users"),
            F.count_if(~is_user).alias("n_businesses"),
            F.count_if(is_user & is_cold_start).alias("n_cold_users"),
            F.count_if(~is_user & is_cold_start).alias("n_cold_businesses"),
        )
    )
    return (
        ratings_df.agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct(*PAIR_KEY).alias("n_pairs"),
            F.avg("score").alias("global_mean"),
        )
        .withColumns(
            {
                "n_requests": requests_df.agg(F.count("*")).scalar(),
                "ids": id_counts_df.scalar(),
            }
        )
        .select("n_ratings", "n_pairs", "n_requests", "global_mean", "ids.*")
    )


def approx_counts(ratings_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Estimate the distinct users, businesses and pairs in each input and in ``both`` combined.

    A single scan builds one theta sketch per input and metric, so no ids are shuffled.
    """
    metrics = {"n_users": [USER], "n_businesses": [BUSINESS], "n_pairs": PAIR_KEY}
    sketches_df = (
        union_with_label(
            "side",
            {
                "train": ratings_df.select(PAIR_KEY),
                "request": requests_df.select(PAIR_KEY),
            },
        )
        .groupBy("side")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.theta_sketch_agg(F.xxhash64(*id_cols), _SKETCH_SIZE_LOG2).alias(name)
                for name, id_cols in metrics.items()
            ),
        )
    )

    def build_row(label: str, *sides: str) -> dict:
        def mask_other_sides(name: str) -> Column:
            return F.when(F.col("side").isin(*sides), F.col(name))

        def estimate_distinct(name: str) -> Column:
            return F.theta_sketch_estimate(
                F.theta_union_agg(mask_other_sides(name), _SKETCH_SIZE_LOG2)
            )

        n_rows = F.zeroifnull(F.sum(mask_other_sides("n_rows")))
        return {
            "side": label,
            "n_rows": n_rows,
            **{name: estimate_distinct(name) for name in metrics},
        }

    row_specs = [
        build_row("train", "train"),
        build_row("request", "request"),
        build_row("both", "train", "request"),
    ]
    return tabulate(sketches_df, row_specs)


def filter_referenced_profiles(
    profiles_df: DataFrame, ratings_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Return the ``(kind, entity_id)`` profiles referenced by a rating or request.

    Any kind other than ``user`` is treated as a business.
    """
    role = F.when(F.col("kind") == "user", "user").otherwise("business")
    ids_df = mentioned_ids(ratings_df, requests_df).select(
        F.col("kind").alias("role"), "entity_id"
    )
    referenced_df = profiles_df.withColumn("role", role).join(
        ids_df, ["role", "entity_id"], "left_semi"
    )
    return referenced_df.select(profiles_df.columns)
