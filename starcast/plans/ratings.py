"""Jobs that clean, profile and encode the ratings and requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, PAIR_KEY, USER
from starcast.operators import ids, inventory
from starcast.operators.cleaning import is_valid_rating, is_valid_request
from starcast.operators.matrix import (
    build_history_lists,
    build_history_shards,
    latest_per_pair,
    build_rater_maps,
    score_stats,
)
from starcast.operators.skew import plan_join_keys
from starcast.operators.tabulate import union_with_label
from starcast.plans.inputs import TRAINING_TABLES, Data, Inputs
from starcast.sources.buckets import build_bucket_filter, read_bucketed, write_bucketed
from starcast.sources.fingerprints import digest_rows, fingerprint
from starcast.sources.outputs import get_or_write_folder, get_or_compute_table
from starcast.sources.scratch import materialize, new_scratch_path


def clean_ratings(spark: SparkSession, data: Data) -> DataFrame:
    """Filter and cast the training ratings that have both ids and stars starting with a digit."""
    return Inputs(spark, data).ratings


def clean_requests(spark: SparkSession, data: Data) -> DataFrame:
    """Return the pairs to predict, dropping header rows and rows with a missing id."""
    return Inputs(spark, data).requests


def holdout_truth(spark: SparkSession, data: Data) -> DataFrame:
    """Deduplicate the holdout set to the latest valid ground-truth rating per pair."""
    return Inputs(spark, data).truth


def preview_ratings(spark: SparkSession, data: Data, n: int = 5) -> DataFrame:
    """Return the first ``n`` valid ratings of the training file, to check that it parses."""
    return Inputs(spark, data).ratings.orderBy("line_no").limit(n)


def latest_ratings(spark: SparkSession, data: Data) -> DataFrame:
    """Return the latest score for each user-business pair."""
    return latest_per_pair(Inputs(spark, data).ratings)


def business_rater_maps(spark: SparkSession, data: Data) -> DataFrame:
    """Export each business's raters as maps from user to score, sharded to a bounded size."""
    return build_rater_maps(Inputs(spark, data).matrix)


def requested_business_raters(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write raters bucketed by business, and return the raters of the requested businesses.

    Reruns on the same ratings reuse the ``raters`` table and read only the buckets they need.
    """
    inputs = Inputs(spark, data)
    output_dir = output or new_scratch_path(spark, "rater-store")
    source_fingerprint = fingerprint(inputs.ratings)

    def write_raters(path: str) -> None:
        raters = latest_per_pair(inputs.ratings).select(BUSINESS, USER, "score")
        write_bucketed(raters, path, BUSINESS, source_fingerprint.n_rows)

    raters_path = get_or_write_folder(
        spark, f"{output_dir}/raters", source_fingerprint, write_raters
    )
    requested_ids = materialize(inputs.requests.select(BUSINESS).distinct(), "asked")
    raters = read_bucketed(
        spark, raters_path, build_bucket_filter(requested_ids, BUSINESS)
    )
    (business_key,) = plan_join_keys(raters, BUSINESS)
    return business_key.join(raters, requested_ids, "left_semi")


def user_histories(spark: SparkSession, data: Data) -> DataFrame:
    """Export each user's full history as one sorted list of businesses and scores."""
    return build_history_lists(Inputs(spark, data).ratings)


def user_history_shards(spark: SparkSession, data: Data) -> DataFrame:
    """Export each user's history as sorted lists, sharded to a bounded size."""
    return build_history_shards(Inputs(spark, data).matrix)


def user_rating_stats(spark: SparkSession, data: Data) -> DataFrame:
    """Compute summary statistics over all of each user's scores."""
    return score_stats(Inputs(spark, data).ratings, USER, "n_ratings")


def business_rating_stats(spark: SparkSession, data: Data) -> DataFrame:
    """Compute summary statistics for each business, using each rater's latest score."""
    return score_stats(latest_ratings(spark, data), BUSINESS, "n_raters")


def rating_matrix_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Compute exact counts of ratings, requests, ids and cold starts, plus the global mean."""
    inputs = Inputs(spark, data)
    return inventory.matrix_summary(inputs.ratings, inputs.requests)


def approx_entity_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate distinct user, business and pair counts in one scan, for cluster sizing."""
    inputs = Inputs(spark, data)
    return inventory.approx_counts(inputs.ratings, inputs.requests)


def input_integrity_report(spark: SparkSession, data: Data) -> DataFrame:
    """Count dropped rows, duplicate pairs, and rows with no matching profile or check-ins."""
    inputs = Inputs(spark, data)
    foreign_keys = {
        "n_no_user": (USER, inputs.raw("user_profiles")),
        "n_no_business": (BUSINESS, inputs.raw("businesses")),
        "n_no_checkins": (BUSINESS, inputs.raw("checkins")),
    }
    reports = {
        name: inventory.integrity_counts(inputs.raw(name), is_valid, foreign_keys)
        for name, is_valid in {
            "ratings": is_valid_rating(),
            "request_pairs": is_valid_request(),
        }.items()
    }
    return union_with_label("table_name", reports)


def input_fingerprints(spark: SparkSession, data: Data) -> DataFrame:
    """Compute an order-independent digest of each input of the main job, for change detection."""
    inputs = Inputs(spark, data)
    table_names = [*TRAINING_TABLES, "request_pairs"]
    return union_with_label(
        "table_name", {name: digest_rows(inputs.raw(name)) for name in table_names}
    )


def referenced_profiles(spark: SparkSession, data: Data) -> DataFrame:
    """Return the profiles and check-in rows referenced by at least one rating or request."""
    inputs = Inputs(spark, data)
    tables = {
        "user": inputs.raw("user_profiles").select(USER, "review_count"),
        "business": inputs.raw("businesses").select(BUSINESS, "review_count"),
        "checkin": inputs.raw("checkins").select(BUSINESS, F.lit(None).cast("long")),
    }
    aligned = {
        kind: table.toDF("entity_id", "review_count") for kind, table in tables.items()
    }
    return inventory.filter_referenced_profiles(
        union_with_label("kind", aligned), inputs.ratings, inputs.requests
    )


def id_dictionaries(spark: SparkSession, data: Data) -> DataFrame:
    """Assign zero-based indices to all users and to all businesses, in id order."""
    return _build_id_dictionary(Inputs(spark, data))


def recode_ratings(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write the ratings with integer-encoded ids, and return them with the string ids decoded.

    Writes the ``dictionary`` and ``ratings`` tables and reads the result only from those. A rerun
    writes only the missing tables; a run on different input raises ``SourceMismatchError``.
    """
    inputs = Inputs(spark, data)
    output_dir = output or new_scratch_path(spark, "recoded")
    source_fingerprint = fingerprint(inputs.ratings, inputs.requests)
    dictionary = get_or_compute_table(
        spark,
        f"{output_dir}/dictionary",
        source_fingerprint,
        lambda: _build_id_dictionary(inputs),
    )
    encoded = get_or_compute_table(
        spark,
        f"{output_dir}/ratings",
        source_fingerprint,
        lambda: ids.encode_ids(inputs.ratings, dictionary),
    )
    decoded = ids.decode_ids(encoded, dictionary)
    return decoded.select("line_no", "user_idx", "business_idx", "score", *PAIR_KEY)


def _build_id_dictionary(inputs: Inputs) -> DataFrame:
    indexed = ids.index_ids(ids.mentioned_ids(inputs.ratings, inputs.requests))
    return indexed.select("kind", "entity_id", "idx", "in_ratings", "in_requests")
