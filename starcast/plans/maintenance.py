"""Jobs that apply incremental updates to stored tables.

A new ``output`` folder is initialized from the base tables. Rerunning a job on the same folder
applies only new data, so replaying a batch is idempotent. A folder that was initialized from
different base tables is rejected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, PAIR_KEY, USER
from starcast.concurrency import run_concurrently
from starcast.functions.numeric import null_if_nan
from starcast.models.boosting import HYBRID_BOOSTING
from starcast.models.hybrid import predict_hybrid
from starcast.models.tree_growth import BoostingParams
from starcast.operators import ingest, updates
from starcast.operators.cleaning import clean_updates
from starcast.operators.features import (
    FINAL_FEATURES,
    ProfileFeatures,
    derive_user_features,
)
from starcast.operators.item_cf import predict_item_cf
from starcast.operators.prediction_changes import compare_predictions
from starcast.operators.similarity_updates import (
    StoredSimilarity,
    read_changed_histories,
    compute_sum_deltas,
)
from starcast.operators.tabulate import union_with_label
from starcast.plans.delivery import deliver
from starcast.plans.inputs import Data, Inputs
from starcast.sources.outputs import get_or_compute_table
from starcast.sources.predictions_csv import commits, tables_of, write_predictions
from starcast.sources.scratch import materialize, materialize_all, new_scratch_path
from starcast.sources.versioned_table import VersionedTable


def merge_rating_updates(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Upsert new and changed ratings into the stored matrix, keeping the latest for each pair."""
    inputs = Inputs(spark, data)
    path = output or new_scratch_path(spark, "ratings")
    table = updates.open_rating_table(spark, path, inputs.ratings)
    _upsert_feed(inputs, table)
    return table.read().drop("rated_at")


def upsert_business_profiles(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Upsert business profiles, including attributes, from the last valid line for each business."""
    inputs = Inputs(spark, data)
    base_df = inputs.raw("businesses").withColumn("stars", null_if_nan(F.col("stars")))
    path = output or new_scratch_path(spark, "businesses")
    table = updates.open_profile_table(spark, path, base_df, BUSINESS)
    updates_df = _materialize_accepted_lines(
        ingest.parse_business_lines(inputs.raw("inbox_lines"))
    )
    updates.apply_delivery(table, updates_df, ["line_id"])
    return table.read().drop("attributes")


def refresh_user_features(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Recompute stored features only for users with a profile in the incoming batch."""
    inputs = Inputs(spark, data)
    base_df = derive_user_features(inputs.raw("user_profiles"))
    path = output or new_scratch_path(spark, "user-features")
    table = updates.open_profile_table(spark, path, base_df, USER)
    updates_df = _materialize_accepted_lines(
        ingest.parse_user_lines(inputs.raw("inbox_lines"))
    )
    updates.apply_delivery(
        table, derive_user_features(updates_df, keep=["line_id"]), ["line_id"]
    )
    model_features = [name for name in FINAL_FEATURES if name in base_df.columns]
    return table.read().select(USER, *model_features, "line_id")


def refresh_item_similarity(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Update the similarities affected by new ratings and return them with their initial values.

    Maintains the ``ratings``, ``sums`` and ``similarity`` tables. The result matches a full rebuild.
    """
    inputs = Inputs(spark, data)
    output_dir = output or new_scratch_path(spark, "similarity")
    ratings_table = updates.open_rating_table(
        spark, f"{output_dir}/ratings", inputs.ratings
    )
    similarity = StoredSimilarity(spark, output_dir)
    similarity.refresh(ratings_table)
    _upsert_feed(inputs, ratings_table)
    similarity.refresh(ratings_table)
    return similarity.beside_first_weights()


def similarity_sum_deltas(spark: SparkSession, data: Data) -> DataFrame:
    """Compute how the updates change each item pair's six similarity sums, for external replicas."""
    return compute_sum_deltas(
        read_changed_histories(
            _build_merged_scratch_table(Inputs(spark, data)), since=0
        )
    )


def prediction_refresh_job(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Publish collaborative filtering predictions before and after the updates, and compare them.

    Both runs are committed to the output path. The ``answers`` and ``changes`` tables are stored in
    its ``_tables`` folder, under the ``source`` recorded in the second commit. Rerunning with the
    same input is idempotent, while different input produces separate tables and runs.
    """
    inputs = Inputs(spark, data)
    output_dir = output or new_scratch_path(spark, "refreshed")
    base_fingerprint, updated_fingerprint = run_concurrently(
        spark,
        lambda: inputs.fingerprint("ratings", "request_pairs"),
        lambda: inputs.fingerprint("ratings", "request_pairs", "rating_updates"),
    )

    def predict_before_and_after() -> DataFrame:
        ratings_table = _build_merged_scratch_table(inputs)

        def predict(ratings_df: DataFrame) -> DataFrame:
            return materialize(predict_item_cf(inputs.requests, ratings_df), "answers")

        # Item CF reads the ratings several times, and each read would otherwise re-merge the versions.
        before_df = updates.as_ratings(ratings_table.read(0))
        after_df = materialize(
            updates.as_ratings(ratings_table.read()), "merged-ratings"
        )
        return compare_predictions(
            *run_concurrently(
                spark, lambda: predict(before_df), lambda: predict(after_df)
            )
        )

    tables_dir = tables_of(spark, output_dir, updated_fingerprint.digest)
    predictions_df = get_or_compute_table(
        spark, f"{tables_dir}/answers", updated_fingerprint, predict_before_and_after
    )
    get_or_compute_table(
        spark,
        f"{tables_dir}/changes",
        updated_fingerprint,
        lambda: predictions_df.filter("is_changed"),
    )

    # Republishing the base run would roll readers back to the pre-update predictions.
    published_digests = [commit.source for commit in commits(spark, output_dir)]
    if base_fingerprint.digest not in published_digests:
        old_predictions_df = predictions_df.withColumn(
            "prediction", F.col("old_prediction")
        )
        write_predictions(old_predictions_df, output_dir, base_fingerprint.digest)
    if published_digests[-1:] != [updated_fingerprint.digest]:
        write_predictions(predictions_df, output_dir, updated_fingerprint.digest)
    return predictions_df


def delivery_scoring_job(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    params: BoostingParams = HYBRID_BOOSTING,
) -> DataFrame:
    """Ingest a batch of ratings and profiles, retrain the hybrid model and score the batch's requests.

    Maintains the ``ratings``, ``businesses``, ``user_profiles``, ``checkins`` and ``rejected``
    tables, and writes ``predictions`` as CSV. Incoming ratings are ordered after all rows of the
    training file, and the last incoming line for an ID overwrites its entire profile.
    """
    inputs = Inputs(spark, data)
    output_dir = output or new_scratch_path(spark, "delivery")
    inbox_df = inputs.raw("inbox_lines")
    parsed_dfs = {
        "ratings": ingest.parse_rating_lines(inbox_df),
        "request_pairs": ingest.parse_request_lines(inbox_df),
        "businesses": ingest.parse_business_lines(inbox_df),
        "user_profiles": ingest.parse_user_lines(inbox_df),
        "checkins": ingest.parse_checkin_lines(inbox_df),
    }
    parsed_dfs = dict(zip(parsed_dfs, materialize_all(**parsed_dfs)))
    rejected_df = union_with_label(
        "table_name",
        {name: ingest.filter_rejected(df) for name, df in parsed_dfs.items()},
    )
    updates.add_new_rows(
        VersionedTable(spark, f"{output_dir}/rejected", ["line_id"]), rejected_df
    )

    def upsert_profiles(name: str, key: str) -> DataFrame:
        table = updates.open_profile_table(
            spark, f"{output_dir}/{name}", inputs.raw(name), key
        )
        updates.apply_delivery(
            table, ingest.filter_accepted(parsed_dfs[name]), ["line_id"]
        )
        return table.read()

    new_ratings_df = ingest.filter_accepted(parsed_dfs["ratings"])
    ratings_df, *profiles = run_concurrently(
        spark,
        lambda: updates.extend_ratings(
            spark, f"{output_dir}/ratings", inputs.ratings, new_ratings_df
        ),
        lambda: upsert_profiles("businesses", BUSINESS),
        lambda: upsert_profiles("user_profiles", USER),
        lambda: upsert_profiles("checkins", BUSINESS),
    )
    # Both predictors read the ratings several times, and each read would otherwise re-merge the versions.
    ratings_df = materialize(ratings_df.drop("line_id"), "merged-ratings")
    profiles = ProfileFeatures.of(*profiles).stored(FINAL_FEATURES)
    predictions_df = predict_hybrid(
        ingest.filter_accepted(parsed_dfs["request_pairs"]),
        ratings_df,
        profiles,
        params,
    )
    result_cols = [
        "n_filled",
        "cf_prediction",
        "model_prediction",
        "prediction",
        "truth",
    ]
    return deliver(
        predictions_df.select("line_id", *PAIR_KEY, *result_cols),
        f"{output_dir}/predictions",
    )


def _upsert_feed(inputs: Inputs, table: VersionedTable) -> None:
    updates_df = clean_updates(inputs.raw("rating_updates"))
    updates.apply_delivery(table, updates_df, updates.UPDATE_ORDER)


def _build_merged_scratch_table(inputs: Inputs) -> VersionedTable:
    """Create a scratch table with the base ratings as version 0 and the updates applied on top."""
    path = new_scratch_path(inputs.spark, "ratings")
    table = updates.open_rating_table(inputs.spark, path, inputs.ratings)
    _upsert_feed(inputs, table)
    return table


def _materialize_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    # Filtering before materializing would make Spark re-parse each line for every validated field.
    return ingest.filter_accepted(materialize(parsed_df, "parsed-lines"))
