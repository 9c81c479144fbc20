"""Jobs that build and inspect model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, PAIR_KEY
from starcast.operators.attributes import attribute_flags, flatten_attributes
from starcast.operators.engagement import engagement_features
from starcast.operators.features import (
    FEATURE_ORDER,
    FINAL_FEATURES,
    LOW_SCORE,
    PRESETS,
    STAR_FEATURES,
    ProfileFeatures,
    RatingStatFeatures,
    adjusted_user_average,
    derive_business_features,
    derive_user_features,
    build_preset_vectors,
    scale_where,
    with_review_lengths,
)
from starcast.operators.friends import extract_friendships, with_friend_ratings
from starcast.operators.imputation import (
    coverage_report,
    fill_missing,
    missing_value_report,
    warn_missing_feature,
)
from starcast.operators.profiling import approx_percentiles, correlation_matrix
from starcast.operators.tabulate import union_with_label
from starcast.operators.wide_attributes import (
    MAX_COLUMNS,
    unpivot_attributes,
    pivot_attributes,
)
from starcast.plans.inputs import Data, Inputs
from starcast.sources.fingerprints import fingerprint
from starcast.sources.outputs import (
    get_or_write_folder,
    get_or_compute_table,
    write_table,
)
from starcast.sources.scratch import materialize, new_scratch_path

_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def business_features(spark: SparkSession, data: Data) -> DataFrame:
    """Derive each business's features from its profile and check-ins, without imputation."""
    inputs = Inputs(spark, data)
    return derive_business_features(inputs.raw("businesses"), inputs.raw("checkins"))


def user_features(spark: SparkSession, data: Data) -> DataFrame:
    """Derive each user's votes, award years, friend counts and account age, without imputation."""
    return derive_user_features(Inputs(spark, data).raw("user_profiles"))


def training_feature_table(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write every rating with its model features, imputing missing values with training means."""
    inputs = Inputs(spark, data)
    profiles = inputs.profiles()
    training_df = profiles.attach(inputs.ratings, FINAL_FEATURES)
    training_df = fill_missing(
        training_df, profiles.means(inputs.ratings, FINAL_FEATURES)
    )
    training_df = training_df.select("line_no", *PAIR_KEY, *FINAL_FEATURES, "score")
    return write_table(
        training_df, output or new_scratch_path(spark, "training-features")
    )


def scoring_feature_table(spark: SparkSession, data: Data) -> DataFrame:
    """Add model features to every request, imputing missing values with the request means."""
    inputs = Inputs(spark, data)
    return inputs.profiles().filled(inputs.requests, FINAL_FEATURES)


def stored_feature_lookup(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write profile features to a bucketed store and look them up per request, without imputation.

    Later runs on the same profiles reuse the ``features`` store and read only the buckets needed.
    """
    inputs = Inputs(spark, data)
    output_dir = output or new_scratch_path(spark, "feature-store")
    source_fingerprint = inputs.fingerprint("businesses", "user_profiles", "checkins")
    store_path = get_or_write_folder(
        spark,
        f"{output_dir}/features",
        source_fingerprint,
        lambda path: inputs.profiles().save(path),
    )
    profiles = ProfileFeatures.load(spark, store_path, only_for=inputs.requests)
    return profiles.attach(inputs.requests, FINAL_FEATURES)


def preset_feature_vectors(spark: SparkSession, data: Data) -> DataFrame:
    """Build each rating's feature vector and label for all nine feature sets."""
    vectors_df = build_preset_vectors(Inputs(spark, data).training_rows(FEATURE_ORDER))
    return vectors_df.select("preset", "line_no", "features", "score")


def imputation_report(spark: SparkSession, data: Data) -> DataFrame:
    """Report how often each feature is missing and its imputed value, for training and scoring."""
    inputs = Inputs(spark, data)
    profiles = inputs.profiles()
    reports = {
        side: missing_value_report(profiles.attach(df, FINAL_FEATURES), FINAL_FEATURES)
        for side, df in inputs.sides.items()
    }
    return union_with_label("side", reports)


def feature_coverage(spark: SparkSession, data: Data) -> DataFrame:
    """Report feature coverage of the profile files, warning if a feature is missing for all ratings."""
    inputs = Inputs(spark, data)
    features_df = inputs.profiles().attach(inputs.ratings, FINAL_FEATURES)
    report_df = materialize(coverage_report(features_df, FINAL_FEATURES), "coverage")
    for row in report_df.filter("is_wholly_missing").collect():
        warn_missing_feature(row.feature, row.n_rows)
    return report_df


def approx_feature_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Profile the filled features by approximate percentiles, for ratings and for requests."""
    inputs = Inputs(spark, data)
    profiles = inputs.profiles()

    def compute_percentiles(df: DataFrame) -> DataFrame:
        imputed_df = profiles.filled(df, FINAL_FEATURES)
        long_df = imputed_df.unpivot([], FINAL_FEATURES, "feature", "value")
        return approx_percentiles(long_df, "feature", _PERCENTILES)

    return union_with_label(
        "side", {side: compute_percentiles(df) for side, df in inputs.sides.items()}
    )


def feature_correlation_matrix(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the correlation matrix of the largest feature set and the score, for feature selection."""
    features = PRESETS["fans"]
    return correlation_matrix(
        Inputs(spark, data).training_rows(features), [*features, "score"]
    )


def rating_stat_features(spark: SparkSession, data: Data) -> DataFrame:
    """Add the user's score mean and dispersion and the business's mean to ratings and requests."""
    inputs = Inputs(spark, data)
    stats = RatingStatFeatures(inputs.ratings)
    return union_with_label(
        "side", {side: stats.filled(df) for side, df in inputs.sides.items()}
    )


def friend_rating_features(spark: SparkSession, data: Data) -> DataFrame:
    """Add the count and mean of scores from the user's friends to ratings and requests."""
    inputs = Inputs(spark, data)
    friendships_df = extract_friendships(inputs.raw("user_profiles"))
    return with_friend_ratings(
        union_with_label("side", inputs.sides), friendships_df, inputs.matrix
    )


def review_length_features(spark: SparkSession, data: Data) -> DataFrame:
    """Join each rating to the length, in code points, of every review for its user-business pair."""
    inputs = Inputs(spark, data)
    return with_review_lengths(inputs.ratings.drop("score"), inputs.raw("reviews"))


def low_score_scaled_features(spark: SparkSession, data: Data) -> DataFrame:
    """Scale down both star features for ratings up to two stars, to bias a model towards low scores.

    This depends on the label, so use it only for experiments on training data, never on requests.
    """
    training_df = Inputs(spark, data).training_rows(STAR_FEATURES).drop(*PAIR_KEY)
    return scale_where(training_df, F.col("score") <= LOW_SCORE, STAR_FEATURES)


def leave_one_out_user_average(spark: SparkSession, data: Data) -> DataFrame:
    """Exclude the business's stars from the user's published average to reduce label leakage."""
    inputs = Inputs(spark, data)
    features = ["user_review_count", "user_average_stars", "business_stars"]
    profiles = inputs.profiles(features)
    imputed_dfs = {
        side: profiles.filled(df, features) for side, df in inputs.sides.items()
    }
    return union_with_label("side", imputed_dfs).select(
        "side", "line_no", "user_average_stars", adjusted_user_average()
    )


def business_attributes_flat(spark: SparkSession, data: Data) -> DataFrame:
    """Flatten the nested business attributes into one row per key-value pair."""
    return flatten_attributes(Inputs(spark, data).raw("businesses"))


def business_attributes_wide(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Write the ``attributes`` table with one column per discovered key and return it unpivoted."""
    businesses = Inputs(spark, data).raw("businesses").select(BUSINESS, "attributes")
    output_dir = output or new_scratch_path(spark, "wide")
    source_fingerprint = fingerprint(businesses)
    wide_df = get_or_compute_table(
        spark,
        f"{output_dir}/attributes",
        source_fingerprint,
        lambda: pivot_attributes(businesses, max_columns),
    )
    return unpivot_attributes(wide_df)


def business_attribute_flags(spark: SparkSession, data: Data) -> DataFrame:
    """Encode bike parking and credit card acceptance as 0/1 features."""
    return attribute_flags(Inputs(spark, data).raw("businesses"))


def business_engagement_features(spark: SparkSession, data: Data) -> DataFrame:
    """Count each business's tips, tippers, likes and photos, from tables or JSON lines."""
    inputs = Inputs(spark, data)
    return engagement_features(
        inputs.raw("businesses"), inputs.raw("tips"), inputs.raw("photos")
    )
