"""Test that co-ratings are exact regardless of which ratings are excluded from the self-join."""

import random
from collections import Counter
from itertools import combinations_with_replacement

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast.columns import NEIGHBOUR_KEY
from starcast.operators import co_ratings as matching
from starcast.operators import rater_bitmaps
from starcast.operators.co_ratings import CoRatings
from starcast.operators.item_cf import predict_item_cf, support_report
from starcast.operators.matrix import RatingMatrix, build_history_shards
from starcast.operators.requested_pairs import RequestedPairs
from starcast.operators.similarity import corated_similarity
from starcast.plans.inputs import Inputs
from tests.comparison import assert_same_rows
from tests.traffic import record_scratch_tables

RATINGS_SCHEMA = "line_no BIGINT, user_id STRING, business_id STRING, score DOUBLE"

rating_histories = st.lists(
    st.dictionaries(
        st.sampled_from("ABCDEFGHIJ"), st.integers(1, 5).map(float), min_size=3
    ),
    min_size=6,
    max_size=12,
)


@given(histories=rating_histories, min_support=st.integers(2, 6))
@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
def test_links_and_common_raters_match_brute_force(
    spark, as_if_huge, histories, min_support
):
    rows = [
        (0, f"u{n}", b, s)
        for n, history in enumerate(histories)
        for b, s in history.items()
    ]
    co_rating_rows = [
        (a, b, f"u{n}", history[a], history[b])
        for n, history in enumerate(histories)
        for a, b in combinations_with_replacement(sorted(history), 2)
    ]
    support = Counter(row[:2] for row in co_rating_rows)

    co_ratings = CoRatings(
        RatingMatrix.of(spark.createDataFrame(rows, RATINGS_SCHEMA)), min_support
    )
    raters = co_ratings.raters_of(
        co_ratings.supported_sums().select(*NEIGHBOUR_KEY, "support")
    )
    expected = [
        (*row, support[row[:2]])
        for row in co_rating_rows
        if support[row[:2]] >= min_support
    ]
    assert_same_rows(raters, expected)


def test_hot_user_counts_towards_support_without_self_join(spark):
    """The hot user is the tenth common rater; self-joining their history yields 20 billion rows."""
    hot_user_ratings = spark.range(200_000).select(
        "id",
        F.lit("giant"),
        F.col("id").cast("string"),
        (F.col("id") % 2 + 4).cast("double"),
    )
    other_rows = [
        (0, f"u{n}", business, float(n % 3 + 1)) for n in range(9) for business in "01"
    ]
    ratings = spark.createDataFrame(other_rows, RATINGS_SCHEMA).union(hot_user_ratings)

    (link,) = corated_similarity(RatingMatrix.of(ratings)).collect()
    assert link[:3] == ("0", "1", 10)

    requests = ratings.filter("user_id = 'giant'").drop("score")
    branch_counts = predict_item_cf(requests, ratings).groupBy("branch").count()
    assert_same_rows(branch_counts, [("low_support", 200_000)])


def create_dense_ratings(spark, n_users, n_businesses):
    id_exprs = f"string(id % {n_users})", f"string(id div {n_users})"
    ratings = spark.range(n_users * n_businesses).selectExpr(
        "id", *id_exprs, "id % 5 + 1D"
    )
    return spark.createDataFrame([], RATINGS_SCHEMA).union(ratings)


@pytest.fixture
def n_matches(monkeypatch):
    """Record the output row count of each ratings self-join."""
    counts, self_join = [], matching.tiled_self_join

    def spy_self_join(*args):
        joined_df = self_join(*args)
        counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(matching, "tiled_self_join", spy_self_join)
    return counts


def test_nine_hot_users_are_excluded_from_self_join(spark, n_matches):
    """Every business has a tenth rater, so none can be pruned for having too few raters."""
    tenth_ratings = spark.range(200_000).selectExpr(
        "id", "'tenth' || (id div 2)", "string(id)", "3D"
    )
    links = corated_similarity(
        RatingMatrix.of(create_dense_ratings(spark, 9, 200_000).union(tenth_ratings))
    )
    assert_same_rows(links.groupBy("support").count(), [(10, 100_000)])
    assert n_matches == [300_000]


def test_businesses_below_min_support_are_excluded_from_self_join(spark, n_matches):
    assert corated_similarity(
        RatingMatrix.of(create_dense_ratings(spark, 9, 100))
    ).isEmpty()
    assert n_matches == [0]


def test_small_request_batch_joins_fewer_rows_with_same_predictions(
    spark, medium_data, configure, n_matches
):
    inputs = Inputs(spark, medium_data)
    expected = (
        predict_item_cf(inputs.requests, inputs.ratings).orderBy("line_no").take(10)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": 100_000})
    requests = spark.createDataFrame(
        [row[:3] for row in expected], inputs.requests.schema
    )
    assert_same_rows(predict_item_cf(requests, inputs.ratings), expected)
    assert 0 < 5 * n_matches[1] < n_matches[0]


def test_hot_user_produces_bounded_shards_and_only_requested_links(spark):
    ratings = create_dense_ratings(spark, 1, 100_000)
    matrix = RatingMatrix.of(ratings)
    shard_sizes = [
        n for (n,) in build_history_shards(matrix).select(F.size("history")).collect()
    ]
    assert sum(shard_sizes) == 100_000 and max(shard_sizes) < 1200
    assert (
        RequestedPairs(ratings.filter("line_no = 7"), matrix).needed_sums().count()
        == 100_000
    )


def test_bitmap_join_returns_common_ratings_for_requested_links_only(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(rater_bitmaps, "_SHARD_RATERS", 8)
    rng = random.Random(0)
    rater_counts = {
        "hub": 700,
        "large": 300,
        "twin": 300,
        "small": 20,
        "tiny": 3,
        "unasked": 500,
    }
    scores = {
        business: {
            f"u{n}": rng.randint(2, 10) / 2 for n in rng.sample(range(700), n_raters)
        }
        for business, n_raters in rater_counts.items()
    }
    rows = [
        (0, user, b, score)
        for b, user_scores in scores.items()
        for user, score in user_scores.items()
    ]
    links = list(
        combinations_with_replacement(["hub", "large", "small", "tiny", "twin"], 2)
    )[1:]
    requested_links = spark.createDataFrame([*links, ("hub", "unrated")], NEIGHBOUR_KEY)
    matrix = RatingMatrix.of(spark.createDataFrame(rows, RATINGS_SCHEMA))
    assert_same_rows(
        rater_bitmaps.join_common_ratings(matrix, requested_links),
        [
            (a, b, x, scores[b][u])
            for a, b in links
            for u, x in scores[a].items()
            if u in scores[b]
        ],
    )


def test_computes_only_requested_links_with_twelve_hot_users(spark, n_matches):
    """Self-joining these histories would produce 240 billion rows."""
    ratings = create_dense_ratings(spark, 12, 200_000)
    requested = RequestedPairs(ratings.filter("line_no < 2"), RatingMatrix.of(ratings))
    expected = [(user, "0", 200_000, 12, 0, True) for user in "01"]
    assert_same_rows(support_report(requested), expected)
    assert n_matches == []


def test_skips_lookup_for_links_to_business_without_hot_users(spark, monkeypatch):
    """Business 0 has nine ratings excluded from the self-join, but none of those users rated its neighbour."""
    other_rows = [
        (0, f"u{n}", business, 3.0) for n in range(10) for business in ("quiet", f"{n}")
    ]
    ratings = create_dense_ratings(spark, 9, 2000).union(
        spark.createDataFrame(other_rows, RATINGS_SCHEMA)
    )
    scratch_tables = record_scratch_tables(monkeypatch)
    assert corated_similarity(RatingMatrix.of(ratings)).isEmpty()
    assert (
        scratch_tables["candidate-links"][0]
        .filter("business_id != neighbour_id")
        .isEmpty()
    )
