"""Test that approximate jobs stay within their documented error bounds."""

from itertools import combinations

import pytest

from starcast.columns import PAIR_KEY
from starcast.operators import audience
from starcast.operators.inventory import approx_counts
from starcast.operators.matrix import RatingMatrix
from starcast.plans import features, ratings, similarity
from starcast.plans.inputs import Inputs
from tests.comparison import assert_same_rows, run_sql
from tests.traffic import have_no_string_columns, record_scratch_tables

RANK_TOLERANCE = 0.005


@pytest.fixture(params=["odd_data", "medium_data"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_is_percentile(value, percentile, values):
    assert (values - value).abs().min() < 1e-8
    assert (values < value - 1e-8).mean() <= percentile / 100 + RANK_TOLERANCE
    assert (values <= value + 1e-8).mean() >= percentile / 100 - RANK_TOLERANCE


def test_approx_entity_counts_are_within_tolerance(spark, data):
    rows = run_sql("both_sides", data).to_pandas()
    report = ratings.approx_entity_counts(spark, data).collect()
    assert [row.side for row in report] == ["train", "request", "both"]
    for side, n_rows, *estimates in report:
        side_rows = rows if side == "both" else rows[rows.side == side]
        exact_counts = [
            len(side_rows[key].drop_duplicates()) for key in (*PAIR_KEY, PAIR_KEY)
        ]
        assert n_rows == len(side_rows)
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_duplicate_rows_do_not_change_estimates(spark, medium_data):
    ratings_df = Inputs(spark, medium_data).ratings
    baseline_counts = approx_counts(ratings_df, ratings_df.limit(0)).drop("n_rows")
    duplicated_counts = approx_counts(
        ratings_df.union(ratings_df).repartition(7), ratings_df.limit(0)
    ).drop("n_rows")
    assert_same_rows(baseline_counts, duplicated_counts)
    assert ("request", 0, 0, 0) in baseline_counts.collect()


def test_shared_audience_pairs_have_full_precision_and_high_recall(
    spark, data, as_if_huge
):
    raters = (
        run_sql("latest_ratings", data)
        .to_pandas()
        .groupby("business_id")
        .user_id.agg(set)
    )
    eligible = sorted(
        (business, users) for business, users in raters.items() if len(users) >= 10
    )
    links = {
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible, 2)
    }
    expected = {link for link in links if link[3] >= 0.2}
    actual = [
        tuple(row)
        for row in similarity.approx_shared_audience_pairs(spark, data).collect()
    ]
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected) > 0


def test_audience_overlap_is_exact_with_different_shard_counts(spark, monkeypatch):
    monkeypatch.setattr(audience, "_SHARD_RATERS", 16)
    raters = {
        "a": range(130),
        "b": range(50, 110),
        "c": range(90, 105),
        "d": range(500, 600),
    }
    rows = [
        (0, f"u{n}", business, 3.0) for business, users in raters.items() for n in users
    ]
    matrix = RatingMatrix.of(
        spark.createDataFrame(rows, ["line_no", *PAIR_KEY, "score"])
    )
    expected = [("a", "b", 60, 60 / 130), ("b", "c", 15, 0.25)]
    scratch_tables = record_scratch_tables(monkeypatch)
    assert_same_rows(audience.find_shared_audience_links(matrix), expected)
    assert have_no_string_columns(scratch_tables["buckets"]) and have_no_string_columns(
        scratch_tables["audience-candidates"]
    )
