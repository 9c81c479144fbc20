"""Test collaborative filtering against hand-computed results for nineteen ratings."""

import pytest

from starcast.operators.evaluation import accuracy_report, error_distribution
from starcast.operators.item_cf import ItemCF, predict_item_cf
from starcast.operators.matrix import RatingMatrix
from starcast.operators.requested_pairs import RequestedPairs
from starcast.operators.similarity import WeightingStrategy
from starcast.sources.scratch import materialize
from tests.comparison import assert_same_rows

# A correlates positively with B and negatively with C. K is constant, and R shares no rater with A.
RATING_HISTORIES = {
    "u1": {"A": 5, "B": 4, "C": 1, "K": 3},
    "u2": {"A": 3, "B": 3, "C": 3, "K": 3},
    "u3": {"A": 1, "B": 2, "C": 5, "K": 3},
    "u4": {"B": 5, "C": 2},
    "u5": {"B": 4, "R": 2},
    "u6": {"C": 4},
    "u7": {"K": 3},
    "u8": {"B": 4},
}

# Each row is (user, business, ground truth, prediction, support, prediction branch).
EXPECTED_PREDICTIONS = [
    ("u9", "A", 3.0, 60 / 19, 0, "cold_user"),
    ("u4", "Z", 5.0, 3.5, 0, "cold_item"),
    ("u5", "A", 4.0, 3.0, 0, "low_support"),
    ("u8", "K", 3.0, 3.5, 3, "zero_weight"),
    ("u8", "A", 4.0, 4.0, 3, "neighbours"),
    ("u4", "A", 4.0, 1.5, 3, "neighbours"),
    ("u6", "A", 1.0, -4.0, 3, "neighbours"),
]


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [
        (0, u, b, float(s))
        for u, history in RATING_HISTORIES.items()
        for b, s in history.items()
    ]
    columns = ["line_no", "user_id", "business_id", "score"]
    return materialize(spark.createDataFrame(rows, columns), "ratings")


@pytest.fixture(scope="module")
def requests(spark):
    df = spark.createDataFrame(
        [row[:3] for row in EXPECTED_PREDICTIONS], ["user_id", "business_id", "truth"]
    )
    return materialize(df, "requests")


@pytest.fixture(scope="module")
def answered(ratings, requests):
    return materialize(predict_item_cf(requests, ratings, min_support=3), "answered")


def test_each_prediction_branch(answered):
    assert_same_rows(answered, EXPECTED_PREDICTIONS)


def test_error_metrics(answered):
    report = accuracy_report(answered).first()
    assert report.rmse == pytest.approx(2.228867)
    assert [report[f"n_{bucket}"] for bucket in range(5)] == [3, 1, 1, 0, 2]
    absolute_errors = (
        error_distribution(answered).filter("measure = 'absolute'").orderBy("bucket")
    )
    assert [row.n for row in absolute_errors.collect()] == [3, 2, 1, 0, 1]


@pytest.mark.parametrize(
    "weighting, expected",
    [
        (WeightingStrategy.CORATED, 1.5),
        (WeightingStrategy.ALL_RATINGS, 1.055442),
        (WeightingStrategy.RUNNING, 5.0),
    ],
)
def test_weighting_strategies_give_different_predictions(
    ratings, requests, weighting, expected
):
    request = requests.filter("user_id = 'u4' AND business_id = 'A'")
    result = predict_item_cf(request, ratings, weighting, k=2, min_support=3).first()
    assert result.prediction == pytest.approx(expected)


def test_reloaded_model_gives_same_predictions(spark, ratings, requests, tmp_path):
    ItemCF.fit(RatingMatrix.of(ratings), min_support=3).save(str(tmp_path))
    loaded = ItemCF.load(spark, str(tmp_path))
    assert_same_rows(
        loaded.predict(RequestedPairs(requests, loaded.matrix)), EXPECTED_PREDICTIONS
    )


def test_empty_ratings_make_every_user_cold_start(ratings, requests):
    expected = [(*row[:3], None, 0, "cold_user") for row in EXPECTED_PREDICTIONS]
    assert_same_rows(predict_item_cf(requests, ratings.limit(0)), expected)


def test_empty_requests_give_null_metrics(ratings, requests):
    report = accuracy_report(predict_item_cf(requests.limit(0), ratings)).first()
    assert (report.n_scored, report.n_0, report.rmse, report.actual_std) == (
        0,
        0,
        None,
        None,
    )
