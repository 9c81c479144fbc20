"""Collaborative filtering shuffles numeric IDs and minimizes shuffles without changing results."""

import random
import re
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest

from starcast import settings
from starcast.columns import NEIGHBOUR_KEY, PAIR_KEY
from starcast.operators import co_ratings
from starcast.operators.item_cf import ItemCF, predict_item_cf
from starcast.operators.link_sums import compute_link_sums
from starcast.operators.matrix import RatingMatrix
from starcast.operators.requested_pairs import RequestedPairs
from starcast.operators.similarity import (
    WeightingStrategy,
    all_ratings_similarity,
    all_ratings_weights,
    running_similarity,
    drop_self_loops,
)
from tests.comparison import assert_same_rows, get_executed_plan
from tests.traffic import (
    have_no_string_columns,
    create_synthetic_ratings,
    record_scratch_tables,
)

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@pytest.fixture(scope="module")
def matrix(spark):
    return RatingMatrix.of(create_synthetic_ratings(spark))


def test_histories_join_links_once_unless_skewed(spark, matrix, configure):
    requested = RequestedPairs(create_synthetic_ratings(spark).select(PAIR_KEY), matrix)
    cf = ItemCF.fit(matrix)
    configure(SHUFFLE_JOIN_CONF)
    neighbours = cf.top_neighbours(requested)
    joins = re.findall(
        r"Join \[business_id#\d+, neighbour_id#", get_executed_plan(neighbours)
    )
    expected = neighbours.collect()
    assert expected and len(joins) == 1
    configure({settings.HOT_KEY_MIN_ROWS: 6})
    assert_same_rows(cf.top_neighbours(requested), expected)


def test_predictions_match_for_encoded_and_string_ids(spark, matrix, monkeypatch):
    ratings = create_synthetic_ratings(spark)
    edge_cases = [
        (-1, None, "b1"),
        (-2, "u1", None),
        (-3, "new", "b1"),
        (-4, "u1", "new"),
    ]
    requests = ratings.drop("score").union(spark.createDataFrame(edge_cases))
    expected = ItemCF.fit(matrix, WeightingStrategy.RUNNING).predict(
        RequestedPairs(requests, matrix)
    )
    tables = record_scratch_tables(monkeypatch)
    assert_same_rows(
        predict_item_cf(requests, ratings, WeightingStrategy.RUNNING),
        expected.collect(),
    )
    assert have_no_string_columns(tables["matrix"]) and have_no_string_columns(
        tables["links"]
    )


@pytest.mark.parametrize("n_links", [9, 400])
def test_link_sums_match_brute_force_and_probe_only_long_histories(
    spark, as_if_huge, monkeypatch, n_links
):
    rng = random.Random(0)
    histories = [
        {b: rng.randint(2, 10) / 2 for b in [5, *rng.sample(range(50), length)]}
        for length in [45, 40, *[3] * 60]
    ]
    rows = [
        (0, user, b, x)
        for user, history in enumerate(histories)
        for b, x in history.items()
    ]
    links = {
        (5, 5),
        *rng.sample(list(combinations_with_replacement(range(52), 2)), n_links),
    }
    expected = []
    for a, b in links:
        common = [
            (history[a], history[b])
            for history in histories
            if a in history and b in history
        ]
        if terms := [(1, x, y, x * x, y * y, x * y) for x, y in common]:
            expected.append((a, b, *map(sum, zip(*terms))))
    rating_matrix = RatingMatrix.of(
        spark.createDataFrame(rows, ["line_no", *PAIR_KEY, "score"])
    )
    tables = record_scratch_tables(monkeypatch)
    assert_same_rows(
        compute_link_sums(
            rating_matrix, spark.createDataFrame(list(links), NEIGHBOUR_KEY)
        ),
        expected,
    )
    assert tables["raters"][0].count() == 2


def test_running_weights_need_no_shuffle_after_join(matrix, configure):
    configure(SHUFFLE_JOIN_CONF)
    weights = running_similarity(matrix)
    plan_above_join = get_executed_plan(weights).partition("SortMergeJoin")[0]
    assert "Window" in plan_above_join and "Exchange" not in plan_above_join
    expected = weights.collect()
    configure({settings.HOT_KEY_MIN_ROWS: 28, settings.TILE_SIZE: 6})
    assert_same_rows(running_similarity(matrix), expected)


def test_partition_count_scales_with_match_count(matrix, monkeypatch):
    monkeypatch.setattr(co_ratings, "_MATCHES_PER_TASK", 100)
    n_matches = sum(user.n_businesses**2 / 2 for user in matrix.users.collect())
    tables = record_scratch_tables(monkeypatch)
    co_ratings.CoRatings(matrix).supported_sums()
    assert tables["matched-links"][0].rdd.getNumPartitions() >= n_matches / 100 > 8


@pytest.mark.parametrize("min_support", [1, 12])
def test_overall_means_add_no_joins(matrix, configure, min_support):
    configure(SHUFFLE_JOIN_CONF)
    sums = drop_self_loops(co_ratings.CoRatings(matrix, min_support).supported_sums())
    weights = all_ratings_similarity(matrix, min_support)
    assert get_executed_plan(weights).count("Join") == get_executed_plan(sums).count(
        "Join"
    )
    assert_same_rows(weights, all_ratings_weights(sums, matrix).collect())


def test_running_weights_explode_arrays_after_shuffle(matrix, configure, monkeypatch):
    configure(SHUFFLE_JOIN_CONF)
    monkeypatch.setattr(
        co_ratings, "tiled_self_join", lambda *_: pytest.fail("matched singly")
    )
    plan_above_shuffles = get_executed_plan(running_similarity(matrix)).partition(
        "Exchange"
    )[0]
    assert "Generate inline" in plan_above_shuffles


def test_running_weights_match_brute_force_with_skewed_businesses_and_users(
    spark, configure
):
    configure({settings.HOT_KEY_MIN_ROWS: 20, settings.TILE_SIZE: 3})
    rng = random.Random(0)
    histories = {
        f"u{n}": {
            f"b{b}": float(rng.randint(1, 5))
            for b in [5, 7, *rng.sample(range(30), size)]
        }
        for n, size in enumerate([29, 28, 12, 9, 8, 8, *[3] * 20, *[1] * 20])
    }
    expected = []
    for a, b in combinations(sorted(f"b{n}" for n in range(30)), 2):
        common = sorted(
            (u, r[a], r[b]) for u, r in histories.items() if a in r and b in r
        )
        if len(common) >= 4:
            scores = np.array([row[1:] for row in common])
            dx, dy = (len(common) * scores - scores.sum(axis=0)).T
            denominators = np.sqrt(np.cumsum(dx * dx) * np.cumsum(dy * dy))
            weights = np.cumsum(dx * dy) / np.maximum(denominators, 1)
            expected += [
                (a, b, len(common), *row, w) for row, w in zip(common, weights.tolist())
            ]
    rows = [
        (0, user, b, x)
        for user, history in histories.items()
        for b, x in history.items()
    ]
    rows += [(0, None, "b5", 1.0), (0, None, "b7", 2.0), (0, "u9", None, 3.0)]
    rating_matrix = RatingMatrix.of(
        spark.createDataFrame(rows, ["line_no", *PAIR_KEY, "score"])
    )
    assert_same_rows(running_similarity(rating_matrix, 4), expected)
