"""Test friend ratings, popularity rankings and ranking metrics against pure-Python references."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starcast.plans import features, similarity
from tests import odd_tables
from tests.comparison import assert_same_rows, run_sql


def get_latest_scores(data_dir):
    rows = run_sql("latest_ratings", data_dir).to_pylist()
    return {(row["user_id"], row["business_id"]): row["score"] for row in rows}


def expected_friend_ratings(data_dir):
    scores = get_latest_scores(data_dir)
    friends = defaultdict(set)
    for profile in pq.read_table(f"{data_dir}/user_profiles.parquet").to_pylist():
        entries = {entry.strip(" ") for entry in (profile["friends"] or "").split(",")}
        friends[profile["user_id"]] = entries - {"", "None", profile["user_id"]}
    for row in run_sql("both_sides", data_dir).to_pylist():
        friend_ids, business = friends[row["user_id"]], row["business_id"]
        friend_scores = [
            scores[friend, business]
            for friend in friend_ids
            if (friend, business) in scores
        ]
        row_key = row["side"], row["line_no"], row["user_id"], business
        yield *row_key, len(friend_ids), len(friend_scores), (
            fmean(friend_scores) if friend_scores else None
        )


def test_friend_ratings(spark, small_data):
    result = features.friend_rating_features(spark, small_data)
    assert_same_rows(result, expected_friend_ratings(small_data))


def test_friend_ratings_with_malformed_and_large_friend_lists(
    spark, as_if_huge, tmp_path
):
    profiles = odd_tables.tables()["user_profiles"]
    users = profiles["user_id"].to_pylist()
    friend_lists = [
        None,
        "None",
        " , ,",
        ", ".join(users * 2),
        *(" ,".join(users[:n]) for n in range(9)),
    ]
    column = pa.array([friend_lists[i % len(friend_lists)] for i in range(len(users))])
    profiles = profiles.set_column(
        profiles.column_names.index("friends"), "friends", column
    )
    data_dir = odd_tables.write_parquet(tmp_path, user_profiles=profiles)
    assert_same_rows(
        features.friend_rating_features(spark, data_dir),
        expected_friend_ratings(data_dir),
    )


@pytest.mark.parametrize("tables", ["odd_data", "medium_data"])
def test_recommendation_quality(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    if tables == "odd_data":
        request.getfixturevalue("as_if_huge")
    scores = get_latest_scores(data_dir)
    relevant = defaultdict(set)
    neighbour_recs = defaultdict(list)
    for row in run_sql("holdout_truth", data_dir).to_pylist():
        if row["truth"] >= 4 and (row["user_id"], row["business_id"]) not in scores:
            relevant[row["user_id"]].add(row["business_id"])
    for row in (
        run_sql("top_recommendations", data_dir)
        .sort_by("recommendation_rank")
        .to_pylist()
    ):
        neighbour_recs[row["user_id"]].append(row["business_id"])
    n_raters = Counter(business for _, business in scores)
    popularity_ranking = sorted(
        n_raters, key=lambda business: (-n_raters[business], business)
    )
    popular_recs = {
        user: [b for b in popularity_ranking if (user, b) not in scores]
        for user in relevant
    }

    def dcg(ranks):
        return sum(1 / math.log2(rank + 2) for rank in ranks)

    def compute_metrics(recs, k):
        hits = {
            u: [rank for rank, b in enumerate(recs[u][:k]) if b in relevant[u]]
            for u in relevant
        }
        return (
            len(relevant),
            sum(bool(recs[user]) for user in relevant),
            len({business for user in relevant for business in recs[user][:k]}),
            sum(map(len, hits.values())),
            fmean(len(hits[user]) / k for user in relevant),
            fmean(len(hits[user]) / len(relevant[user]) for user in relevant),
            fmean(
                dcg(hits[user]) / dcg(range(min(k, len(relevant[user]))))
                for user in relevant
            ),
        )

    expected = [
        (name, k, *compute_metrics(recs, k))
        for name, recs in {
            "neighbours": neighbour_recs,
            "popular": popular_recs,
        }.items()
        for k in (1, 5, 10)
    ]
    assert_same_rows(similarity.recommendation_quality_job(spark, data_dir), expected)


def test_recommendation_quality_with_empty_holdout(spark, tmp_path):
    empty_holdout = odd_tables.tables()["holdout_ratings"].slice(0, 0)
    data_dir = odd_tables.write_parquet(tmp_path, holdout_ratings=empty_holdout)
    report = similarity.recommendation_quality_job(spark, data_dir).drop(
        "recommender", "k"
    )
    assert_same_rows(report, [(0, 0, 0, 0, None, None, None)] * 6)


def test_requested_similarity_returns_only_links_required_by_requests(
    spark, odd_data, as_if_huge
):
    scores = get_latest_scores(odd_data)
    required_pairs = {
        tuple(sorted((request["business_id"], business)))
        for request in run_sql("clean_requests", odd_data).to_pylist()
        for user, business in scores
        if user == request["user_id"]
    }
    links = run_sql("item_similarity_all_ratings", odd_data).to_pylist()
    expected = [
        link
        for link in links
        if (link["business_id"], link["neighbour_id"]) in required_pairs
    ]
    assert_same_rows(
        similarity.requested_similarity_all_ratings(spark, odd_data), expected
    )
