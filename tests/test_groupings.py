"""Multi-stage groupings preserve their input records exactly."""

import random
import zlib

from starcast.operators.components import connected_components
from starcast.operators.matrix import build_history_shards, build_rater_maps
from starcast.plans.inputs import Inputs
from tests.comparison import assert_same_rows


def test_rater_maps_contain_every_rating_sharded_by_user(spark, odd_data, as_if_huge):
    matrix = Inputs(spark, odd_data).matrix
    shards = build_rater_maps(matrix, shard_size=8).collect()
    entries = [
        (row, user, score) for row in shards for user, score in row.scores.items()
    ]
    ratings = [(user, row.business_id, score) for row, user, score in entries]
    assert_same_rows(ratings, matrix.latest)
    assert all(
        zlib.crc32(user.encode()) % row.n_shards == row.shard
        for row, user, _ in entries
    )
    assert max(len(row.scores) for row in shards) < 3 * 8


def test_history_shards_contain_every_rating_in_sorted_order(
    spark, odd_data, as_if_huge
):
    inputs = Inputs(spark, odd_data)
    shards = build_history_shards(inputs.matrix, shard_size=4).collect()
    entries = [(row, *entry) for row in shards for entry in row.history]
    ratings = [
        (row.user_id, b, score)
        for row, b, score, count in entries
        for _ in range(count)
    ]
    assert_same_rows(ratings, inputs.ratings.drop("line_no"))
    assert all(
        zlib.crc32(b.encode()) % row.n_shards == row.shard for row, b, *_ in entries
    )
    assert all(row.history == sorted(row.history) for row in shards)


def test_connected_components_of_long_chain_star_and_isolated_node(spark, as_if_huge):
    chain = [f"chain{n:03d}" for n in range(120)]
    random.Random(1).shuffle(chain)
    star = [f"star{n:02d}" for n in range(40)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        (chain[1], chain[0]),
    ]
    groups = [chain, star, ["loner"]]

    businesses = spark.createDataFrame(
        [(b,) for group in groups for b in group], ["business_id"]
    )
    edges = spark.createDataFrame(edges, ["business_id", "neighbour_id"])
    expected = [
        (business, min(group), len(group)) for group in groups for business in group
    ]
    assert_same_rows(connected_components(businesses, edges), expected)
