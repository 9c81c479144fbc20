"""Test the physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from starcast.columns import NEIGHBOUR_KEY, PAIR_KEY
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ranking import top_k
from starcast.operators.recommendations import recommend
from starcast.operators.skew import look_up, tiled_self_join
from starcast.plans import catalog, features, ratings
from starcast.sources import scratch
from tests.comparison import assert_same_rows, get_executed_plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_data):
    assert "attributes" not in get_executed_plan(
        features.business_features(spark, small_data)
    )
    plan = get_executed_plan(ratings.user_rating_stats(spark, small_data))
    assert "PushedFilters: [IsNotNull(user_id)" in plan
    assert "line_no" not in plan


def test_top_k_applies_partial_limit_before_shuffle(spark, small_data):
    top_df = top_k(
        ratings.clean_ratings(spark, small_data),
        ["business_id"],
        ["line_no"],
        7,
        "rank",
    )
    assert re.search(r"WindowGroupLimit .*, 7, Partial", get_executed_plan(top_df))


def test_self_join_reuses_exchange(spark, small_data):
    ratings_df = ratings.clean_ratings(spark, small_data)
    joined_df = tiled_self_join(
        ratings_df, "user_id", "business_id", F.col("line_no") % 2 + 1
    )
    assert "ReusedExchange" in get_executed_plan(joined_df)


def count_exchanged_rows(df):
    """Run a query and return the number of rows it shuffles or broadcasts."""

    def count_in_subtree(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        if node.nodeName() == "BroadcastExchange":
            metric = node.metrics().get("numOutputRows")
        children = [node.children().apply(n) for n in range(node.children().size())]
        return sum(map(count_in_subtree, children)) + (
            metric.get().value() if metric.isDefined() else 0
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("job", ["training_feature_table", "ingest_user_json"])
def test_every_step_runs_in_the_jvm_and_forces_no_broadcast(
    spark, small_data, configure, monkeypatch, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plans, write_table = [], scratch.write_table

    def record_plan(df, path):
        plans.append(get_executed_plan(df))
        return write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", record_plan)
    plans.append(get_executed_plan(catalog.discover_jobs()[job](spark, small_data)))
    assert len(plans) > 1
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", "".join(plans))


def test_full_training_table_is_not_written_to_scratch(spark, small_data, monkeypatch):
    column_counts = []
    write_table = scratch.write_table

    def record_column_count(df, path):
        column_counts.append(len(df.columns))
        return write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", record_column_count)
    assert len(features.training_feature_table(spark, small_data).columns) > 5 + max(
        column_counts
    )


@pytest.mark.parametrize("step, reads_again", [(1, False), (0.5, True)])
def test_history_of_cleaned_ratings_avoids_second_scan(
    spark, small_data, step, reads_again
):
    ratings_df = ratings.clean_ratings(spark, small_data).withColumn(
        "score", step * F.col("score")
    )
    history = RatingMatrix.of(ratings_df).history
    assert_same_rows(history, ratings_df.groupBy(*PAIR_KEY, "score").count())
    assert set(ratings_df.inputFiles()).issubset(history.inputFiles()) == reads_again
    assert ("Exchange" in get_executed_plan(history)) == reads_again


def test_recommend_shuffles_candidate_scores_once(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    rows = [
        (1, "u", "a", 5.0),
        (2, "u", "b", 2.0),
        (3, "u", "lone", 1.0),
        (4, "v", "lone", 3.0),
    ]
    links = [("a", "b", 0.5), ("a", "lone", 0.5), ("a", "c", 0.5), ("b", "c", 0.25)]
    matrix = RatingMatrix.of(
        spark.createDataFrame(rows, ["line_no", *PAIR_KEY, "score"])
    )
    recommendations = recommend(
        matrix, spark.createDataFrame(links, [*NEIGHBOUR_KEY, "weight"])
    )
    assert_same_rows(recommendations, [("u", 1, "c", 4.0, 0.75)])
    assert (
        get_executed_plan(recommendations).count("Exchange hashpartitioning(user_id")
        == 1
    )
