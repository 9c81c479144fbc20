"""Test bucket pruning: small batches of updates or requests read only the matching buckets."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starcast import settings
from starcast.columns import BUSINESS, PAIR_KEY, USER
from starcast.operators.features import FINAL_FEATURES, ProfileFeatures
from starcast.operators.item_cf import ItemCF
from starcast.operators.matrix import RatingMatrix
from starcast.operators.requested_pairs import RequestedPairs
from starcast.operators.similarity import corated_similarity
from starcast.plans.inputs import Inputs
from starcast.sources.buckets import build_bucket_filter, read_bucketed, write_bucketed
from starcast.sources.scratch import materialize
from tests.comparison import assert_same_rows, get_executed_plan

RATINGS_SCHEMA = "line_no BIGINT, user_id STRING, business_id STRING, score DOUBLE"


def corrupt_unrelated_buckets(folder, df, key):
    """Corrupt the buckets under `folder` that none of the keys in `df` hash to.

    Bucket 0 is left intact because Spark infers the schema from the footer of a table's first file.
    """
    hashes = [0, *(value for (value,) in df.select(F.xxhash64(key)).collect())]
    n_corrupted = 0
    for file in Path(folder).rglob("bucket_of_*/*.parquet"):
        n_buckets, bucket = map(int, re.findall(r"\d+", file.parent.name))
        if all(value % n_buckets != bucket for value in hashes):
            file.write_bytes(b"made up for the test, and no Parquet")
            n_corrupted += 1
    assert n_corrupted


def materialize_updates(df, update_id=1):
    update_columns = {
        "rated_at": F.timestamp_seconds(F.lit(0)),
        "update_id": F.lit(update_id).cast("long"),
    }
    return materialize(
        df.select(*PAIR_KEY, "score").withColumns(update_columns), "updates"
    )


def recompute_similarity(ratings):
    return corated_similarity(RatingMatrix.of(ratings)).collect()


def test_bucket_filter_prunes_partitions(spark, configure, tmp_path):
    configure({settings.ROWS_PER_BUCKET: 100})
    df = spark.range(3000).select(F.col("id").cast("string").alias(USER))
    path = f"{tmp_path}/t"
    write_bucketed(df, path, USER)
    assert len(list(Path(path).glob("bucket_of_32=*/*.parquet"))) == 32
    assert_same_rows(read_bucketed(spark, path), df)

    keys_df = df.filter("length(user_id) = 1")
    pruned_df = read_bucketed(spark, path, build_bucket_filter(keys_df, USER))
    assert re.search(
        r"PartitionFilters: \[bucket_of_32#\d+ IN", get_executed_plan(pruned_df)
    )
    assert (
        set(keys_df.collect()) <= set(pruned_df.collect()) and pruned_df.count() < 1100
    )
    assert (
        read_bucketed(
            spark, path, build_bucket_filter(keys_df.limit(0), USER)
        ).collect()
        == []
    )


def test_small_request_batch_reads_only_matching_buckets(
    spark, medium_data, configure, tmp_path
):
    inputs = Inputs(spark, medium_data)
    cf = ItemCF.fit(inputs.matrix)
    profiles = inputs.profiles()
    expected = cf.predict(inputs.requested_pairs).orderBy(
        F.col("branch") != "neighbours", "line_no"
    )
    expected = materialize(expected.limit(10), "answers")
    requests = expected.select(inputs.requests.columns)

    configure({settings.ROWS_PER_BUCKET: 400})
    cf.save(f"{tmp_path}/cf")
    configure({settings.ROWS_PER_BUCKET: 50})
    profiles.save(f"{tmp_path}/profiles")
    for table in ("cf/latest", "cf/history", "cf/users", "profiles/users"):
        corrupt_unrelated_buckets(tmp_path / table, requests, USER)
    for table in ("cf/links", "profiles/businesses"):
        corrupt_unrelated_buckets(tmp_path / table, requests, BUSINESS)

    loaded_cf = ItemCF.load(spark, f"{tmp_path}/cf", only_for=requests)
    assert_same_rows(
        loaded_cf.predict(RequestedPairs(requests, loaded_cf.matrix)), expected
    )
    assert loaded_cf.matrix.totals.first() == cf.matrix.totals.first()
    loaded_profiles = ProfileFeatures.load(
        spark, f"{tmp_path}/profiles", only_for=requests
    )
    assert_same_rows(
        *(
            features.attach(requests, FINAL_FEATURES)
            for features in (loaded_profiles, profiles)
        )
    )
