"""Validate and parse raw text fields into the typed ratings, requests and labels used by all jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.columns import PAIR_KEY
from starcast.functions.text import (
    parse_decimal,
    has_both_ids,
    is_header,
    parse_leading_digit,
)


def is_valid_rating() -> Column:
    """Return whether a raw row is a valid rating. Headers fail because ``stars`` is not a digit."""
    return has_both_ids() & parse_leading_digit(F.col("stars")).isNotNull()


def is_valid_request() -> Column:
    """Return whether a raw row is a valid prediction request."""
    return has_both_ids() & ~is_header(*PAIR_KEY)


def clean_ratings(raw_df: DataFrame) -> DataFrame:
    """Return valid ratings as ``(line_no, user_id, business_id, score)``, keeping duplicate pairs."""
    score = parse_leading_digit(F.col("stars")).alias("score")
    return raw_df.filter(is_valid_rating()).select("line_no", *PAIR_KEY, score)


def clean_requests(raw_df: DataFrame) -> DataFrame:
    """Return valid requests as ``(line_no, user_id, business_id)``, keeping duplicate pairs."""
    return raw_df.filter(is_valid_request()).select("line_no", *PAIR_KEY)


def clean_updates(raw_df: DataFrame) -> DataFrame:
    """Return feed rows with a valid rating and a ``rated_at``. Supports streaming DataFrames."""
    score = parse_leading_digit(F.col("stars")).alias("score")
    valid_df = raw_df.filter(is_valid_rating() & F.col("rated_at").isNotNull())
    return valid_df.select("update_id", *PAIR_KEY, score, "rated_at", "received_at")


def extract_ground_truth(raw_df: DataFrame) -> DataFrame:
    """Return the last valid label for each pair as ``(user_id, business_id, truth, n_rows)``."""
    labelled_df = raw_df.withColumn("truth", parse_decimal(F.col("stars")))
    return (
        labelled_df.filter(has_both_ids() & F.col("truth").isNotNull())
        .groupBy(PAIR_KEY)
        .agg(F.max_by("truth", "line_no").alias("truth"), F.count("*").alias("n_rows"))
    )
