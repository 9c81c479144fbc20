"""Test column functions against hand-computed values."""

import pytest
from pyspark.sql import functions as F

from starcast.functions import profile, text


def test_checkin_total_distinguishes_null_from_empty_map(spark):
    slots = [({"a": 2, "b": 3},), ({"a": None},), ({},), (None,)]
    df = spark.createDataFrame(slots, "slots MAP<STRING, BIGINT>")
    totals = df.select(profile.checkin_total(F.col("slots"))).collect()
    assert [row[0] for row in totals] == [5, 0, 0, None]
