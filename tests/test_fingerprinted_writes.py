"""A fingerprint computed during a write matches one computed by a separate scan."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starcast.sources.fingerprints import fingerprint, write_with_fingerprint
from starcast.sources.scratch import materialize

SCHEMA = "`a.b` STRING, _0 LONG, slots MAP<STRING, LONG>, names ARRAY<STRING>"
ROWS = [
    ("x", 1, {"Fri-18": 2, "Mon-9": None}, ["p", None]),
    (None,) * 4,
    ("", 0, {}, []),
] * 2


def store(rows):
    return materialize(rows, "fingerprinted")


@pytest.mark.parametrize(
    "condition, n_rows", [("true", 6), ("_0 > 5", 0), ("false", 0)]
)
def test_fingerprints_match_for_edge_case_and_empty_tables(spark, condition, n_rows):
    df = store(spark.createDataFrame(ROWS, SCHEMA)).filter(condition)
    written_df, write_fingerprint = write_with_fingerprint(df, store)
    assert write_fingerprint == fingerprint(df) == fingerprint(written_df)
    assert write_fingerprint.n_rows == n_rows


def test_retried_task_is_counted_once(spark):
    @F.udf("long")
    def fail_on_first_attempt(value):
        if value == 700 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")
        return value

    df = spark.range(2000, numPartitions=2)
    _, write_fingerprint = write_with_fingerprint(
        df.select(fail_on_first_attempt("id").alias("id")), store
    )
    assert write_fingerprint == fingerprint(df)
