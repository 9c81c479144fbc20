"""Helpers for building and checking small document DataFrames. All corpus test data is synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "found0",
    "kept",
    "doc",
    "size",
    "node",
    "label",
    "words",
    "a.b",
    "all",
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text, ...)`` rows, adding ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), f"doc_id LONG, text STRING{extra_schema}")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Rebuild the DataFrame from local data, repartition it and add ``CONFLICTING_COLUMNS``."""
    local_df = df.sparkSession.createDataFrame(df.toArrow(), df.schema)
    return local_df.repartition(3).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def assert_extra_columns_preserved(df: DataFrame) -> None:
    assert {
        tuple(row[name] for name in CONFLICTING_COLUMNS) for row in df.collect()
    } == {("extra",) * len(CONFLICTING_COLUMNS)}


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|MapInArrow|Cartesian|NestedLoop", plan)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)]
