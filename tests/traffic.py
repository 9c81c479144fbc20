"""Test helpers for inspecting which columns a job materializes and shuffles."""

import re
from collections import defaultdict

from starcast.sources import scratch


def record_scratch_tables(monkeypatch):
    """Record the DataFrames in subsequent scratch table writes, grouped by label."""
    tables = defaultdict(list)
    write_table = scratch.write_table

    def record_write(df, path):
        tables[re.search(r"/starcast-([^/]+)-\w+$", path)[1]].append(df)
        return write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", record_write)
    return tables


def have_no_string_columns(tables):
    return bool(tables) and not any(
        "string" in df.schema.simpleString() for df in tables
    )


def create_synthetic_ratings(spark):
    """Create 600 synthetic ratings across 60 users and 15 businesses."""
    id_exprs = (
        "'u' || pmod(xxhash64(id), 60) AS user_id",
        "'b' || pmod(hash(id), 15) AS business_id",
    )
    return spark.range(600).selectExpr(
        "id AS line_no", *id_exprs, "id % 7 % 5 + 1D AS score"
    )
