"""Assign line numbers to the records of text files, in file order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.ranking import running_totals
from starcast.sources.scratch import materialize

_SPLIT_KEY = ["_file", "_split_start"]


def with_line_numbers(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based line numbers to a file scan, across files in name order, without a global sort.

    Each task assigns consecutive ids to the rows of its own splits. A running total of the
    per-split row counts then gives the offset to add to each split's ids.
    """
    indexed = scan_df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.monotonically_increasing_id().alias("_place"),
    )
    indexed = materialize(indexed, "lines")
    split_stats = indexed.groupBy(_SPLIT_KEY).agg(
        F.count("*").alias("n"), F.max("_place").alias("last")
    )
    split_ends = running_totals(split_stats, [], _SPLIT_KEY, {"end": F.col("n")})
    offsets = split_ends.select(
        *_SPLIT_KEY, (F.col("end") - F.col("last")).alias("_shift")
    )
    line_number = F.col("_place") + F.col("_shift")
    with_offsets = indexed.join(materialize(offsets, "line-shifts"), _SPLIT_KEY)
    return with_offsets.select(line_number.alias(output_col), *scan_df.columns)
