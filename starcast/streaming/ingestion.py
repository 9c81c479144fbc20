"""Streaming ingestion of raw lines from rating files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators import ingest
from starcast.sources.versioned_table import VersionedTable
from starcast.streaming.runner import add_to_totals, write_stream_to_table


def load_rating_lines(inbox: DataFrame, output_dir: str) -> DataFrame:
    """Append lines to ``ratings`` and ``rejected``, and return the per-file counts in ``files``."""
    spark = inbox.sparkSession
    ratings_table = VersionedTable(spark, f"{output_dir}/ratings")
    rejected_table = VersionedTable(spark, f"{output_dir}/rejected")
    files_table = VersionedTable(spark, f"{output_dir}/files", ["file_name"])

    def load_batch(parsed: DataFrame, version: int) -> DataFrame:
        ratings_table.write(ingest.filter_accepted(parsed), version)
        rejected_table.write(ingest.filter_rejected(parsed), version)
        counts = parsed.groupBy("file_name").agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("status") == ingest.STATUS_OK).alias("n_ok"),
            F.count_if(F.col("status") == ingest.STATUS_HEADER).alias("n_header"),
            F.count_if(ingest.is_rejected()).alias("n_rejected"),
        )
        return add_to_totals(files_table, counts)

    return write_stream_to_table(
        files_table, ingest.parse_rating_lines(inbox), load_batch
    )
