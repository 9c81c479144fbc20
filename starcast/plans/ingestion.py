"""Jobs that ingest raw input lines.

Each job writes a typed ``accepted`` table and a ``rejected`` table that quarantines invalid lines
with their file name, raw text and status. It returns the status of every line, along with the
parsed fields of valid ones.

An output folder is tied to one input batch: a rerun writes only the missing tables, and a run with
different input is rejected.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import ingest
from starcast.plans.inputs import Data, Inputs
from starcast.sources.fingerprints import write_with_fingerprint
from starcast.sources.outputs import get_or_compute_table
from starcast.sources.scratch import materialize, new_scratch_path


def ingest_ratings_csv(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Ingest rating lines, dropping headers and quarantining invalid lines."""
    return _load_parsed_lines(
        ingest.parse_rating_lines(_read_inbox(spark, data)), output
    )


def ingest_requests_csv(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Ingest labelled or unlabelled request lines, quarantining invalid lines."""
    return _load_parsed_lines(
        ingest.parse_request_lines(_read_inbox(spark, data)), output
    )


def ingest_business_json(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Ingest business profiles, quarantining invalid lines."""
    return _load_parsed_lines(
        ingest.parse_business_lines(_read_inbox(spark, data)), output
    ).drop("attributes")


def ingest_user_json(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Ingest user profiles, quarantining invalid lines."""
    return _load_parsed_lines(ingest.parse_user_lines(_read_inbox(spark, data)), output)


def ingest_checkin_json(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Ingest check-ins and sum their counts, quarantining invalid lines."""
    return _load_parsed_lines(
        ingest.parse_checkin_lines(_read_inbox(spark, data)), output
    ).drop("time_slots")


def _read_inbox(spark: SparkSession, data: Data) -> DataFrame:
    return Inputs(spark, data).raw("inbox_lines")


def _load_parsed_lines(parsed_df: DataFrame, output: str | None) -> DataFrame:
    spark = parsed_df.sparkSession
    output_dir = output or new_scratch_path(spark, "ingested")
    lines_df, source_fingerprint = write_with_fingerprint(
        parsed_df, lambda df: materialize(df, "parsed-lines")
    )
    get_or_compute_table(
        spark,
        f"{output_dir}/accepted",
        source_fingerprint,
        lambda: ingest.filter_accepted(lines_df),
    )
    get_or_compute_table(
        spark,
        f"{output_dir}/rejected",
        source_fingerprint,
        lambda: ingest.filter_rejected(lines_df),
    )
    return lines_df.drop("file_name", "raw_line")
