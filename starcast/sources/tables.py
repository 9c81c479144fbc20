"""Locate and read the input tables in a data directory.

A table is stored as ``<name>.parquet`` or in its raw text format (CSV or JSON Lines). Either may be
a single file or a directory of files.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from starcast.sources.filesystem import escape_glob, exists, is_file
from starcast.sources.line_numbers import with_line_numbers
from starcast.sources.schemas import CSV_FIELDS, SCHEMAS

TEXT_FILES = {
    "ratings": "ratings.csv",
    "request_pairs": "requests.csv",
    "holdout_ratings": "holdout.csv",
    "businesses": "business.json",
    "user_profiles": "user.json",
    "checkins": "checkin.json",
    "reviews": "review.json",
    "tips": "tip.json",
    "photos": "photo.json",
    "rating_updates": "update.json",
    "inbox_lines": "inbox.json",
}


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path in a data directory, preferring Parquet to the raw text format."""
    candidates = [
        f"{data_dir.rstrip('/')}/{file}"
        for file in (f"{name}.parquet", TEXT_FILES[name])
    ]
    for path in candidates:
        if exists(spark, path):
            return path
    raise FileNotFoundError(
        f"table {name} not found: expected {' or '.join(candidates)}"
    )


def read_table(
    spark: SparkSession,
    path: str,
    name: str,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table as Parquet if the path ends in ``.parquet``, and otherwise in its text format.

    ``column_mapping`` maps declared column names to their names in the Parquet or JSON files.
    """
    schema, declared_cols = _file_schema(name, column_mapping or {})
    if _is_parquet(path):
        return spark.read.schema(schema).parquet(path).toDF(*declared_cols)
    if name in CSV_FIELDS:
        return read_csv(spark, path, CSV_FIELDS[name])
    return read_json_lines(spark, path, schema).toDF(*declared_cols)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV fields by position, without trimming, and add a ``line_no`` column.

    Extra fields are ignored and missing ones are null. Header lines are read as ordinary rows:
    they can appear anywhere in concatenated files, so the cleaning step drops them by content.
    """
    return with_line_numbers(spark.read.csv(path, schema=schema, escape='"'), "line_no")


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines, failing on malformed records. Use the ingest jobs to filter those out."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def stream_table(
    spark: SparkSession,
    path: str,
    name: str,
    files_per_batch: int,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet or JSON Lines table as a stream that picks up new files as they arrive."""
    if _is_parquet(path):
        reader = spark.readStream.format("parquet")
    elif name in CSV_FIELDS:
        raise ValueError(
            f"a stream cannot number CSV lines, so {name} must be Parquet, not {path}"
        )
    else:
        reader = spark.readStream.format("json").option("mode", "FAILFAST")
    if is_file(spark, path):
        # The file source requires a directory or a glob, so wrap a single file name in a glob.
        parent, separator, file_name = escape_glob(path).rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    schema, declared_cols = _file_schema(name, column_mapping or {})
    return reader.load(path, schema=schema, maxFilesPerTrigger=files_per_batch).toDF(
        *declared_cols
    )


def _file_schema(
    name: str, column_mapping: Mapping[str, str]
) -> tuple[StructType, list[str]]:
    """Return a table's schema with the column names used in its files, and the declared names."""
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    if unknown_cols := set(column_mapping) - set(declared_schema.names):
        raise ValueError(
            f"{name} has no fields {sorted(unknown_cols)}; it has {declared_schema.names}"
        )
    fields = [
        StructField(column_mapping.get(f.name, f.name), f.dataType)
        for f in declared_schema
    ]
    return StructType(fields), declared_schema.names


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
