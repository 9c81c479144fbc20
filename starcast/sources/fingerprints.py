"""Content fingerprints for detecting whether the input has changed between runs."""

import hashlib
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, MapType

from starcast.operators.tabulate import union_with_label
from starcast.sources.filesystem import exists, read_text, write_text

# Marker file that stores the fingerprint of an output directory's input. Spark readers ignore it.
_SOURCE_MARKER = "_SOURCE"


class SourceMismatchError(FileExistsError):
    """Raised when an output directory holds results that were not built from the current input."""


class Fingerprint(NamedTuple):
    """The total row count of a set of tables, and a digest of their contents and any settings."""

    n_rows: int
    digest: str


def fingerprint(*tables: DataFrame, settings: object = None) -> Fingerprint:
    """Fingerprint tables in one scan, along with the ``repr`` of settings that affect the results.

    The digest is independent of row order, file layout and partitioning. It depends on every value
    and on the number of duplicates of each row.
    """
    table_digests = sorted(
        union_with_label("place", dict(enumerate(map(digest_rows, tables)))).collect()
    )
    return _combine_digests(table_digests, settings)


def write_with_fingerprint(
    table: DataFrame, write_fn: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, Fingerprint]:
    """Return the result of ``write_fn`` and the table's ``fingerprint``, without an extra scan.

    ``write_fn`` must write all rows as they are, with no shuffle. The digest is then computed in the
    job's final stage, where Spark counts each partition once even if its task is retried.
    """
    observation = Observation()
    positional_df = _with_positional_names(table)
    written_df = write_fn(
        positional_df.observe(observation, *_count_and_digest(table)).toDF(
            *table.columns
        )
    )
    return written_df, _combine_digests([Row(**observation.get)], None)


def digest_rows(table: DataFrame) -> DataFrame:
    """Return one row ``(n_rows, digest)``, based on the schema and the exact sum of row hashes."""
    return _with_positional_names(table).agg(*_count_and_digest(table))


def record_source(spark: SparkSession, directory: str, source: Fingerprint) -> None:
    """Record the source fingerprint in a directory, or validate it against the existing one."""
    if exists(spark, f"{directory}/{_SOURCE_MARKER}"):
        require_matching_source(spark, directory, source)
    else:
        write_text(spark, f"{directory}/{_SOURCE_MARKER}", source.digest)


def require_matching_source(
    spark: SparkSession, directory: str, source: Fingerprint
) -> None:
    """Raise ``SourceMismatchError`` if a directory's source fingerprint is missing or differs."""
    marker_path = f"{directory}/{_SOURCE_MARKER}"
    if not exists(spark, marker_path) or read_text(spark, marker_path) != source.digest:
        raise SourceMismatchError(
            f"{directory} was made from other input; choose a new output folder"
        )


def _combine_digests(table_digests: list[Row], settings: object) -> Fingerprint:
    payload = repr(([row.digest for row in table_digests], settings)).encode()
    n_rows = sum(row.n_rows for row in table_digests)
    return Fingerprint(n_rows, hashlib.sha256(payload).hexdigest()[:32])


def _with_positional_names(table: DataFrame) -> DataFrame:
    return table.toDF(*(f"_{i}" for i in range(len(table.columns))))


def _count_and_digest(table: DataFrame) -> tuple[Column, Column]:
    """Build the ``digest_rows`` aggregates, using column names from ``_with_positional_names``."""
    schema = _with_positional_names(table).schema
    hash_inputs = [
        expr
        for field in schema
        for expr in _to_hashable(F.col(field.name), field.dataType)
    ]
    hash_sum = F.sum(F.xxhash64(*hash_inputs).cast("decimal(28, 0)"))
    payload = F.concat_ws(
        " ", F.lit(table.schema.simpleString()), F.count("*"), hash_sum
    )
    return F.count("*").alias("n_rows"), F.sha2(payload, 256).alias("digest")


def _to_hashable(column: Column, data_type: DataType) -> tuple[Column, Column]:
    """Return a null flag and a hashable form of the column.

    Spark's hash functions skip nulls, including nested ones, and do not support maps.
    """
    if isinstance(data_type, MapType):
        column = F.sort_array(F.map_entries(column))
    return column.isNull(), (
        column if isinstance(data_type, AtomicType) else F.to_json(column)
    )
