"""Encode string ids as 8-byte hashes to reduce shuffle size in iterative algorithms."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, USER
from starcast.operators.matrix import RatingMatrix
from starcast.operators.skew import JoinKey


@dataclass(frozen=True)
class IdEncoding:
    """A hash encoding of user or business ids, verified collision-free so encoding needs no join.

    Attributes:
        name: The column name used for both the ids and their codes.
        code: The expression that hashes the id column.
        ids: The distinct ids.
        key: The join key for joining ratings on the codes.
    """

    name: str
    code: Column
    ids: DataFrame
    key: JoinKey

    def decoded(self, table: DataFrame) -> DataFrame:
        """Replace the codes with the original ids in a table that has one row per code."""
        id_lookup = self.ids.select(self.name, self.code.alias("_code"))
        return id_lookup.join(
            table.withColumnRenamed(self.name, "_code"), "_code"
        ).drop("_code")


def build_matrix_encodings(matrix: RatingMatrix) -> tuple[IdEncoding, IdEncoding]:
    """Build the user and business id encodings for a rating matrix."""
    user_encoding = build_id_encoding(matrix.users, USER, "n_businesses", matrix.key_of)
    return user_encoding, build_id_encoding(
        matrix.businesses, BUSINESS, "n_raters", matrix.key_of
    )


def build_id_encoding(
    ids: DataFrame,
    name: str,
    size: str,
    build_join_key: Callable[[DataFrame, str, str], JoinKey],
) -> IdEncoding:
    """Build an encoding of distinct ids, where column ``size`` holds each id's row count in a join."""
    for seed in count():
        code = _hashed(name, seed).alias(name)
        if ids.groupBy(code).count().filter("count > 1").isEmpty():
            return IdEncoding(
                name, code, ids, build_join_key(ids.select(code, size), name, size)
            )


def _hashed(name: str, seed: int) -> Column:
    return F.when(F.isnotnull(name), F.xxhash64(F.lit(seed), name))
