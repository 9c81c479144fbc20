"""Pivot business attributes to one column per key, inferring the schema from the data.

Attribute names can be arbitrary text, but column names are case-insensitive and some characters
cause problems in other tools. Each column therefore uses a sanitized attribute name, with a numeric
suffix on collision. The original name is kept in the column metadata, which Parquet preserves.
"""

import itertools
import re
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starcast.columns import BUSINESS
from starcast.functions.json_values import json_leaves
from starcast.operators.attributes import FLAGS
from starcast.sources.scratch import materialize

MAX_COLUMNS = 1000

_ATTRIBUTE_NAME_KEY = "attribute"


def pivot_attributes(
    businesses: DataFrame, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Pivot to one row per business and one column per distinct attribute, sorted by name.

    ``True`` is encoded as 1 and ``False`` as 0. Columns with only these values are integers; all
    others are strings. If a dotted path has several values, the maximum is used. Missing values are
    null, except in the ``FLAGS`` columns, where they are 0. Raises ``ValueError`` if there are more
    than ``max_columns`` attributes. Only attribute names are shuffled; the pivot is done per row.
    """
    leaves = F.sort_array(json_leaves(F.col("attributes")), asc=False)
    parsed_df = materialize(
        businesses.select(BUSINESS, leaves.alias("leaves")), "attribute-leaves"
    )
    attributes = _discover_attributes(parsed_df, max_columns)

    def encode_attribute(attribute: str, is_boolean: bool) -> Column:
        value = F.get("values", (F.array_position("paths", attribute) - 1).cast("int"))
        encoded = (
            F.when(value == "True", "1").when(value == "False", "0").otherwise(value)
        )
        if attribute in FLAGS.values():
            encoded = F.coalesce(encoded, F.lit("0"))
        return encoded.cast("int") if is_boolean else encoded

    attribute_cols = [
        encode_attribute(*row).alias(name, metadata={_ATTRIBUTE_NAME_KEY: row.path})
        for row, name in zip(
            attributes, _unique_column_names(row.path for row in attributes)
        )
    ]
    arrays_df = parsed_df.select(BUSINESS, "leaves.path", "leaves.value").toDF(
        BUSINESS, "paths", "values"
    )
    return arrays_df.select(BUSINESS, *attribute_cols)


def unpivot_attributes(wide_df: DataFrame) -> DataFrame:
    """Unpivot a wide table into ``(business_id, column_no, attribute, cell_value)`` rows."""
    fields = [
        field for field in wide_df.schema if _ATTRIBUTE_NAME_KEY in field.metadata
    ]
    values = F.array(*(F.col(field.name).cast("string") for field in fields)).cast(
        "array<string>"
    )
    names = F.lit([field.metadata[_ATTRIBUTE_NAME_KEY] for field in fields]).cast(
        "array<string>"
    )
    return wide_df.select(
        BUSINESS, F.posexplode(values).alias("place", "cell_value")
    ).select(
        BUSINESS,
        (F.col("place") + 1).alias("column_no"),
        F.get(names, "place").alias("attribute"),
        "cell_value",
    )


def _discover_attributes(parsed_df: DataFrame, max_columns: int) -> list[Row]:
    """Return each attribute's ``path`` and whether all of its values are boolean."""
    attributes = (
        parsed_df.select(F.inline("leaves"))
        .groupBy("path")
        .agg(F.bool_and(F.col("value").isin("True", "False")))
        .orderBy("path")
        .take(max_columns + 1)
    )
    if len(attributes) > max_columns:
        raise ValueError(
            f"the businesses have more than {max_columns} different attributes; "
            "raise max_columns, or keep them as one row per value"
        )
    return attributes


def _unique_column_names(attributes: Iterable[str]) -> Iterator[str]:
    used_names = {BUSINESS}
    for attribute in attributes:
        sanitized = (
            re.sub(r"[^0-9A-Za-z]+", "_", attribute).strip("_") or _ATTRIBUTE_NAME_KEY
        )
        candidates = itertools.chain(
            [sanitized], (f"{sanitized}_{n}" for n in itertools.count(2))
        )
        name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name.lower())
        yield name
