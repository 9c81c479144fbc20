"""Parse and validate raw text lines into typed rows and rejected records.

Each ``parse_*`` function filters the inbox lines to one kind and returns one row per line:
``line_id``, ``file_name``, ``status``, the typed fields if the status is ``ok`` and ``raw_line``
otherwise. They only filter and project, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starcast.columns import BUSINESS, PAIR_KEY, USER
from starcast.functions.json_values import (
    fits_type,
    json_members,
    member,
    nested_members,
    typed_map,
    typed_value,
)
from starcast.functions.profile import checkin_total
from starcast.functions.text import (
    parse_csv_line,
    parse_decimal,
    has_both_ids,
    is_non_empty,
    is_header,
    parse_leading_digit,
)
from starcast.sources.schemas import SCHEMAS

STATUS_OK = "ok"
STATUS_HEADER = "header"


def parse_rating_lines(inbox_df: DataFrame) -> DataFrame:
    """Parse CSV lines of user, business and stars, using the first digit of stars as ``score``."""
    score = parse_leading_digit(F.col("stars"))
    failure_conditions = {
        "malformed": F.col("stars").isNull(),
        STATUS_HEADER: is_header(*PAIR_KEY, "stars"),
        "missing_id": ~has_both_ids(),
        "bad_stars": score.isNull(),
    }
    return _validate_lines(
        _split_csv(inbox_df, "ratings"), failure_conditions, {**_ids(), "score": score}
    )


def parse_request_lines(inbox_df: DataFrame) -> DataFrame:
    """Parse CSV lines of user and business, using a numeric third field, if any, as ``truth``."""
    failure_conditions = {
        "malformed": F.col(BUSINESS).isNull(),
        STATUS_HEADER: is_header(*PAIR_KEY),
        "missing_id": ~has_both_ids(),
    }
    truth = parse_decimal(F.col("stars"))
    return _validate_lines(
        _split_csv(inbox_df, "requests"), failure_conditions, {**_ids(), "truth": truth}
    )


def parse_business_lines(inbox_df: DataFrame) -> DataFrame:
    """Parse business profiles. Non-object attributes give null ``attributes`` and ``n_attributes``."""
    lines_df = _split_json(inbox_df, "business").withColumn(
        "nested", _nested_json_fields("attributes")
    )
    attributes_json = F.from_json("raw_line", "attributes STRING")["attributes"]
    nested_cols = {
        "attributes": F.when(F.col("nested").isNotNull(), attributes_json),
        "n_attributes": F.array_size(F.map_keys("nested")),
    }
    scalar_fields = _declared_fields("businesses", without=(BUSINESS, "attributes"))
    return _validate_json_lines(
        lines_df, BUSINESS, scalar_fields, nested_cols, F.lit(True)
    )


def parse_user_lines(inbox_df: DataFrame) -> DataFrame:
    """Parse user profiles, allowing friend lists of any length."""
    scalar_fields = _declared_fields("user_profiles", without=(USER,))
    return _validate_json_lines(
        _split_json(inbox_df, "user"), USER, scalar_fields, {}, F.lit(True)
    )


def parse_checkin_lines(inbox_df: DataFrame) -> DataFrame:
    """Parse check-ins into the ``time_slots`` map, its size ``n_slots`` and its sum ``checkin``."""
    lines_df = _split_json(inbox_df, "checkin").withColumn(
        "nested", _nested_json_fields("time_slots")
    )
    all_integers = F.forall(
        F.map_values("nested"), lambda value: fits_type(value, LongType())
    )
    has_valid_slots = _json_field("time_slots").isNull() | all_integers.eqNullSafe(True)
    time_slots = typed_map(F.col("nested"), LongType())
    nested_cols = {
        "time_slots": time_slots,
        "n_slots": F.array_size(F.map_keys("nested")),
        "checkin": checkin_total(time_slots),
    }
    return _validate_json_lines(lines_df, BUSINESS, [], nested_cols, has_valid_slots)


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the typed fields and ``line_id`` of the valid lines."""
    return parsed_df.filter(F.col("status") == STATUS_OK).drop(
        "file_name", "status", "raw_line"
    )


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines for review. Headers are expected, so they are excluded."""
    return parsed_df.filter(is_rejected()).select(
        "line_id", "file_name", "raw_line", "status"
    )


def is_rejected() -> Column:
    """Return whether a parsed line is neither valid nor a header."""
    return ~F.col("status").isin(STATUS_OK, STATUS_HEADER)


def _filter_by_kind(inbox_df: DataFrame, kind: str) -> DataFrame:
    return inbox_df.filter(F.col("kind") == kind)


def _ids() -> dict[str, Column]:
    return {name: F.col(name) for name in PAIR_KEY}


def _split_csv(inbox_df: DataFrame, kind: str) -> DataFrame:
    """Add the first three CSV fields as columns. Missing fields are null; empty ones are not."""
    return (
        _filter_by_kind(inbox_df, kind)
        .withColumn("fields", parse_csv_line(F.col("raw_line")))
        .withColumns(
            {
                name: F.get("fields", index)
                for index, name in enumerate([*PAIR_KEY, "stars"])
            }
        )
    )


def _split_json(inbox_df: DataFrame, kind: str) -> DataFrame:
    """Add a ``members`` column, which is null unless the line is a single JSON object."""
    return _filter_by_kind(inbox_df, kind).withColumn(
        "members", json_members(F.col("raw_line"))
    )


def _json_field(key: str) -> Column:
    return member(F.col("members"), key)


def _nested_json_fields(key: str) -> Column:
    return nested_members(_json_field(key))


def _declared_fields(table_name: str, without: tuple[str, ...]) -> list[StructField]:
    return [
        field
        for field in StructType.fromDDL(SCHEMAS[table_name])
        if field.name not in without
    ]


def _validate_json_lines(
    lines_df: DataFrame,
    id_col: str,
    scalar_fields: list[StructField],
    nested_cols: Mapping[str, Column],
    is_nested_valid: Column,
) -> DataFrame:
    """Validate and cast the id and scalar fields, and add the columns derived from nested fields."""
    typed_cols = {id_col: typed_value(_json_field(id_col), StringType())}
    has_valid_types = is_nested_valid
    for field in scalar_fields:
        typed_cols[field.name] = typed_value(_json_field(field.name), field.dataType)
        has_valid_types &= fits_type(_json_field(field.name), field.dataType)
    failure_conditions = {
        "malformed": F.col("members").isNull(),
        "missing_id": ~is_non_empty(typed_cols[id_col]),
        "bad_type": ~has_valid_types,
    }
    return _validate_lines(lines_df, failure_conditions, {**typed_cols, **nested_cols})


def _validate_lines(
    lines_df: DataFrame,
    failure_conditions: Mapping[str, Column],
    typed_cols: Mapping[str, Column],
) -> DataFrame:
    """Set ``status`` from the first failed check, and populate the typed columns if none fails."""
    status = F.coalesce(
        *(F.when(cond, name) for name, cond in failure_conditions.items()),
        F.lit(STATUS_OK),
    )
    is_ok = F.col("status") == STATUS_OK
    return lines_df.withColumn("status", status).select(
        "line_id",
        "file_name",
        "status",
        *(F.when(is_ok, value).alias(name) for name, value in typed_cols.items()),
        F.when(~is_ok, F.col("raw_line")).alias("raw_line"),
    )
