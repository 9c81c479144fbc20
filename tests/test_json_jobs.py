"""Compare jobs that read JSON against Python's ``json`` parser, line by line."""

import json
import math

import pyarrow.parquet as pq
import pytest

from starcast.operators import ingest
from starcast.operators.features import derive_user_features
from starcast.plans import features, ingestion, maintenance
from tests.comparison import assert_same_rows

BUSINESS_FIELDS = {"stars": float, "review_count": int, "is_open": int}
USER_FIELDS = {
    "average_stars": float,
    **dict.fromkeys(["review_count", "useful", "funny", "cool"], int),
    **dict.fromkeys(["elite", "friends", "member_since"], str),
    **dict.fromkeys(["compliment_funny", "fans"], int),
}


@pytest.fixture(params=["odd_data", "medium_data"])
def data(request):
    return request.getfixturevalue(request.param)


def read(data, table):
    return pq.read_table(f"{data}/{table}.parquet").to_pylist()


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def has_type(value, dtype):
    if dtype is int:
        return value is None or (type(value) is int and -(2**63) <= value < 2**63)
    return value is None or type(value) in (
        (int, float) if dtype is float else (dtype,)
    )


def expected_lines(data, kind, key, n_values, extract_values):
    """Yield the expected parsed row for each input line of the given kind.

    ``extract_values`` returns a record's values, or None if any of them has the wrong type.
    """
    for line in read(data, "inbox_lines"):
        if line["kind"] != kind:
            continue
        record = parse_json_object(line["raw_line"])
        if record is None:
            status = "malformed"
        elif not (isinstance(record.get(key), str) and record[key]):
            status = "missing_id"
        else:
            status = "bad_type" if extract_values(record) is None else "ok"
        values = (
            [record[key], *extract_values(record)]
            if status == "ok"
            else [None] * (n_values + 1)
        )
        yield line["line_id"], status, *values


def extract_scalar_fields(record, fields):
    if not all(has_type(record.get(name), dtype) for name, dtype in fields.items()):
        return None
    return [
        None if record.get(n) is None else dtype(record[n])
        for n, dtype in fields.items()
    ]


def expected_business_lines(data):
    def extract_values(record):
        values = extract_scalar_fields(record, BUSINESS_FIELDS)
        attributes = record.get("attributes")
        return values and [
            *values,
            len(attributes) if isinstance(attributes, dict) else None,
        ]

    return list(expected_lines(data, "business", "business_id", 4, extract_values))


def test_ingest_business_json(spark, data):
    assert_same_rows(
        ingestion.ingest_business_json(spark, data), expected_business_lines(data)
    )


def test_ingest_user_json(spark, data):
    expected = expected_lines(
        data, "user", "user_id", 10, lambda row: extract_scalar_fields(row, USER_FIELDS)
    )
    assert_same_rows(ingestion.ingest_user_json(spark, data), expected)


def test_ingest_checkin_json(spark, data):
    def extract_values(record):
        slots = record.get("time_slots")
        if slots is None:
            return [None, None]
        if isinstance(slots, dict) and all(
            has_type(count, int) for count in slots.values()
        ):
            return [len(slots), sum(count or 0 for count in slots.values())]
        return None

    expected = expected_lines(data, "checkin", "business_id", 2, extract_values)
    assert_same_rows(ingestion.ingest_checkin_json(spark, data), expected)


def test_accepted_and_rejected_lines_are_written_separately(spark, odd_data, tmp_path):
    result = ingestion.ingest_ratings_csv(spark, odd_data, str(tmp_path)).collect()
    lines = {line["line_id"]: line for line in read(odd_data, "inbox_lines")}
    accepted = [(row.line_id, *row[2:]) for row in result if row.status == "ok"]
    rejected = [
        (
            row.line_id,
            lines[row.line_id]["file_name"],
            lines[row.line_id]["raw_line"],
            row.status,
        )
        for row in result
        if row.status not in ("ok", "header")
    ]
    assert accepted and rejected
    assert_same_rows(spark.read.parquet(f"{tmp_path}/accepted"), accepted)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rejected"), rejected)


def test_flattens_nested_attributes(spark, data):
    def flatten(obj, prefix=""):
        for key, value in obj.items():
            if isinstance(value, dict):
                yield from flatten(value, f"{prefix}{key}.")
            elif value is not None:
                compact_json = json.dumps(
                    value, separators=(",", ":"), ensure_ascii=False
                )
                yield prefix + key, value if isinstance(value, str) else compact_json

    expected = [
        (business["business_id"], *leaf)
        for business in read(data, "businesses")
        for leaf in flatten(parse_json_object(business["attributes"]) or {})
    ]
    assert_same_rows(features.business_attributes_flat(spark, data), expected)


def test_token_types_are_enforced_and_totals_ignore_key_order(spark):
    def create_inbox_df(kind, *fields):
        lines = [
            (n, "f", kind, '{"business_id": "b", ' + text)
            for n, text in enumerate(fields)
        ]
        return spark.createDataFrame(
            lines, ["line_id", "file_name", "kind", "raw_line"]
        )

    # The last two lines are intentionally malformed.
    lines = (
        '"stars": 1e400}',
        '"stars": "1"}',
        '"is_open": 1e0}',
        '"a": 1},{}]',
        '"a": 1}] junk',
    )
    parsed = (
        ingest.parse_business_lines(create_inbox_df("business", *lines))
        .orderBy("line_id")
        .collect()
    )
    assert [line.status for line in parsed] == [
        "ok",
        *["bad_type"] * 2,
        *["malformed"] * 2,
    ]
    assert parsed[0].stars == math.inf

    slots = '"time_slots": {"a": 9223372036854775807, "b": 1'
    parsed = ingest.parse_checkin_lines(
        create_inbox_df("checkin", slots + ', "c": -5}}', slots + "}}")
    )
    assert_same_rows(
        parsed.select("line_id", "checkin"), [(0, 9223372036854775803), (1, None)]
    )


def test_attribute_flags(spark, data):
    expected = []
    for business in read(data, "businesses"):
        attributes = parse_json_object(business["attributes"]) or {}
        keys = "BikeParking", "BusinessAcceptsCreditCards"
        flags = [int(attributes.get(key) == "True") for key in keys]
        expected.append((business["business_id"], *flags))
    assert_same_rows(features.business_attribute_flags(spark, data), expected)


def test_business_profile_upsert_keeps_latest_valid_record(spark, data):
    expected = {}
    for business in read(data, "businesses"):
        key, stars, *counts, _ = business.values()
        expected[key] = (key, stars if stars == stars else None, *counts, None, "kept")
    existing_keys = set(expected)
    for line_id, status, key, *values, _ in sorted(expected_business_lines(data)):
        if status == "ok":
            expected[key] = (
                key,
                *values,
                line_id,
                "updated" if key in existing_keys else "inserted",
            )
    assert_same_rows(
        maintenance.upsert_business_profiles(spark, data), expected.values()
    )


def test_refreshed_features_match_latest_profiles(spark, data):
    profiles = {
        row["user_id"]: (*row.values(), None) for row in read(data, "user_profiles")
    }
    lines = expected_lines(
        data, "user", "user_id", 10, lambda row: extract_scalar_fields(row, USER_FIELDS)
    )
    for line_id, status, key, *values in sorted(lines):
        if status == "ok":
            profiles[key] = (key, *values, line_id)
    schema = spark.read.parquet(f"{data}/user_profiles.parquet").schema.add(
        "line_id", "long"
    )
    latest_df = spark.createDataFrame(list(profiles.values()), schema)

    refreshed_df = maintenance.refresh_user_features(spark, data)
    assert_same_rows(
        refreshed_df,
        derive_user_features(latest_df, ["line_id"]).select(refreshed_df.columns),
    )
