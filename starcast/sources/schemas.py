"""Explicit schemas for all inputs. Schema inference is never used."""

# Fields of the CSV inputs, by position. They are read as strings, and ``line_no`` is added on read.
CSV_FIELDS = {
    "ratings": "user_id STRING, business_id STRING, stars STRING",
    "request_pairs": "user_id STRING, business_id STRING",
    "holdout_ratings": "user_id STRING, business_id STRING, stars STRING",
}

SCHEMAS = {
    **{name: f"line_no BIGINT, {fields}" for name, fields in CSV_FIELDS.items()},
    "businesses": (
        "business_id STRING, stars DOUBLE, review_count BIGINT, is_open BIGINT, attributes STRING"
    ),
    "user_profiles": (
        "user_id STRING, average_stars DOUBLE, review_count BIGINT, useful BIGINT, funny BIGINT, "
        "cool BIGINT, elite STRING, friends STRING, member_since STRING, "
        "compliment_funny BIGINT, fans BIGINT"
    ),
    "checkins": "business_id STRING, time_slots MAP<STRING, BIGINT>",
    "reviews": (
        "review_id STRING, user_id STRING, business_id STRING, stars DOUBLE, "
        "posted_at TIMESTAMP, text STRING"
    ),
    "tips": "user_id STRING, business_id STRING, posted_at TIMESTAMP, likes BIGINT, text STRING",
    "photos": "photo_id STRING, business_id STRING, subject STRING, caption STRING",
    "rating_updates": (
        "update_id BIGINT, user_id STRING, business_id STRING, stars STRING, "
        "rated_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "inbox_lines": "line_id BIGINT, file_name STRING, kind STRING, raw_line STRING",
}
