"""Small input tables with skewed keys and edge-case values.

All data is synthetic, including the deliberately malformed lines. One user has rated nearly
every business, one business is rated by nearly every user, and one pair accounts for a large
share of the ratings, requests and reviews.
"""

import csv
import json
import random
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starcast.sources.schemas import CSV_FIELDS
from starcast.sources.tables import TEXT_FILES

USER_IDS = [f"u{n:02d}" for n in range(56)] + [
    "U00",
    "u01 ",
    " u02",
    "#u",
    "a,b",
    'q"t',
    "ü",
    "😀",
]
POPULAR_BUSINESS_IDS = [
    "hub",
    "all-fives",
    "b1",
    "b2",
    "b3",
    "B3",
    "b4",
    "b 5",
    "b,6",
    "￥7",
]
RARE_BUSINESS_IDS = [f"rare{n:02d}" for n in range(40)]
HOT_USER = "crawler"
HOT_PAIR = ("u07", "b1")

_START_TIME = datetime(2022, 1, 1, tzinfo=timezone.utc)
_EDGE_CASE_STARS = [
    "4.5",
    "3 stars",
    " 4.0",
    "N/A",
    "NaN",
    "-1",
    "４",
    "",
    None,
    "0",
    "9",
    "2.",
    "5 ",
]
_INVALID_PAIRS = [
    (None, "hub"),
    ("", "hub"),
    ("u03", None),
    ("u03", ""),
    ("user_id", "business_id"),
]

_ATTRIBUTES = [
    '{"BikeParking": "True", "BusinessAcceptsCreditCards": "False"}',
    '{"BikeParking": true, "BusinessAcceptsCreditCards": "true", "bikeparking": "True"}',
    '{"BikeParking": "True", "BikeParking": "False", "BusinessAcceptsCreditCards": "\\u0054rue"}',
    '{"Parking": {"fees": {"day": "2", "night": null}, "lot": false, "lot": true}, "Mood": {}}',
    '{"Inner": {"BikeParking": "True"}, "Seats": 40, "Tags": [1, "é", {"a": null}], "Note": ""}',
    ' {"Mood": "{\\"cosy\\": true}", "Noise Band": "so \\"calm\\"", "a.b": 1.5, "": "blank"} ',
    '{"BikeParking": "True"} trailing',
    '{"BikeParking": "True"}{"BikeParking": "True"}',
    '{"BikeParking": "True", "Seats": ',
    '{"BikeParking": "True", "Seats": NaN}',
    "{'BikeParking': 'True'}",
    '[{"BikeParking": "True"}]',
    "{}",
    "None",
    "",
    None,
]

_CSV_LINES = [
    "u01,hub,4.0",
    "u01,hub,4.0",
    '"u,1","say ""hi""","2.5",extra,"x,y"',
    "u01, hub , 3 ",
    "u01,hub",
    "u01,hub,",
    "u01,hub,five",
    '"",hub,1',
    "u01,,1",
    ",",
    "user_id,business_id,stars",
    '"user_id","business_id"',
    "user_id,business_id,3",
    '"u01,hub,4',
    'u"01,hub,4',
    '"u01"x,hub,4',
    'u01,hub,4,bad"quote',
    '"""",",",1',
    "u01;hub;4",
    "u01,hub,1," + "x," * 20_000,
    "",
    None,
]

# Templates used once per profile kind; KEY and COUNT are replaced with its key and a count field.
_JSON_LINES = [
    '{"KEY": "hub", "COUNT": 1}',
    '{"COUNT": 2, "unknown": {"KEY": 5, "KEY": [1]}, "KEY": "hub"}',
    '{"KEY": "u01", "COUNT": "many", "COUNT": -3}',
    '{"KEY": "new", "COUNT": null}',
    '\t{ "KEY" : "n\\u00e9w\\n" }  ',
    '{"KEY": "b1", "COUNT": 9223372036854775807}',
    '{"KEY": "b2", "COUNT": 9223372036854775808}',
    '{"KEY": "b2", "COUNT": 5.0}',
    '{"KEY": "b2", "COUNT": 1e2}',
    '{"KEY": "b2", "COUNT": "5"}',
    '{"KEY": "b2", "COUNT": true}',
    '{"COUNT": {"a": 1, "a": 2}, "KEY": "b2"}',
    '{"KEY": 7}',
    '{"KEY": ""}',
    '{"KEY": "b2", "KEY": null}',
    '{"KEY": ["b2"], "COUNT": "x"}',
    "{}",
    '{"KEY": "b2"} x',
    '{"KEY": "b2"},0]',
    '{"KEY": "b2"}]',
    '{"KEY": "b2"},{"KEY": "b2"}',
    '{"KEY": "b2",}',
    '{"KEY": "b2", "other": NaN}',
    '{"KEY": "b2", "other": "cut',
    '{"KEY": "b2", "other": \'x\'}',
    '[{"KEY": "b2"}]',
    "null",
    " ",
    None,
]

_JSON_LINES_BY_KIND = {
    "business": [
        '{"business_id": "b3", "stars": 4, "is_open": 1, "attributes": {"a": null, "b": {"c": 1}}}',
        '{"business_id": "b4", "stars": 35e-1, "attributes": {"a": 1, "a": {"x": 1, "x": 2}}}',
        '{"business_id": "rare01", "attributes": "{\\"a\\": 1}"}',
        '{"attributes": [{"attributes": {"a": 1}}], "business_id": "rare02", "is_open": 0}',
        '{"business_id": "rare03", "attributes": {}}',
        '{"business_id": "rare04", "attributes": {"a": 1}, "attributes": 3}',
        '{"business_id": "rare05", "attributes": [{"b": 1}], "attributes": {"a": 1}}',
        '{"business_id": "rare06", "say \\"hi\\"": "back\\\\", "stars": -0.0}',
        '{"business_id": "b3", "stars": "4.5"}',
        '{"business_id": "b3", "stars": "NaN"}',
    ],
    "user": [
        '{"user_id": "u02", "average_stars": 3.31, "useful": 1, "funny": 2, "cool": 3, '
        '"elite": "2019, 2020", "friends": "'
        + "u20, " * 20_000
        + '", "member_since": "2015-9-8"}',
        '{"user_id": "u03", "elite": 2019}',
        '{"user_id": "u03", "friends": ["u01"]}',
        '{"User_id": "u03"}',
    ],
    "checkin": [
        '{"business_id": "b1", "time_slots": {"Fri-18": 2, "Sat-1": null, "Fri-18": 5}}',
        '{"business_id": "b1", "time_slots": {"Fri-18": "x", "Fri-18": 1}}',
        '{"business_id": "b1", "time_slots": {"Fri-18": 1.0}}',
        '{"business_id": "b1", "time_slots": {"Fri-18": "1"}}',
        '{"business_id": "b1", "time_slots": {"Fri-18": {"a": 1}}}',
        '{"business_id": "b1", "time_slots": {}}',
        '{"business_id": "b1", "time_slots": null}',
        '{"business_id": "b1", "time_slots": ""}',
        '{"business_id": "b1", "time_slots": "{}"}',
        '{"business_id": "b1", "time_slots": "many", "time_slots": {"Mon-1": 4}}',
        '{"time_slots": [1], "business_id": "b1"}',
    ],
}


def write_parquet(folder: Path, **overrides: pa.Table) -> str:
    """Write all tables as Parquet files, applying any overrides by table name."""
    for name, table in (tables() | overrides).items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_text(folder: Path) -> str:
    """Write all tables in their raw source formats, CSV and JSON Lines."""
    for name, table in tables().items():
        rows = table.to_pylist(maps_as_pydicts="strict")
        with open(folder / TEXT_FILES[name], "w", encoding="utf-8", newline="") as file:
            if name in CSV_FIELDS:
                rows.sort(key=lambda row: row["line_no"])
                csv.writer(file).writerows(list(row.values())[1:] for row in rows)
            else:
                file.writelines(
                    json.dumps(row, default=datetime.isoformat) + "\n" for row in rows
                )
    return str(folder)


@cache
def tables() -> dict[str, pa.Table]:
    """Return all input tables, keyed by name."""
    rng = random.Random(7)
    ratings, requests = _ratings(rng), _requests(rng)
    labels = [
        (*pair, rng.choice(["1.0", "2", "3.0", "4.5", " 5.0 "]))
        for pair in requests[::2]
    ]
    labels += [(*rng.choice(requests), stars) for stars in _EDGE_CASE_STARS]
    return {
        "ratings": _numbered(rng, "user_id business_id stars", ratings),
        "request_pairs": _numbered(rng, "user_id business_id", requests),
        "holdout_ratings": _numbered(rng, "user_id business_id stars", labels),
        "businesses": _make_businesses(rng),
        "user_profiles": _make_user_profiles(rng),
        "checkins": _make_checkins(rng),
        "reviews": _make_reviews(rng, ratings),
        "tips": _make_tips(rng),
        "photos": _make_photos(rng),
        "rating_updates": _make_updates(rng),
        "inbox_lines": _make_inbox(),
    }


def _make_table(columns: str, rows: list[tuple]) -> pa.Table:
    return pa.table(dict(zip(columns.split(), zip(*rows))))


def _numbered(rng: random.Random, columns: str, rows: list[tuple]) -> pa.Table:
    line_numbers = rng.sample(range(-20, 3 * len(rows)), len(rows))
    return _make_table(
        f"line_no {columns}", [(n, *row) for n, row in zip(line_numbers, rows)]
    )


def _ratings(rng: random.Random) -> list[tuple]:
    rows = []
    for user in USER_IDS:
        preference = rng.randint(1, 5)
        for i, business in enumerate(POPULAR_BUSINESS_IDS):
            if business == "hub" or rng.random() < 0.6:
                base_stars = preference if i % 3 else 6 - preference
                stars = min(5, max(1, base_stars + rng.choice([-1, 0, 0, 1])))
                rows.append(
                    (user, business, "5.0" if business == "all-fives" else f"{stars}.0")
                )
    rows += [
        (HOT_USER, business, str(rng.randint(1, 5)))
        for business in POPULAR_BUSINESS_IDS[2:] + RARE_BUSINESS_IDS[:-2]
    ]
    rows += [
        (rng.choice(USER_IDS[:12]), business, "3.0")
        for business in RARE_BUSINESS_IDS[:8]
    ]
    rows += [(*HOT_PAIR, rng.choice("245")) for _ in range(200)]
    rows += [(rng.choice(USER_IDS), "b2", stars) for stars in _EDGE_CASE_STARS]
    rows += [
        (*pair, "stars" if pair[0] == "user_id" else "4") for pair in _INVALID_PAIRS
    ]
    return rows + [("loner", "island", "2")]


def _requests(rng: random.Random) -> list[tuple]:
    rows = [
        (user, rng.choice(POPULAR_BUSINESS_IDS)) for user in USER_IDS for _ in range(3)
    ]
    rows += [
        (HOT_USER, business) for business in POPULAR_BUSINESS_IDS + RARE_BUSINESS_IDS
    ]
    rows += [
        ("stranger", "hub"),
        ("u01", "nowhere"),
        ("stranger", "nowhere"),
        ("loner", "island"),
    ]
    return (
        rows
        + [HOT_PAIR] * 120
        + _INVALID_PAIRS
        + [("user_id", "hub"), ("loner", "hub")]
    )


def _make_businesses(rng: random.Random) -> pa.Table:
    rows = [
        (
            business,
            rng.choice([2.5, 3.0, 4.0, 4.5, float("nan"), None]),
            rng.choice([0, 7, 99, 100, 2500, None]),
            rng.choice([1, 1, None]),
            _ATTRIBUTES[i % len(_ATTRIBUTES)],
        )
        for i, business in enumerate(
            POPULAR_BUSINESS_IDS[:-1] + RARE_BUSINESS_IDS[:30] + ["unmentioned"]
        )
    ]
    return _make_table("business_id stars review_count is_open attributes", rows)


def _make_user_profiles(rng: random.Random) -> pa.Table:
    dates = [
        "2015-09-28",
        "2015-9-8",
        "2023-1-1",
        "0001-01-01",
        "2015-02-30",
        "0000-01-01",
    ]
    dates += [" 2015-09-28", "2015-09-28\n", "15-9-8", "09/28/2015", "2015", "", None]
    rows = [
        (
            user,
            rng.choice([1.5, 3.31, 4.0, 4.75, float("nan"), None]),
            rng.choice([0, 1, 2, 40, None]),
            *(rng.choice([0, 3, 50, None]) for _ in range(3)),
            rng.choice(["None", "2016", "2019, 2020", "2017,", "", None]),
            rng.choice(["None", "u20, u120", "u01, u01,", "", None]),
            dates[i % len(dates)],
            *(rng.choice([0, 2, None]) for _ in range(2)),
        )
        for i, user in enumerate(USER_IDS[1:] + [HOT_USER, "hub"])
    ]
    columns = "user_id average_stars review_count useful funny cool elite friends member_since"
    return _make_table(f"{columns} compliment_funny fans", rows)


def _make_checkins(rng: random.Random) -> pa.Table:
    businesses = POPULAR_BUSINESS_IDS[1:] + RARE_BUSINESS_IDS[20:35] + ["no-profile"]
    choices = [
        {"Fri-18": 3, "Sat-1": 9},
        {"Mon-9": 1, "Tue-9": None},
        {"Sun-0": None},
        {},
        None,
    ]
    slots = pa.array(
        [rng.choice(choices) for _ in businesses], pa.map_(pa.string(), pa.int64())
    )
    return pa.table({"business_id": businesses, "time_slots": slots})


def _make_reviews(rng: random.Random, ratings: list[tuple]) -> pa.Table:
    texts = {
        5.0: "Lovely lovely 😀",
        1.0: "AWFUL, cold\n",
        3.0: " café ",
        9.0: "",
        None: None,
    }
    pairs = (
        [row[:2] for row in rng.sample(ratings, 40)]
        + [HOT_PAIR] * 10
        + [("nobody", "hub")]
    )
    rows = []
    for i, pair in enumerate(pairs):
        stars = rng.choice(list(texts))
        rows.append((f"r{i}", *pair, stars, _START_TIME, texts[stars]))
    return _make_table(
        "review_id user_id business_id stars posted_at text", rows + rows[:9]
    )


def _make_tips(rng: random.Random) -> pa.Table:
    rows = [
        (
            rng.choice(USER_IDS[:5] + [None, ""]),
            rng.choice(["hub", "hub", "b1", "no-profile", None]),
            rng.choice([_START_TIME, None]),
            rng.choice([0, 4, None]),
            rng.choice(["lovely 😀", "awful", "unheard-of", "", None]),
        )
        for _ in range(60)
    ]
    return _make_table("user_id business_id posted_at likes text", rows + rows[:20])


def _make_photos(rng: random.Random) -> pa.Table:
    businesses = ["hub", "hub", "b2", "no-profile", None]
    rows = [
        (f"p{n}", rng.choice(businesses), "dish", rng.choice(["", None]))
        for n in range(20)
    ]
    return _make_table("photo_id business_id subject caption", rows)


def _make_updates(rng: random.Random) -> pa.Table:
    pairs = [
        (rng.choice(USER_IDS + ["newcomer"]), rng.choice(POPULAR_BUSINESS_IDS[:5]))
        for _ in range(120)
    ]
    pairs += (
        [(user, "opening") for user in USER_IDS[:14]]
        + [HOT_PAIR] * 60
        + _INVALID_PAIRS[:4]
    )
    delays = [
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(20),
    ]
    rows = []
    for update_id, pair in enumerate(pairs):
        rated_at = _START_TIME + timedelta(hours=rng.choice([0, 3, 23, 24, 47, 100]))
        stars = (
            rng.choice(_EDGE_CASE_STARS)
            if rng.random() < 0.1
            else f"{rng.randint(1, 5)}.0"
        )
        nullable_rated_at = rated_at if rng.random() > 0.05 else None
        rows.append(
            (update_id, *pair, stars, nullable_rated_at, rated_at + rng.choice(delays))
        )
    rows += rows[:30] + rows[:1] * 40
    rng.shuffle(rows)
    return _make_table("update_id user_id business_id stars rated_at received_at", rows)


def _make_inbox() -> pa.Table:
    lines = [(kind, line) for kind in ("ratings", "requests") for line in _CSV_LINES]
    for kind, kind_lines in _JSON_LINES_BY_KIND.items():
        key = "user_id" if kind == "user" else "business_id"
        common_lines = [
            t and t.replace("KEY", key).replace("COUNT", "review_count")
            for t in _JSON_LINES
        ]
        lines += [(kind, line) for line in common_lines + kind_lines]
    rows = [
        (n, f"drop-{n % 3}/{kind}", kind, line) for n, (kind, line) in enumerate(lines)
    ]
    return _make_table("line_id file_name kind raw_line", rows)
