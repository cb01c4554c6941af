"""Generate small input tables full of edge cases that their schemas allow.

All data is synthetic, including the deliberately corrupted lines.
"""

import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from bizhours.functions.hours import DAYS
from tests.helpers import TABLE_SCHEMAS

# U+FF5E sorts before U+1F600 by code point, but after it in UTF-16.
IDS = ["", " ", "a", "A", "\uff5e", "\U0001f600", 'q";', *(f"b{n}" for n in range(150))]
USERS = [None, "", "b1", *(f"u{n}" for n in range(40))]
STATES = [None, "", "AA", "AA", "AA", "aa"]
CITIES = [
    *(
        None,
        "",
        " ",
        "Harbury",
        "Harbury",
        "HARBURY",
        " Harbury  ",
        "Old  Mill",
        "old mill",
    ),
    *(
        "A/B",
        'x;"y"',
        "back\\",
        "two\nlines",
        "#1",
        "Köln",
        "KÖLN",
        "Ko\u0308ln",
        "null",
    ),
]
POSTAL_CODES = [None, "", "01", "01", "1", "X1 2Y"]
NAMES = [
    None,
    "",
    "  ",
    "Café",
    "CAFÉ ",
    "cafe",
    "Tea  Room",
    "tea room",
    'a\n"b";\\',
    "\ttab\t",
]
CATEGORIES = [
    None,
    "",
    ",",
    "Bars",
    "Bars, Bars",
    "bars",
    " Cafés ,Bars,, ",
    "Cafés",
    "\tBars",
]
ATTRIBUTES = [
    *(
        None,
        "",
        "True",
        "None",
        "u'x'",
        "'x'",
        "''",
        "'",
        "u'it's'",
        "{}",
        "{",
        "'a\nb'",
    ),
    *(
        "{'kerb': True, 'yard': False}",
        "{'kerb': True, 'kerb': True}",
        "{'a b': 1x, 'c':  no}",
    ),
]
INTERVALS = [
    *(
        "9:0-17:0",
        "9:0-21:0",
        "9:0-21:1",
        "0:0-0:0",
        "9:0-9:0",
        "22:0-22:0",
        "10:0-2:0",
    ),
    *(
        "10:30-0:0",
        "0:0-2:0",
        "23:59-23:58",
        "1:0-10:0",
        "17:0-23:0",
        " +07 :005\t-\n22:30\n",
    ),
    *(
        None,
        "",
        "closed",
        "9:0-24:0",
        "9:60-17:0",
        "9-17",
        "-1:0-22:0",
        "\u0669:0-17:0",
    ),
    *(
        "99999999999:0-1:0",
        "9:0-12:0-17:0",
        "+ 9:0-17:0",
        "9:0-17:0\u00a0",
        "9.0:0-17:0",
    ),
]
BAD_DATES = [
    *(
        None,
        "",
        "2024-02-30 10:00:00",
        "2024-10-01",
        "2024-10-01T10:00:00",
        "2024-10-01 24:00:00",
    ),
    *(
        "2024-10-01 10:00:60",
        "0000-01-01 00:00:00",
        "2024-10-01 10:00:00\n",
        "2024-1-1 1:1:1",
    ),
]
# A town, the antimeridian, the North Pole and the coordinate origin.
CENTRES = [(48.0, 11.0), (48.0, 11.0), (-17.0, 180.0), (90.0, 0.0), (0.0, 0.0)]
INVALID_COORDINATES = [
    (None, 1.0),
    (91.0, 0.0),
    (0.0, -181.0),
    (math.nan, 0.0),
    (0.0, math.inf),
]
MISTYPED_VALUES = [
    None,
    7,
    0,
    -1,
    2.5,
    1e3,
    "3",
    True,
    False,
    [],
    ["x"],
    {},
    {"cool": 1},
    2**40,
    2**63,
]

# DST starts on March 10 in the tests' session time zone: clocks jump from 02:00 to 03:00.
START = datetime(2024, 3, 1)


def _random_coordinates(rng):
    if rng.random() < 0.1:
        return rng.choice(INVALID_COORDINATES)
    latitude, longitude = rng.choice(CENTRES)
    if rng.random() < 0.1:
        return latitude, longitude
    max_offset = rng.choice([0.001, 0.004, 0.01])
    if latitude == 90:
        return 90 - rng.uniform(0, max_offset), rng.uniform(-180, 180)
    longitude = (longitude + rng.uniform(-max_offset, max_offset) + 180) % 360 - 180
    return latitude + rng.uniform(-max_offset, max_offset), longitude


def _random_business_id(rng):
    return "b1" if rng.random() < 0.2 else rng.choice(IDS)


def _random_listing(rng):
    day_keys = rng.sample([*DAYS, "sunday", "Sunday ", ""], rng.randrange(9))
    attributes = {
        key: rng.choice(ATTRIBUTES) for key in rng.sample(["P", "P.kerb", "W", ""], 2)
    }
    latitude, longitude = _random_coordinates(rng)
    return {
        "business_id": _random_business_id(rng),
        "name": rng.choice(NAMES),
        "address": rng.choice([None, "1 Quay"]),
        "city": rng.choice(CITIES),
        "state": rng.choice(STATES),
        "postal_code": rng.choice(POSTAL_CODES),
        "latitude": latitude,
        "longitude": longitude,
        "stars": rng.choice([None, 1.0, 3.5, 5.0, -2.0, math.nan, math.inf]),
        "review_count": rng.choice([None, -3, 0, 1, 2, 4, 2**63 - 1]),
        "is_open": rng.choice([None, 0, 1, 1, 1, 2]),
        "attributes": rng.choice([None, {}, attributes, attributes]),
        "categories": rng.choice(CATEGORIES),
        "hours": (
            None
            if rng.random() < 0.15
            else {key: rng.choice(INTERVALS) for key in day_keys}
        ),
    }


def _random_timestamp(rng):
    """Return a coarse timestamp, so ties and gaps of exactly 6h, 24h or 30 days are common."""
    hour = rng.choice([0, 2, 8, 9, 17, 23])
    second = rng.choice([0, 0, 0, 1])
    return START + timedelta(days=rng.randrange(0, 320, 3), hours=hour, seconds=second)


def _reviews(rng):
    deliveries = {}
    for _ in range(900):
        written_at = _random_timestamp(rng)
        lag = timedelta(
            hours=rng.choice([-1, 0, 6, 24, 900]), microseconds=rng.choice([0, 0, 1])
        )
        review = {
            "review_id": rng.choice(
                ["", "r1", *(f"r{rng.randrange(700)}" for _ in range(20))]
            ),
            "user_id": rng.choice(["u1", *rng.sample(USERS, 3)]),
            "business_id": rng.choice(
                [*(_random_business_id(rng) for _ in range(20)), "unlisted"]
            ),
            "stars": rng.choice([None, 0.0, 1.0, 2.0, 4.5, 5.0, 6.0, math.nan]),
            "useful": rng.choice([None, 0, 3]),
            "funny": rng.choice([None, 0, 3]),
            "cool": rng.choice([None, -(2**63), -1, 0, 0, 1, 1, 2, 502, 503, 2**40]),
            "text": rng.choice(
                [None, "", "Fine.", 'Said "no"\nand left \U0001f600 \\']
            ),
            "review_date": (
                rng.choice(BAD_DATES) if rng.random() < 0.1 else str(written_at)
            ),
            "delivered_at": written_at + lag,
        }
        deliveries[review["review_id"], review["delivered_at"]] = review
    rows = list(deliveries.values())
    min_date_fields = {
        "review_id": "old",
        "review_date": "0001-01-01 00:00:00",
        "business_id": "unlisted",
    }
    rows.append(
        {
            **rows[0],
            **min_date_fields,
            "cool": 1,
            "delivered_at": datetime(1969, 12, 31, 1),
        }
    )
    rows.append(
        {**rows[-1], "review_id": "future", "review_date": "9999-12-31 23:59:59"}
    )
    return rows + rng.sample(rows, 60)


def _random_updates(rng):
    rows = []
    for update_id in rng.sample(range(-50, 500), 250):
        changed_at = _random_timestamp(rng) + timedelta(
            microseconds=rng.choice([0, 0, 0, 500_000])
        )
        listing = rows[-1] if rows and rng.random() < 0.2 else _random_listing(rng)
        rows.append(
            {
                **listing,
                "update_id": update_id,
                "is_deleted": rng.random() < 0.2,
                "changed_at": rng.choice(
                    [changed_at, listing.get("changed_at", changed_at)]
                ),
                "delivered_at": _random_timestamp(rng),
            }
        )
    return rows + rng.sample(rows, 20)


def _random_corrupted_line(rng, record):
    record = {
        k: v for k, v in record.items() if not isinstance(v, float) or math.isfinite(v)
    }
    if record.get("hours") and rng.random() < 0.2:
        record["hours"] = {**record["hours"], "Sunday": rng.choice(MISTYPED_VALUES)}
    for key in rng.sample([*record, "Cool", "a.b", "é"], rng.choice([0, 0, 1, 3])):
        record[key] = rng.choice(MISTYPED_VALUES)
    for key in rng.sample(list(record), rng.choice([0, 0, 0, 2])):
        del record[key]
    line = json.dumps(record, ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.8:
        return line
    return rng.choice(
        [
            *(
                "",
                "  ",
                "null",
                "7",
                '"text"',
                "prose",
                "{}",
                f" \t{line} ",
                f"[{line}]",
            ),
            *(
                line + line,
                f"{line},{line}",
                f"{line}]",
                f"{line},1]",
                f"{line} x",
                line[:-1],
            ),
            line.replace('"', "'"),
        ]
    )


def _random_dump_lines(rng, records):
    file_names = ["", "a b.json", "x/%y"]
    return [
        {
            "line_id": 3 * n - 9,
            "file_name": file_names[3 * n // len(records)],
            "line": line,
        }
        for n, line in enumerate(
            _random_corrupted_line(rng, record) for record in records
        )
    ]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of all five tables, keyed by table name."""
    rng = random.Random(seed)
    listings = [_random_listing(rng) for _ in range(300)]
    raw_reviews = [
        {("date" if key == "review_date" else key): value for key, value in row.items()}
        | {"delivered_at": None}
        for row in _reviews(rng)
    ]
    return {
        "businesses": listings + rng.sample(listings, 20),
        "business_updates": _random_updates(rng),
        "reviews": _reviews(rng),
        "business_lines": _random_dump_lines(
            rng, [_random_listing(rng) for _ in range(500)]
        ),
        "review_lines": _random_dump_lines(rng, raw_reviews),
    }


def write(folder: str, tables: dict[str, list[dict]]) -> None:
    """Write the tables as Parquet files; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, f"{folder}/{name}.parquet")
