"""Tests for parsing opening hours and the per-listing filters and metrics derived from them."""

import random
import re
from datetime import time

import pytest

from bizhours.functions.hours import DAYS
from bizhours.operators import listings
from bizhours.plans import coverage, profiling
from tests.helpers import (
    DEFAULT_LOCATION,
    assert_rows_equal,
    businesses,
    collect_sorted_rows,
)

SECONDS_PER_HOUR = 3600
UNPARSEABLE_INTERVALS = [
    *("9:0-24:0", "9:60-17:0", "99999999999:0-1:0", "9:0:0-17:0:0", "9:0-12:0-17:0"),
    *(
        "closed",
        "",
        "18:0-",
        "-1:0-22:0",
        "++9:0-17:0",
        "1_0:0-17:0",
        "\u0669:0-17:0",
        None,
    ),
]
# Raw value -> (opening minute, closing minute, seconds open, is open past 21:00).
INTERVALS = {
    "10:0-23:0": (600, 1380, 13 * SECONDS_PER_HOUR, True),
    "10:0-0:0": (600, 0, 14 * SECONDS_PER_HOUR, True),
    "10:0-2:0": (600, 120, 16 * SECONDS_PER_HOUR, True),
    "0:0-0:0": (0, 0, 24 * SECONDS_PER_HOUR, True),
    "9:0-9:0": (540, 540, 0, False),
    "22:0-22:0": (1320, 1320, 0, True),
    "9:0-21:0": (540, 1260, 12 * SECONDS_PER_HOUR, False),
    "9:0-21:1": (540, 1261, 12 * SECONDS_PER_HOUR + 60, True),
    "0:0-2:0": (0, 120, 2 * SECONDS_PER_HOUR, False),
    "07:05-16:30": (425, 990, 33900, False),
    "\t+7 :0 -\x0b000000000000016: +0\r\n": (420, 960, 9 * SECONDS_PER_HOUR, False),
    **dict.fromkeys(UNPARSEABLE_INTERVALS, (None, None, 0, False)),
}


@pytest.fixture(scope="module")
def one_listing_per_interval(spark):
    rows = [{"business_id": repr(raw), "hours": {"Friday": raw}} for raw in INTERVALS]
    return businesses(spark, rows)


def test_intervals_are_parsed(one_listing_per_interval):
    friday_df = listings.parse_schedule(one_listing_per_interval).filter(
        "day_name = 'Friday'"
    )
    expected = [
        (repr(raw), "Friday", raw, *parsed[:3]) for raw, parsed in INTERVALS.items()
    ]
    assert_rows_equal(friday_df, expected)


def test_open_after_matches_closing_after_cutoff_at_midnight_or_next_day(
    one_listing_per_interval,
):
    open_late_df = listings.filter_open_after(one_listing_per_interval).select(
        "business_id"
    )
    assert_rows_equal(
        open_late_df, [(repr(raw),) for raw, parsed in INTERVALS.items() if parsed[3]]
    )


def test_later_cutoff_returns_subset_of_listings(one_listing_per_interval):
    evening, night, midnight = (
        set(
            collect_sorted_rows(
                listings.filter_open_after(one_listing_per_interval, cutoff).select(
                    "business_id"
                )
            )
        )
        for cutoff in (time(16), time(22, 30), time(23, 59))
    )
    assert evening > night > midnight
    assert len(midnight) == 3


def test_weekly_hours_skip_invalid_days_and_count_overlaps_twice(spark):
    hours = {
        "Monday": "10:0-2:0",
        "Tuesday": "0:0-0:0",
        "Friday": "closed",
        "sunday": "1:0-2:0",
    }
    weekly_df = listings.weekly_open_closed(
        businesses(spark, [{"business_id": "a", "hours": hours}])
    )
    assert_rows_equal(
        weekly_df,
        [
            (
                "a",
                *DEFAULT_LOCATION.values(),
                40 * SECONDS_PER_HOUR,
                128 * SECONDS_PER_HOUR,
            )
        ],
    )


def test_handles_null_empty_and_malformed_hours_maps(spark):
    cases = {
        "null": None,
        "empty": {},
        "null day": {"Sunday": None},
        "unreadable day": {"Sunday": "closed"},
        "other key": {"sunday": "9:0-17:0"},
    }
    df = businesses(
        spark, [{"business_id": name, "hours": hours} for name, hours in cases.items()]
    )
    assert listings.filter_with_hours(df).count() == 4
    closed_df = listings.filter_closed_on_day(df).select("business_id")
    assert_rows_equal(closed_df, [("empty",), ("null day",), ("other key",)])
    assert ("Sunday", 2, 1) in collect_sorted_rows(profiling.count_missing_days(df))


def test_unknown_day_name_raises(spark):
    with pytest.raises(ValueError, match="sunday"):
        listings.filter_closed_on_day(businesses(spark, []), "sunday")


def test_coverage_matches_per_minute_brute_force(spark):
    rng = random.Random(5)
    rows = []
    expected_weekly = []
    expected_gaps = []
    expected_hourly = []
    for business_id in map(str, range(150)):
        hours = {}
        minute_flags = ["-"] * 10080
        total_seconds = 0
        for day in rng.sample(range(7), rng.randrange(8)):
            opens, closes = (
                rng.choice([0, 0, 1, 60, 61, 600, 1380, 1439]) for _ in range(2)
            )
            hours[DAYS[day]] = (
                f"{opens // 60}:{opens % 60}-{closes // 60}:{closes % 60}"
            )
            for minute in range(opens, closes + 1440 * (closes == 0 or closes < opens)):
                minute_flags[(1440 * day + minute) % 10080] = "x"
                total_seconds += 60
        open_mask = "".join(minute_flags)
        longest_gap = min(max(map(len, (2 * open_mask).split("x"))), 10080)
        rows.append(
            {
                "business_id": business_id,
                "city": business_id,
                "is_open": 1,
                "hours": hours,
            }
        )
        expected_weekly.append(
            (business_id, total_seconds, 60 * open_mask.count("x"), 60 * longest_gap)
        )
        expected_gaps += [
            (business_id, *gap.span()) for gap in re.finditer("-+", open_mask)
        ]
        expected_hourly += [
            (business_id, hour, int(open_mask[60 * hour] == "x")) for hour in range(168)
        ]

    df = businesses(spark, rows)
    duplicated_df = businesses(spark, 2 * rows)
    assert_rows_equal(coverage.compute_effective_weekly_hours(df), expected_weekly)
    assert_rows_equal(
        coverage.find_location_coverage_gaps(duplicated_df).drop(
            "state", "postal_code"
        ),
        expected_gaps,
    )
    assert_rows_equal(
        coverage.count_open_by_hour_of_week(duplicated_df).drop("state"),
        expected_hourly,
    )
