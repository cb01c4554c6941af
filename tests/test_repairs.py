"""Tests for repair suggestions and data quality checks on the output reports."""

import math

import pytest

from bizhours.plans import quality, repairs, reports
from tests import brute_force
from tests.helpers import assert_rows_equal, businesses, create_df, collect_sorted_rows

INTERVAL_REPAIR_CASES = {
    "9-17": "9:0-17:0",
    "9am-5pm": "9:0-17:0",
    "12 PM to 12:30 am": "12:0-0:30",
    "9:0:0-17:0:0": "9:0-17:0",
    "8.30-16.05": "8:30-16:5",
    "22:0–2:0": "22:0-2:0",
    "9:0-24:0": "9:0-0:0",
    "0:0-24:0": "0:0-0:0",
    "18:0-26:0": "18:0-2:0",
    **dict.fromkeys(
        ["9-5", "1-5pm", "13pm-2am", "1:0-26:0", "25:0-26:0", "9:60-17:0", "18:0-"]
    ),
    "9.00-0.30": "9:0-0:30",
    **dict.fromkeys(
        ["9.00-5.00", "9:00 to 5:00", "12.00-3.00", "9am-9am", "22.00-22.00"]
    ),
    **dict.fromkeys(
        ["closed", "", "11:0-14:0,17:0-22:0", "-1:0-22:0", "99999999999:0-1:0"]
    ),
}
DAY_KEY_REPAIR_CASES = {
    "Sun": "Sunday",
    " tuesday ": "Tuesday",
    "THURS": "Thursday",
    "S": None,
    "Sunny": None,
}


def test_suggests_hours_repairs_only_when_unambiguous(spark):
    rows = [
        {"business_id": "a", "hours": {"Monday": raw, "Friday": "9:0-17:0"}}
        for raw in INTERVAL_REPAIR_CASES
    ]
    rows.append({"business_id": "a", "hours": dict.fromkeys(DAY_KEY_REPAIR_CASES)})
    expected = [
        ("invalid_value", raw, repaired, 2, 1)
        for raw, repaired in INTERVAL_REPAIR_CASES.items()
    ]
    expected += [
        ("unknown_key", raw, repaired, 2, 1)
        for raw, repaired in DAY_KEY_REPAIR_CASES.items()
    ]
    assert_rows_equal(
        repairs.suggest_hours_repairs(businesses(spark, 2 * rows)), expected
    )


def test_finds_coordinate_outliers_for_city_on_antimeridian(spark, salting):
    city_center = (-17.0, 180.0)
    inliers = [(-17.0 + step / 100, 179.99 * (-1) ** step) for step in range(-4, 5)]
    outliers = {
        "far": (40.0, 10.0),
        "swapped": (179.98, -17.0),
        "garbled": (500.0, math.inf),
    }
    positions = [
        *((f"b{i}", coords) for i, coords in enumerate(inliers)),
        *outliers.items(),
    ]
    positions += [("unknown", (None, 3.0)), *30 * [("far", outliers["far"])]]
    rows = [
        {"business_id": b, "latitude": coords[0], "longitude": coords[1]}
        for b, coords in positions
    ]
    rows.append(
        {"business_id": "lonely", "city": "Hamlet", "latitude": 99.0, "longitude": 0.0}
    )
    rows.append(
        {
            "business_id": "neighbour",
            "city": "Hamlet",
            "latitude": 9.0,
            "longitude": 0.0,
        }
    )
    rows.append(
        {"business_id": "nowhere", "city": None, "latitude": 0.0, "longitude": 999.0}
    )

    misplaced_rows = collect_sorted_rows(
        repairs.find_misplaced_listings(businesses(spark, rows))
    )
    assert len(misplaced_rows) == 35
    assert {row[0]: row[-2:] for row in misplaced_rows} == {
        "far": (
            pytest.approx(
                brute_force.distance_m(outliers["far"], city_center), abs=3000
            ),
            False,
        ),
        "swapped": (None, True),
        "garbled": (None, False),
        "lonely": (None, True),
        "nowhere": (None, False),
    }


def test_each_report_check_detects_violations(spark):
    week_seconds = 604800
    percentiles = [
        *2 * [("AA", "Twice", "1", 60, 60, week_seconds - 60, week_seconds - 60)],
        ("AA", "Unordered", "1", 120, 60, week_seconds - 120, week_seconds),
        ("AA", "Lopsided", "1", 60, 60, 60, 60),
    ]
    open_late = [("AA", "Twice", 0), ("AA", "Unheard of", 1)]
    coolest = [("AA", "Twice", "1", "b", 0), ("AA", "Twice", "2", "b", 3)]
    checks_df = quality.check_reports(
        create_df(spark, percentiles, reports.PERCENTILES_SCHEMA),
        create_df(spark, open_late, reports.OPEN_LATE_SCHEMA),
        create_df(spark, coolest, reports.COOLEST_SCHEMA),
    )
    assert_rows_equal(
        checks_df,
        [
            ("percentiles_out_of_order", 4, 1),
            ("medians_not_a_week", 4, 1),
            ("repeated_location", 4, 2),
            ("late_count_not_positive", 2, 1),
            ("late_city_unknown_or_repeated", 2, 1),
            ("winner_location_unknown_or_repeated", 2, 1),
            ("repeated_winner", 2, 2),
        ],
    )
