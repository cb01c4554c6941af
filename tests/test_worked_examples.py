"""Per-query tests of boundaries, ties and nulls, using synthetic rows and hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from bizhours.queries import changes, places, quality
from bizhours.queries import reviews as review_queries
from tests import awkward_tables
from tests.helpers import DEFAULT_LOCATION, to_json_line, assert_rows_equal

START = datetime(2024, 10, 7)
HOME_LOCATION = tuple(DEFAULT_LOCATION.values())


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        awkward_tables.write(str(tmp_path), tables)
        return query(spark, str(tmp_path))

    return run_query


def make_timestamp(days=0, **offset):
    """Return a timestamp offset from START (a Monday at 00:00)."""
    return START + timedelta(days=days, **offset)


def make_opening_hours(hours):
    return None if hours is None else {"Monday": f"1:0-{1 + hours}:0"}


def make_listing(business_id, hours_open=1, **fields):
    return {
        "business_id": business_id,
        **DEFAULT_LOCATION,
        "hours": make_opening_hours(hours_open),
        **fields,
    }


def update(update_id, business_id, time, hours_open=1, **fields):
    metadata = {
        "update_id": update_id,
        "changed_at": time,
        "delivered_at": time,
        "is_deleted": False,
    }
    return make_listing(business_id, hours_open, **{**metadata, **fields})


def make_review(review_id, business_id, time, cool=1, **fields):
    ids = {"review_id": review_id, "business_id": business_id}
    return {
        **ids,
        "review_date": str(time),
        "delivered_at": START,
        "cool": cool,
        **fields,
    }


def make_dump_lines(*records):
    """Build dump lines with descending IDs, so the last record comes first in dump order."""
    return [
        {"line_id": -i, "file_name": "f", "line": to_json_line(r)}
        for i, r in enumerate(records)
    ]


def test_hours_history(run):
    updates = [
        update(2, "a", make_timestamp(0), 2),
        update(1, "a", make_timestamp(0), 9),
        update(
            3,
            "a",
            make_timestamp(1),
            hours={**make_opening_hours(2), "Sunday": None, "Holidays": "x"},
        ),
        update(4, "a", make_timestamp(2), hours={"Monday": "01:0-3:0"}),
        update(5, "a", make_timestamp(3), None),
        update(6, "a", make_timestamp(4), is_deleted=True),
        *2 * [update(7, "a", make_timestamp(5), 5, is_deleted=True)],
    ]
    assert_rows_equal(
        run(changes.business_hours_history, business_updates=updates),
        [
            ("a", 1, "listed", make_timestamp(0), make_timestamp(2), 7200),
            ("a", 2, "listed", make_timestamp(2), make_timestamp(3), 7200),
            ("a", 3, "no_hours", make_timestamp(3), make_timestamp(4), None),
            ("a", 4, "deleted", make_timestamp(4), None, None),
        ],
    )


def test_as_of_join_matches_reviews_to_listing_versions(run):
    result_df = run(
        changes.reviews_as_of_listing,
        businesses=[
            make_listing("a", 1),
            make_listing("a", 2),
            make_listing("a", None),
        ],
        business_updates=[
            update(8, "a", make_timestamp(1), 4, delivered_at=make_timestamp(90)),
            update(7, "a", make_timestamp(1), 3),
            update(1, "a", make_timestamp(2), is_deleted=True),
        ],
        reviews=[
            make_review("before", "a", make_timestamp(1, seconds=-1)),
            *2 * [make_review("same second", "a", make_timestamp(1))],
            make_review("after", "a", make_timestamp(2)),
            make_review("orphan", "z", make_timestamp(2)),
            make_review("undated", "a", "2024-02-30 00:00:00"),
        ],
    )
    assert_rows_equal(
        result_df.drop("business_id", "review_date"),
        [
            ("before", "snapshot", None, 7200),
            *2 * [("same second", "update", 8, 14400)],
            ("after", "deleted", 1, None),
            ("orphan", "unlisted", None, None),
        ],
    )


def test_peak_period_excludes_thirty_first_day(run):
    times = {
        "tie": [make_timestamp(0), make_timestamp(30)],
        "edge": [
            make_timestamp(0),
            make_timestamp(40),
            make_timestamp(40),
            make_timestamp(70, seconds=-1),
            make_timestamp(70),
        ],
    }
    reviews = [
        make_review("r", business_id, time)
        for business_id in times
        for time in times[business_id]
    ]
    reviews += [
        make_review("r", "tie", make_timestamp(1), None),
        make_review("r", "tie", ""),
        make_review("r", "no", make_timestamp(), 0),
    ]
    result_df = run(review_queries.peak_cool_period, reviews=reviews)
    assert_rows_equal(
        result_df,
        [("tie", 2, 1, make_timestamp(0)), ("edge", 5, 3, make_timestamp(40))],
    )


def test_opening_hours_are_start_inclusive_and_wrap_into_monday(run):
    listings = [
        make_listing("a", hours=h)
        for h in ({"Sunday": "22:0-2:0"}, {"Monday": "9:0-10:0"})
    ]
    listings += [
        make_listing("never", hours={"Monday": "9:0-9:0"}),
        make_listing("unknown", None),
    ]
    times_within_hours = [
        make_timestamp(hours=2, seconds=-1),
        make_timestamp(hours=9),
        make_timestamp(6, hours=22),
    ]
    reviews = [
        make_review("r", "a", time)
        for time in (*times_within_hours, make_timestamp(hours=2))
    ]
    reviews += [make_review("r", "a", make_timestamp(hours=10), None)]
    reviews += [
        make_review("r", business_id, make_timestamp(hours=9), 0)
        for business_id in ("never", "unknown")
    ]
    result_df = run(
        review_queries.reviews_outside_hours, businesses=listings, reviews=reviews
    )
    assert_rows_equal(result_df, [("a", 5, 2, 1), ("never", 1, 1, 0)])


def test_monthly_trend_fills_missing_months(run):
    listings = [
        make_listing("a"),
        make_listing("a", city="Zell"),
        make_listing("a", city="Ash", postal_code=None),
    ]
    reviews = 2 * [make_review("r", "a", "2023-12-31 23:59:59")] + [
        make_review("r", "z", make_timestamp())
    ]
    reviews += [
        make_review("r", "a", "2024-02-01 00:00:00", cool) for cool in (3, None, -1)
    ]
    assert_rows_equal(
        run(review_queries.monthly_cool_trend, businesses=listings, reviews=reviews),
        [
            ("AA", "Harbury", date(2023, 12, 1), 2, 2, None, 2),
            ("AA", "Harbury", date(2024, 1, 1), 0, 0, -2, 2),
            ("AA", "Harbury", date(2024, 2, 1), 3, 1, 1, 3),
        ],
    )


def test_monitor_flags_only_volumes_below_half_or_above_double_baseline(run):
    daily_counts = [4, 4, 4, 4, 4, 4, 4, 2, 0, 1, 10]
    reviews = [
        make_review("r", "a", "", delivered_at=make_timestamp(day))
        for day, n in enumerate(daily_counts)
        for _ in range(n)
    ]
    updates = [
        update(n, "a", make_timestamp(-1, seconds=-n), delivered_at=make_timestamp())
        for n in (0, 1)
    ]
    outcomes_after_warmup = [
        (4.0, "ok"),
        (26 / 7, "outage"),
        (22 / 7, "low"),
        (19 / 7, "high"),
    ]
    expected = [
        ("reviews", make_timestamp(day).date(), daily_counts[day], 0, *outcome)
        for day, outcome in enumerate(7 * [(None, "ok")] + outcomes_after_warmup)
    ]
    expected.append(("business_updates", START.date(), 2, 1, None, "ok"))
    assert_rows_equal(
        run(quality.delivery_monitor, reviews=reviews, business_updates=updates),
        expected,
    )


def test_report_diff_includes_only_locations_with_changed_percentiles(run):
    listings = [
        make_listing("a", 1),
        make_listing("b", 2),
        make_listing("c", postal_code="old"),
    ]
    listings.append(make_listing("d", postal_code="same"))
    updates = [
        update(1, "b", make_timestamp(), 3),
        update(2, "c", make_timestamp(), postal_code=""),
    ]
    updates += [
        update(3, "d", make_timestamp(), postal_code="same"),
        update(4, "e", make_timestamp(), postal_code=None),
    ]
    assert_rows_equal(
        run(
            changes.percentiles_report_diff,
            businesses=listings,
            business_updates=updates,
        ),
        [
            (*HOME_LOCATION, "changed", 5400, 7020, 7200, 10440),
            ("AA", "Harbury", "old", "removed", 3600, 3600, None, None),
            ("AA", "Harbury", "", "added", None, None, 3600, 3600),
        ],
    )


def test_vote_ranking_uses_latest_delivery_and_breaks_ties_by_smallest_id(run):
    listings = [
        make_listing("B", is_open=1),
        make_listing("a", is_open=1),
        make_listing("gone", is_open=None),
    ]
    listings.append(make_listing("alone", is_open=1, postal_code=""))
    reviews = [
        make_review("1", "B", "", 1),
        make_review("2", "B", "", 2),
        make_review("3", "B", "", -1),
    ]
    reviews += [
        make_review("4", "a", "", 50),
        make_review("4", "a", "", 3, delivered_at=make_timestamp(1)),
    ]
    reviews.append(make_review("5", "gone", "", 99))
    result_df = run(
        review_queries.coolest_by_votes, businesses=listings, reviews=reviews
    )
    assert_rows_equal(
        result_df, [(*HOME_LOCATION, "B", 3, 2), ("AA", "Harbury", "", "alone", 0, 0)]
    )


def test_samples_first_listings_missing_sunday_key(run):
    hours = [{}, {}, {}, {"sunday": "x"}, {"Sunday": None}, None, "text", {}]
    records = [{"business_id": "a", "hours": value} for value in hours]
    lines = make_dump_lines(*records, {"business_id": 1, "hours": {}})
    result_df = run(quality.missing_day_sample, business_lines=lines)
    assert_rows_equal(result_df, [(-7, "a"), (-3, "a"), (-2, "a"), (-1, "a")])


def test_first_voted_review_allows_negative_votes(run):
    first_voted = {"review_id": 7, "business_id": "b", "cool": -1}
    lines = make_dump_lines(
        {"cool": 5},
        first_voted,
        *({"cool": cool} for cool in (0, "3", None, 1.5, 2**63)),
        "x",
    )
    result_df = run(quality.first_voted_review, review_lines=lines)
    assert_rows_equal(result_df, [(-1, None, "b", -1, to_json_line(first_voted))])


def test_vote_histograms(run):
    reviews = [
        make_review("r", "a", "", cool) for cool in (None, -2, -1, 0, 0, 502, 503)
    ]
    expected = [(None, 1), (-2, 1), (-1, 1), (0, 2), (502, 1), (503, 1)]
    assert_rows_equal(run(quality.vote_histogram, reviews=reviews), expected)
    range_rows = [
        tuple(row)
        for row in run(quality.vote_histogram_range, reviews=reviews).collect()
    ]
    assert range_rows == [
        (-1, 1),
        (0, 2),
        *((cool, 0) for cool in range(1, 502)),
        (502, 1),
    ]


def test_cleaning_merges_duplicates_corrects_locations_and_excludes_review_rings(run):
    coords = {"latitude": 50.0, "longitude": 8.0}
    listings = [
        make_listing("a", None, name="Twin", **coords),
        make_listing("b", 2, name="twin ", city="HARBURY", postal_code="", **coords),
        make_listing("b", 1, name="Twin", **coords),
        make_listing("c", 9, city=None),
        make_listing("c", 3),
        make_listing("d", None, state=None, postal_code=""),
    ]
    reviews = [
        make_review(f"{u}{b}", b, make_timestamp(), user_id=u)
        for u in "xyz"
        for b in "bcd"
    ]
    reviews += [
        make_review("1", "a", make_timestamp()),
        make_review("2", "b", make_timestamp()),
        make_review("3", "unlisted", make_timestamp()),
    ]
    reviews.append(
        make_review("2", "b", make_timestamp(), 0, delivered_at=make_timestamp(1))
    )
    assert_rows_equal(
        run(places.cleaned_inputs, businesses=listings, reviews=reviews),
        [
            ("a", 2, *HOME_LOCATION, 7200, 2, 1, 3),
            ("c", 1, *HOME_LOCATION, 10800, 0, 0, 3),
            ("d", 1, None, "Harbury", "", None, 0, 0, 3),
        ],
    )
