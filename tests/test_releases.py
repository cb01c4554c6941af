"""Tests for nightly releases during outages, interruptions and reruns."""

from datetime import date, datetime

import pytest

from bizhours.plans import releases
from bizhours.plans.reports import COOLEST_SCHEMA
from bizhours.schemas import BUSINESS_UPDATES_SCHEMA
from bizhours.sources.csv_reports import read_report
from tests.helpers import assert_rows_equal, businesses, create_df, reviews


def test_last_release_stays_current_during_outages_and_interruptions(
    spark, tmp_path, monkeypatch
):
    days = [date(2024, 11, day) for day in range(1, 5)]
    times = [
        datetime(2024, 11, 1),
        datetime(2024, 11, 3, 23, 59, 59),
        datetime(2024, 11, 4),
    ]
    inputs = (
        businesses(spark, [{"business_id": "a", "hours": {"Monday": "9:0-10:0"}}]),
        create_df(spark, [], BUSINESS_UPDATES_SCHEMA),
        reviews(
            spark,
            [{"business_id": "a", "cool": 1, "delivered_at": time} for time in times],
        ),
    )

    def simulate_interruption(*args):
        raise InterruptedError

    job = releases.NightlyReleases(spark, str(tmp_path))
    for day in days[:3]:
        job.run(day, *inputs)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(releases, "replace_table", simulate_interruption)
        job.run(days[3], *inputs)
    for day in days:
        job.run(day, *inputs)
    with pytest.raises(ValueError, match="out of order"):
        job.run(date(2024, 10, 1), *inputs)

    assert_rows_equal(
        job.log().filter("report = 'coolest'").drop("report"),
        [
            (days[0], "held", None, None, None),
            (days[1], "published", days[1], 1, 1),
            (days[2], "held", days[1], 1, 1),
            (days[3], "published", days[3], 1, 2),
        ],
    )
    latest_run_df = (
        job.log()
        .filter("run_date = '2024-11-04'")
        .select("report", "row_count", "total")
    )
    assert_rows_equal(
        latest_run_df,
        [("percentiles", 1, 3600), ("open_late", 0, 0), ("coolest", 1, 2)],
    )
    previous_report_df = read_report(
        spark, f"{tmp_path}/releases/2024-11-02/coolest", COOLEST_SCHEMA
    )
    assert previous_report_df.first().cool_reviews == 1
