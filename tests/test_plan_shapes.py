"""Tests for the physical plan properties that determine how the reports scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from bizhours import schemas
from bizhours.operators import decoding
from bizhours.operators.reviews import count_cool_reviews, filter_dated_reviews
from bizhours.plans import coverage, percentiles, reports, segments
from tests.helpers import override_spark_conf


def get_plan_without_broadcast(df) -> str:
    """Return the physical plan Spark would use for inputs too large to broadcast."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with override_spark_conf(df.sparkSession, conf), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    # Strip DataFilters: a scan node repeats its parent filters without evaluating them.
    return re.sub("DataFilters: .*?, Format", "Format", output.getvalue())


def test_reports_use_five_shuffles_and_no_python_udfs(awkward):
    metrics_df = reports.compute_hours_metrics(awkward.businesses)
    counts_df = count_cool_reviews(awkward.reviews)
    plans = [
        get_plan_without_broadcast(reports.compute_hours_percentiles(metrics_df)),
        get_plan_without_broadcast(reports.open_late(metrics_df)),
        get_plan_without_broadcast(reports.get_coolest_business(metrics_df, counts_df)),
    ]
    assert [plan.count("Exchange ") for plan in plans] == [1, 1, 3]
    assert not re.search("Python|Pandas|Arrow|SinglePartition", "".join(plans))
    assert re.search("WindowGroupLimit .* Partial", plans[2])


def test_review_counts_use_predicate_pushdown_and_column_pruning(awkward):
    plan = get_plan_without_broadcast(count_cool_reviews(awkward.reviews))
    assert "GreaterThan(cool,0)" in plan
    assert "ReadSchema: struct<business_id:string,cool:bigint>" in plan


def test_lines_and_dates_are_parsed_once_despite_filters(awkward):
    listings_df = decoding.accepted(
        decoding.validate_business_lines(awkward.business_lines)
    )
    for df in (
        reports.open_late(reports.compute_hours_metrics(listings_df)),
        decoding.filter_rejected(decoding.validate_review_lines(awkward.review_lines)),
        decoding.decode_json_lines(
            awkward.review_lines, schemas.REVIEW_DUMP_SCHEMA
        ).where("cool > 0"),
    ):
        assert get_plan_without_broadcast(df).count("parseJson") == 1
    assert (
        get_plan_without_broadcast(filter_dated_reviews(awkward.reviews)).count("RLIKE")
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        lambda df: reports.compute_hours_percentiles(reports.compute_hours_metrics(df)),
        lambda df: reports.open_late(reports.compute_hours_metrics(df)),
        percentiles.compute_clock_time_percentiles,
        coverage.compute_effective_weekly_hours,
        coverage.find_location_coverage_gaps,
        coverage.count_open_by_hour_of_week,
        coverage.count_open_late_by_day_and_hour,
        segments.profile_hours_by_category,
    ],
)
def test_hours_are_parsed_once(awkward, job):
    assert get_plan_without_broadcast(job(awkward.businesses)).count("RLIKE") == 1
