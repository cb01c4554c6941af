"""Additional opening-hours percentiles: other measures, rollups and change detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.functions.hours import WEEK_SECONDS
from bizhours.operators import listings
from bizhours.operators.grouping import percentile_columns, integer_percentiles
from bizhours.operators.skew import salted_join
from bizhours.operators.updates import get_latest_updates
from bizhours.schemas import CITY_COLUMNS, LOCATION_COLUMNS


def _compute_weekly_hours(businesses: DataFrame) -> DataFrame:
    return listings.weekly_open_closed(listings.filter_with_location(businesses))


def compute_open_percentiles(
    businesses: DataFrame, percentiles: Sequence[float] = (50, 95)
) -> DataFrame:
    """Compute percentiles of weekly open seconds per location, as `open_p<percentile>`."""
    agg_exprs = integer_percentiles(
        "open_seconds", percentile_columns("open", percentiles)
    )
    return _compute_weekly_hours(businesses).groupBy(*LOCATION_COLUMNS).agg(*agg_exprs)


def compute_closed_percentiles(
    businesses: DataFrame, percentiles: Sequence[float] = (50, 95)
) -> DataFrame:
    """Compute percentiles of weekly closed seconds per location, as `close_p<percentile>`."""
    agg_exprs = integer_percentiles(
        "closed_seconds", percentile_columns("close", percentiles)
    )
    return _compute_weekly_hours(businesses).groupBy(*LOCATION_COLUMNS).agg(*agg_exprs)


def compute_hours_percentiles_rollup(businesses: DataFrame) -> DataFrame:
    """Compute exact percentiles of weekly hours per location, city and state, and overall.

    Each group is pre-aggregated into a histogram whose bins are distributed across all tasks, so
    even the overall group sends at most 10,081 rows to its final task.
    """
    grains = {
        "location": LOCATION_COLUMNS,
        "city": CITY_COLUMNS,
        "state": ("state",),
        "all": (),
    }
    grouping_sets = [[*keys, "open_seconds"] for keys in grains.values()]
    histograms = (
        _compute_weekly_hours(businesses)
        .groupingSets(grouping_sets, *LOCATION_COLUMNS, "open_seconds")
        .agg(F.expr("count(*) AS listings"))
    )
    open_percentiles = percentile_columns("open", (25, 50, 75, 95))
    closed_percentiles = percentile_columns("close", (50, 95))
    rollup = histograms.groupBy(*LOCATION_COLUMNS).agg(
        F.expr("sum(listings) AS businesses"),
        *integer_percentiles("open_seconds", open_percentiles, "listings"),
        *integer_percentiles(
            f"{WEEK_SECONDS} - open_seconds", closed_percentiles, "listings"
        ),
    )
    grain_expr = """CASE
        WHEN postal_code IS NOT NULL THEN 'location'
        WHEN city IS NOT NULL THEN 'city'
        WHEN state IS NOT NULL THEN 'state'
        ELSE 'all' END AS grain"""
    return rollup.selectExpr(grain_expr, "*")


def compute_clock_time_percentiles(businesses: DataFrame) -> DataFrame:
    """Compute the p50 and p95 of opening and closing times per location, in minutes.

    Each parseable day of an active business is one observation. Overnight closing times are
    measured from the start of the opening day, so that 2:00 (1560) sorts after 23:00.
    """
    weekly_hours = listings.add_week(
        listings.filter_active(listings.filter_reportable(businesses))
    )
    daily_hours = weekly_hours.selectExpr(
        *LOCATION_COLUMNS, "inline_outer(week)"
    ).filter("opens IS NOT NULL")
    agg_exprs = (
        F.expr(
            f"percentile({column}, array(0.5D, 0.95D))[{index}] AS {column}_p{percentile}"
        )
        for column in ("opens", "closes")
        for index, percentile in enumerate((50, 95))
    )
    return daily_hours.groupBy(*LOCATION_COLUMNS).agg(
        F.expr("count(*) AS open_days"), *agg_exprs
    )


def find_percentile_changes(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Find the locations whose weekly-hours percentiles change when the updates are applied.

    Old and new percentiles are computed in a single aggregation, to which each listing
    contributes its old value, its new value or both.
    """
    updated_ids = updates.selectExpr("business_id", "true AS is_replaced").distinct()
    snapshot_hours = salted_join(
        _compute_weekly_hours(snapshot), updated_ids, ["business_id"], "left"
    ).selectExpr(
        *LOCATION_COLUMNS,
        "open_seconds AS old",
        "IF(is_replaced, NULL, open_seconds) AS new",
    )
    updated_hours = _compute_weekly_hours(
        get_latest_updates(updates).filter("NOT is_deleted")
    )
    status_expr = """CASE
        WHEN old_p50 IS NULL THEN 'added'
        WHEN new_p50 IS NULL THEN 'removed'
        WHEN old_p50 != new_p50 OR old_p95 != new_p95 THEN 'changed' END AS status"""
    return (
        snapshot_hours.union(
            updated_hours.selectExpr(
                *LOCATION_COLUMNS, "NULL AS old", "open_seconds AS new"
            )
        )
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            *integer_percentiles("old", percentile_columns("old", (50, 95))),
            *integer_percentiles("new", percentile_columns("new", (50, 95))),
        )
        .selectExpr(
            *LOCATION_COLUMNS, status_expr, "old_p50", "old_p95", "new_p50", "new_p95"
        )
        .filter("status IS NOT NULL")
    )
