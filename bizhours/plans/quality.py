"""Data quality checks on inputs and reports, for issues that distort results without failing the run."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizhours.errors import InvalidInputError
from bizhours.functions.clock import parse_review_time
from bizhours.functions.geo import has_valid_coordinates
from bizhours.functions.hours import DAYS, WEEK_SECONDS, is_interval
from bizhours.functions.text import normalize_name
from bizhours.operators.grouping import count_by
from bizhours.operators.listings import HAS_LOCATION
from bizhours.schemas import CITY_COLUMNS, LOCATION_COLUMNS
from bizhours.scratch import materialize

# Checks whose failure leaves a report with a missing grouping key or metric.
BLOCKING_CHECKS = ("null_location", "null_cool")


def _is_unknown_key(key: Column) -> Column:
    return ~key.isin(*DAYS)


def _is_invalid_value(key: Column, value: Column) -> Column:
    return key.isin(*DAYS) & ~is_interval(value)


def check_inputs(
    businesses: DataFrame, reviews: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Validate the inputs and return `checked` and `failed` row counts for each check.

    A row may fail several checks. With `strict`, `BLOCKING_CHECKS` failures raise `InvalidInputError`.
    """
    listing_checks = {
        "null_location": F.expr(f"NOT ({HAS_LOCATION})"),
        "empty_postal_code": F.expr("postal_code = ''"),
        "no_hours": F.isnull("hours"),
        "invalid_day": F.size(F.map_filter("hours", _is_invalid_value)) > 0,
        "unknown_day_key": F.exists(F.map_keys("hours"), _is_unknown_key),
        "invalid_coordinates": ~has_valid_coordinates(),
    }
    review_checks = {
        "null_cool": F.isnull("cool"),
        "negative_cool": F.expr("cool < 0"),
        "invalid_date": F.isnull(parse_review_time()),
    }
    check_results = [
        _run_row_checks(businesses, listing_checks),
        _run_row_checks(reviews, review_checks),
        _run_key_check(
            "repeated_business_id", businesses, ["business_id"], "copies > 1"
        ),
        _run_key_check("repeated_review_id", reviews, ["review_id"], "copies > 1"),
        _run_key_check(
            "unknown_business", reviews, ["business_id"], "known IS NULL", businesses
        ),
    ]
    results = reduce(DataFrame.union, check_results)
    return _raise_on_failures(results, BLOCKING_CHECKS) if strict else results


def check_reports(
    percentiles: DataFrame, open_late: DataFrame, coolest: DataFrame
) -> DataFrame:
    """Validate invariants within and across one run's reports. Same output schema as `check_inputs`."""
    order_condition = " AND ".join(
        f"{prefix}_p50 BETWEEN 0 AND {prefix}_p95 AND {prefix}_p95 <= {WEEK_SECONDS}"
        for prefix in ("open", "close")
    )
    percentile_checks = {
        "percentiles_out_of_order": F.expr(f"({order_condition}) IS NOT TRUE"),
        "medians_not_a_week": F.expr(
            f"open_p50 + close_p50 IS DISTINCT FROM {WEEK_SECONDS}"
        ),
    }
    late_checks = {"late_count_not_positive": F.expr("(count > 0) IS NOT TRUE")}
    unknown_or_duplicate = "known IS NULL OR copies > 1"
    check_results = [
        _run_row_checks(percentiles, percentile_checks),
        _run_row_checks(open_late, late_checks),
        _run_key_check(
            "repeated_location", percentiles, LOCATION_COLUMNS, "copies > 1"
        ),
        _run_key_check(
            "late_city_unknown_or_repeated",
            open_late,
            CITY_COLUMNS,
            unknown_or_duplicate,
            percentiles,
        ),
        _run_key_check(
            "winner_location_unknown_or_repeated",
            coolest,
            LOCATION_COLUMNS,
            unknown_or_duplicate,
            percentiles,
        ),
        _run_key_check("repeated_winner", coolest, ["business_id"], "copies > 1"),
    ]
    return reduce(DataFrame.union, check_results)


def _run_row_checks(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    failure_counts = (
        F.count_if(condition).alias(name) for name, condition in checks.items()
    )
    totals = df.agg(F.expr("count(*) AS checked"), *failure_counts)
    stack_args = ", ".join(f"'{name}', checked, {name}" for name in checks)
    return totals.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (check_name, checked, failed)"
    )


def _run_key_check(
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    failure_condition: str,
    reference_df: DataFrame | None = None,
) -> DataFrame:
    """Evaluate a check on each key's row counts in `df` (`copies`) and `reference_df` (`known`)."""
    counts = count_by(df, keys, "copies")
    if reference_df is not None:
        counts = counts.join(count_by(reference_df, keys, "known"), list(keys), "left")
    return counts.selectExpr(
        f"'{name}' AS check_name",
        "coalesce(sum(copies), 0) AS checked",
        f"coalesce(sum(copies) FILTER (WHERE {failure_condition}), 0) AS failed",
    )


def _raise_on_failures(results: DataFrame, check_names: Iterable[str]) -> DataFrame:
    results = materialize(results)
    failure = (
        results.filter(F.col("check_name").isin(*check_names))
        .filter("failed > 0")
        .first()
    )
    if failure is not None:
        raise InvalidInputError(
            f"{failure.check_name}: {failure.failed} of {failure.checked} rows"
        )
    return results


def find_invalid_hours_values(businesses: DataFrame) -> DataFrame:
    """Return the invalid `hours` keys and values that the reports silently treat as closed, with counts."""
    key, value = F.col("key"), F.col("value")
    entries = businesses.selectExpr("business_id", "explode(hours)")
    invalid_entries = entries.filter(
        _is_unknown_key(key) | _is_invalid_value(key, value)
    ).select(
        "business_id",
        F.when(_is_unknown_key(key), "unknown_key")
        .otherwise("invalid_value")
        .alias("problem"),
        F.when(_is_unknown_key(key), key).otherwise(value).alias("raw"),
    )
    return invalid_entries.groupBy("problem", "raw").agg(
        F.expr("count(*) AS entries"),
        F.expr("count(DISTINCT business_id) AS businesses"),
        F.expr("min(business_id) AS example_id"),
    )


def find_city_spelling_variants(businesses: DataFrame) -> DataFrame:
    """Find cities split across report rows by case or whitespace, and suggest the most common spelling."""
    spellings = count_by(
        businesses.dropna(subset=CITY_COLUMNS), CITY_COLUMNS, "listings"
    )
    city_window = Window.partitionBy("state", "folded")
    return (
        spellings.withColumn("folded", normalize_name("city"))
        .select(
            *CITY_COLUMNS,
            "listings",
            F.sum("listings").over(city_window).alias("family_listings"),
            F.expr("min_by(city, struct(-listings, city))")
            .over(city_window)
            .alias("suggested_city"),
        )
        .filter("family_listings > listings")
    )


def reconcile_review_counts(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare `declared` and `delivered` review counts for each business ID in either table."""
    declared = businesses.selectExpr(
        "business_id", "review_count", "true AS is_listing"
    )
    delivered = reviews.select("business_id", "review_id").distinct()
    totals = (
        declared.unionByName(delivered, allowMissingColumns=True)
        .groupBy("business_id")
        .agg(
            F.expr("count(is_listing) AS listing_rows"),
            F.expr("max(review_count) AS declared"),
            F.expr("count(review_id) AS delivered"),
        )
    )
    status = """CASE
        WHEN listing_rows = 0 THEN 'unlisted'
        WHEN declared IS NULL THEN 'undeclared'
        WHEN delivered < declared THEN 'fewer'
        WHEN delivered > declared THEN 'more'
        ELSE 'equal' END"""
    return totals.withColumn("status", F.expr(status))
