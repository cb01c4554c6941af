"""Data profiling for a delivery: field types, missing values and value distributions."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizhours import schemas
from bizhours.functions.hours import DAYS
from bizhours.functions.json_values import json_type
from bizhours.operators.decoding import decode_json_lines, parse_lines
from bizhours.operators.grouping import count_by
from bizhours.scratch import materialize


def count_missing_days(businesses: DataFrame) -> DataFrame:
    """Count missing keys and null values for each day, among listings with an `hours` map."""
    day_exprs = ", ".join(
        f"""struct(
            '{day}' AS day_name,
            count_if(NOT map_contains_key(hours, '{day}')) AS missing_key,
            count_if(map_contains_key(hours, '{day}') AND hours['{day}'] IS NULL) AS null_value)"""
        for day in DAYS
    )
    return businesses.selectExpr(f"array({day_exprs}) AS days").selectExpr(
        "inline(days)"
    )


def sample_lines_missing_day(
    business_lines: DataFrame, day: str = "Sunday", limit: int = 4
) -> DataFrame:
    """Return the first lines whose `hours` lack the key `day`. A null value counts as present."""
    schema = StructType(
        [schemas.BUSINESSES_SCHEMA["business_id"], schemas.BUSINESSES_SCHEMA["hours"]]
    )
    records = decode_json_lines(business_lines, schema).filter(
        "business_id IS NOT NULL"
    )
    missing_day = records.filter(~F.map_contains_key("hours", day))
    return missing_day.select("line_id", "business_id").orderBy("line_id").limit(limit)


def find_first_voted_review(review_lines: DataFrame) -> DataFrame:
    """Return the first line whose `cool` is a nonzero integer, including negative values."""
    columns = ("review_id", "business_id", "cool")
    records = decode_json_lines(
        review_lines, StructType([schemas.REVIEWS_SCHEMA[c] for c in columns])
    )
    return (
        records.filter("cool != 0")
        .select("line_id", *columns, "line")
        .orderBy("line_id")
        .limit(1)
    )


def build_vote_histogram(reviews: DataFrame) -> DataFrame:
    """Count `reviews` for each distinct value of `cool`, including null."""
    return count_by(reviews, ["cool"], "reviews")


def build_vote_histogram_range(reviews: DataFrame, low: int, high: int) -> DataFrame:
    """Build a sorted, zero-filled histogram of `cool` from `low` to `high` inclusive."""
    in_range = reviews.filter(F.col("cool").between(low, high)).selectExpr(
        "cool", "1 AS weight"
    )
    empty_bins = reviews.sparkSession.range(low, high + 1).selectExpr(
        "id AS cool", "0 AS weight"
    )
    histogram = (
        in_range.union(empty_bins).groupBy("cool").agg(F.expr("sum(weight) AS reviews"))
    )
    return histogram.orderBy("cool")


def profile_json_fields(**dumps: DataFrame) -> DataFrame:
    """Count the JSON types of each top-level field per named dump, to detect schema drift.

    `share` is relative to the dump's number of JSON-object lines.
    """
    tagged_dfs = (
        lines.select(F.lit(name).alias("source"), "line")
        for name, lines in dumps.items()
    )
    objects = parse_lines(reduce(DataFrame.union, tagged_dfs)).filter(
        "fields IS NOT NULL"
    )
    fields = objects.selectExpr(
        "source", "posexplode_outer(fields) AS (index, field_name, value)"
    )
    # Every object has exactly one row with index 0, or a null index if it is empty. Counting those
    # gives the number of lines without a second pass over the dump.
    type_counts = materialize(
        fields.groupBy(
            "source", "field_name", json_type("value").alias("json_type")
        ).agg(
            F.expr("count(*) AS occurrences"),
            F.expr("count_if(index IS NULL OR index = 0) AS lines"),
        )
    )
    source_totals = type_counts.groupBy("source").agg(F.expr("sum(lines) AS objects"))
    return (
        type_counts.filter("field_name IS NOT NULL")
        .join(F.broadcast(source_totals), "source")
        .selectExpr(
            "source",
            "field_name",
            "json_type",
            "occurrences",
            "occurrences / objects AS share",
        )
    )
