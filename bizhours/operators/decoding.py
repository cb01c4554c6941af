"""Parse raw dump lines into typed records, with a rejection reason for each unusable line.

All functions take a batch or streaming DataFrame with a `line` column, preserve its other
columns, and parse each line once.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from bizhours.errors import InvalidInputError
from bizhours.functions.evaluation import prevent_inlining
from bizhours.functions.json_values import (
    is_missing,
    parse_with_sentinel,
    extract_single_object,
    cast_variant,
)
from bizhours.schemas import REVIEW_DUMP_SCHEMA, LOCATION_COLUMNS

MALFORMED_JSON = "malformed_json"
NO_HOURS = "no_hours"
WRONG_TYPE = "wrong_type"
MISSING_FIELD = "missing_field"
REJECT_REASONS = (MALFORMED_JSON, NO_HOURS, WRONG_TYPE, MISSING_FIELD)

# Reasons that indicate a broken producer rather than routine data quality issues.
INVALID_RECORD_REASONS = (WRONG_TYPE, MISSING_FIELD)

_IDENTITY_COLUMNS = ("business_id", *LOCATION_COLUMNS)


def parse_lines(
    lines: DataFrame, field_names: Iterable[str] | None = None
) -> DataFrame:
    """Add `fields`: the named top-level fields as a struct of variants, or all of them as a map.

    `fields` is null unless the line is exactly one JSON object.
    """
    return (
        lines.withColumn("sealed", prevent_inlining(parse_with_sentinel("line")))
        .withColumn(
            "fields",
            prevent_inlining(extract_single_object("sealed", "line", field_names)),
        )
        .drop("sealed")
    )


def _cast_fields(schema: StructType) -> list[Column]:
    return [
        cast_variant(f"fields.`{field.name}`", field.dataType).alias(field.name)
        for field in schema
    ]


def _malformed_reason() -> Column:
    return F.when(F.expr("fields IS NULL"), MALFORMED_JSON)


def decode_lines(
    lines: DataFrame, schema: StructType, *derived_columns: Column
) -> DataFrame:
    """Add the schema's fields, and a `reason` for lines that are not exactly one JSON object.

    A field that is missing or has the wrong JSON type becomes null; the row is not rejected.
    `derived_columns` are extra columns computed from the `fields` added by `parse_lines`.
    """
    parsed = parse_lines(lines, schema.names)
    fields = [*_cast_fields(schema), *derived_columns]
    return parsed.select(*lines.columns, _malformed_reason().alias("reason"), *fields)


def decode_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Decode lines into the schema's fields, dropping malformed lines."""
    return accepted(decode_lines(lines, schema))


def validate_business_lines(lines: DataFrame) -> DataFrame:
    """Add the columns the reports need (id, location, `hours`) and a rejection `reason`.

    A day with a non-string value keeps its JSON text, so it counts as unparseable, not missing.
    """
    identity = {
        name: cast_variant(f"fields.{name}", StringType()) for name in _IDENTITY_COLUMNS
    }
    records = parse_lines(lines, [*_IDENTITY_COLUMNS, "hours"]).withColumns(
        {**identity, "hours": F.expr("try_cast(fields.hours AS map<string, string>)")}
    )
    type_mismatches = (
        F.isnull(name) & ~is_missing(f"fields.{name}")
        for name in ("hours", *_IDENTITY_COLUMNS)
    )
    reason = (
        _malformed_reason()
        .when(is_missing("fields.hours"), NO_HOURS)
        .when(reduce(or_, type_mismatches), WRONG_TYPE)
        .when(reduce(or_, map(F.isnull, _IDENTITY_COLUMNS)), MISSING_FIELD)
    )
    return records.withColumn("reason", prevent_inlining(reason)).drop("fields")


def _validate_reviews(lines: DataFrame, field_names: Iterable[str]) -> DataFrame:
    records = parse_lines(lines, field_names).withColumns(
        {
            "business_id": cast_variant("fields.business_id", StringType()),
            "is_cool": cast_variant("fields.cool", DoubleType()) > 0,
        }
    )
    reason = (
        _malformed_reason()
        .when(is_missing("fields.cool"), MISSING_FIELD)
        .when(F.expr("is_cool IS NULL"), WRONG_TYPE)
        .when(F.expr("NOT is_cool OR business_id IS NOT NULL"), None)
        .when(is_missing("fields.business_id"), MISSING_FIELD)
        .otherwise(WRONG_TYPE)
    )
    return records.withColumn("reason", prevent_inlining(reason))


def validate_review_lines(lines: DataFrame) -> DataFrame:
    """Add the columns the reports need (`business_id`, `is_cool`) and a rejection `reason`.

    `cool` may be any JSON number, and only cool reviews require a business id.
    """
    return _validate_reviews(lines, ["business_id", "cool"]).drop("fields")


def validate_full_reviews(lines: DataFrame) -> DataFrame:
    """Validate like `validate_review_lines`, but return all review fields."""
    validated = _validate_reviews(lines, REVIEW_DUMP_SCHEMA.names)
    reviews = validated.select(
        *lines.columns, "reason", "is_cool", *_cast_fields(REVIEW_DUMP_SCHEMA)
    )
    return reviews.withColumnRenamed("date", "review_date")


def clear_accepted_raw_lines(validated: DataFrame) -> DataFrame:
    """Null out the raw `line` of accepted rows: only rejects need it, and it dominates row size."""
    return validated.withColumn("line", F.expr("IF(reason IS NULL, NULL, line)"))


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the `reason` column."""
    return validated.filter("reason IS NULL").drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that have a rejection reason."""
    return validated.filter("reason IS NOT NULL")


def raise_on_rejects(rejects: DataFrame, reasons: Iterable[str]) -> None:
    """Raise `InvalidInputError` with a sample line if any row was rejected for one of `reasons`."""
    first_reject = rejects.filter(F.col("reason").isin(*reasons)).first()
    if first_reject is not None:
        details = first_reject.asDict()
        line = details.pop("line")
        raise InvalidInputError(f"unusable line {details}: {line}")
