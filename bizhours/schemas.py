"""Explicit schemas for the dumps and tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CITY_COLUMNS = ("state", "city")
LOCATION_COLUMNS = (*CITY_COLUMNS, "postal_code")


def _build_fields(**field_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in field_types.items()]


BUSINESSES_SCHEMA = StructType(
    _build_fields(
        business_id=StringType(),
        name=StringType(),
        address=StringType(),
        city=StringType(),
        state=StringType(),
        postal_code=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        stars=DoubleType(),
        review_count=LongType(),
        is_open=IntegerType(),
        attributes=MapType(StringType(), StringType()),
        categories=StringType(),
        hours=MapType(StringType(), StringType()),
    )
)

BUSINESS_UPDATES_SCHEMA = StructType(
    _build_fields(
        update_id=LongType(),
        is_deleted=BooleanType(),
        changed_at=TimestampNTZType(),
        delivered_at=TimestampNTZType(),
    )
    + BUSINESSES_SCHEMA.fields
)

_REVIEW_FIELDS = _build_fields(
    review_id=StringType(),
    user_id=StringType(),
    business_id=StringType(),
    stars=DoubleType(),
    useful=LongType(),
    funny=LongType(),
    cool=LongType(),
    text=StringType(),
)

# Review schemas for the raw dump and for the review deliveries table.
REVIEW_DUMP_SCHEMA = StructType(_REVIEW_FIELDS + _build_fields(date=StringType()))
REVIEWS_SCHEMA = StructType(
    _REVIEW_FIELDS
    + _build_fields(review_date=StringType(), delivered_at=TimestampNTZType())
)

DUMP_LINES_SCHEMA = StructType(
    _build_fields(line_id=LongType(), file_name=StringType(), line=StringType())
)
