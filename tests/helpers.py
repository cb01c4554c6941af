"""Helpers for creating test DataFrames and comparing results."""

import json
import math
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bizhours import schemas
from bizhours.queries import load_duckdb_sql

TABLE_SCHEMAS = {
    "businesses": schemas.BUSINESSES_SCHEMA,
    "business_updates": schemas.BUSINESS_UPDATES_SCHEMA,
    "reviews": schemas.REVIEWS_SCHEMA,
    "business_lines": schemas.DUMP_LINES_SCHEMA,
    "review_lines": schemas.DUMP_LINES_SCHEMA,
}
DEFAULT_LOCATION = {"state": "AA", "city": "Harbury", "postal_code": "01000"}


def create_df(spark, rows, schema) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def businesses(spark, rows) -> DataFrame:
    """Create a businesses DataFrame, filling missing location fields from `DEFAULT_LOCATION`."""
    return create_df(
        spark, [{**DEFAULT_LOCATION, **row} for row in rows], schemas.BUSINESSES_SCHEMA
    )


def reviews(spark, rows) -> DataFrame:
    """Create a reviews DataFrame, generating a `review_id` for rows that lack one."""
    rows_with_ids = [{"review_id": f"r{i}", **row} for i, row in enumerate(rows)]
    return create_df(spark, rows_with_ids, schemas.REVIEWS_SCHEMA)


def create_lines_df(spark, records) -> DataFrame:
    """Create a DataFrame of raw dump lines from strings or dicts, serializing dicts as JSON."""
    rows = [(i, "dump.json", to_json_line(record)) for i, record in enumerate(records)]
    return create_df(spark, rows, schemas.DUMP_LINES_SCHEMA)


def to_json_line(record) -> str:
    return record if isinstance(record, str) else json.dumps(record)


def _sort_key(row):
    return [
        repr(round(value, 5) + 0.0 if isinstance(value, float) else value)
        for value in row
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in df.toArrow().to_pylist()), key=_sort_key
    )


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b


def assert_rows_equal(actual_df: DataFrame, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""
    if isinstance(expected, DataFrame):
        expected = collect_sorted_rows(expected)
    actual_rows = collect_sorted_rows(actual_df)
    expected_rows = sorted(expected, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the Parquet tables in `data_dir` as views."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def assert_matches_sql(actual_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the columns and rows match the result of the named DuckDB query."""
    cursor = connect_duckdb(data_dir).execute(load_duckdb_sql(query_name))
    assert actual_df.columns == [column[0] for column in cursor.description]
    assert_rows_equal(actual_df, cursor.fetchall())


@contextmanager
def override_spark_conf(spark, values: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
