"""Column expressions for strictly typed JSON parsing.

Spark's JSON reader is permissive: it reads `7` into a string column, takes the first of two
objects on a line and unpacks a top-level array. All three cases must be detected in the dumps, so
lines are parsed to variants, which preserve JSON types. The functions take column names.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    StringType,
)


def parse_with_sentinel(text_col: str) -> Column:
    """Parse JSON text as the first element of an array, followed by its hash as a sentinel.

    The parser stops after one value and would ignore any trailing content. Inside this array,
    trailing content either causes a syntax error or displaces the sentinel.
    """
    return F.expr(
        f"try_parse_json(concat('[', {text_col}, ',', xxhash64({text_col}), ']'))"
    )


def extract_single_object(
    parsed_col: str, text_col: str, field_names: Iterable[str] | None = None
) -> Column:
    """Extract the top-level fields from the output of `parse_with_sentinel`.

    Return a struct of variants if `field_names` is given, otherwise a map of all fields. The
    result is null unless `text_col` contains exactly one JSON object.
    """
    schema = "map<string, variant>"
    if field_names is not None:
        schema = f"struct<{', '.join(f'`{name}`: variant' for name in field_names)}>"
    sentinel_matches = (
        f"try_variant_get({parsed_col}, '$[1]', 'bigint') = xxhash64({text_col})"
    )
    return F.expr(
        f"IF({sentinel_matches}, try_variant_get({parsed_col}, '$[0]', '{schema}'), NULL)"
    )


def is_missing(variant_col: str) -> Column:
    """Return whether a field is absent or JSON null."""
    return F.expr(f"{variant_col} IS NULL OR is_variant_null({variant_col})")


def json_type(variant_col: str) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'object', 'array' or 'null'."""
    return F.expr(f"""
        CASE substring_index(schema_of_variant({variant_col}), '<', 1)
            WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
        END""")


def non_string_keys(variant_col: str) -> Column:
    """Return the object keys whose values are not JSON strings."""
    map_sql = f"try_cast({variant_col} AS map<string, binary>)"
    return F.expr(f"map_keys(map_filter({map_sql}, (key, text) -> text IS NULL))")


def cast_variant(variant_col: str, data_type: DataType) -> Column:
    """Cast a variant to `data_type`, or null on a JSON type mismatch or out-of-range value.

    Integers must have no fraction or exponent. Casting to a string map preserves every key;
    values that are neither strings nor null are returned as JSON text.
    """
    # Only JSON strings cast to binary, whereas every JSON value casts to string.
    if data_type == StringType():
        return F.expr(f"string(try_cast({variant_col} AS binary))")
    if data_type == MapType(StringType(), StringType()):
        return F.expr(f"try_cast({variant_col} AS map<string, string>)")

    if isinstance(data_type, IntegralType):
        type_condition = "= 'BIGINT'"
    elif data_type == DoubleType():
        type_condition = "NOT IN ('STRING', 'BOOLEAN')"
    elif data_type == BooleanType():
        type_condition = "= 'BOOLEAN'"
    else:
        raise TypeError(f"cannot decode a JSON field as {data_type.simpleString()}")
    cast_sql = f"try_cast({variant_col} AS {data_type.simpleString()})"
    return F.expr(
        f"IF(schema_of_variant({variant_col}) {type_condition}, {cast_sql}, NULL)"
    )
