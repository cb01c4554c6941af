"""Derive a change data capture (CDC) feed by comparing two full snapshots of the listings.

A business has changed if its set of distinct rows differs. Comparisons are null-safe, treat NaN as
equal to NaN, and ignore the order of map entries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from bizhours.operators.skew import salted_join
from bizhours.schemas import BUSINESSES_SCHEMA
from bizhours.scratch import materialize
from bizhours.sources.tables import replace_table

_MAP_COLUMNS = [
    field.name for field in BUSINESSES_SCHEMA if isinstance(field.dataType, MapType)
]
_ID_COLUMNS = ["business_id"]


def publish_change_feed(old_df: DataFrame, new_df: DataFrame, folder: str) -> DataFrame:
    """Write both snapshots and their change `feed` under `folder`, and return a summary per changed ID.

    The feed has a `change_type` and all listing fields: every distinct new row for an 'insert' or
    'update', and only the ID for a 'delete'. It is published only if applying it to the old
    snapshot reproduces the new one. The summary has the distinct row counts `old_rows` and
    `new_rows` and, for updates, the `changed_fields` whose sets of values differ.
    """
    old_df = replace_table(old_df.select(BUSINESSES_SCHEMA.names), f"{folder}/old")
    new_df = replace_table(new_df.select(BUSINESSES_SCHEMA.names), f"{folder}/new")
    comparison = materialize(_compare_snapshots(old_df, new_df))
    change_type = "IF(any(in_old), IF(any(in_new), 'update', 'delete'), 'insert')"
    summary = materialize(
        comparison.groupBy(_ID_COLUMNS)
        .agg(
            F.expr(f"{change_type} AS change_type"),
            F.expr("count_if(in_old) AS old_rows"),
            F.expr("count_if(in_new) AS new_rows"),
            F.expr("any(in_old != in_new) AS differs"),
        )
        .filter("differs")
        .drop("differs")
    )
    changed_rows = materialize(
        salted_join(
            comparison, summary.select(*_ID_COLUMNS, "change_type"), _ID_COLUMNS
        )
    )

    upserts = changed_rows.filter("in_new").withColumns(
        {name: F.map_from_entries(name) for name in _MAP_COLUMNS}
    )
    deletes = summary.filter("change_type = 'delete'").select(
        "change_type", *_ID_COLUMNS
    )
    feed = upserts.select("change_type", *BUSINESSES_SCHEMA.names).unionByName(
        deletes, allowMissingColumns=True
    )
    if (
        not _compare_snapshots(apply_change_feed(old_df, feed), new_df)
        .filter("in_old != in_new")
        .isEmpty()
    ):
        raise RuntimeError("the feed does not turn the old version into the new one")
    replace_table(feed, f"{folder}/feed")
    return replace_table(
        summary.join(_find_changed_fields(changed_rows), _ID_COLUMNS, "left"),
        f"{folder}/summary",
    )


def apply_change_feed(listings: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply a change feed to the listings, replacing or deleting all rows for each ID in the feed."""
    unchanged = salted_join(
        listings, feed.select(_ID_COLUMNS).distinct(), _ID_COLUMNS, "anti"
    )
    return unchanged.unionByName(
        feed.filter("change_type != 'delete'").drop("change_type")
    )


def _aggregate_presence_flags(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.expr("any(in_old) AS in_old"), F.expr("any(in_new) AS in_new")
    )


def _compare_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row with `in_old` and `in_new` flags. Maps become sorted entry arrays."""
    combined = old_df.selectExpr("*", "true AS in_old", "false AS in_new").unionByName(
        new_df.selectExpr("*", "false AS in_old", "true AS in_new")
    )
    normalized = combined.withColumns(
        {name: F.sort_array(F.map_entries(name)) for name in _MAP_COLUMNS}
    )
    return _aggregate_presence_flags(normalized, *BUSINESSES_SCHEMA.names)


def _find_changed_fields(changed_rows: DataFrame) -> DataFrame:
    map_args = ", ".join(
        f"'{name}', to_json(array({name}))" for name in BUSINESSES_SCHEMA.names
    )
    field_values = changed_rows.filter("change_type = 'update'").selectExpr(
        *_ID_COLUMNS, "in_old", "in_new", f"explode(map({map_args})) AS (field, value)"
    )
    return (
        _aggregate_presence_flags(field_values, *_ID_COLUMNS, "field", "value")
        .selectExpr(*_ID_COLUMNS, "IF(in_old != in_new, field, NULL) AS field")
        .groupBy(_ID_COLUMNS)
        .agg(
            F.expr("array_join(sort_array(collect_set(field)), ',') AS changed_fields")
        )
    )
