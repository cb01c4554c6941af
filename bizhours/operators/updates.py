"""Apply the listing change feed, which contains out-of-order and duplicate updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.operators.grouping import first_per_group
from bizhours.operators.skew import salted_join

# Orders a listing's updates independently of delivery order.
VERSION_EXPR = "struct(changed_at, update_id)"


def add_null_version(snapshot: DataFrame) -> DataFrame:
    """Add null `changed_at` and `update_id` columns, so snapshot rows sort before every update."""
    return snapshot.selectExpr(
        "*",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "CAST(NULL AS bigint) AS update_id",
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each listing, which may be a delete."""
    return first_per_group(
        updates, ["business_id"], [F.desc("changed_at"), F.desc("update_id")]
    )


def get_newer_updates(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each listing's latest update, unless `stored` has the same or a newer version."""
    versions = stored.filter("update_id IS NOT NULL").selectExpr(
        "business_id", f"{VERSION_EXPR} AS held"
    )
    candidates = get_latest_updates(updates).join(versions, "business_id", "left")
    return candidates.filter(f"held IS NULL OR {VERSION_EXPR} > held").drop("held")


def get_current_listings(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each id's latest upsert or delete, replacing all of its rows in the snapshot."""
    updated_ids = updates.select("business_id").distinct()
    unchanged = salted_join(snapshot, updated_ids, ["business_id"], "anti")
    upserts = get_latest_updates(updates).filter("NOT is_deleted")
    return unchanged.unionByName(upserts.select(snapshot.columns))
