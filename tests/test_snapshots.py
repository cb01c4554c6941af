"""Tests for the change feed between two listing snapshots."""

import math

from bizhours.plans.snapshots import publish_change_feed
from bizhours.sources.tables import read_table
from tests.helpers import assert_rows_equal, businesses


def test_change_feed_includes_only_ids_whose_distinct_rows_differ(spark, tmp_path):
    versions = {
        "reordered": (
            [{"hours": {"a": "1", "b": "2"}}],
            2 * [{"hours": {"b": "2", "a": "1"}}],
        ),
        "not a number": ([{"stars": math.nan}], [{"stars": math.nan}]),
        "emptied": ([{"name": "x"}], [{"name": "x ", "hours": {}}]),
        "null value": ([{"attributes": {}}], [{"attributes": {"k": None}}]),
        "crossed": (
            [{"name": "x", "stars": 1.0}, {"name": "y", "stars": 2.0}],
            [{"name": "x", "stars": 2.0}, {"name": "y", "stars": 1.0}],
        ),
        "new": ([], [{"name": "z"}]),
        "gone": ([{}, {}, {"name": "x"}], []),
    }
    old_df, new_df = (
        businesses(
            spark,
            [{"business_id": b, **r} for b in versions for r in versions[b][side]],
        )
        for side in (0, 1)
    )
    assert_rows_equal(
        publish_change_feed(old_df, new_df, str(tmp_path)),
        [
            ("emptied", "update", 1, 1, "hours,name"),
            ("null value", "update", 1, 1, "attributes"),
            ("crossed", "update", 2, 2, ""),
            ("new", "insert", 0, 1, None),
            ("gone", "delete", 2, 0, None),
        ],
    )
    feed_df = read_table(spark, str(tmp_path / "feed")).filter(
        "business_id != 'crossed'"
    )
    assert_rows_equal(
        feed_df.select("change_type", "business_id", "name", "city"),
        [
            ("update", "emptied", "x ", "Harbury"),
            ("update", "null value", None, "Harbury"),
            ("insert", "new", "z", "Harbury"),
            ("delete", "gone", None, None),
        ],
    )
