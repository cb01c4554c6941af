"""Compare percentiles, metric merges, salted joins and timelines with reference results."""

import math
import random
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from bizhours.operators import grouping, skew, timeline
from bizhours.operators.skew import HotKeys, salted_join
from tests.helpers import assert_rows_equal, create_df, override_spark_conf


def exact_percentile(values, percentile):
    values = sorted(values)
    rank = (len(values) - 1) * Fraction(str(percentile)) / 100
    low = values[math.floor(rank)]
    high = values[math.ceil(rank)]
    return math.floor(low + (high - low) * (rank % 1))


def test_percentiles_match_exact_rational_arithmetic(spark):
    rng = random.Random(2)
    groups = [list(range(1, 101)), [0, 3600]]
    groups += [
        [60 * rng.randrange(10081) for _ in range(rng.randint(1, 30))]
        for _ in range(500)
    ]
    percentiles = (0, 5, 33, 50, 95, 99.9, 100)
    df = create_df(
        spark,
        [(k, v) for k, group in enumerate(groups) for v in group],
        "k int, v long",
    )
    columns = grouping.percentile_columns("v", percentiles)
    result = (
        df.repartition(5).groupBy("k").agg(*grouping.integer_percentiles("v", columns))
    )

    assert [exact_percentile(values, 95) for values in groups[:2]] == [95, 3420]
    assert result.columns[-2:] == ["v_p99_9", "v_p100"]
    expected = [
        (k, *(exact_percentile(v, p) for p in percentiles))
        for k, v in enumerate(groups)
    ]
    assert_rows_equal(result, expected)


def test_out_of_range_percentile_raises(spark):
    with pytest.raises(ValueError, match="101"):
        grouping.integer_percentiles("v", {"too_high": 101})


def test_metrics_merge_into_one_row_per_key(spark):
    tables = [
        create_df(spark, [("k", n)], f"key string, metric_{n} int") for n in (1, 2, 3)
    ]
    tables.append(create_df(spark, [("k", 4), (None, 5)], "key string, metric_4 int"))
    merged_df = grouping.merge_metrics(tables, ["key"])
    assert_rows_equal(merged_df, [("k", 1, 2, 3, 4), (None, None, None, None, 5)])
    with pytest.raises(ValueError, match="metric_1"):
        grouping.merge_metrics([tables[0], tables[0]], ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, salting, how):
    keys = 200 * ["hot"] + 90 * ["unmatched"] + 50 * [None] + list("abc")
    df = create_df(spark, [(key,) for key in keys], "key string").repartition(6)
    lookup_df = create_df(
        spark, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, value int"
    )
    assert_rows_equal(
        salted_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salting_distributes_identical_rows_across_partitions(spark, salting):
    df = spark.range(0, 3200, numPartitions=32).selectExpr("'hot' AS key")
    lookup_df = create_df(spark, [("hot", 1)], "key string, value int")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with override_spark_conf(spark, shuffle_join_conf):
        joined_df = salted_join(df, lookup_df, ["key"])
        (max_partition_rows,) = (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()
        )
    assert max_partition_rows <= 3200 / 3


def test_all_hot_keys_are_salted_regardless_of_key_count(spark, salting, monkeypatch):
    df = spark.range(40_000).selectExpr("IF(id < 20000, id % 1000, -1) AS key")
    assert sorted(HotKeys.of(df, ["key"]).pieces.values()) == [*1000 * [2], 2048]
    monkeypatch.setattr(skew, "_MAX_PIECES", 100)
    assert list(HotKeys.of(df, ["key"]).pieces.values()) == [64]


def test_salted_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="full"):
        HotKeys(["id"], {}).join(spark.range(1), spark.range(1), "full")


@pytest.mark.parametrize("block_length", [1, 7, 1000])
def test_timeline_scan_is_independent_of_block_length(spark, block_length):
    rng = random.Random(3)
    rows = [
        (k, t, rng.choice([None, -2, 5, 9]))
        for k in "ab"
        for t in rng.sample(range(90), 30)
    ]
    expected = []
    for key, time, value in rows:
        preceding = [v for k, t, v in rows if k == key and t < time and v is not None]
        following = [v for k, t, v in rows if k == key and t > time and v is not None]
        extremes = max(preceding, default=None), min(following, default=None)
        expected.append((key, time, value, sum(preceding), *extremes))
    result = timeline.scan_timeline(
        create_df(spark, rows, "key string, time int, value int"),
        ["key"],
        ["time"],
        F.expr(f"time div {block_length}"),
        total=timeline.sum_before("value"),
        high=timeline.max_before("value"),
        low=timeline.min_after("value"),
    )
    assert_rows_equal(result, expected)


def test_missing_months_are_filled_with_zeros(spark):
    counts = [
        ("a", date(2023, 11, 1), 4),
        ("a", date(2024, 2, 1), 1),
        ("b", date(2024, 1, 1), 2),
    ]
    df = create_df(spark, counts, "key string, month date, n long")
    filled_df = timeline.fill_missing_periods(df, ["key"], "month", "1 MONTH")
    assert_rows_equal(
        filled_df, [*counts, ("a", date(2023, 12, 1), 0), ("a", date(2024, 1, 1), 0)]
    )
