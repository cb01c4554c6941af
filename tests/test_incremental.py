"""Stored tables and streams are unaffected by crashes, replays, batching and arrival order."""

from contextlib import suppress
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from bizhours import folders
from bizhours.plans.history import OpenLateVersions
from bizhours.plans.incremental import CoolestBusinessRefresh
from bizhours.plans.upserts import ListingsTable, ReviewsTable
from bizhours.queries.changes import RUN_DATES
from bizhours.schemas import BUSINESS_UPDATES_SCHEMA, REVIEWS_SCHEMA
from bizhours.sources import revisions, stored
from bizhours.sources.commits import CommitLog
from bizhours.sources.dumps import read_dump_stream
from bizhours.sources.replay import split_into_batches, split_into_aligned_batches
from bizhours.sources.stored import AppendTable, KeyedTable, StoredTable
from bizhours.streaming import closures, deliveries, reports
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    businesses,
    create_df,
    reviews,
    override_spark_conf,
)

KEY_VALUE_SCHEMA = "key string, value bigint"
NOON = datetime(2024, 3, 9, 12)


class Stopped(Exception):
    """Simulates a crash of the job's process."""


@pytest.fixture
def stop_after_every_write(monkeypatch):
    """Return a function that makes jobs crash after each write of a new batch."""
    original_write = StoredTable.write

    def write_and_crash(table, batch_id, df):
        is_new = not table.has(batch_id)
        original_write(table, batch_id, df)
        if is_new:
            raise Stopped

    return lambda: monkeypatch.setattr(StoredTable, "write", write_and_crash)


def retry_until_complete(func, *args):
    for _ in range(5):
        with suppress(Stopped):
            return func(*args)
    pytest.fail("the job makes no progress")


def run_available_now(writer):
    try:
        writer.trigger(availableNow=True).start().awaitTermination()
    except StreamingQueryException as error:
        raise Stopped if "Stopped" in str(error) else error from None


def ingest_batches(spark, job, base_dir, *batches_per_stream):
    """Write the input batches one at a time, restarting the job until each is processed."""
    paths = [base_dir / f"in{index}" for index in range(len(batches_per_stream))]
    for batches in zip(*batches_per_stream):
        streams = []
        for path, batch_df in zip(paths, batches):
            batch_df.write.parquet(str(path), mode="append")
            streams.append(spark.readStream.schema(batch_df.schema).parquet(str(path)))
        retry_until_complete(run_available_now, job.writer(*streams))


def make_reversed_batches(df, order_column="delivered_at"):
    return split_into_batches(df, order_column, 2)[::-1]


def test_split_into_batches_preserves_row_count_and_order(awkward):
    stat_exprs = "string(min(delivered_at))", "string(max(delivered_at))", "count(*)"
    batches = split_into_batches(awkward.reviews, "delivered_at", 4)
    stats = [df.selectExpr(*stat_exprs).first() for df in batches]
    assert sum(count for _, _, count in stats) == awkward.reviews.count()
    assert all(earlier[1] < later[0] for earlier, later in zip(stats, stats[1:]))


def test_keyed_table_reads_are_consistent_across_compaction(
    spark, tmp_path, monkeypatch
):
    with override_spark_conf(spark, {stored.BUCKETS_SETTING: "1"}):
        table = KeyedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_segments=3
        )
    assert_rows_equal(table.read(), [])
    expected = [("a", 0), ("a", 0), ("z", 0), ("z", 0)]
    table.initialize(create_df(spark, expected, KEY_VALUE_SCHEMA))
    table.initialize(create_df(spark, [("ignored", 0)], KEY_VALUE_SCHEMA))
    for batch_id, key in zip((1, 2, 4, 5, 6), "ababc"):
        table.write(batch_id, create_df(spark, [(key, batch_id)], KEY_VALUE_SCHEMA))
        expected = [row for row in expected if row[0] != key] + [(key, batch_id)]
        assert_rows_equal(table.read(), expected)
    assert len(table.read().inputFiles()) <= 3
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert_rows_equal(table.read(before=4), [("a", 1), ("b", 2), ("z", 0), ("z", 0)])

    for batch_id in (2, 6):
        table.write(batch_id, create_df(spark, [("ignored", 0)], KEY_VALUE_SCHEMA))
    with pytest.raises(ValueError, match="out of order"):
        table.write(3, create_df(spark, [("skipped", 0)], KEY_VALUE_SCHEMA))
    table.add(7, create_df(spark, [("c", 10), ("d", 1), ("d", 1)], KEY_VALUE_SCHEMA))
    keys_df = create_df(spark, [("c",), ("c",), ("d",), ("ignored",)], "key string")
    assert_rows_equal(table.read(only=keys_df), [("c", 16), ("d", 2)])
    monkeypatch.setattr(stored, "MAX_BROADCAST_KEY_BYTES", 0)
    assert_rows_equal(table.read(only=keys_df), [("c", 16), ("d", 2)])


def test_small_batches_do_not_shuffle_or_rewrite_table(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_segments=2)
    table.initialize(spark.range(50_000).selectExpr("string(id) AS key", "id AS value"))
    initial_files = set(table.read().inputFiles())
    for batch_id in range(3):
        table.write(batch_id, create_df(spark, [("7", -batch_id)], KEY_VALUE_SCHEMA))
    assert len(set(table.read().inputFiles()) - initial_files) == 1 < len(initial_files)

    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = table.read(only=create_df(spark, [("7",)], "key string"))
        result_df.explain()
    assert_rows_equal(result_df, [("7", -2)])
    assert len(initial_files & set(result_df.inputFiles())) == 1
    nodes = [
        line for line in capsys.readouterr().out.splitlines() if "- Filter" not in line
    ]
    scan_parents = [
        parent for parent, node in zip(nodes, nodes[1:]) if "FileScan" in node
    ]
    assert len(scan_parents) == 3 and all(
        "BroadcastHashJoin" in parent for parent in scan_parents
    )


def test_time_range_read_prunes_partitions(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "at timestamp_ntz", time="at")
    times = [(NOON + timedelta(days=400 * n),) for n in range(4)]
    table.write(0, create_df(spark, [*times, (None,)], table.schema))
    time_range_df = create_df(
        spark, [2 * times[1]], "start timestamp_ntz, end timestamp_ntz"
    )
    result_df = table.read(during=time_range_df)
    assert_rows_equal(result_df, [(*times[1], 0)])
    assert (len(result_df.inputFiles()), table.read().count()) == (1, 5)


def test_latest_commit_lookup_needs_few_probes_as_log_grows(monkeypatch):
    files, probes = {}, []
    monkeypatch.setattr(
        folders, "exists", lambda spark, path: probes.append(path) or path in files
    )
    monkeypatch.setattr(folders, "read_text", lambda spark, path: files[path])
    monkeypatch.setattr(
        folders, "put_text", lambda spark, path, text: files.update({path: text})
    )
    commit_log = CommitLog(None, "commits")
    for batch_id in range(0, 3000, 2):
        probes.clear()
        commit_log.append({"batch": batch_id})
        assert commit_log.last() == {"batch": batch_id} and len(probes) <= 4
        probes.clear()
        assert (
            CommitLog(None, "commits").last() == {"batch": batch_id}
            and len(probes) <= 22
        )
    assert (commit_log.last(before=0), commit_log.last(before=1001)) == (
        None,
        {"batch": 1000},
    )


def test_writes_are_atomic_and_reject_out_of_order_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    failing_expr = "IF(id < 8, 'half', raise_error('stopped')) AS key"
    with pytest.raises(PySparkException, match="stopped"):
        table.write(1, spark.range(9).selectExpr(failing_expr, "id AS value"))
    assert_rows_equal(table.read(), [])
    table.write(1, create_df(spark, [("whole", 1)], KEY_VALUE_SCHEMA))
    assert_rows_equal(table.read(), [("whole", 1, 1)])
    with pytest.raises(ValueError, match="out of order"):
        table.write(0, create_df(spark, [], KEY_VALUE_SCHEMA))


def test_stale_updates_do_not_overwrite_or_undelete_rows(
    spark, tmp_path, stop_after_every_write
):
    def make_update(update_id, business_id, hour, name=None):
        fields = {"update_id": update_id, "business_id": business_id, "name": name}
        return {
            **fields,
            "is_deleted": name is None,
            "changed_at": NOON + timedelta(hours=hour),
        }

    newer = [
        make_update(1, "renamed", 2, "new"),
        make_update(2, "gone", 2),
        make_update(3, "back", 1),
    ]
    older = [
        make_update(4, "renamed", 1, "stale"),
        make_update(5, "gone", 1, "x"),
        make_update(6, "back", 1, "y"),
    ]
    table = ListingsTable(spark, str(tmp_path))
    ids = ["kept", "kept", "renamed", "renamed", "gone"]
    table.initialize(
        businesses(spark, [{"business_id": b, "name": "old"} for b in ids])
    )
    stop_after_every_write()
    for batch_id, updates in enumerate([newer, older, newer]):
        retry_until_complete(
            table.merge, batch_id, create_df(spark, updates, BUSINESS_UPDATES_SCHEMA)
        )
    assert_rows_equal(
        table.read().select("business_id", "name", "update_id", "state"),
        [
            *2 * [("kept", "old", None, "AA")],
            ("renamed", "new", 1, None),
            ("back", "y", 6, None),
        ],
    )


def test_review_upserts_are_idempotent(
    spark, awkward, tmp_path, stop_after_every_write
):
    table = ReviewsTable(spark, str(tmp_path))
    first_df, second_df = split_into_batches(awkward.reviews, "delivered_at", 2)
    stop_after_every_write()
    for batch_id, batch_df in enumerate(
        [first_df, first_df.union(second_df), first_df]
    ):
        retry_until_complete(table.merge, batch_id, batch_df)
    assert_matches_sql(
        table.read().drop("stars", "text"), "upsert_reviews", awkward.folder
    )


def test_refresh_resumes_after_mid_batch_crash(
    spark, awkward, tmp_path, stop_after_every_write
):
    job = CoolestBusinessRefresh(spark, str(tmp_path))
    job.initialize(awkward.businesses)
    stop_after_every_write()
    batches = list(
        zip(
            make_reversed_batches(awkward.reviews),
            make_reversed_batches(awkward.business_updates),
        )
    )
    for batch_id, feeds in enumerate([*batches, batches[0]]):
        retry_until_complete(job.refresh, batch_id, *feeds)
    assert_matches_sql(job.report(), "incremental_coolest_business", awkward.folder)


def test_refresh_is_point_in_time_consistent_across_feeds(spark, tmp_path):
    def make_timestamps(day):
        return dict.fromkeys(["changed_at", "delivered_at"], NOON + timedelta(days=day))

    votes = [
        {"business_id": "b", "cool": 1, **make_timestamps(day)}
        for day in (*range(-9, 0), 1, 2, 3, 4)
    ]
    updates = [
        {
            "update_id": day,
            "business_id": business_id,
            "is_deleted": True,
            **make_timestamps(day),
        }
        for day, business_id in ((0, "unknown"), (5, "b"))
    ]
    job = CoolestBusinessRefresh(spark, str(tmp_path))
    job.initialize(businesses(spark, [{"business_id": b, "hours": {}} for b in "ab"]))
    feeds = [reviews(spark, votes), create_df(spark, updates, BUSINESS_UPDATES_SCHEMA)]
    batches = split_into_aligned_batches(feeds, "delivered_at")
    for batch_id, expected_row in enumerate([("b", 9), ("b", 11), ("a", 0)]):
        job.refresh(batch_id, *batches[batch_id])
        assert_rows_equal(
            job.report().select("business_id", "cool_reviews"), [expected_row]
        )


def test_backfill_writes_only_missing_dates(spark, awkward, tmp_path):
    versions = OpenLateVersions(spark, str(tmp_path))
    prior_updates_df = awkward.business_updates.filter(
        "delivered_at < TIMESTAMP_NTZ '2024-11-01'"
    )
    versions.publish([date(2024, 11, 1)], awkward.businesses, prior_updates_df)
    versions.backfill(RUN_DATES, awkward.businesses, awkward.business_updates)
    assert not revisions.list_superseded_revisions(spark, str(tmp_path / "2024-11-01"))
    assert_matches_sql(versions.read(), "versioned_open_late_report", awkward.folder)


@pytest.mark.parametrize(
    ("statement", "job_class", "table"),
    [
        ("stream_coolest_business", reports.CoolestBusiness, "reviews"),
        ("stream_daily_cool_reviews", reports.DailyCoolReviews, "reviews"),
        ("stream_open_late_counts", reports.OpenLateCounts, "business_updates"),
    ],
)
def test_streaming_reports_handle_crashes_and_out_of_order_batches(
    spark, awkward, tmp_path, stop_after_every_write, statement, job_class, table
):
    job = job_class(spark, str(tmp_path / "job"))
    job.initialize(awkward.businesses)
    stop_after_every_write()
    ingest_batches(spark, job, tmp_path, make_reversed_batches(getattr(awkward, table)))
    restarted_job = job_class(spark, str(tmp_path / "job"))
    restarted_job.initialize(awkward.businesses)
    assert_matches_sql(restarted_job.result(), statement, awkward.folder)


def test_streaming_percentiles_handle_crashes(
    spark, awkward, tmp_path, stop_after_every_write
):
    job = reports.HoursPercentiles(spark, str(tmp_path / "job"))
    stop_after_every_write()
    ingest_batches(
        spark, job, tmp_path, make_reversed_batches(awkward.business_lines, "line_id")
    )
    assert_matches_sql(job.result(), "stream_hours_percentiles", awkward.folder)


def test_closures_join_reviews_in_any_arrival_order(
    spark, awkward, tmp_path, stop_after_every_write
):
    job = closures.ReviewsAfterClosure(spark, str(tmp_path / "job"))
    stop_after_every_write()
    review_batches = [
        awkward.reviews.filter(F.pmod(F.hash("delivered_at"), 2) == bucket)
        for bucket in (0, 1)
    ]
    ingest_batches(
        spark,
        job,
        tmp_path,
        make_reversed_batches(awkward.business_updates),
        review_batches,
    )
    assert_matches_sql(job.result(), "stream_reviews_after_closure", awkward.folder)


def test_dump_files_are_ingested_exactly_once(spark, tmp_path, stop_after_every_write):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = deliveries.ReviewIngest(spark, str(tmp_path / "job"))
    stop_after_every_write()
    # The blank and truncated lines are synthetic test data.
    files = {
        "day 1.json": 2 * '{"business_id": "a", "cool": 2}\n' + "\n",
        "day 2.json": '{"co',
    }
    for name, text in files.items():
        (landing_dir / name).write_text(text)
        retry_until_complete(
            run_available_now,
            job.writer(read_dump_stream(spark, str(landing_dir), files_per_batch=1)),
        )
    assert_rows_equal(job.result(), [("day 1.json", 2, 1, 2), ("day 2.json", 0, 1, 0)])


def test_drops_only_exact_duplicates_across_restarts(
    spark, tmp_path, stop_after_every_write
):
    delivery = {"review_id": "r", "cool": 1, "delivered_at": NOON}
    revision = {
        "review_id": "r",
        "cool": 0,
        "delivered_at": NOON + timedelta(microseconds=1),
    }
    late_arrival = {
        "review_id": "r",
        "cool": 5,
        "delivered_at": NOON - timedelta(days=900),
    }
    job = deliveries.DeliveryDeduplicator(spark, str(tmp_path / "job"))
    stop_after_every_write()
    batches = [[delivery, delivery], [delivery, revision], [late_arrival, delivery]]
    ingest_batches(
        spark,
        job,
        tmp_path,
        [create_df(spark, rows, REVIEWS_SCHEMA) for rows in batches],
    )
    assert_rows_equal(
        job.result(),
        create_df(spark, [delivery, revision, late_arrival], REVIEWS_SCHEMA),
    )


def test_outage_across_batch_boundary_is_reported_once(
    spark, tmp_path, stop_after_every_write
):
    def noon_plus(hours, microseconds=0):
        return NOON + timedelta(hours=hours, microseconds=microseconds)

    batches = [
        [noon_plus(0), noon_plus(6), noon_plus(12, 1)],
        [],
        [noon_plus(12, 1), noon_plus(13)],
        [noon_plus(40), noon_plus(40)],
    ]
    job = deliveries.DeliveryOutages(spark, str(tmp_path / "job"))
    stop_after_every_write()
    batch_dfs = [
        reviews(spark, [{"delivered_at": time} for time in times]) for times in batches
    ]
    ingest_batches(spark, job, tmp_path, batch_dfs)
    assert_rows_equal(
        job.result(),
        [
            (noon_plus(6), noon_plus(12, 1), 6 * 3600),
            (noon_plus(13), noon_plus(40), 27 * 3600),
        ],
    )
