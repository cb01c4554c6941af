"""Tests for writing, reading and overwriting CSV reports."""

import itertools
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from bizhours.sources import revisions
from bizhours.sources.csv_reports import (
    ReportVersions,
    read_report,
    render_delimited,
    write_report,
)
from tests.helpers import assert_rows_equal, create_df

SCHEMA = "name string, count bigint"


def make_failing_df(spark):
    return spark.range(1).selectExpr(
        "string(raise_error('stopped')) AS name", "id AS count"
    )


def test_special_characters_round_trip_in_any_column(spark, tmp_path):
    fragments = [
        "",
        "a",
        " ",
        "\t",
        ";",
        '"',
        "\\",
        "\n",
        "\r",
        ",",
        "#",
        "é",
        "\0",
        "\ufeff",
    ]
    texts = {"".join(parts) for parts in itertools.product(fragments, repeat=3)} | {
        "first",
        "null",
    }
    rows = [(text, text, number, text) for number, text in enumerate(texts)]
    schema = "first string, middle string, number bigint, last string"
    write_report(create_df(spark, rows, schema), str(tmp_path), rows_per_file=500)
    assert_rows_equal(read_report(spark, str(tmp_path), schema), rows)


def test_every_file_has_header_and_minimal_quoting(spark, tmp_path):
    report = create_df(
        spark, [("Köln, Old ", 1), ("", 2), (None, 3), ('a;"b"', 4)], SCHEMA
    )
    report_dir = write_report(report, str(tmp_path), rows_per_file=1)
    contents = {file.read_text("utf-8") for file in Path(report_dir).glob("*.csv")}
    expected_rows = ("Köln, Old ;1", ";2", ";3", '"a;""b""";4')
    assert contents == {f"name;count\n{row}\n" for row in expected_rows}


def test_single_file_option_writes_one_file(spark, tmp_path):
    report_dir = write_report(
        spark.range(9, numPartitions=3), str(tmp_path), 2, single_file=True
    )
    assert [
        len(file.read_text().splitlines()) for file in Path(report_dir).glob("*.csv")
    ] == [10]


def test_empty_report_has_header(spark, tmp_path):
    report_dir = write_report(create_df(spark, [], SCHEMA), str(tmp_path))
    assert [file.read_text() for file in Path(report_dir).glob("*.csv")] == [
        "name;count\n"
    ]


def test_failed_write_preserves_previous_report_and_rerun_replaces_it(spark, tmp_path):
    output_dir = str(tmp_path / "odd name")
    with pytest.raises(FileNotFoundError):
        read_report(spark, output_dir, SCHEMA)
    first_revision = write_report(
        create_df(spark, [("old", 1), ("older", 2)], SCHEMA), output_dir
    )
    with pytest.raises(PySparkException, match="stopped"):
        write_report(make_failing_df(spark), output_dir)
    assert_rows_equal(
        read_report(spark, output_dir, SCHEMA), [("old", 1), ("older", 2)]
    )

    latest_revision = write_report(create_df(spark, [("new", 3)], SCHEMA), output_dir)
    assert_rows_equal(read_report(spark, output_dir, SCHEMA), [("new", 3)])
    assert first_revision in revisions.list_superseded_revisions(spark, output_dir)
    assert latest_revision not in revisions.list_superseded_revisions(spark, output_dir)


def test_versions_are_published_atomically_and_replaced_independently(spark, tmp_path):
    versions = ReportVersions(spark, str(tmp_path), SCHEMA)
    assert_rows_equal(versions.read(), [])
    for version, count in [("one", 1), ("two", 2), ("one", 3)]:
        versions.publish(version, create_df(spark, [("a", count)], SCHEMA))
    with pytest.raises(PySparkException, match="stopped"):
        versions.publish("three", make_failing_df(spark))
    assert_rows_equal(versions.read(), [("one", "a", 3), ("two", "a", 2)])


def test_render_delimited_formats_booleans_and_nulls_as_python_literals(spark):
    rows = [(1, "foo", True), (None, "a;b", False), (-2, "", None)]
    df = create_df(spark, rows, "n int, s string, b boolean")
    rendered = render_delimited(df, ["n", "s", "b"]).select("line")
    assert_rows_equal(rendered, [("1;foo;True",), ("None;a;b;False",), ("-2;;None",)])
