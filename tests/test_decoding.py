"""Tests for decoding and validating JSON dump lines. The corrupted lines are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizhours.errors import InvalidInputError
from bizhours.operators import decoding, listings
from bizhours.plans import ingest, profiling, quality
from bizhours.sources.dumps import read_dump
from bizhours.sources.tables import read_table
from tests.helpers import (
    DEFAULT_LOCATION,
    to_json_line,
    assert_rows_equal,
    businesses,
    create_lines_df,
    reviews,
    collect_sorted_rows,
)

INVALID_JSON_OBJECTS = [
    *(
        "",
        " ",
        "foo",
        "null",
        "5",
        '"text"',
        '[{"n": 1}]',
        '{"n": 1',
        "{'n': 1}",
        "{n: 1}",
    ),
    *(
        '{"n": 1}{"n": 2}',
        '{"n": 1},{"n": 2}',
        '{"n": 1} x',
        '{"n": 1}]',
        '{"n": 1},0]',
    ),
    *(
        '{"n": 1,}',
        '{"n": NaN}',
        '{"n": 01}',
        '{"n": +1}',
        '{"n": "a\tb"}',
        '{"n": 1} // note',
    ),
]
BUSINESS = {"business_id": "a", **DEFAULT_LOCATION, "hours": {}}


def decoded(spark, lines, schema):
    records = decoding.decode_json_lines(
        create_lines_df(spark, lines), StructType.fromDDL(schema)
    )
    return [tuple(row)[3:] for row in records.orderBy("line_id").collect()]


def collect_rejection_reasons(validated_df):
    return [row.reason for row in validated_df.orderBy("line_id").collect()]


def test_decodes_only_lines_with_exactly_one_valid_json_object(spark):
    assert decoded(
        spark, [*INVALID_JSON_OBJECTS, ' \t{"n"\n: 7} ', "{}"], "n bigint"
    ) == [(7,), (None,)]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = {
        '"3"': ("3", None, None, None),
        '""': ("", None, None, None),
        '"\\u00e9\\n\\ud83d\\ude00"': ("é\n\U0001f600", None, None, None),
        "3": (None, 3, 3.0, None),
        "3.0": (None, None, 3.0, None),
        "3e0": (None, None, 3.0, None),
        "2147483648": (None, None, 2.0**31, None),
        "true": (None, None, None, True),
        "null": (None, None, None, None),
        '["3"]': (None, None, None, None),
        '{"s": "3"}': (None, None, None, None),
    }
    lines = [f'{{"s": {v}, "i": {v}, "d": {v}, "b": {v}, "S": "other"}}' for v in cases]
    assert decoded(spark, lines, "s string, i int, d double, b boolean") == list(
        cases.values()
    )


def test_nested_objects_decode_to_maps_with_all_keys(spark):
    record = {
        "hours": {"Monday": "9:0-17:0", "Sunday": False},
        "attributes": {"P": "{'a': True}"},
    }
    schema = "hours map<string, string>, attributes map<string, string>"
    assert decoded(spark, [record, {"hours": "varies"}], schema) == [
        ({"Monday": "9:0-17:0", "Sunday": "false"}, {"P": "{'a': True}"}),
        (None, None),
    ]


def test_non_json_schema_type_raises(spark):
    with pytest.raises(TypeError, match="date"):
        decoded(spark, [], "day date")


def test_business_lines_get_first_matching_rejection_reason(spark):
    cases = [
        ("5", "malformed_json"),
        ({"business_id": 7}, "no_hours"),
        ({**BUSINESS, "hours": None, "owner": {"hours": {}}}, "no_hours"),
        ({**BUSINESS, "hours": "varies", "city": None}, "wrong_type"),
        ({**BUSINESS, "postal_code": 1000}, "wrong_type"),
        ({**BUSINESS, "city": None}, "missing_field"),
        ({**BUSINESS, "city": "", "stars": "five", "hours": {"Sunday": 9}}, None),
    ]
    validated_df = decoding.validate_business_lines(
        create_lines_df(spark, [line for line, _ in cases])
    )
    assert collect_rejection_reasons(validated_df) == [reason for _, reason in cases]


def test_review_lines_get_first_matching_rejection_reason(spark):
    cases = [
        ("null", "malformed_json"),
        ({"business_id": "a", "reply": {"cool": 1}}, "missing_field"),
        ({"business_id": "a", "cool": "3"}, "wrong_type"),
        ({"business_id": "a", "cool": True}, "wrong_type"),
        ({"cool": 1}, "missing_field"),
        ({"business_id": 7, "cool": 0.5}, "wrong_type"),
        ({"business_id": 7, "cool": 0}, None),
        ({"business_id": "", "cool": 10**30}, None),
    ]
    validated_df = decoding.validate_review_lines(
        create_lines_df(spark, [line for line, _ in cases])
    )
    assert collect_rejection_reasons(validated_df) == [reason for _, reason in cases]


def test_audit_counts_reconcile_with_input_lines(awkward):
    audit = collect_sorted_rows(
        ingest.audit_files(awkward.business_lines, awkward.review_lines)
    )
    assert all(total == sum(outcomes) for _, _, total, *outcomes in audit)
    all_lines = awkward.business_lines.union(awkward.review_lines)
    assert sum(row[2] for row in audit) == all_lines.count()


def test_field_profile_counts_empty_objects_as_lines(spark):
    profile = profiling.profile_json_fields(
        dump=create_lines_df(spark, ["{}", '{"a": {"b": 1}}', "5"])
    )
    assert_rows_equal(profile, [("dump", "a", "object", 1, 0.5)])


def test_reload_overwrites_table_and_failed_strict_load_preserves_it(spark, tmp_path):
    dump_path = tmp_path / "dump.json"
    table_path = str(tmp_path / "table")
    rejects_path = str(tmp_path / "bad")
    for review_id in ("old", "new"):
        dump_path.write_text(f'{{"review_id": "{review_id}", "date": "today"}}\n\n')
        ingest.load_reviews(spark, str(dump_path), table_path, rejects_path)
    assert_rows_equal(
        read_table(spark, rejects_path), [("dump.json", "", "malformed_json")]
    )

    dump_path.write_text('{"review_id": "cut sho')
    with pytest.raises(InvalidInputError, match="cut sho"):
        ingest.load_reviews(
            spark, str(dump_path), table_path, rejects_path, strict=True
        )
    assert_rows_equal(
        read_table(spark, table_path).select("review_id", "review_date"),
        [("new", "today")],
    )


def test_load_reads_dump_once_and_preserves_non_string_values(
    spark, tmp_path, monkeypatch
):
    records = [
        {
            **BUSINESS,
            "hours": {"Sunday": False},
            "attributes": {"WiFi": True, "Price": 2},
        },
        {**BUSINESS, "business_id": "shut", "hours": {"Sunday": None}},
        "damaged",
    ]
    (tmp_path / "dump").write_text("\n".join(map(to_json_line, records)))
    lines_read = spark.sparkContext.accumulator(0)
    counted_line = F.udf(lambda line: lines_read.add(1) or line).asNondeterministic()(
        "line"
    )
    monkeypatch.setattr(
        ingest,
        "read_dump",
        lambda *args: read_dump(*args).withColumn("line", counted_line),
    )

    loaded_df = ingest.load_businesses(
        spark, *(str(tmp_path / name) for name in ("dump", "table", "bad"))
    )
    assert loaded_df.filter("business_id = 'a'").first().attributes == {
        "WiFi": "true",
        "Price": "2",
    }
    assert lines_read.value == len(records)
    assert read_table(spark, str(tmp_path / "table")).columns == loaded_df.columns
    for df in (
        loaded_df,
        decoding.accepted(
            decoding.validate_business_lines(create_lines_df(spark, records))
        ),
    ):
        assert_rows_equal(
            listings.filter_closed_on_day(df).select("business_id"), [("shut",)]
        )


def test_empty_dump_produces_empty_tables(spark, tmp_path):
    dump_path, table_path, rejects_path = (
        str(tmp_path / name) for name in ("dump", "table", "bad")
    )
    (tmp_path / "dump").touch()
    ingest.load_reviews(spark, dump_path, table_path, rejects_path, strict=True)
    assert (
        read_table(spark, table_path).count()
        == read_table(spark, rejects_path).count()
        == 0
    )


def test_strict_quarantine_raises_only_on_invalid_records(spark, tmp_path):
    non_blocking_lines = create_lines_df(spark, ["foo", {"business_id": "a"}])
    no_reviews = create_lines_df(spark, [])
    quarantined_df = ingest.quarantine_unusable_lines(
        non_blocking_lines, no_reviews, str(tmp_path), strict=True
    )
    assert quarantined_df.count() == 2
    wrong_type_lines = create_lines_df(spark, [{"cool": "many"}])
    with pytest.raises(InvalidInputError, match="wrong_type.*many"):
        ingest.quarantine_unusable_lines(
            non_blocking_lines, wrong_type_lines, str(tmp_path), strict=True
        )


def test_strict_checks_raise_only_on_blocking_failures(spark):
    businesses_df = businesses(spark, [{"business_id": "a"}])
    negative_cool_df = reviews(spark, [{"business_id": "b", "cool": -1}])
    assert (
        quality.check_inputs(businesses_df, negative_cool_df, strict=True).count() == 12
    )
    with pytest.raises(InvalidInputError, match="null_cool: 1 of 1"):
        quality.check_inputs(
            businesses_df, reviews(spark, [{"business_id": "a"}]), strict=True
        )
    null_location_df = businesses(spark, [{"business_id": "a", "city": None}])
    with pytest.raises(InvalidInputError, match="null_location"):
        quality.check_inputs(null_location_df, negative_cool_df, strict=True)
