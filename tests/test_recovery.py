"""Tests for recovering quarantined lines, using synthetic malformed input."""

import json

import pytest

from bizhours.functions.json_repair import recover_records
from bizhours.operators import decoding
from bizhours.plans import ingest, recovery
from bizhours.sources import revisions
from bizhours.sources.dumps import read_dump
from bizhours.sources.tables import read_table
from tests.helpers import (
    DEFAULT_LOCATION,
    to_json_line,
    assert_rows_equal,
    create_lines_df,
)


def test_python_literal_recovery_preserves_all_values():
    record = {
        "a": 'it\'s "None"\n\xa0\U000e0001é',
        "b": [None, True, {"c": False}],
        "d": "'",
    }
    assert list(map(json.loads, recover_records(repr(record)))) == [record]


@pytest.mark.parametrize(
    "line, records",
    [
        (' {"n": 1.50} {"n": 1e400}{} ', ['{"n":1.50}', '{"n":1e400}', "{}"]),
        (
            '[{"cool": "007"}, {"postal_code": 89}]',
            ['{"cool":7}', '{"postal_code":"89"}'],
        ),
        (
            '{"cool": "1234567890", "postal_code": 1.0}',
            ['{"cool":"1234567890","postal_code":1.0}'],
        ),
        (
            '{"cool": "-1", "in": {"postal_code": 5}}',
            ['{"cool":"-1","in":{"postal_code":5}}'],
        ),
        *(
            (text, [])
            for text in ("", "[]", "null", "{},{}", "[{}, 1]", "[{}]{}", "[[{}]]")
        ),
        *((text, []) for text in ("{} x", "[" * 9999)),
        *(
            (text, [])
            for text in ('{"n": NaN}', '{"n": 01}', '{}{"cut', "{'a': 'it's'}")
        ),
    ],
)
def test_recovers_only_lines_consisting_entirely_of_objects(line, records):
    assert recover_records(line) == records


def test_quarantine_replay_is_idempotent_and_lossless(spark, tmp_path):
    quarantine_dir = str(tmp_path / "held")
    output_dir = str(tmp_path / "out")
    valid_record = {"business_id": "a", **DEFAULT_LOCATION, "hours": {}}
    partly_valid_line = '{"cool": 1}{"cool": "2", "business_id": "b", "text": "kept"}'
    ingest.quarantine_unusable_lines(
        create_lines_df(
            spark,
            [
                valid_record,
                {**valid_record, "postal_code": 123},
                {"business_id": "no hours"},
            ],
        ),
        create_lines_df(spark, [partly_valid_line, "{'cool': 0}", "{'cool': 0}"]),
        quarantine_dir,
    )
    for _ in range(2):
        assert_rows_equal(
            recovery.replay_quarantine(spark, quarantine_dir, output_dir).drop("line"),
            [
                ("businesses", 1, 1, "a", "123", None),
                ("reviews", 0, 2, "b", None, 2.0),
                ("reviews", 1, 1, None, None, 0.0),
                ("reviews", 2, 1, None, None, 0.0),
            ],
        )
    remaining_df = read_table(spark, quarantine_dir).select("line")
    assert_rows_equal(
        remaining_df,
        [(partly_valid_line,), (to_json_line({"business_id": "no hours"}),)],
    )
    recovered_df = read_dump(spark, revisions.current(spark, f"{output_dir}/reviews"))
    accepted_df = decoding.accepted(decoding.validate_full_reviews(recovered_df))
    assert_rows_equal(
        accepted_df.select("cool", "text"), [(2, "kept"), (0, None), (0, None)]
    )
