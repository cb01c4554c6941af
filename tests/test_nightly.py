"""End-to-end tests for the nightly job. The businesses and malformed lines are synthetic."""

import gzip
import json
from pathlib import Path

import pytest

from bizhours.__main__ import main
from bizhours.functions.hours import DAYS
from bizhours.plans import reports
from bizhours.sources import csv_reports, revisions
from bizhours.sources.tables import read_table
from tests.helpers import (
    DEFAULT_LOCATION,
    to_json_line,
    assert_rows_equal,
    businesses,
    create_df,
)

# Open 65 hours a week and late on Friday. Permanently closed, but the reports ignore is_open.
DINER = {
    "business_id": "diner",
    "state": "BB",
    "city": "Port Ellery ",
    "postal_code": "",
    "is_open": 0,
    "hours": dict(zip(DAYS, [*4 * ["7:0-16:0"], "7:0-22:0", "11:0-20:0", "13:0-18:0"])),
}
# Open 52 hours a week, with no Sunday hours.
SHOP = {
    "business_id": "shop",
    **DEFAULT_LOCATION,
    "hours": dict(zip(DAYS, [*2 * ["10:0-18:0"], *4 * ["11:0-20:0"]])),
}
REVIEWS = [{"business_id": "diner", "cool": 1}, {"business_id": "shop", "cool": 1}]
EXPECTED_REPORTS = {
    "percentiles": [
        "state;city;postal_code;open_p50;open_p95;close_p50;close_p95",
        "AA;Harbury;01000;187200;187200;417600;417600",
        "BB;Port Ellery ;;234000;234000;370800;370800",
    ],
    "open-late": ["state;city;count", "BB;Port Ellery ;1"],
    "coolest": [
        "state;city;postal_code;business_id;cool_reviews",
        "AA;Harbury;01000;shop;1",
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(business_lines, review_lines, *flags):
        (tmp_path / "businesses").write_text(
            "\n".join(map(to_json_line, business_lines))
        )
        with gzip.open(tmp_path / "reviews.gz", "wt") as dump:
            dump.write("\r\n".join(map(to_json_line, review_lines)))
        path_args = [
            f"--{name}={tmp_path / name}" for name in ("businesses", *EXPECTED_REPORTS)
        ]
        return main([*path_args, f"--reviews={tmp_path / 'reviews.gz'}", *flags])

    return run_job


@pytest.fixture
def published(spark, tmp_path):
    def read_report_lines(name):
        files = Path(revisions.current(spark, str(tmp_path / name))).glob("*.csv")
        contents = [file.read_text().splitlines() for file in files]
        return [
            *{lines[0] for lines in contents},
            *sorted(r for lines in contents for r in lines[1:]),
        ]

    return lambda: {name: read_report_lines(name) for name in EXPECTED_REPORTS}


def test_publishes_three_reports_from_two_dumps(run, published):
    assert run([DINER, SHOP], REVIEWS, "--strict") == 0
    assert published() == EXPECTED_REPORTS


def test_quarantines_invalid_lines_and_overwrites_output_on_rerun(
    spark, run, published, tmp_path
):
    run([{**DINER, "city": "Yesterday"}, "old damage"], [])
    wrong_type_review = {"business_id": "shop", "cool": "3"}
    assert (
        run(
            ["", DINER, '{"cut', SHOP, {"business_id": "x"}],
            [*REVIEWS, wrong_type_review],
        )
        == 0
    )
    assert published() == EXPECTED_REPORTS
    assert_rows_equal(
        read_table(spark, str(tmp_path / "percentiles-rejected")),
        [
            ("businesses", "businesses", "malformed_json", ""),
            ("businesses", "businesses", "malformed_json", '{"cut'),
            ("businesses", "businesses", "no_hours", '{"business_id": "x"}'),
            ("reviews", "reviews.gz", "wrong_type", to_json_line(wrong_type_review)),
        ],
    )


def test_strict_mode_prints_invalid_record_and_keeps_previous_reports(
    run, published, capsys
):
    run([DINER, SHOP], REVIEWS)
    shop_without_city = {**SHOP, "city": None}
    assert run([shop_without_city], REVIEWS, "--strict") == 1
    assert to_json_line(shop_without_city) in capsys.readouterr().err
    assert published() == EXPECTED_REPORTS


def test_reports_are_published_atomically(run, published, tmp_path, monkeypatch):
    def read_reports_from_manifest():
        entries = json.loads((tmp_path / "percentiles-manifest.json").read_text())[
            "reports"
        ]
        files = {
            name.replace("_", "-"): Path(*entry["files"])
            for name, entry in entries.items()
        }
        contents = {name: file.read_text().splitlines() for name, file in files.items()}
        return {
            name: [lines[0], *sorted(lines[1:])] for name, lines in contents.items()
        }

    def fail_on_last_report(
        report, folder, rows_per_file, original_write=csv_reports.write_files
    ):
        if "coolest" in folder:
            raise InterruptedError
        original_write(report, folder, rows_per_file)

    with monkeypatch.context() as crash_after_manifest:
        crash_after_manifest.setattr(revisions, "confirm", lambda spark, path: None)
        run([DINER, SHOP], REVIEWS, "--single-file")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(csv_reports, "write_files", fail_on_last_report)
        run([SHOP], [])
    assert published() == read_reports_from_manifest() == EXPECTED_REPORTS

    run([SHOP], [], "--single-file")
    assert published() == read_reports_from_manifest() != EXPECTED_REPORTS


def test_coolest_report_handles_ties_zero_counts_orphans_and_duplicate_ids(spark):
    businesses_df = businesses(
        spark,
        [
            {"business_id": "b", "hours": {}},
            {"business_id": "a", "hours": {}},
            {"business_id": "open", "hours": {"Sunday": "closed"}},
            {"business_id": "no hours"},
            {"business_id": "twice", "postal_code": "3", "hours": {}},
            {"business_id": "twice", "postal_code": "2", "hours": {}},
            {
                "business_id": "twice",
                "postal_code": "1",
                "hours": {"Sunday": "9:0-17:0"},
            },
        ],
    )
    counts = [("twice", 5), ("orphan", 2), ("open", 9), ("no hours", 9)]
    counts_df = create_df(spark, counts, "business_id string, cool_reviews bigint")
    assert_rows_equal(
        reports.get_coolest_business(
            reports.compute_hours_metrics(businesses_df), counts_df
        ),
        [("AA", "Harbury", "01000", "a", 0), ("AA", "Harbury", "2", "twice", 5)],
    )
