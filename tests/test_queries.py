"""Compare every query that has an exact result against its DuckDB SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from importlib.resources import files

import pytest

from bizhours.execution import run_concurrently
from bizhours.operators.skew import ROWS_PER_SALT_SETTING
from bizhours.queries import named_queries
from tests import awkward_tables
from tests.helpers import DEFAULT_LOCATION, assert_matches_sql, override_spark_conf

QUERIES = named_queries()
SQL_QUERY_NAMES = sorted(
    sql_file.name.removesuffix(".sql")
    for sql_file in (files("bizhours.queries") / "sql").iterdir()
    if not sql_file.name.startswith("_")
)


def test_every_sql_file_has_a_documented_query():
    assert set(SQL_QUERY_NAMES) <= set(QUERIES)
    assert all(query.__doc__ for query in QUERIES.values())


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each is too small to use all cores."""
    data_dir = request.getfixturevalue(request.param)
    salting_conf = (
        {ROWS_PER_SALT_SETTING: "10"} if request.param == "awkward_dir" else {}
    )
    selected_tests = {item.name for item in request.session.items}

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)

    with override_spark_conf(spark, salting_conf), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare, name)
            for name in SQL_QUERY_NAMES
            if f"test_rows_equal_the_sql[{request.param}-{name}]" in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_rows_equal_the_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("copies", [0, 2])
def test_queries_without_sql_handle_empty_or_duplicate_input(spark, tmp_path, copies):
    listing = {"business_id": "b", **DEFAULT_LOCATION, "is_open": 1, "hours": {}}
    review = {"business_id": "b", "user_id": "u", "cool": 1, "stars": 3.0}
    deliveries = [
        {
            **review,
            "review_id": str(time),
            "review_date": str(time),
            "delivered_at": time,
        }
        for time in (datetime(2024, 1, 1), datetime(2024, 8, 1))
    ]
    tables = {"businesses": copies * [listing], "reviews": copies * deliveries}
    awkward_tables.write(str(tmp_path), tables)

    names = sorted(set(QUERIES) - set(SQL_QUERY_NAMES))
    results = run_concurrently(
        spark, lambda n: QUERIES[n](spark, str(tmp_path)).collect(), names
    )
    assert all(None not in row for rows in results for row in rows)
