"""Compare queries that have exact results with the equivalent DuckDB SQL."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bizhours.llm import queries, statements
from tests.helpers import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_random_words

SQL_BY_QUERY = {
    queries.benchmark_contamination: statements.BENCHMARK_CONTAMINATION_SQL,
    queries.repeated_passages: statements.REPEATED_PASSAGES_SQL,
}


@pytest.fixture
def odd_dir(tmp_path):
    passage = generate_random_words("passage", 30)
    texts = EDGE_CASE_TEXTS + [
        " ".join(passage[:size]) for size in (30, 9, 10, 19, 20, 21)
    ]
    texts += ["\n".join(passage).upper(), "again " * 50]
    rows = list(enumerate(texts)) + 2 * [
        (None, " ".join(passage)),
        (99, " ".join(generate_random_words(0, 25))),
    ]
    items = [" ".join(passage[:12]), "WORD", "straße, joined", "", None]
    tables = {
        "documents": dict(zip(("doc_id", "text"), zip(*rows))),
        "benchmark": {
            "item_id": [f"item{n}" for n in range(len(items))],
            "text": items,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_duckdb_sql(request, spark, query, folder):
    data_dir = request.getfixturevalue(folder)
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    result = query(spark, data_dir)
    cursor = connection.execute(SQL_BY_QUERY[query])
    assert result.columns == [column[0] for column in cursor.description]
    assert_rows_equal(result, cursor.fetchall())
