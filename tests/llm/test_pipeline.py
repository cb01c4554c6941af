"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import pytest

import corpus_pipeline
from bizhours.llm import bpe
from bizhours.llm.queries import default_rank_file
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpus import generate_random_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, n_chars long, spans string"


def text(seed) -> str:
    return " ".join(generate_random_words(seed, 60, 40))


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_tables(rows):
        labels = [(doc_id, 1, int(doc_id < 20)) for doc_id in range(80)]
        benchmark_items = [(1, "What is six times nine?")]
        tables = {
            "documents": create_df(
                spark, [(*row, None, 0, "mine") for row in rows], DOCUMENTS_SCHEMA
            ),
            "labels": create_df(spark, labels, "doc_id long, quality int, toxic int"),
            "benchmark": create_df(spark, benchmark_items, "item_id long, text string"),
        }
        for name, table in tables.items():
            table.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, folder_with):
    toxic = [(doc_id, f"{text(doc_id)} grobnik snarf") for doc_id in (*range(20), 100)]
    clean = [(doc_id, text(doc_id)) for doc_id in range(20, 80)] + [
        (None, text("anonymous"))
    ]
    duplicates = [
        clean[0],
        (101, text(21)),
        (102, f"{text(22)} w1"),
        (103, None),
        (104, ""),
    ]
    contaminated_and_pii = [
        (105, f"{text(105)} what is SIX times nine"),
        (106, f"{text(106)} jo@example.org"),
    ]
    result = corpus_pipeline.run(
        spark, folder_with(toxic + clean + duplicates + contaminated_and_pii)
    )

    redacted_text = f"{text(106)} [EMAIL]"
    decoded = bpe.decode(result, default_rank_file()).selectExpr(
        "doc_id", "string(decoded)"
    )
    assert_rows_equal(decoded, [*clean, (103, ""), (106, redacted_text)])
    assert result.filter("doc_id = 106").first().n_chars == len(redacted_text)
    checks = result.selectExpr("round_trip", "n_tokens = size(token_ids)", "spans")
    assert_rows_equal(checks.distinct(), [(True, True, "mine")])


def test_empty_input_keeps_schema_until_last_stage(spark, folder_with):
    data_dir = folder_with([])
    docs = create_df(spark, [], DOCUMENTS_SCHEMA)
    results = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert all(result.isEmpty() for result in results)
