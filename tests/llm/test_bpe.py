"""Test that BPE encoding matches tiktoken on unsegmented text and round-trips losslessly."""

import hashlib

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bizhours.llm import bpe, queries
from tests.helpers import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_random_words,
)


@pytest.fixture(scope="module")
def rank_file():
    return queries.default_rank_file()


@pytest.fixture(scope="module")
def library(rank_file):
    ranks = bpe.read_ranks(rank_file)
    return tiktoken.Encoding(
        "whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("ab's1 \n\t \x1c.!日。é"), st.integers(1, 4))
def test_segmentation_preserves_pretokenization(text, size):
    segments = list(bpe.split_segments(text, size))
    pieces = [
        piece
        for segment in segments
        for piece in regex.findall(bpe.SPLIT_PATTERN, segment)
    ]
    assert pieces == regex.findall(bpe.SPLIT_PATTERN, text)


@pytest.mark.parametrize("segment_chars", [3, 1 << 15])
def test_token_ids_match_tiktoken_and_round_trip(
    spark, rank_file, library, segment_chars
):
    texts = [*EDGE_CASE_TEXTS, "it's <|endoftext|>  we'll\n\n 123"]
    texts += [" ".join(generate_random_words(1, 30_000)), "x" * 99_999]
    encoded_df = bpe.encode(create_documents_df(spark, texts), rank_file, segment_chars)
    for doc_id, row in collect_by_doc_id(bpe.decode(encoded_df, rank_file)).items():
        assert row.text == texts[doc_id]
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_long_whitespace_run_round_trips(spark, rank_file):
    docs_df = create_documents_df(spark, ["a" + " " * 1_100_000 + "b"])
    two_step_df = bpe.decode(bpe.encode(docs_df, rank_file), rank_file)
    for decoded_df in (two_step_df, bpe.round_trip(docs_df, rank_file)):
        assert decoded_df.filter("decoded = binary(text)").count() == 1


def test_encode_limits_arrow_batch_size_unless_already_configured(spark, rank_file):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    for expected_size in ("8m", "1m"):
        bpe.encode(session.sql("SELECT '' AS text"), rank_file)
        assert session.conf.get(conf_key) == expected_size
        session.conf.set(conf_key, "1m")


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, rank_file, library):
    lead_byte_id = library.encode_single_token(b"\xc3")
    token_lists = [[lead_byte_id], None, [None, lead_byte_id], [10**6], [-1]]
    tokens_df = create_df(
        spark, list(enumerate(token_lists)), "doc_id long, token_ids array<int>"
    )
    rows_by_id = collect_by_doc_id(bpe.decode(tokens_df, rank_file))
    assert [rows_by_id[i].decoded for i in range(5)] == [
        b"\xc3",
        b"",
        b"\xc3",
        None,
        None,
    ]


def test_preserves_other_columns_and_duplicate_rows(spark, rank_file):
    docs_df = create_documents_df(spark, [(None, "a"), (None, "a")]).withColumns(
        {
            "Token_IDs": F.lit("old"),
            "a.b": F.create_map(F.lit(1), F.lit(2)),
            "_0": F.lit(None),
        }
    )
    encoded_df = bpe.encode(docs_df, rank_file)
    assert encoded_df.columns == ["doc_id", "text", "a.b", "_0", "token_ids"]
    assert [tuple(row)[:4] for row in encoded_df.collect()] == 2 * [
        (None, "a", {1: 2}, None)
    ]
    assert bpe.decode(bpe.encode(docs_df.limit(0), rank_file), rank_file).count() == 0


def test_invalid_utf8_becomes_replacement_character(spark, rank_file):
    docs_df = spark.sql("SELECT string(X'61FF') AS text")
    assert (
        bpe.decode(bpe.encode(docs_df, rank_file), rank_file).first().decoded
        == "a�".encode()
    )


def test_query_returns_token_count_and_hashes_per_document(spark, sample_dir, library):
    rows_by_id = collect_by_doc_id(queries.bpe_round_trip(spark, sample_dir))
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        token_ids = library.encode_ordinary(doc.text)
        assert tuple(rows_by_id[doc.doc_id])[1:] == (
            len(token_ids),
            hashlib.sha256(",".join(map(str, token_ids)).encode()).hexdigest(),
            hashlib.sha256(doc.text.encode()).hexdigest(),
        )
