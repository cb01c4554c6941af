"""Helpers for building small synthetic corpora."""

import random

from pyspark.sql import DataFrame

from tests.helpers import create_df

# Synthetic edge cases: no words, unusual whitespace, mixed scripts and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Ünïcödé ÀB straße joined too 日本語のテキスト。🙂 end",
    "nul\x00inside \x1f and\x85next ﻿mark",
]


def create_documents_df(spark, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` pairs, or from texts using their index as the ID."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_df(spark, pairs, "doc_id long, text string").repartition(partitions)


def generate_random_words(seed, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
