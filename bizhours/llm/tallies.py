"""Corpus-level token counts and per-document sums of token values.

Both scale to any vocabulary size. A tokenizer maps an Arrow array of texts to lists of tokens.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.llm.arrays import lengths_to_row_indices
from bizhours.llm.frames import map_batches, slice_batches, store, valid_utf8_text
from bizhours.operators.skew import salted_join

Tokenizer = Callable[[pa.Array], pa.ListArray]

MAX_BROADCAST_TOKENS = 500_000
_MAX_BROADCAST_TOKEN_BYTES = 32
_TOKENS_IN_MEMORY = 1_000_000


def count_tokens(docs: DataFrame, tokenize: Tokenizer, token_type: str) -> DataFrame:
    """Return each `token` with its corpus count `n`, pre-aggregating within each task."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("token", use_threads=False)
        return grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    def count_partition(batches):
        buffer = []
        for batch in slice_batches(batches):
            counts = tokenize(batch["text"]).flatten().value_counts()
            buffer.append(pa.table(counts.flatten(), names=["token", "n"]))
            if sum(map(len, buffer)) > _TOKENS_IN_MEMORY:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) > _TOKENS_IN_MEMORY // 2:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_counts = map_batches(
        docs.select(valid_utf8_text()), count_partition, f"token {token_type}, n long"
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("n"))


def sum_over_tokens(
    docs: DataFrame,
    tokenize: Tokenizer,
    vocabulary: DataFrame,
    add_token_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return `n_tokens` and token value sums per distinct `document` (`doc_id` and text hash).

    `vocabulary` has one row per known `token` with its frequency `n` and the value columns to sum.
    The most frequent tokens are broadcast and summed map-side. Only the remaining tokens, including
    out-of-vocabulary ones, are shuffled for a join; `add_token_values` adds the same value columns
    to those tokens.
    """
    value_cols = vocabulary.drop("token", "n").columns
    frequent_tokens = (
        _select_frequent_tokens(vocabulary).select("token", *value_cols).toArrow()
    )
    broadcast_tokens = docs.sparkSession.sparkContext.broadcast(frequent_tokens)

    def sum_frequent_tokens(batches):
        index = pd.Index(broadcast_tokens.value["token"].to_numpy())
        values = [
            np.append(broadcast_tokens.value[name].to_numpy(), 0.0)
            for name in value_cols
        ]
        for batch in slice_batches(batches):
            token_lists = tokenize(batch["text"])
            tokens = token_lists.flatten().dictionary_encode()
            lengths = np.diff(token_lists.offsets)
            codes, row_indices = tokens.indices.to_numpy().astype(
                np.int64
            ), lengths_to_row_indices(lengths)
            lookup_indices = index.get_indexer(
                tokens.dictionary.to_numpy(zero_copy_only=False)
            )
            sums = [
                np.bincount(row_indices, column[lookup_indices][codes], len(batch))
                for column in values
            ]
            rare_positions = np.flatnonzero((lookup_indices < 0)[codes])
            rare_token_lists = pa.ListArray.from_arrays(
                np.searchsorted(rare_positions, token_lists.offsets),
                tokens.dictionary.take(codes[rare_positions]),
            )
            columns = [
                batch["document"],
                lengths.astype(np.int64),
                rare_token_lists,
                *sums,
            ]
            yield pa.record_batch(
                columns, names=["document", "n_tokens", "rare", *value_cols]
            )

    schema = [
        "document struct<doc_id: long, hash: long not null>",
        "n_tokens long",
        f"rare array<{vocabulary.schema['token'].dataType.simpleString()}>",
        *(f"{name} double" for name in value_cols),
    ]
    texts = docs.select("doc_id", valid_utf8_text()).selectExpr(
        "struct(bigint(doc_id) AS doc_id, xxhash64(text) AS hash) AS document", "text"
    )
    frequent_sums = map_batches(texts, sum_frequent_tokens, ", ".join(schema))
    partial_sums = store(frequent_sums.dropDuplicates(["document"]))
    rare_tokens = partial_sums.select("document", F.explode("rare").alias("token"))
    rare_sums = (
        salted_join(
            rare_tokens,
            store(add_token_values(rare_tokens.select("token").distinct())),
            ["token"],
        )
        .groupBy("document")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in value_cols))
    )
    return partial_sums.join(rare_sums, "document", "left").selectExpr(
        "document",
        "n_tokens",
        *(f"{name} + nvl(rare_{name}, 0) AS {name}" for name in value_cols),
    )


def _select_frequent_tokens(vocabulary: DataFrame) -> DataFrame:
    """Select at most `MAX_BROADCAST_TOKENS` short tokens, using a log-scale frequency cutoff."""
    short_tokens = vocabulary.where(
        F.octet_length(F.col("token").cast("string")) <= _MAX_BROADCAST_TOKEN_BYTES
    )
    binned_tokens = short_tokens.withColumn("level", F.expr("int(4 * log2(n + 1))"))
    remaining_capacity = MAX_BROADCAST_TOKENS
    for level, num_tokens in sorted(
        binned_tokens.groupBy("level").count().collect(), reverse=True
    ):
        remaining_capacity -= num_tokens
        if remaining_capacity < 0:
            return binned_tokens.where(F.col("level") > level)
    return binned_tokens
