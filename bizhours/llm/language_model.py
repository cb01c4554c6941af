"""Score document likelihood with prediction by partial matching (PPM) or a unigram baseline.

The byte-context trie is stored as a table. Each byte path is packed into one integer with the most
recent byte least significant, so a bit mask drops the oldest byte of a context.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.llm.adaptive import adaptive_log_probabilities
from bizhours.llm.arrays import lengths_to_offsets, concat_ranges
from bizhours.llm.frames import add_columns, store, valid_utf8_text
from bizhours.llm.tallies import count_tokens, sum_over_tokens

# This byte never occurs in UTF-8. It pads the initial context and is the end-of-text symbol.
_BOUNDARY = b"\xff"
_MAX_ORDER = 6


@dataclass(frozen=True)
class PpmModel:
    """A PPM model with a count `n` per `token`, which packs `order` context bytes and the next byte.

    `counts` can be saved to a table and reloaded to score other corpora.
    """

    counts: DataFrame
    order: int

    @classmethod
    def train(cls, docs: DataFrame, order: int = 4) -> "PpmModel":
        """Count each byte and end-of-text symbol by context. Null texts are treated as empty."""
        _check_order(order)
        return cls(
            store(count_tokens(docs, partial(_context_paths, order), "long")), order
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `score` and `bits_per_byte` for each `document`.

        `score` is the log10 probability of the text's bytes and its end-of-text symbol.

        Each byte is predicted by the longest context it was observed in. Every longer context adds
        an escape penalty based on its number of distinct successors (method C), and those
        successors are excluded from shorter contexts. Unseen bytes share the remaining probability
        uniformly, so every text has a finite score, even with no training data.

        `document` holds the `doc_id`, which may be null. Null texts are scored as empty, and
        rows are deduplicated by id and text.
        """
        by_context = "OVER (PARTITION BY token >> 8)"
        log_prob = _log_probability_sql(
            "n", f"sum(n) {by_context}", f"count(*) {by_context}"
        )
        known_scores = store(
            self.counts.selectExpr("token", "n", f"{log_prob} AS score")
        )
        tokenize = partial(_context_paths, self.order)
        return sum_over_tokens(
            docs, tokenize, known_scores, self._log_probabilities
        ).selectExpr(
            "document", "score", "-score / log10(2) / n_tokens AS bits_per_byte"
        )

    def _log_probabilities(self, tokens: DataFrame) -> DataFrame:
        """Score the last byte of each path in `tokens` by summing its backoff terms at all depths."""
        backoff_terms = store(self._steps(tokens))
        scores = backoff_terms.filter("depth = 1").drop("depth")
        for depth in range(2, self.order + 1):
            # At most 256 paths share a suffix, so this join has no hot keys.
            suffix_scores = scores.selectExpr("token AS suffix", "score AS inherited")
            scores = (
                backoff_terms.filter(f"depth = {depth}")
                .withColumn("suffix", F.expr(_path_suffix_sql("token", depth)))
                .join(suffix_scores, "suffix")
                .selectExpr("token", "score + inherited AS score")
            )
        return scores

    def _steps(self, tokens: DataFrame) -> DataFrame:
        """Compute per-depth backoff terms: each path's score in the next shorter context on escape.

        Each term needs only the paths that differ in their oldest and newest bytes: at most 65,536.
        """
        paths = self.counts.selectExpr("token", "n AS own", "false AS wanted").union(
            tokens.selectExpr("token", "0L AS own", "true AS wanted")
        )
        trie = (
            paths.selectExpr("*", f"explode(sequence(1, {self.order})) AS depth")
            .groupBy(
                "depth", F.expr(_path_suffix_sql("token", "depth + 1")).alias("token")
            )
            .agg(F.sum("own").alias("own"), F.max("wanted").alias("wanted"))
            .selectExpr("*", "token >> 8 AS context", "token & 255 AS symbol")
            .withColumn("shorter", F.expr(_path_suffix_sql("context", "depth - 1")))
            .repartition("depth", "shorter")
        )
        partition_by = "PARTITION BY depth, shorter"
        context_stats = trie.selectExpr(
            "*",
            f"sum(own) OVER ({partition_by}, symbol) AS fallback",
            f"token = min(token) OVER ({partition_by}, symbol) AS leads",
        ).selectExpr(
            "*",
            f"sum(own) OVER ({partition_by}, context) AS total",
            f"count_if(own > 0) OVER ({partition_by}, context) AS kinds",
            f"sum(IF(own > 0, fallback, 0)) OVER ({partition_by}, context) AS excluded",
            f"sum(own) OVER ({partition_by}) AS shorter_total",
            f"count_if(leads AND fallback > 0) OVER ({partition_by}) AS shorter_kinds",
        )
        full_order_sql = _log_probability_sql("own", "total", "kinds")
        backoff_sql = _log_probability_sql(
            "fallback", "shorter_total - excluded", "shorter_kinds - kinds"
        )
        return context_stats.filter("wanted").selectExpr(
            "depth",
            "token",
            f"""IF(depth = {self.order}, {full_order_sql}, 0) + IF(own = 0, {backoff_sql}, 0)
                - IF(depth = 1 AND fallback = 0, log10(256 - shorter_kinds), 0) AS score""",
        )


def add_adaptive_scores(docs: DataFrame, order: int = 4) -> DataFrame:
    """Add `score` and `bits_per_byte` as in `PpmModel.score`, using an adaptive model per text.

    The trie starts empty for each text and is updated after each byte is coded, as in a
    compressor. A low `bits_per_byte` therefore indicates repetitive text, in any language.

    Null texts are scored as empty. Rows, including duplicates, are processed independently without
    training or a shuffle. A task needs about 260 bytes of memory per byte of its longest text.
    """
    _check_order(order)

    def score_texts(texts: pa.Array) -> list[np.ndarray]:
        paths = _context_paths(order, texts)
        lengths = np.diff(paths.offsets)
        log_probs = adaptive_log_probabilities(paths.values.to_numpy(), lengths, order)
        return [log_probs, -log_probs / math.log10(2) / lengths]

    return add_columns(
        docs,
        [valid_utf8_text()],
        "score double, bits_per_byte double",
        lambda: score_texts,
    )


def compute_unigram_scores(train_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Compute each document's log10 probability under a unigram model with add-one smoothing.

    Texts are split on ASCII whitespace, with A to Z lower-cased and an end-of-text token appended.
    Columns are `document` (as in `PpmModel.score`), `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens` and `base_score`.
    """
    counts = store(count_tokens(train_docs, _tokenize_with_eos, "string"))
    total_tokens, vocab_size = counts.selectExpr("nvl(sum(n), 0)", "count(*)").first()
    oov_score = -math.log10(total_tokens + vocab_size + 1)
    vocab = counts.selectExpr(
        "*", f"log10(n + 1) + {oov_score}D AS base_score", "1D AS n_known"
    )

    def lookup_scores(tokens: DataFrame) -> DataFrame:
        return tokens.join(vocab, "token", "left").fillna(
            {"base_score": oov_score, "n_known": 0}
        )

    doc_totals = sum_over_tokens(docs, _tokenize_with_eos, vocab, lookup_scores)
    n_known_sql = "bigint(n_known) AS n_known"
    train_tokens_sql = f"{total_tokens}L AS train_tokens"
    return doc_totals.selectExpr(
        "document", "n_tokens", n_known_sql, train_tokens_sql, "base_score"
    )


def _check_order(order: int) -> None:
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must lie from 1 to {_MAX_ORDER}, got {order}")


def _path_suffix_sql(path: str, n_bytes: int | str) -> str:
    return f"{path} & (shiftleft(1L, 8 * ({n_bytes})) - 1)"


def _log_probability_sql(count: str, total: str, n_distinct: str) -> str:
    """Build SQL for the log10 probability of a symbol, or of an escape if its count is 0.

    An empty context contributes 0.
    """
    return f"IF({n_distinct} = 0, 0, log10(IF({count} > 0, {count}, {n_distinct}) / ({total} + {n_distinct})))"


def _context_paths(order: int, texts: pa.Array) -> pa.ListArray:
    """Pack each byte and end-of-text symbol with its `order` preceding bytes into a path."""
    encoded = texts.cast(pa.binary()).to_pylist()
    data = (_BOUNDARY * 8).join([b"", *encoded, b""])
    n_symbols = np.array([len(text) + 1 for text in encoded])
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=(1,)) & (
        256 ** (order + 1) - 1
    )
    paths = windows[
        concat_ranges(lengths_to_offsets(n_symbols + 7)[:-1] + 1, n_symbols)
    ]
    return pa.ListArray.from_arrays(lengths_to_offsets(n_symbols), paths)


def _tokenize_with_eos(texts: pa.Array) -> pa.ListArray:
    """Split texts into lower-cased words and append `$END`, which cannot collide with any of them."""
    with_eos = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "$END", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(with_eos))
