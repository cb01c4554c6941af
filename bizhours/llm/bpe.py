"""Byte-level BPE tokenization using tiktoken and a local rank file."""

import base64
import os
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.llm.arrays import lengths_to_offsets
from bizhours.llm.frames import add_columns, valid_utf8_text

# Pre-tokenization pattern used by the published 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A pre-token never crosses from non-whitespace into whitespace, or from a letter or digit into
# punctuation, and the pattern has no lookbehind. Splitting there leaves the pre-tokens unchanged.
_SAFE_BOUNDARY = regex.compile(r"\P{White_Space}(?=[ \t\r\n])|[\p{L}\p{N}](?=\p{P})")

MAX_RANK_FILE_BYTES = 32 << 20
_SEGMENT_CHARS = 1 << 15


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Load the token-to-rank mapping from a local file with one base64 token and rank per line."""
    if os.path.getsize(rank_file) > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{rank_file} is too large to be a vocabulary")
    with open(rank_file, "rb") as file:
        entries = filter(None, map(bytes.split, file))
        return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(
    docs: DataFrame, rank_file: str, segment_chars: int = _SEGMENT_CHARS
) -> DataFrame:
    """Add a `token_ids` column by encoding the full `text` with tiktoken, without special tokens.

    Texts longer than `segment_chars` are encoded in segments, split at boundaries that do not
    affect the result. Null and empty texts yield an empty array. Each row, including duplicates,
    is encoded independently, without a shuffle.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    return add_columns(
        docs,
        [valid_utf8_text()],
        "token_ids array<int>",
        lambda: _Encoder(ranks.value, segment_chars),
    )


def decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add a `decoded` column with the raw bytes of `token_ids`.

    The output is binary because a partial token sequence may end mid-character. A null array
    yields empty bytes, null ids are skipped, and an array with an unknown id yields null.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def make_decoder():
        return partial(_decode_batch, _build_encoding(ranks.value, SPLIT_PATTERN))

    token_ids = F.array_compact(F.coalesce("token_ids", F.array()))
    return add_columns(docs, [token_ids], "decoded binary", make_decoder)


def round_trip(
    docs: DataFrame, rank_file: str, segment_chars: int = _SEGMENT_CHARS
) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def make_batch_fn():
        encoder = _Encoder(ranks.value, segment_chars)

        def encode_and_decode(texts: pa.Array) -> list:
            encoded_columns = encoder(texts)
            return encoded_columns + _decode_batch(encoder.encoding, *encoded_columns)

        return encode_and_decode

    return add_columns(
        docs, [valid_utf8_text()], "token_ids array<int>, decoded binary", make_batch_fn
    )


def split_segments(text: str, segment_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every `segment_chars` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + segment_chars):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def _build_encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _decode_batch(encoding: tiktoken.Encoding, lists: pa.ListArray) -> list[list]:
    def try_decode(token_ids: np.ndarray) -> bytes | None:
        try:
            return encoding.decode_bytes(token_ids.tolist())
        except (KeyError, OverflowError):
            return None

    token_ids = lists.values.to_numpy()
    return [
        [
            try_decode(token_ids[start:end])
            for start, end in pairwise(lists.offsets.to_numpy())
        ]
    ]


class _Encoder:
    def __init__(self, ranks: dict[bytes, int], segment_chars: int):
        self._ranks = ranks
        self._segment_chars = segment_chars
        self.encoding = _build_encoding(ranks, SPLIT_PATTERN)

    def __call__(self, texts: pa.Array) -> list[pa.ListArray]:
        token_ids = [
            np.concatenate(list(self._parts(text))) for text in texts.to_pylist()
        ]
        offsets = lengths_to_offsets([len(row) for row in token_ids])
        return [
            pa.ListArray.from_arrays(offsets, np.concatenate(token_ids).view(np.int32))
        ]

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return _build_encoding(self._ranks, "(?s).+")

    def _parts(self, text: str) -> Iterator[np.ndarray]:
        for segment in split_segments(text, self._segment_chars):
            if len(segment) <= 2 * self._segment_chars:
                yield self.encoding.encode_to_numpy(segment)
            else:
                # Pre-tokenize here: a very long whitespace run would overflow tiktoken's regex stack.
                yield from map(
                    self._unsplit.encode_to_numpy, regex.findall(SPLIT_PATTERN, segment)
                )
