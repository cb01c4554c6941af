"""Vectorized word tokenization and hashing for a batch of texts."""

import string

import numpy as np
import pyarrow as pa
import xxhash

from bizhours.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    lengths_to_row_indices,
    concat_ranges,
)

SPANS_TYPE = "array<struct<first_word: long, n_words: long, start: long, end: long>>"

_SPACE = ord(" ")
_LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32


def _make_separator_table(separators: str) -> bytes:
    return bytes.maketrans(separators.encode(), b" " * len(separators))


# Byte translation tables that map each word separator to a space. `lower` only affects A to Z.
WHITESPACE_TABLE = _make_separator_table(string.whitespace)
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_TABLE = _make_separator_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
).lower()


def to_phrase_key(words: list[bytes]) -> str:
    """Build the automaton key that matches exactly these whole words in `Words.matches`."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


class Words:
    """A batch of non-null texts, tokenized with one of the translation tables above.

    Words are indexed consecutively across the batch. `starts` and `lengths` are in bytes; the
    words of text `i` have indices from `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, translation_table: bytes):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self._data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        self._bytes = np.frombuffer(self._data, np.uint8)
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        boundaries = np.flatnonzero(np.diff(self._bytes != _SPACE)) + 1
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = lengths_to_row_indices(self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def prefixes(self, num_bytes: int) -> np.ndarray:
        """Return the first `num_bytes` bytes (at most eight) of each word as an integer."""
        return self._read(self.starts, np.minimum(self.lengths, num_bytes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = mix64(mix64(self.lengths) ^ self.prefixes(8))
        long_words = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = self.lengths[long_words] - offset
            block = self._read(
                self.starts[long_words] + offset, np.minimum(remaining_bytes, 8)
            )
            hashes[long_words] = mix64(hashes[long_words] ^ block)
            long_words = long_words[remaining_bytes > 8]
        for index, start, length in zip(
            long_words, self.starts[long_words], self.lengths[long_words]
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(self._data[start : start + length])
        return hashes

    def window_starts(self, size: int) -> np.ndarray:
        """Return the first word index of every window of `size` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def matches(
        self, automaton, phrase_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan all texts once and return the first word index and phrase ID of every match.

        The automaton maps `to_phrase_key` keys to phrase IDs, and `phrase_lengths` gives the word
        count of each phrase.
        """
        is_word_byte = self._bytes != _SPACE
        single_spaced = (
            self._bytes[1:][is_word_byte[1:] | is_word_byte[:-1]]
            .tobytes()
            .decode("latin-1")
        )
        raw_matches = automaton.iter(f" {single_spaced}") if len(automaton) else ()
        ends, phrase_ids = np.fromiter(raw_matches, np.dtype((np.int64, 2))).T
        last = np.searchsorted(np.cumsum(self.lengths + 1), ends)
        first = last - phrase_lengths[phrase_ids] + 1
        within_text = first >= self.bounds[self.owners[last]]
        return first[within_text], phrase_ids[within_text]

    def offsets(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to start and end code point offsets in their original texts."""
        continuations = np.flatnonzero(self._bytes >> 6 == 0b10)
        text_starts = self._text_starts[self.owners[first]]
        byte_offsets = np.stack(
            [text_starts, self.starts[first], self.starts[last] + self.lengths[last]]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuations, byte_offsets
        )
        return starts - text_starts, ends - text_starts

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's maximal runs of selected words as `SPANS_TYPE`. Ends are exclusive."""
        continues_span = mask[1:] & mask[:-1] & (self.owners[1:] == self.owners[:-1])
        is_start, is_end = mask.copy(), mask.copy()
        is_start[1:] &= ~continues_span
        is_end[:-1] &= ~continues_span
        first = np.flatnonzero(is_start)
        last = np.flatnonzero(is_end)
        fields = pa.StructArray.from_arrays(
            [
                first - self.bounds[self.owners[first]],
                last - first + 1,
                *self.offsets(first, last),
            ],
            ["first_word", "n_words", "start", "end"],
        )
        return pa.ListArray.from_arrays(np.searchsorted(first, self.bounds), fields)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.bincount(self.owners[mask], minlength=len(self.counts))

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return uint64_view[starts] & _LEADING_BYTE_MASKS[lengths]


def window_hashes(
    hashes: np.ndarray, size: int, multiplier: np.uint64 = GOLDEN_GAMMA
) -> np.ndarray:
    """Hash every window of `size` word hashes. Each odd multiplier gives a different hash."""
    num_windows = max(len(hashes) - size + 1, 0)
    acc = np.zeros(num_windows, np.uint64)
    for offset in range(size):
        acc *= multiplier
        acc += hashes[offset : offset + num_windows]
    return mix64(acc)
