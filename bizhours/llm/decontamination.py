"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.llm.arrays import coverage_mask, lengths_to_row_indices
from bizhours.llm.frames import (
    add_columns,
    filter_by_annotation,
    store,
    valid_utf8_text,
)
from bizhours.llm.words import ALPHANUMERIC_TABLE, SPANS_TYPE, Words, to_phrase_key
from bizhours.scratch import release

_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, hit_spans {SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 3_000_000,
) -> DataFrame:
    """Annotate each document with its n-gram matches against `benchmark`, keyed by `item_id`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    Each of an item's `fields`, such as its question and answer, is split into sliding windows of
    `window` words; a shorter field is used whole. The added columns are `n_words`, `n_hit` (words
    covered by any match), `item_ids` (sorted, as strings), and `hit_spans` (match locations in the
    original text).

    All windows go into one automaton and each text is scanned once, without a shuffle. If the
    windows exceed `automaton_bytes`, they are split into batches of about that size, each with its
    own automaton and scan. This gives the same result and keeps at most two scratch copies of the
    corpus.

    Null texts and fields have no words. An item with a null id still matches but is not listed.
    Duplicate items count once, and duplicate documents are each annotated.
    """
    annotated = docs.withColumns(
        {
            "item_ids": F.array().cast("array<string>"),
            "hit_spans": F.array().cast(SPANS_TYPE),
        }
    )
    window_batches = _iter_window_batches(benchmark, fields, window, automaton_bytes)
    annotated = _scan_documents(annotated, next(window_batches))
    stale_checkpoints = []
    for windows in window_batches:
        checkpoint = store(annotated)
        release(*stale_checkpoints)
        annotated = _scan_documents(checkpoint, windows)
        stale_checkpoints = [checkpoint]
    return annotated


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_contamination` finds no match."""
    annotate = partial(find_contamination, benchmark=benchmark, **options)
    return filter_by_annotation(docs, annotate, F.col("n_hit") == 0)


def _iter_window_batches(
    benchmark: DataFrame, fields: Sequence[str], window: int, max_bytes: int
) -> Iterator[dict[str, set]]:
    """Yield mappings from word window to item ids, in batches of up to about `max_bytes`."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields))
    )
    windows, batch_bytes = defaultdict(set), 0
    for item_id, text in items.toLocalIterator():
        words = (text or "").encode().translate(ALPHANUMERIC_TABLE).split()
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            if batch_bytes >= max_bytes:
                yield windows
                windows, batch_bytes = defaultdict(set), 0
            phrase = to_phrase_key(words[start : start + window])
            windows[phrase].add(item_id)
            batch_bytes += len(phrase)
    yield windows


def _scan_documents(docs: DataFrame, windows: dict[str, set]) -> DataFrame:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for phrase_id, phrase in enumerate(windows):
        automaton.add_word(phrase, phrase_id)
    automaton.make_automaton()
    sizes = np.array([phrase.count(" ") - 1 for phrase in windows], np.int64)
    items = [ids - {None} for ids in windows.values()]
    broadcast = docs.sparkSession.sparkContext.broadcast((automaton, sizes, items))
    inputs = [valid_utf8_text(), "item_ids", "hit_spans"]
    return add_columns(
        docs, inputs, _CONTAMINATION_SCHEMA, lambda: partial(_scan, *broadcast.value)
    )


def _scan(
    automaton, sizes, items, texts: pa.Array, known_ids: pa.Array, known_spans: pa.Array
):
    """Scan `texts` with the automaton and merge its matches with those from earlier scans."""
    words = Words(texts, ALPHANUMERIC_TABLE)
    starts, phrase_ids = words.matches(automaton, sizes)
    item_ids = [set(ids) for ids in known_ids.to_pylist()]
    for text_idx, phrase_id in zip(words.owners[starts], phrase_ids):
        item_ids[text_idx] |= items[phrase_id]

    known_starts, known_sizes = (
        field.to_numpy() for field in known_spans.flatten().flatten()[:2]
    )
    known_starts = (
        known_starts
        + words.bounds[lengths_to_row_indices(np.diff(known_spans.offsets))]
    )
    is_hit = coverage_mask(
        len(words),
        np.append(starts, known_starts),
        np.append(sizes[phrase_ids], known_sizes),
    )
    return (
        words.counts,
        words.count(is_hit),
        list(map(sorted, item_ids)),
        words.spans(is_hit),
    )
