"""Deduplicate repeated passages across a corpus using sharded Aho-Corasick automata.

1. Hash-partition the fingerprints of all word windows into buckets to find an earlier occurrence
   of each duplicate.
2. Extract only the duplicated passages from their source documents.
3. For each shard of documents, build an automaton of its candidate passages and scan its texts.
   Words are removed only on an exact match, so a fingerprint collision alone never removes
   anything.

Automaton size scales with the shard rather than the corpus, and each text is scanned by one shard.
"""

import math
import re
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    coverage_mask,
    mix64,
    run_starts,
)
from bizhours.llm.frames import (
    SLICE_BYTES,
    add_columns,
    filter_by_id,
    map_batches,
    slice_batches,
    store,
    valid_utf8_text,
)
from bizhours.llm.words import (
    WHITESPACE_TABLE,
    SPANS_TYPE,
    Words,
    to_phrase_key,
    window_hashes,
)
from bizhours.operators.skew import salted_join

# Field types of a window record: fingerprint, document ID and start position.
_WINDOW_DTYPES = (np.dtype("<u8"), np.dtype("<i8"), np.dtype("<i4"))
_WINDOW_FIELD_OFFSETS = lengths_to_offsets([dtype.itemsize for dtype in _WINDOW_DTYPES])
_PREFILTER_BITS = 22
_WINDOWS_PER_BLOCK = 64
_RESULT_SCHEMA = (
    f"kept_text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}"
)


def remove_repeats(
    docs: DataFrame, window: int = 20, bucket_bytes: int = 6 << 20
) -> DataFrame:
    """Add `kept_text`, the text without any word covered by a window that also occurs earlier.

    Words are split on ASCII whitespace and compared without normalization. A window is `window`
    consecutive words of one text, and windows are ordered by `doc_id`, then by start position.
    Duplicates are detected on the original input, so a window's first occurrence never counts as
    one. Also adds `n_words`, `n_removed` and `removed_spans`. Each task compares the windows of
    about `bucket_bytes` of text at a time.

    Null text is treated as empty. Rows with a null `doc_id` are excluded from deduplication: they
    keep their text and do not affect other rows. Windows in rows that share a `doc_id` are ordered
    by start position only, so duplicate rows do not erase each other. All input rows are returned.
    """
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text()).filter(
        "doc_id IS NOT NULL"
    )
    repeated_blocks = store(_find_repeated_blocks(texts, window, bucket_bytes))
    source_blocks = store(
        repeated_blocks.groupBy(F.col("origin").alias("doc_id")).agg(
            F.collect_set("block").alias("blocks")
        )
    )
    source_docs = filter_by_id(texts, source_blocks, "semi").join(
        source_blocks, "doc_id"
    )
    passage_schema = "origin long, block long, passage binary"
    passages = store(
        map_batches(source_docs, partial(_extract_passages, window), passage_schema)
    )
    candidates = (
        salted_join(repeated_blocks, passages, ["origin", "block"])
        .groupBy(F.col("doc_id").alias("n_words"))
        .agg(
            F.expr(
                "collect_list(struct(origin, block, passage, masks)) AS removed_spans"
            )
        )
    )
    # The two temporary columns reuse output column names to avoid collisions with input columns.
    joined = docs.drop(*candidates.columns).join(
        candidates, F.expr("doc_id = n_words"), "left"
    )
    inputs = [valid_utf8_text(), F.col("doc_id").cast("long"), "removed_spans"]
    return add_columns(
        joined, inputs, _RESULT_SCHEMA, lambda: partial(_scan_shard, window)
    )


def _find_repeated_blocks(
    texts: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Find the blocks of windows that each `doc_id` repeats from an `origin` document.

    Each bitmask in `masks` marks the windows of the block that repeat at the same relative offset.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    fingerprint_fn = partial(
        _compute_fingerprints, window, math.ceil(total_bytes / bucket_bytes)
    )
    # Sort so that a retried task produces the same slices and the same bucket assignments.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return (
        map_batches(sorted_texts, fingerprint_fn, "bucket long, windows binary")
        .groupBy("bucket")
        .applyInArrow(
            _find_repeats_in_bucket, "doc_id long, origin long, start int, shift int"
        )
        .groupBy(
            "doc_id",
            "origin",
            "shift",
            F.expr(f"start DIV {_WINDOWS_PER_BLOCK} AS block"),
        )
        .agg(F.expr(f"bit_or(shiftleft(1L, start % {_WINDOWS_PER_BLOCK})) AS mask"))
        .groupBy("doc_id", "origin", "block")
        .agg(F.collect_set("mask").alias("masks"))
    )


def _compute_fingerprints(
    window: int, buckets: int, batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size=2 * SLICE_BYTES):
        words = Words(batch["text"], WHITESPACE_TABLE)
        doc_ids = batch["doc_id"].to_numpy()
        first_words = words.window_starts(window)
        hashes = words.hashes()
        if not len(first_words):
            continue
        row_indices = words.owners[first_words]
        starts = first_words - words.bounds[row_indices]
        windows = (
            window_hashes(hashes, window)[first_words],
            doc_ids[row_indices],
            starts,
        )
        # Bucket on an independent hash so that collisions do not grow with corpus size.
        bucket_keys = window_hashes(hashes, window, GOLDEN_GAMMA + 2)[first_words]

        # To avoid skew, only a window's earliest occurrence in the slice goes to its usual bucket.
        # Its duplicates go to a bucket salted per slice, along with a copy of that occurrence.
        duplicates, earliest = _find_duplicate_windows(*windows)
        replicated = np.unique(earliest)
        salt = mix64(doc_ids[:1])
        bucket_keys[duplicates] = bucket_keys[earliest] ^ salt
        bucket_keys = (
            np.append(bucket_keys, bucket_keys[replicated] ^ salt) >> 32
        ) * buckets >> 32
        yield _pack_windows(
            [np.append(field, field[replicated]) for field in windows],
            bucket_keys.view(np.int64),
        )


def _pack_windows(windows: list[np.ndarray], buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize windows into one row per bucket, using byte planes for better compression."""
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    planes = np.empty((_WINDOW_FIELD_OFFSETS[-1], len(order)), np.uint8)
    for field, dtype, field_planes in zip(
        windows, _WINDOW_DTYPES, np.split(planes, _WINDOW_FIELD_OFFSETS[1:])
    ):
        field_planes[:] = (
            field.astype(dtype, copy=False)[order]
            .view(np.uint8)
            .reshape(len(order), -1)
            .T
        )
    starts = run_starts(buckets[order])
    payloads = [
        chunk.copy().tobytes() for chunk in np.split(planes, starts[1:], axis=1)
    ]
    return pa.record_batch({"bucket": buckets[order[starts]], "windows": payloads})


def _unpack_windows(payloads: list[bytes]) -> list[np.ndarray]:
    planes = np.hstack(
        [
            np.frombuffer(p, np.uint8).reshape(_WINDOW_FIELD_OFFSETS[-1], -1)
            for p in payloads
        ]
    )
    fields = zip(np.split(planes, _WINDOW_FIELD_OFFSETS[1:]), _WINDOW_DTYPES)
    return [field_planes.T.copy().view(dtype).ravel() for field_planes, dtype in fields]


def _find_duplicate_windows(
    fingerprints: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each duplicate and of the earliest window with the same fingerprint."""
    # `sort` is much faster than `argsort`, so use it to filter out most unique windows first.
    values = np.sort(fingerprints)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[values[1:][values[1:] == values[:-1]] >> 64 - _PREFILTER_BITS] = True
    order = np.flatnonzero(prefilter[fingerprints >> 64 - _PREFILTER_BITS])
    order = order[np.argsort(fingerprints[order])]
    group_starts = run_starts(fingerprints[order])

    def group_min(keys: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.minimum.reduceat(keys, group_starts),
            np.diff(group_starts, append=len(keys)),
        )

    sort_keys = starts[order].astype(np.int64) << 32 | order
    sort_keys[doc_ids[order] > group_min(doc_ids[order])] = np.iinfo(np.int64).max
    earliest = group_min(sort_keys) & 0xFFFFFFFF
    return order[order != earliest], earliest[order != earliest]


def _find_repeats_in_bucket(bucket: pa.Table) -> pa.Table:
    fingerprints, doc_ids, starts = _unpack_windows(bucket["windows"].to_pylist())
    duplicates, earliest = _find_duplicate_windows(fingerprints, doc_ids, starts)
    repeats = {
        "doc_id": doc_ids[duplicates],
        "origin": doc_ids[earliest],
        "start": starts[earliest],
        "shift": starts[duplicates] - starts[earliest],
    }
    is_different_position = (repeats["doc_id"] != repeats["origin"]) | (
        repeats["shift"] != 0
    )
    return pa.table(repeats).filter(is_different_position)


def _extract_passages(window: int, batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows = []
        for row in batch.to_pylist():
            words = row["text"].encode().split()
            for block in row["blocks"]:
                start = block * _WINDOWS_PER_BLOCK
                passage = b" ".join(
                    words[start : start + _WINDOWS_PER_BLOCK + window - 1]
                )
                rows.append(
                    {"origin": row["doc_id"], "block": block, "passage": passage}
                )
        yield pa.RecordBatch.from_pylist(rows)


def _scan_shard(window: int, texts: pa.Array, doc_ids: pa.Array, suspects: pa.Array):
    words = Words(texts, WHITESPACE_TABLE)
    doc_ids = doc_ids.to_pylist()
    phrases = [
        (row_index, *phrase)
        for row_index, blocks in enumerate(suspects.to_pylist())
        for block in blocks or ()
        for phrase in _extract_phrases(window, **block)
    ]
    removal_mask, unmatched = _locate_phrases(words, doc_ids, phrases)
    if unmatched:
        # Duplicate IDs or a fingerprint collision merged non-adjacent windows, so retry each one.
        single_windows = [
            (row_index, origin, start + offset, phrase[offset : offset + window])
            for row_index, origin, start, phrase in unmatched
            for offset in range(len(phrase) - window + 1)
        ]
        removal_mask |= _locate_phrases(words, doc_ids, single_windows)[0]
    spans = words.spans(removal_mask)
    deduplicated_texts = list(map(_remove_spans, texts.to_pylist(), spans.to_pylist()))
    return deduplicated_texts, words.counts, words.count(removal_mask), spans


def _extract_phrases(
    window: int, origin: int, block: int, passage: bytes, masks: list[int]
):
    """Yield the origin, start position and words of each run of consecutive windows in `masks`."""
    words = passage.split()
    for mask in masks:
        for run in re.finditer("1+", f"{mask % 2**_WINDOWS_PER_BLOCK:b}"[::-1]):
            phrase = words[run.start() : run.end() + window - 1]
            if len(phrase) >= window:
                yield origin, block * _WINDOWS_PER_BLOCK + run.start(), phrase


def _locate_phrases(
    words: Words, doc_ids: list, phrases: list[tuple]
) -> tuple[np.ndarray, list[tuple]]:
    """Return a word mask of the matches after each phrase's origin, and the unmatched phrases."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    origins, phrase_lengths, phrase_ids = [], [], []
    for _, origin, start, phrase in phrases:
        key = to_phrase_key(phrase)
        phrase_id = automaton.get(key, len(phrase_lengths))
        if phrase_id == len(phrase_lengths):
            automaton.add_word(key, phrase_id)
            origins.append((origin, start))
            phrase_lengths.append(len(phrase))
        origins[phrase_id] = min(origins[phrase_id], (origin, start))
        phrase_ids.append(phrase_id)
    automaton.make_automaton()

    phrase_lengths = np.array(phrase_lengths, np.int64)
    first_words, matched_ids = words.matches(automaton, phrase_lengths)
    row_indices = words.owners[first_words]
    occurrences = zip(
        row_indices.tolist(),
        (first_words - words.bounds[row_indices]).tolist(),
        matched_ids.tolist(),
    )
    is_repeat = np.array(
        [
            doc_ids[row] is not None and origins[i] < (doc_ids[row], pos)
            for row, pos, i in occurrences
        ],
        bool,
    )
    seen = set(zip(row_indices.tolist(), matched_ids.tolist()))
    unmatched = [
        entry
        for entry, phrase_id in zip(phrases, phrase_ids)
        if (entry[0], phrase_id) not in seen
    ]
    return (
        coverage_mask(
            len(words), first_words[is_repeat], phrase_lengths[matched_ids[is_repeat]]
        ),
        unmatched,
    )


def _remove_spans(text: str, spans: list[dict]) -> str:
    boundaries = [
        0,
        *(span[key] for span in spans for key in ("start", "end")),
        len(text),
    ]
    return "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
