"""Detect license texts and notices in documents using patience alignment against templates."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from bizhours.llm.frames import add_columns, valid_utf8_text
from bizhours.llm.license_texts import TEMPLATES, Template
from bizhours.llm.patience import align
from bizhours.llm.words import ALPHANUMERIC_TABLE, Words


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add a `licenses` column of spans that match at least `min_coverage` of a template's words.

    Each match has a `license`, a `coverage`, and `start` and exclusive `end` offsets in code points.
    Matching ignores case, punctuation and line breaks, and tolerates word substitutions, deletions,
    and insertions of up to about a third of the template's length. Overlaps are resolved by the
    highest score (aligned minus missing words), then the shortest span, then template order.

    A match only shows that the text is present, not that the license applies: negated mentions
    match too. Matches are sorted by start offset. Null and empty texts have no matches. Rows,
    including duplicates, are processed independently without a shuffle.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError(
            f"the coverage must be above 0 and at most 1, got {min_coverage}"
        )
    schema = "licenses array<struct<license: string, coverage: double, start: long, end: long>>"
    return add_columns(
        docs, [valid_utf8_text()], schema, lambda: _Scanner(templates, min_coverage)
    )


class _EncodedTemplate(NamedTuple):
    """A template encoded as word ids. A match must align at least `needed` words."""

    license: str
    words: list[int]
    required: list[int]
    needed: int


class _Match(NamedTuple):
    wording: _EncodedTemplate
    aligned: int
    first: int
    last: int

    def precedence(self) -> tuple[int, int]:
        missing = len(self.wording.words) - self.aligned
        return missing - self.aligned, self.last - self.first


class _Scanner:
    def __init__(self, templates: Sequence[Template], min_coverage: float):
        texts = [
            text
            for template in templates
            for text in (template.text, template.required)
        ]
        words = Words(pa.array(texts, pa.string()), ALPHANUMERIC_TABLE)
        word_ids, hashes = pd.factorize(words.hashes())
        encoded_texts = [
            part.tolist() for part in np.split(word_ids, words.bounds[1:-1])
        ]
        self._vocabulary = pd.Index(hashes)
        self._wordings = [
            _EncodedTemplate(
                template.license,
                ids,
                required,
                math.ceil(round(min_coverage * len(ids), 6)),
            )
            for template, ids, required in zip(
                templates, encoded_texts[::2], encoded_texts[1::2]
            )
            if ids
        ]

    def __call__(self, texts: pa.Array) -> list[list]:
        words = Words(texts, ALPHANUMERIC_TABLE)
        word_ids = self._vocabulary.get_indexer(words.hashes())
        counts = np.zeros((len(texts), len(self._vocabulary)), np.int32)
        np.add.at(counts, (words.owners[word_ids >= 0], word_ids[word_ids >= 0]), 1)

        # Prefilter on bag-of-words overlap, which is an upper bound on the alignment length.
        matches = []
        for template in self._wordings:
            unique_ids, template_counts = np.unique(template.words, return_counts=True)
            is_candidate = (
                np.minimum(counts[:, unique_ids], template_counts).sum(axis=1)
                >= template.needed
            )
            for row in np.flatnonzero(
                is_candidate & counts[:, template.required].all(axis=1)
            ):
                matches += _find_matches(
                    template, word_ids, *words.bounds[row : row + 2], counts[row]
                )

        best_matches = _drop_overlaps(matches, len(words))
        first_words, last_words = (
            np.array([(m.first, m.last) for m in best_matches], np.int64)
            .reshape(-1, 2)
            .T
        )
        matches_by_row = [[] for _ in range(len(texts))]
        for match, start, end in zip(
            best_matches, *words.offsets(first_words, last_words)
        ):
            coverage = match.aligned / len(match.wording.words)
            matches_by_row[words.owners[match.first]].append(
                (match.wording.license, coverage, start, end)
            )
        return [matches_by_row]


def _find_matches(
    template: _EncodedTemplate,
    word_ids: np.ndarray,
    doc_start: int,
    doc_end: int,
    counts: np.ndarray,
) -> Iterator[_Match]:
    """Yield matches by aligning the template with candidate windows in `word_ids[doc_start:doc_end]`."""
    template_ids = np.array(template.words)
    # Seed on the rarest words. A match contains every required word and, if it may omit k
    # template words, at least one of any k + 1 of them.
    if template.required:
        seeds = np.flatnonzero(template_ids == min(template.required, key=counts.item))
    else:
        seeds = np.argsort(counts[template_ids], kind="stable")[
            : len(template_ids) - template.needed + 1
        ]
    starts = [
        doc_start
        + np.flatnonzero(word_ids[doc_start:doc_end] == template_ids[seed])
        - seed
        for seed in seeds
    ]

    padding = len(template_ids) // 3 + 2
    prev_start = -math.inf
    template_counts = np.bincount(template_ids + 1, minlength=len(counts) + 1)
    for start in np.unique(np.concatenate(starts)):
        if start - prev_start <= padding // 4:
            continue
        prev_start = start
        window_start = max(start - padding, doc_start)
        window = word_ids[
            window_start : min(start + len(template_ids) + padding, doc_end)
        ]
        if (
            np.minimum(
                np.bincount(window + 1, minlength=len(template_counts)), template_counts
            ).sum()
            < template.needed
        ):
            continue
        pairs = align(window.tolist(), template.words)
        aligned_words = (template.words[position] for _, position in pairs)
        if len(pairs) >= template.needed and all(
            word in aligned_words for word in template.required
        ):
            yield _Match(
                template,
                len(pairs),
                window_start + pairs[0][0],
                window_start + pairs[-1][0],
            )


def _drop_overlaps(matches: list[_Match], num_words: int) -> list[_Match]:
    covered, selected = np.zeros(num_words, bool), []
    for match in sorted(matches, key=_Match.precedence):
        if not covered[match.first : match.last + 1].any():
            covered[match.first : match.last + 1] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)
