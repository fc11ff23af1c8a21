"""Detect license texts and notices in documents and report each match's coverage and span.

Templates are stored in an inverted index of winnowed fingerprints (Schleimer et al., 2003). Each
document is winnowed in the same way, and a template is a candidate wherever enough fingerprint
hits fall near one diagonal. A banded word-level local alignment around that diagonal then gives
the coverage and span. The index is broadcast to avoid a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline_outer, octet_length

from perkwise.llm.texts import TokenizedTexts, make_text_udf

# Winnowing hashes k-grams of 2**3 letters and selects the minimum in each window of 2**3 hashes, so
# any 15-letter substring common to a document and a template yields a shared fingerprint.
DOUBLINGS = 3
# Minimum fraction of a template's fingerprints that a candidate must have within the band.
CANDIDATE_SHARE = 0.3
# Maximum distance, in words, between an alignment and its diagonal.
ALIGNMENT_BAND = 16
MATCH_SCORE, EDIT_PENALTY = 2, 1
# Notices of up to this many words must match in full, since one word can change their meaning.
NOTICE_WORDS = 12
MAX_TEMPLATE_BYTES = 2**23
MATCH_FIELDS = (
    "license: string, coverage: double, matched_words: int, start: int, end: int"
)


class Alignment(NamedTuple):
    """A local alignment's score, matched word count, and first and last document word indexes."""

    score: int
    matched: int
    first: int
    last: int


def scan_licenses(
    docs: DataFrame, templates: DataFrame, min_coverage: float = 0.8
) -> DataFrame:
    """Return one row per license match. Unmatched documents get one row with only `doc_id` set.

    The columns are `doc_id`, `license`, `coverage` (the fraction of template words matched),
    `matched_words`, and the zero-based code point span from `start` to `end` (exclusive). Matching
    ignores case, punctuation and line breaks. Among overlapping matches, the highest-scoring one is
    kept, with ties broken by license name. Null texts have no matches; other columns are ignored.

    Args:
        templates: `license` and `text` columns, with at most `MAX_TEMPLATE_BYTES` of text in total.
            Rows with a null or with fewer than 15 alphanumeric characters never match.
    """
    deduped = templates.select("license", "text").dropna().distinct()
    if (
        deduped.select(F.sum(octet_length("text"))).first()[0] or 0
    ) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"The templates take over {MAX_TEMPLATE_BYTES} bytes; scan them in parts."
        )
    index = TemplateIndex.of(sorted(deduped.collect()), min_coverage)
    matches = make_text_udf(index.scan, f"array<struct<{MATCH_FIELDS}>>")("text")
    return docs.select("doc_id", matches.alias("found")).select(
        "doc_id", inline_outer("found")
    )


@dataclass(frozen=True)
class TemplateIndex:
    """Tokenized templates and an inverted index from fingerprints to template positions.

    Attributes:
        postings: (template index, word position) rows. The postings for `fingerprints[i]` lie
            between `offsets[i]` and `offsets[i + 1]`.
        needed_hits: minimum fingerprint hits for each template to be a candidate.
        needed_words: minimum matched words for each template to be reported.
    """

    licenses: list[str]
    words: list[list[bytes]]
    fingerprints: pd.Index
    offsets: np.ndarray
    postings: np.ndarray
    needed_hits: np.ndarray
    needed_words: np.ndarray

    @classmethod
    def of(cls, templates: list[tuple[str, str]], min_coverage: float) -> TemplateIndex:
        """Build an index from (license, text) pairs."""
        words = TokenizedTexts.of([text.encode() for _, text in templates])
        hashes, template_ids, positions = winnow(words)
        order = np.argsort(hashes, kind="stable")
        fingerprints, posting_starts = np.unique(hashes[order], return_index=True)
        sizes = np.diff(words.offsets)
        min_words = np.maximum(
            np.ceil(min_coverage * sizes), np.minimum(sizes, NOTICE_WORDS)
        )
        min_hit_ratios = np.where(
            min_words == sizes, 1, min(CANDIDATE_SHARE, min_coverage / 2)
        )
        return cls(
            [name for name, _ in templates],
            [
                _get_word_bytes(words, start, end)
                for start, end in pairwise(words.offsets)
            ],
            pd.Index(fingerprints),
            np.append(posting_starts, len(order)),
            np.column_stack([template_ids, positions])[order],
            np.ceil(
                min_hit_ratios * np.bincount(template_ids, minlength=len(templates))
            ),
            min_words,
        )

    def scan(self, texts: list[bytes]) -> pa.Array:
        """Return the license matches for each text, ordered by position."""
        words = TokenizedTexts.of(texts)
        by_text: list[list[tuple[Alignment, int]]] = [[] for _ in texts]
        for text_id, template_id, diagonals in self._candidates(words):
            alignments = self._alignments(words, text_id, template_id, diagonals)
            by_text[text_id] += [(alignment, template_id) for alignment in alignments]
        matches = [
            [self._match(words, *best) for best in _select_non_overlapping(group)]
            for group in by_text
        ]
        int_fields = dict.fromkeys(["matched_words", "start", "end"], pa.int32())
        fields = {"license": pa.string(), "coverage": pa.float64(), **int_fields}
        return pa.array(matches, pa.list_(pa.struct(fields)))

    def _candidates(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (text index, template index, sorted hit diagonals) for pairs with enough hits."""
        hashes, hash_text_ids, positions = winnow(words, among=self.fingerprints)
        entries = self.fingerprints.get_indexer(hashes)
        counts = self.offsets[entries + 1] - self.offsets[entries]
        hits = np.repeat(np.arange(len(entries)), counts)
        posting_idx = (
            np.arange(len(hits)) + (self.offsets[entries + 1] - np.cumsum(counts))[hits]
        )
        template_ids, template_positions = self.postings[posting_idx].T
        pairs = hash_text_ids[hits] * len(self.licenses) + template_ids
        diagonals = positions[hits] - template_positions
        order = np.lexsort([diagonals, pairs])
        pairs, starts, sizes = np.unique(
            pairs[order], return_index=True, return_counts=True
        )
        text_ids, template_ids = np.divmod(pairs, max(len(self.licenses), 1))
        for i in np.flatnonzero(sizes >= self.needed_hits[template_ids]):
            yield text_ids[i], template_ids[i], diagonals[
                order[starts[i] : starts[i] + sizes[i]]
            ]

    def _alignments(
        self,
        words: TokenizedTexts,
        text_id: int,
        template_id: int,
        diagonals: np.ndarray,
    ) -> Iterator[Alignment]:
        """Align around diagonals by descending hit count, skipping bands already searched."""
        template = self.words[template_id]
        band = min(ALIGNMENT_BAND, math.ceil(len(template) / 4))
        seeds, hit_counts = np.unique(diagonals, return_counts=True)
        band_hits = np.diff(
            np.searchsorted(diagonals, [seeds - band, seeds + band + 1]), axis=0
        )[0]
        pending = band_hits >= self.needed_hits[template_id]
        start, end = words.offsets[text_id : text_id + 2].tolist()
        for seed in np.argsort(-hit_counts, kind="stable"):
            if pending[seed]:
                centre = int(seeds[seed])
                pending[
                    slice(*np.searchsorted(seeds, [centre - band, centre + band + 1]))
                ] = False
                low = start + centre - band
                high = start + centre + len(template) + band
                doc_words = _get_word_bytes(words, max(low, start), min(high, end))
                window = [None] * (start - low) + doc_words + [None] * (high - end)
                alignment = align(template, window, band)
                if alignment.matched >= self.needed_words[template_id]:
                    yield alignment._replace(
                        first=low + alignment.first, last=low + alignment.last
                    )

    def _match(
        self, words: TokenizedTexts, alignment: Alignment, template_id: int
    ) -> tuple:
        start = words.starts[alignment.first]
        end = words.ends[alignment.last]
        offset = (
            words.symbols.offsets[np.searchsorted(words.symbols.offsets, start) - 1] + 1
        )
        coverage = alignment.matched / len(self.words[template_id])
        return (
            self.licenses[template_id],
            coverage,
            alignment.matched,
            start - offset,
            end - offset,
        )


def winnow(
    words: TokenizedTexts, among: pd.Index | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's winnowed fingerprints, their text indexes and starting word positions."""
    letters, offsets = words.symbols.where(words.symbols.values != 0)
    hashes = letters * np.uint32(0x9E3779B1)
    for step in 1 << np.arange(DOUBLINGS):
        hashes = (hashes[:-step] ^ hashes[:-step] >> 15) * np.uint32(
            0x85EBCA6B
        ) + hashes[step:]
    # Pack the position into the low 32 bits so that ties resolve to the leftmost hash.
    minima = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    for step in 1 << np.arange(DOUBLINGS):
        minima = np.minimum(minima[:-step], minima[step:])
    cross_text = (offsets[1:, None] - np.arange(1, 2 * 2**DOUBLINGS - 1)).ravel()
    minima = np.delete(
        minima, cross_text[(cross_text >= 0) & (cross_text < len(minima))]
    )
    selected = minima[np.append(True, minima[1:] != minima[:-1])[: len(minima)]]
    if among is not None:
        selected = selected[among.get_indexer(selected >> 32) >= 0]
    positions = (selected & 0xFFFFFFFF).astype(np.intp)
    text_ids = np.searchsorted(offsets, positions, side="right") - 1
    word_idx = np.searchsorted(
        np.cumsum(words.ends - words.starts), positions, side="right"
    )
    return selected >> 32, text_ids, word_idx - words.offsets[text_ids]


def align(template: list[bytes], window: list[bytes | None], band: int) -> Alignment:
    """Return the best banded local alignment of `template` against `window`.

    `template[i]` is compared only with `window[i : i + 2 * band + 1]`.
    """
    empty = best = Alignment(0, 0, 0, 0)
    row = [empty] * (2 * band + 2)
    for i, word in enumerate(template):
        for j in range(2 * band + 1):
            score, matched, first, last = max(row[j - 1], row[j], row[j + 1])
            candidate = Alignment(score - EDIT_PENALTY, matched, first, last)
            if window[i + j] == word:
                score, matched, first, _ = row[j]
                first = first if score else i + j
                extended = Alignment(score + MATCH_SCORE, matched + 1, first, i + j)
                candidate = max(candidate, extended)
                best = max(best, extended)
            row[j] = candidate if candidate.score > 0 else empty
    return best


def _get_word_bytes(words: TokenizedTexts, start: int, end: int) -> list[bytes]:
    spans = zip(words.starts[start:end].tolist(), words.ends[start:end].tolist())
    return [words.symbols.values[a:b].tobytes() for a, b in spans]


def _select_non_overlapping(
    matches: list[tuple[Alignment, int]],
) -> list[tuple[Alignment, int]]:
    """Greedily select non-overlapping alignments by score and return them ordered by position."""
    selected, covered = [], set()
    for alignment, template_id in sorted(
        matches, key=lambda pair: (-pair[0].score, pair[1])
    ):
        if covered.isdisjoint(span := range(alignment.first, alignment.last + 1)):
            covered.update(span)
            selected.append((alignment, template_id))
    return sorted(selected, key=lambda pair: pair[0].first)
