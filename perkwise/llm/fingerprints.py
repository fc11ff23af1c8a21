"""Document fingerprinting with locally consistent parsing (Mehlhorn, Sundar and Uhrig, 1997).

Each text is split into phrases of a few symbols and each phrase is hashed. The hashes are parsed
recursively until a single root hash remains. Phrase boundaries are chosen by deterministic coin
tossing (Cole and Vishkin, 1986) and depend only on a few neighbouring symbols. A substring is
therefore parsed identically at any position, except for a few boundary phrases on each level.

A fingerprint consists of the root hash, for exact matching, and a bottom-k sketch of all phrase
hashes, for similarity estimation. None of the transformations in this module requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    inline,
    sort_array,
    split,
)

from perkwise.llm.texts import HASH_BASE, decode_code_points, hash_spans, make_text_udf

# Four rounds reduce 64-bit hashes to labels from 0 to 5 while keeping adjacent labels distinct.
COIN_TOSS_ROUNDS = 4
SKETCH_SIZE = 64
# Unrelated texts share many short phrases. Phrases under `TELLING_LENGTH` code points only fill
# unused sketch slots, and those under `LEAST_LENGTH` are excluded.
TELLING_LENGTH, LEAST_LENGTH = 10, 4
EMPTY_ROOT = 0


class Phrases(NamedTuple):
    """Phrase hashes for a batch of texts, with their spans in the concatenated code points."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return only `doc_id` and the text's `fingerprint` for each row of `docs`."""
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def fingerprint(text: Column | str) -> Column:
    """Return the root hash and sketch as dash-separated hex. Null is treated as empty text."""
    return make_text_udf(_compute_fingerprints, "string")(text)


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrases from their fingerprints.

    Returns 1 for equal fingerprints, including those of empty texts, and null if either is null.
    """
    sketches = [F.slice(split(value, "-"), 2, SKETCH_SIZE) for value in (left, right)]
    bottom_k = F.slice(sort_array(array_union(*sketches)), 1, SKETCH_SIZE)
    shared = array_intersect(bottom_k, array_intersect(*sketches))
    return array_size(shared) / array_size(bottom_k)


def phrase_signatures(docs: DataFrame, min_length: int = TELLING_LENGTH) -> DataFrame:
    """Return one row per phrase of at least `min_length` code points.

    The output columns are `doc_id`, `level`, `name` (the phrase hash), `start` and `end`. Equal
    hashes indicate equal substrings, so grouping by `name` finds passages shared across documents.
    Null and empty texts produce no rows.
    """
    fields = ["level", "name", "start", "end"]

    def extract_phrases(texts: list[bytes]) -> pa.Array:
        code_points, offsets = decode_code_points(texts)
        level_rows = [np.empty((4, 0), np.int64)]
        for level, (hashes, starts, ends) in enumerate(
            parse_phrases(code_points, offsets), 1
        ):
            columns = np.stack(
                [np.full(len(hashes), level), hashes.view(np.int64), starts, ends]
            )
            level_rows.append(columns[:, ends - starts >= min_length])
        rows = np.hstack(level_rows)
        rows = rows[:, np.argsort(rows[2], kind="stable")]
        row_offsets = np.searchsorted(rows[2], offsets)
        rows[2:] -= np.repeat(offsets[:-1], np.diff(row_offsets))
        return pa.ListArray.from_arrays(
            row_offsets, pa.StructArray.from_arrays(list(rows), fields)
        )

    schema = f"array<struct<{', '.join(f'{field}: bigint' for field in fields)}>>"
    parsed = docs.select(
        "doc_id", make_text_udf(extract_phrases, schema)("text").alias("phrases")
    )
    return parsed.select("doc_id", inline("phrases"))


def parse_phrases(code_points: np.ndarray, offsets: np.ndarray) -> Iterator[Phrases]:
    """Yield a batch's phrases level by level, dropping each text once its root is reached."""
    hashes = code_points.astype(np.uint64) + 1
    starts = np.arange(len(code_points))
    ends = starts + 1
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[offsets[offsets < len(code_points)]] = True
    while len(hashes):
        # Coin tossing requires distinct neighbours, so collapse each run into a single symbol.
        runs = np.flatnonzero(is_text_start | (hashes != np.roll(hashes, 1)))
        run_ends = np.append(runs[1:], len(hashes))
        symbols = hashes[runs] + (run_ends - runs - 1).view(np.uint64) * np.uint64(
            HASH_BASE >> 1
        )
        splits = np.flatnonzero(_is_phrase_start(symbols, is_text_start[runs]))
        split_ends = np.append(splits[1:], len(runs))
        first_idx = runs[splits]
        last_idx = run_ends[split_ends - 1] - 1
        level = Phrases(
            hash_spans(symbols, splits, split_ends), starts[first_idx], ends[last_idx]
        )
        yield level
        is_text_start = is_text_start[first_idx]
        if (is_root := is_text_start & np.roll(is_text_start, -1)).any():
            level, is_text_start = (
                Phrases(*(x[~is_root] for x in level)),
                is_text_start[~is_root],
            )
        hashes, starts, ends = level


def _is_phrase_start(symbols: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Flag text starts and local label maxima, avoiding single-symbol phrases at either end."""
    labels = symbols
    text_starts = np.flatnonzero(is_text_start)
    for _ in range(COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & (~diff_bits + 1)
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    is_peak = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    return is_text_start | is_peak & ~np.roll(is_text_start, 1) & ~np.roll(
        is_text_start, -1
    )


def _compute_fingerprints(texts: list[bytes]) -> pa.Array:
    code_points, offsets = decode_code_points(texts)
    lengths = np.diff(offsets)
    roots = np.full(len(texts), EMPTY_ROOT, np.uint64)
    entries = []
    for hashes, starts, ends in parse_phrases(code_points, offsets):
        phrase_offsets = np.searchsorted(starts, offsets)
        is_root = np.diff(phrase_offsets) == 1
        roots[is_root] = hashes[phrase_offsets[:-1][is_root]]
        text_ids = np.repeat(np.arange(len(texts)), np.diff(phrase_offsets))
        valid = np.flatnonzero(ends - starts >= LEAST_LENGTH)
        entries.append(
            _sketch_entries(text_ids[valid], hashes[valid], (ends - starts)[valid])
        )
    entries.append(_sketch_entries(np.arange(len(texts)), roots, lengths))

    ranked = np.sort(np.concatenate(entries))
    ranked = ranked[np.diff(ranked, prepend=-1) != 0]
    bounds = pairwise(np.searchsorted(ranked, np.arange(len(texts) + 1) << 32).tolist())
    values = ranked.astype(">u4")
    sketches = (
        values[start : min(end, start + SKETCH_SIZE)].tobytes() for start, end in bounds
    )
    encoded = [
        f"{root:016x}-{x.hex('-', 4)}" for root, x in zip(roots.tolist(), sketches)
    ]
    return pa.array(encoded, pa.string())


def _sketch_entries(
    text_ids: np.ndarray, hashes: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack sort keys that order by text, then long phrases first, then the top 31 hash bits."""
    return (
        text_ids << 32
        | (lengths < TELLING_LENGTH) * 2**31
        | (hashes >> 33).view(np.int64)
    )
