"""Vectorized text processing within a Spark task: code points, tokenization and hashing.

Texts are never split or truncated. A task processes about `CHUNK_BYTES` of text at a time, or a
single longer text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2**17
# Python workers are reused across tasks and retain the memory allocated for their largest batches.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**21
# Odd, and therefore invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


def make_text_udf(
    kernel: Callable[[list[bytes]], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `kernel` to chunks of UTF-8 texts, treating null as empty.

    Also caps the session's Arrow batch size at `BATCH_BYTES`, unless a limit is already set.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in chunks(texts)])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()


def chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield the texts in order as UTF-8 bytes, in chunks of about `CHUNK_BYTES`."""
    encoded = texts.cast(pa.large_binary())
    end_offsets = np.cumsum(pc.binary_length(encoded).fill_null(0).to_numpy() + 1)
    boundaries = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
    for start, stop in pairwise([0, *boundaries, len(texts)]):
        yield [text or b"" for text in encoded[start:stop].to_pylist()]


class SymbolBatch(NamedTuple):
    """Flattened symbols of a batch of texts; text i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def where(self, mask: np.ndarray) -> SymbolBatch:
        """Filter the symbols by a boolean mask, preserving text boundaries."""
        indices = np.flatnonzero(mask)
        return SymbolBatch(self.values[indices], np.searchsorted(indices, self.offsets))


def decode_code_points(texts: list[bytes]) -> SymbolBatch:
    """Decode texts into code points, replacing invalid UTF-8 with U+FFFD."""
    decoded = [text.decode(errors="replace") for text in texts]
    values = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    return SymbolBatch(values, np.cumsum([0, *map(len, decoded)]))


def normalize_code_points(texts: list[bytes], categories: str) -> SymbolBatch:
    """Lowercase the code points in the given Unicode categories and map all others to 0.

    Each text is padded with a 0 at both ends so that words cannot cross text boundaries.
    """
    code_points, offsets = decode_code_points([b" %b " % text for text in texts])
    code_points = code_points.astype(np.intp)
    lookup_table = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lookup_table).tolist():
        in_categories = unicodedata.category(chr(code_point))[0] in categories
        lookup_table[code_point] = (
            ord(chr(code_point).lower()[0]) if in_categories else 0
        )
    return SymbolBatch(lookup_table[code_points], offsets)


class TokenizedTexts(NamedTuple):
    """A batch of texts tokenized into words: lowercased runs of letters, marks and digits.

    Word j is `symbols.values[starts[j]:ends[j]]`, and text i contains the words from `offsets[i]`
    up to `offsets[i + 1]`.
    """

    symbols: SymbolBatch
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> TokenizedTexts:
        """Tokenize UTF-8 texts into words."""
        symbols = normalize_code_points(texts, "LMN")
        boundaries = np.flatnonzero(np.diff(symbols.values != 0)) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(symbols, starts, ends, np.searchsorted(starts, symbols.offsets))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each `values[start:end]`."""
    powers = np.cumprod(np.full(len(values), HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(values), pow(HASH_BASE, -1, 2**64), np.uint64)
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(np.multiply(powers, values, out=powers), out=prefix_sums[1:])
    return splitmix64_mix(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that evenly mixes unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
