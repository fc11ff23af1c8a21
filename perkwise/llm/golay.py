"""Fuzzy hashing with the perfect (23, 12) Golay code, giving similar fingerprints a common key.

Every 23-bit word is within Hamming distance 3 of exactly one codeword. If two words differ in one
bit but decode differently, each is at distance 3 from its own codeword and 4 from the other's. A
word's keys are the index of its nearest codeword, alone and paired with each codeword at distance
4 (there are five or none), so words within distance 1 always share a key.

A fingerprint is split into three segments. If two fingerprints are within distance 4, then either
one segment is equal, or two consecutive segments each differ in one bit, which leaves half of the
second equal. Each segment therefore emits an exact key, plus each of its fuzzy keys combined with
each half of the next segment. Distance 5 uses thirds instead of halves. This yields about 35 keys
per fingerprint, and unrelated fingerprints collide about three times in a million.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11
INDEX_BITS = WORD_BITS - CHECK_BITS
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR = 0xC75
# Bit offset and width of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 5


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator polynomial, which is 0 for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (CHECK_BITS + shift) & 1) * (GENERATOR << shift)
    return words


def _error_patterns() -> np.ndarray:
    """Build the lookup table of error patterns by syndrome.

    Each row holds the pattern of weight at most 3, followed by the five patterns of weight 4. If
    there are none of weight 4, the first pattern is repeated.
    """
    patterns = np.array(
        [
            sum(1 << i for i in bits)
            for n in range(5)
            for bits in combinations(range(WORD_BITS), n)
        ]
    )
    patterns = patterns[np.argsort(syndromes(patterns), kind="stable")]
    is_weight_four = np.bitwise_count(patterns) == 4
    weight_four = patterns[is_weight_four].reshape(-1, 5)
    table = np.repeat(patterns[~is_weight_four, None], 6, axis=1)
    table[syndromes(weight_four[:, 0]), 1:] = weight_four
    return table


ERROR_PATTERNS = _error_patterns()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six indexes of codewords within Hamming distance 4 of each word, nearest first."""
    return (words[:, None] ^ ERROR_PATTERNS[syndromes(words)]) >> CHECK_BITS


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the blocking keys of signed 64-bit fingerprints and each key's fingerprint index."""
    segments = [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    num_parts = max(2, max_distance - 2)
    part_bits = -(-SEGMENTS[0][1] // num_parts)
    keys, fingerprint_ids = [], []
    for segment, next_segment in zip(segments, segments[1:] + segments[:1]):
        keys.append(segment)
        fingerprint_ids.append(np.arange(len(segment)))
        codewords = nearby_codewords(segment)
        rows, columns = np.nonzero(
            (codewords != codewords[:, :1]) | (np.arange(6) == 0)
        )
        nearest = codewords[rows, 0]
        neighbour = codewords[rows, columns]
        pairs = np.minimum(nearest, neighbour) << INDEX_BITS | np.maximum(
            nearest, neighbour
        )
        for part in range(num_parts):
            part_values = next_segment[rows] >> part * part_bits & (1 << part_bits) - 1
            keys.append(pairs << part_bits | part_values)
            fingerprint_ids.append(rows)
    namespaced_keys = [key * len(keys) + key_type for key_type, key in enumerate(keys)]
    return np.concatenate(namespaced_keys), np.concatenate(fingerprint_ids)
