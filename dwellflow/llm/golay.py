"""Locality-sensitive hashing (LSH) of 64-bit fingerprints with the perfect Golay (23, 12) code.

A fingerprint is split into three segments of at most 23 bits. Each is within Hamming distance 3 of exactly one
codeword, and within distance 4 of either zero or five more. Two segments that differ in at most 2 bits share one of
these nearby codewords: the one their midpoint decodes to. If two fingerprints differ in ``d`` bits, at most ``d // 3``
segments can differ in more than 2. The remaining segments share codewords, whose indices are combined into a key.

See Berkovich and El-Qawasmeh, "Reversing the Error-Correction Scheme for a Fault-Tolerant Indexing" (2000).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np

WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
# The code's generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b1100_0111_0101
# The (bit offset, width) of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
NEARBY_CODEWORDS = 6
_TOLERATED_ERRORS = 2


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each 23-bit word modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (CHECK_BITS + shift) & 1) * (GENERATOR << shift)
    return words


def _build_error_patterns() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of Hamming weight up to 4, lowest weight first.

    If a syndrome has only one pattern, it is repeated to fill the row.
    """
    error_positions = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    by_syndrome: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for pattern, syndrome in zip(
        patterns.tolist(), compute_syndromes(patterns).tolist()
    ):
        by_syndrome[syndrome].append(pattern)
    return np.array(
        [row * (NEARBY_CODEWORDS // len(row)) for row in by_syndrome], np.int32
    )


_ERROR_PATTERNS = _build_error_patterns()


def nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of the codewords within Hamming distance 4 of each 23-bit word, nearest first."""
    return (words[:, None] ^ _ERROR_PATTERNS[compute_syndromes(words)]) >> CHECK_BITS


def compute_lsh_keys(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a row of LSH keys per fingerprint. Any two fingerprints within ``max_distance`` bits share a key."""
    indices = [
        nearby_codeword_indices(fingerprints >> offset & (1 << width) - 1)
        for offset, width in SEGMENTS
    ]
    # Store each index plus one, reserving zero for segments that the key omits.
    bit_fields = [
        (nearby + 1) << (INDEX_BITS + 1) * segment
        for segment, nearby in enumerate(indices)
    ]
    keys = [
        sum(bit_fields[segment][:, choice] for segment, choice in layout)
        for layout in _key_layouts(max_distance)
    ]
    return np.stack(keys, axis=1)


def _key_layouts(max_distance: int) -> Iterator[list[tuple[int, int]]]:
    """Yield the layout of each key as a list of (segment, nearby codeword choice) pairs.

    Two fingerprints collide at their midpoint, so the number of segments in which either needs a codeword other
    than its nearest is at most half their distance, rounded up.
    """
    n_matching_segments = len(SEGMENTS) - max_distance // (_TOLERATED_ERRORS + 1)
    for segments in combinations(range(len(SEGMENTS)), n_matching_segments):
        for choices in product(range(NEARBY_CODEWORDS), repeat=n_matching_segments):
            if np.count_nonzero(choices) <= (max_distance + 1) // 2:
                yield list(zip(segments, choices))
