"""Fuzzy hashing with the binary Golay code, which maps nearby 23-bit words to a common index."""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

# Words within this Hamming distance share at least one index.
MAX_HAMMING_DISTANCE = 2

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b1100_0111_0101
_CHECK_BITS = WORD_BITS - INDEX_BITS
_RADIUS = 4
_MAX_NEARBY_CODEWORDS = 6


def _syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (_GENERATOR << shift)
    return words


def _errors_by_syndrome() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits: six distinct, or one repeated."""
    flips = (
        bits for n in range(_RADIUS + 1) for bits in combinations(range(WORD_BITS), n)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in flips], np.int32)
    syndromes = _syndromes(errors)
    counts = np.bincount(syndromes)[:, None]
    offsets = np.cumsum(counts, axis=0) - counts
    return errors[np.argsort(syndromes, kind="stable")][
        offsets + np.arange(_MAX_NEARBY_CODEWORDS) % counts
    ]


_ERRORS = _errors_by_syndrome()


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return one row per word with the indices of the codewords within Hamming distance 4.

    The code is perfect: every word is within distance 3 of exactly one codeword. Two words at
    distance 2 have a common neighbour, whose codeword is therefore within distance 4 of both.
    """
    return (words[:, None] ^ _ERRORS[_syndromes(words)]) >> _CHECK_BITS
