"""Static range asymmetric numeral system (rANS) entropy coding with interleaved lanes.

Symbol ``i`` of a block belongs to lane ``i % num_lanes``. All lanes advance in lockstep and share
one stream of 32-bit words. A block stores the lane count, each lane's final 64-bit state, and the
word stream, so the frequency table is the only shared state needed to decode it.
"""

from __future__ import annotations

import numpy as np

_WORD_BITS = 32
_MIN_STATE = 1 << 31
_MAX_LANES = 2048
_SYMBOLS_PER_LANE = 512


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to sum to a power of two, keeping every nonzero count at least 1."""
    num_used = np.count_nonzero(counts)
    total = 1 << max(20, int(num_used).bit_length() + 4)
    probabilities = counts / max(counts.sum(), 1)
    frequencies = (probabilities * (total - num_used)).astype(np.int64) + (counts > 0)
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class Coder:
    """Encodes and decodes blocks of symbols with one table of normalised frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        self._bits = int(frequencies.sum()).bit_length() - 1
        symbols = np.arange(
            len(frequencies), dtype=np.min_scalar_type(len(frequencies))
        )
        self._symbol_at = np.repeat(symbols, frequencies)

    def encode(self, symbols: np.ndarray) -> bytes:
        num_lanes = min(len(symbols) // _SYMBOLS_PER_LANE + 1, _MAX_LANES)
        states = np.full(num_lanes, _MIN_STATE, "<u8")
        words = []
        for start in reversed(range(0, len(symbols), num_lanes)):
            symbol = symbols[start : start + num_lanes].astype(np.intp)
            state = states[: len(symbol)]
            frequency = self._frequency.take(symbol)
            if not frequency.all():
                raise ValueError("a symbol is missing from the frequency table")
            overflow_lanes = (state >= frequency << (63 - self._bits)).nonzero()[0]
            words.append(state[overflow_lanes].astype("<u4"))
            state[overflow_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << self._bits) + remainder + self._first_slot.take(symbol)
            )
        return b"".join([num_lanes.to_bytes(4, "little"), states, *reversed(words)])

    def decode(self, block: bytes | memoryview, count: int) -> np.ndarray:
        num_lanes = int.from_bytes(block[:4], "little")
        states = np.frombuffer(block, "<u8", num_lanes, offset=4).copy()
        words = np.frombuffer(block[4 + states.nbytes :], "<u4")
        symbols, words_read = np.empty(count, "<u4"), 0
        for start in range(0, count, num_lanes):
            state = states[: count - start]
            slot = state & (1 << self._bits) - 1
            symbol = symbols[start : start + num_lanes] = self._symbol_at.take(
                slot.view(np.int64)
            )
            state >>= self._bits
            state *= self._frequency.take(symbol)
            state += slot - self._first_slot.take(symbol)
            underflow_lanes = (state < _MIN_STATE).nonzero()[0]
            state[underflow_lanes] = (
                state[underflow_lanes] << _WORD_BITS
                | words[words_read : words_read + len(underflow_lanes)]
            )
            words_read += len(underflow_lanes)
        if words_read != len(words) or (states != _MIN_STATE).any():
            raise ValueError("the block was not encoded with this frequency table")
        return symbols
