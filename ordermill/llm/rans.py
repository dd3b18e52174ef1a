"""Static range asymmetric numeral system (rANS) coding (Duda, 2013), interleaved per Giesen (2014).

Symbol i belongs to lane i mod n. Each lane has a 64-bit state, and all lanes share one stream of
32-bit words, so each vectorised NumPy step codes one symbol per lane.
"""

from functools import cached_property

import numpy as np

_WORD_BITS = np.uint64(32)
_STATE_LOWER_BOUND = np.uint64(2**31)
_MIN_SCALE_BITS = 20

# Each lane stores an 8-byte final state, so scale the lane count with the input to amortise it.
_SYMBOLS_PER_LANE = 512
_MAX_LANES = 4096


class FrequencyTable:
    """Symbol frequencies that sum to a power of two."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.scale_bits = np.uint64(int(self.frequencies.sum()).bit_length() - 1)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalise counts, giving every observed symbol a non-zero frequency so it is encodable."""
        total = 2 ** max(_MIN_SCALE_BITS, len(counts).bit_length() + 4)
        is_present = counts > 0
        remaining_slots = total - is_present.sum()
        frequencies = is_present + (
            counts / max(1, counts.sum()) * remaining_slots
        ).astype(np.int64)
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def symbol_of_slot(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))


def encode(symbols: np.ndarray, table: FrequencyTable) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``symbols`` and return the final lane states and word stream that ``decode`` needs."""
    n_lanes = min(_MAX_LANES, 1 + len(symbols) // _SYMBOLS_PER_LANE)
    states = np.full(n_lanes, _STATE_LOWER_BOUND)
    renorm_shift = np.uint64(63) - table.scale_bits
    words = [np.empty(0, np.uint32)]
    for offset in reversed(range(0, len(symbols), n_lanes)):
        lane_symbols = symbols[offset : offset + n_lanes].astype(np.intp)
        state = states[: len(lane_symbols)]
        frequency = table.frequencies.take(lane_symbols)
        if not frequency.all():
            raise ValueError("a symbol is missing from the frequency table")
        renorm_lanes = np.flatnonzero(state >> renorm_shift >= frequency)
        words.append(state[renorm_lanes].astype(np.uint32))
        state[renorm_lanes] >>= _WORD_BITS
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (
            (quotient << table.scale_bits) + remainder + table.starts.take(lane_symbols)
        )
    return states, np.concatenate(words[::-1])


def decode(
    states: np.ndarray, words: np.ndarray, count: int, table: FrequencyTable
) -> np.ndarray:
    """Decode ``count`` symbols from the states and words returned by ``encode``."""
    states = states.astype(np.uint64)
    symbols = np.empty(count, np.uint32)
    words_read = 0
    slot_mask = (np.uint64(1) << table.scale_bits) - np.uint64(1)
    for offset in range(0, count, len(states)):
        state = states[: count - offset]
        slot = state & slot_mask
        lane_symbols = table.symbol_of_slot.take(slot.view(np.int64)).astype(np.intp)
        symbols[offset : offset + len(lane_symbols)] = lane_symbols
        state >>= table.scale_bits
        state *= table.frequencies.take(lane_symbols)
        state += slot - table.starts.take(lane_symbols)
        renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
        state[renorm_lanes] = (
            state[renorm_lanes] << _WORD_BITS
            | words[words_read : words_read + len(renorm_lanes)]
        )
        words_read += len(renorm_lanes)
    if words_read != len(words) or (states != _STATE_LOWER_BOUND).any():
        raise ValueError("the coded words do not fit the frequency table")
    return symbols
