"""Hashes of byte ranges, sliding minima and runs over numpy arrays."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(400).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers; equal values stay equal, others stay different."""
    values = values ^ (values >> np.uint64(31))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    return values


class RangeHasher:
    """64-bit hashes of any byte ranges of one buffer, from one pass of prefix sums."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, buffer: np.ndarray):
        size = len(buffer) + 1
        if len(RangeHasher._powers) < size:
            for name, factor in (("_powers", _MULTIPLIER), ("_inverses", _INVERSE)):
                table = np.full(size, factor, np.uint64)
                table[0] = 1
                setattr(RangeHasher, name, np.multiply.accumulate(table))
        self._sums = np.zeros(size, np.uint64)
        terms = _BYTE_VALUES[buffer]
        terms *= RangeHasher._powers[: size - 1]
        np.cumsum(terms, out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of buffer[start:end] for each pair; it doesn't depend on where the range lies."""
        found = self._sums[ends] - self._sums[starts]
        found *= RangeHasher._inverses[starts]
        return mix(found)

    def fixed(self, length: int) -> np.ndarray:
        """The hash of every range of `length` bytes, by start."""
        count = max(0, len(self._sums) - length)
        found = self._sums[length:] - self._sums[:count]
        found *= RangeHasher._inverses[:count]
        return mix(found)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring values, by first index; in log2(width) passes."""
    if len(values) < width:
        return values[:0]
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    if reach < width:
        values = np.minimum(values[: len(values) - (width - reach)], values[width - reach :])
    return values


def runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run; breaks[i] says that element i starts a new run."""
    first = np.flatnonzero(breaks)
    return first, np.append(first[1:], len(breaks))[: len(first)] - 1


def equal_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices ordered so that equal 64-bit keys are neighbours, each group by index; and a flag at each group's start."""
    bits = np.uint64(max(1, int(len(keys)).bit_length()))
    packed = np.sort((keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64))
    order = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    starts = np.ones(len(keys), bool)
    ordered = keys[order]
    starts[1:] = ordered[1:] != ordered[:-1]
    if (starts[1:] != (packed[1:] >> bits != packed[:-1] >> bits)).any():  # keys that differ in their last bits only
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        starts[1:] = ordered[1:] != ordered[:-1]
    return order, starts


def words_at(raw: bytes) -> np.ndarray:
    """The eight bytes from each position as a little-endian number; raw must end in seven bytes of padding."""
    return np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))


def same_bytes(raw: bytes, left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> bool:
    """Whether raw[left:left+length] equals raw[right:right+length] for every pair; raw as for words_at."""
    at = words_at(raw)
    while len(lengths):
        unused = np.uint64(8) * (np.uint64(8) - np.minimum(lengths, 8).astype(np.uint64))
        if ((at[left] ^ at[right]) << unused).any():
            return False
        more = lengths > 8
        left, right, lengths = left[more] + 8, right[more] + 8, lengths[more] - 8
    return True
