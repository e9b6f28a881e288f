"""A run-length index of a repetitive text, and how far each of its positions is repeated elsewhere.

The index is the Burrows-Wheeler transform's runs: in the order of the text's suffixes, equal preceding bytes are
one run, and only the suffixes at run ends are sampled, each with the length it shares with its neighbour across the end.
Inside a run, a match goes on one byte further left, so the samples give the matching statistics of all
positions in one pass over the text.
"""

from __future__ import annotations

import numpy as np

from strata.llm.spans import words_at

SEPARATOR = 0xFF  # ends each string; no UTF-8 text has this byte


def _sorted(high: np.ndarray, low: np.ndarray, bits: int) -> np.ndarray:
    """The indices in order of (high, low), both below 2**bits."""
    own = len(high).bit_length()
    keys = high.astype(np.uint64) << np.uint64(bits) | low.astype(np.uint64)
    if 2 * bits + own > 64:
        return np.argsort(keys, kind="stable")
    keys = np.sort(keys << np.uint64(own) | np.arange(len(high), dtype=np.uint64))
    return (keys & np.uint64((1 << own) - 1)).astype(np.int64)


def suffix_order(data: np.ndarray, depth: int, shallow: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order of their first `depth` bytes at least, and a rank for each text position.

    The ranks are equal where suffixes share some number of bytes between half of `shallow` and `shallow`.
    """
    size = len(data)
    bits = (size + 1).bit_length()
    padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint64)
    start = sum(padded[i : size + i] << np.uint64(8 * (3 - i)) for i in range(4))
    order = _sorted(start, np.zeros_like(start), 0) if 32 + size.bit_length() <= 64 else np.argsort(start, kind="stable")
    at = np.arange(size)
    new = np.ones(size, bool)
    new[1:] = start[order[1:]] != start[order[:-1]]
    rank = np.zeros(size + depth * 2 + 8, np.int64)  # 0 beyond the end
    rank[order] = np.maximum.accumulate(np.where(new, at, 0)) + 1
    reach, early = 4, rank[:size].copy()
    tied = ~new
    tied[:-1] |= ~new[1:]
    open_ = order[tied]
    while reach < depth and len(open_):
        open_ = open_[_sorted(rank[open_], rank[open_ + reach], bits)]
        group, inner = rank[open_], rank[open_ + reach]
        first = np.ones(len(open_), bool)
        first[1:] = group[1:] != group[:-1]
        new = first.copy()
        new[1:] |= inner[1:] != inner[:-1]
        at = np.arange(len(open_))
        rank[open_] = group + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(first, at, 0))
        reach *= 2
        if reach <= shallow:
            early = rank[:size].copy()
        tied = ~new
        tied[:-1] |= ~new[1:]
        open_ = open_[tied]
    return _sorted(rank[:size], np.zeros(size, np.int64), bits), early


def shared_lengths(raw: bytes, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many bytes each pair of positions has in common; raw ends in seven bytes of padding."""
    at = words_at(raw)
    length = np.zeros(len(left), np.int64)
    going = np.arange(len(left))
    while len(going):
        a, b = left[going] + length[going], right[going] + length[going]
        inside = np.maximum(a, b) < len(at)
        going, a, b = going[inside], a[inside], b[inside]
        differ = at[a] ^ at[b]
        lowest = differ & (~differ + np.uint64(1))
        length[going] += np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) >> 3)
        going = going[differ == 0]
    return length


def matching_lengths(strings: list[bytes], least: int) -> np.ndarray:
    """For each byte of the strings, each followed by a separator: how far the text from there also occurs elsewhere.

    Lengths of `least` or more are exact up to the end of their string; smaller ones may be given as less.
    """
    raw = bytes([SEPARATOR]).join(strings) + bytes([SEPARATOR]) + bytes(7)
    data = np.frombuffer(raw, np.uint8)[:-7]
    order, early = suffix_order(data, max(map(len, strings)) + 1, least)
    before = data[order - 1]
    ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == SEPARATOR))
    left, right = order[ends], order[ends + 1]
    near = early[left] == early[right]
    left, right = left[near], right[near]
    length = shared_lengths(raw, left, right)
    reach = np.zeros(len(data), np.int64)
    reach[left] = left + length
    reach[right] = np.maximum(reach[right], right + length)
    return np.maximum.accumulate(reach) - np.arange(len(data))
