"""Words of many texts at once, as arrays."""

from __future__ import annotations

import numpy as np

from strata.llm.spans import RangeHasher


class WordLines:
    """Lines of words, each word separated by one space: where words lie, and hashes of word ranges.

    Each line needs a word; words hold no space and no line feed. `starts` and `ends` are the words' byte
    ranges in `raw`, `line` the number of each word's line, `line_start` each line's first word.
    """

    def __init__(self, lines: list[bytes]):
        self.raw = b"\n".join(lines) + b"\n" + bytes(7)
        self.buffer = np.frombuffer(self.raw, np.uint8)[:-7]
        self.ends = np.flatnonzero((self.buffer == 32) | (self.buffer == 10))
        self.starts = np.concatenate(([0], self.ends[:-1] + 1))
        last = self.buffer[self.ends] == 10
        self.line = np.cumsum(last) - last
        self.line_start = np.concatenate(([0], np.flatnonzero(last)[:-1] + 1))
        self.hasher = RangeHasher(self.buffer)

    def windows(self, length: int) -> np.ndarray:
        """The first word of each run of `length` words inside one line."""
        if len(self.line) < length:
            return np.empty(0, np.int64)
        return np.flatnonzero(self.line[: len(self.line) - length + 1] == self.line[length - 1 :])
