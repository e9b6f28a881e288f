"""Quality rules on how much of a text repeats itself."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import byte_list, chunks
from strata.llm.spans import equal_groups, mix
from strata.llm.words import WordLines

CHUNK_BYTES = 2_000_000
MIN_WORDS = 50
MAX_REPEATED_WORDS = 0.5  # share of words inside repeated three-word runs
# Largest accepted share of characters in runs of so many words that occurred before in the text.
MAX_REPEATED_RUN = {5: 0.15, 7: 0.13, 10: 0.10}
MAX_REPEATED_LINE_CHARS = 0.20  # share of characters in lines that occurred before

_SYMBOLS = bytes(set(range(256)) - set(b"#*$%&|<>"))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "dup_line_chars", "n_repeat_words")
SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in (*_COUNTS, *(f"dup_chars_{n}" for n in MAX_REPEATED_RUN)))


def _covered(words: WordLines, length: int, with_first: bool) -> np.ndarray:
    """Flags of the words inside runs of `length` words that occur again in their line (or did before)."""
    first = words.windows(length)
    keys = words.hasher.hashes(words.starts[first], words.ends[first + length - 1])
    order, new = equal_groups(keys ^ mix(words.line[first].astype(np.uint64) + np.uint64(1)))
    repeated = ~new
    if with_first:
        repeated[:-1] |= ~new[1:]
    at = first[order[repeated]]
    edges = np.bincount(at, minlength=len(words.line) + 1) - np.bincount(at + length, minlength=len(words.line) + 1)
    return np.cumsum(edges[: len(words.line)]) > 0


def _line_counts(text: bytes) -> tuple[int, int, int]:
    """Lines with a word; those equal to an earlier line; the latter's characters."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    if len(lines) == len(seen := set(lines)):
        return len(lines), 0, 0
    again = [x for x in lines if x not in seen or seen.remove(x)]
    return len(lines), len(again), sum(len(x.decode()) for x in again)


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text", CHUNK_BYTES):
        texts = [t or b"" for t in byte_list(batch.column("text"))]
        found = np.zeros((len(_COUNTS) + len(MAX_REPEATED_RUN), len(texts)), np.int64)
        found[2] = [len(t.translate(None, _SYMBOLS)) for t in texts]
        found[3:6] = np.array([_line_counts(t) for t in texts]).T
        split = [t.split() for t in texts]
        full = np.flatnonzero([bool(w) for w in split])
        if len(full):
            words = WordLines([b" ".join(split[i]) for i in full])
            chars = np.concatenate(([0], np.cumsum((words.buffer & 0xC0) != 0x80)))
            chars = chars[words.ends] - chars[words.starts]
            count = lambda values: np.add.reduceat(values, words.line_start, dtype=np.int64)
            found[0, full] = np.bincount(words.line)
            found[1, full] = count(chars)
            found[6, full] = count(_covered(words, 3, with_first=True))
            for row, length in enumerate(MAX_REPEATED_RUN, len(_COUNTS)):
                found[row, full] = count(chars * _covered(words, length, with_first=False))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, found)], [x.split()[0] for x in SCHEMA.split(", ")]
        )


def repetition_rules(documents: DataFrame) -> DataFrame:
    """How much of each text repeats itself, and whether the text passes the rules.

    `documents` has doc_id (long) and text; other columns are ignored. Words are runs of anything but space,
    tab and line breaks. Returns a row for each input row: doc_id; counts of words, their characters,
    symbols, lines, lines equal to an earlier one with their characters, words in three-word runs that occur
    twice or more; for longer runs the characters in occurrences after the first; base_failed for texts that
    are short or mostly repeated; and kept, true if no rule fails. A null or empty text has no words: it fails.
    """
    counts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_measure, SCHEMA)
    accepted = F.col("dup_line_chars") <= MAX_REPEATED_LINE_CHARS * F.col("word_chars")
    for length, share in MAX_REPEATED_RUN.items():
        accepted &= F.col(f"dup_chars_{length}") <= share * F.col("word_chars")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_WORDS * F.col("n_words"))
    return counts.withColumn("base_failed", failed).withColumn("kept", ~failed & accepted)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The repetition counts and verdict of every document."""
    judged = repetition_rules(spark.read.parquet(f"{folder}/documents.parquet"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))
