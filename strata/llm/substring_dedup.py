"""Removal of word windows that an earlier document already has.

Every window of `window` consecutive words belongs to its minimiser: the three-word run with the
smallest hash inside it. Consecutive windows with one minimiser travel as one packed string to the
minimiser's bucket, so equal windows of any documents meet there, and sorting finds them. Within a task,
a window that several documents share is sent for the one with the smallest id only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import byte_list, chunks
from strata.llm.spans import equal_groups, mix, runs, same_bytes, sliding_minimum
from strata.llm.words import WordLines

GRAM = 3  # words of a minimiser
CHUNK_BYTES = 3_000_000  # text handled at once; bounds a task's memory
BUCKETS_PER_PARTITION = 16


class _Windows(WordLines):
    """The windows of `window` words inside each line."""

    def __init__(self, lines: list[bytes], window: int):
        super().__init__(lines)
        self.window = window
        self.first = self.windows(window)

    def repeated(self, owners: np.ndarray) -> np.ndarray:
        """For each window, whether a line of a smaller owner has the same words."""
        starts, ends = self.starts[self.first], self.ends[self.first + self.window - 1]
        order, new = equal_groups(self.hasher.hashes(starts, ends))
        again = order[~new]
        before = order[np.flatnonzero(~new) - 1]
        lengths = (ends - starts)[again]
        if (lengths != (ends - starts)[before]).any() or not same_bytes(self.raw, starts[again], starts[before], lengths):
            labels: dict[bytes, int] = {}  # two different windows share a hash: group by the words themselves
            texts = (self.raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True))
            order, new = equal_groups(np.array([labels.setdefault(x, len(labels)) for x in texts], np.uint64))
        of = owners[self.line[self.first]][order]
        least = np.minimum.reduceat(of, np.flatnonzero(new)) if len(of) else of
        found = np.empty(len(of), bool)
        found[order] = of > least[np.cumsum(new) - 1]
        return found

    def joined(self, windows: np.ndarray, keys: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First and last word-window of each run of consecutive windows (with equal keys)."""
        breaks = np.ones(len(windows), bool)
        breaks[1:] = windows[1:] != windows[:-1] + 1
        if keys is not None:
            breaks[1:] |= keys[1:] != keys[:-1]
        first, last = runs(breaks)
        return windows[first], windows[last]


def _planes(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones, and so on: mostly zeros, which compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    """The numbers that `_planes` wrote."""
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _pack(window: int, buckets: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=6).compress
        for batch in chunks(batches, "text", CHUNK_BYTES):
            ids, texts = batch.column("doc_id").to_numpy(zero_copy_only=False), byte_list(batch.column("text"))
            words = [(i, w) for i, t in zip(ids.tolist(), texts, strict=True) if len(w := (t or b"").split()) >= window]
            if not words:
                continue
            owners = np.array([i for i, _ in words], np.int64)
            found = _Windows([b" ".join(w) for _, w in words], window)
            repeated = found.repeated(owners)
            known_first, known_last = found.joined(found.first[repeated])
            line = found.line[known_first]
            offset = found.line_start[line]
            known = np.stack([owners[line], known_first - offset, known_last + window - offset])

            least = sliding_minimum(found.hasher.hashes(found.starts[: 1 - GRAM], found.ends[GRAM - 1 :]), window - GRAM + 1)
            asked = found.first[~repeated]
            first, last = found.joined(asked, least[asked])
            bucket = (mix(least[first]) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            first, last, bucket = first[order], last[order], bucket[order]
            line = found.line[first]
            raw, of, at = found.raw, owners[line], (first - found.line_start[line]).astype(np.int32)
            pieces = [raw[a:b] for a, b in zip(found.starts[first].tolist(), found.ends[last + window - 1].tolist(), strict=True)]
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1)).tolist()
            rows = [
                (int(bucket[a]), b - a, squeeze(_planes(np.diff(of[a:b], prepend=0)) + _planes(at[a:b]) + b"\n".join(pieces[a:b])))
                for a, b in zip(cuts, [*cuts[1:], len(bucket)], strict=True)
            ]
            if known.size:  # already decided here; the bucket passes it on
                rows.append((int(owners[0] % buckets), 0, squeeze(known.tobytes())))
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.binary())],
                ["bucket", "pieces", "packed"],
            )

    return pack


def _match(window: int):
    def match(table: pa.Table) -> pa.Table:
        owners, at, lines, known = [], [], [], [np.empty((3, 0), np.int64)]
        for pieces, packed in zip(table["pieces"].to_pylist(), table["packed"].to_pylist(), strict=True):
            data = zstandard.decompress(packed)
            if pieces:
                owners.append(np.cumsum(_numbers(data[: 8 * pieces], np.int64)))
                at.append(_numbers(data[8 * pieces : 12 * pieces], np.int32))
                lines.append(data[12 * pieces :])
            else:
                known.append(np.frombuffer(data, np.int64).reshape(3, -1))
        if lines:
            of, offset = np.concatenate(owners), np.concatenate(at)
            found = _Windows(lines, window)
            first, last = found.joined(found.first[found.repeated(of)])
            line = found.line[first]
            offset = offset[line] - found.line_start[line]
            known.append(np.stack([of[line], first + offset, last + window + offset]))
        spans = np.concatenate(known, axis=1)
        return pa.table({"doc_id": spans[0], "first": spans[1], "past": spans[2]})

    return match


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text", CHUNK_BYTES):
        kept, sizes, removed = [], [], []
        for text, first, past in zip(
            byte_list(batch.column("text")), batch.column("first").to_pylist(), batch.column("past").to_pylist(), strict=True
        ):
            words = (text or b"").split()
            gone = 0
            if first and words:
                edges = np.bincount(np.minimum(first, len(words)), minlength=len(words) + 1)
                edges = edges - np.bincount(np.minimum(past, len(words)), minlength=len(words) + 1)
                covered = (np.cumsum(edges[:-1]) > 0).tolist()
                gone = sum(covered)
            sizes.append(len(words))
            removed.append(gone)
            kept.append(b" ".join([w for w, c in zip(words, covered, strict=True) if not c] if gone else words))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(kept, pa.binary()).cast(pa.string()),
                pa.array(sizes, pa.int64()),
                pa.array(removed, pa.int64()),
            ],
            ["doc_id", "text", "n_words", "n_removed"],
        )


def remove_repeated_windows(documents: DataFrame, window: int = 13) -> DataFrame:
    """Documents without the words of any window that also starts in a document with a smaller doc_id.

    `documents` has doc_id (long) and text; other columns are ignored. Words are runs of anything but
    space, tab and line breaks. Windows are judged on the texts as given, not on what is left. Returns
    doc_id, text (kept words, one space apart), n_words and n_removed, a row for each input row.

    A null text has no words. A document with a null id is returned whole and removes nothing elsewhere.
    Rows that repeat an id and its text get the same result; an id must not name two different texts.
    Texts shorter than the window stay whole.
    """
    if window < GRAM:
        raise ValueError(f"window must be at least {GRAM} words")
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    spans = (
        texts.where("doc_id IS NOT NULL AND text IS NOT NULL")
        .mapInArrow(_pack(window, buckets), "bucket int, pieces int, packed binary")
        .groupBy("bucket")
        .applyInArrow(_match(window), "doc_id long, first long, past long")
        .groupBy("doc_id")
        .agg(F.collect_list("first").alias("first"), F.collect_list("past").alias("past"))
    )
    return texts.join(spans, "doc_id", "left").mapInArrow(_cut, "doc_id long, text string, n_words long, n_removed long")


def deduplicated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words earlier documents already have, and a digest of the rest."""
    kept = remove_repeated_windows(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
