"""Removal of long byte strings that occur more than once in a corpus.

Every string of `length` bytes belongs to its anchor, the 32-byte string with the smallest hash inside it.
Neighbouring strings with one anchor travel together, as one stretch of text, to the anchor's bucket, so all places
of a repeated string meet there. Stretches that are equal as a whole are repeated in full; for those that share
an anchor but differ, a run-length index tells how far each position is repeated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import byte_list, chunks
from strata.llm.run_length_index import SEPARATOR, matching_lengths
from strata.llm.spans import RangeHasher, mix, runs, sliding_minimum

ANCHOR = 32
CHUNK_BYTES = 2_000_000  # text handled at once; bounds a task's memory
INDEX_BYTES = 1_500_000  # text of one index, about
BUCKETS_PER_PARTITION = 16
_NO_ID = np.iinfo(np.int64).min  # owner of text that needs no answer


def _stretches(texts: list[bytes], length: int, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """For each stretch of strings with one anchor: its text's number, first and past byte there, and the anchor's hash."""
    buffer = np.frombuffer(bytes([SEPARATOR]).join(texts), np.uint8)
    least = sliding_minimum(RangeHasher(buffer).fixed(anchor), length - anchor + 1)
    sizes = np.array([len(t) for t in texts])
    begins = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    turns = np.zeros(len(least) + length + 2, np.int8)  # where strings that lie in one text start and stop
    turns[begins] += 1
    turns[begins + sizes - length + 1] -= 1
    inside = np.cumsum(turns, dtype=np.int8)[: len(least)] > 0
    breaks = np.ones(len(least), bool)
    breaks[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    first, last = runs(breaks)
    first, last = first[inside[first]], last[inside[first]]
    text = np.searchsorted(begins, first, side="right") - 1
    return text, first - begins[text], last - begins[text] + length, least[first]


def _pack(length: int, buckets: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in chunks(batches, "text", CHUNK_BYTES):
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            rows = [(i, t) for i, t in zip(ids.tolist(), byte_list(batch.column("text")), strict=True) if t and len(t) >= length]
            if not rows:
                continue
            texts = [t for _, t in rows]
            text, first, past, anchor = _stretches(texts, length)
            seen: dict[bytes, int] = {}
            pieces = [texts[i][a:b] for i, a, b in zip(text.tolist(), first.tolist(), past.tolist(), strict=True)]
            same = np.array([seen.setdefault(p, k) for k, p in enumerate(pieces)])
            owner = np.array([i for i, _ in rows], np.int64)[text]
            repeated = np.bincount(same, minlength=len(same))[same] > 1
            known = np.stack([owner, first, past])[:, repeated]
            owner[repeated] = _NO_ID  # decided; one copy goes on for texts elsewhere
            sent = np.flatnonzero(same == np.arange(len(same)))
            bucket = (mix(anchor[sent]) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            sent, bucket = sent[order], bucket[order]
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1)).tolist()
            packed = []
            for a, b in zip(cuts, [*cuts[1:], len(bucket)], strict=True):
                own = sent[a:b]
                head = np.stack([anchor[own].view(np.int64), owner[own], first[own], past[own]]).tobytes()
                packed.append((int(bucket[a]), b - a, squeeze(head + b"".join([pieces[k] for k in own.tolist()]))))
            if known.size:  # already decided here; the bucket passes it on
                packed.append((int(len(texts[0]) % buckets), 0, squeeze(known.tobytes())))
            columns = list(zip(*packed, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.binary())],
                ["bucket", "pieces", "packed"],
            )

    return pack


def _may_recur(text: bytes, length: int) -> bool:
    """False if no string of `length` bytes occurs twice in the text; each such string has one of the places tried."""
    return any(text.find(text[at : at + ANCHOR], at + 1) >= 0 for at in range(0, len(text) - ANCHOR, length - ANCHOR))


def _repeated_parts(texts: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """(number of the text, first, past) of the stretches in strings of `length` bytes that occur again in these texts."""
    repeated = matching_lengths(texts, length) >= length
    sizes = np.array([len(t) for t in texts])
    begins = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    at = np.flatnonzero(repeated)
    text = np.searchsorted(begins, at, side="right") - 1
    inside = at - begins[text] + length <= sizes[text]
    at, text = at[inside], text[inside]
    breaks = np.ones(len(at), bool)
    breaks[1:] = (at[1:] != at[:-1] + 1) | (text[1:] != text[:-1])
    first, last = runs(breaks)
    text = text[first]
    return list(zip(text.tolist(), (at[first] - begins[text]).tolist(), (at[last] - begins[text] + length).tolist(), strict=True))


Place = tuple[int, int, int]  # owner, first and past byte


def _small_groups(group: dict[bytes, list[Place]], length: int, found: list[Place], anchor: int = ANCHOR) -> Iterator[dict[bytes, list[Place]]]:
    """The stretches of one anchor in groups that fit an index; adds the places of equal stretches to `found`.

    Stretches that are too many for one index are cut again, by longer anchors. What they share then falls into equal
    stretches, and what differs into groups of its own. With anchors as long as the strings, only equal ones meet.
    """
    found += [place for places in group.values() if len(places) > 1 for place in places]
    if len(group) == 1 or anchor == length or sum(map(len, group)) <= INDEX_BYTES:
        yield group
        return
    anchor = (anchor + length + 1) // 2
    finer: dict[int, dict[bytes, list[Place]]] = {}
    texts, held = [], 0
    for number, text in enumerate(group, 1):
        texts.append(text)
        held += len(text)
        if held < CHUNK_BYTES and number < len(group):
            continue
        for i, first, past, key in zip(*(a.tolist() for a in _stretches(texts, length, anchor)), strict=True):
            places = group[texts[i]]
            owner, begin, _ = places[0] if len(places) == 1 else (_NO_ID, 0, 0)
            finer.setdefault(key, {}).setdefault(texts[i][first:past], []).append((owner, begin + first, begin + past))
        texts, held = [], 0
    while finer:
        yield from _small_groups(finer.popitem()[1], length, found, anchor)


def _match(length: int):
    def match(table: pa.Table) -> pa.Table:
        known = [np.empty((3, 0), np.int64)]
        anchors: dict[int, dict[bytes, list[Place]]] = {}
        for pieces, packed in zip(table["pieces"].to_pylist(), table["packed"].to_pylist(), strict=True):
            data = zstandard.decompress(packed)
            if not pieces:
                known.append(np.frombuffer(data, np.int64).reshape(3, -1))
                continue
            head = np.frombuffer(data, np.int64, 4 * pieces).reshape(4, -1)
            at = 32 * pieces
            for anchor, owner, first, past in zip(*head.tolist(), strict=True):
                text = data[at : at + past - first]
                at += past - first
                anchors.setdefault(anchor, {}).setdefault(text, []).append((owner, first, past))
        found: list[Place] = []
        texts: list[bytes] = []
        places: list[Place] = []
        size = 0

        def search() -> None:
            for text, first, past in _repeated_parts(texts, length):
                owner, begin, _ = places[text]
                found.append((owner, begin + first, begin + past))

        for group in (small for group in anchors.values() for small in _small_groups(group, length, found)):
            asked = [text for text, own in group.items() if len(own) == 1 and own[0][0] != _NO_ID]
            if asked and (len(group) > 1 or _may_recur(asked[0], length)):
                texts += group
                places += [p[0] if len(p) == 1 else (_NO_ID, 0, 0) for p in group.values()]
                size += sum(map(len, group))
                if size > INDEX_BYTES:
                    search()
                    texts, places, size = [], [], 0
        if texts:
            search()
        spans = np.concatenate([*known, np.array(found, np.int64).reshape(-1, 3).T], axis=1)
        spans = spans[:, spans[0] != _NO_ID]
        return pa.table({"doc_id": spans[0], "first": spans[1], "past": spans[2]})

    return match


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text", CHUNK_BYTES):
        rows = []
        spans = batch.column("spans").to_pylist()
        for text, parts in zip(byte_list(batch.column("text")), spans, strict=True):
            text, merged = text or b"", []
            for first, past in sorted((s["first"], min(s["past"], len(text or b""))) for s in parts or ()):
                if merged and first <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], past)
                elif first < past:
                    merged.append([first, past])
            edges = [0, *(at for span in merged for at in span), len(text)]
            kept = b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)])
            rows.append((kept, len(text), len(text) - len(kept), len(merged)))
        kept, *counts = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)],
            ["doc_id", "data", "n_bytes", "n_removed", "n_spans"],
        )


def remove_repeated_strings(documents: DataFrame, length: int = 400) -> DataFrame:
    """Documents without the bytes of any string of `length` bytes that also starts elsewhere, in the same text or another.

    `documents` has doc_id (long) and text; other columns are ignored. Texts are taken as UTF-8, and strings are
    judged on the texts as given. All places of a repeated string lose it. Returns doc_id, data (the bytes left, which
    may end inside a character), n_bytes, n_removed and n_spans (unbroken removed parts), a row for each input row.

    Null texts are empty. A document with a null id stays whole, though its strings count as places. Rows that
    repeat an id and its text get the same result; an id must not name two different texts.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR} bytes")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    buckets = BUCKETS_PER_PARTITION * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = (
        texts.where(F.octet_length("text") >= length)
        .mapInArrow(_pack(length, buckets), "bucket int, pieces int, packed binary")
        .groupBy("bucket")
        .applyInArrow(_match(length), "doc_id long, first long, past long")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "past")).alias("spans"))
    )
    schema = "doc_id long, data binary, n_bytes long, n_removed long, n_spans long"
    return texts.join(spans, "doc_id", "left").mapInArrow(_cut, schema)


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it occurs elsewhere in long strings, and a digest of the rest."""
    kept = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("data", 256).alias("kept_sha256"))
