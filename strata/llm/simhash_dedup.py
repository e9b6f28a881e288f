"""Near-duplicate documents by 64-bit SimHash fingerprints.

The anchors are the codewords of a covering code: the Hamming code on 63 bits, with the last bit free. Every
64-bit value lies within one bit of an anchor. Two fingerprints at most two bits apart have a midpoint within
one bit of both, and the midpoint an anchor within one bit, so both lie within two bits of that anchor: each
fingerprint is sent to its (at most 33) anchors within two bits, and fingerprints are compared per anchor only.
An anchor has at most 2,081 values within two bits. As each distinct fingerprint travels once, no group is
larger than that, however many documents share a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.batches import byte_list, chunks
from strata.llm.components import checkpointed, connected_components, least_reachable

CHUNK_BYTES = 4_000_000
MAX_BITS = 2  # bits in which linked fingerprints may differ
SEED = 42
_PART = 1 << 16  # hashes counted at once


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's runs of `shingle` words (fewer words: one run; none: 0)."""
    words = text.lower().split()
    if len(words) <= shingle:
        runs = [b" ".join(words)] if words else []
    else:
        runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.array([xxh64_intdigest(run, SEED) for run in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _PART):
        bits = np.unpackbits(hashes[at : at + _PART].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (long) of each document."""

    def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", CHUNK_BYTES):
            found = [fingerprint(t or b"", shingle) for t in byte_list(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(make, "doc_id long, fingerprint long")


def _flips() -> list[np.ndarray]:
    """By syndrome, the bits to flip to reach each anchor within two bits of a value."""
    found = [np.array([0, 1], np.uint64)]
    for syndrome in range(1, 64):
        pairs = [(1 << i) | (1 << (i ^ syndrome)) for i in range(1, 64) if i < i ^ syndrome]
        found.append(np.array([1 << syndrome, (1 << syndrome) | 1, *pairs], np.uint64))
    return found


_FLIPS = _flips()
_PARITIES = [np.uint64(sum(1 << i for i in range(1, 64) if i >> k & 1)) for k in range(6)]


def anchors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (index of value, anchor) with at most two bits between them."""
    syndrome = np.zeros(len(values), np.int64)
    for k, mask in enumerate(_PARITIES):
        syndrome |= (np.bitwise_count(values & mask) & 1).astype(np.int64) << k
    index, near = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for s in np.unique(syndrome):
        own = np.flatnonzero(syndrome == s)
        index.append(np.repeat(own, len(_FLIPS[s])))
        near.append((values[own][:, None] ^ _FLIPS[s]).ravel())
    return np.concatenate(index), np.concatenate(near)


def _to_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 20_000):
            part = batch.slice(at, 20_000)
            values = part.column("fingerprint").to_numpy(zero_copy_only=False)
            index, near = anchors(values.view(np.uint64))
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)[index]
            columns = [pa.array(near.view(np.int64)), pa.array(values[index]), pa.array(ids)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "fingerprint", "doc_id"])


def _links(anchor: np.ndarray, value: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id linked, directly or not, to a smaller one at its anchor, with the smallest such id."""
    order = np.lexsort((ids, anchor))
    anchor, value, ids = anchor[order], value[order].view(np.uint64), ids[order]
    left, right = [], []
    at = np.arange(len(anchor))
    for step in range(1, len(anchor)):  # as far as the largest group reaches
        at = at[at + step < len(anchor)]
        at = at[anchor[at] == anchor[at + step]]
        if not len(at):
            break
        close = at[np.bitwise_count(value[at] ^ value[at + step]) <= MAX_BITS]
        left.append(close)
        right.append(close + step)
    if not left:
        return ids[:0], ids[:0]
    label = least_reachable(len(ids), np.concatenate(left), np.concatenate(right))
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return ids[moved], ids[label[moved]]


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints of one anchor; the rows come sorted by anchor."""
    rest = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([rest, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
        cut = int(np.searchsorted(rows[0], rows[0, -1])) if rows.size else 0  # the last anchor may go on
        rest = rows[:, cut:]
        left, right = _links(*rows[:, :cut])
        yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["left", "right"])
    left, right = _links(*rest)
    yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["left", "right"])


def near_duplicates(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """Each document's fingerprint and group of near duplicates.

    `documents` has doc_id (long) and text; other columns are ignored. A-Z are lower-cased, words are runs of
    anything but space, tab and line breaks, and runs of `shingle` words are hashed, repeats included.
    Documents are linked if their fingerprints differ in two bits at most. Returns doc_id, fingerprint (16 hex
    digits) and component_id, the smallest doc_id that links reach; a row for each input row.

    Null, empty and blank texts have fingerprint zero and are linked like any other. A document with a null id
    gets the group of its fingerprint, and counts for no group itself.
    """
    found = checkpointed(fingerprints(documents, shingle))
    distinct = checkpointed(found.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    links = (
        distinct.mapInArrow(_to_anchors, "anchor long, fingerprint long, doc_id long")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare, "left long, right long")
    )
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    groups = distinct.join(groups, "doc_id", "left").select(
        "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.join(groups, "fingerprint", "left").select("doc_id", digits.alias("fingerprint"), "component_id")


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
