"""Benchmark passages inside training documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import byte_list, chunks, passed_on, with_carried
from strata.session import run_folder

CHUNK_BYTES = 4_000_000
WINDOW = 10  # words
PART_BYTES = 1_000_000  # benchmark text of one automaton, which takes about 500 MB

#: Normal form of each byte of UTF-8: letters in lower case, digits, parts of characters beyond ASCII; else a space.
_NORMAL = bytes(b if chr(b).isdigit() and b < 128 or b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def normal_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or b"").translate(_NORMAL).split()


def _pieces(text: bytes, window: int, size: int) -> list[bytes]:
    """The text, or pieces of about `size` bytes if it is longer, with each window whole in one piece."""
    if len(text) <= size or len(words := normal_words(text)) <= window:
        return [text]
    step = max(1, len(words) * size // len(text))
    return [b" ".join(words[at : at + step + window - 1]) for at in range(0, len(words) - window + 1, step)]


class Searcher:
    """An automaton that finds each window of each (item_id, text)."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int):
        owners: dict[bytes, set[str | None]] = {}
        for item, text in items:
            words = normal_words(text)
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(b" ".join(words[at : at + window]), set()).add(item)
        self._automaton = ahocorasick.Automaton()
        for run, having in owners.items():  # one character for each byte; the spaces keep matches to whole words
            self._automaton.add_word(f" {run.decode('latin-1')} ", (len(run) + 2, tuple(having)))
        if owners:
            self._automaton.make_automaton()

    def find(self, text: bytes | None) -> tuple[np.ndarray, set[str]] | None:
        """For each word of the text, whether it lies inside a match, and the ids found; None without a match."""
        normal = f" {b' '.join(normal_words(text)).decode('latin-1')} "
        matches = list(self._automaton.iter(normal)) if len(self._automaton) else []
        if not matches:
            return None
        return _hit_words(normal, matches), {item for _, (_, having) in matches for item in having if item is not None}


_last: dict[object, Searcher] = {}  # the searcher that this Python worker used last


def _searcher(source: object, items: Callable[[], Iterable[tuple[str | None, bytes]]], window: int) -> Searcher:
    """The searcher of a source of items; tasks that share a worker build it once, and the last one is freed before."""
    if (source, window) not in _last:
        _last.clear()
        _last[source, window] = Searcher(items(), window)
    return _last[source, window]


def _hit_words(normal: str, matches: list) -> np.ndarray:
    """For each word of the normal text, whether it lies inside a match."""
    spaces = np.flatnonzero(np.frombuffer(normal.encode("latin-1"), np.uint8) == 32)
    last = np.array([end for end, _ in matches])
    first = last + 1 - np.array([length for _, (length, _) in matches])
    words = len(spaces) - 1
    edges = np.bincount(np.searchsorted(spaces, first), minlength=words + 1)
    edges = edges - np.bincount(np.searchsorted(spaces, last), minlength=words + 1)
    return np.cumsum(edges[:-1]) > 0


def _spans(text: bytes, hit: np.ndarray) -> list[dict]:
    """The stretches that the hit words form, as character offsets of the text."""
    hit = np.concatenate(([False], hit, [False]))
    turns = np.flatnonzero(hit[1:] != hit[:-1])
    used = np.frombuffer(text.translate(_NORMAL), np.uint8) != 32
    used = np.concatenate(([False], used, [False]))
    starts, ends = np.flatnonzero(used[1:] & ~used[:-1]), np.flatnonzero(used[:-1] & ~used[1:])
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    return [{"first": int(chars[starts[a]]), "past": int(chars[ends[b - 1]])} for a, b in zip(turns[::2], turns[1::2], strict=True)]


_KINDS = (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct({"first": pa.int64(), "past": pa.int64()})))
_FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<first: long, past: long>>"


def _described(batch: pa.RecordBatch, found: Iterable[tuple[np.ndarray, set[str]] | None]) -> pa.RecordBatch:
    """The batch without its texts, with what was found in each."""
    rows = []
    for text, match in zip(byte_list(batch.column("text")), found, strict=True):
        hit, items = match or (np.zeros(0, bool), ())
        rows.append((len(normal_words(text)), int(hit.sum()), sorted(items), _spans(text, hit) if match else []))
    own, names = passed_on(batch)
    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), _KINDS, strict=True)]
    return pa.RecordBatch.from_arrays([*own, *columns], [*names, "n_words", "n_hit", "items", "spans"])


def _write_parts(items: DataFrame, window: int, part_bytes: int, parts: int) -> str:
    """Deal the items to `parts` tables of bounded size in the shared checkpoint folder; returns their folder."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", CHUNK_BYTES):
            texts = zip(batch.column("item_id").to_pylist(), byte_list(batch.column("text")), strict=True)
            pieces = [(item, piece) for item, text in texts for piece in _pieces(text, window, max(1, part_bytes // 8))]
            ids, texts = zip(*pieces, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(texts, pa.binary())], ["item_id", "text"])

    folder = run_folder(items.sparkSession, "benchmark")
    pieces = items.mapInArrow(cut, "item_id string, text binary").distinct()
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).cast("int"))
    pieces.repartition("part").write.partitionBy("part").parquet(folder)
    return folder


def _marks(rows: DataFrame, folder: str, number: int, window: int) -> DataFrame:
    """digest, bits (one for each word, set inside matches) and items of the texts that hold windows of one part."""

    def items() -> Iterable[tuple[str | None, bytes]]:
        store, top = FileSystem.from_uri(f"{folder}/part={number}")
        if store.get_file_info(top).type == FileType.Directory:
            for file in store.get_file_info(FileSelector(top)):
                if file.base_name.endswith(".parquet"):
                    with store.open_input_file(file.path) as data:
                        table = parquet.read_table(data, columns=["item_id", "text"])
                    yield from zip(table["item_id"].to_pylist(), table["text"].to_pylist(), strict=True)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = _searcher((folder, number), items, window)
        for batch in chunks(batches, "text", CHUNK_BYTES):
            found = [searcher.find(text) for text in byte_list(batch.column("text"))]
            hits = [(d, np.packbits(f[0]).tobytes(), sorted(f[1])) for d, f in zip(batch.column("digest").to_pylist(), found, strict=True) if f]
            if hits:
                kinds = (pa.string(), pa.binary(), pa.list_(pa.string()))
                columns = [pa.array(c, kind) for c, kind in zip(zip(*hits, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["digest", "bits", "items"])

    found = rows.select("digest", "text").mapInArrow(search, "digest string, bits binary, items array<string>")
    return found.withColumn("part", F.lit(number))


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Describe texts by the marks of all parts."""
    for batch in chunks(batches, "text", CHUNK_BYTES):
        found = []
        for text, marks in zip(byte_list(batch.column("text")), batch.column("marks").to_pylist(), strict=True):
            if not marks:
                found.append(None)
                continue
            bits = np.bitwise_or.reduce([np.frombuffer(m["bits"], np.uint8) for m in marks])
            hit = np.unpackbits(bits, count=len(normal_words(text))).astype(bool)
            found.append((hit, {item for m in marks for item in m["items"]}))
        yield _described(batch.drop_columns(["marks"]), found)


def find_benchmark_text(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, carry: str | None = None, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Where documents hold passages of benchmark items.

    `documents` has doc_id (long) and text, `benchmark` item_id and text; of the other columns, the
    document column named by `carry` is returned too. Every run
    of `window` words of an item is looked for, or all words of a shorter item; case, punctuation and spacing
    don't count. Returns for each document doc_id,
    n_words, n_hit (words inside a match), items (ids found, as sorted strings) and spans (stretches of matched
    words as character offsets of the text).

    Null texts have no words, and items without words are never found. Items that repeat an id count once; an item
    without an id marks words and isn't named.

    A benchmark of up to `part_bytes` is sent to every task, and one automaton reads each document once. A larger one
    is dealt to parts of about that size in the shared checkpoint folder. Each part reads the documents once, and
    the marks of all parts meet by the text's digest; texts without a match aren't marked.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows, schema = with_carried(documents, carry)
    if size > part_bytes:
        parts = -(-size // part_bytes)
        folder = _write_parts(items, window, part_bytes, parts)
        rows = rows.withColumn("digest", F.sha2("text", 256))
        marks = reduce(DataFrame.union, [_marks(rows, folder, number, window) for number in range(parts)])
        marks = marks.groupBy("digest", "part").agg(F.first(F.struct("bits", "items")).alias("mark"))  # copies have the same
        marks = marks.groupBy("digest").agg(F.collect_list("mark").alias("marks"))
        return rows.join(marks, "digest", "left").drop("digest").mapInArrow(_joined, schema + _FOUND)
    shared = documents.sparkSession.sparkContext.broadcast([(r.item_id, r.text.encode()) for r in items.collect()])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = _searcher(tuple(shared.value), lambda: shared.value, window)
        for batch in chunks(batches, "text", CHUNK_BYTES):
            yield _described(batch, [searcher.find(text) for text in byte_list(batch.column("text"))])

    return rows.mapInArrow(search, schema + _FOUND)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of how many items."""
    found = find_benchmark_text(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
