"""Byte-level BPE: texts to token ids and back.

A text is split by a pattern into pre-tokens, each encoded on its own. Long texts are cut into chunks that
overlap, and tasks split the chunks in parallel. Scans that start at different places soon agree on where
pre-tokens begin: at the first place in the overlap where the next chunk's scan has a boundary of the previous
one's, the text is cut, and the pieces are encoded in parallel. A text whose scans never agree is encoded whole.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import chunks

#: How the vocabulary's texts are split before encoding.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024
BATCH_BYTES = 4_000_000
BATCH_TOKENS = 4_000_000

_SCANNER = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = map(bytes.split, ranks.splitlines())
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def _encoder(ranks: bytes):
    """Replaces the last column, text, by token_ids."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in chunks(batches, "text", BATCH_BYTES):
            ids = [encoding.encode_to_numpy(t or "", disallowed_special=()) for t in batch.column("text").to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], [*batch.schema.names[:-1], "token_ids"])

    return encode


def word_boundaries(text: str, first: int, past: int) -> list[int]:
    """Pre-token boundaries from first to past that lie between a word and a space; found by a scan from the text's start."""
    return [
        at for m in _SCANNER.finditer(text) if first <= (at := m.start()) < past and at and text[at] == " " != text[at - 1]
    ]


def _chunker(size: int, overlap: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                count = -(-len(text) // size)
                columns = {
                    "row": [row] * count,
                    "doc_id": pa.array([doc] * count, pa.int64()),
                    "chunk": pa.array(range(count), pa.int64()),
                    "text": [text[at : at + size + overlap] for at in range(0, len(text), size)],
                }
                yield pa.RecordBatch.from_pydict(columns)

    return cut


def _scan(size: int, overlap: int):
    """Adds each chunk's boundaries at its start and in its overlap with the next, as offsets of the whole text."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for chunk, text in zip(batch.column("chunk").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found = word_boundaries(text, 0, size + overlap)
                heads.append([chunk * size + at for at in found if at < overlap])
                tails.append([chunk * size + at for at in found if at >= size])
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (heads, tails)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*batch.schema.names, "head", "tail"])

    return scan


def _encode_long(texts: DataFrame, ranks: bytes, size: int, overlap: int) -> DataFrame:
    """doc_id and token_ids of texts of several chunks."""
    rows = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = (
        rows.mapInArrow(_chunker(size, overlap), "row long, doc_id long, chunk long, text string")
        .repartition("row", "chunk")
        .mapInArrow(_scan(size, overlap), "row long, doc_id long, chunk long, text string, head array<long>, tail array<long>")
    )
    by_row = Window.partitionBy("row")
    in_order = by_row.orderBy("chunk")
    begin = F.when(F.col("chunk") == 0, F.lit(0)).otherwise(F.array_min(F.array_intersect(F.lag("tail").over(in_order), "head")))
    parts = parts.withColumn("begin", begin).withColumn("end", F.lead("begin").over(in_order))
    parts = parts.withColumn("agreed", F.count_if(F.col("begin").isNull()).over(by_row) == 0)
    at = F.when(F.col("agreed"), F.col("begin") - F.col("chunk") * size).otherwise(0)
    past = F.when(F.col("agreed") & F.col("end").isNotNull(), F.col("end") - F.col("chunk") * size)
    past = past.when(~F.col("agreed"), F.lit(size)).otherwise(F.lit(size + overlap))
    piece = F.substring("text", (at + 1).cast("int"), (past - at).cast("int"))
    pieces = (
        parts.select("row", "doc_id", "chunk", F.when(F.col("agreed"), F.col("chunk")).otherwise(0).alias("part"), piece.alias("text"))
        .groupBy("row", "doc_id", "part")
        .agg(F.sort_array(F.collect_list(F.struct("chunk", "text"))).alias("texts"))
        .select("row", "doc_id", "part", F.array_join("texts.text", "").alias("text"))
    )
    return (
        pieces.mapInArrow(_encoder(ranks), "row long, doc_id long, part long, token_ids array<int>")
        .groupBy("row", "doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("part", "token_ids"))).alias("parts"))
        .select("doc_id", F.flatten("parts.token_ids").alias("token_ids"))
    )


def encode(documents: DataFrame, ranks: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of each document: doc_id and token_ids, a row for each input row.

    `documents` has doc_id (long) and text; other columns are ignored. `ranks` is the content of a rank file: on
    each line a token in base64 and its id. Special tokens' strings are ordinary text. Null and empty texts have
    no tokens. Texts of over `chunk` characters are encoded by several tasks.
    """
    if not 0 < overlap < chunk:
        raise ValueError("the overlap must be shorter than a chunk")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.char_length("text") > chunk, F.lit(False))
    short = texts.where(~is_long).mapInArrow(_encoder(ranks), "doc_id long, token_ids array<int>")
    return short.union(_encode_long(texts.where(is_long), ranks, chunk, overlap))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The rows of `encoded` (doc_id, token_ids) with data, the tokens' bytes in order. Null ids decode to nothing."""

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        tokens = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
        for whole in batches:
            lengths = pc.list_value_length(whole.column("token_ids")).fill_null(0).to_numpy(zero_copy_only=False)
            part = np.cumsum(lengths) // BATCH_TOKENS
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), whole.num_rows]
            for first, past in zip(cuts, cuts[1:], strict=False):
                batch = whole.slice(first, past - first)
                data = [b"".join([tokens[i] for i in ids or ()]) for ids in batch.column("token_ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [*batch.schema.names, "data"])

    return encoded.select("doc_id", "token_ids").mapInArrow(join, "doc_id long, token_ids array<int>, data binary")


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A rank file of the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of what they decode to."""
    ranks = read_ranks()
    decoded = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )
