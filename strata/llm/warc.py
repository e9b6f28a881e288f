"""WARC archives of web pages: a writer, and a reader that splits files without an index.

Each record is a gzip member of its own. A read task gets a byte range of a file, looks for the first place in
it where a gzip header starts a member whose content begins as a WARC record, and reads on from there, member
by member. It owns the records that start inside its range and reads the last one to its end.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import checkpointed
from strata.session import run_folder

MIN_REVISIT_BYTES = 1000  # shorter payloads are stored each time
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
_MAGIC = b"\x1f\x8b\x08"

RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload binary, payload_bytes long, payload_digest string"
)


def _record(page: dict, date: str) -> bytes:
    """One compressed record; a revisit keeps the HTTP header, with the payload's length, and leaves out the payload."""
    payload = page["payload"].encode()
    revisit = page["original"] is not None and page["original"] != page["page_id"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = "" if page["page_id"] is None else page["page_id"]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(block)}",
    ]
    if page["url"] is not None:
        head.append("WARC-Target-URI: " + "".join(page["url"].splitlines()))
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{page['original']}>")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages as compressed WARC files into `folder`, which all tasks must reach; returns path and size.

    `pages` has page_id (long), url and html; other columns are ignored. Of pages with the same html of
    MIN_REVISIT_BYTES or more, the one with the largest page_id is a response and the others are revisits of it.
    A null html is an empty payload, a null url is left out, and a page without an id is stored under an empty one.
    Each task writes one file under a name of its own, and only files of tasks that ended well are returned.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= MIN_REVISIT_BYTES, F.sha1("payload")))
    shared = rows.where("digest IS NOT NULL").groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    rows = rows.join(shared.where("n > 1").drop("n"), "digest", "left").drop("digest")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = FileSystem.from_uri(folder)
        store.create_dir(top)
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.gz"
        size = 0
        with store.open_output_stream(f"{top}/{name}", compression=None) as file:
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    for page in batch.slice(at, 500).to_pylist():
                        size += file.write(_record(page, date))
        if size:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})

    return checkpointed(rows.mapInArrow(write, "path string, size long"))


def _starts_record(data: bytes) -> bool:
    """Whether a gzip member at the data's start unpacks to the beginning of a WARC record."""
    try:
        return zlib.decompressobj(31).decompress(data, 7) == b"WARC/1."
    except zlib.error:
        return False


def _members(file: pa.NativeFile, size: int, first: int, past: int) -> Iterator[bytes]:
    """The unpacked gzip members that start from first to past."""
    data, at = b"", first  # data: the file's bytes from `at`
    found = False
    while at < past and not found:
        data += file.read_at(min(READ_BYTES, size - at - len(data)), at + len(data))
        begin = data.find(_MAGIC)
        while begin >= 0 and not found:
            if at + begin >= past:
                return
            if len(data) - begin < 512 and at + len(data) < size:
                break  # too little of it is here to tell
            found = _starts_record(data[begin : begin + 4096])
            begin = begin if found else data.find(_MAGIC, begin + 1)
        skip = begin if begin >= 0 else max(0, len(data) - 2)
        at, data = at + skip, data[skip:]
        if not found and at + len(data) >= size:
            return
    while at < past:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not data:
                data = file.read_at(min(READ_BYTES, size - at), at)
                if not data:
                    if parts or at < size:
                        raise ValueError("the archive ends inside a record")
                    return
            parts.append(member.decompress(data))
            at += len(data) - len(member.unused_data)
            data = member.unused_data
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parsed(record: bytes) -> dict:
    """A record's columns. The payload of an HTTP message is its body, that of other records the whole block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    payload = rest[: int(fields["content-length"])]
    size = len(payload)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = len(payload)
    digest = hashlib.sha1(payload).hexdigest()
    if fields["warc-type"] == "revisit":
        size = int(_fields(http).get("content-length", size))
        named = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        payload, digest = None, base64.b32decode(named).hex() if named else None
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def read_archives(files: DataFrame, split: int = SPLIT_BYTES) -> DataFrame:
    """The records of compressed WARC files, a row for each.

    `files` has path (a URI or local path that all tasks can open) and size. Files are read in ranges of `split`
    bytes by as many tasks. payload is null for revisits, whose payload_bytes and payload_digest (SHA-1, in
    hexadecimal) are those of the payload left out. Files without records give no rows. An archive that another
    archive holds uncompressed can't be told from the outer one's records.
    """
    ranges = files.where("size > 0").select(
        "path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split).cast("long"))).alias("first")
    )
    schema = pa.schema(
        [(n, {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[k]) for n, k in map(str.split, RECORDS.split(", "))]
    )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            store, path = FileSystem.from_uri(part["path"])
            rows, held = [], 0
            with store.open_input_file(path) as file:
                for record in _members(file, part["size"], part["first"], min(part["first"] + split, part["size"])):
                    rows.append(_parsed(record))
                    held += len(record)
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    # A given number of partitions: ranges are tiny rows, which adaptive execution would put into one task.
    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell how each page is stored."""
    files = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), run_folder(spark, "warc"))
    number = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(files).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
    )
