"""Arrow batches of texts cut to a bounded number of bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def byte_list(column: pa.Array) -> list[bytes | None]:
    """A string or binary column's values as UTF-8 bytes."""
    return column.cast(pa.large_binary()).to_pylist()


def chunks(batches: Iterable[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices whose `column` holds about `size` bytes; a single longer value is its own slice."""
    for batch in batches:
        if batch.num_rows:
            lengths = pc.binary_length(batch.column(column)).fill_null(0)
            part = np.cumsum(lengths.to_numpy(zero_copy_only=False)) // size
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for first, past in zip(cuts, cuts[1:], strict=False):
                yield batch.slice(first, past - first)


def with_carried(documents: DataFrame, carry: str | None) -> tuple[DataFrame, str]:
    """doc_id, text and the column to carry along, if any; and the start of a schema that passes on all but text."""
    if carry is None:
        return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id long, "
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", carry)
    return rows, f"doc_id long, `{carry}` {rows.schema[carry].dataType.simpleString()}, "


def passed_on(batch: pa.RecordBatch) -> tuple[list[pa.Array], list[str]]:
    """The columns other than text, and their names."""
    names = [n for n in batch.schema.names if n != "text"]
    return [batch.column(n) for n in names], names
