"""An ordinal quality model of texts.

A cumulative-link regression: the chance that a text's grade is at most g is logistic(threshold[g] - weight of
the text). All thresholds share the weights, one for each hashed feature. A text's features are its words in lower case, its
runs of punctuation, and marks for how much of it is in capitals and how often it repeats a word at once; each
counts once however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import byte_list, chunks, passed_on, with_carried
from strata.llm.words import WordLines

CHUNK_BYTES = 2_000_000
HASH_BITS = 20
MAX_TRAINING_ROWS = 20_000
MAX_FEATURES = 2_000
_LETTERS = bytes(b for b in range(256) if b > 127 or chr(b).isalnum())
_NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)


def _line(text: bytes) -> bytes:
    """The text's features as words of one line."""
    words = text.lower().split()
    capitals = 10 * len(text.translate(None, _NOT_CAPITALS)) // max(1, len(text))
    repeats = 10 * sum(map(bytes.__eq__, words, words[1:])) // max(1, len(words))
    return b" ".join([b"capitals=%d repeats=%d" % (capitals, repeats), *text.translate(None, _LETTERS).split(), *words])


def _features(texts: list[bytes], used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different hashed features as (text, feature); only the `used` ones, if given."""
    lines = WordLines([_line(t) for t in texts])
    feature = (lines.hasher.hashes(lines.starts, lines.ends) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    line = lines.line
    if used is not None:
        kept = used[feature]
        line, feature = line[kept], feature[kept]
    pairs = np.unique(line << HASH_BITS | feature)
    return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


@dataclass(frozen=True)
class OrdinalModel:
    """Grades in order, the thresholds between them, and the weights of the hashed features in use."""

    grades: tuple[int, ...]
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def _fit(row: np.ndarray, column: np.ndarray, grade: np.ndarray, levels: int, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Thresholds and weights of the greatest penalised likelihood, by gradient steps scaled for each parameter (Adam)."""
    share = np.cumsum(np.bincount(grade, minlength=levels))[:-1] / len(grade)
    values = np.concatenate([np.log(share / (1 - share)), np.zeros(columns)])
    cuts = levels - 1
    mean, square = np.zeros_like(values), np.zeros_like(values)
    logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, 601):
        weight = np.bincount(row, values[cuts:][column], len(grade))
        bounds = np.concatenate([[-np.inf], values[:cuts], [np.inf]])
        upper, lower = logistic(bounds[grade + 1] - weight), logistic(bounds[grade] - weight)
        upper[grade == cuts], lower[grade == 0] = 1, 0
        chance = np.maximum(upper - lower, 1e-9)
        above, below = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = np.bincount(grade, below, levels)[1:] - np.bincount(grade, above, levels)[:-1]
        slope = np.concatenate([slope, np.bincount(column, (above - below)[row], columns) + 0.5 * values[cuts:]]) / len(grade)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        values = values - 0.05 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
        values[:cuts] = np.maximum.accumulate(values[:cuts])
    return values[:cuts], values[cuts:]


def fit_grades(
    documents: DataFrame, ratings: DataFrame, max_rows: int = MAX_TRAINING_ROWS, max_features: int = MAX_FEATURES
) -> OrdinalModel:
    """Fit the model to rated documents.

    `documents` has doc_id and text, `ratings` doc_id and grade (an integer, higher is better; the lowest counts if
    a document has several). Null grades, ids and texts are left out. At most `max_rows` rated documents are used,
    chosen by a hash of their ids. Of the features, those whose presence differs most between grades get weights, at
    most `max_features` (2,000 unless given). Without rated documents there is one grade, 0, and every document has it.
    """
    rated = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", CHUNK_BYTES):
            line, feature = _features(byte_list(batch.column("text")))
            offsets = pa.array(np.searchsorted(line, np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(feature.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("grade"), lists], ["grade", "features"])

    texts = documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    rows = texts.select(F.col("grade").cast("int").alias("grade"), "text").mapInArrow(read, "grade int, features array<int>").toArrow()
    if not rows.num_rows:
        return OrdinalModel((0,), np.zeros(0), np.zeros(0, np.int64), np.zeros(0))
    grades, grade = np.unique(rows["grade"].to_numpy(), return_inverse=True)
    lists = rows["features"].combine_chunks()
    feature = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(grade)), lists.value_lengths().to_numpy())

    size = np.bincount(grade)
    counts = np.stack([np.bincount(feature[grade[row] == g], minlength=1 << HASH_BITS) for g in range(len(grades))])
    overall = counts.sum(axis=0) / len(grade)
    error = np.sqrt(np.maximum(overall * (1 - overall), 1e-9)[None] * (1 / size[:, None] + 1 / len(grade)))
    distance = np.abs(counts / size[:, None] - overall).max(axis=0, initial=0, where=counts.sum(axis=0) >= 3) if len(grades) > 1 else overall * 0
    strength = distance / error.min(axis=0)
    features = np.sort(np.argsort(-strength, kind="stable")[:max_features])
    features = features[strength[features] > 4]
    place = np.full(1 << HASH_BITS, -1)
    place[features] = np.arange(len(features))
    kept = place[feature] >= 0
    thresholds, weights = _fit(row[kept], place[feature[kept]], grade, len(grades), len(features))
    return OrdinalModel(tuple(grades.tolist()), thresholds, features, weights)


def predict_grades(documents: DataFrame, model: OrdinalModel, carry: str | None = None) -> DataFrame:
    """doc_id, expected_grade and top_chance (that of the highest grade) of each document, a row for each input row.

    `documents` has doc_id (long) and text; of the other columns, the one named by `carry` is returned too. Null texts
    are read as empty ones.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << HASH_BITS)
        weights[model.features] = model.weights
        used = np.zeros(1 << HASH_BITS, bool)
        used[model.features] = True
        for batch in chunks(batches, "text", CHUNK_BYTES):
            line, feature = _features([t or b"" for t in byte_list(batch.column("text"))], used)
            weight = np.bincount(line, weights[feature], batch.num_rows)
            above = 1 - 1 / (1 + np.exp(np.clip(weight[:, None] - model.thresholds, -30, 30)))
            expected = model.grades[0] + above @ np.diff(model.grades)
            top = above[:, -1] if len(model.thresholds) else np.ones(batch.num_rows)
            columns, names = passed_on(batch)
            columns += [pa.array(expected, pa.float64()), pa.array(top)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "expected_grade", "top_chance"])

    rows, schema = with_carried(documents, carry)
    return rows.mapInArrow(score, schema + "expected_grade double, top_chance double")


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from two judgements: 0 for toxic documents, 1 for others of low quality, 2 for good ones."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def fit_labels(spark: SparkSession, folder: str) -> OrdinalModel:
    """The model of the folder's labelled documents."""
    return fit_grades(spark.read.parquet(f"{folder}/documents.parquet"), label_grades(spark.read.parquet(f"{folder}/labels.parquet")))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and kept: whether it most likely has the highest grade."""
    graded = predict_grades(spark.read.parquet(f"{folder}/documents.parquet"), fit_labels(spark, folder))
    return graded.withColumn("kept", F.col("top_chance") >= 0.5)
