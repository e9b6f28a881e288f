"""From raw documents to token ids: good documents, one of each near copy, no benchmark text, no personal data.

Each stage takes the documents that the stage before kept and returns them, with all their columns, as it leaves
them; the last returns their tokens. `run` writes each stage's result and reads it again for the next.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_bpe, decontamination, pseudonyms, quality_model, simhash_dedup
from strata.session import run_folder


def _with_row(docs: DataFrame) -> DataFrame:
    """doc_id, text, and the whole row as one column."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that most likely have the highest grade, by a model of the labelled documents."""
    graded = quality_model.predict_grades(_with_row(docs), quality_model.fit_labels(spark, sf_dir), carry="row")
    return graded.where("top_chance >= 0.5").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates; documents without an id stay."""
    groups = simhash_dedup.near_duplicates(docs)
    first = groups.where("doc_id = component_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_text(_with_row(docs), benchmark, carry="row")
    return found.where("n_hit = 0").select("row.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with pseudonyms for personal data, and n_chars, where they have it, of the new text."""
    found = pseudonyms.pseudonymise(_with_row(docs), secrets.token_bytes(32), carry="row")
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return found.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, token_ids and n_tokens of each document."""
    encoded = byte_bpe.encode(docs, byte_bpe.read_ranks())
    return encoded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
