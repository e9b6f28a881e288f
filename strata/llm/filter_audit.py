"""How text filters interact: what each one removes, after any others, in every order of application.

Documents are first counted by which filters they fail. Those counts are all that the audit needs, and their
number doesn't grow with the corpus: 2 to the number of filters for each part. A recursive query then extends
orders of filters by one unused filter at a time and carries the filters applied so far, so that what an
order's beginning does is worked out once for all orders that begin so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_FILTERS = 6  # 720 orders; Spark limits the rows of a recursion to a million

# For each level of the recursion: an order's first filters, their bits, the last one's bit, and every set of failed filters.
AUDIT_SQL = """
WITH RECURSIVE steps(filters, applied, last, step, failed) AS (
  SELECT '', 0, 0, 0, CAST(id AS INT) FROM range({sets})
  UNION ALL
  SELECT concat(s.filters, f.letter), s.applied | f.bit, f.bit, s.step + 1, s.failed
  FROM steps s JOIN {letters} f ON s.applied & f.bit = 0
),
-- What the last filter of each beginning does in each part.
beginnings AS (
  SELECT c.part, s.filters, s.step,
         sum(c.n) FILTER (WHERE c.failed & s.applied = 0) AS kept,
         sum(c.n) FILTER (WHERE c.failed & s.applied = s.last) AS removed,
         sum(c.n) FILTER (WHERE c.failed & s.last <> 0 AND c.failed & s.applied <> s.last) AS redundant,
         sum(c.n) FILTER (WHERE c.failed = s.last) AS unique_fails,
         sum(c.n_good) FILTER (WHERE c.failed & s.applied = s.last) AS good_lost,
         sum(c.n_toxic) FILTER (WHERE c.failed & s.applied = s.last) AS toxic_lost
  FROM steps s JOIN {counts} c ON c.failed = s.failed
  WHERE s.step > 0
  GROUP BY c.part, s.filters, s.step
),
orders AS (SELECT filters AS filter_order, explode(sequence(1, step)) AS step FROM steps WHERE step = {n} AND failed = 0)
SELECT b.part, o.filter_order, o.step,
       coalesce(kept, 0) AS kept, coalesce(removed, 0) AS removed, coalesce(redundant, 0) AS redundant,
       coalesce(unique_fails, 0) AS unique_fails, coalesce(good_lost, 0) AS good_lost, coalesce(toxic_lost, 0) AS toxic_lost,
       coalesce(sum(removed) OVER (PARTITION BY b.part, substr(o.filter_order, o.step, 1)), 0) AS shapley
FROM orders o JOIN beginnings b ON b.filters = left(o.filter_order, o.step)
"""


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """Every order of the filters, step by step, for each part.

    `filters` has one letter for each filter; `counts` has part, failed (the sum of 1, 2, 4 … for the first, second,
    third … filter that documents fail), n, n_good and n_toxic. Returns part, filter_order and step, and of the filter
    at that step: kept (documents left after it), removed, redundant (fail it, but are gone already), unique_fails (fail
    no other filter), good_lost and toxic_lost (of those removed), and shapley (removed, summed over all orders).
    Without counts there are no parts and no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS or len(set(filters)) < len(filters):
        raise ValueError(f"give one to {MAX_FILTERS} different letters, not {filters!r}")
    spark = counts.sparkSession
    letters = spark.range(len(filters)).select(
        F.substring(F.lit(filters), F.col("id").cast("int") + 1, F.lit(1)).alias("letter"), F.expr("shiftleft(1, int(id))").alias("bit")
    )
    complete = counts.join(F.broadcast(spark.range(1 << len(filters)).select(F.col("id").cast("int").alias("failed"))), "failed")
    return spark.sql(AUDIT_SQL, sets=1 << len(filters), n=len(filters), letters=letters, counts=complete)


def failed_filters(text: Column) -> Column:
    """Which of four filters a text fails, as a sum of 1 (under 100 words), 2 (fewer than 80 % of its words differ), 4 (over
    10 % capitals A-Z) and 8 (holds one of #$%&*|)."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    few = lambda w: F.when(F.size(w) < 100, 1).otherwise(0)
    repeated = lambda w: F.when(100 * F.size(F.array_distinct(w)).cast("long") < 80 * F.size(w).cast("long"), 2).otherwise(0)
    by_words = F.transform(F.array(words), lambda w: few(w) + repeated(w))[0]  # splits the text once for both
    return by_words + F.when(100 * capitals > 10 * F.char_length(text).cast("long"), 4).otherwise(0) + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)


def count_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part (their lang) and failed filters, as `audit_orders` takes them.

    `documents` has doc_id, lang and text; `labels` doc_id, quality and toxic. Besides the filters of
    `failed_filters`, 16 stands for a text that a smaller doc_id has too. Null texts are read as empty ones and a null lang
    as an empty one. A document without an id has no smaller one and no labels; of repeated labels the highest count.
    Copies are counted before they are compared, so a text that very many documents share is no group of its own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed_filters(text).alias("failed"), F.unhex(F.sha2(text, 256)).alias("content")
    )
    rated = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    known = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    rows = rows.join(rated, "doc_id", "left").select("doc_id", "content", "part", "failed", *known)

    kind = ["content", "part", "failed", "good", "toxic"]
    per_id = rows.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    with_id = F.col("doc_id").isNotNull()
    copies = per_id.groupBy(*kind).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(~with_id, F.col("n")).otherwise(0)).alias("without_id"),
        F.min(F.when(with_id, F.struct("doc_id", "n"))).alias("least"),
    )
    # At most one row for each part and pair of labels has the same content here.
    is_first = F.min("least.doc_id").over(Window.partitionBy("content")) == F.col("least.doc_id")
    new = F.col("without_id") + F.when(is_first, F.col("least.n")).otherwise(0)
    parts = [(0, F.col("new")), (16, F.col("n") - F.col("new"))]
    split = copies.withColumn("new", new).select("*", F.inline(F.array(*(F.struct(F.lit(bit).alias("again"), k.alias("k")) for bit, k in parts))))
    total = lambda condition: F.sum(F.when(condition, F.col("k")).otherwise(0))
    return split.where("k > 0").groupBy("part", (F.col("failed") + F.col("again")).alias("failed")).agg(
        F.sum("k").alias("n"), total(F.col("good")).alias("n_good"), total(F.col("toxic")).alias("n_toxic")
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """All orders of five filters over the folder's documents, by language: too short (A), too repetitive (B), too many
    capitals (C), symbols (D) and copies (E)."""
    counts = count_failures(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return audit_orders(counts, "ABCDE")
