"""Cheap estimates, per-country top-k and sampling over series.

Sketch aggregates (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) merge partial sketches per task, so their shuffle size depends on
the number of groups, not rows. Top-k and sampling use a ranked window with
a rank filter, which Spark turns into a per-task group limit before the
shuffle: a country with a third of all series sends at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.series import observations
from strata.operators.stage import SERIES_KEYS

COUNTRY = "country_region"


def approx_series_by_country(stage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct series with an observation per country (HyperLogLog++).

    The province alone identifies a series within its country; it is wrapped
    in a struct so that a NULL province is counted as a value.
    """
    est = F.approx_count_distinct(F.struct("province_state"), rsd)
    return (
        observations(stage)
        .groupBy(COUNTRY)
        .agg(est.cast("double").alias("n_series_estimate"))
    )


def approx_daily_count_quantiles(daily_by_country: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th percentile of each country's daily new counts.

    The rank error of ``percentile_approx`` is at most 1/accuracy of the count.
    """
    q = F.percentile_approx("new_count", [0.5, 0.9], accuracy)
    return daily_by_country.groupBy(COUNTRY).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        COUNTRY, "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )


def heavy_hitter_series(snapshot: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Series whose latest total is at least ``min_share`` of the sum over all series.

    The share is computed exactly: the grand total is a scalar subquery (one
    value), so the result carries no estimation error at all. The weights
    (one row per series) are checkpointed first, so the total and the
    shares read them instead of rebuilding STAGE twice.
    """
    weights = snapshot.select(*SERIES_KEYS, "cumulative").checkpoint(eager=True)
    total = weights.agg(F.sum("cumulative")).scalar()
    share = F.try_divide("cumulative", total)
    return weights.select(*SERIES_KEYS, share.cast("double").alias("share_estimate")).where(
        F.col("share_estimate") >= min_share
    )


def top_series_by_country(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """The k series with the largest latest total in each country (ties by province, NULL first)."""
    w = Window.partitionBy(COUNTRY).orderBy(F.col("cumulative").desc(), F.col("province_state").asc_nulls_first())
    ranked = snapshot.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        COUNTRY, F.col("rank").cast("int"), "province_state", "cumulative", "last_date"
    )


def sample_series_per_country(snapshot: DataFrame, k: int = 5, seed: int | None = None) -> DataFrame:
    """A uniform random sample of min(k, n) series from every country, without replacement.

    Every series draws an independent uniform number; the k smallest draws of
    a country form a uniform sample of its series.
    """
    draw = F.rand(seed) if seed is not None else F.rand()
    w = Window.partitionBy(COUNTRY).orderBy("draw")
    ranked = snapshot.withColumn("draw", draw).withColumn("pick", F.row_number().over(w))
    return ranked.where(F.col("pick") <= k).select(*SERIES_KEYS, "last_date", "cumulative")
