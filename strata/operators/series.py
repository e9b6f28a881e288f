"""Per-series operators over STAGE: observations, increments and series facts.

A series is one (country_region, province_state) pair; a NULL province is a
value of its own. A series holds at most one row per calendar day, so neither its
array of days nor a window by series grows with the data set. Changes between
observations are taken inside that array (``stage.series_histories``), which costs neither
a sort nor a shuffle; from STAGE as stored they are taken by a window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.stage import SERIES_KEYS


def observations(stage: DataFrame) -> DataFrame:
    """STAGE rows that carry a value."""
    return stage.where(F.col("cumulative").isNotNull())


def _by_date():
    return Window.partitionBy(*SERIES_KEYS).orderBy("report_date")


def observation_pairs(histories: DataFrame) -> DataFrame:
    """Each observation of ``stage.series_histories`` next to the series' previous one (NULL for the first).

    Columns: keys, report_date, cumulative, previous_date, previous_cumulative.
    """
    earlier = F.slice("days", F.lit(1), F.size("days") - 1)
    none = F.expr("array(CAST(NULL AS struct<report_date: date, cumulative: bigint>))")
    pairs = F.arrays_zip(F.col("days").alias("day"), F.concat(none, earlier).alias("previous"))
    return histories.select(*SERIES_KEYS, F.inline(pairs)).select(
        *SERIES_KEYS, "day.*", F.col("previous.report_date").alias("previous_date"), F.col("previous.cumulative").alias("previous_cumulative")
    )


def pair_increments(pairs: DataFrame) -> DataFrame:
    """``series_increments`` from each series' pairs of successive observations."""
    return pairs.select(
        *SERIES_KEYS,
        "report_date",
        F.year("report_date").alias("year"),
        "cumulative",
        "previous_cumulative",
        (F.col("cumulative") - F.coalesce("previous_cumulative", F.lit(0))).alias("increment"),
    )


def series_increments(stage: DataFrame) -> DataFrame:
    """Per-observation changes of each series' running total, across tables, from STAGE as stored.

    The first observation counts in full (a baseline of 0); downward
    revisions stay as negative changes; days without a value get no row and
    their change lands on the next observation.
    Columns: keys, report_date, year, cumulative, previous_cumulative, increment.
    """
    prev = F.lag("cumulative").over(_by_date())
    return observations(stage).select(
        *SERIES_KEYS,
        "report_date",
        "year",
        "cumulative",
        prev.alias("previous_cumulative"),
        (F.col("cumulative") - F.coalesce(prev, F.lit(0))).alias("increment"),
    )


def observations_since(stage: DataFrame, first_day: dt.date) -> DataFrame:
    """The observations from a day on, and each series' last one before it, which the first change after it counts from."""
    observed = observations(stage).select(*SERIES_KEYS, "report_date", "cumulative")
    earlier = F.col("report_date") < F.lit(first_day)
    last = observed.where(earlier).groupBy(*SERIES_KEYS).agg(
        F.max("report_date").alias("report_date"), F.max_by("cumulative", "report_date").alias("cumulative")
    )
    return observed.where(~earlier).unionByName(last).withColumn("year", F.year("report_date"))


def latest_snapshot(stage: DataFrame) -> DataFrame:
    """The latest observation of every series: last_date and its cumulative."""
    return (
        observations(stage)
        .groupBy(*SERIES_KEYS)
        .agg(F.max("report_date").alias("last_date"), F.max_by("cumulative", "report_date").alias("cumulative"))
    )


def series_first_report(stage: DataFrame) -> DataFrame:
    """When each series was first observed and first reported a positive total."""
    return (
        observations(stage)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min("report_date").alias("first_observed"),
            F.min(F.when(F.col("cumulative") > 0, F.col("report_date"))).alias("first_positive"),
            F.min_by("year", "report_date").alias("first_year"),
        )
    )


def stale_series(stage: DataFrame, end_day) -> DataFrame:
    """Series whose last observation is before ``end_day``, with days of silence."""
    snap = latest_snapshot(stage)
    return snap.where(F.col("last_date") < F.lit(end_day)).select(
        *SERIES_KEYS,
        "last_date",
        F.col("cumulative").alias("last_cumulative"),
        F.datediff(F.lit(end_day), F.col("last_date")).alias("days_silent"),
    )


def reconcile_increments(increments: DataFrame) -> DataFrame:
    """Per series: its increments' sum next to its last running total (they must agree)."""
    return increments.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.max("report_date").alias("last_date"),
        F.max_by("cumulative", "report_date").alias("last_cumulative"),
        F.sum("increment").alias("increment_sum"),
    )


def downward_revisions(increments: DataFrame) -> DataFrame:
    """Observations whose running total went down, with the value they replaced."""
    return increments.where(F.col("increment") < 0).select(
        *SERIES_KEYS, "report_date", "previous_cumulative", "cumulative", "increment"
    )


def revision_summary_by_country(increments: DataFrame) -> DataFrame:
    """How much each country's totals were revised downward.

    Per country: n_observations, n_revisions (observations whose running
    total went down), n_series_revised, amount_revised (the sum of those
    drops, as a positive number) and revised_share (n_revisions per
    observation). Aggregated per series first, then per country.
    """
    down = F.col("increment") < 0
    per_series = increments.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(down).alias("r"),
        F.sum(F.when(down, -F.col("increment")).otherwise(F.lit(0))).alias("a"),
    )
    per_country = per_series.groupBy("country_region").agg(
        F.sum("n").cast("bigint").alias("n_observations"),
        F.sum("r").cast("bigint").alias("n_revisions"),
        F.count_if(F.col("r") > 0).alias("n_series_revised"),
        F.sum("a").cast("bigint").alias("amount_revised"),
    )
    return per_country.withColumn("revised_share", (F.col("n_revisions") / F.col("n_observations")).cast("double"))


def reporting_gaps(stage: DataFrame) -> DataFrame:
    """Runs of calendar days without an observation strictly inside a series' span."""
    prev = F.lag("report_date").over(_by_date())
    obs = observations(stage).select(*SERIES_KEYS, "report_date", prev.alias("prev_date"))
    return obs.where(F.datediff("report_date", "prev_date") > 1).select(
        *SERIES_KEYS,
        F.date_add("prev_date", 1).alias("gap_start"),
        F.date_sub("report_date", 1).alias("gap_end"),
        (F.datediff("report_date", "prev_date") - 1).cast("int").alias("n_days"),
    )


def longest_growth_streak(histories: DataFrame) -> DataFrame:
    """Each series' longest run of consecutive observations with positive increments.

    Runs lie between the observations that added nothing, whose places are found inside the series' array of days
    (``stage.series_histories``), so the long rows are neither made nor sorted. Ties go to the earliest run.
    """
    levels = F.col("days.cumulative")
    before = F.concat(F.expr("array(0L)"), F.slice(levels, F.lit(1), F.size("days") - 1))
    steps = F.arrays_zip(levels.alias("level"), before.alias("before"))
    stops = F.array_compact(F.transform(steps, lambda x, i: F.when(x["level"] <= x["before"], i)))
    runs = F.arrays_zip(F.concat(F.array(F.lit(-1)), "stops").alias("low"), F.concat("stops", F.array(F.size("days"))).alias("high"))
    sized = F.transform(runs, lambda r: F.struct((r["high"] - r["low"] - 1).alias("n_observations"), F.negate(r["low"]).alias("first")))
    longest = histories.withColumn("stops", stops).withColumn("run", F.array_max(sized)).where("run.n_observations > 0")
    # Places count from 1 in element_at; the run's first observation is at low + 2 = 2 - first.
    first = F.lit(2) - F.col("run.first")
    start, end = F.element_at("days", first), F.element_at("days", first + F.col("run.n_observations") - 1)
    level_before = F.when(first > 1, F.get("days", first - 2)["cumulative"]).otherwise(F.lit(0))
    return longest.select(
        *SERIES_KEYS,
        start["report_date"].alias("streak_start"),
        end["report_date"].alias("streak_end"),
        F.col("run.n_observations").alias("n_observations"),
        (end["cumulative"] - level_before).alias("added"),
    )


def interpolate_missing_days(pairs: DataFrame) -> DataFrame:
    """A gap-free daily value per series between its first and last observation.

    Each observation generates itself plus the missing days since the one before it,
    filled linearly; one generator, one read of the pairs.
    """
    span = F.coalesce(F.datediff("report_date", "previous_date"), F.lit(1))
    steps = pairs.select("*", span.alias("span"), F.explode(F.sequence(F.lit(1), span)).alias("k"))
    before = F.col("previous_cumulative")
    filled = before + (F.col("cumulative") - before) * F.col("k") / F.col("span")
    observed = F.col("k") == F.col("span")
    return steps.select(
        *SERIES_KEYS,
        F.date_sub("report_date", F.col("span") - F.col("k")).alias("report_date"),
        F.when(observed, F.col("cumulative").cast("double")).otherwise(filled).alias("value"),
        observed.alias("observed"),
    )


def series_presence_by_year(series_rows: DataFrame) -> DataFrame:
    """Which yearly tables each series appears in (conflicting rows count as present)."""
    years = (
        series_rows.where(F.col("country_region").isNotNull())
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count_distinct("year").cast("int").alias("n_years"),
        )
    )
    return years.withColumn("skipped", (F.col("last_year") - F.col("first_year") + 1) > F.col("n_years"))
