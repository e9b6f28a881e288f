"""Statistical views of the series: repairs, fits, forecasts, clusters and estimates.

Everything runs on per-series or per-country groups whose size is bounded by
the calendar (one row per day at most), after the data has been reduced by
Spark's partial aggregations. The only Python in the hot path is the
pool-adjacent-violators fit of ``monotone_repair``, which gets the revised
series only, many to an Arrow batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.calendar import Span
from strata.operators.series import observations
from strata.operators.stage import SERIES_KEYS

COUNTRY = "country_region"


# ---------------------------------------------------------------- isotonic repair


def isotonic_fit(values: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` in squared error (pool adjacent violators)."""
    means: list[float] = []
    weights: list[int] = []
    for v in values.astype(float):
        means.append(v)
        weights.append(1)
        while len(means) > 1 and means[-2] > means[-1]:
            w = weights[-2] + weights[-1]
            m = (means[-2] * weights[-2] + means[-1] * weights[-1]) / w
            means[-2:] = [m]
            weights[-2:] = [w]
    return np.repeat(np.array(means), np.array(weights))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _isotonic_fits(totals: pd.Series) -> pd.Series:
    return totals.map(lambda values: None if values is None else isotonic_fit(values))


def monotone_repair(histories: DataFrame) -> DataFrame:
    """Each series' running totals replaced by the closest never-decreasing sequence.

    A series comes as one list (``stage.series_histories``). Only lists
    that decrease somewhere are sent to Python; the others keep their values.
    """
    totals = F.col("days.cumulative")
    revised = F.when(F.array_sort(totals) != totals, totals)
    fitted = histories.withColumn("repaired", F.coalesce(_isotonic_fits(revised), totals.cast("array<double>")))
    rows = F.arrays_zip(
        F.col("days.report_date").alias("report_date"), totals.alias("cumulative"), F.col("repaired").alias("repaired")
    )
    return fitted.select(*SERIES_KEYS, F.inline(rows))


# ---------------------------------------------------------------- fits on daily country counts


def growth_rate_fit(country_days: DataFrame) -> DataFrame:
    """Least-squares slope of ln(1 + daily count) on the day of month, per country and month.

    Days with negative counts are left out; the slope is NULL below two days.
    """
    usable = country_days.where(F.col("new_count") >= 0).select(
        COUNTRY,
        F.year("report_date").cast("int").alias("year"),
        F.month("report_date").cast("int").alias("month"),
        F.dayofmonth("report_date").cast("double").alias("x"),
        F.log1p(F.col("new_count").cast("double")).alias("y"),
    )
    fit = usable.groupBy(COUNTRY, "year", "month").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"), F.regr_slope("y", "x").alias("slope")
    )
    return fit.select(
        COUNTRY, "year", "month", "n_days", F.when(F.col("n_days") >= 2, F.col("slope")).cast("double").alias("slope")
    )


def forecast_country_new_counts(
    country_days: DataFrame, horizon: int = 14, history: int = 14, season: int = 28
) -> DataFrame:
    """Daily new counts for the next ``horizon`` days per country.

    Model: a log-linear trend fitted by weighted least squares to all days,
    times a weekday factor (the weekday's weighted mean against the overall
    one), so weekend reporting gaps carry into the forecast. A day's weight
    falls by a factor e with every ``history`` days of age in the trend, and
    with every ``season`` days in the factor. Predictions are never negative.

    One pass: each country's days (bounded by the calendar) are gathered into one row, the fit and the factors are computed on that list
    with array functions, and the future days are generated next to it.
    """
    last_day = F.max("report_date").over(Window.partitionBy(COUNTRY))
    all_days = country_days.select(
        COUNTRY, "report_date", F.greatest("new_count", F.lit(0)).alias("n"), last_day.alias("last_day")
    )
    per_country = all_days.groupBy(COUNTRY).agg(
        F.max("last_day").alias("last_day"),
        F.collect_list(F.struct(F.datediff("last_day", "report_date").alias("age"), "report_date", "n")).alias("days"),
    )

    def mean(days):
        """The mean count of some days, the latest weighing most."""
        weight = lambda d: F.exp(-d["age"] / season)
        total = F.aggregate(days, F.lit(0.0), lambda acc, d: acc + d["n"] * weight(d))
        return total / F.aggregate(days, F.lit(0.0), lambda acc, d: acc + weight(d))

    zero = F.struct(*[F.lit(0.0).alias(k) for k in ("k", "sx", "sy", "sxx", "sxy")])

    def add(acc, d):
        x = -d["age"].cast("double")
        y = F.log1p(d["n"].cast("double"))
        w = F.exp(x / history)
        return F.struct(
            (acc["k"] + w).alias("k"),
            (acc["sx"] + w * x).alias("sx"),
            (acc["sy"] + w * y).alias("sy"),
            (acc["sxx"] + w * x * x).alias("sxx"),
            (acc["sxy"] + w * x * y).alias("sxy"),
        )

    sums = F.aggregate("days", zero, add)
    overall = mean(F.col("days"))
    fitted = per_country.select(COUNTRY, "last_day", "days", sums.alias("s"), overall.alias("overall"))
    k, sx, sy, sxx, sxy = (F.col(f"s.{c}") for c in ("k", "sx", "sy", "sxx", "sxy"))
    denom = k * sxx - sx * sx
    slope = F.when((F.size("days") >= 2) & (denom > 0), (k * sxy - sx * sy) / denom)
    intercept = (sy - F.coalesce(slope, F.lit(0.0)) * sx) / k
    steps = fitted.select(
        COUNTRY,
        "last_day",
        "days",
        "overall",
        slope.alias("slope"),
        intercept.alias("intercept"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    ).withColumn("report_date", F.date_add("last_day", F.col("step")))
    same_weekday = F.filter("days", lambda d: F.weekday(d["report_date"]) == F.weekday(F.col("report_date")))
    factor = F.when((F.col("overall") > 0) & (F.size(same_weekday) > 0), mean(same_weekday) / F.col("overall")).otherwise(1.0)
    level = F.col("intercept") + F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("step")
    return steps.select(
        COUNTRY,
        "report_date",
        F.col("step").cast("int").alias("days_ahead"),
        F.greatest(F.expm1(level) * factor, F.lit(0.0)).cast("double").alias("forecast"),
        F.coalesce(F.col("slope"), F.lit(0.0)).cast("double").alias("daily_growth_log"),
    )


def backtest_forecast(country_days: DataFrame, span: Span, horizon: int = 14, history: int = 14, season: int = 28) -> DataFrame:
    """What ``forecast_country_new_counts`` would have said on the first day of each month, next to what came.

    A cut-off is the first day of a month with earlier days and ``horizon`` days from it on in the span. For each, and for
    each country with an observation before it: the next ``horizon`` days from the cut-off on, with the actual count and
    the forecast from all days before the cut-off.

    The fits for all cut-offs come from one pass over a country's days: the model's weights fall exponentially with age, so
    sums up to any day are running sums, and the common factor between two days' weights cancels out. (The sums
    hold calendars of up to about 25 years.)
    """
    before = Window.partitionBy(COUNTRY).orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy(COUNTRY).orderBy("report_date").rowsBetween(0, horizon - 1)
    x = F.datediff("report_date", F.lit(span.first_day)).cast("double")
    n = F.greatest("new_count", F.lit(0)).cast("double")
    trend, recent, y = F.exp(x / history), F.exp(x / season), F.log1p(n)
    sums = {"k": trend, "sx": trend * x, "sy": trend * y, "sxx": trend * x * x, "sxy": trend * x * y, "weight": recent, "total": recent * n}
    weekday = lambda term: F.array(*[F.sum(F.when(F.weekday("report_date") == d, term).otherwise(0.0)).over(before) for d in range(7)])
    cutoffs = country_days.select(
        COUNTRY,
        F.col("report_date").alias("cutoff"),
        F.count(F.lit(1)).over(before).alias("days"),
        *[F.sum(term).over(before).alias(name) for name, term in sums.items()],
        weekday(recent).alias("weekday_weight"),
        weekday(recent * n).alias("weekday_total"),
        F.collect_list("new_count").over(ahead).alias("actuals"),
    ).where((F.dayofmonth("cutoff") == 1) & (F.col("days") > 0) & (F.size("actuals") == horizon))
    spread = F.col("k") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((F.col("days") >= 2) & (spread > 0), (F.col("k") * F.col("sxy") - F.col("sx") * F.col("sy")) / spread).otherwise(0.0)
    fitted = cutoffs.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("k"))
    steps = fitted.select("*", F.posexplode("actuals").alias("step", "actual")).withColumn("report_date", F.date_add("cutoff", F.col("step")))
    level = F.col("intercept") + F.col("slope") * F.datediff("report_date", F.lit(span.first_day))
    own = lambda name: F.col(name)[F.weekday("report_date")]
    factor = F.when(
        (F.col("total") > 0) & (own("weekday_weight") > 0), own("weekday_total") / own("weekday_weight") / (F.col("total") / F.col("weight"))
    ).otherwise(1.0)
    return steps.select(COUNTRY, "cutoff", "report_date", "actual", F.greatest(F.expm1(level) * factor, F.lit(0.0)).alias("forecast"))


# ---------------------------------------------------------------- waves


def wave_bounds(level: np.ndarray, prominence: float) -> list[tuple[int, int, int]]:
    """First, peak and last index of each wave of a curve; together they cover it.

    A wave's peak stands out from the valleys beside it by at least ``prominence`` times the curve's range; a
    smaller bump belongs to the wave next to it, across the higher of its valleys. A flat curve has no wave.
    """
    need = prominence * np.ptp(level) if len(level) else 0
    if need <= 0:
        return []
    turns = np.concatenate(([True], level[1:] != level[:-1]))
    at = np.flatnonzero(turns)  # the first day of each run of equal values
    padded = np.concatenate(([-np.inf], level[at], [-np.inf]))
    peaks = at[(padded[1:-1] > padded[:-2]) & (padded[1:-1] > padded[2:])].tolist()
    valleys = [a + int(np.argmin(level[a:b])) for a, b in zip(peaks, peaks[1:])]
    while valleys:
        drops = [min(level[peaks[i]], level[peaks[i + 1]]) - level[v] for i, v in enumerate(valleys)]
        least = int(np.argmin(drops))
        if drops[least] >= need:
            break
        del peaks[least + int(level[peaks[least]] >= level[peaks[least + 1]])], valleys[least]
    return list(zip([0, *valleys], peaks, [*(v - 1 for v in valleys), len(level) - 1]))


def epidemic_waves(country_days: DataFrame, prominence: float = 0.1, min_daily: float = 1.0) -> DataFrame:
    """Each country's epidemic waves: when they start, peak and end, and how many new counts they hold.

    Waves are found on the mean of the seven days around each day, so that weekly reporting makes none. They are numbered
    by date and cover the country's history without gaps, so their counts add up to its total. A country has none
    when its curve is flat or never reaches ``min_daily`` a day. A country's days, bounded by the calendar, are one group.
    """
    week = Window.partitionBy(COUNTRY).orderBy("report_date").rowsBetween(-3, 3)
    smooth = country_days.select(COUNTRY, "report_date", "new_count", F.avg("new_count").over(week).alias("level"))

    def segment(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("report_date", ignore_index=True)
        level = days["level"].to_numpy(float)
        found = wave_bounds(level, prominence) if level.max() >= min_daily else []
        rows = [
            (days[COUNTRY][0], i, *days["report_date"][list(wave)], float(level[wave[1]]), int(days["new_count"][wave[0] : wave[2] + 1].sum()))
            for i, wave in enumerate(found, 1)
        ]
        return pd.DataFrame(rows, columns=[COUNTRY, "wave", "start_date", "peak_date", "end_date", "peak_level", "new_count"])

    schema = f"{COUNTRY} string, wave int, start_date date, peak_date date, end_date date, peak_level double, new_count bigint"
    return smooth.groupBy(COUNTRY).applyInPandas(segment, schema)


def reproduction_number(country_days: DataFrame, generation_days: int = 5) -> DataFrame:
    """Time-varying reproduction number per country and day.

    The ratio of trailing seven-day case sums one generation interval apart,
    R(t) = S7(t) / S7(t - g), a standard growth-based estimate; NULL while
    the earlier sum is not positive or not yet available.
    """
    w = Window.partitionBy(COUNTRY).orderBy("report_date")
    s7 = F.sum("new_count").over(w.rowsBetween(-6, Window.currentRow))
    with_sums = country_days.select(
        COUNTRY, "report_date", "new_count", s7.alias("sum_7d"), F.row_number().over(w).alias("idx")
    )
    prev = F.lag("sum_7d", generation_days).over(w)
    est = with_sums.select("*", prev.alias("sum_7d_prev"))
    r = F.when((F.col("sum_7d_prev") > 0) & (F.col("idx") > 6 + generation_days), F.col("sum_7d") / F.col("sum_7d_prev"))
    return est.select(
        COUNTRY, "report_date", F.col("sum_7d").cast("bigint"), F.col("sum_7d_prev").cast("bigint"), r.cast("double").alias("r_estimate")
    )


# ---------------------------------------------------------------- anomalies


def anomalous_reports(histories: DataFrame, window: int = 14, z: float = 6.0) -> DataFrame:
    """Reported values that look like data errors rather than real changes.

    ``revision``: the running total went down. ``spike``: the increment is more
    than ``z`` (0 or more) standard deviations (taken as 1 at least) above the mean of the
    series' previous ``window`` increments (a backlog dump or a typo), in small
    series as in large ones.
    Both are found inside the series' array of days (``stage.series_histories``), so the long rows are neither made nor
    sorted. The mean follows from two running totals; the deviation is only worked out where the mean leaves it open.
    """

    def level(i: Column) -> Column:
        return F.get("days", i)["cumulative"]

    def increment(i: Column) -> Column:
        return level(i) - F.coalesce(level(i - 1), F.lit(0))

    def report(day: Column, i: Column) -> Column:
        n = F.least(i, F.lit(window))
        total = level(i - 1).cast("double") - F.coalesce(level(i - window - 1), F.lit(0)).cast("double")
        return F.struct(
            day["report_date"].alias("report_date"),
            level(i - 1).alias("previous_cumulative"),
            day["cumulative"].alias("cumulative"),
            increment(i).alias("increment"),
            F.when(n > 0, total / n).alias("recent_mean"),
            n.alias("n"),
            i.alias("i"),
        )

    def deviation(x: Column) -> Column:
        squares = F.aggregate(F.sequence(x["i"] - x["n"], x["i"] - 1), F.lit(0.0), lambda s, k: s + F.pow(increment(k) - x["recent_mean"], F.lit(2.0)))
        return F.sqrt(squares / x["n"])

    above = lambda x, least: (x["n"] >= 7) & (x["increment"] > x["recent_mean"] + least)
    possible = F.filter(F.transform("days", report), lambda x: (x["increment"] < 0) | above(x, F.lit(z)))
    flagged = F.filter(possible, lambda x: (x["increment"] < 0) | above(x, z * F.greatest(deviation(x), F.lit(1.0))))
    return histories.select(*SERIES_KEYS, F.inline(flagged)).select(
        *SERIES_KEYS,
        "report_date",
        "previous_cumulative",
        "cumulative",
        "increment",
        "recent_mean",
        F.when(F.col("increment") < 0, F.lit("revision")).otherwise(F.lit("spike")).alias("reason"),
    )


# ---------------------------------------------------------------- clustering


def trajectory_features(stage: DataFrame, months: list[tuple[int, int]]) -> DataFrame:
    """Each series' curve shape: its month-end level as a share of its latest level.

    One vector per series over the months of the span (0 before the first
    observation), so curves of very different sizes compare by shape.
    """
    obs = observations(stage)
    month_idx = F.year("report_date") * 12 + F.month("report_date") - 1
    month_end = obs.groupBy(*SERIES_KEYS, month_idx.alias("m")).agg(F.max_by("cumulative", "report_date").alias("level"))
    first_m = months[0][0] * 12 + months[0][1] - 1
    n = len(months)
    per_series = month_end.groupBy(*SERIES_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("m", "level"))).alias("levels"),
        F.max_by("level", "m").alias("latest"),
    )
    carried = F.aggregate(
        F.sequence(F.lit(0), F.lit(n - 1)),
        F.array().cast("array<double>"),
        lambda acc, i: F.concat(
            acc,
            F.array(
                F.coalesce(
                    F.element_at(F.col("levels"), i + F.lit(first_m)).cast("double"),
                    F.try_element_at(acc, F.lit(-1)),
                    F.lit(0.0),
                )
            ),
        ),
    )
    scale = F.greatest(F.abs(F.col("latest")).cast("double"), F.lit(1.0))
    shaped = F.transform(carried, lambda v: v / scale)
    return per_series.select(*SERIES_KEYS, array_to_vector(shaped).alias("features"), F.col("latest"))


def cluster_series_trajectories(stage: DataFrame, months: list[tuple[int, int]], k: int = 6, seed: int = 7) -> DataFrame:
    """Group series whose epidemic curves have a similar shape (k-means on curve shapes).

    Distributed k-means (``pyspark.ml``) over one feature row per series;
    returns each series' cluster and its distance to the cluster centre. The
    feature rows are checkpointed, so that fitting and assigning build STAGE once.
    """
    feats = trajectory_features(stage, months).checkpoint()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    centres = model.clusterCenters()
    assigned = model.transform(feats)
    centre_arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    vec = vector_to_array("features")
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(vec, F.element_at(centre_arr, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return assigned.select(*SERIES_KEYS, F.col("cluster").cast("int"), dist.alias("distance"), F.col("latest").alias("latest_cumulative"))
