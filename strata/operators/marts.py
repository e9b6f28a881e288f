"""MART operators: new counts by period and geography, built from increments.

Summing running totals is wrong; every report here sums the per-observation
increments of ``series.series_increments`` (or the equivalent month-end
changes). Aggregations run partial-then-final, so a country holding a large
share of all rows only sends one partial row per task and period through the
shuffle. Windows by country run on pre-aggregated daily or monthly country
rows, whose number per country is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.calendar import Span, days_frame, month_array, months_frame, year_array
from strata.operators.series import observations
from strata.operators.stage import SERIES_KEYS

COUNTRY = "country_region"


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


# ---------------------------------------------------------------- monthly


def month_end_changes(stage: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per series and month with an observation: the change of its running total.

    ``carry`` names further columns of ``stage`` to pass on, which must not differ within a series.

    The series is first reduced to its last observation in each month, and
    only then differenced, so the window sorts about one row per series and
    month instead of one per day. Summed over a month, these changes equal the
    sum of that month's daily increments.
    Columns: keys, year, month, level (month-end value), new_count, is_first
    (the series' first month with an observation).
    """
    return level_changes(month_end_levels_by_series(stage, carry), carry)


def month_end_levels_by_series(stage: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The last observation of each series in each month that has one: keys, carry, year, month, level."""
    last = F.max_by("cumulative", "report_date")
    month = [F.year("report_date").alias("year"), F.month("report_date").alias("month")]
    return observations(stage).groupBy(*SERIES_KEYS, *carry, *month).agg(last.alias("level"))


def level_changes(month_end: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Month-end levels of series next to their change since the series' previous month."""
    w = Window.partitionBy(*SERIES_KEYS).orderBy("year", "month")
    prev = F.lag("level").over(w)
    return month_end.select(
        *SERIES_KEYS,
        "year",
        "month",
        "level",
        (F.col("level") - F.coalesce(prev, F.lit(0))).alias("new_count"),
        (F.row_number().over(w) == 1).alias("is_first"),
        *carry,
    )


def monthly_new_counts(changes: DataFrame, span: Span) -> DataFrame:
    """Total new count per calendar month of the span, 0 for months without change."""
    spark = changes.sparkSession
    sums = changes.groupBy("year", "month").agg(F.sum("new_count").alias("new_count"))
    months = F.broadcast(months_frame(spark, span))
    return months.join(sums, ["year", "month"], "left").select("year", "month", _zero("new_count"))


def _group_months(changes: DataFrame, span: Span, by: tuple[str, ...] = (COUNTRY,)) -> DataFrame:
    """Every month of the span for every group (country, unless ``by`` names other columns) with an observation, with its sums.

    The group's per-month sums are gathered into one map per group (at
    most one entry per month of the span, so bounded by the calendar), and
    the literal month list is exploded next to it: every group gets every
    month without a join and without reading its input twice.
    Columns: by, year, month, new_count, n_new_series (0 where absent),
    first_idx (the group's first month as year * 12 + month - 1).
    """
    sums = changes.groupBy(*by, _month_index().alias("idx")).agg(
        F.sum("new_count").alias("n"), F.count_if("is_first").alias("f")
    )
    per_group = sums.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("idx", F.struct("n", "f")))).alias("by_month"),
        F.min("idx").alias("first_idx"),
    )
    grid = per_group.select(*by, "by_month", "first_idx", F.inline(month_array(span)))
    cell = F.try_element_at(F.col("by_month"), _month_index())
    return grid.select(
        *by,
        "year",
        "month",
        F.coalesce(cell["n"], F.lit(0)).cast("bigint").alias("new_count"),
        F.coalesce(cell["f"], F.lit(0)).cast("bigint").alias("n_new_series"),
        "first_idx",
    )


def monthly_new_by(changes: DataFrame, span: Span, by: tuple[str, ...]) -> DataFrame:
    """New count per group of series and month of the span, 0 where the group has no change.

    ``by`` names the columns of ``changes`` that make a group; a NULL is a value of its own.
    """
    return _group_months(changes, span, by).select(*by, "year", "month", "new_count")


def monthly_new_by_country(changes: DataFrame, span: Span) -> DataFrame:
    """New count per country and month of the span, 0 where the country has no change."""
    return monthly_new_by(changes, span, (COUNTRY,))


def period_totals(monthly: DataFrame) -> DataFrame:
    """Monthly rows plus one yearly subtotal row per year (month NULL)."""
    rolled = monthly.rollup("year", "month").agg(
        F.sum("new_count").cast("bigint").alias("new_count"),
        F.grouping("year").alias("gy"),
        F.grouping("month").alias("gm"),
    )
    return rolled.where(F.col("gy") == 0).select(
        "year", "month", (F.col("gm") == 1).alias("is_subtotal"), "new_count"
    )


def yearly_new_counts(monthly: DataFrame) -> DataFrame:
    """Total new count per year, from the monthly mart (one row per month, so tiny)."""
    return monthly.groupBy("year").agg(F.sum("new_count").cast("bigint").alias("new_count"))


def yearly_new_by_country(changes: DataFrame, span: Span) -> DataFrame:
    """New count per country and year of the span, 0 where nothing falls in the year."""
    sums = changes.groupBy(COUNTRY, "year").agg(F.sum("new_count").alias("n"))
    per_country = sums.groupBy(COUNTRY).agg(F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias("by_year"))
    grid = per_country.select(COUNTRY, "by_year", F.explode(year_array(span)).alias("year"))
    return grid.select(
        COUNTRY, "year", F.coalesce(F.try_element_at("by_year", F.col("year")), F.lit(0)).cast("bigint").alias("new_count")
    )


def country_share_by_month(by_country: DataFrame) -> DataFrame:
    """Each country's share of the month's total new count (NULL when the total is 0).

    The month's total is a window sum over the month's country rows (one row
    per country), so the per-country input is read once.
    """
    total = F.sum("new_count").over(Window.partitionBy("year", "month")).cast("bigint")
    framed = by_country.select(COUNTRY, "year", "month", "new_count", total.alias("global_count"))
    share = F.when(F.col("global_count") != 0, F.col("new_count") / F.col("global_count"))
    return framed.select("*", share.cast("double").alias("share"))


def _month_index(year="year", month="month"):
    return F.col(year) * 12 + F.col(month) - 1


def month_over_month_change(by_country: DataFrame) -> DataFrame:
    """Each country's month next to the preceding calendar month (NULL at the start)."""
    w = Window.partitionBy(COUNTRY).orderBy("year", "month")
    prev = F.lag(F.struct(_month_index().alias("idx"), F.col("new_count").alias("n"))).over(w)
    framed = by_country.withColumn("prev", prev)
    previous = F.when(F.col("prev.idx") == _month_index() - 1, F.col("prev.n"))
    out = framed.select(COUNTRY, "year", "month", "new_count", previous.alias("previous_count"))
    return out.select(
        "*",
        (F.col("new_count") - F.col("previous_count")).alias("change"),
        F.when(F.col("previous_count") != 0, F.col("new_count") / F.col("previous_count")).cast("double").alias("ratio"),
    )


def year_over_year_by_month(by_country: DataFrame, first_year: int) -> DataFrame:
    """Each country's month against the same month one year earlier, from the second year on."""
    w = Window.partitionBy(COUNTRY, "month").orderBy("year")
    prev = F.lag(F.struct(F.col("year").alias("y"), F.col("new_count").alias("n"))).over(w)
    framed = by_country.withColumn("prev", prev)
    last_year = F.when(F.col("prev.y") == F.col("year") - 1, F.col("prev.n"))
    out = framed.where(F.col("year") > first_year).select(
        COUNTRY, "year", "month", "new_count", last_year.alias("last_year_count")
    )
    return out.withColumn("change", F.col("new_count") - F.col("last_year_count"))


def top_countries_by_month(by_country: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with the largest new count in each month (ties by name).

    The rank filter lets Spark keep only the top k per month inside each task
    before the shuffle (a window group limit).
    """
    w = Window.partitionBy("year", "month").orderBy(F.col("new_count").desc(), F.col(COUNTRY).asc())
    ranked = by_country.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("year", "month", F.col("rank").cast("int"), COUNTRY, "new_count")


def month_end_levels(changes: DataFrame, span: Span) -> DataFrame:
    """Running total per country at each month end, stopped series keeping their level.

    A series' month-end level is the sum of its changes so far, so a
    country's level is the running sum of its monthly new counts, and its
    series count is the running count of series by first month. Both run on
    per-country monthly rows (bounded by the calendar), never on per-series rows.
    """
    months = _group_months(changes, span).where(_month_index() >= F.col("first_idx"))
    w = Window.partitionBy(COUNTRY).orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        COUNTRY,
        "year",
        "month",
        F.sum("new_count").over(w).cast("bigint").alias("level"),
        F.sum("n_new_series").over(w).cast("bigint").alias("n_series"),
    )


# ---------------------------------------------------------------- daily


def daily_new_counts(increments: DataFrame, span: Span) -> DataFrame:
    """Total new count per calendar day of the span, 0 for days without change."""
    spark = increments.sparkSession
    sums = increments.groupBy("report_date").agg(F.sum("increment").alias("new_count"))
    days = F.broadcast(days_frame(spark, span))
    return days.join(sums, "report_date", "left").select("report_date", _zero("new_count"))


def daily_new_by_country(increments: DataFrame) -> DataFrame:
    """New count and observed series per country and day with an observation.

    Also n_new_series: how many of the country's series were observed for the
    first time that day (their previous value is absent).
    """
    return increments.groupBy(COUNTRY, "report_date").agg(
        F.sum("increment").alias("new_count"),
        F.count(F.lit(1)).alias("n_series"),
        F.count_if(F.col("previous_cumulative").isNull()).alias("n_new_series"),
    )


def weekly_new_counts(increments: DataFrame, span: Span) -> DataFrame:
    """New count per Monday-to-Sunday week touching the span, 0 for weeks without change."""
    spark = increments.sparkSession
    week = F.date_trunc("week", F.col("report_date")).cast("date")
    sums = increments.groupBy(week.alias("week_start")).agg(F.sum("increment").alias("new_count"))
    weeks = days_frame(spark, span).select(week.alias("week_start")).distinct()
    return F.broadcast(weeks).join(sums, "week_start", "left").select("week_start", _zero("new_count"))


def country_daily_grid(daily_by_country: DataFrame, span: Span) -> DataFrame:
    """Every day from each country's first observation to the span's last day, with its counts.

    The country's daily rows are gathered into one map per country (at most
    one entry per day of the span), and its days are generated with
    ``sequence``: missing days count 0, with no join and one read of the input.
    Columns: country, report_date, new_count, n_series, n_new_series.
    """
    per_country = daily_by_country.groupBy(COUNTRY).agg(
        F.map_from_entries(
            F.collect_list(F.struct("report_date", F.struct("new_count", "n_series", "n_new_series")))
        ).alias("by_day"),
        F.min("report_date").alias("first_day"),
    )
    grid = per_country.select(
        COUNTRY, "by_day", F.explode(F.sequence("first_day", F.lit(span.last_day))).alias("report_date")
    )
    cell = F.try_element_at(F.col("by_day"), F.col("report_date"))
    return grid.select(
        COUNTRY,
        "report_date",
        F.coalesce(cell["new_count"], F.lit(0)).cast("bigint").alias("new_count"),
        F.coalesce(cell["n_series"], F.lit(0)).cast("bigint").alias("n_series"),
        F.coalesce(cell["n_new_series"], F.lit(0)).cast("bigint").alias("n_new_series"),
    )


def rolling_7day_by_country(daily_grid: DataFrame) -> DataFrame:
    """Trailing seven-day sum and mean of each country's daily counts."""
    w = Window.partitionBy(COUNTRY).orderBy("report_date").rowsBetween(-6, Window.currentRow)
    s = F.sum("new_count").over(w)
    return daily_grid.select(
        COUNTRY, "report_date", "new_count", s.cast("bigint").alias("sum_7d"), (s / 7.0).cast("double").alias("avg_7d")
    )


def peak_day_by_country(daily_by_country: DataFrame) -> DataFrame:
    """Each country's day with the largest new count (earliest on ties) and its total."""
    best = F.max_by("report_date", F.struct(F.col("new_count"), F.negate(F.unix_date("report_date"))))
    return daily_by_country.groupBy(COUNTRY).agg(
        best.alias("peak_date"), F.max("new_count").alias("peak_count"), F.sum("new_count").alias("total")
    )


def country_daily_levels(daily_grid: DataFrame) -> DataFrame:
    """Daily running total per country: the sum of each series' last known value.

    Computed as the running sum of the country's daily counts and the running
    count of series by first observation day, on per-country daily rows.
    """
    w = Window.partitionBy(COUNTRY).orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily_grid.select(
        COUNTRY,
        "report_date",
        F.sum("new_count").over(w).cast("bigint").alias("level"),
        F.sum("n_new_series").over(w).cast("bigint").alias("n_series"),
    )


def weekday_profile(increments: DataFrame) -> DataFrame:
    """How each country's new counts spread over ISO weekdays 1 (Monday) to 7 (Sunday)."""
    iso_day = (F.weekday("report_date") + 1).cast("int")
    sums = increments.groupBy(COUNTRY, iso_day.alias("weekday")).agg(F.sum("increment").alias("n"))
    per_country = sums.groupBy(COUNTRY).agg(
        F.map_from_entries(F.collect_list(F.struct("weekday", "n"))).alias("by_day"), F.sum("n").alias("total")
    )
    grid = per_country.select(COUNTRY, "by_day", "total", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday"))
    n = F.coalesce(F.try_element_at(F.col("by_day"), F.col("weekday")), F.lit(0)).cast("bigint")
    share = F.when(F.col("total") != 0, n / F.col("total"))
    return grid.select(COUNTRY, "weekday", n.alias("new_count"), share.cast("double").alias("share"))


def series_statistics(increments: DataFrame) -> DataFrame:
    """Count, sum, extremes and mean of each country's increments.

    Aggregated per series first, then per country, so a large country is
    combined from per-series partials.
    """
    per_series = increments.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("increment").alias("s"),
        F.min("increment").alias("lo"),
        F.max("increment").alias("hi"),
    )
    agg = per_series.groupBy(COUNTRY).agg(
        F.count(F.lit(1)).alias("n_series"),
        F.sum("n").alias("n_observations"),
        F.sum("s").alias("total"),
        F.min("lo").alias("min_increment"),
        F.max("hi").alias("max_increment"),
    )
    return agg.withColumn("mean_increment", (F.col("total") / F.col("n_observations")).cast("double"))
