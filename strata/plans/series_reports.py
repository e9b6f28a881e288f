"""Reports over a landing folder of yearly wide tables, one function per report.

Each function takes a session and the landing folder holding
``raw_2020`` ... ``raw_2023`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import approx, marts, models, quality, series, stage
from strata.operators.stage import SERIES_KEYS
from strata.plans.landing import Landing
from strata.sources import delimited


def stage_long_table(spark: SparkSession, folder: str) -> DataFrame:
    """STAGE: one row per kept series row and day column of every year."""
    return Landing(spark, folder).stage


def series_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Per-observation changes of every series' running total."""
    return Landing(spark, folder).increments.select(*SERIES_KEYS, "report_date", "cumulative", "increment")


def monthly_new_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total new count per calendar month."""
    return Landing(spark, folder).monthly


def monthly_new_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """New count per country and calendar month."""
    return Landing(spark, folder).monthly_by_country


def monthly_new_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """New count per series (country and province) and calendar month."""
    return Landing(spark, folder).monthly_by_series


def recover_conflicting_series(spark: SparkSession, folder: str) -> DataFrame:
    """Day by day, what the rows of series that STAGE leaves out for a year agree on."""
    return stage.recover_conflicting_series(Landing(spark, folder).tables)


def account_for_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """For every yearly table, how many rows reached STAGE, and why the others did not."""
    return quality.account_for_raw_rows(Landing(spark, folder).tables)


def yearly_new_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total new count per calendar year of the span (the yearly mart)."""
    land = Landing(spark, folder)
    return marts.yearly_new_counts(land.monthly)


def period_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly new counts with yearly subtotal rows."""
    return marts.period_totals(Landing(spark, folder).monthly)


def yearly_new_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """New count per country and year."""
    land = Landing(spark, folder)
    return marts.yearly_new_by_country(land.month_changes, land.span)


def country_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's share of each month's total new count."""
    return marts.country_share_by_month(Landing(spark, folder).monthly_by_country)


def month_over_month_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's month against the month before."""
    return marts.month_over_month_change(Landing(spark, folder).monthly_by_country)


def year_over_year_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's month against the same month a year earlier."""
    land = Landing(spark, folder)
    return marts.year_over_year_by_month(land.monthly_by_country, land.span.years[0])


def top_countries_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ten countries with the largest new count in each month."""
    return marts.top_countries_by_month(Landing(spark, folder).monthly_by_country, 10)


def month_end_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Running total per country at each month end."""
    land = Landing(spark, folder)
    return marts.month_end_levels(land.month_changes, land.span)


def daily_new_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total new count per calendar day."""
    land = Landing(spark, folder)
    return marts.daily_new_counts(land.increments, land.span)


def daily_new_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """New count per country and observed day."""
    return Landing(spark, folder).daily_by_country.select("country_region", "report_date", "new_count", "n_series")


def weekly_new_counts(spark: SparkSession, folder: str) -> DataFrame:
    """New count per Monday-to-Sunday week."""
    land = Landing(spark, folder)
    return marts.weekly_new_counts(land.increments, land.span)


def rolling_7day_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day sum and mean of each country's daily counts."""
    return marts.rolling_7day_by_country(Landing(spark, folder).country_days)


def peak_day_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's peak day."""
    return marts.peak_day_by_country(Landing(spark, folder).daily_by_country)


def country_daily_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Daily running total per country."""
    return marts.country_daily_levels(Landing(spark, folder).country_days)


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """New counts per ISO weekday and country."""
    return marts.weekday_profile(Landing(spark, folder).increments)


def series_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each country's increments."""
    return marts.series_statistics(Landing(spark, folder).increments)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The latest observation of every series."""
    return Landing(spark, folder).snapshot


def series_first_report(spark: SparkSession, folder: str) -> DataFrame:
    """First observation and first positive total of every series."""
    return series.series_first_report(Landing(spark, folder).stage)


def stale_series(spark: SparkSession, folder: str) -> DataFrame:
    """Series that stopped reporting before the last landed day."""
    land = Landing(spark, folder)
    return series.stale_series(land.stage, land.span.last_day)


def reconcile_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, its increments' sum next to its last running total."""
    return series.reconcile_increments(Landing(spark, folder).increments)


def downward_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Observations where a running total went down."""
    return series.downward_revisions(Landing(spark, folder).increments)


def revision_summary_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """How often and by how much each country's totals were revised downward."""
    return series.revision_summary_by_country(Landing(spark, folder).increments)


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days without a value inside each series' reporting period."""
    return series.reporting_gaps(Landing(spark, folder).stage)


def longest_growth_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' longest run of growing observations."""
    return series.longest_growth_streak(Landing(spark, folder).histories)


def interpolate_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free daily values per series, filled linearly."""
    return series.interpolate_missing_days(Landing(spark, folder).pairs)


def series_presence_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Which yearly tables each series appears in."""
    return series.series_presence_by_year(stage.landed_rows(Landing(spark, folder).tables))


def top_provinces_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The five series with the largest latest total in each country."""
    return approx.top_series_by_country(Landing(spark, folder).snapshot, 5)



# ---------------------------------------------------------------- estimates and models


def approx_series_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct series per country."""
    return approx.approx_series_by_country(Landing(spark, folder).stage)


def approx_daily_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile of each country's daily counts."""
    return approx.approx_daily_count_quantiles(Landing(spark, folder).daily_by_country)


def heavy_hitter_series(spark: SparkSession, folder: str) -> DataFrame:
    """Series holding at least a thousandth of all cases."""
    return approx.heavy_hitter_series(Landing(spark, folder).snapshot)


def sample_series_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """A random sample of up to five series per country."""
    return approx.sample_series_per_country(Landing(spark, folder).snapshot, 5)


def monotone_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals repaired into never-decreasing sequences."""
    return models.monotone_repair(Landing(spark, folder).histories)


def growth_rate_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Exponential growth rate per country and month."""
    return models.growth_rate_fit(Landing(spark, folder).country_days)


def forecast_country_new_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Two-week forecast of each country's daily new counts."""
    return models.forecast_country_new_counts(Landing(spark, folder).country_days)


def backtest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Two-week forecasts from the first day of each month, next to the counts that came."""
    land = Landing(spark, folder)
    return models.backtest_forecast(land.country_days, land.span)


def epidemic_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's epidemic waves with their dates and sizes."""
    return models.epidemic_waves(Landing(spark, folder).country_days)


def cluster_series_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Series grouped by the shape of their curves."""
    land = Landing(spark, folder)
    return models.cluster_series_trajectories(land.stage, list(land.span.months))


def anomalous_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reported values that look like data errors."""
    return models.anomalous_reports(Landing(spark, folder).histories)


def reproduction_number(spark: SparkSession, folder: str) -> DataFrame:
    """Time-varying reproduction number per country."""
    return models.reproduction_number(Landing(spark, folder).country_days)


# ---------------------------------------------------------------- data quality


def raw_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and covered days of every yearly table."""
    land = Landing(spark, folder)
    return quality.raw_file_manifest(spark, land.tables)


def validate_day_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header problems of every yearly table."""
    return quality.validate_day_headers(spark, Landing(spark, folder).tables)


def blank_day_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Day columns without any usable value."""
    return quality.blank_day_columns(Landing(spark, folder).tables)


def junk_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without a country, counted per table."""
    return quality.junk_row_counts(Landing(spark, folder).tables)


def conflicting_series_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Series with disagreeing rows within one table."""
    return quality.conflicting_series_rows(Landing(spark, folder).tables)


def bad_cell_report(spark: SparkSession, folder: str) -> DataFrame:
    """Blank, padded and unparseable cells per table."""
    return quality.bad_cell_report(Landing(spark, folder).tables)


def unparseable_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every day cell whose text is not a count."""
    return quality.unparseable_cells(Landing(spark, folder).tables)


def key_whitespace_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw key spellings that trimming changes."""
    return quality.key_whitespace_variants(Landing(spark, folder).tables)


def series_count_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, series and kept series per country and table."""
    return quality.series_count_by_country_year(Landing(spark, folder).tables)



def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The landed yearly files of the folder with size and modification time."""
    return delimited.file_manifest(spark, folder, "raw_*")


# ---------------------------------------------------------------- expected results in SQL
#
# Independent statements of the reports above in DuckDB SQL, over the yearly
# tables registered as views raw_2020 ... raw_2023. They reshape each table
# with UNPIVOT and difference with a per-day window, a different route from
# the Spark plans, and serve as the tests' expected results.

_YEAR_CTE = r"""
k{y} AS (
  SELECT DISTINCT NULLIF(trim(country_region), '') AS country_region,
         NULLIF(trim(province_state), '') AS province_state,
         * EXCLUDE (country_region, province_state)
  FROM raw_{y}
),
ok{y} AS (
  SELECT country_region, province_state FROM k{y}
  WHERE country_region IS NOT NULL GROUP BY ALL HAVING count(*) = 1
),
s{y} AS (
  SELECT u.country_region, u.province_state,
         try_strptime(substr(hdr, 3), '%Y_%m_%d')::DATE AS report_date,
         TRY_CAST(NULLIF(regexp_extract(cell, '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS cumulative
  FROM (FROM k{y} UNPIVOT INCLUDE NULLS (cell FOR hdr IN (COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$')))) u
  SEMI JOIN ok{y} o
    ON u.country_region = o.country_region AND u.province_state IS NOT DISTINCT FROM o.province_state
)"""

SERIES_CTE_SQL = (
    "WITH "
    + ",".join(_YEAR_CTE.replace("{y}", str(y)) for y in (2020, 2021, 2022, 2023))
    + r""",
stage AS (
  SELECT country_region, province_state, report_date, cumulative, year(report_date)::INTEGER AS year
  FROM (FROM s2020 UNION ALL FROM s2021 UNION ALL FROM s2022 UNION ALL FROM s2023)
  WHERE report_date IS NOT NULL
),
inc AS (
  SELECT country_region, province_state, report_date, cumulative,
         lag(cumulative) OVER w AS previous_cumulative,
         cumulative - coalesce(lag(cumulative) OVER w, 0) AS increment
  FROM stage WHERE cumulative IS NOT NULL
  WINDOW w AS (PARTITION BY country_region, province_state ORDER BY report_date)
),
days AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS report_date
  FROM (SELECT min(report_date) AS lo, max(report_date) AS hi FROM stage)
),
months AS (SELECT DISTINCT year(report_date)::INTEGER AS year, month(report_date)::INTEGER AS month FROM stage),
countries AS (SELECT DISTINCT country_region FROM inc),
cm AS (
  SELECT country_region, year(report_date)::INTEGER AS year, month(report_date)::INTEGER AS month,
         sum(increment) AS new_count
  FROM inc GROUP BY ALL
),
by_country AS (
  SELECT c.country_region, m.year, m.month, coalesce(cm.new_count, 0)::BIGINT AS new_count
  FROM countries c CROSS JOIN months m
  LEFT JOIN cm ON cm.country_region = c.country_region AND cm.year = m.year AND cm.month = m.month
),
daily AS (
  SELECT country_region, report_date, sum(increment)::BIGINT AS new_count, count(*)::BIGINT AS n_series
  FROM inc GROUP BY ALL
),
country_days AS (
  SELECT f.country_region, d.report_date, coalesce(daily.new_count, 0)::BIGINT AS new_count
  FROM (SELECT country_region, min(report_date) AS first_day FROM inc GROUP BY ALL) f
  JOIN days d ON d.report_date >= f.first_day
  LEFT JOIN daily ON daily.country_region = f.country_region AND daily.report_date = d.report_date
),
snapshot AS (
  SELECT country_region, province_state, max(report_date) AS last_date,
         arg_max(cumulative, report_date) AS cumulative
  FROM inc GROUP BY ALL
)
"""
)

STAGE_LONG_TABLE_SQL = SERIES_CTE_SQL + "SELECT * FROM stage"

SERIES_INCREMENTS_SQL = (
    SERIES_CTE_SQL + "SELECT country_region, province_state, report_date, cumulative, increment FROM inc"
)

MONTHLY_NEW_COUNTS_SQL = SERIES_CTE_SQL + """
SELECT m.year, m.month, coalesce(sum(i.increment), 0)::BIGINT AS new_count
FROM months m LEFT JOIN inc i ON year(i.report_date) = m.year AND month(i.report_date) = m.month
GROUP BY m.year, m.month
"""

MONTHLY_NEW_BY_PROVINCE_SQL = SERIES_CTE_SQL + """
SELECT s.country_region, s.province_state, m.year, m.month, coalesce(n, 0)::BIGINT AS new_count
FROM snapshot s CROSS JOIN months m
LEFT JOIN (SELECT country_region, province_state, year(report_date) AS y, month(report_date) AS mm, sum(increment) AS n
           FROM inc GROUP BY ALL) i
  ON i.country_region = s.country_region AND i.province_state IS NOT DISTINCT FROM s.province_state
     AND i.y = m.year AND i.mm = m.month
"""

RECOVER_CONFLICTING_SERIES_SQL = SERIES_CTE_SQL + "," + ",".join(r"""
c{y} AS (
  SELECT u.country_region, u.province_state, try_strptime(substr(hdr, 3), '%Y_%m_%d')::DATE AS report_date,
         TRY_CAST(NULLIF(regexp_extract(cell, '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS n
  FROM (FROM k{y} UNPIVOT INCLUDE NULLS (cell FOR hdr IN (COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$')))) u
  ANTI JOIN ok{y} o ON u.country_region = o.country_region AND u.province_state IS NOT DISTINCT FROM o.province_state
  WHERE u.country_region IS NOT NULL
)""".replace("{y}", str(y)) for y in (2020, 2021, 2022, 2023)) + """
SELECT country_region, province_state, report_date, min(n) AS lowest, max(n) AS highest,
       CASE WHEN min(n) = max(n) THEN min(n) END AS cumulative
FROM (FROM c2020 UNION ALL FROM c2021 UNION ALL FROM c2022 UNION ALL FROM c2023) GROUP BY ALL
"""

ACCOUNT_FOR_RAW_ROWS_SQL = SERIES_CTE_SQL + " UNION ALL ".join("""
SELECT 'raw_{y}' AS source_table, n_rows, n_junk, n_rows - n_junk - n_copies AS n_conflicting, n_copies - n_kept AS n_repeated,
       n_kept, (SELECT count(*) FROM s{y} WHERE report_date IS NOT NULL) AS n_stage_rows,
       (SELECT count(cumulative) FROM s{y} WHERE report_date IS NOT NULL) AS n_observations
FROM (SELECT count(*) AS n_rows, count(*) FILTER (WHERE coalesce(trim(country_region), '') = '') AS n_junk,
             (SELECT count(*) FROM ok{y}) AS n_kept,
             (SELECT count(*) FROM raw_{y} r SEMI JOIN ok{y} o ON trim(r.country_region) = o.country_region
                AND NULLIF(trim(r.province_state), '') IS NOT DISTINCT FROM o.province_state) AS n_copies
      FROM raw_{y})""".replace("{y}", str(y)) for y in (2020, 2021, 2022, 2023))

MONTHLY_NEW_BY_COUNTRY_SQL = SERIES_CTE_SQL + "SELECT * FROM by_country"

PERIOD_TOTALS_SQL = SERIES_CTE_SQL + """,
mo AS (
  SELECT m.year, m.month, coalesce(sum(i.increment), 0)::BIGINT AS new_count
  FROM months m LEFT JOIN inc i ON year(i.report_date) = m.year AND month(i.report_date) = m.month
  GROUP BY m.year, m.month
)
SELECT year, month, false AS is_subtotal, new_count FROM mo
UNION ALL
SELECT year, NULL::INTEGER, true, sum(new_count)::BIGINT FROM mo GROUP BY year
"""

YEARLY_NEW_COUNTS_SQL = SERIES_CTE_SQL + """
SELECT y.year, coalesce(sum(i.increment), 0)::BIGINT AS new_count
FROM (SELECT DISTINCT year FROM months) y LEFT JOIN inc i ON year(i.report_date) = y.year
GROUP BY y.year
"""

YEARLY_NEW_BY_COUNTRY_SQL = SERIES_CTE_SQL + """
SELECT country_region, year, sum(new_count)::BIGINT AS new_count FROM by_country GROUP BY ALL
"""

COUNTRY_SHARE_BY_MONTH_SQL = SERIES_CTE_SQL + """,
g AS (SELECT year, month, sum(new_count)::BIGINT AS global_count FROM by_country GROUP BY ALL)
SELECT b.country_region, b.year, b.month, b.new_count, g.global_count,
       CASE WHEN g.global_count <> 0 THEN b.new_count / g.global_count END::DOUBLE AS share
FROM by_country b JOIN g USING (year, month)
"""

MONTH_OVER_MONTH_CHANGE_SQL = SERIES_CTE_SQL + """,
p AS (
  SELECT b.*, q.new_count AS previous_count
  FROM by_country b LEFT JOIN by_country q
    ON q.country_region = b.country_region
   AND q.year * 12 + q.month = b.year * 12 + b.month - 1
)
SELECT country_region, year, month, new_count, previous_count,
       new_count - previous_count AS change,
       CASE WHEN previous_count <> 0 THEN new_count / previous_count END::DOUBLE AS ratio
FROM p
"""

TOP_COUNTRIES_BY_MONTH_SQL = SERIES_CTE_SQL + """
SELECT year, month, rank::INTEGER AS rank, country_region, new_count FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY new_count DESC, country_region) AS rank
  FROM by_country
) WHERE rank <= 10
"""

YEAR_OVER_YEAR_BY_MONTH_SQL = SERIES_CTE_SQL + """
SELECT b.country_region, b.year, b.month, b.new_count, q.new_count AS last_year_count,
       b.new_count - q.new_count AS change
FROM by_country b LEFT JOIN by_country q
  ON q.country_region = b.country_region AND q.year = b.year - 1 AND q.month = b.month
WHERE b.year >= 2021
"""

MONTH_END_LEVELS_SQL = SERIES_CTE_SQL + """,
series_months AS (
  SELECT s.country_region, s.province_state, m.year, m.month,
         (SELECT arg_max(o.cumulative, o.report_date) FROM inc o
           WHERE o.country_region = s.country_region
             AND o.province_state IS NOT DISTINCT FROM s.province_state
             AND o.report_date <= last_day(make_date(m.year, m.month, 1))) AS level
  FROM (SELECT DISTINCT country_region, province_state FROM inc) s CROSS JOIN months m
)
SELECT country_region, year, month, sum(level)::BIGINT AS level, count(level)::BIGINT AS n_series
FROM series_months GROUP BY ALL HAVING count(level) > 0
"""

DAILY_NEW_COUNTS_SQL = SERIES_CTE_SQL + """
SELECT d.report_date, coalesce(sum(i.increment), 0)::BIGINT AS new_count
FROM days d LEFT JOIN inc i USING (report_date) GROUP BY d.report_date
"""

DAILY_NEW_BY_COUNTRY_SQL = SERIES_CTE_SQL + "SELECT * FROM daily"

WEEKLY_NEW_COUNTS_SQL = SERIES_CTE_SQL + """
SELECT date_trunc('week', d.report_date)::DATE AS week_start, coalesce(sum(i.increment), 0)::BIGINT AS new_count
FROM days d LEFT JOIN inc i USING (report_date) GROUP BY 1
"""

ROLLING_7DAY_BY_COUNTRY_SQL = SERIES_CTE_SQL + """
SELECT a.country_region, a.report_date, a.new_count,
       sum(b.new_count)::BIGINT AS sum_7d, (sum(b.new_count) / 7.0)::DOUBLE AS avg_7d
FROM country_days a JOIN country_days b
  ON b.country_region = a.country_region AND b.report_date BETWEEN a.report_date - 6 AND a.report_date
GROUP BY a.country_region, a.report_date, a.new_count
"""

PEAK_DAY_BY_COUNTRY_SQL = SERIES_CTE_SQL + """
SELECT country_region,
       arg_max(report_date, (new_count, -epoch(report_date))) AS peak_date,
       max(new_count)::BIGINT AS peak_count, sum(new_count)::BIGINT AS total
FROM daily GROUP BY ALL
"""

COUNTRY_DAILY_LEVELS_SQL = SERIES_CTE_SQL + """,
series_days AS (
  SELECT s.country_region, s.province_state, d.report_date,
         (SELECT arg_max(o.cumulative, o.report_date) FROM inc o
           WHERE o.country_region = s.country_region
             AND o.province_state IS NOT DISTINCT FROM s.province_state
             AND o.report_date <= d.report_date) AS level
  FROM (SELECT DISTINCT country_region, province_state FROM inc) s CROSS JOIN days d
)
SELECT country_region, report_date, sum(level)::BIGINT AS level, count(level)::BIGINT AS n_series
FROM series_days GROUP BY ALL HAVING count(level) > 0
"""

WEEKDAY_PROFILE_SQL = SERIES_CTE_SQL + """,
w AS (SELECT country_region, isodow(report_date)::INTEGER AS weekday, sum(increment) AS n FROM inc GROUP BY ALL),
t AS (SELECT country_region, sum(increment) AS total FROM inc GROUP BY ALL)
SELECT t.country_region, d.weekday, coalesce(w.n, 0)::BIGINT AS new_count,
       CASE WHEN t.total <> 0 THEN coalesce(w.n, 0) / t.total END::DOUBLE AS share
FROM t CROSS JOIN (SELECT unnest(range(1, 8))::INTEGER AS weekday) d
LEFT JOIN w ON w.country_region = t.country_region AND w.weekday = d.weekday
"""

SERIES_STATISTICS_SQL = SERIES_CTE_SQL + """
SELECT country_region, count(DISTINCT coalesce(province_state, chr(0)) || '')::BIGINT AS n_series,
       count(*)::BIGINT AS n_observations, sum(increment)::BIGINT AS total,
       min(increment) AS min_increment, max(increment) AS max_increment,
       (sum(increment) / count(*))::DOUBLE AS mean_increment
FROM inc GROUP BY ALL
"""

LATEST_SNAPSHOT_SQL = SERIES_CTE_SQL + "SELECT * FROM snapshot"

SERIES_FIRST_REPORT_SQL = SERIES_CTE_SQL + """
SELECT country_region, province_state, min(report_date) AS first_observed,
       min(report_date) FILTER (WHERE cumulative > 0) AS first_positive,
       year(min(report_date))::INTEGER AS first_year
FROM inc GROUP BY ALL
"""

STALE_SERIES_SQL = SERIES_CTE_SQL + """
SELECT country_region, province_state, last_date, cumulative AS last_cumulative,
       ((SELECT max(report_date) FROM days) - last_date)::INTEGER AS days_silent
FROM snapshot WHERE last_date < (SELECT max(report_date) FROM days)
"""

RECONCILE_INCREMENTS_SQL = SERIES_CTE_SQL + """
SELECT country_region, province_state, count(*)::BIGINT AS n_observations, max(report_date) AS last_date,
       arg_max(cumulative, report_date) AS last_cumulative, sum(increment)::BIGINT AS increment_sum
FROM inc GROUP BY ALL
"""

DOWNWARD_REVISIONS_SQL = SERIES_CTE_SQL + """
SELECT country_region, province_state, report_date, previous_cumulative, cumulative, increment
FROM inc WHERE increment < 0
"""

REVISION_SUMMARY_BY_COUNTRY_SQL = SERIES_CTE_SQL + """
SELECT country_region, count(*)::BIGINT AS n_observations,
       count(*) FILTER (WHERE increment < 0)::BIGINT AS n_revisions,
       count(DISTINCT coalesce(province_state, chr(0)) || '') FILTER (WHERE increment < 0)::BIGINT AS n_series_revised,
       coalesce(sum(-increment) FILTER (WHERE increment < 0), 0)::BIGINT AS amount_revised,
       (count(*) FILTER (WHERE increment < 0) / count(*))::DOUBLE AS revised_share
FROM inc GROUP BY ALL
"""

REPORTING_GAPS_SQL = SERIES_CTE_SQL + """
SELECT country_region, province_state, prev + 1 AS gap_start, report_date - 1 AS gap_end,
       (report_date - prev - 1)::INTEGER AS n_days
FROM (SELECT *, lag(report_date) OVER (PARTITION BY country_region, province_state ORDER BY report_date) AS prev
      FROM inc)
WHERE report_date - prev > 1
"""

TOP_PROVINCES_BY_COUNTRY_SQL = SERIES_CTE_SQL + """
SELECT country_region, rank::INTEGER AS rank, province_state, cumulative, last_date FROM (
  SELECT *, row_number() OVER (PARTITION BY country_region
                               ORDER BY cumulative DESC, province_state ASC NULLS FIRST) AS rank
  FROM snapshot
) WHERE rank <= 5
"""

LONGEST_GROWTH_STREAK_SQL = SERIES_CTE_SQL + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY country_region, province_state ORDER BY report_date) AS rn,
         row_number() OVER (PARTITION BY country_region, province_state, increment > 0 ORDER BY report_date) AS rp
  FROM inc
),
runs AS (
  SELECT country_region, province_state, rn - rp AS island, min(report_date) AS streak_start,
         max(report_date) AS streak_end, count(*)::INTEGER AS n_observations, sum(increment)::BIGINT AS added
  FROM numbered WHERE increment > 0 GROUP BY ALL
)
SELECT country_region, province_state, streak_start, streak_end, n_observations, added FROM (
  SELECT *, row_number() OVER (PARTITION BY country_region, province_state
                               ORDER BY n_observations DESC, streak_start) AS pick
  FROM runs
) WHERE pick = 1
"""

INTERPOLATE_MISSING_DAYS_SQL = SERIES_CTE_SQL + """,
spans AS (
  SELECT country_region, province_state, min(report_date) AS lo, max(report_date) AS hi FROM inc GROUP BY ALL
),
grid AS (
  SELECT s.country_region, s.province_state, d.report_date
  FROM spans s JOIN days d ON d.report_date BETWEEN s.lo AND s.hi
),
before AS (
  SELECT g.*, o.report_date AS d0, o.cumulative AS v0
  FROM grid g ASOF JOIN inc o
    ON o.country_region = g.country_region AND o.province_state IS NOT DISTINCT FROM g.province_state
   AND o.report_date <= g.report_date
),
around AS (
  SELECT b.*, o.report_date AS d1, o.cumulative AS v1
  FROM before b ASOF JOIN inc o
    ON o.country_region = b.country_region AND o.province_state IS NOT DISTINCT FROM b.province_state
   AND o.report_date >= b.report_date
)
SELECT country_region, province_state, report_date,
       CASE WHEN d0 = report_date THEN v0::DOUBLE
            ELSE v0 + (v1 - v0) * (report_date - d0) / (d1 - d0) END::DOUBLE AS value,
       d0 = report_date AS observed
FROM around
"""

# Data-quality reports, table by table: every landed row, junk included.

_LANDED_SQL = " UNION ALL ".join(
    f"""SELECT 'raw_{y}' AS source_table, {y} AS year, country_region AS raw_country, province_state AS raw_province,
       NULLIF(trim(country_region), '') AS country_region, NULLIF(trim(province_state), '') AS province_state
FROM raw_{y}"""
    for y in (2020, 2021, 2022, 2023)
)

_CELLS_SQL = " UNION ALL ".join(
    rf"""SELECT 'raw_{y}' AS source_table, NULLIF(trim(country_region), '') AS country_region,
       NULLIF(trim(province_state), '') AS province_state,
       try_strptime(substr(hdr, 3), '%Y_%m_%d')::DATE AS report_date, cell
FROM raw_{y} UNPIVOT INCLUDE NULLS (cell FOR hdr IN (COLUMNS('^d_[0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}}$')))
WHERE NULLIF(trim(country_region), '') IS NOT NULL"""
    for y in (2020, 2021, 2022, 2023)
)

JUNK_ROWS_SQL = f"""
SELECT source_table, count(*)::BIGINT AS n_rows FROM ({_LANDED_SQL})
WHERE country_region IS NULL GROUP BY ALL
"""

BAD_CELL_REPORT_SQL = rf"""
SELECT source_table, count(*)::BIGINT AS n_cells,
       count(*) FILTER (WHERE cell IS NULL OR trim(cell) = '')::BIGINT AS n_blank,
       count(*) FILTER (WHERE regexp_full_match(cell, '\s*-?[0-9]+\s*') AND trim(cell) <> cell)::BIGINT AS n_padded,
       count(*) FILTER (WHERE trim(cell) <> '' AND NOT regexp_full_match(cell, '\s*-?[0-9]+\s*'))::BIGINT
         AS n_unparseable
FROM ({_CELLS_SQL}) GROUP BY ALL
"""

UNPARSEABLE_CELLS_SQL = rf"""
SELECT DISTINCT source_table, country_region, province_state, report_date, cell AS raw_text
FROM ({_CELLS_SQL})
WHERE trim(cell) <> '' AND NOT regexp_full_match(cell, '\s*-?[0-9]+\s*')
"""

BLANK_DAY_COLUMNS_SQL = rf"""
SELECT source_table, report_date FROM ({_CELLS_SQL}) GROUP BY ALL
HAVING count(*) FILTER (WHERE regexp_full_match(cell, '\s*-?[0-9]+\s*')) = 0
"""

KEY_WHITESPACE_VARIANTS_SQL = f"""
SELECT DISTINCT source_table, raw_country, raw_province, country_region, province_state
FROM ({_LANDED_SQL})
WHERE country_region IS NOT NULL
  AND (raw_country <> country_region OR raw_province IS DISTINCT FROM province_state)
"""

CONFLICTING_SERIES_ROWS_SQL = (
    "WITH "
    + ",".join(_YEAR_CTE.replace("{y}", str(y)).split(",\nok")[0] for y in (2020, 2021, 2022, 2023))
    + f""",
landed AS ({_LANDED_SQL}),
distinct_rows AS (
  SELECT 'raw_2020' AS source_table, country_region, province_state FROM k2020 UNION ALL
  SELECT 'raw_2021', country_region, province_state FROM k2021 UNION ALL
  SELECT 'raw_2022', country_region, province_state FROM k2022 UNION ALL
  SELECT 'raw_2023', country_region, province_state FROM k2023
),
d AS (
  SELECT source_table, country_region, province_state, count(*)::BIGINT AS n_distinct
  FROM distinct_rows WHERE country_region IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
)
SELECT d.source_table, d.country_region, d.province_state,
       (SELECT count(*) FROM landed l WHERE l.source_table = d.source_table AND l.country_region = d.country_region
          AND l.province_state IS NOT DISTINCT FROM d.province_state)::BIGINT AS n_rows,
       d.n_distinct
FROM d
"""
)

SERIES_PRESENCE_BY_YEAR_SQL = f"""
SELECT country_region, province_state, min(year)::INTEGER AS first_year, max(year)::INTEGER AS last_year,
       count(DISTINCT year)::INTEGER AS n_years,
       count(DISTINCT year) < max(year) - min(year) + 1 AS skipped
FROM ({_LANDED_SQL}) WHERE country_region IS NOT NULL GROUP BY ALL
"""

SERIES_COUNT_BY_COUNTRY_YEAR_SQL = (
    "WITH "
    + ",".join(_YEAR_CTE.replace("{y}", str(y)).split(",\nok")[0] for y in (2020, 2021, 2022, 2023))
    + f""",
landed AS ({_LANDED_SQL}),
distinct_rows AS (
  SELECT 2020 AS year, country_region, province_state FROM k2020 UNION ALL
  SELECT 2021, country_region, province_state FROM k2021 UNION ALL
  SELECT 2022, country_region, province_state FROM k2022 UNION ALL
  SELECT 2023, country_region, province_state FROM k2023
),
per_series AS (
  SELECT year, country_region, province_state, count(*) AS n_distinct
  FROM distinct_rows WHERE country_region IS NOT NULL GROUP BY ALL
),
rows_per_country AS (
  SELECT year, country_region, count(*) AS n_rows FROM landed WHERE country_region IS NOT NULL GROUP BY ALL
)
SELECT r.country_region, r.year::INTEGER AS year, r.n_rows::BIGINT AS n_rows,
       (SELECT count(*) FROM per_series p WHERE p.year = r.year AND p.country_region = r.country_region)::BIGINT
         AS n_series,
       (SELECT count(*) FROM per_series p WHERE p.year = r.year AND p.country_region = r.country_region
          AND p.n_distinct = 1)::BIGINT AS n_kept
FROM rows_per_country r
"""
)

RAW_FILE_MANIFEST_SQL = r"""
WITH cols AS (
  SELECT table_name AS source_table, column_name,
         CASE WHEN regexp_full_match(column_name, 'd_[0-9]{4}_[0-9]{2}_[0-9]{2}')
              THEN try_strptime(substr(column_name, 3), '%Y_%m_%d')::DATE END AS day
  FROM duckdb_columns() WHERE table_name IN ('raw_2020', 'raw_2021', 'raw_2022', 'raw_2023')
),
counts AS (
  SELECT 'raw_2020' AS source_table, count(*) AS n FROM raw_2020 UNION ALL
  SELECT 'raw_2021', count(*) FROM raw_2021 UNION ALL
  SELECT 'raw_2022', count(*) FROM raw_2022 UNION ALL
  SELECT 'raw_2023', count(*) FROM raw_2023
)
SELECT c.source_table, n.n::BIGINT AS n_rows, count(*)::INTEGER AS n_columns, count(day)::INTEGER AS n_day_columns,
       min(day) AS first_day, max(day) AS last_day
FROM cols c JOIN counts n USING (source_table)
GROUP BY c.source_table, n.n
"""
