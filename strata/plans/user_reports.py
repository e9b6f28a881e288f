"""Reports over the person rows appended to the ``raw.users`` table.

Each function takes a session and a folder holding ``user_records`` as
Parquet (an export of the table; ``strata.sources.jdbc`` reads the live
table) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import tables, users


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    """The person rows as stored: id, first_name, last_name, age, created_date (text)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/user_records.parquet")


def parse_created_date(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows with the creation date text replaced by a date."""
    return users.parse_created_date(read_users(spark, folder))


def dedupe_user_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct person rows with their copy counts."""
    return users.dedupe_user_records(read_users(spark, folder))


def repeated_user_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows stored more than once."""
    return users.repeated_user_rows(read_users(spark, folder))


def user_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the person rows."""
    return users.user_profile(read_users(spark, folder))


def users_by_created_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct person rows per creation month."""
    return users.users_by_created_month(read_users(spark, folder))


def unparsed_created_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows whose creation date text is not a valid date."""
    return users.unparsed_created_dates(read_users(spark, folder))


def users_ranked_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Every person row with its rank by age."""
    return users.users_ranked_by_age(read_users(spark, folder))


def youngest_users(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty youngest person rows, in order."""
    return users.youngest_users(read_users(spark, folder), 20)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Any ten person rows."""
    return tables.preview(read_users(spark, folder), 10)


# ---------------------------------------------------------------- expected results in SQL
#
# The same reports in DuckDB SQL over user_records registered as a view.

_PARSED = r"""
CASE WHEN regexp_full_match(trim(created_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND substr(trim(created_date), 1, 4) <> '0000'
     THEN try_strptime(trim(created_date), '%Y-%m-%d')::DATE END
"""

PARSE_CREATED_DATE_SQL = f"""
SELECT id, first_name, last_name, age, created_date AS created_raw, {_PARSED} AS created_date
FROM user_records
"""

DEDUPE_USER_RECORDS_SQL = """
SELECT id, first_name, last_name, age, created_date, count(*)::BIGINT AS n_copies
FROM user_records GROUP BY ALL
"""

REPEATED_USER_ROWS_SQL = DEDUPE_USER_RECORDS_SQL + " HAVING count(*) >= 2"

USER_PROFILE_SQL = f"""
SELECT count(*)::BIGINT AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM user_records))::BIGINT AS n_distinct_rows,
       count(DISTINCT id)::BIGINT AS n_distinct_ids,
       count(*) FILTER (WHERE id IS NULL)::BIGINT AS n_null_id,
       count(age)::BIGINT AS n_age, min(age)::INTEGER AS age_min, max(age)::INTEGER AS age_max,
       avg(age)::DOUBLE AS age_mean, stddev_samp(age)::DOUBLE AS age_stddev,
       count({_PARSED})::BIGINT AS n_dates_parsed
FROM user_records
"""

USERS_BY_CREATED_MONTH_SQL = f"""
SELECT year(d)::INTEGER AS year, month(d)::INTEGER AS month, count(*)::BIGINT AS n_rows,
       count(DISTINCT id)::BIGINT AS n_ids
FROM (SELECT id, {_PARSED} AS d FROM (SELECT DISTINCT * FROM user_records))
GROUP BY ALL
"""

UNPARSED_CREATED_DATES_SQL = f"""
SELECT id, created_date AS created_raw, count(*)::BIGINT AS n_rows
FROM user_records
WHERE created_date IS NOT NULL AND trim(created_date) <> '' AND ({_PARSED}) IS NULL
GROUP BY ALL
"""

USERS_RANKED_BY_AGE_SQL = """
SELECT id, first_name, last_name, age, created_date,
       rank() OVER (ORDER BY age ASC NULLS FIRST)::BIGINT AS age_rank
FROM user_records
"""

YOUNGEST_USERS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY age ASC NULLS FIRST, id ASC NULLS FIRST,
                            last_name COLLATE "C" ASC NULLS FIRST, first_name COLLATE "C" ASC NULLS FIRST,
                            created_date COLLATE "C" ASC NULLS FIRST)::INTEGER AS position,
         id, first_name, last_name, age, created_date
  FROM user_records
) WHERE position <= 20
"""
