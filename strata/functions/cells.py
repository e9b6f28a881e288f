"""Column expressions that clean landed text cells and keys.

Every function here returns a ``Column`` built only from Spark's built-in
functions, so each stays inside whole-stage code generation and runs on the
executors next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A count cell: optional surrounding white space, an optional minus sign and ASCII digits.
COUNT_PATTERN = r"^\s*(-?[0-9]+)\s*$"
# Leading or trailing white space, removed from keys.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"
# An ISO calendar date: exactly four digits, two digits and two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def clean_key(c: Column | str) -> Column:
    """A geography key: trimmed of white space, with empty text turned into NULL.

    Case and non-ASCII letters are kept, so keys compare exactly.
    """
    trimmed = strip_space(c)
    return F.when(trimmed != "", trimmed)


def is_blank(c: Column | str) -> Column:
    """True when the cell is NULL or only white space."""
    c = _col(c)
    return c.isNull() | (strip_space(c) == "")


def is_count(c: Column | str) -> Column:
    """True when the cell, trimmed, is an optional minus sign and ASCII digits."""
    c = _col(c)
    return c.isNotNull() & c.rlike(COUNT_PATTERN)


def parse_count(c: Column | str) -> Column:
    """The cell as a bigint running total, or NULL.

    Anything but an optional minus sign followed by ASCII digits (after
    trimming) gives NULL: blanks, ``n/a``, thousands separators, decimals.
    Values beyond the bigint range also give NULL rather than an error.
    """
    # A strict cast trims surrounding white space and rejects decimals,
    # separators and text; only its acceptance of a leading '+' is too lenient.
    c = _col(c)
    return F.when(~c.contains("+"), c.try_cast("bigint"))


def is_padded_count(c: Column | str) -> Column:
    """True for a count cell that carries surrounding white space."""
    c = _col(c)
    return is_count(c) & (strip_space(c) != c)


def parse_iso_date(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text as a date, NULL unless it names a real day in year 1 or later.

    Surrounding white space is ignored. Unpadded parts, other orders, a time
    part and impossible days such as 2023-02-30 all give NULL.
    """
    trimmed = strip_space(c)
    parsed = F.try_to_date(trimmed, "yyyy-MM-dd")
    return F.when(trimmed.rlike(ISO_DATE_PATTERN) & (F.substring(trimmed, 1, 4) != "0000"), parsed)


def with_period(df: DataFrame, date_col: str = "report_date") -> DataFrame:
    """Add the ``year`` and ``month`` grouping columns of a date column."""
    c = F.col(date_col)
    return df.withColumn("year", F.year(c).cast("int")).withColumn("month", F.month(c).cast("int"))
