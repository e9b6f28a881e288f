"""Day headers of the yearly wide tables.

A wide table has four fixed columns and one column per calendar day, named
``d_yyyy_MM_dd``. The headers are table metadata: they are read from the
schema on the driver, never from the rows.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed, non-day columns of a yearly wide table, in landed order.
KEY_COLUMNS = ("province_state", "country_region", "lat", "lon")

_DAY_HEADER = re.compile(r"d_([0-9]{4})_([0-9]{2})_([0-9]{2})")


def header_date(name: str) -> dt.date | None:
    """The date a header names, or None when it is not a valid ``d_yyyy_MM_dd`` day."""
    m = _DAY_HEADER.fullmatch(name)
    if not m:
        return None
    try:
        day = dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None
    return day


@dataclass(frozen=True)
class DayLayout:
    """Where the day columns of one table are and which dates they carry."""

    columns: tuple[str, ...]
    dates: tuple[dt.date, ...]
    other: tuple[str, ...]

    @property
    def first_day(self) -> dt.date | None:
        return min(self.dates) if self.dates else None

    @property
    def last_day(self) -> dt.date | None:
        return max(self.dates) if self.dates else None


def day_layout(columns: list[str]) -> DayLayout:
    """Split a table's column names into day columns (with dates) and the rest."""
    days, dates, other = [], [], []
    for name in columns:
        day = header_date(name)
        if day is None:
            other.append(name)
        else:
            days.append(name)
            dates.append(day)
    return DayLayout(tuple(days), tuple(dates), tuple(other))


def date_array_sql(dates) -> str:
    """SQL text of a literal array of dates, in the given order."""
    if not dates:
        return "CAST(array() AS array<date>)"
    return "array(" + ", ".join(f"DATE'{d.isoformat()}'" for d in dates) + ")"


def date_array(dates) -> Column:
    """A literal array of dates, in the given order.

    Built from one SQL expression: wide tables have hundreds of day columns,
    and one expression is analysed far faster than hundreds of literals.
    """
    return F.expr(date_array_sql(dates))


def text_array_sql(columns) -> str:
    """SQL text of an array of the given columns, each as text."""
    if not columns:
        return "CAST(array() AS array<string>)"
    return "array(" + ", ".join(f"CAST({quote(c)} AS string)" for c in columns) + ")"


def quote(name: str) -> str:
    """Backtick-quote a column name so any header text can be selected."""
    return "`" + name.replace("`", "``") + "`"
