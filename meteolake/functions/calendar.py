"""Calendar expressions over local dates.  Dates are never shifted by a time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_of(date: str | Column = "date") -> Column:
    return F.year(date).cast("int")


def month_of(date: str | Column = "date") -> Column:
    return F.month(date).cast("int")


def year_range(date: str | Column, year: int) -> Column:
    """``date`` lies in calendar ``year``, as a range on the raw column so
    that Parquet and JDBC scans can push it down.  A null date never matches."""
    c = F.col(date) if isinstance(date, str) else date
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def days_in_year(year: str | Column) -> Column:
    """365 or 366."""
    y = F.col(year) if isinstance(year, str) else year
    return F.datediff(F.make_date(y + 1, F.lit(1), F.lit(1)), F.make_date(y, F.lit(1), F.lit(1)))


def season_of(month: str | Column) -> Column:
    """Meteorological season: DJF, MAM, JJA or SON."""
    m = F.col(month) if isinstance(month, str) else month
    return (
        F.when(m.isin(12, 1, 2), "DJF")
        .when(m.isin(3, 4, 5), "MAM")
        .when(m.isin(6, 7, 8), "JJA")
        .when(m.isin(9, 10, 11), "SON")
    )


def season_year_of(date: str | Column = "date") -> Column:
    """Calendar year of ``date``, plus one for December (which opens the next winter)."""
    return (F.year(date) + F.when(F.month(date) == 12, 1).otherwise(0)).cast("int")


def day_number(date: str | Column) -> Column:
    """Days since 1970-01-01, for calendar-day window frames and run detection."""
    return F.unix_date(F.col(date) if isinstance(date, str) else date)
