"""Names of landed files and statistics slices, and archive request URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daily variables every archive request asks for, in this order.
REQUEST_DAILY_VARIABLES = "temperature_2m_min,temperature_2m_max,precipitation_sum"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yearly_file_name(year: str | Column = "year") -> Column:
    """``weather_<year>.csv``."""
    return F.concat(F.lit("weather_"), _col(year).cast("string"), F.lit(".csv"))


def landed_file_path(location_id: str | Column = "location_id", year: str | Column = "year") -> Column:
    """``landing/loc=<location_id>/weather_<year>.csv``: where a location-year is landed."""
    return F.concat(
        F.lit("landing/loc="), _col(location_id).cast("string"), F.lit("/"), yearly_file_name(year)
    )


def stats_slice_name(year: str | Column = "year") -> Column:
    """``weather_meta_<year>``: the name of one year's slice of the statistics."""
    return F.concat(F.lit("weather_meta_"), _col(year).cast("string"))


def file_name_of(path: str | Column = "file_path") -> Column:
    """Text after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def year_from_file_name(name: str | Column = "file_name") -> Column:
    """Text after the last ``_`` and before the next ``.``, as an integer;
    null when it is not a plain decimal integer that fits one."""
    token = F.substring_index(F.substring_index(_col(name), "_", -1), ".", 1)
    return F.when(token.rlike(r"\A[0-9]+\z"), token.try_cast("int"))


def location_from_path(path: str | Column = "file_path") -> Column:
    """The digits after ``loc=`` in a landed path."""
    digits = F.regexp_extract(_col(path), r"(?:^|/)loc=([0-9]+)(?:/|$)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def member_from_path(path: str | Column = "file_path") -> Column:
    """The digits after ``member=`` when the path has such a folder, else 0."""
    digits = F.regexp_extract(_col(path), r"(?:^|/)member=([0-9]+)(?:/|$)", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("int")), F.lit(0))


def plain_decimal(x: str | Column) -> Column:
    """Shortest decimal text of a double that reads back as the same value,
    without an exponent (``55.75``, ``-0.5``, ``12.0``)."""
    c = _col(x)
    s = c.cast("string")
    # Spark prints very small or very large magnitudes with an exponent; those
    # are rewritten through an exact decimal and trimmed of trailing zeros.
    fixed = F.regexp_replace(
        F.regexp_replace(c.cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    return F.when(s.contains("E"), fixed).otherwise(s)


def request_url(base: str, lat: str | Column = "lat", lon: str | Column = "lon",
                year: str | Column = "year") -> Column:
    """Archive URL for one location-year: the whole calendar year, the three
    daily variables and the location's own time zone."""
    y = _col(year).cast("string")
    return F.concat(
        F.lit(base),
        F.lit("?latitude="), plain_decimal(lat),
        F.lit("&longitude="), plain_decimal(lon),
        F.lit("&start_date="), y, F.lit("-01-01"),
        F.lit("&end_date="), y, F.lit("-12-31"),
        F.lit("&daily=" + REQUEST_DAILY_VARIABLES),
        F.lit("&timezone=auto"),
    )
