"""Audits of the raw daily table: coverage, stray dates, late rows, orphans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.calendar import days_in_year, year_of
from meteolake.operators.current import dealt_by_series


def count_by_stored_year(raw: DataFrame) -> DataFrame:
    """Rows per location, member and stored (file) year: the figure that
    decides whether a yearly file is loaded again."""
    return raw.groupBy("location_id", "member", "year").agg(F.count(F.lit(1)).alias("n_rows"))


def calendar_columns(raw: DataFrame) -> DataFrame:
    """The raw rows with ``year`` replaced by the calendar year of ``date`` and
    a new ``month``."""
    return raw.select(
        "location_id", "member", "date", "temperature_min", "temperature_max", "precipitation",
        year_of("date").alias("year"), F.month("date").cast("int").alias("month"),
        "source_file", "loaded_at",
    )


def year_coverage(raw: DataFrame) -> DataFrame:
    """Days present, days missing and extra rows per series and calendar year.

    Rows are first counted per series day, then per year, so the distinct-day
    count is a plain count of the first level.
    """
    per_day = (
        raw.where(F.col("date").isNotNull())
        .groupBy("location_id", "member", "date")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_year = per_day.groupBy("location_id", "member", year_of("date").alias("year")).agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_days")
    )
    expected = days_in_year("year")
    return per_year.select(
        "location_id", "member", "year", "n_rows", "n_days",
        expected.cast("int").alias("expected_days"),
        (expected - F.col("n_days")).cast("bigint").alias("missing_days"),
        (F.col("n_rows") - F.col("n_days")).alias("extra_rows"),
    )


def stray_date_rows(raw: DataFrame) -> DataFrame:
    """Rows whose date lies outside the year of the file they were stored
    under, counted per series, stored year and date."""
    return (
        raw.where(F.col("date").isNotNull() & (F.year("date") != F.col("year")))
        .groupBy("location_id", "member", "year", "date")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("location_id", "member", "year", "date", year_of("date").alias("date_year"), "n_rows")
    )


def late_row_audit(raw: DataFrame, delay: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Per source file: rows, first and last load time, and rows stored more
    than ``delay`` after the first load.

    Rows are first counted per (file, load time) in one scan; each file's first load is then
    found among those few counts.
    """
    first = F.min("loaded_at").over(Window.partitionBy("source_file"))
    seconds = delay.total_seconds()
    late = F.col("loaded_at") > F.col("first_loaded_at") + F.expr(f"INTERVAL {seconds} SECONDS")
    return (
        raw.groupBy("source_file", "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("first_loaded_at", first)
        .groupBy("source_file").agg(
            F.sum("_n").alias("n_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.sum(F.when(late, F.col("_n")).otherwise(0)).alias("n_late_rows"),
        )
    )


def strip_blanks(c):
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def location_series_summary(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """One overview line per series: place name, date range, rows, distinct
    dates, rows with a null measure, and distinct source files.

    Rows are dealt out by series first: counted where they are stored, the distinct
    values of a whole piece of a file would be held by one task."""
    any_null = (
        F.col("temperature_min").isNull() | F.col("temperature_max").isNull()
        | F.col("precipitation").isNull()
    )
    summary = dealt_by_series(raw).groupBy("location_id", "member").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("date").alias("n_dates"),
        F.count(F.when(any_null, 1)).alias("n_null_rows"),
        F.countDistinct("source_file").alias("n_files"),
    )
    names = locations.select("location_id", strip_blanks(F.col("name")).alias("name"))
    return summary.join(names, "location_id", "left").select(
        "location_id", "member", "name", "first_date", "last_date", "n_rows", "n_dates",
        "n_null_rows", "n_files",
    )


def orphan_location_refs(locations: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Location ids used in each named table but unknown to the catalog,
    with the number of rows that use them."""
    known = locations.select("location_id")
    parts = [
        df.groupBy("location_id").agg(F.count(F.lit(1)).alias("n_rows"))
        .join(known, "location_id", "left_anti")
        .select(F.lit(name).alias("source_table"), "location_id", "n_rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements stating what the operators above return.
COUNT_BY_STORED_YEAR_SQL = """
SELECT location_id, member, year, count(*) AS n_rows FROM daily_observations GROUP BY 1, 2, 3
"""

CALENDAR_COLUMNS_SQL = """
SELECT location_id, member, date, temperature_min, temperature_max, precipitation,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       source_file, loaded_at
FROM daily_observations
"""

YEAR_COVERAGE_SQL = """
SELECT location_id, member, CAST(year(date) AS INTEGER) AS year, count(*) AS n_rows,
       count(DISTINCT date) AS n_days,
       CAST(make_date(CAST(year(date) AS INTEGER) + 1, 1, 1) - make_date(CAST(year(date) AS INTEGER), 1, 1) AS INTEGER) AS expected_days,
       CAST(make_date(CAST(year(date) AS INTEGER) + 1, 1, 1) - make_date(CAST(year(date) AS INTEGER), 1, 1) AS BIGINT) - count(DISTINCT date) AS missing_days,
       count(*) - count(DISTINCT date) AS extra_rows
FROM daily_observations WHERE date IS NOT NULL GROUP BY 1, 2, 3
"""

STRAY_DATE_ROWS_SQL = """
SELECT location_id, member, year, date, CAST(year(date) AS INTEGER) AS date_year, count(*) AS n_rows
FROM daily_observations WHERE date IS NOT NULL AND year(date) <> year GROUP BY 1, 2, 3, 4, 5
"""

LATE_ROW_AUDIT_SQL = """
WITH f AS (SELECT source_file, min(loaded_at) AS first_loaded_at FROM daily_observations GROUP BY 1)
SELECT d.source_file, count(*) AS n_rows, min(d.loaded_at) AS first_loaded_at,
       max(d.loaded_at) AS last_loaded_at,
       count(*) FILTER (WHERE d.loaded_at > f.first_loaded_at + INTERVAL 7 DAYS) AS n_late_rows
FROM daily_observations d JOIN f USING (source_file) GROUP BY 1
"""

ORPHAN_LOCATION_REFS_SQL = """
SELECT 'fetch_requests' AS source_table, location_id, count(*) AS n_rows FROM fetch_requests
WHERE location_id NOT IN (SELECT location_id FROM locations) GROUP BY 2
UNION ALL
SELECT 'archive_responses', location_id, count(*) FROM archive_responses
WHERE location_id NOT IN (SELECT location_id FROM locations) GROUP BY 2
UNION ALL
SELECT 'daily_observations', location_id, count(*) FROM daily_observations
WHERE location_id NOT IN (SELECT location_id FROM locations) GROUP BY 2
"""

LOCATION_SERIES_SUMMARY_SQL = """
WITH s AS (
  SELECT location_id, member, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows,
         count(DISTINCT date) AS n_dates,
         count(*) FILTER (WHERE temperature_min IS NULL OR temperature_max IS NULL OR precipitation IS NULL)
           AS n_null_rows,
         count(DISTINCT source_file) AS n_files
  FROM daily_observations GROUP BY 1, 2)
SELECT s.location_id, s.member,
       regexp_replace(l.name, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') AS name,
       first_date, last_date, n_rows, n_dates, n_null_rows, n_files
FROM s LEFT JOIN locations l USING (location_id)
"""
