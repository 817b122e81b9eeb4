"""Requests, landed files and stored years: what to fetch, land and load.

The skip rules are anti joins of a table of work against what already
exists, so a rerun does nothing twice.  The sides being anti-joined are
aggregated first (distinct paths, distinct stored years), so their size grows
with the number of files or series-years, not with rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.names import (
    file_name_of,
    landed_file_path,
    location_from_path,
    stats_slice_name,
    year_from_file_name,
    yearly_file_name,
)
from meteolake.schemas import SOURCE_MEASURES
from meteolake.sources import archive, landed


def trailing_year_requests(locations: DataFrame, as_of: dt.date, n: int = 5) -> DataFrame:
    """One request per location for each of the ``n`` complete calendar years
    before the year of ``as_of``."""
    years = F.array(*map(F.lit, range(as_of.year - n, as_of.year))).cast("array<int>")
    return locations.select(
        "location_id", F.explode(years).alias("year"),
        "lat", "lon",
    )


def yearly_target_names(requests: DataFrame) -> DataFrame:
    """The landed file and the statistics slice that belong to each request."""
    return requests.select(
        "request_id",
        yearly_file_name("year").alias("file_name"),
        landed_file_path("location_id", "year").alias("file_path"),
        stats_slice_name("year").alias("stats_name"),
    )


def skip_landed_requests(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Requests whose yearly file ``landing/loc=<id>/weather_<year>.csv`` is
    not landed yet; the file's content is not looked at."""
    paths = landed.landed_paths(lines)
    keyed = requests.withColumn("_path", landed_file_path("location_id", "year"))
    return keyed.join(paths, keyed["_path"] == paths["file_path"], "left_anti").drop("_path")


def stored_years(raw: DataFrame) -> DataFrame:
    """Distinct (location_id, member, stored year) of the raw table."""
    return raw.select("location_id", "member", "year").distinct()


def loadable_files(lines: DataFrame) -> DataFrame:
    """Yearly-pattern files with a year in their name."""
    return landed.with_file_year(landed.file_glob_scan(lines)).where(F.col("year").isNotNull())


def skip_loaded_years(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Files whose location, member and year have no stored row yet (one
    stored row blocks the whole year)."""
    return (
        loadable_files(lines)
        .join(stored_years(raw), ["location_id", "member", "year"], "left_anti")
        .select("file_path", "location_id", "member", "year")
    )


def request_status_report(requests: DataFrame, responses: DataFrame, lines: DataFrame) -> DataFrame:
    """Per request: responses received, latest status, whether that latest
    payload is usable, and whether its yearly file is landed."""
    facts = archive.classify_responses(responses).select(
        "request_id", "response_id", "fetched_at", "http_status", "status"
    )
    latest = facts.groupBy("request_id").agg(
        F.max_by(F.struct("http_status", "status"), F.struct("fetched_at", "response_id")).alias("_b"),
        F.count(F.lit(1)).alias("n_responses"),
    )
    paths = landed.landed_paths(lines).withColumn("_landed", F.lit(True))
    keyed = requests.select("request_id", "location_id", "year",
                            landed_file_path("location_id", "year").alias("_path"))
    return (
        keyed.join(latest, "request_id", "left")
        .join(paths, keyed["_path"] == paths["file_path"], "left")
        .select(
            "request_id", "location_id", "year",
            F.coalesce("n_responses", F.lit(0)).cast("bigint").alias("n_responses"),
            F.col("_b.http_status").alias("latest_status"),
            F.coalesce(F.col("_b.status") == "ok", F.lit(False)).alias("payload_ok"),
            F.coalesce("_landed", F.lit(False)).alias("landed"),
        )
    )


def load_reconciliation(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows in each landed yearly file against rows stored from it."""
    files = loadable_files(lines).select("file_path")
    scan = landed.csv_scan(lines).files.select("file_path", "reason", "n_rows")
    stored = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_stored_rows")) \
        .withColumnRenamed("source_file", "file_path")
    landed_files = files.join(scan, "file_path", "left").withColumn("_landed", F.lit(True))
    both = landed_files.join(stored, "file_path", "full_outer")
    n_file = F.when(F.col("_landed") & F.col("reason").isNull(), F.col("n_rows"))
    n_stored = F.coalesce("n_stored_rows", F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_landed").isNull(), "not_landed")
        .when(F.col("reason").isNotNull(), "rejected")
        .when(n_stored == 0, "not_loaded")
        .when(n_file == n_stored, "match")
        .otherwise("mismatch")
    )
    return both.select("file_path", n_file.cast("bigint").alias("n_file_rows"),
                       n_stored.alias("n_stored_rows"), status.alias("status"))


def archive_vs_landed_diff(responses: DataFrame, lines: DataFrame) -> DataFrame:
    """Days where a location-year's latest ok archive answer and its landed
    yearly file disagree: archive_only, file_only or different.

    Each side is reduced to its first row per date, the sides meet in one
    full outer join, and whether a location-year has rows on both sides is a
    window flag over its days (at most two rows per calendar day), so
    neither side is computed twice.
    """
    keys = ["location_id", "year"]
    days = archive.explode_items(archive.latest_ok_answers(responses)).where(F.col("time").isNotNull())
    firsts = days.groupBy(*keys, "time").agg(
        F.min_by(F.struct(*SOURCE_MEASURES), "day_index").alias("a")
    )
    rows = landed.csv_scan(lines).rows
    named = rows.where(F.col("time").isNotNull()).select(
        "file_path", location_from_path("file_path").alias("location_id"),
        year_from_file_name(file_name_of("file_path")).alias("year"), "line_no", "time", *SOURCE_MEASURES,
    )
    file_rows = named.where(F.col("file_path") == landed_file_path("location_id", "year"))
    f_firsts = file_rows.groupBy(*keys, "time").agg(
        F.min_by(F.struct(*SOURCE_MEASURES), "line_no").alias("f")
    )
    per_key = Window.partitionBy(*keys)
    joined = firsts.join(f_firsts, [*keys, "time"], "full_outer").select(
        *keys, "time", "a", "f",
        F.max(F.col("a").isNotNull().cast("int")).over(per_key).alias("_has_a"),
        F.max(F.col("f").isNotNull().cast("int")).over(per_key).alias("_has_f"),
    )
    differs = F.lit(False)
    for m in SOURCE_MEASURES:
        differs = differs | ~F.col(f"a.{m}").eqNullSafe(F.col(f"f.{m}"))
    status = (
        F.when(F.col("f").isNull(), "archive_only")
        .when(F.col("a").isNull(), "file_only")
        .when(differs, "different")
    )
    return (
        joined.where((F.col("_has_a") == 1) & (F.col("_has_f") == 1))
        .select(*keys, "time", status.alias("status"))
        .where(F.col("status").isNotNull())
    )


# DuckDB statements stating what the operators above return.
_LANDED_PATH = "'landing/loc=' || CAST(location_id AS VARCHAR) || '/weather_' || CAST(year AS VARCHAR) || '.csv'"

YEARLY_TARGET_NAMES_SQL = f"""
SELECT request_id, 'weather_' || CAST(year AS VARCHAR) || '.csv' AS file_name,
       {_LANDED_PATH} AS file_path, 'weather_meta_' || CAST(year AS VARCHAR) AS stats_name
FROM fetch_requests
"""

SKIP_LANDED_REQUESTS_SQL = f"""
SELECT request_id, location_id, year FROM fetch_requests
WHERE {_LANDED_PATH} NOT IN (SELECT file_path FROM landed_csv_lines)
"""

SKIP_LOADED_YEARS_SQL = """
WITH files AS (
  SELECT file_path,
         TRY_CAST(regexp_extract(file_path, '(^|/)loc=([0-9]+)(/|$)', 2) AS BIGINT) AS location_id,
         COALESCE(TRY_CAST(NULLIF(regexp_extract(file_path, '(^|/)member=([0-9]+)(/|$)', 2), '') AS INTEGER), 0)
           AS member,
         CASE WHEN regexp_full_match(split_part(regexp_extract(file_path, '_([^_/]*)$', 1), '.', 1), '[0-9]+')
              THEN TRY_CAST(split_part(regexp_extract(file_path, '_([^_/]*)$', 1), '.', 1) AS INTEGER) END AS year
  FROM (SELECT DISTINCT file_path FROM landed_csv_lines)
  WHERE starts_with(regexp_extract(file_path, '[^/]*$'), 'weather_')
    AND suffix(regexp_extract(file_path, '[^/]*$'), '.csv'))
SELECT file_path, location_id, member, year FROM files f
WHERE year IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM daily_observations d
  WHERE d.location_id = f.location_id AND d.member = f.member AND d.year = f.year)
"""

TRAILING_YEAR_REQUESTS_SQL = """
SELECT location_id, CAST(y AS INTEGER) AS year, lat, lon FROM locations, range(2020, 2025) AS t(y)
"""

LATEST_RESPONSE_PER_REQUEST_SQL = """
SELECT request_id, response_id, http_status, fetched_at, n_responses FROM (
  SELECT request_id, response_id, http_status, fetched_at,
         count(*) OVER (PARTITION BY request_id) AS n_responses,
         row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM archive_responses) WHERE rn = 1
"""
