"""Landed yearly CSV files, held as a table of their text lines.

A landed file is the set of rows of ``landed_csv_lines`` that share a
``file_path``; ``line_no`` orders them.  Parsing happens line by line with
Spark's string functions: the header of each file is found with one grouped
aggregate, joined back to the file's lines on ``file_path``, and a file's
verdict (loadable or rejected, and why) is one more aggregate on the same key,
so the lines are shuffled by file once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.names import (
    file_name_of,
    location_from_path,
    member_from_path,
    year_from_file_name,
)
from meteolake.schemas import CSV_HEADER, SOURCE_MEASURES

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def matches_yearly_pattern(path: str | Column = "file_path") -> Column:
    """The file name starts with ``weather_`` and ends with ``.csv`` (case-sensitive)."""
    name = file_name_of(path)
    return name.startswith("weather_") & name.endswith(".csv")


def file_glob_scan(lines: DataFrame) -> DataFrame:
    """Landed files whose name matches the yearly pattern, with the location
    and member named by their folders."""
    return (
        lines.where(matches_yearly_pattern("file_path"))
        .select("file_path").distinct()
        .select(
            "file_path",
            file_name_of("file_path").alias("file_name"),
            location_from_path("file_path").alias("location_id"),
            member_from_path("file_path").alias("member"),
        )
    )


def with_file_year(files: DataFrame) -> DataFrame:
    """Add the year a file belongs to, from its name (null when not an integer)."""
    return files.withColumn("year", year_from_file_name("file_name"))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines of yearly-pattern files, each without one trailing carriage
    return; empty lines are dropped."""
    text = F.regexp_replace("line", r"\r\z", "")
    return (
        lines.where(matches_yearly_pattern("file_path"))
        .select("file_path", "line_no", text.alias("line"))
        .where(F.col("line") != "")
    )


def _headers(clean: DataFrame) -> DataFrame:
    return clean.groupBy("file_path").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line", "line_no").alias("header"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def validate_csv_headers(lines: DataFrame) -> DataFrame:
    """Classify each yearly-pattern file by its header and count its data lines."""
    files = file_glob_scan(lines).select("file_path")
    heads = _headers(clean_lines(lines))
    names = F.split("header", ",", -1)
    wanted = F.array(*[F.lit(c) for c in CSV_HEADER])
    has_all = F.forall(wanted, lambda c: F.array_contains(names, c))
    cls = (
        F.when(F.col("header").isNull(), "empty")
        .when(F.col("header") == ",".join(CSV_HEADER), "exact")
        .when((F.size(names) == len(CSV_HEADER))
              & (F.array_sort(names) == F.array_sort(wanted)), "reordered")
        .when(has_all & (F.size(names) > len(CSV_HEADER)), "extra_columns")
        .otherwise("missing_columns")
    )
    return files.join(heads, "file_path", "left").select(
        "file_path",
        cls.alias("header_class"),
        F.coalesce(F.col("n_lines") - 1, F.lit(0)).cast("bigint").alias("n_data_lines"),
        cls.isin("exact", "reordered", "extra_columns").alias("loadable"),
    )


@dataclass(frozen=True)
class CsvScan:
    """Result of parsing landed files.

    ``rows``: one typed row per data line of each accepted file.
    ``files``: one row per yearly-pattern file with ``reason`` (null when
    accepted) and ``n_rows``.
    """

    rows: DataFrame
    files: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return self.files.where(F.col("reason").isNotNull()).select("file_path", "reason")


def csv_scan(lines: DataFrame, empty_as_nan: bool = False) -> CsvScan:
    """Parse landed yearly files into typed daily rows.

    Columns are matched to the header by exact name in any order; extra
    columns are ignored.  A file is rejected (and gives no rows) when its
    header lacks a required column, a line has a different number of fields
    than the header, or a non-empty field is not an ISO date (``time``) or a
    decimal number (measures).  Empty fields are null, or NaN for measures
    with ``empty_as_nan`` (the way pandas-based loaders store blanks).

    Plan: one aggregate finds each file's header; every line is joined to
    its header once; one aggregate over the joined lines gives the file's
    verdict; accepted files' data lines are kept by a semi join.  A job that
    needs both rows and verdicts stores :func:`parse_lines` first and judges
    the stored rows, so that no line is parsed twice.
    """
    return judge_files(parse_lines(lines, empty_as_nan))


def parse_lines(lines: DataFrame, empty_as_nan: bool = False) -> DataFrame:
    """Every line of yearly-pattern files with its typed fields and what is wrong with it.

    Where each column stands is found once per file.  A line is split once, and each field taken from it once.
    """
    clean = clean_lines(lines)
    names = F.split("header", ",", -1)
    places = [F.array_position("names", c).cast("int").alias(f"at_{c}") for c in CSV_HEADER]
    heads = _headers(clean).select("file_path", "header_no", names.alias("names")).select(
        "file_path", "header_no", F.size("names").alias("n_names"), *places)
    split = clean.join(heads, "file_path").select(
        "file_path", "line_no", "n_names", *[f"at_{c}" for c in CSV_HEADER],
        (F.col("line_no") > F.col("header_no")).alias("is_data"), F.split("line", ",", -1).alias("fields"))
    raw = split.select(
        "file_path", "line_no", "is_data", (F.least(*[f"at_{c}" for c in CSV_HEADER]) > 0).alias("head_ok"),
        (F.col("is_data") & (F.size("fields") != F.col("n_names"))).alias("bad_count"),
        *[F.when(F.col(f"at_{c}") > 0, F.try_element_at("fields", F.col(f"at_{c}"))).alias(f"raw_{c}") for c in CSV_HEADER])
    dated = raw.withColumn("time", F.try_to_date(F.when(F.col("raw_time") != "", F.col("raw_time"))))

    bad_value = (F.col("raw_time") != "") & ~(F.col("raw_time").rlike(ISO_DATE) & F.col("time").isNotNull())
    for m in SOURCE_MEASURES:
        bad_value = bad_value | ((F.col(f"raw_{m}") != "") & ~F.col(f"raw_{m}").rlike(DECIMAL_NUMBER))

    def measure(c: Column) -> Column:
        value = F.when(c != "", c).try_cast("double")
        if empty_as_nan:
            value = F.when(c == "", F.lit(float("nan"))).otherwise(value)
        return value

    return dated.select(
        "file_path", "line_no", "is_data", "head_ok", "bad_count",
        (F.col("is_data") & F.coalesce(bad_value, F.lit(False))).alias("bad_value"),
        "time", *[measure(F.col(f"raw_{m}")).alias(m) for m in SOURCE_MEASURES],
    )


def judge_files(parsed: DataFrame) -> CsvScan:
    """Accept or reject each file as a whole, from its parsed lines."""
    verdict = parsed.groupBy("file_path").agg(
        F.min(F.col("head_ok").cast("int")).alias("head_ok"),
        F.max(F.col("bad_count").cast("int")).alias("any_bad_count"),
        F.max(F.col("bad_value").cast("int")).alias("any_bad_value"),
        F.count(F.when(F.col("is_data"), 1)).alias("n_lines"),
    )
    reason = (
        F.when(F.col("head_ok") == 0, "missing_columns")
        .when(F.col("any_bad_count") == 1, "field_count")
        .when(F.col("any_bad_value") == 1, "bad_value")
    )
    files = verdict.select(
        "file_path", reason.alias("reason"),
        F.when(reason.isNull(), F.col("n_lines")).otherwise(F.lit(0)).alias("n_rows"),
    )
    good = files.where(F.col("reason").isNull()).select("file_path")
    rows = parsed.where(F.col("is_data")).join(good, "file_path", "left_semi").select(
        "file_path", F.col("line_no").cast("int"), "time", *SOURCE_MEASURES
    )
    return CsvScan(rows=rows, files=files)


def landed_paths(lines: DataFrame) -> DataFrame:
    """Distinct landed file paths, whatever their names or contents."""
    return lines.select("file_path").distinct()


# DuckDB statements over the landed lines stating what the functions above return.
_GLOB_FILES = """
SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name
FROM (SELECT DISTINCT file_path FROM landed_csv_lines)
WHERE starts_with(regexp_extract(file_path, '[^/]*$'), 'weather_')
  AND suffix(regexp_extract(file_path, '[^/]*$'), '.csv')
"""

FILE_GLOB_SCAN_SQL = f"""
SELECT file_path, file_name,
       TRY_CAST(NULLIF(regexp_extract(file_path, '(^|/)loc=([0-9]+)(/|$)', 2), '') AS BIGINT) AS location_id,
       COALESCE(TRY_CAST(NULLIF(regexp_extract(file_path, '(^|/)member=([0-9]+)(/|$)', 2), '') AS INTEGER), 0)
         AS member
FROM ({_GLOB_FILES})
"""

YEAR_FROM_FILE_NAME_SQL = f"""
SELECT file_path, file_name,
       CASE WHEN regexp_full_match(split_part(regexp_extract(file_name, '_([^_]*)$', 1), '.', 1), '[0-9]+')
            THEN TRY_CAST(split_part(regexp_extract(file_name, '_([^_]*)$', 1), '.', 1) AS INTEGER) END AS year
FROM ({_GLOB_FILES})
"""

VALIDATE_CSV_HEADERS_SQL = f"""
WITH files AS ({_GLOB_FILES}),
clean AS (
  SELECT l.file_path, l.line_no, regexp_replace(l.line, '\\r$', '') AS line
  FROM landed_csv_lines l JOIN files USING (file_path)),
heads AS (
  SELECT file_path, arg_min(line, line_no) AS header, count(*) AS n
  FROM clean WHERE line <> '' GROUP BY 1),
classed AS (
  SELECT f.file_path, h.n,
    CASE WHEN h.header IS NULL THEN 'empty'
         WHEN h.header = 'time,temperature_2m_min,temperature_2m_max,precipitation_sum' THEN 'exact'
         WHEN len(string_split(h.header, ',')) = 4
          AND list_sort(string_split(h.header, ','))
              = ['precipitation_sum', 'temperature_2m_max', 'temperature_2m_min', 'time'] THEN 'reordered'
         WHEN len(string_split(h.header, ',')) > 4
          AND list_has_all(string_split(h.header, ','),
                           ['time', 'temperature_2m_min', 'temperature_2m_max', 'precipitation_sum'])
              THEN 'extra_columns'
         ELSE 'missing_columns' END AS header_class
  FROM files f LEFT JOIN heads h USING (file_path))
SELECT file_path, header_class, CAST(COALESCE(n - 1, 0) AS BIGINT) AS n_data_lines,
       header_class IN ('exact', 'reordered', 'extra_columns') AS loadable
FROM classed
"""
