"""Reports over the valid current daily rows: totals, counts, ranges, extremes.

The input of these operators is one row per series day (see
``current.valid_current_rows``), so "rows" and "days" are the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.calendar import month_of, year_of
from meteolake.operators.current import VALID_CURRENT_ROWS_SQL

# A day with at least this much precipitation (mm) is a wet day.
WET_DAY_MM = 1.0
# Daily high above this (°C) makes a summer day.
SUMMER_DAY_C = 25.0


def annual_summary(days: DataFrame) -> DataFrame:
    """Mean low and high, total precipitation and day count per series and
    calendar year; an incomplete year is summarised as it is."""
    return days.groupBy("location_id", "member", year_of("date").alias("year")).agg(
        F.avg("temperature_min").alias("avg_temp_min"),
        F.avg("temperature_max").alias("avg_temp_max"),
        F.sum(F.col("precipitation").cast("double")).alias("total_precip"),
        F.count(F.lit(1)).alias("n_days"),
    )


def monthly_precip_totals(days: DataFrame) -> DataFrame:
    """Precipitation total, wet days and days per series and calendar month."""
    return days.groupBy(
        "location_id", "member", year_of("date").alias("year"), month_of("date").alias("month")
    ).agg(
        F.sum(F.col("precipitation").cast("double")).alias("total_precip"),
        F.count(F.when(F.col("precipitation") >= WET_DAY_MM, 1)).alias("wet_days"),
        F.count(F.lit(1)).alias("n_days"),
    )


def threshold_day_counts(days: DataFrame) -> DataFrame:
    """Frost, ice, summer and wet days per location and calendar month,
    members pooled; a null value counts in none."""
    return days.groupBy(
        "location_id", year_of("date").alias("year"), month_of("date").alias("month")
    ).agg(
        F.count(F.when(F.col("temperature_min") < 0, 1)).alias("frost_days"),
        F.count(F.when(F.col("temperature_max") < 0, 1)).alias("ice_days"),
        F.count(F.when(F.col("temperature_max") > SUMMER_DAY_C, 1)).alias("summer_days"),
        F.count(F.when(F.col("precipitation") >= WET_DAY_MM, 1)).alias("wet_days"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def diurnal_range_monthly(days: DataFrame) -> DataFrame:
    """Mean and largest daily temperature range per location and calendar
    month, members pooled, from days with both temperatures."""
    rng = F.col("temperature_max").cast("double") - F.col("temperature_min").cast("double")
    return (
        days.where(F.col("temperature_min").isNotNull() & F.col("temperature_max").isNotNull())
        .groupBy("location_id", year_of("date").alias("year"), month_of("date").alias("month"))
        .agg(F.avg(rng).alias("avg_range"), F.max(rng).alias("max_range"),
             F.count(F.lit(1)).alias("n_rows"))
    )


def ensemble_spread_monthly(days: DataFrame) -> DataFrame:
    """For each location and month with at least two member means of the
    daily high: their count, mean and population standard deviation."""
    member_means = (
        days.groupBy("location_id", "member", year_of("date").alias("year"),
                     month_of("date").alias("month"))
        .agg(F.avg("temperature_max").alias("member_mean"))
        .where(F.col("member_mean").isNotNull())
    )
    return (
        member_means.groupBy("location_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("n_members"),
             F.avg("member_mean").alias("ensemble_mean"),
             F.stddev_pop("member_mean").alias("spread"))
        .where(F.col("n_members") >= 2)
    )


def daily_extremes_top_k(days: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hottest (by high) and coldest (by low) days of each location;
    ties go to the earlier date, then the smaller member.

    Each day becomes one candidate row per kind, with a sort key that ranks
    ascending for both kinds (the negated high for the hottest), so one
    window ranks both in a single pass.  ``row_number() <= k`` lets Spark
    insert a partial group limit before the shuffle: each map task sends at
    most ``k`` rows per location and kind.
    """
    candidates = days.select(
        "location_id", "date", "member",
        F.explode(F.array(
            F.struct(F.lit("hottest").alias("kind"), (-F.col("temperature_max")).alias("key"),
                     F.col("temperature_max").alias("value")),
            F.struct(F.lit("coldest").alias("kind"), F.col("temperature_min").alias("key"),
                     F.col("temperature_min").alias("value")),
        )).alias("_c"),
    ).select("location_id", "date", "member", "_c.kind", "_c.key", "_c.value").where(F.col("value").isNotNull())
    w = Window.partitionBy("location_id", "kind").orderBy("key", "date", "member")
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("location_id", "kind", F.col("rank").cast("int"), "date", "member", "value")
    )


def approx_distinct_days(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct observed dates per location
    (members pooled), with the exact row count."""
    return (
        raw.where(F.col("date").isNotNull())
        .groupBy("location_id")
        .agg(F.approx_count_distinct("date", rsd).alias("n_days_approx"),
             F.count(F.lit(1)).alias("n_rows"))
    )


def approx_monthly_percentiles(days: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the daily high per
    location and month of year (rank error about 1/accuracy)."""
    q = F.percentile_approx("temperature_max", [0.1, 0.5, 0.9], accuracy)
    return (
        days.where(F.col("temperature_max").isNotNull())
        .groupBy("location_id", month_of("date").alias("month"))
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("n_values"))
        .select("location_id", "month", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p90"), "n_values")
    )



def _over_valid_days(body: str) -> str:
    return f"WITH valid_days AS ({VALID_CURRENT_ROWS_SQL})\n{body}"


# DuckDB statements over the valid current rows that state what the
# operators above return.
ANNUAL_SUMMARY_SQL = _over_valid_days("""
SELECT location_id, member, CAST(year(date) AS INTEGER) AS year,
       avg(temperature_min) AS avg_temp_min, avg(temperature_max) AS avg_temp_max,
       sum(CAST(precipitation AS DOUBLE)) AS total_precip, count(*) AS n_days
FROM valid_days GROUP BY 1, 2, 3
""")

MONTHLY_PRECIP_TOTALS_SQL = _over_valid_days("""
SELECT location_id, member, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       sum(CAST(precipitation AS DOUBLE)) AS total_precip,
       count(*) FILTER (WHERE precipitation >= 1.0) AS wet_days, count(*) AS n_days
FROM valid_days GROUP BY 1, 2, 3, 4
""")

THRESHOLD_DAY_COUNTS_SQL = _over_valid_days("""
SELECT location_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) FILTER (WHERE temperature_min < 0) AS frost_days,
       count(*) FILTER (WHERE temperature_max < 0) AS ice_days,
       count(*) FILTER (WHERE temperature_max > 25) AS summer_days,
       count(*) FILTER (WHERE precipitation >= 1.0) AS wet_days,
       count(*) AS n_rows
FROM valid_days GROUP BY 1, 2, 3
""")

DIURNAL_RANGE_MONTHLY_SQL = _over_valid_days("""
SELECT location_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       avg(CAST(temperature_max AS DOUBLE) - CAST(temperature_min AS DOUBLE)) AS avg_range,
       max(CAST(temperature_max AS DOUBLE) - CAST(temperature_min AS DOUBLE)) AS max_range,
       count(*) AS n_rows
FROM valid_days WHERE temperature_min IS NOT NULL AND temperature_max IS NOT NULL
GROUP BY 1, 2, 3
""")

ENSEMBLE_SPREAD_MONTHLY_SQL = _over_valid_days("""
, m AS (
  SELECT location_id, member, CAST(year(date) AS INTEGER) AS year,
         CAST(month(date) AS INTEGER) AS month, avg(temperature_max) AS member_mean
  FROM valid_days GROUP BY 1, 2, 3, 4)
SELECT location_id, year, month, count(*) AS n_members, avg(member_mean) AS ensemble_mean,
       stddev_pop(member_mean) AS spread
FROM m WHERE member_mean IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2
""")

DAILY_EXTREMES_TOP_K_SQL = _over_valid_days("""
SELECT location_id, kind, CAST(rank AS INTEGER) AS rank, date, member, value FROM (
  SELECT location_id, 'hottest' AS kind, date, member, temperature_max AS value,
         row_number() OVER (PARTITION BY location_id ORDER BY temperature_max DESC, date, member) AS rank
  FROM valid_days WHERE temperature_max IS NOT NULL
  UNION ALL
  SELECT location_id, 'coldest', date, member, temperature_min,
         row_number() OVER (PARTITION BY location_id ORDER BY temperature_min ASC, date, member)
  FROM valid_days WHERE temperature_min IS NOT NULL
) WHERE rank <= 5
""")
