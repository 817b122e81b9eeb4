"""Operators along the days of one daily series (location and member).

Windows here are partitioned by series.  Their inputs hold at most one row per
series day (current rows, or distinct dates), so a window partition is bounded
by the number of calendar days in the record, whatever the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.calendar import day_number, year_of
from meteolake.operators.current import VALID_CURRENT_ROWS_SQL

SERIES = ("location_id", "member")
# Precipitation (mm) below which a day is dry.
DRY_DAY_MM = 1.0


def rolling_mean_high(days: DataFrame, window_days: int = 7) -> DataFrame:
    """Trailing mean of the daily high over the last ``window_days`` calendar
    days (missing days shrink the window) for every series day."""
    w = (
        Window.partitionBy(*SERIES)
        .orderBy(day_number("date"))
        .rangeBetween(-(window_days - 1), 0)
    )
    return days.select(
        *SERIES, "date",
        F.avg("temperature_max").over(w).alias("mean_tmax_7d"),
        F.count("temperature_max").over(w).cast("int").alias("n_values"),
    )


def longest_dry_spell(days: DataFrame) -> DataFrame:
    """Longest run of consecutive dry days per series and calendar year.

    Rows are numbered within their series, year and dryness; consecutive
    dry dates share ``day_number - row_number``, which labels each run (a
    missing, wet or null day breaks it).  Runs are counted by an aggregate,
    and the best dry run per year (longest, then earliest) by a grouped
    ``max``, which also keeps years without a dry day.  One pass over the
    days, no join.
    """
    keyed = days.select(
        *SERIES, "date", year_of("date").alias("year"),
        F.coalesce(F.col("precipitation") < DRY_DAY_MM, F.lit(False)).alias("_dry"),
    )
    w = Window.partitionBy(*SERIES, "year", "_dry").orderBy("date")
    runs = (
        keyed.withColumn("_run", day_number("date") - F.row_number().over(w))
        .groupBy(*SERIES, "year", "_dry", "_run")
        .agg(F.count(F.lit(1)).cast("int").alias("length"), F.min("date").alias("start"))
    )
    dry_run = F.when(F.col("_dry"), F.struct(
        F.col("length"), (-day_number("start")).alias("_neg"), F.col("start")))
    best = runs.groupBy(*SERIES, "year").agg(F.max(dry_run).alias("_b"))
    return best.select(
        *SERIES, "year",
        F.coalesce(F.col("_b.length"), F.lit(0)).cast("int").alias("longest_dry_days"),
        F.col("_b.start").alias("spell_start"),
    )


def missing_day_runs(raw: DataFrame) -> DataFrame:
    """Each maximal run of calendar days absent from a series between its first
    and last day.  A day is present when any row has that date."""
    dates = raw.where(F.col("date").isNotNull()).select(*SERIES, "date").distinct()
    w = Window.partitionBy(*SERIES).orderBy("date")
    nxt = F.lead("date").over(w)
    return (
        dates.select(*SERIES, "date", nxt.alias("_next"))
        .where(F.datediff("_next", "date") > 1)
        .select(
            *SERIES,
            F.date_add("date", 1).alias("gap_start"),
            F.date_sub("_next", 1).alias("gap_end"),
            (F.datediff("_next", "date") - 1).cast("int").alias("gap_days"),
        )
    )


def missing_day_fill(days: DataFrame, max_gap: int = 7) -> DataFrame:
    """Rows for the days of each gap of at most ``max_gap`` days, with
    temperatures interpolated linearly by day between the bounding days."""
    w = Window.partitionBy(*SERIES).orderBy("date")
    bounded = days.select(
        *SERIES, "date",
        F.col("temperature_min").cast("double").alias("lo0"),
        F.col("temperature_max").cast("double").alias("hi0"),
        F.lead("date").over(w).alias("d1"),
        F.lead(F.col("temperature_min").cast("double")).over(w).alias("lo1"),
        F.lead(F.col("temperature_max").cast("double")).over(w).alias("hi1"),
    ).withColumn("span", F.datediff("d1", "date"))
    gaps = bounded.where((F.col("span") >= 2) & (F.col("span") <= max_gap + 1))
    filled = gaps.select(
        *SERIES, "date", "lo0", "hi0", "lo1", "hi1", "span",
        F.explode(F.sequence(F.lit(1), F.col("span") - 1)).alias("i"),
    )
    frac = F.col("i") / F.col("span")
    return filled.select(
        *SERIES,
        F.date_add("date", F.col("i")).alias("date"),
        (F.col("lo0") + (F.col("lo1") - F.col("lo0")) * frac).alias("temperature_min"),
        (F.col("hi0") + (F.col("hi1") - F.col("hi0")) * frac).alias("temperature_max"),
    )


# DuckDB statements stating what the operators above return.
ROLLING_7DAY_TEMPERATURE_SQL = f"WITH valid_days AS ({VALID_CURRENT_ROWS_SQL})" + """
SELECT location_id, member, date,
       avg(temperature_max) OVER w AS mean_tmax_7d,
       CAST(count(temperature_max) OVER w AS INTEGER) AS n_values
FROM valid_days
WINDOW w AS (PARTITION BY location_id, member ORDER BY date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

MISSING_DAY_RUNS_SQL = """
SELECT location_id, member, CAST(date + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end,
       CAST(nxt - date - 1 AS INTEGER) AS gap_days
FROM (SELECT location_id, member, date,
             lead(date) OVER (PARTITION BY location_id, member ORDER BY date) AS nxt
      FROM (SELECT DISTINCT location_id, member, date FROM daily_observations WHERE date IS NOT NULL))
WHERE nxt - date > 1
"""

LONGEST_DRY_SPELL_SQL = f"""
WITH valid_days AS ({VALID_CURRENT_ROWS_SQL}),
k AS (SELECT location_id, member, CAST(year(date) AS INTEGER) AS y, date, precipitation FROM valid_days),
yrs AS (SELECT DISTINCT location_id, member, y FROM k),
dry AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY location_id, member, y ORDER BY date) AS INTEGER) AS grp
  FROM k WHERE precipitation IS NOT NULL AND precipitation < 1.0),
runs AS (SELECT location_id, member, y, count(*) AS len, min(date) AS start FROM dry
         GROUP BY location_id, member, y, grp),
best AS (SELECT *, row_number() OVER (PARTITION BY location_id, member, y ORDER BY len DESC, start) AS rn
         FROM runs)
SELECT yrs.location_id, yrs.member, yrs.y AS year,
       CAST(COALESCE(b.len, 0) AS INTEGER) AS longest_dry_days, b.start AS spell_start
FROM yrs LEFT JOIN (SELECT * FROM best WHERE rn = 1) b USING (location_id, member, y)
"""

MISSING_DAY_FILL_SQL = f"""
WITH valid_days AS ({VALID_CURRENT_ROWS_SQL}),
b AS (
  SELECT location_id, member, date,
         CAST(temperature_min AS DOUBLE) AS lo0, CAST(temperature_max AS DOUBLE) AS hi0,
         lead(date) OVER w AS d1,
         lead(CAST(temperature_min AS DOUBLE)) OVER w AS lo1,
         lead(CAST(temperature_max AS DOUBLE)) OVER w AS hi1
  FROM valid_days WINDOW w AS (PARTITION BY location_id, member ORDER BY date)),
g AS (SELECT *, CAST(d1 - date AS INTEGER) AS span FROM b WHERE d1 - date BETWEEN 2 AND 8),
e AS (SELECT *, unnest(range(1, span)) AS i FROM g)
SELECT location_id, member, CAST(date + CAST(i AS INTEGER) AS DATE) AS date,
       lo0 + (lo1 - lo0) * (i / span) AS temperature_min,
       hi0 + (hi1 - hi0) * (i / span) AS temperature_max
FROM e
"""
