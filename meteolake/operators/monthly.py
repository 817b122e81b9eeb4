"""Monthly statistics, the month-of-year climatology and views derived from them.

Two aggregation levels are kept apart on purpose: statistics per calendar
month of each year first, then a climatology that weighs every year the same
(an unweighted mean of monthly means).  Measures are averaged from their
stored 32-bit values in double precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.calendar import month_of, season_of, season_year_of, year_of, year_range

KEYS = ("location_id",)


def _stat_aggs():
    return [
        F.avg("temperature_min").alias("avg_temp_min"),
        F.avg("temperature_max").alias("avg_temp_max"),
        F.min("temperature_min").alias("min_temp"),
        F.max("temperature_max").alias("max_temp"),
        F.avg("precipitation").alias("avg_precip"),
        F.min("precipitation").alias("min_precip"),
        F.max("precipitation").alias("max_precip"),
    ]


def monthly_stats(raw: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Seven statistics per series key and calendar month of every year.

    The year is the calendar year of ``date`` (not the stored file year); rows
    with a null date are ignored.  One partial + final hash aggregate.
    """
    return (
        raw.where(F.col("date").isNotNull())
        .groupBy(*keys, year_of("date").alias("year"), month_of("date").alias("month"))
        .agg(*_stat_aggs())
    )


def monthly_stats_for_year(raw: DataFrame, year: int, keys: Sequence[str] = KEYS) -> DataFrame:
    """The same statistics for the months of one calendar year.

    The filter is a range on ``date`` so it reaches the scan; rows stored under
    another file year still count in the year of their date.
    """
    return (
        raw.where(year_range("date", year))
        .groupBy(*keys, month_of("date").alias("month"))
        .agg(*_stat_aggs())
        .select(*keys, F.lit(year).cast("int").alias("year"), "month",
                "avg_temp_min", "avg_temp_max", "min_temp", "max_temp",
                "avg_precip", "min_precip", "max_precip")
    )


def climatology(stats: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per key and month of year, the unweighted mean over years of the
    monthly averages; the extremes are dropped."""
    return stats.groupBy(*keys, "month").agg(
        F.avg("avg_temp_min").alias("avg_temp_min"),
        F.avg("avg_temp_max").alias("avg_temp_max"),
        F.avg("avg_precip").alias("avg_precip"),
    )


def climatology_day_weighted(raw: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Month-of-year means over all days of all years at once.

    Computed as sums and counts per year-month first, rolled up to the month
    of year, so the distinct-year count needs no separate distinct pass.
    """
    per_year = (
        raw.where(F.col("date").isNotNull())
        .groupBy(*keys, year_of("date").alias("year"), month_of("date").alias("month"))
        .agg(
            F.sum("temperature_min").alias("s_min"), F.count("temperature_min").alias("n_min"),
            F.sum("temperature_max").alias("s_max"), F.count("temperature_max").alias("n_max"),
            F.sum("precipitation").alias("s_pr"), F.count("precipitation").alias("n_pr"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    return per_year.groupBy(*keys, "month").agg(
        (F.sum("s_min") / F.sum("n_min")).alias("avg_temp_min"),
        (F.sum("s_max") / F.sum("n_max")).alias("avg_temp_max"),
        (F.sum("s_pr") / F.sum("n_pr")).alias("avg_precip"),
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_years"),
    )


def seasonal_stats(raw: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Means per key, season year and meteorological season (December opens
    the following year's winter)."""
    return (
        raw.where(F.col("date").isNotNull())
        .groupBy(*keys, season_year_of("date").alias("season_year"),
                 season_of(F.month("date")).alias("season"))
        .agg(
            F.avg("temperature_min").alias("avg_temp_min"),
            F.avg("temperature_max").alias("avg_temp_max"),
            F.avg("precipitation").alias("avg_precip"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def monthly_anomalies(stats: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Departure of each year-month from its key's month-of-year climatology.

    The climatology is a window mean over the (key, month) group of the
    statistics; a group holds one row per year, so it stays small.
    """
    w = Window.partitionBy(*keys, "month")
    return stats.select(
        *keys, "year", "month", "avg_temp_max",
        (F.col("avg_temp_min") - F.avg("avg_temp_min").over(w)).alias("anomaly_temp_min"),
        (F.col("avg_temp_max") - F.avg("avg_temp_max").over(w)).alias("anomaly_temp_max"),
        (F.col("avg_precip") - F.avg("avg_precip").over(w)).alias("anomaly_precip"),
    )


def year_over_year_change(stats: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Change of each month's mean high and daily precipitation against the
    same month one year earlier (null when that year-month is absent)."""
    w = Window.partitionBy(*keys, "month").orderBy("year")
    prev_year = F.lag("year").over(w)
    is_prev = prev_year == F.col("year") - 1
    return stats.select(
        *keys, "year", "month",
        F.when(is_prev, F.col("avg_temp_max") - F.lag("avg_temp_max").over(w)).alias("delta_temp_max"),
        F.when(is_prev, F.col("avg_precip") - F.lag("avg_precip").over(w)).alias("delta_precip"),
    )


def monthly_trend_forecast(stats: DataFrame, forecast_year: int | None = None,
                           min_years: int = 3, keys: Sequence[str] = KEYS) -> DataFrame:
    """Least-squares line of each month's mean high against the year and its
    value at ``forecast_year`` (default: the group's last year plus one)."""
    fitted = (
        stats.where(F.col("avg_temp_max").isNotNull())
        .groupBy(*keys, "month")
        .agg(
            F.count(F.lit(1)).alias("n_years"),
            F.regr_slope("avg_temp_max", "year").alias("slope"),
            F.regr_intercept("avg_temp_max", "year").alias("intercept"),
            F.max("year").alias("last_year"),
        )
        .where(F.col("n_years") >= min_years)
    )
    fy = F.lit(forecast_year) if forecast_year is not None else F.col("last_year") + 1
    return fitted.select(
        *keys, "month", "n_years", "slope", fy.cast("int").alias("forecast_year"),
        (F.col("intercept") + F.col("slope") * fy).alias("forecast"),
    )


def monthly_profile_wide(clim: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One wide row per key: the mean high of months 1 to 12 as t01..t12."""
    wide = clim.groupBy(*keys).pivot("month", list(range(1, 13))).agg(F.first("avg_temp_max"))
    return wide.select(*keys, *[F.col(str(m)).alias(f"t{m:02d}") for m in range(1, 13)])


def chart_series(clim: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Long format behind the month-of-year charts: one row per key, series
    (the climatology column name) and month; null values are kept."""
    return clim.unpivot(
        [*keys, "month"], ["avg_temp_min", "avg_temp_max", "avg_precip"], "series", "value"
    ).select(*keys, "series", "month", "value")


def sorted_preview(clim: DataFrame, n: int = 5, keys: Sequence[str] = KEYS) -> DataFrame:
    """The ``n`` first months of each key's climatology, in month order."""
    w = Window.partitionBy(*keys).orderBy("month")
    return (
        clim.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .drop("_rn")
        .orderBy(*keys, "month")
    )


def climatology_by_latitude_band(clim: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean month-of-year high across the locations of each 10-degree band."""
    bands = locations.select(
        "location_id", (F.floor(F.col("lat") / 10) * 10).cast("int").alias("band")
    )
    return (
        clim.where(F.col("avg_temp_max").isNotNull())
        .join(bands, "location_id")
        .groupBy("band", "month")
        .agg(F.count(F.lit(1)).alias("n_locations"), F.avg("avg_temp_max").alias("mean_temp_max"))
    )


# DuckDB statements over the stored tables that state what the operators
# above return; the tests compare both.
MONTHLY_STATS_ALL_YEARS_SQL = """
SELECT location_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       avg(temperature_min) AS avg_temp_min, avg(temperature_max) AS avg_temp_max,
       min(temperature_min) AS min_temp, max(temperature_max) AS max_temp,
       avg(precipitation) AS avg_precip, min(precipitation) AS min_precip,
       max(precipitation) AS max_precip
FROM daily_observations WHERE date IS NOT NULL
GROUP BY 1, 2, 3
"""

MONTHLY_STATS_ONE_YEAR_SQL = """
SELECT * FROM ({all_years}) WHERE year = {{year}}
""".format(all_years=MONTHLY_STATS_ALL_YEARS_SQL)

MONTHLY_CLIMATOLOGY_SQL = """
SELECT location_id, month, avg(avg_temp_min) AS avg_temp_min,
       avg(avg_temp_max) AS avg_temp_max, avg(avg_precip) AS avg_precip
FROM ({stats}) GROUP BY 1, 2
""".format(stats=MONTHLY_STATS_ALL_YEARS_SQL)

CLIMATOLOGY_DAY_WEIGHTED_SQL = """
SELECT location_id, CAST(month(date) AS INTEGER) AS month,
       avg(temperature_min) AS avg_temp_min, avg(temperature_max) AS avg_temp_max,
       avg(precipitation) AS avg_precip, count(*) AS n_rows,
       count(DISTINCT year(date)) AS n_years
FROM daily_observations WHERE date IS NOT NULL GROUP BY 1, 2
"""

SEASONAL_STATS_SQL = """
SELECT location_id,
       CAST(year(date) + CASE WHEN month(date) = 12 THEN 1 ELSE 0 END AS INTEGER) AS season_year,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'DJF' WHEN month(date) IN (3, 4, 5) THEN 'MAM'
            WHEN month(date) IN (6, 7, 8) THEN 'JJA' ELSE 'SON' END AS season,
       avg(temperature_min) AS avg_temp_min, avg(temperature_max) AS avg_temp_max,
       avg(precipitation) AS avg_precip, count(*) AS n_rows
FROM daily_observations WHERE date IS NOT NULL GROUP BY 1, 2, 3
"""

MONTHLY_ANOMALIES_SQL = """
WITH s AS ({stats}), c AS ({clim})
SELECT s.location_id, s.year, s.month, s.avg_temp_max,
       s.avg_temp_min - c.avg_temp_min AS anomaly_temp_min,
       s.avg_temp_max - c.avg_temp_max AS anomaly_temp_max,
       s.avg_precip - c.avg_precip AS anomaly_precip
FROM s JOIN c USING (location_id, month)
""".format(stats=MONTHLY_STATS_ALL_YEARS_SQL, clim=MONTHLY_CLIMATOLOGY_SQL)

YEAR_OVER_YEAR_CHANGE_SQL = """
WITH s AS ({stats})
SELECT s.location_id, s.year, s.month,
       s.avg_temp_max - p.avg_temp_max AS delta_temp_max,
       s.avg_precip - p.avg_precip AS delta_precip
FROM s LEFT JOIN s AS p
  ON p.location_id = s.location_id AND p.month = s.month AND p.year = s.year - 1
""".format(stats=MONTHLY_STATS_ALL_YEARS_SQL)

MONTHLY_TREND_FORECAST_SQL = """
WITH s AS (SELECT * FROM ({stats}) WHERE avg_temp_max IS NOT NULL)
SELECT location_id, month, count(*) AS n_years,
       regr_slope(avg_temp_max, year) AS slope,
       CAST(max(year) + 1 AS INTEGER) AS forecast_year,
       regr_intercept(avg_temp_max, year) + regr_slope(avg_temp_max, year) * (max(year) + 1) AS forecast
FROM s GROUP BY 1, 2 HAVING count(*) >= 3
""".format(stats=MONTHLY_STATS_ALL_YEARS_SQL)

MONTHLY_PROFILE_WIDE_SQL = """
SELECT location_id,
{cols}
FROM ({clim}) GROUP BY 1
""".format(
    cols=",\n".join(
        f"       max(CASE WHEN month = {m} THEN avg_temp_max END) AS t{m:02d}" for m in range(1, 13)
    ),
    clim=MONTHLY_CLIMATOLOGY_SQL,
)

CHART_SERIES_SQL = """
WITH c AS ({clim})
SELECT location_id, 'avg_temp_min' AS series, month, avg_temp_min AS value FROM c
UNION ALL SELECT location_id, 'avg_temp_max', month, avg_temp_max FROM c
UNION ALL SELECT location_id, 'avg_precip', month, avg_precip FROM c
""".format(clim=MONTHLY_CLIMATOLOGY_SQL)

SORTED_PREVIEW_SQL = """
SELECT location_id, month, avg_temp_min, avg_temp_max, avg_precip FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY month) AS rn FROM ({clim})
) WHERE rn <= 5
""".format(clim=MONTHLY_CLIMATOLOGY_SQL)

CLIMATOLOGY_BY_LATITUDE_BAND_SQL = """
SELECT CAST(floor(l.lat / 10) * 10 AS INTEGER) AS band, c.month,
       count(*) AS n_locations, avg(c.avg_temp_max) AS mean_temp_max
FROM ({clim}) c JOIN locations l USING (location_id)
WHERE c.avg_temp_max IS NOT NULL GROUP BY 1, 2
""".format(clim=MONTHLY_CLIMATOLOGY_SQL)

MONTHLY_STATS_PER_MEMBER_SQL = """
SELECT location_id, member, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       avg(temperature_min) AS avg_temp_min, avg(temperature_max) AS avg_temp_max,
       min(temperature_min) AS min_temp, max(temperature_max) AS max_temp,
       avg(precipitation) AS avg_precip, min(precipitation) AS min_precip,
       max(precipitation) AS max_precip
FROM daily_observations WHERE date IS NOT NULL
GROUP BY 1, 2, 3, 4
"""
