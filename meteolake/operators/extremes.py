"""Heat waves, droughts, climate zones and a test of the yearly forecast.

All of them read current, valid days or monthly statistics.  Windows and groups hold the days
or months of one series, so their size is bounded by the calendar days on record.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from meteolake.functions.calendar import day_number, month_of, year_of
from meteolake.operators.current import VALID_CURRENT_ROWS_SQL
from meteolake.operators.monthly import climatology, monthly_stats
from meteolake.operators.series import SERIES

#: Days before and after an anniversary that tell what is usual for a date.
SEASON_DAYS = 7
MONTH_DAYS = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def _month_day(dates: np.ndarray) -> np.ndarray:
    months = dates.astype("datetime64[M]")
    return (months.astype(int) % 12 + 1) * 100 + (dates - months).astype(int) + 1


def hot_days(days: pa.Table) -> pa.Table:
    """The days of one series that are hotter than nine in ten days of their season, with that threshold."""
    dates, highs = days["date"].to_numpy().astype("datetime64[D]"), days["temperature_max"].to_numpy()
    near = dates[:, None] + np.arange(-SEASON_DAYS, SEASON_DAYS + 1)
    # Each day tells what is usual for the dates of the year whose anniversary lies close to it.
    season = _month_day(near)
    stands_in = ((season == 228) & (_month_day(near + 1) == 301)).any(axis=1)
    season = np.concatenate([season.ravel(), np.full(stands_in.sum(), 229)])
    usual = np.concatenate([np.repeat(highs, near.shape[1]), highs[stands_in]])
    usual = usual[np.lexsort((usual, season))]
    dates_of_year, n = np.unique(season, return_counts=True)
    thresholds = usual[np.cumsum(n) - n + (9 * n + 9) // 10 - 1]
    threshold = thresholds[np.searchsorted(dates_of_year, _month_day(dates))]
    # NaN counts as the greatest value.
    hot = (highs > threshold) | (np.isnan(highs) & ~np.isnan(threshold))
    return days.append_column("threshold", pa.array(threshold)).filter(pa.array(hot))


def heat_waves(days: DataFrame, least_days: int = 3) -> DataFrame:
    """Runs of at least `least_days` days that are hotter than nine in ten days of their season.

    A date is compared with its series' days around its anniversaries in all years; 28 February
    stands in for a missing 29th.  Thresholds are found series by series, each of which holds at
    most the days on record.
    """
    hot = (
        days.where("temperature_max IS NOT NULL").select(*SERIES, "date", "temperature_max").groupBy(*SERIES)
        .applyInArrow(hot_days, "location_id long, member int, date date, temperature_max float, threshold float")
    )
    run = day_number("date") - F.row_number().over(Window.partitionBy(*SERIES).orderBy("date"))
    return (
        hot.withColumn("run", run).groupBy(*SERIES, "run")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").cast("int").alias("n_days"),
             F.max("temperature_max").alias("peak_temp"),
             F.avg(F.col("temperature_max").cast("double") - F.col("threshold").cast("double")).alias("mean_excess"))
        .where(F.col("n_days") >= least_days).drop("run")
    )


@F.pandas_udf(DoubleType())
def normal_quantile(p: pd.Series) -> pd.Series:
    """The standard normal value below which a share `p` lies."""
    return p.map(NormalDist().inv_cdf).astype(float)


def drought_index(days: DataFrame) -> DataFrame:
    """How dry each three-month period was among the same months of the series' other years.

    Periods need values on 80% of their days.  Equal means share the mean of their ranks.
    """
    months = (
        days.where("precipitation IS NOT NULL")
        .groupBy(*SERIES, year_of("date").alias("year"), month_of("date").alias("month"))
        .agg(F.sum(F.col("precipitation").cast("double")).alias("total"), F.count("*").alias("n"))
    )
    period = Window.partitionBy(*SERIES).orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-2, 0)
    first = F.make_date("year", "month", F.lit(1))
    periods = (
        months.select(*SERIES, "year", "month", F.sum("total").over(period).alias("total"), F.sum("n").over(period).alias("n"))
        .where(5 * F.col("n") >= 4 * F.datediff(F.add_months(first, 1), F.add_months(first, -2)))
        .select(*SERIES, "year", "month", (F.col("total") / F.col("n")).alias("mean_precip"))
    )
    same_month = Window.partitionBy(*SERIES, "month")
    ties = F.count("*").over(Window.partitionBy(*SERIES, "month", "mean_precip"))
    rank = F.rank().over(same_month.orderBy("mean_precip")) + (ties - 1) / 2
    return (
        periods.withColumn("n_years", F.count("*").over(same_month)).withColumn("rank", rank)
        .select(*SERIES, "year", "month", "mean_precip", "n_years",
                normal_quantile((F.col("rank") - 0.44) / (F.col("n_years") + 0.12)).alias("spi"))
    )


def climate_zones(days: DataFrame) -> DataFrame:
    """Köppen main group of each location with a full climatology: A, B, C, D or E."""
    temperature = (F.col("avg_temp_min") + F.col("avg_temp_max")) / 2
    month_days = F.element_at(F.array(*map(F.lit, MONTH_DAYS)), F.col("month"))
    northern_summer = F.col("month").between(4, 9)
    year = (
        climatology(monthly_stats(days))
        .select("location_id", northern_summer.alias("half"), temperature.alias("t"), (F.col("avg_precip") * month_days).alias("p"))
        .groupBy("location_id")
        .agg(F.count(F.when(F.col("t").isNotNull() & F.col("p").isNotNull(), 1)).alias("n"),
             F.avg("t").alias("mean_temp"), F.sum("p").alias("annual_precip"), F.min("t").alias("coldest"), F.max("t").alias("warmest"),
             F.avg(F.when(F.col("half"), F.col("t"))).alias("t_half"), F.avg(F.when(~F.col("half"), F.col("t"))).alias("t_other"),
             F.sum(F.when(F.col("half"), F.col("p"))).alias("p_half"), F.sum(F.when(~F.col("half"), F.col("p"))).alias("p_other"))
        .where("n = 12")
    )
    half_is_summer = F.col("t_half") >= F.col("t_other")
    summer = F.when(half_is_summer, F.col("p_half")).otherwise(F.col("p_other"))
    winter = F.when(half_is_summer, F.col("p_other")).otherwise(F.col("p_half"))
    extra = F.when(winter >= 0.7 * F.col("annual_precip"), 0).when(summer >= 0.7 * F.col("annual_precip"), 28).otherwise(14)
    zone = (
        F.when(F.col("annual_precip") < 10 * (2 * F.col("mean_temp") + extra), "B")
        .when(F.col("warmest") <= 10, "E").when(F.col("coldest") >= 18, "A").when(F.col("coldest") > 0, "C").otherwise("D")
    )
    return year.select("location_id", "mean_temp", "annual_precip", zone.alias("zone"))


def forecast_backtest(stats: DataFrame, least_years: int = 3) -> DataFrame:
    """Errors of the straight-line forecast on past years, beside those of the mean and the last value.

    Every month of the statistics with enough earlier years is forecast from those years alone.
    """
    order = Window.partitionBy("location_id", "month").orderBy("year")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    actual, year = F.col("avg_temp_max"), F.col("year")
    trend = F.regr_intercept(actual, year).over(earlier) + F.regr_slope(actual, year).over(earlier) * year
    tests = (
        stats.where("avg_temp_max IS NOT NULL")
        .select("location_id", "avg_temp_max", F.count("*").over(earlier).alias("n"), trend.alias("trend"),
                F.avg(actual).over(earlier).alias("mean"), F.lag(actual).over(order).alias("last"))
        .where(F.col("n") >= least_years)
    )
    methods = F.array(*(F.struct(F.lit(m).alias("method"), (F.col(m) - actual).alias("error")) for m in ("trend", "mean", "last")))
    return (
        tests.select("location_id", F.inline(methods)).groupBy("location_id", "method")
        .agg(F.count("*").alias("n_tests"), F.avg(F.abs("error")).alias("mean_abs_error"), F.avg("error").alias("bias"))
    )


# DuckDB statements stating what the operators above return.
HEAT_WAVES_SQL = f"""
WITH d AS (SELECT location_id, member, date, temperature_max AS t FROM ({VALID_CURRENT_ROWS_SQL}) WHERE temperature_max IS NOT NULL),
years AS (SELECT unnest(range(min(year(date)) - 1, max(year(date)) + 2)) AS y FROM d),
wanted AS (SELECT DISTINCT location_id, member, month(date) AS m, day(date) AS dom FROM d),
anniversaries AS (
  SELECT *, CASE WHEN m = 2 AND dom = 29 THEN last_day(make_date(y, 2, 1)) ELSE make_date(y, m, dom) END AS a
  FROM wanted, years),
thresholds AS (
  SELECT location_id, member, m, dom, list_sort(list(t))[(9 * count(*) + 9) // 10] AS threshold
  FROM anniversaries JOIN d USING (location_id, member) WHERE date BETWEEN a - 7 AND a + 7 GROUP BY ALL),
hot AS (
  SELECT d.*, threshold, date - CAST(row_number() OVER (PARTITION BY d.location_id, d.member ORDER BY date) AS INTEGER) AS run
  FROM d JOIN thresholds h ON d.location_id = h.location_id AND d.member = h.member AND month(date) = m AND day(date) = dom
  WHERE t > threshold)
SELECT location_id, member, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS n_days,
       max(t) AS peak_temp, avg(CAST(t AS DOUBLE) - CAST(threshold AS DOUBLE)) AS mean_excess
FROM hot GROUP BY location_id, member, run HAVING count(*) >= 3
"""

CLIMATE_ZONES_SQL = f"""
WITH s AS (
  SELECT location_id, year(date) AS y, month(date) AS m, avg(temperature_min) AS lo, avg(temperature_max) AS hi, avg(precipitation) AS pr
  FROM ({VALID_CURRENT_ROWS_SQL}) GROUP BY ALL),
c AS (
  SELECT location_id, m, (avg(lo) + avg(hi)) / 2 AS t, avg(pr) * day(last_day(make_date(2023, CAST(m AS INTEGER), 1))) AS p
  FROM s GROUP BY location_id, m),
l AS (
  SELECT location_id, avg(t) AS mean_temp, sum(p) AS annual_precip, min(t) AS cold, max(t) AS warm,
         avg(t) FILTER (m BETWEEN 4 AND 9) >= avg(t) FILTER (m NOT BETWEEN 4 AND 9) AS north,
         sum(p) FILTER (m BETWEEN 4 AND 9) AS p1, sum(p) FILTER (m NOT BETWEEN 4 AND 9) AS p2
  FROM c GROUP BY 1 HAVING count(t) = 12 AND count(p) = 12)
SELECT location_id, mean_temp, annual_precip,
       CASE WHEN annual_precip < 10 * (2 * mean_temp + CASE
              WHEN CASE WHEN north THEN p2 ELSE p1 END >= 0.7 * annual_precip THEN 0
              WHEN CASE WHEN north THEN p1 ELSE p2 END >= 0.7 * annual_precip THEN 28 ELSE 14 END) THEN 'B'
            WHEN warm <= 10 THEN 'E' WHEN cold >= 18 THEN 'A' WHEN cold > 0 THEN 'C' ELSE 'D' END AS zone
FROM l
"""

FORECAST_BACKTEST_SQL = """
WITH s AS (
  SELECT location_id, year(date) AS y, month(date) AS m, avg(temperature_max) AS v
  FROM daily_observations WHERE date IS NOT NULL GROUP BY ALL HAVING count(temperature_max) > 0),
t AS (
  SELECT a.location_id, a.m, a.y, any_value(a.v) AS v,
         regr_intercept(b.v, b.y) + regr_slope(b.v, b.y) * a.y AS trend, avg(b.v) AS mean, arg_max(b.v, b.y) AS last
  FROM s a JOIN s b ON a.location_id = b.location_id AND a.m = b.m AND b.y < a.y
  GROUP BY a.location_id, a.m, a.y HAVING count(*) >= 3)
SELECT location_id, method, count(*) AS n_tests, avg(abs(forecast - v)) AS mean_abs_error, avg(forecast - v) AS bias
FROM (UNPIVOT t ON trend, mean, last INTO NAME method VALUE forecast) GROUP BY ALL
"""
