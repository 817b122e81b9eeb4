"""Stored monthly statistics and climatology, brought up to date from new rows alone.

An average cannot take in new rows, but a sum and a count can.  So every load leaves its sums per
month in ``monthly_sums``, a table of about one row per thirty raw ones.  The statistics of the years
that a load touched are built again from those sums, then the climatology from the statistics.  No
stored raw row is read again.

Each load has a name and a partition of its own.  A load that was stopped is run again under the same
name and replaces what it left, so no row is counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.calendar import month_of, year_of
from meteolake.operators import monthly
from meteolake.plans.warehouse import Warehouse
from meteolake.schemas import CLIMATOLOGY_COLUMNS, MEASURES, MONTHLY_STATS_COLUMNS
from meteolake.sinks.tables import append_rows, overwrite_partitions, overwrite_table

MONTH = ("location_id", "year", "month")
AVERAGES = ("avg_temp_min", "avg_temp_max", "avg_precip")


def monthly_sums(raw: DataFrame) -> DataFrame:
    """Sums, numbers of values and extremes per location and calendar month; rows without a date are left out."""
    parts = [f(m).alias(f"{name}_{m}") for m in MEASURES for name, f in (("sum", F.sum), ("n", F.count), ("min", F.min), ("max", F.max))]
    return (raw.where("date IS NOT NULL").groupBy("location_id", year_of("date").alias("year"), month_of("date").alias("month"))
            .agg(F.count("*").alias("n_rows"), *parts))


def combined_sums(sums: DataFrame) -> DataFrame:
    """Sums of several loads as one row per month."""
    parts = [f(f"{name}_{m}").alias(f"{name}_{m}") for m in MEASURES for name, f in (("sum", F.sum), ("n", F.sum), ("min", F.min), ("max", F.max))]
    return sums.groupBy(*MONTH).agg(F.sum("n_rows").alias("n_rows"), *parts)


def statistics_of(sums: DataFrame) -> DataFrame:
    """The monthly statistics of all loads' sums together."""

    def average(measure: str) -> Column:
        return F.try_divide(F.sum(f"sum_{measure}"), F.sum(f"n_{measure}"))

    low, high, rain = MEASURES
    return sums.groupBy(*MONTH).agg(
        average(low).alias("avg_temp_min"), average(high).alias("avg_temp_max"), F.min(f"min_{low}").alias("min_temp"),
        F.max(f"max_{high}").alias("max_temp"), average(rain).alias("avg_precip"), F.min(f"min_{rain}").alias("min_precip"),
        F.max(f"max_{rain}").alias("max_precip")).select(*MONTHLY_STATS_COLUMNS)


def add_rows(spark: SparkSession, wh: Warehouse, rows: DataFrame, load: str) -> DataFrame:
    """Add a load's raw rows to the stored statistics and climatology.

    Returns the months of year it touched, with the number of new rows and the climatology before and after.
    """
    before = wh.path(f"_runs/climatology-{uuid.uuid4().hex}")
    wh.read(wh.climatology).write.parquet(before)
    sums = wh.monthly_sums
    overwrite_partitions(spark, sums, monthly_sums(rows).withColumn("load", F.lit(load)))
    spark.catalog.refreshTable(sums)
    own = wh.read(sums).where(F.col("load") == load)
    years = [r.year for r in own.select("year").distinct().collect()]
    if years:
        stats = wh.monthly_stats
        overwrite_partitions(spark, stats, statistics_of(wh.read(sums).where(F.col("year").isin(years))))
        append_rows(own.select("year").distinct().withColumn("built_at", F.current_timestamp()), wh.stats_builds)
        spark.catalog.refreshTable(stats)
        overwrite_table(monthly.climatology(wh.read(stats)).select(*CLIMATOLOGY_COLUMNS), wh.climatology)
    old = spark.read.parquet(before).select("location_id", "month", *(F.col(x).alias(f"old_{x}") for x in AVERAGES))
    touched = own.groupBy("location_id", "month").agg(F.sum("n_rows").alias("n_new_rows"))
    return (touched.join(old, ["location_id", "month"], "left").join(wh.read(wh.climatology), ["location_id", "month"])
            .select("location_id", "month", "n_new_rows", *(f"old_{x}" for x in AVERAGES), *AVERAGES))


# DuckDB statement: the climatology of the rows loaded before 2025, and of all rows, for the months touched since.
CLIMATOLOGY_UPDATE_SQL = """
WITH old AS ({old}), now AS ({now}),
new AS (SELECT location_id, CAST(month(date) AS INTEGER) AS month, count(*) AS n_new_rows FROM daily_observations
        WHERE date IS NOT NULL AND loaded_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY 1, 2)
SELECT location_id, month, n_new_rows, old.avg_temp_min AS old_avg_temp_min, old.avg_temp_max AS old_avg_temp_max,
       old.avg_precip AS old_avg_precip, now.avg_temp_min, now.avg_temp_max, now.avg_precip
FROM new LEFT JOIN old USING (location_id, month) JOIN now USING (location_id, month)
""".format(now=monthly.MONTHLY_CLIMATOLOGY_SQL, old=monthly.MONTHLY_CLIMATOLOGY_SQL.replace(
    "daily_observations", "(SELECT * FROM daily_observations WHERE loaded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')"))
