"""Stored monthly statistics per year, and the climatology built from them.

Rebuilding years computes their statistics in one scan of the raw table
(date-range filters reach the scan), stages the small result as a table, and
replaces each listed year's partition from it with a static partition
overwrite, which also clears a year that has no rows any more.  Every rebuild
is logged, so asking for a year that was never built fails instead of
silently returning fewer rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import monthly
from meteolake.plans.warehouse import Warehouse
from meteolake.schemas import CLIMATOLOGY_COLUMNS, MONTHLY_STATS_COLUMNS
from meteolake.sinks.tables import (
    append_rows,
    overwrite_partitions,
    overwrite_table,
    overwrite_year,
    single_csv_export,
)
from meteolake.functions.calendar import year_range

DEFAULT_YEARS = (2020, 2021, 2022, 2023, 2024)


class YearNotBuilt(Exception):
    """A listed year's statistics were never built."""


def _stats_for_years(raw: DataFrame, years: Sequence[int]) -> DataFrame:
    cond = F.lit(False)
    for y in years:
        cond = cond | year_range("date", y)
    return monthly.monthly_stats(raw.where(cond)).select(*MONTHLY_STATS_COLUMNS)


def rebuild_years(spark: SparkSession, wh: Warehouse, raw: DataFrame, years: Sequence[int]) -> None:
    """Replace the statistics of each listed year by a fresh computation."""
    years = sorted({int(y) for y in years})
    stats_table, builds = wh.monthly_stats, wh.stats_builds
    staged_path = wh.path(f"_staging/stats-{uuid.uuid4().hex[:12]}")
    _stats_for_years(raw, years).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    # Years with rows are replaced in one write; listed years that now have
    # no rows are cleared one by one (there are few, and usually none).
    with_rows = {r.year for r in staged.select("year").distinct().collect()}
    overwrite_partitions(spark, stats_table, staged)
    for y in years:
        if y not in with_rows:
            overwrite_year(spark, stats_table, y, staged.where(F.lit(False)))
    stamp = spark.sql("SELECT current_timestamp() AS t").first().t
    log = spark.createDataFrame([(y, stamp) for y in years], "year int, built_at timestamp")
    append_rows(log, builds)


def rebuild_year_stats(spark: SparkSession, wh: Warehouse, raw: DataFrame, year: int) -> DataFrame:
    """Rebuild one year and return its stored statistics."""
    rebuild_years(spark, wh, raw, [year])
    return wh.read(wh.monthly_stats).where(F.col("year") == int(year)).select(*MONTHLY_STATS_COLUMNS)


def built_years(wh: Warehouse) -> set[int]:
    """Years whose statistics were built at least once (a small set)."""
    return {r.year for r in wh.read(wh.stats_builds).select("year").distinct().collect()}


def yearly_tables_scan(wh: Warehouse, years: Sequence[int] = DEFAULT_YEARS,
                       require_built: bool = True) -> DataFrame:
    """Stored statistics of the listed years; fails when one was never built.
    The year filter prunes the table's partitions."""
    years = [int(y) for y in years]
    if require_built:
        missing = sorted(set(years) - built_years(wh))
        if missing:
            raise YearNotBuilt(f"statistics never built for years {missing}")
    return wh.read(wh.monthly_stats).where(F.col("year").isin(years)).select(*MONTHLY_STATS_COLUMNS)


def climatology_refresh(spark: SparkSession, wh: Warehouse,
                        years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Replace the climatology table by the unweighted mean, over the listed
    years, of their stored monthly averages; fails, writing nothing, when a
    listed year was never built."""
    stats = yearly_tables_scan(wh, years)
    table = wh.climatology
    overwrite_table(monthly.climatology(stats).select(*CLIMATOLOGY_COLUMNS), table)
    return wh.read(table)


def backfill_years(spark: SparkSession, wh: Warehouse, raw: DataFrame,
                   years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Rebuild the listed years, then refresh the climatology over them."""
    rebuild_years(spark, wh, raw, years)
    return climatology_refresh(spark, wh, years)


def export_climatology_csv(spark: SparkSession, wh: Warehouse, path: str) -> tuple[DataFrame, int]:
    """Export the stored climatology as one CSV file with a header, ordered by
    location and month, replacing ``path``.  Returns the exported rows (read
    back) and the row count, observed during the write."""
    from pyspark.sql import Observation

    obs = Observation("export")
    clim = wh.read(wh.climatology).select(*CLIMATOLOGY_COLUMNS)
    single_csv_export(clim.observe(obs, F.count(F.lit(1)).alias("rows")), path,
                      ["location_id", "month"])
    n = obs.get["rows"]
    schema = ", ".join(f"{c} {t}" for c, t in zip(
        CLIMATOLOGY_COLUMNS, ("bigint", "int", "double", "double", "double")))
    return spark.read.schema(schema).option("header", True).csv(path), n


# DuckDB statements stating what the stored tables hold after the jobs above
# ran over the raw table (statistics built for every year present).
YEARLY_TABLES_SCAN_SQL = """
SELECT * FROM ({stats}) WHERE year BETWEEN 2020 AND 2024
""".format(stats=monthly.MONTHLY_STATS_ALL_YEARS_SQL)

CLIMATOLOGY_OF_LISTED_YEARS_SQL = """
SELECT location_id, month, avg(avg_temp_min) AS avg_temp_min,
       avg(avg_temp_max) AS avg_temp_max, avg(avg_precip) AS avg_precip
FROM ({scan}) GROUP BY 1, 2
""".format(scan=YEARLY_TABLES_SCAN_SQL)
