"""Replacing what is stored for whole years by what the landed files hold now.

The raw table is partitioned by year, so only the years that a file touches are written again.  Their
new content is stored in full first.  If the job stops while the partitions are being replaced, the
next run starts by putting that stored content in place, so no series' year stays half replaced.  Run it
again before other loads into the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.plans.changes import finish_stopped_changes, new_change, put_in_place
from meteolake.plans.loading import SERIES_YEAR, decide_files, parsed_once, rows_to_load
from meteolake.plans.statistics import DEFAULT_YEARS
from meteolake.plans.warehouse import Warehouse
from meteolake.schemas import RAW_COLUMNS, RAW_DAILY
from meteolake.sinks.tables import overwrite_partitions, recover_partitions


def replace_years(spark: SparkSession, wh: Warehouse, rows: str) -> None:
    """Replace the raw table's partitions by the rows stored at ``rows``."""
    table = wh.raw_daily
    overwrite_partitions(spark, table, spark.read.schema(RAW_DAILY).parquet(rows))
    spark.catalog.refreshTable(table)


def reload_years(spark: SparkSession, wh: Warehouse, lines: DataFrame, report_path: str,
                 years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Store the landed files' rows in place of the stored rows of the same location, member and year.

    A file counts if the incremental load would add it to an empty table.  All other stored rows stay.
    The files' decisions are written to ``report_path``.  Returns the stored rows of ``years``.
    """
    changes, replace = wh.path("changes"), lambda rows: replace_years(spark, wh, rows)
    finish_stopped_changes(spark, changes, replace)
    table = wh.raw_daily
    recover_partitions(spark, table)
    spark.catalog.refreshTable(table)
    raw, stamp = spark.table(table), spark.sql("SELECT current_timestamp() AS t").first().t
    listed = F.col("year").isin([int(y) for y in years])
    with parsed_once(lines, f"{report_path.rstrip('/')}-parsed") as scan:
        decide_files(lines, raw.where(F.lit(False)), scan).write.mode("errorifexists").parquet(report_path)
        chosen = spark.read.parquet(report_path).where(listed & (F.col("outcome") == "loaded"))
        touched = [r.year for r in chosen.select("year").distinct().collect()]
        kept = raw.where(F.col("year").isin(touched)).join(chosen.select(*SERIES_YEAR), SERIES_YEAR, "left_anti")
        change = new_change(changes, stamp)
        (kept.select(*RAW_COLUMNS).union(rows_to_load(scan, chosen, stamp)).repartition(*SERIES_YEAR)
         .write.partitionBy("year").parquet(f"{change}/rows"))
    if touched:
        put_in_place(spark, change, replace)
    return spark.table(table).where(listed).select(*RAW_COLUMNS)
