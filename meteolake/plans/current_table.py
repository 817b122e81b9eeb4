"""Stored tables of validated and current daily rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.functions.calendar import year_of
from meteolake.operators import current
from meteolake.plans.changes import finish_stopped_changes, new_change, put_in_place
from meteolake.schemas import RAW_COLUMNS, RAW_DAILY
from meteolake.session import new_workspace
from meteolake.sinks.files import HIDDEN

#: Calendar year of a day; the column ``year`` holds the year of the file it came from.
DAY_YEAR = "day_year"


def validate_and_store(spark: SparkSession, raw: DataFrame, root: str | None = None) -> DataFrame:
    """Write every raw row once, partitioned by outcome: passing rows form
    the validated table (``outcome=pass``), failing rows the quarantine with
    their reason.  Returns the quarantine as stored.
    """
    root = root or new_workspace(spark, "validated")
    tagged = current.tag_validity(raw).withColumn("outcome", F.coalesce("reason", F.lit("pass")))
    tagged.write.mode("errorifexists").partitionBy("outcome").parquet(f"{root}/checked")
    stored = spark.read.schema(tagged.schema).parquet(f"{root}/checked")
    return stored.where(F.col("outcome") != "pass").drop("outcome").select(*raw.columns, "reason")


def validated_table(spark: SparkSession, root: str) -> DataFrame:
    """Passing rows written by :func:`validate_and_store` at ``root``."""
    return (spark.read.parquet(f"{root}/checked")
            .where(F.col("outcome") == "pass").drop("outcome", "reason"))


def stored_days(spark: SparkSession, path: str) -> DataFrame:
    """The current days at ``path``, with the calendar year they are partitioned by."""
    return spark.read.schema(T.StructType([*RAW_DAILY, T.StructField(DAY_YEAR, T.IntegerType())])).parquet(path)


def store_days(days: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write current days, partitioned by the calendar year of their date.

    With mode ``overwrite``, only the years among ``days`` are replaced.
    """
    (days.select(*RAW_COLUMNS, year_of("date").alias(DAY_YEAR)).hint("rebalance", DAY_YEAR).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic").partitionBy(DAY_YEAR).parquet(path))


def upsert_days(spark: SparkSession, path: str, changes: DataFrame) -> None:
    """Update and insert days (one row per series day) in the table at ``path``.

    Only the years that have changes are read and written again; the files of all others stay as they are.
    A stopped upsert is finished by the next one.
    """
    log, replace = f"{path}/{HIDDEN}changes", lambda rows: store_days(spark.read.schema(RAW_DAILY).parquet(rows), path, "overwrite")
    finish_stopped_changes(spark, log, replace)
    change = new_change(log, dt.datetime.now(dt.timezone.utc))
    store_days(changes, f"{change}/new")
    new = stored_days(spark, f"{change}/new")
    years = [r[0] for r in new.select(DAY_YEAR).distinct().collect()]
    if years:
        current.merge_days(stored_days(spark, path).where(F.col(DAY_YEAR).isin(years)), new).write.parquet(f"{change}/rows")
        put_in_place(spark, change, replace)


def merge_corrections(spark: SparkSession, raw: DataFrame, cutoff, root: str | None = None) -> DataFrame:
    """Build the current-day table from rows stored before ``cutoff``, then
    upsert the current days of rows stored at or after it (update matched
    keys, insert new keys)."""
    path = f"{root or new_workspace(spark, 'current-days')}/current_days"
    store_days(current.latest_day_per_key(raw.where(F.col("loaded_at") < F.lit(cutoff))), path)
    upsert_days(spark, path, current.latest_day_per_key(raw.where(F.col("loaded_at") >= F.lit(cutoff))))
    return stored_days(spark, path).select(*RAW_COLUMNS)
