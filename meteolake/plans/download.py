"""Landing the archive's answers for location-years not landed yet.

Landed files are stored the way the loader reads them: as text lines of
``landing/loc=<location_id>/weather_<year>.csv``, a header then one line per
day in array order.  Appending those lines to the landed-lines table lands
the file; a rerun finds it landed and lands nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.names import landed_file_path
from meteolake.operators.requests import skip_landed_requests
from meteolake.schemas import CSV_HEADER, SOURCE_MEASURES
from meteolake.sinks.files import csv_line, land_files, whole_files
from meteolake.sinks.tables import append_rows
from meteolake.sources import archive

KEYS = ["location_id", "year"]


@dataclass(frozen=True)
class DownloadResult:
    rows: DataFrame      # one row per landed day
    failed: DataFrame    # location-years without a usable answer, with the reason


def file_lines(answers: DataFrame, rows: DataFrame) -> DataFrame:
    """Header and data lines of each answered location-year's yearly file; an
    answer without days gives a file with only its header."""
    path = landed_file_path("location_id", "year")
    header = answers.select(*KEYS).distinct().select(
        path.alias("file_path"), F.lit(1).alias("line_no"), F.lit(",".join(CSV_HEADER)).alias("line"))
    data = rows.select(
        path.alias("file_path"), (F.col("day_index") + 2).cast("int").alias("line_no"),
        csv_line().alias("line"),
    )
    return header.unionByName(data)


def plan_download(requests: DataFrame, responses: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(answers, work): the latest answer per wanted location-year, joined
    to the location-years whose file is not landed."""
    work = skip_landed_requests(requests, lines).select(*KEYS).distinct()
    answers = archive.latest_answers(responses, KEYS)
    return work.join(answers, KEYS, "left"), work


def download_missing_years(spark: SparkSession, requests: DataFrame, responses: DataFrame,
                           lines_table: str, staging_path: str, csv_root: str | None = None) -> DownloadResult:
    """Land every requested location-year that is not landed yet from the
    archive's latest answer; location-years without an ok answer are reported
    as failed and the others go on.

    The landed years are appended to ``lines_table``; with ``csv_root`` each is
    also written as the file ``landing/loc=<location_id>/weather_<year>.csv``
    below it, before its lines are appended.  So a run that was stopped and is
    started again lands what is missing, and no file twice."""
    lines = spark.table(lines_table)
    answered, _ = plan_download(requests, responses, lines)
    # Decisions and day rows are staged once, so the lines appended and the
    # rows returned come from the same evaluation.
    staged = answered.select(
        *KEYS, "response_id",
        F.when(F.col("response_id").isNull(), "no_response")
        .when(F.col("status") != "ok", F.col("status")).alias("failure"),
        "items",
    )
    staged.write.mode("errorifexists").parquet(staging_path)
    decided = spark.read.parquet(staging_path)
    ok = decided.where(F.col("failure").isNull())
    rows = archive.explode_items(ok, KEYS)
    if csv_root:
        land_files(whole_files(file_lines(ok, rows)), csv_root)
    append_rows(file_lines(ok, rows).repartition("file_path"), lines_table)
    failed = decided.where(F.col("failure").isNotNull()).select(*KEYS, "failure")
    return DownloadResult(rows=rows.select(*KEYS, "time", *SOURCE_MEASURES), failed=failed)
