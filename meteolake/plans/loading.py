"""Loading landed yearly files into the raw daily table, skipping stored years.

One plan: select yearly-pattern files, parse them, take the year from the
name and the series from the folders, drop files whose (location, member,
year) already has a stored row or loses to an earlier file of the same run,
then append.  The stored years are read as three columns of the raw table
(``year`` is its partition column), aggregated before the anti join.

Each file is stored all at once or not at all: rows are repartitioned by
(location, member, year), so one task writes all rows of a file into one
Parquet file, which becomes visible only when that task's output is
committed.  A restart after a failure therefore sees every file either
stored completely (and skips it) or not at all (and loads it); the table
itself is the record of progress.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.operators.current import DAY_KEY
from meteolake.operators.requests import stored_years
from meteolake.schemas import RAW_COLUMNS, SOURCE_MEASURES
from meteolake.session import new_workspace
from meteolake.sinks.files import Folder
from meteolake.sinks.tables import append_rows, recover_partitions
from meteolake.sources import landed

SERIES_YEAR = ["location_id", "member", "year"]


def decide_files(lines: DataFrame, stored: DataFrame, scan: landed.CsvScan | None = None) -> DataFrame:
    """One row per yearly-pattern file with its ``outcome``: loaded,
    skipped_stored, skipped_duplicate, rejected:<reason>, no_year, no_location or empty.

    A file is skipped when the ``stored`` rows hold its (location, member,
    year), or when an earlier file of the same run (by path) that adds rows
    has the same three values.  ``scan`` is the parsed lines, if they are at hand.
    """
    files = landed.with_file_year(landed.file_glob_scan(lines))
    verdicts = files.join((scan or landed.csv_scan(lines)).files, "file_path", "left")
    blocked = stored_years(stored).withColumn("_stored", F.lit(True))
    candidates = verdicts.join(blocked, SERIES_YEAR, "left")
    adds = F.col("reason").isNull() & F.col("year").isNotNull() & (F.col("n_rows") > 0)
    winners = (
        candidates.where(adds & F.col("_stored").isNull())
        .groupBy(*SERIES_YEAR).agg(F.min("file_path").alias("_winner"))
    )
    outcome = (
        F.when(F.col("year").isNull(), "no_year")
        .when(F.col("location_id").isNull(), "no_location")
        .when(F.col("reason").isNotNull(), F.concat(F.lit("rejected:"), F.col("reason")))
        .when(F.col("_stored"), "skipped_stored")
        .when(F.coalesce(F.col("n_rows"), F.lit(0)) == 0, "empty")
        .when(F.col("file_path") == F.col("_winner"), "loaded")
        .otherwise("skipped_duplicate")
    )
    return candidates.join(winners, SERIES_YEAR, "left").select(
        "file_path", "location_id", "member", "year",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"), outcome.alias("outcome"),
    )


def rows_to_load(scan: landed.CsvScan, decisions: DataFrame, loaded_at=None) -> DataFrame:
    """Raw-table rows of the files ``decisions`` marks as loaded."""
    chosen = decisions.where(F.col("outcome") == "loaded").select("file_path", *SERIES_YEAR)
    rows = scan.rows.join(chosen, "file_path")
    return _as_stored(rows, loaded_at).select(*RAW_COLUMNS)


@contextmanager
def parsed_once(lines: DataFrame, place: str, empty_as_nan: bool = False) -> Iterator[landed.CsvScan]:
    """The parsed lines, stored in a new folder at ``place`` for as long as they are needed."""
    spark, place = lines.sparkSession, f"{place}-{uuid.uuid4().hex}"
    parsed = landed.parse_lines(lines, empty_as_nan)
    parsed.write.parquet(place)
    try:
        yield landed.judge_files(spark.read.schema(parsed.schema).parquet(place))
    finally:
        folder = Folder(spark, place)
        folder.files.delete(folder.path(place), True)


def _as_stored(rows: DataFrame, loaded_at=None) -> DataFrame:
    """Parsed rows with their series and year, under the raw table's names and types; line_no stays."""
    stamp = F.lit(loaded_at) if loaded_at is not None else F.current_timestamp()
    return rows.select(
        "location_id", "member", F.col("time").alias("date"),
        *[F.col(s).cast("float").alias(t) for s, t in
          zip(SOURCE_MEASURES, ("temperature_min", "temperature_max", "precipitation"))],
        "year", F.col("file_path").alias("source_file"), stamp.cast("timestamp").alias("loaded_at"), "line_no",
    )


def write_atomic_per_file(rows: DataFrame, table: str) -> None:
    """Append ``rows`` so that each series-year lands in one task and file."""
    append_rows(rows.repartition(*SERIES_YEAR), table)


def incremental_load(spark: SparkSession, lines: DataFrame, raw_table: str,
                     report_path: str, empty_as_nan: bool = False) -> DataFrame:
    """Load every landed file whose series-year is not stored yet into
    ``raw_table`` (created beforehand); a second run adds nothing.

    The decisions are stored first at ``report_path`` (the report of loaded,
    skipped and rejected files), then the chosen files are appended, so the
    report and the appended rows agree.  Lines are parsed once, into a table
    beside the report that is removed after the load.  Blank measures are null,
    or NaN with ``empty_as_nan``.  Returns the appended rows.
    """
    # Another session (a stream's micro-batches) may have appended since this
    # session last listed the table's files, or have stopped between writing a
    # new year's files and registering its partition.
    recover_partitions(spark, raw_table)
    spark.catalog.refreshTable(raw_table)
    stamp = spark.sql("SELECT current_timestamp() AS t").first().t
    # Only the partitions of years named by candidate files can block them.
    file_years = (landed.with_file_year(landed.file_glob_scan(lines))
                  .where(F.col("year").isNotNull()).select("year").distinct())
    stored = spark.table(raw_table).join(file_years, "year", "left_semi")
    with parsed_once(lines, f"{report_path.rstrip('/')}-parsed", empty_as_nan) as scan:
        decide_files(lines, stored, scan).write.mode("errorifexists").parquet(report_path)
        decisions = spark.read.parquet(report_path)
        write_atomic_per_file(rows_to_load(scan, decisions, stamp), raw_table)
    spark.catalog.refreshTable(raw_table)
    return spark.table(raw_table).where(F.col("loaded_at") == F.lit(stamp)).select(*RAW_COLUMNS)


def missing_days(lines: DataFrame, scan: landed.CsvScan, stored: DataFrame, loaded_at=None) -> DataFrame:
    """Days that files of stored series-years hold but no ``stored`` row has, once each.

    ``scan`` is the parsed lines.  The first file by path, then its lowest line, gives a day's values.
    Stored days are compared only for the series that the files name.
    """
    files = (landed.with_file_year(landed.file_glob_scan(lines))
             .join(stored_years(stored), SERIES_YEAR, "left_semi").select("file_path", *SERIES_YEAR))
    rows = scan.rows.where("time IS NOT NULL").join(files, "file_path")
    known = stored.select(*DAY_KEY).join(files.select("location_id", "member").distinct(), ["location_id", "member"], "left_semi")
    first = F.row_number().over(Window.partitionBy(*DAY_KEY).orderBy("source_file", "line_no"))
    return (_as_stored(rows, loaded_at).join(known, list(DAY_KEY), "left_anti")
            .withColumn("_place", first).where("_place = 1").select(*RAW_COLUMNS))


def top_up_loaded_years(spark: SparkSession, lines: DataFrame, raw_table: str) -> DataFrame:
    """Append the days of already stored years that ``raw_table`` still lacks; returns them.

    The incremental load skips a stored year as a whole, so a year first loaded half-way through
    stays incomplete without this.  Stored rows stay as they are, and a second run adds nothing.
    """
    recover_partitions(spark, raw_table)
    spark.catalog.refreshTable(raw_table)
    stamp = spark.sql("SELECT current_timestamp() AS t").first().t
    with parsed_once(lines, new_workspace(spark, "parsed")) as scan:
        write_atomic_per_file(missing_days(lines, scan, spark.table(raw_table), stamp), raw_table)
    spark.catalog.refreshTable(raw_table)
    return spark.table(raw_table).where(F.col("loaded_at") == F.lit(stamp)).select(*RAW_COLUMNS)
