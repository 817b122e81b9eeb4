"""The current, valid version of each series day.

The raw table keeps every row it was given: exact repeats, later corrections
of a day, and impossible values.  These operators pick one current row per
(location, member, date), flag impossible values, and merge corrections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.schemas import RAW_COLUMNS

DAY_KEY = ("location_id", "member", "date")

# Order in which a day's versions rank: most recently stored first, then the
# greater stored year, source file and measures (nulls lowest).
VERSION_ORDER = ("loaded_at", "year", "source_file", "temperature_min", "temperature_max", "precipitation")

# Rows that one task sorts or groups, as long as the table has fewer than MOST_PARTS times as many.
ROWS_TOGETHER = 250_000
# A shuffle writes up to this many parts without holding rows in memory (spark.shuffle.sort.bypassMergeThreshold).
MOST_PARTS = 200


def dealt_by_series(raw: DataFrame) -> DataFrame:
    """The rows dealt out so that each series is in one task, with about ``ROWS_TOGETHER`` rows to a task.

    Raw rows compress so well that tasks sized by shuffled bytes would hold millions of them.  The rows are
    counted first, which takes only the footers of stored files.  For the largest tables,
    ``spark.sql.shuffle.partitions`` can allow more parts.
    """
    most = max(MOST_PARTS, int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    parts = -(-raw.count() // ROWS_TOGETHER)
    return raw.repartition(min(max(parts, 1), most), "location_id", "member")


def latest_day_per_key(raw: DataFrame) -> DataFrame:
    """One row per (location_id, member, date): the highest-ranking version.

    Rows are dealt out by series before they are sorted.  Sorted where they are
    stored, a task would hold all rows of one piece of a file in memory, and well
    compressed files have tens of millions in each.  Steps that work on whole
    series or on their months and years need no further shuffle.
    """
    order = [F.col(c).desc_nulls_last() for c in VERSION_ORDER]
    w = Window.partitionBy(*DAY_KEY).orderBy(*order)
    return (
        dealt_by_series(raw.select(*RAW_COLUMNS))
        .where(F.col("date").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def failure_reason() -> Column:
    """The first check a raw row fails, or null when it passes."""
    tmin, tmax, pr = F.col("temperature_min"), F.col("temperature_max"), F.col("precipitation")

    def out_of_range(c: Column) -> Column:
        return c.isNotNull() & ((c < -90.0) | (c > 60.0))

    return (
        F.when(F.col("date").isNull(), "null_date")
        .when(tmin.isNotNull() & tmax.isNotNull() & (tmin > tmax), "low_above_high")
        .when(out_of_range(tmin) | out_of_range(tmax), "temperature_range")
        .when(pr.isNotNull() & ((pr < 0.0) | (pr > 1000.0)), "precipitation_range")
    )


def tag_validity(raw: DataFrame) -> DataFrame:
    """The raw rows with a ``reason`` column: null for a row that passes."""
    return raw.withColumn("reason", failure_reason())


def passing_rows(raw: DataFrame) -> DataFrame:
    """Rows that pass every check, unchanged."""
    return raw.where(failure_reason().isNull())


def failing_rows(raw: DataFrame) -> DataFrame:
    """Rows that fail a check, with the first failing check as ``reason``."""
    return tag_validity(raw).where(F.col("reason").isNotNull())


def valid_current_rows(raw: DataFrame) -> DataFrame:
    """Current version of each day, kept when it passes every check."""
    return passing_rows(latest_day_per_key(raw))


def dedupe_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct content of all columns, with ``n_copies``.

    Grouping keys are normalised by Spark, so -0.0 groups with 0.0 and null
    with null.  Rows are dealt out by series first, so that no task has to hold
    the distinct rows of a whole piece of a stored file.
    """
    return dealt_by_series(raw).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def merge_days(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``target`` on (location_id, member, date).

    A key present in ``changes`` takes the change row; other target rows stay.
    One full outer join, so each side is shuffled once.
    """
    cols = [c for c in RAW_COLUMNS if c not in DAY_KEY]
    t = target.select(*DAY_KEY, F.struct(*cols).alias("_t"))
    c = changes.select(*DAY_KEY, F.struct(*cols).alias("_c"))
    merged = t.join(c, list(DAY_KEY), "full_outer").select(
        *DAY_KEY, F.when(F.col("_c").isNotNull(), F.col("_c")).otherwise(F.col("_t")).alias("_r")
    )
    return merged.select(*[F.col(k) if k in DAY_KEY else F.col(f"_r.{k}").alias(k) for k in RAW_COLUMNS])


def merge_corrected_days(raw: DataFrame, cutoff) -> DataFrame:
    """Current days built from rows stored before ``cutoff``, upserted with the
    current days of the rows stored at or after it."""
    before = latest_day_per_key(raw.where(F.col("loaded_at") < F.lit(cutoff)))
    after = latest_day_per_key(raw.where(F.col("loaded_at") >= F.lit(cutoff)))
    return merge_days(before, after)


_CUR = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id, member, date
    ORDER BY loaded_at DESC, year DESC NULLS LAST, source_file DESC NULLS LAST,
             temperature_min DESC NULLS LAST, temperature_max DESC NULLS LAST,
             precipitation DESC NULLS LAST) AS rn
  FROM daily_observations WHERE date IS NOT NULL) WHERE rn = 1
"""

_REASON = """
CASE WHEN date IS NULL THEN 'null_date'
     WHEN temperature_min > temperature_max THEN 'low_above_high'
     WHEN temperature_min < -90 OR temperature_min > 60
       OR temperature_max < -90 OR temperature_max > 60 THEN 'temperature_range'
     WHEN precipitation < 0 OR precipitation > 1000 THEN 'precipitation_range' END
"""

# DuckDB statements stating what the operators above return.
LATEST_DAY_PER_KEY_SQL = _CUR

VALIDATE_DAILY_ROWS_SQL = f"""
SELECT *, {_REASON} AS reason FROM daily_observations WHERE ({_REASON}) IS NOT NULL
"""

# Current rows that pass every check; the input of most daily reports.
VALID_CURRENT_ROWS_SQL = f"SELECT * FROM ({_CUR}) WHERE ({_REASON}) IS NULL"

DEDUPE_DAILY_ROWS_SQL = """
SELECT location_id, member, date, temperature_min, temperature_max, precipitation,
       year, source_file, loaded_at, count(*) AS n_copies
FROM daily_observations GROUP BY ALL
"""

MERGE_CORRECTED_DAYS_SQL = _CUR
