"""Relational tables through JDBC: parallel reads and batched writes.

Reads are split into ``num_partitions`` slices of a numeric, date or
timestamp column between given bounds, so they run in parallel instead of as
one task; the bounds are usually the column's minimum and maximum, which
:func:`column_bounds` reads with one aggregate query pushed to the database.
Writes go in batches of ``batch_size`` rows per statement round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.schemas import RAW_DAILY

# Column types for the raw daily table in a database: measures stay 32-bit.
RAW_DAILY_COLUMN_TYPES = "temperature_min REAL, temperature_max REAL, precipitation REAL"


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict | None = None) -> tuple:
    """(min, max) of ``column``, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties or {}).first()
    return row[0], row[1]


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower=None, upper=None, num_partitions: int = 8, properties: dict | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel slices of
    ``partition_column`` (one slice when no column is given)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower is None or upper is None:
            lower, upper = column_bounds(spark, url, table, partition_column, properties)
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10000,
               properties: dict | None = None, column_types: str | None = None,
               num_partitions: int | None = None) -> None:
    """Write ``df`` to ``table`` in batches; ``num_partitions`` bounds the
    number of concurrent connections."""
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = out.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table) \
        .option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def raw_table_round_trip(df: DataFrame, url: str, table: str, properties: dict | None = None,
                         num_partitions: int = 8) -> DataFrame:
    """Store raw daily rows in a new database table (measures as REAL) and
    read them back in parallel slices of ``location_id``."""
    write_jdbc(df.select(*[f.name for f in RAW_DAILY.fields]), url, table, mode="errorifexists",
               properties=properties, column_types=RAW_DAILY_COLUMN_TYPES)
    return read_jdbc(df.sparkSession, url, table, "location_id", num_partitions=num_partitions,
                     properties=properties)
