"""Stored tables: create, append, replace one year, replace all, export.

Tables are Parquet datasets registered in the session catalog with an
explicit location, so a year's slice can be replaced with a static
``INSERT OVERWRITE ... PARTITION`` (which also clears a year that now has no
rows) while every other year stays untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` exists on its file system (a metadata call)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def create_table_if_absent(spark: SparkSession, name: str, schema: T.StructType, location: str,
                           partition_by: Sequence[str] = ()) -> None:
    """Create a Parquet table at ``location`` unless ``name`` exists; an
    existing table (and its rows) is left alone.  When the table is
    registered over a folder that already holds data (a new session), its
    partitions are recovered from the folders."""
    if spark.catalog.tableExists(name):
        return
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet {parts} LOCATION '{location}'"
    )
    if partition_by and path_exists(spark, location):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register partition folders that hold committed files but are not in the catalog yet."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    if any(c.isPartition for c in spark.catalog.listColumns(table)) and path_exists(spark, details.data_type):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def append_rows(df: DataFrame, table: str) -> None:
    """Append rows to a catalog table, matching columns by name."""
    spark = df.sparkSession
    cols = spark.table(table).columns
    df.select(*cols).write.insertInto(table)


def overwrite_year(spark: SparkSession, table: str, year: int, rows: DataFrame) -> None:
    """Replace the ``year`` partition of ``table`` by ``rows`` (without their
    ``year`` column); the partition is cleared when ``rows`` is empty."""
    cols = [c for c in spark.table(table).columns if c != "year"]
    view = f"_rows_{table.replace('.', '_')}_{year}"
    rows.select(*cols).createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (year = {int(year)}) "
              f"SELECT {', '.join(cols)} FROM {view}")
    spark.catalog.dropTempView(view)


def overwrite_partitions(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace, in one write, every partition of ``table`` that ``rows`` has
    rows for (dynamic partition overwrite); other partitions stay."""
    cols = spark.table(table).columns
    view = f"_rows_{table.replace('.', '_')}_dynamic"
    rows.select(*cols).createOrReplaceTempView(view)
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({', '.join(parts)}) "
                  f"SELECT {', '.join(cols)} FROM {view}")
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
        spark.catalog.dropTempView(view)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace every row of a catalog table."""
    spark = df.sparkSession
    cols = spark.table(table).columns
    df.select(*cols).write.insertInto(table, overwrite=True)


def single_csv_export(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write ``df`` as one CSV file with a header, ordered by ``order_by``,
    replacing the folder at ``path``.

    One task writes the file, so this is meant for summaries (a climatology has
    at most twelve rows per location), not for daily tables.
    """
    (df.repartition(1).sortWithinPartitions(*order_by)
       .write.mode("overwrite").option("header", True).option("emptyValue", "")
       .csv(path))
