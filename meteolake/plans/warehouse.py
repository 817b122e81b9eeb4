"""The stored tables of one deployment, below one root folder.

Each table is a Parquet dataset registered in the session catalog with its
location under the root, so a new session finds the same rows (partitions
are recovered from the folders on registration):

- ``raw_daily``: the raw daily table, partitioned by stored (file) year;
- ``landed_lines``: landed yearly files as text lines;
- ``monthly_stats``: monthly statistics, partitioned by calendar year;
- ``monthly_sums``: sums per month that new rows can be added to, partitioned
  by the load that brought the rows;
- ``stats_builds``: one row per rebuild of a statistics year, which tells a
  year built without rows from a year never built;
- ``climatology``: the month-of-year climatology.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meteolake.schemas import CLIMATOLOGY, LANDED_LINES, MONTHLY_STATS, MONTHLY_SUMS, RAW_DAILY
from meteolake.sinks.tables import create_table_if_absent

STATS_BUILDS = T.StructType(
    [T.StructField("year", T.IntegerType()), T.StructField("built_at", T.TimestampType())]
)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = "wx_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_catalog'")

    def _table(self, name: str, schema: T.StructType, partition_by=()) -> str:
        full = f"{self.database}.{name}"
        create_table_if_absent(self.spark, full, schema, f"{self.root}/{name}", partition_by)
        return full

    @property
    def raw_daily(self) -> str:
        return self._table("raw_daily", RAW_DAILY, ("year",))

    @property
    def landed_lines(self) -> str:
        return self._table("landed_lines", LANDED_LINES)

    @property
    def monthly_stats(self) -> str:
        return self._table("monthly_stats", MONTHLY_STATS, ("year",))

    @property
    def monthly_sums(self) -> str:
        return self._table("monthly_sums", MONTHLY_SUMS, ("load",))

    @property
    def stats_builds(self) -> str:
        return self._table("stats_builds", STATS_BUILDS)

    @property
    def climatology(self) -> str:
        return self._table("climatology", CLIMATOLOGY)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(table)

    def path(self, name: str) -> str:
        """A folder below the root for outputs that are not catalog tables."""
        return f"{self.root}/{name}"
