"""Reading the stored Parquet tables of a data folder."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

# Tables of a weather data folder, each stored as <folder>/<name>.parquet.
TABLE_NAMES = (
    "locations",
    "fetch_requests",
    "archive_responses",
    "landed_csv_lines",
    "daily_observations",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def combine_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """``UNION ALL`` of frames matched by column name; repeated rows stay and
    a column missing from one frame is an error."""
    return reduce(DataFrame.unionByName, frames)


def query_tables(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``sql`` over ``tables`` registered as temporary views under their
    keys (for example the stored climatology read back for a notebook)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
