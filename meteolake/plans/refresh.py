"""From requests to the climatology, in strict order: land missing years,
load new files, rebuild the listed years and the climatology."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators import monthly
from meteolake.plans.download import download_missing_years
from meteolake.plans.loading import incremental_load
from meteolake.plans.statistics import DEFAULT_YEARS, backfill_years
from meteolake.plans.warehouse import Warehouse
from meteolake.sources.folder import read_yearly_files


def refresh_end_to_end(spark: SparkSession, wh: Warehouse, requests: DataFrame, responses: DataFrame,
                       years: Sequence[int] = DEFAULT_YEARS, run_id: str | None = None) -> DataFrame:
    """Run the three stages against the warehouse's landed-lines and raw
    tables; a failing stage raises and stops the later ones.  Returns the
    climatology rows written.  Each run gets an id of its own unless one is given."""
    run_id = run_id or uuid.uuid4().hex
    download_missing_years(spark, requests, responses, wh.landed_lines,
                           wh.path(f"_runs/{run_id}/download"))
    incremental_load(spark, wh.read(wh.landed_lines), wh.raw_daily, wh.path(f"_runs/{run_id}/load"))
    return backfill_years(spark, wh, wh.read(wh.raw_daily), years)


def folder_to_climatology(spark: SparkSession, wh: Warehouse, root: str, location_id: int | None = None) -> DataFrame:
    """Load a folder of yearly CSV files that are not stored yet, and return the climatology of all stored rows.

    Files outside a ``loc=<id>`` folder belong to ``location_id``.  Skipped and rejected files are
    reported below the warehouse's ``_runs`` folder.
    """
    incremental_load(spark, read_yearly_files(spark, root, location_id), wh.raw_daily, wh.path(f"_runs/{uuid.uuid4().hex}/load"))
    return monthly.climatology(monthly.monthly_stats(wh.read(wh.raw_daily)))
