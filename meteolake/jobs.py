"""Ready-to-run jobs: each reads the stored tables of a data folder and
returns the result of one report or load as a DataFrame.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
tables as ``<name>.parquet``.  Jobs that store tables write them below the
session's shared checkpoint folder (see ``meteolake.session``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions import names
from meteolake.operators import (
    breaks,
    current,
    daily,
    extremes,
    locations,
    monthly,
    neighbours,
    quality,
    requests,
    series,
    typical,
)
from meteolake.plans import current_table, fetching, publishing, statistics, updates
from meteolake.plans.warehouse import Warehouse
from meteolake.session import new_workspace
from meteolake.sources import archive, landed
from meteolake.sources.tables import read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_observations")


def _valid_days(spark: SparkSession, root: str) -> DataFrame:
    return current.valid_current_rows(_raw(spark, root))


def _stats(spark: SparkSession, root: str) -> DataFrame:
    return monthly.monthly_stats(_raw(spark, root))


def _clim(spark: SparkSession, root: str) -> DataFrame:
    return monthly.climatology(_stats(spark, root))


# Monthly statistics and the climatology ---------------------------------

def monthly_stats_all_years(spark: SparkSession, root: str) -> DataFrame:
    return _stats(spark, root)


def monthly_stats_one_year(spark: SparkSession, root: str, target_year: int = 2020) -> DataFrame:
    return monthly.monthly_stats_for_year(_raw(spark, root), target_year)


def monthly_climatology(spark: SparkSession, root: str) -> DataFrame:
    return _clim(spark, root)


def climatology_day_weighted(spark: SparkSession, root: str) -> DataFrame:
    return monthly.climatology_day_weighted(_raw(spark, root))


def seasonal_stats(spark: SparkSession, root: str) -> DataFrame:
    return monthly.seasonal_stats(_raw(spark, root))


def monthly_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return monthly.monthly_anomalies(_stats(spark, root))


def year_over_year_change(spark: SparkSession, root: str) -> DataFrame:
    return monthly.year_over_year_change(_stats(spark, root))


def monthly_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    return monthly.monthly_trend_forecast(_stats(spark, root))


def monthly_profile_wide(spark: SparkSession, root: str) -> DataFrame:
    return monthly.monthly_profile_wide(_clim(spark, root))


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    return monthly.chart_series(_clim(spark, root))


def sorted_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return monthly.sorted_preview(_clim(spark, root), n)


def climatology_by_latitude_band(spark: SparkSession, root: str) -> DataFrame:
    return monthly.climatology_by_latitude_band(_clim(spark, root), read_table(spark, root, "locations"))


# Current rows -------------------------------------------------------------

def latest_day_per_key(spark: SparkSession, root: str) -> DataFrame:
    return current.latest_day_per_key(_raw(spark, root))


def dedupe_daily_rows(spark: SparkSession, root: str) -> DataFrame:
    return current.dedupe_rows(_raw(spark, root))


def merge_corrected_days(spark: SparkSession, root: str,
                         cutoff: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    return current_table.merge_corrections(spark, _raw(spark, root), cutoff)


def validate_daily_rows(spark: SparkSession, root: str) -> DataFrame:
    return current_table.validate_and_store(spark, _raw(spark, root))


# Daily reports --------------------------------------------------------------

def annual_summary(spark: SparkSession, root: str) -> DataFrame:
    return daily.annual_summary(_valid_days(spark, root))


def monthly_precip_totals(spark: SparkSession, root: str) -> DataFrame:
    return daily.monthly_precip_totals(_valid_days(spark, root))


def threshold_day_counts(spark: SparkSession, root: str) -> DataFrame:
    return daily.threshold_day_counts(_valid_days(spark, root))


def diurnal_range_monthly(spark: SparkSession, root: str) -> DataFrame:
    return daily.diurnal_range_monthly(_valid_days(spark, root))


def ensemble_spread_monthly(spark: SparkSession, root: str) -> DataFrame:
    return daily.ensemble_spread_monthly(_valid_days(spark, root))


def daily_extremes_top_k(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return daily.daily_extremes_top_k(_valid_days(spark, root), k)


def approx_distinct_days(spark: SparkSession, root: str) -> DataFrame:
    return daily.approx_distinct_days(_raw(spark, root))


def approx_monthly_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return daily.approx_monthly_percentiles(_valid_days(spark, root))


def rolling_7day_temperature(spark: SparkSession, root: str) -> DataFrame:
    return series.rolling_mean_high(_valid_days(spark, root), 7)


def longest_dry_spell(spark: SparkSession, root: str) -> DataFrame:
    return series.longest_dry_spell(_valid_days(spark, root))


def missing_day_runs(spark: SparkSession, root: str) -> DataFrame:
    return series.missing_day_runs(_raw(spark, root))


def missing_day_fill(spark: SparkSession, root: str, max_gap: int = 7) -> DataFrame:
    return series.missing_day_fill(_valid_days(spark, root), max_gap)


# Audits ---------------------------------------------------------------------

def count_by_stored_year(spark: SparkSession, root: str) -> DataFrame:
    return quality.count_by_stored_year(_raw(spark, root))


def calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    return quality.calendar_columns(_raw(spark, root))


def year_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.year_coverage(_raw(spark, root))


def stray_date_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.stray_date_rows(_raw(spark, root))


def late_row_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_row_audit(_raw(spark, root))


def location_series_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.location_series_summary(_raw(spark, root), read_table(spark, root, "locations"))


def orphan_location_refs(spark: SparkSession, root: str) -> DataFrame:
    tables = {n: read_table(spark, root, n)
              for n in ("fetch_requests", "archive_responses", "daily_observations")}
    return quality.orphan_location_refs(read_table(spark, root, "locations"), tables)


# Landed files -------------------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_csv_lines")


def file_glob_scan(spark: SparkSession, root: str) -> DataFrame:
    return landed.file_glob_scan(_lines(spark, root))


def year_from_file_name(spark: SparkSession, root: str) -> DataFrame:
    return landed.with_file_year(landed.file_glob_scan(_lines(spark, root))).select(
        "file_path", "file_name", "year")


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of accepted files; rejected files are listed, with their
    reason, in a table of the run's workspace."""
    scan = landed.csv_scan(_lines(spark, root))
    scan.rejected.write.parquet(f"{new_workspace(spark, 'csv-scan')}/rejected_files")
    return scan.rows


def validate_csv_headers(spark: SparkSession, root: str) -> DataFrame:
    return landed.validate_csv_headers(_lines(spark, root))


def skip_loaded_years(spark: SparkSession, root: str) -> DataFrame:
    return requests.skip_loaded_years(_lines(spark, root), _raw(spark, root))


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return requests.load_reconciliation(_lines(spark, root), _raw(spark, root))


# Archive requests and responses -------------------------------------------

# Public endpoint of the historical daily weather archive.
ARCHIVE_BASE = "https://archive-api.open-meteo.com/v1/archive"


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archive_responses")


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetch_requests")


def parse_daily_json(spark: SparkSession, root: str) -> DataFrame:
    """Status of every response; responses that are not ok are quarantined
    in a table of the run's workspace."""
    ws = new_workspace(spark, "responses")
    classified = archive.classify_responses(_responses(spark, root)).drop("_items").withColumn(
        "body", F.when(F.col("status") != "ok", F.col("body")))
    classified.write.parquet(f"{ws}/classified")
    stored = spark.read.schema(classified.schema).parquet(f"{ws}/classified")
    return stored.select("response_id", "status", "n_days")


def arrays_to_rows(spark: SparkSession, root: str) -> DataFrame:
    return archive.arrays_to_rows(_responses(spark, root))


def latest_response_per_request(spark: SparkSession, root: str) -> DataFrame:
    return archive.latest_response_per_request(_responses(spark, root))


def request_status_report(spark: SparkSession, root: str) -> DataFrame:
    return requests.request_status_report(_requests(spark, root), _responses(spark, root),
                                          _lines(spark, root))


def trailing_year_requests(spark: SparkSession, root: str,
                           as_of: dt.date = dt.date(2025, 6, 1), n: int = 5) -> DataFrame:
    return requests.trailing_year_requests(read_table(spark, root, "locations"), as_of, n)


def request_url(spark: SparkSession, root: str, base: str = ARCHIVE_BASE) -> DataFrame:
    return _requests(spark, root).select("request_id", names.request_url(base).alias("url"))


def yearly_target_names(spark: SparkSession, root: str) -> DataFrame:
    return requests.yearly_target_names(_requests(spark, root))


def skip_landed_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.skip_landed_requests(_requests(spark, root), _lines(spark, root)).select(
        "request_id", "location_id", "year")


def archive_vs_landed_diff(spark: SparkSession, root: str) -> DataFrame:
    return requests.archive_vs_landed_diff(_responses(spark, root), _lines(spark, root))


def archive_fetch(spark: SparkSession, root: str, base: str = ARCHIVE_BASE) -> DataFrame:
    """Fetch every request and report its error, answered from the recorded archive responses
    (the same call takes ``archive.http_transport()`` to go to the network)."""
    return archive.archive_fetch(_requests(spark, root), base,
                                 archive.recorded_transport(_responses(spark, root)), fail_on_error=False)


def location_catalog_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return locations.location_catalog_dedupe(read_table(spark, root, "locations"))


# Stored statistics and the climatology ------------------------------------

def _warehouse(spark: SparkSession, name: str):
    return Warehouse(spark, new_workspace(spark, name))


def _years_present(raw: DataFrame) -> list[int]:
    """Calendar years of the raw dates (a small set, one value per year)."""
    return sorted(r.y for r in raw.where(F.col("date").isNotNull())
                  .select(F.year("date").alias("y")).distinct().collect())


def rebuild_year_stats(spark: SparkSession, root: str, target_year: int = 2020) -> DataFrame:
    return statistics.rebuild_year_stats(spark, _warehouse(spark, "stats"), _raw(spark, root), target_year)


def _built_warehouse(spark: SparkSession, root: str):
    wh, raw = _warehouse(spark, "stats"), _raw(spark, root)
    statistics.rebuild_years(spark, wh, raw, _years_present(raw))
    return wh


def yearly_tables_scan(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of 2020-2024 after every year present in the raw dates was built."""
    return statistics.yearly_tables_scan(_built_warehouse(spark, root))


def climatology_refresh(spark: SparkSession, root: str) -> DataFrame:
    return statistics.climatology_refresh(spark, _built_warehouse(spark, root))


def backfill_years(spark: SparkSession, root: str) -> DataFrame:
    return statistics.backfill_years(spark, _warehouse(spark, "stats"), _raw(spark, root))


def export_climatology_csv(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the default years, then export the climatology as one CSV; the
    number of exported rows is stored beside it."""
    wh = _warehouse(spark, "stats")
    statistics.backfill_years(spark, wh, _raw(spark, root))
    rows, count = statistics.export_climatology_csv(spark, wh, wh.path("export/climatology_csv"))
    spark.createDataFrame([(count,)], "exported_rows long").write.json(wh.path("export/row_count"))
    return rows


# Further reports --------------------------------------------------------------

def monthly_stats_per_member(spark: SparkSession, root: str) -> DataFrame:
    """The seven monthly statistics per location, member and calendar month,
    so ensemble members can be compared with each other and with the
    deterministic series."""
    return monthly.monthly_stats(_raw(spark, root), keys=("location_id", "member"))


def climatology_by_canonical_place(spark: SparkSession, root: str) -> DataFrame:
    """Month-of-year climatology per place: rows of a place registered under
    several ids are pooled under its canonical id before the monthly
    statistics, so its years count once."""
    mapping = locations.location_catalog_dedupe(read_table(spark, root, "locations"))
    return monthly.climatology(locations.monthly_means_by_place(_raw(spark, root), mapping))


def heat_waves(spark: SparkSession, root: str) -> DataFrame:
    return extremes.heat_waves(_valid_days(spark, root))


def drought_index(spark: SparkSession, root: str) -> DataFrame:
    return extremes.drought_index(_valid_days(spark, root))


def climate_zones(spark: SparkSession, root: str) -> DataFrame:
    return extremes.climate_zones(_valid_days(spark, root))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return extremes.forecast_backtest(_stats(spark, root))


def neighbour_check(spark: SparkSession, root: str) -> DataFrame:
    return neighbours.neighbour_check(_valid_days(spark, root), read_table(spark, root, "locations"))


def series_breaks(spark: SparkSession, root: str) -> DataFrame:
    return breaks.series_breaks(_valid_days(spark, root), read_table(spark, root, "locations"))


def typical_year(spark: SparkSession, root: str) -> DataFrame:
    return typical.typical_year(_valid_days(spark, root))


def climate_analogues(spark: SparkSession, root: str) -> DataFrame:
    return typical.climate_analogues(monthly.climatology(monthly.monthly_stats(_valid_days(spark, root))))


# Jobs over files and stored tables ----------------------------------------------

def climatology_update(spark: SparkSession, root: str, cutoff: str = "2025-01-01 00:00:00+00:00") -> DataFrame:
    """Build the stored statistics from the rows loaded before ``cutoff``, then add the rows loaded since."""
    raw, wh = _raw(spark, root), _warehouse(spark, "stats")
    since = F.lit(cutoff).cast("timestamp")
    updates.add_rows(spark, wh, raw.where(F.col("loaded_at") < since), "before")
    return updates.add_rows(spark, wh, raw.where(F.col("loaded_at") >= since), "since")


def publish_yearly_files(spark: SparkSession, root: str) -> DataFrame:
    return publishing.publish_yearly_files(_valid_days(spark, root), new_workspace(spark, "files") + "/published")


def fetch_until_answered(spark: SparkSession, root: str) -> DataFrame:
    """The recorded responses stand in for the archive: each request gets the next one."""
    requests = read_table(spark, root, "fetch_requests")
    ask = fetching.recorded_answers(requests, read_table(spark, root, "archive_responses"))
    return fetching.fetch_until_answered(requests, ask, new_workspace(spark, "answers"))
