"""Stored-table jobs: loads, year rebuilds, climatology refresh and export."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meteolake.plans import statistics
from meteolake.plans.loading import incremental_load
from meteolake.plans.warehouse import Warehouse
from meteolake.schemas import RAW_DAILY
from meteolake.sinks.tables import append_rows
from meteolake.session import new_workspace

HEADER = "time,temperature_2m_min,temperature_2m_max,precipitation_sum"


def lines_df(spark, files):
    rows = [(p, i + 1, t) for p, texts in files.items() for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_DAILY)


def warehouse(spark):
    return Warehouse(spark, new_workspace(spark, "test"))


def test_incremental_load_skips_stored_years_and_is_idempotent(spark):
    wh = warehouse(spark)
    t0 = dt.datetime(2024, 1, 1)
    # One stored row blocks the whole of loc 1's 2020 file.
    append_rows(raw_df(spark, [(1, 0, dt.date(2020, 3, 1), 1.0, 2.0, 0.0, 2020, "old", t0)]), wh.raw_daily)
    lines = lines_df(spark, {
        "landing/loc=1/weather_2020.csv": [HEADER, "2020-01-01,1.0,2.0,0.0"],
        "landing/loc=1/weather_2021.csv": [HEADER, "2021-01-01,-1.0,2.5,", "2021-01-01,-1.0,2.5,0.1",
                                           "2022-01-01,0.5,1.5,0.0"],
        "landing/loc=1/weather_x_2021.csv": [HEADER, "2021-05-05,1.0,2.0,0.0"],
        "landing/loc=2/member=3/weather_2021.csv": [HEADER, "2021-02-02,1.0,2.0,0.0"],
        "landing/loc=2/weather_2021.csv": [HEADER],
        "landing/loc=2/weather_x_2021.csv": [HEADER, "2021-02-03,3.0,4.0,0.0"],
        "landing/loc=3/weather_bad.csv": [HEADER, "2021-02-02,1.0,2.0,0.0"],
        "landing/loc=4/weather_2021.csv": ["time,temperature_2m_min", "2021-02-02,1.0"],
    })
    added = incremental_load(spark, lines, wh.raw_daily, wh.path("_runs/1"))
    def rnd(x):
        return None if x is None else round(x, 4)

    got = sorted(((r.location_id, r.member, r.date, rnd(r.temperature_min), rnd(r.precipitation), r.year,
                   r.source_file) for r in added.collect()), key=str)
    assert got == sorted([
        (1, 0, dt.date(2021, 1, 1), -1.0, None, 2021, "landing/loc=1/weather_2021.csv"),
        (1, 0, dt.date(2021, 1, 1), -1.0, 0.1, 2021, "landing/loc=1/weather_2021.csv"),
        (1, 0, dt.date(2022, 1, 1), 0.5, 0.0, 2021, "landing/loc=1/weather_2021.csv"),
        (2, 0, dt.date(2021, 2, 3), 3.0, 0.0, 2021, "landing/loc=2/weather_x_2021.csv"),
        (2, 3, dt.date(2021, 2, 2), 1.0, 0.0, 2021, "landing/loc=2/member=3/weather_2021.csv"),
    ], key=str)
    report = {r.file_path: r.outcome for r in spark.read.parquet(wh.path("_runs/1")).collect()}
    assert report["landing/loc=1/weather_2020.csv"] == "skipped_stored"
    assert report["landing/loc=1/weather_x_2021.csv"] == "skipped_duplicate"
    assert report["landing/loc=2/weather_2021.csv"] == "empty"
    assert report["landing/loc=3/weather_bad.csv"] == "no_year"
    assert report["landing/loc=4/weather_2021.csv"] == "rejected:missing_columns"
    again = incremental_load(spark, lines, wh.raw_daily, wh.path("_runs/2"))
    assert again.count() == 0
    assert spark.table(wh.raw_daily).count() == 6


def _raw_for_stats(spark):
    t = dt.datetime(2024, 1, 1)
    # The hand-computed case: February lows -4 and -2 in 2020, -9 in 2021.
    rows = [
        (1, 0, dt.date(2020, 2, 28), -4.0, 2.0, 0.0, 2020, "a", t),
        (1, 0, dt.date(2020, 2, 29), -2.0, 4.0, 3.0, 2020, "a", t),
        (1, 0, dt.date(2020, 12, 31), -5.0, 0.0, 1.0, 2020, "a", t),
        (1, 0, dt.date(2021, 1, 1), -7.0, -2.0, 0.5, 2020, "a", t),
        (1, 0, dt.date(2021, 2, 1), -9.0, -1.0, 6.0, 2021, "b", t),
    ]
    return raw_df(spark, rows)


def test_backfill_is_a_mean_of_monthly_means(spark):
    wh = warehouse(spark)
    clim = statistics.backfill_years(spark, wh, _raw_for_stats(spark), [2020, 2021])
    got = sorted((r.month, r.avg_temp_min, r.avg_temp_max, r.avg_precip) for r in clim.collect())
    assert got == [(1, -7.0, -2.0, 0.5), (2, -6.0, 1.0, 3.75), (12, -5.0, 0.0, 1.0)]
    stats = statistics.yearly_tables_scan(wh, [2020, 2021])
    jan = stats.where("year = 2021 AND month = 1").first()
    assert (jan.min_temp, jan.max_temp) == (-7.0, -2.0)


def test_rebuilding_an_emptied_year_clears_it_and_keeps_others(spark):
    wh = warehouse(spark)
    raw = _raw_for_stats(spark)
    statistics.rebuild_years(spark, wh, raw, [2020, 2021])
    statistics.rebuild_year_stats(spark, wh, raw.where(F.year("date") != 2021), 2021)
    years = sorted({r.year for r in spark.table(wh.monthly_stats).collect()})
    assert years == [2020]
    # 2021 was built (now without rows), so listing it is allowed.
    assert statistics.yearly_tables_scan(wh, [2020, 2021]).count() == 2


def test_a_year_never_built_fails_and_writes_nothing(spark):
    wh = warehouse(spark)
    statistics.rebuild_years(spark, wh, _raw_for_stats(spark), [2020])
    with pytest.raises(statistics.YearNotBuilt):
        statistics.climatology_refresh(spark, wh, [2020, 2019])
    assert spark.table(wh.climatology).count() == 0


def test_export_writes_one_sorted_csv_with_header(spark):
    wh = warehouse(spark)
    statistics.backfill_years(spark, wh, _raw_for_stats(spark), [2020, 2021])
    out = wh.path("export")
    rows, n = statistics.export_climatology_csv(spark, wh, out)
    assert n == 3 and rows.count() == 3
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out, files[0])) as fh:
        text = fh.read().splitlines()
    assert text[0] == "location_id,month,avg_temp_min,avg_temp_max,avg_precip"
    assert [line.split(",")[1] for line in text[1:]] == ["1", "2", "12"]
