"""Yearly files on disk, reloads, updates from new rows, and repeated fetching; small tables are made up for the tests."""

import datetime as dt
import os

import pytest

from meteolake import jobs
from meteolake.operators import monthly
from meteolake.plans import fetching, reloading, updates
from meteolake.plans.loading import incremental_load
from meteolake.plans.warehouse import Warehouse
from meteolake.schemas import RAW_COLUMNS, RAW_DAILY
from meteolake.session import new_workspace
from meteolake.sinks.tables import append_rows
from meteolake.sources.landed import csv_scan
from meteolake.sources.tables import read_table
from tests.compare import assert_same_rows

HEADER = "time,temperature_2m_min,temperature_2m_max,precipitation_sum"


def warehouse(spark):
    return Warehouse(spark, new_workspace(spark, "test"))


def rows_of(df, *drop):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=str)


def files_below(root):
    return {os.path.relpath(os.path.join(folder, name), root): os.path.getmtime(os.path.join(folder, name))
            for folder, _, names in os.walk(root) for name in names if not name.startswith(".")}


def test_updates_equal_a_full_build(spark, small_dir):
    raw = read_table(spark, small_dir, "daily_observations")
    wh = warehouse(spark)
    parts = [raw.where(f"pmod(xxhash64(source_file), 3) = {i}") for i in range(3)]
    for i in (0, 1, 1, 2):  # The second load is repeated, as after a stop.
        updates.add_rows(spark, wh, parts[i], f"load-{i}")
    columns = ["location_id", "year", "month", *monthly.monthly_stats(raw).columns[3:]]
    assert_same_rows(wh.read(wh.monthly_stats).select(*columns), small_dir, monthly.MONTHLY_STATS_ALL_YEARS_SQL)
    assert_same_rows(wh.read(wh.climatology), small_dir, monthly.MONTHLY_CLIMATOLOGY_SQL)
    assert updates.add_rows(spark, wh, raw.where("false"), "none").count() == 0
    assert_same_rows(wh.read(wh.climatology), small_dir, monthly.MONTHLY_CLIMATOLOGY_SQL)


def test_update_report_matches_sql(spark, small_dir):
    assert_same_rows(jobs.climatology_update(spark, small_dir), small_dir, updates.CLIMATOLOGY_UPDATE_SQL)


def reload_case(spark):
    wh, old = warehouse(spark), dt.datetime(2024, 1, 1)
    day = lambda loc, member, year, x: (loc, member, dt.date(year, 3, 1), x, 9.0, 0.0, year, "old", old)
    stored = [day(1, 0, 2020, 1.0), day(1, 0, 2020, 1.0), day(1, 1, 2020, 2.0), day(2, 0, 2020, 3.0), day(1, 0, 2021, 4.0), day(1, 0, 2019, 5.0)]
    append_rows(spark.createDataFrame(stored, RAW_DAILY), wh.raw_daily)
    landed = {"loc=1/weather_2020.csv": [HEADER, "2020-01-01,7.0,8.0,"], "loc=2/weather_2020.csv": ["time", "2020-01-01"],
              "loc=1/weather_2021.csv": [HEADER], "loc=1/weather_2019.csv": [HEADER, "2019-01-01,7.0,8.0,"]}
    lines = spark.createDataFrame([(f, i, x) for f, own in landed.items() for i, x in enumerate(own, 1)], "file_path string, line_no int, line string")
    wanted = sorted([*stored[2:], (1, 0, dt.date(2020, 1, 1), 7.0, 8.0, None, 2020, "loc=1/weather_2020.csv", None)], key=lambda r: str(r[:8]))
    return wh, lines, [r[:8] for r in wanted]


def test_reload_replaces_only_what_the_files_hold(spark):
    wh, lines, wanted = reload_case(spark)
    others = {k: v for k, v in files_below(f"{wh.root}/raw_daily").items() if "year=2020" not in k}
    got = reloading.reload_years(spark, wh, lines, wh.path("_runs/1"))
    assert got.columns == list(RAW_COLUMNS) and got.where("year = 2019").isEmpty()
    assert rows_of(wh.read(wh.raw_daily).select(*RAW_COLUMNS), "loaded_at") == wanted
    assert others == {k: v for k, v in files_below(f"{wh.root}/raw_daily").items() if "year=2020" not in k}
    reloading.reload_years(spark, wh, lines, wh.path("_runs/2"))
    assert rows_of(wh.read(wh.raw_daily).select(*RAW_COLUMNS), "loaded_at") == wanted


def test_a_stopped_reload_is_finished_by_the_next(spark, monkeypatch):
    wh, lines, wanted = reload_case(spark)

    def stops(spark, table, rows):
        """Leave the touched year without any row, as a stop between removing and replacing would."""
        spark.sql(f"ALTER TABLE {table} DROP PARTITION (year = 2020)")
        for name in os.listdir(f"{wh.root}/raw_daily/year=2020"):
            os.rename(f"{wh.root}/raw_daily/year=2020/{name}", f"{wh.root}/{name}")
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(reloading, "overwrite_partitions", stops)
        with pytest.raises(OSError):
            reloading.reload_years(spark, wh, lines, wh.path("_runs/1"))
    reloading.reload_years(spark, wh, lines, wh.path("_runs/2"))
    assert rows_of(wh.read(wh.raw_daily).select(*RAW_COLUMNS), "loaded_at") == wanted


def test_fetching_goes_on_where_it_stopped(spark, small_dir):
    requests, responses = (read_table(spark, small_dir, x) for x in ("fetch_requests", "archive_responses"))
    ask, asked = fetching.recorded_answers(requests, responses), []
    store = new_workspace(spark, "answers")

    def stops_once(missing):
        asked.append(missing.count())
        if len(asked) == 2:
            raise OSError("stopped for the test")
        return ask(missing)

    with pytest.raises(OSError):
        fetching.fetch_until_answered(requests, stops_once, store)
    got = {(r.location_id, r.year): (r.n_answers, r.status, r.response_id) for r in fetching.fetch_until_answered(requests, stops_once, store).collect()}
    assert asked[1] == asked[2] < asked[0] == len(got) and asked[2:] == sorted(asked[2:], reverse=True)
    status = {r.response_id: r.status for r in jobs.parse_daily_json(spark, small_dir).collect()}
    key = {r.request_id: (r.location_id, r.year) for r in requests.collect()}
    wanted = {k: (0, "no_response", None) for k in key.values()}
    for r in sorted(responses.drop("body").collect(), key=lambda r: (r.fetched_at, r.response_id)):
        place = key.get(r.request_id)
        if place and wanted[place][1] != "ok":
            wanted[place] = (wanted[place][0] + 1, status[r.response_id], r.response_id if status[r.response_id] == "ok" else None)
    assert got == wanted
