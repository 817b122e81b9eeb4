"""Droughts against a plain calculation, and the completion of years loaded half-way through."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import NormalDist

import pytest

from meteolake import jobs
from meteolake.operators import extremes, locations, monthly
from meteolake.operators.current import VALID_CURRENT_ROWS_SQL
from meteolake.plans.loading import top_up_loaded_years
from meteolake.plans.warehouse import Warehouse
from meteolake.schemas import RAW_COLUMNS
from meteolake.session import new_workspace
from meteolake.sinks.tables import append_rows
from meteolake.sources.tables import read_table
from tests.compare import duckdb_rows


def test_drought_index(spark, small_dir):
    _, rows = duckdb_rows(small_dir, f"SELECT location_id, member, date, precipitation FROM ({VALID_CURRENT_ROWS_SQL}) WHERE precipitation IS NOT NULL")
    months = defaultdict(list)
    for location, member, day, value in rows:
        months[location, member, day.year * 12 + day.month - 1].append(value)
    means = defaultdict(dict)
    for location, member, month in months:
        values = [v for m in range(month - 2, month + 1) for v in months.get((location, member, m), ())]
        first, after = (date(m // 12, m % 12 + 1, 1) for m in (month - 2, month + 1))
        if len(values) >= 0.8 * (after - first).days:
            means[location, member, month % 12 + 1][month // 12] = sum(values) / len(values)
    wanted = {}
    for (location, member, month), years in means.items():
        for year, mean in years.items():
            rank = sum(x < mean for x in years.values()) + (sum(x == mean for x in years.values()) + 1) / 2
            wanted[location, member, year, month] = (mean, len(years), NormalDist().inv_cdf((rank - 0.44) / (len(years) + 0.12)))
    got = {tuple(r[:4]): tuple(r[4:]) for r in jobs.drought_index(spark, small_dir).collect()}
    assert got.keys() == wanted.keys() and wanted
    assert all(got[k] == pytest.approx(wanted[k], rel=1e-6, abs=1e-6) for k in wanted)


DAYS = "location_id long, member int, date date, temperature_min float, temperature_max float, precipitation float"


def test_heat_waves_by_hand(spark):
    # Three even years with made-up hot days: a wave, a run of two days, and four days around a missing one.
    hot = {date(2021, 7, 10): 30.0, date(2021, 7, 11): 32.0, date(2021, 7, 12): 31.0, date(2020, 2, 1): 30.0, date(2020, 2, 2): 30.0}
    hot |= {date(2022, 11, d): 30.0 for d in (3, 4, 6, 7)}
    days = [date(2020, 1, 1) + timedelta(i) for i in range(1096)]
    made = [(1, 0, d, 10.0, hot.get(d, 20.0), 0.0) for d in days if d != date(2022, 11, 5)]
    got = extremes.heat_waves(spark.createDataFrame(made, DAYS)).collect()
    assert [tuple(r) for r in got] == [(1, 0, date(2021, 7, 10), date(2021, 7, 12), 3, 32.0, pytest.approx(11.0))]


def test_climate_zones_by_hand(spark):
    # Mean temperature in January, in July and in the other months, and rain per day.
    made = {1: (25, 25, 25, 10.0), 2: (25, 25, 25, 0.5), 3: (5, 20, 5, 3.0), 4: (-5, 15, 15, 3.0), 5: (-5, 5, -5, 1.0)}
    temperature = lambda place, month: made[place][0 if month == 1 else 1 if month == 7 else 2]
    rows = [(place, 0, date(2021, m, 1), temperature(place, m) - 4.0, temperature(place, m) + 4.0, own[3]) for place, own in made.items() for m in range(1, 13)]
    rows += [(6, 0, date(2021, m, 1), 1.0, 2.0, 1.0) for m in range(1, 12)]
    got = {r.location_id: (r.zone, r.annual_precip) for r in extremes.climate_zones(spark.createDataFrame(rows, DAYS)).collect()}
    assert {k: v[0] for k, v in got.items()} == {1: "A", 2: "B", 3: "C", 4: "D", 5: "E"}
    assert got[1][1] == pytest.approx(3650) and got[2][1] == pytest.approx(182.5)


def test_forecast_backtest_by_hand(spark):
    # Only the fourth year has three before it: the line through 1, 2, 3 gives 4, their mean 2, the last 3.
    stats = spark.createDataFrame([(1, y, 6, v) for y, v in ((2000, 1.0), (2001, 2.0), (2002, 3.0), (2003, 5.0))],
                                  "location_id long, year int, month int, avg_temp_max double")
    got = {r.method: (r.n_tests, r.mean_abs_error, r.bias) for r in extremes.forecast_backtest(stats).collect()}
    assert got == {"trend": (1, pytest.approx(1), pytest.approx(-1)), "mean": (1, pytest.approx(3), pytest.approx(-3)),
                   "last": (1, pytest.approx(2), pytest.approx(-2))}


def test_top_up_adds_the_rest_of_a_year_once(spark):
    wh = Warehouse(spark, new_workspace(spark, "top-up"))
    stamp, first = datetime(2024, 7, 1), date(2024, 1, 1)
    stored = [(1, 0, first + timedelta(i), 1.0, 2.0, 0.0, 2024, "old", stamp) for i in range(3)]
    stored.append((1, 0, first + timedelta(4), 1.0, 2.0, 0.0, 2023, "old", stamp))
    append_rows(spark.createDataFrame(stored, spark.table(wh.raw_daily).select(*RAW_COLUMNS).schema), wh.raw_daily)
    header = "time,temperature_2m_min,temperature_2m_max,precipitation_sum"
    made = {"landing/loc=1/weather_2024.csv": [header, *(f"{first + timedelta(i)},5.0,6.0," for i in range(6)), "2024-01-06,7.0,8.0,1.0", ",1.0,2.0,0.0"],
            "landing/loc=1/weather_x_2024.csv": [header, "2024-01-04,9.0,9.5,0.0", "2025-01-01,3.0,4.0,0.5"],
            "landing/loc=1/weather_2022.csv": [header, "2022-01-01,3.0,4.0,0.5"]}
    lines = spark.createDataFrame([(p, i + 1, x) for p, own in made.items() for i, x in enumerate(own)], "file_path string, line_no int, line string")
    got = sorted((str(r.date), r.temperature_min, r.precipitation, r.year, r.source_file[-10:]) for r in top_up_loaded_years(spark, lines, wh.raw_daily).collect())
    assert got == [("2024-01-04", 5.0, None, 2024, "r_2024.csv"), ("2024-01-06", 5.0, None, 2024, "r_2024.csv"), ("2025-01-01", 3.0, 0.5, 2024, "x_2024.csv")]
    assert top_up_loaded_years(spark, lines, wh.raw_daily).count() == 0


def test_place_climatology_equals_one_over_renamed_rows(spark, small_dir):
    raw, places = (read_table(spark, small_dir, name) for name in ("daily_observations", "locations"))
    renamed = locations.with_canonical_location(raw, locations.location_catalog_dedupe(places))
    wanted = {r[:2]: r[2:] for r in map(tuple, monthly.climatology(monthly.monthly_stats(renamed)).collect())}
    got = {r[:2]: r[2:] for r in map(tuple, jobs.climatology_by_canonical_place(spark, small_dir).collect())}
    assert got.keys() == wanted.keys() and wanted
    assert all(got[k] == pytest.approx(wanted[k], rel=1e-9) for k in wanted)


def test_late_rows_need_one_scan(spark, small_dir):
    plan = jobs.late_row_audit(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1
