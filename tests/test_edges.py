"""Inputs a real archive can hold: odd file names, white space around bodies, interrupted loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteolake.functions.names import location_from_path, year_from_file_name
from meteolake.operators import requests
from meteolake.plans.download import download_missing_years
from meteolake.plans.loading import incremental_load
from meteolake.plans.refresh import refresh_end_to_end
from meteolake.plans.warehouse import Warehouse
from meteolake.schemas import CSV_HEADER
from meteolake.session import new_workspace, require_local
from meteolake.sources import archive, landed

HEADER = ",".join(CSV_HEADER)
LINES = "file_path string, line_no int, line string"
RESPONSES = "response_id long, request_id long, location_id long, year int, fetched_at timestamp, http_status int, body string"
DAY = ('{"daily":{"time":["2020-01-01"],"temperature_2m_min":[0.0005],'
       '"temperature_2m_max":[2.5],"precipitation_sum":[null]}}')
NO_DAYS = '{"daily":{"time":[],"temperature_2m_min":[],"temperature_2m_max":[],"precipitation_sum":[]}}'


def file_of(path, *lines):
    return [(path, i + 1, line) for i, line in enumerate([HEADER, *lines])]


def answers(spark, *bodies):
    when = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, i, 1, 2020 + i, when, 200, b) for i, b in enumerate(bodies)], RESPONSES)


def warehouse(spark):
    return Warehouse(spark, new_workspace(spark, "edges"))


def test_long_numbers_in_names(spark):
    rows = spark.createDataFrame([("landing/loc=9223372036854775807/weather_0000002020.csv",), ("loc=1/weather_99999999999.csv",)], "p string")
    got = rows.select(location_from_path("p"), year_from_file_name(F.substring_index("p", "/", -1))).collect()
    assert [tuple(r) for r in got] == [(2**63 - 1, 2020), (1, None)]


@pytest.mark.parametrize("body, status", [
    (f"\n{DAY}\r\n", "ok"), (f"\t{DAY}\t", "ok"), (DAY + DAY, "invalid_json"), (f"{DAY},{DAY}", "invalid_json"),
    (DAY + " oops }", "invalid_json"), ("[" + DAY + "]", "invalid_json"), ("", "invalid_json"), ("{}", "no_daily"), (NO_DAYS, "ok"),
])
def test_a_body_is_one_object(spark, body, status):
    assert archive.parse_daily_json(answers(spark, body)).first()["status"] == status
    assert archive.arrays_to_rows(answers(spark, body)).count() == (status == "ok" and body != NO_DAYS)


def test_no_trailing_years(spark):
    places = spark.createDataFrame([(1, 0.0, 0.0)], "location_id long, lat double, lon double")
    assert requests.trailing_year_requests(places, dt.date(2025, 6, 1), 0).count() == 0
    assert {r.year for r in requests.trailing_year_requests(places, dt.date(2025, 6, 1), 2).collect()} == {2023, 2024}


def test_a_field_ending_in_a_carriage_return_is_rejected(spark):
    rows = file_of("landing/loc=1/weather_2020.csv", "2020-01-01,3\r,4,5")
    assert landed.csv_scan(spark.createDataFrame(rows, LINES)).rejected.count() == 1


def test_diff_ignores_other_names_and_missing_dates(spark):
    lines = [row for path in ("landing/loc=1/weather_2020.csv", "landing/loc=1/weather_20200101123.csv", "landing/loc=001/weather_2020.csv")
             for row in file_of(path, "2020-01-01,0.0005,2.5,", ",1,2,3")]
    assert requests.archive_vs_landed_diff(answers(spark, DAY), spark.createDataFrame(lines, LINES)).count() == 0


def test_fetch_fails_unless_errors_are_asked_for(spark):
    wanted = spark.createDataFrame([(0, 1, 2020, 1.0, 2.0), (5, 1, 2021, 1.0, 2.0)], "request_id long, location_id long, year int, lat double, lon double")
    recorded = archive.recorded_transport(answers(spark, DAY))
    with pytest.raises(Exception, match="archive request failed"):
        archive.archive_fetch(wanted, "base", recorded).collect()
    got = archive.archive_fetch(wanted, "base", recorded, fail_on_error=False).collect()
    assert {r.request_id: r.error for r in got} == {0: None, 5: "no_response"}


def test_downloads_load_again_and_empty_answers_land(spark):
    wh = warehouse(spark)
    wanted = spark.createDataFrame([(i, 1, 2020 + i, 1.0, 2.0) for i in range(2)], "request_id long, location_id long, year int, lat double, lon double")
    given = answers(spark, DAY, NO_DAYS)
    assert download_missing_years(spark, wanted, given, wh.landed_lines, wh.path("first")).failed.count() == 0
    assert download_missing_years(spark, wanted, given, wh.landed_lines, wh.path("second")).rows.count() == 0
    assert spark.table(wh.landed_lines).select("file_path").distinct().count() == 2
    loaded = incremental_load(spark, spark.table(wh.landed_lines), wh.raw_daily, wh.path("report")).collect()
    assert [round(r.temperature_min, 6) for r in loaded] == [0.0005]
    first = refresh_end_to_end(spark, wh, wanted, given, years=[2020]).collect()
    assert refresh_end_to_end(spark, wh, wanted, given, years=[2020]).collect() == first


def test_files_committed_before_their_partition_are_not_loaded_again(spark):
    wh = warehouse(spark)
    lines = spark.createDataFrame(file_of(f"landing/loc={2**63 - 1}/weather_2020.csv", "2020-01-01,1,2,3"), LINES)
    assert incremental_load(spark, lines, wh.raw_daily, wh.path("one")).count() == 1
    spark.sql(f"ALTER TABLE {wh.raw_daily} DROP PARTITION (year = 2020)")  # an external table keeps its files
    assert incremental_load(spark, lines, wh.raw_daily, wh.path("two")).count() == 0
    assert spark.table(wh.raw_daily).count() == 1


def test_a_cluster_needs_a_shared_folder():
    require_local("local[4]")
    for master in ("yarn", "local-cluster[2,1,1024]", "spark://host:7077"):
        with pytest.raises(ValueError, match="checkpoint"):
            require_local(master)
