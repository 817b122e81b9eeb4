"""Landed yearly CSV files: selection, file years, headers and parsing."""

import datetime as dt

from meteolake.sources import landed
from meteolake.operators import requests
from tests.brute import parse_files

HEADER = "time,temperature_2m_min,temperature_2m_max,precipitation_sum"


def lines_df(spark, files: dict[str, list[str]]):
    rows = [(path, i + 1, text) for path, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_glob_keeps_yearly_pattern_only(spark):
    df = lines_df(spark, {
        "landing/loc=7/weather_2021.csv": [HEADER],
        "landing/loc=7/weather_x_2021.csv": [HEADER],
        "landing/loc=7/weather_bad.csv": [HEADER],
        "landing/loc=7/other_2021.csv": [HEADER],
        "landing/loc=7/weather_2021.csv.tmp": [HEADER],
        "landing/loc=9/member=12/weather_2020.csv": [HEADER],
    })
    got = {r.file_path: (r.file_name, r.location_id, r.member, r.year)
           for r in landed.with_file_year(landed.file_glob_scan(df)).collect()}
    assert got == {
        "landing/loc=7/weather_2021.csv": ("weather_2021.csv", 7, 0, 2021),
        "landing/loc=7/weather_x_2021.csv": ("weather_x_2021.csv", 7, 0, 2021),
        "landing/loc=7/weather_bad.csv": ("weather_bad.csv", 7, 0, None),
        "landing/loc=9/member=12/weather_2020.csv": ("weather_2020.csv", 9, 12, 2020),
    }


def test_csv_scan_by_header_name_and_rejections(spark):
    df = lines_df(spark, {
        "landing/loc=1/weather_2020.csv": [HEADER + "\r", "2020-01-01,-1.0,2.5,0.0\r", "",
                                           "2020-01-02,,3.0,", "2021-01-01,-0.0,1.0,0.2", ""],
        "landing/loc=2/weather_2020.csv": ["time,temperature_2m_max,temperature_2m_min,precipitation_sum",
                                           "2020-01-01,2.5,-1.0,0.0"],
        "landing/loc=3/weather_2020.csv": [HEADER + ",weather_code", "2020-01-01,-1.0,2.5,0.0,61"],
        "landing/loc=4/weather_2020.csv": ["time,temperature_2m_min,precipitation_sum", "2020-01-01,1.0,0.0"],
        "landing/loc=5/weather_2020.csv": [HEADER, "2020-01-01,1.0,2.0"],
        "landing/loc=6/weather_2020.csv": [HEADER, "2020-02-30,1.0,2.0,0.0"],
        "landing/loc=7/weather_2020.csv": [HEADER, "2020-01-01,1.0,abc,0.0"],
        "landing/loc=8/weather_2020.csv": [HEADER],
    })
    scan = landed.csv_scan(df)
    rows = sorted((r.file_path, r.line_no, r.time, r.temperature_2m_min, r.temperature_2m_max,
                   r.precipitation_sum) for r in scan.rows.collect())
    d = dt.date
    assert rows == [
        ("landing/loc=1/weather_2020.csv", 2, d(2020, 1, 1), -1.0, 2.5, 0.0),
        ("landing/loc=1/weather_2020.csv", 4, d(2020, 1, 2), None, 3.0, None),
        ("landing/loc=1/weather_2020.csv", 5, d(2021, 1, 1), -0.0, 1.0, 0.2),
        ("landing/loc=2/weather_2020.csv", 2, d(2020, 1, 1), -1.0, 2.5, 0.0),
        ("landing/loc=3/weather_2020.csv", 2, d(2020, 1, 1), -1.0, 2.5, 0.0),
    ]
    rejected = {r.file_path: r.reason for r in scan.rejected.collect()}
    assert rejected == {
        "landing/loc=4/weather_2020.csv": "missing_columns",
        "landing/loc=5/weather_2020.csv": "field_count",
        "landing/loc=6/weather_2020.csv": "bad_value",
        "landing/loc=7/weather_2020.csv": "bad_value",
    }


def test_header_classes(spark):
    df = lines_df(spark, {
        "landing/loc=1/weather_2020.csv": [HEADER + "\r", "2020-01-01,1,2,3", ""],
        "landing/loc=2/weather_2020.csv": ["time,temperature_2m_max,temperature_2m_min,precipitation_sum"],
        "landing/loc=3/weather_2020.csv": [HEADER + ",weather_code", "x"],
        "landing/loc=4/weather_2020.csv": ["Time,temperature_2m_min,temperature_2m_max,precipitation_sum"],
        "landing/loc=5/weather_2020.csv": ["", ""],
    })
    got = {r.file_path: (r.header_class, r.n_data_lines, r.loadable)
           for r in landed.validate_csv_headers(df).collect()}
    assert got == {
        "landing/loc=1/weather_2020.csv": ("exact", 1, True),
        "landing/loc=2/weather_2020.csv": ("reordered", 0, True),
        "landing/loc=3/weather_2020.csv": ("extra_columns", 1, True),
        "landing/loc=4/weather_2020.csv": ("missing_columns", 0, False),
        "landing/loc=5/weather_2020.csv": ("empty", 0, False),
    }


def test_csv_scan_matches_plain_python_parser(spark, medium_dir):
    lines = spark.read.parquet(f"{medium_dir}/landed_csv_lines.parquet")
    want_rows, want_verdicts = parse_files([tuple(r) for r in lines.collect()])
    scan = landed.csv_scan(lines)
    got_rows = sorted(tuple(r) for r in scan.rows.collect())
    assert got_rows == sorted(want_rows)
    got = {r.file_path: r.reason for r in scan.files.collect()}
    assert got == want_verdicts


def test_skip_loaded_years_blocks_whole_year(spark):
    lines = lines_df(spark, {
        "landing/loc=1/weather_2020.csv": [HEADER, "2020-01-01,1,2,3"],
        "landing/loc=1/weather_2021.csv": [HEADER, "2021-01-01,1,2,3"],
        "landing/loc=2/weather_2020.csv": [HEADER, "2020-01-01,1,2,3"],
    })
    raw = spark.createDataFrame(
        [(1, 0, dt.date(2020, 6, 1), 2020)], "location_id long, member int, date date, year int")
    got = sorted(r.file_path for r in requests.skip_loaded_years(lines, raw).collect())
    assert got == ["landing/loc=1/weather_2021.csv", "landing/loc=2/weather_2020.csv"]
