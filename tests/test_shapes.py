"""Physical plans: filters reach the scan, one scan per report, partial
limits before shuffles, and no Python in the reports that need none."""

import datetime as dt

import pytest

from meteolake import jobs
from meteolake.session import new_workspace
from meteolake.sources import landed
from meteolake.sources.tables import combine_by_name, query_tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_year_filter_reaches_the_scan(spark, small_dir):
    p = plan(jobs.monthly_stats_one_year(spark, small_dir, 2021))
    assert "GreaterThanOrEqual(date,2021-01-01)" in p and "LessThan(date,2022-01-01)" in p


def test_all_years_scan_the_raw_table_once_and_prune_columns(spark, small_dir):
    p = plan(jobs.monthly_stats_all_years(spark, small_dir))
    assert p.count("FileScan parquet") == 1
    assert "source_file" not in p.split("ReadSchema:")[1].split("\n")[0]


PYTHON_OPERATORS = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", [
    "monthly_climatology", "latest_day_per_key", "rolling_7day_temperature", "longest_dry_spell",
    "missing_day_fill", "arrays_to_rows", "request_status_report", "archive_vs_landed_diff",
    "load_reconciliation", "year_coverage", "late_row_audit",
])
def test_reports_run_without_python_workers(spark, small_dir, name):
    p = plan(getattr(jobs, name)(spark, small_dir))
    assert not any(op in p for op in PYTHON_OPERATORS)


def test_combine_by_name_matches_columns_and_rejects_missing(spark):
    a = spark.createDataFrame([(1, 2.0)], "month int, v double")
    b = spark.createDataFrame([(3.0, 4)], "v double, month int")
    assert sorted(tuple(r) for r in combine_by_name([a, b, a]).collect()) == [(1, 2.0), (1, 2.0), (4, 3.0)]
    with pytest.raises(Exception):
        combine_by_name([a, spark.createDataFrame([(1,)], "month int")]).collect()


def test_query_tables_runs_sql_over_named_frames(spark):
    df = spark.createDataFrame([(2, 1.0), (1, 3.0)], "month int, v double")
    got = query_tables(spark, "SELECT * FROM clim ORDER BY month", {"clim": df}).collect()
    assert [r.month for r in got] == [1, 2]


def test_empty_fields_can_be_read_as_nan(spark):
    rows = [("landing/loc=1/weather_2020.csv", 1, "time,temperature_2m_min,temperature_2m_max,precipitation_sum"),
            ("landing/loc=1/weather_2020.csv", 2, "2020-01-01,,2.0,")]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    r = landed.csv_scan(lines, empty_as_nan=True).rows.first()
    assert r.temperature_2m_min != r.temperature_2m_min and r.temperature_2m_max == 2.0
    assert landed.csv_scan(lines).rows.first().temperature_2m_min is None


def test_landed_years_also_written_as_csv_files(spark):
    import os
    from meteolake.plans.download import download_missing_years
    from meteolake.plans.warehouse import Warehouse
    from tests.test_archive import BODIES, responses_df

    wh = Warehouse(spark, new_workspace(spark, "download"))
    reqs = spark.createDataFrame([(100, 7, 2020)], "request_id long, location_id long, year int")
    out = wh.path("csv")
    result = download_missing_years(spark, reqs, responses_df(spark, BODIES[:1]), wh.landed_lines,
                                    wh.path("staging"), csv_root=out)
    assert result.rows.count() == 2
    folder = f"{out}/landing/loc=7"
    assert [f for f in os.listdir(folder) if not f.startswith(".")] == ["weather_2020.csv"]
    with open(os.path.join(folder, "weather_2020.csv")) as fh:
        assert fh.read().splitlines() == [
            "time,temperature_2m_min,temperature_2m_max,precipitation_sum",
            "2020-01-01,-1.5,3.0,0.0", "2020-01-02,,4.25,1.2"]
    spark.catalog.refreshTable(wh.landed_lines)
    lines = sorted((r.line_no, r.line) for r in spark.table(wh.landed_lines).collect())
    assert lines == [(1, "time,temperature_2m_min,temperature_2m_max,precipitation_sum"),
                     (2, "2020-01-01,-1.5,3.0,0.0"), (3, "2020-01-02,,4.25,1.2")]
