"""Steps that must not grow with the pieces in which tables are stored."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from meteolake import jobs
from meteolake.llm.expressions import stored
from meteolake.operators import current
from meteolake.operators.typical import climate_analogues
from meteolake.sources.landed import parse_lines
from meteolake.sources.tables import read_table

BY_SERIES = ["latest_day_per_key", "dedupe_daily_rows", "annual_summary", "longest_dry_spell", "approx_monthly_percentiles",
             "missing_day_fill", "climate_zones", "diurnal_range_monthly", "drought_index", "ensemble_spread_monthly",
             "typical_year", "location_series_summary"]


@pytest.mark.parametrize("name", BY_SERIES)
def test_stored_rows_are_dealt_out_before_they_are_sorted_or_grouped(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    where_stored = plan.partition("daily_observations")[0].rpartition("Exchange")[2]
    assert "Scan parquet" in where_stored and "Sort" not in where_stored and "Aggregate" not in where_stored


def test_a_task_sorts_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(current, "ROWS_TOGETHER", 100)
    made = spark.range(3000).selectExpr(
        "id % 300 location_id", "int(id % 2) member", "date_add(DATE'2020-01-01', int(id / 300)) date", "1f temperature_min", "2f temperature_max",
        "0f precipitation", "2020 year", "'weather_2020.csv' source_file", "TIMESTAMP'2021-01-01' loaded_at")
    sorted_rows = current.latest_day_per_key(made).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sorted_rows) == 3000 and max(sorted_rows) < 300


def test_large_rows_are_stored_a_few_to_a_file(spark):
    found = stored(spark.range(10).coalesce(1), "large-rows", 4)
    assert sorted(pq.read_metadata(x.removeprefix("file://")).num_rows for x in found.inputFiles()) == [2, 4, 4]
    assert sorted(r.id for r in found.collect()) == list(range(10))


def passing_by(spark, rows):
    """The rows, and a counter of how many of them have been computed so far."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    return rows.mapInArrow(count, rows.schema), seen


def test_analogues_compute_the_climatology_once(spark):
    made = [(place, month, float(place), float(month), float(place * month)) for place in range(8) for month in range(1, 13)]
    rows, seen = passing_by(spark, spark.createDataFrame(made, "location_id long, month int, avg_temp_min double, avg_temp_max double, avg_precip double"))
    assert climate_analogues(rows).count() == 40 and seen.value == len(made)


def test_days_are_not_multiplied_to_find_what_is_usual(spark, small_dir):
    assert "Generate" not in jobs.heat_waves(spark, small_dir)._jdf.queryExecution().executedPlan().toString()


def test_the_typical_year_sorts_days_by_series_only(spark, small_dir):
    plan = jobs.typical_year(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") <= 2


def test_a_landed_line_is_split_once(spark, small_dir):
    parsed = parse_lines(read_table(spark, small_dir, "landed_csv_lines"))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("split(line") == 1
