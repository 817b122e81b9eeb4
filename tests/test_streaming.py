"""Streaming jobs on small hand-made arrivals, stopped and resumed."""

import datetime as dt
from meteolake.plans.warehouse import Warehouse
from meteolake.schemas import RAW_DAILY
from meteolake.session import new_workspace
from meteolake.streaming import ingest

T0 = dt.datetime(2024, 1, 1)

ROWS = [
    (1, 0, dt.date(2020, 1, 1), -1.0, 4.0, 0.0, 2020, "a", T0),
    (1, 0, dt.date(2020, 1, 2), -3.0, 2.0, 1.5, 2020, "a", T0),
    (1, 0, dt.date(2020, 2, 1), 0.5, 6.0, None, 2020, "a", T0),
    (2, 0, dt.date(2021, 7, 1), 15.0, 25.0, 0.0, 2021, "b", T0 + dt.timedelta(days=1)),
    (1, 0, None, 9.0, 9.0, 9.0, 2020, "a", T0),
    # A correction of 2020-01-01 and a late row for January 2020.
    (1, 0, dt.date(2020, 1, 1), -2.0, 5.0, 0.0, 2020, "a2", T0 + dt.timedelta(days=300)),
    (1, 0, dt.date(2020, 1, 3), -4.0, 1.0, 2.0, 2020, "a3", T0 + dt.timedelta(days=400)),
]


def _arrive(spark, folder, rows, k):
    spark.createDataFrame(rows, RAW_DAILY).coalesce(1).write.parquet(f"{folder}/arrival={k:03d}")


def _stream(spark, folder):
    return (spark.readStream.schema(RAW_DAILY).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_of_two_files_for_a_year_the_first_to_arrive_is_loaded(spark):
    ws = new_workspace(spark, "stream-test")
    wh, schema = Warehouse(spark, f"{ws}/warehouse"), "file_path string, line_no int, line string"
    for name, low in (("weather_x_2020.csv", 1.0), ("weather_2020.csv", 2.0)):
        lines = ["time,temperature_2m_min,temperature_2m_max,precipitation_sum", f"2020-01-01,{low},9.0,0.0"]
        spark.createDataFrame([(f"landing/loc=1/{name}", i + 1, x) for i, x in enumerate(lines)], schema).coalesce(1).write.mode("append").parquet(f"{ws}/in")
        stream = spark.readStream.schema(schema).parquet(f"{ws}/in")
        ingest.start_csv_ingest(stream, wh.raw_daily, f"{ws}/reports", f"{ws}/cp", available_now=True).awaitTermination()
    assert [(r.temperature_min, r.source_file) for r in spark.table(wh.raw_daily).collect()] == [(1.0, "landing/loc=1/weather_x_2020.csv")]
