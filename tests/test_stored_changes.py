"""Stored daily tables: corrections rewrite only their years, and compaction changes nothing that is read."""

import datetime as dt
import math
import os
import random

import pytest
from meteolake.plans import current_table
from meteolake.schemas import RAW_DAILY
from meteolake.session import new_workspace
from tests.test_streaming import  _bag

STAMP = dt.datetime(2024, 1, 1)


def day(location, date, high, stamp=STAMP):
    return (location, 0, date, 0.0, high, None, 1999, "a", stamp)


def files_of(path):
    return {os.path.join(folder, x): os.stat(os.path.join(folder, x)).st_mtime_ns
            for folder, _, names in os.walk(path) for x in names if x.startswith("part-") and "_changes" not in folder}


def test_corrections_leave_other_years_files_alone(spark):
    path = f"{new_workspace(spark, 'upsert')}/days"
    old = [day(i, dt.date(year, 3, 1), 5.0) for i in range(4) for year in (2020, 2021, 2022)]
    new = [day(1, dt.date(2021, 3, 1), 9.0), day(7, dt.date(2023, 1, 1), 1.0)]
    current_table.store_days(spark.createDataFrame(old, RAW_DAILY), path)
    before = files_of(path)
    current_table.upsert_days(spark, path, spark.createDataFrame(new, RAW_DAILY))
    after = files_of(path)
    assert {x: t for x, t in before.items() if "day_year=2021" not in x}.items() <= after.items()
    assert not [x for x in before if "day_year=2021" in x and x in after]
    wanted = {x[:3]: x for x in old} | {x[:3]: x for x in new}
    assert _bag(current_table.stored_days(spark, path).drop("day_year")) == sorted(wanted.values(), key=str)
    current_table.upsert_days(spark, path, spark.createDataFrame([], RAW_DAILY))
    assert files_of(path) == after


def test_a_stopped_upsert_is_finished_by_the_next(spark, monkeypatch):
    path = f"{new_workspace(spark, 'upsert')}/days"
    current_table.store_days(spark.createDataFrame([day(1, dt.date(2020, 1, 1), 1.0)], RAW_DAILY), path)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(current_table, "put_in_place", stop)
        current_table.upsert_days(spark, path, spark.createDataFrame([day(1, dt.date(2020, 1, 1), 2.0)], RAW_DAILY))
    assert [r.temperature_max for r in current_table.stored_days(spark, path).collect()] == [1.0]
    current_table.upsert_days(spark, path, spark.createDataFrame([day(1, dt.date(2021, 1, 1), 3.0)], RAW_DAILY))
    assert sorted(r.temperature_max for r in current_table.stored_days(spark, path).collect()) == [2.0, 3.0]
