"""Typical years, similar places and lasting shifts on small made-up series."""

from collections import defaultdict
from datetime import date, timedelta
from statistics import mean, stdev

import numpy as np
import pytest
from meteolake.operators import typical
from meteolake.operators.current import valid_current_rows
from meteolake.operators.typical import climate_analogues, typical_year

DAYS = "location_id long, member int, date date, temperature_min float, temperature_max float, precipitation float"


def plain_breaks(values, first=0):
    """The same test by its definition, one place at a time."""
    n = len(values)
    if n < 24 or max(values) - min(values) < 1e-9:
        return []
    z = [(v - mean(values)) / stdev(values) for v in values]
    strength = {k: k * mean(z[:k]) ** 2 + (n - k) * mean(z[k:]) ** 2 for k in range(1, n)}
    k = max(strength, key=lambda k: (round(strength[k], 9), -k))
    if strength[k] <= 9:
        return []
    here = (first + k, mean(values[k:]) - mean(values[:k]), strength[k])
    return sorted([*plain_breaks(values[:k], first), here, *plain_breaks(values[k:], first + k)])


def test_typical_year_takes_the_middle_year_and_skips_gaps(spark):
    def year(place, y, shift, without=None):
        days = [date(y, 1, 1) + timedelta(i) for i in range(366 if y % 4 == 0 else 365)]
        return [(place, 0, d, d.day + shift, d.day + 9 + shift, None if d.day == 3 else 0.0) for d in days if d != without]

    # Place 1 has three whole years; 2021 lies between the others but lacks a day in May.  Place 2 lacks a May altogether.
    made = year(1, 2020, 0.0) + year(1, 2021, 1.0, date(2021, 5, 9)) + year(1, 2022, 2.0) + year(2, 2021, 0.0, date(2021, 5, 9))
    got = typical_year(spark.createDataFrame(made, DAYS)).collect()
    assert len({(r.month, r.day) for r in got}) == len(got) == 365 and {r.location_id for r in got} == {1}
    assert {r.source_year for r in got if r.month != 5} == {2021} and {r.source_year for r in got if r.month == 5} == {2022}
    assert all(r.precipitation is None for r in got if r.day == 3)
    assert typical_year(spark.createDataFrame([], DAYS)).count() == 0


def test_analogues_among_many_equal_and_crowded_places(spark):
    random = np.random.default_rng(5)
    profiles = {i: random.normal(0, 1e-3 if i < 80 else 5, (12, 2)) for i in range(160)} | {i: np.ones((12, 2)) for i in range(160, 170)}
    made = [(i, m + 1, float(a), float(b), 2.5) for i, own in profiles.items() for m, (a, b) in enumerate(own)]
    made += [(500, m, 1.0, 1.0, 2.5) for m in range(1, 12)] + [(501, m, 1.0, None, 2.5) for m in range(1, 13)]
    schema = "location_id long, month int, avg_temp_min double, avg_temp_max double, avg_precip double"
    got = defaultdict(list)
    for r in sorted(climate_analogues(spark.createDataFrame(made, schema)).collect()):
        got[r.location_id].append((r.analogue_id, r.distance))
    all_years = np.array([profiles[i] for i in sorted(profiles)])
    scaled = (all_years / all_years.std(axis=(0, 1))).reshape(len(profiles), -1)
    assert got.keys() == profiles.keys()
    for i, own in got.items():
        apart = np.round(np.sqrt(((scaled - scaled[i]) ** 2).mean(axis=1)), 9)
        wanted = sorted((d, j) for j, d in enumerate(apart) if j != i)[:5]
        assert [x[0] for x in own] == [j for _, j in wanted] and [x[1] for x in own] == pytest.approx([d for d, _ in wanted], abs=1e-8)
    assert climate_analogues(spark.createDataFrame([], schema)).count() == 0


def test_analogues_are_the_same_when_compared_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(typical, "BLOCK", 40)
    test_analogues_among_many_equal_and_crowded_places(spark)
