"""Laws and brute-force checks of reports that SQL cannot state exactly."""

import datetime as dt
import math
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from meteolake import jobs
from meteolake.functions.names import request_url
from meteolake.functions.text import normalize_name_text
from meteolake.operators import current, daily
from meteolake.operators.locations import location_catalog_dedupe
from meteolake.sources.tables import read_table


def test_quarantine_and_passing_rows_make_the_input(spark, medium_dir):
    raw = read_table(spark, medium_dir, "daily_observations")
    bad = current.failing_rows(raw).drop("reason")
    good = current.passing_rows(raw)
    assert bad.count() + good.count() == raw.count()
    assert bad.unionByName(good).exceptAll(raw).count() == 0


@pytest.mark.parametrize("cutoff", [dt.datetime(2016, 1, 1), dt.datetime(2021, 6, 1),
                                    dt.datetime(2025, 1, 1), dt.datetime(2030, 1, 1)])
def test_merge_for_any_cutoff_equals_latest_days(spark, small_dir, cutoff):
    raw = read_table(spark, small_dir, "daily_observations")
    merged = current.merge_corrected_days(raw, cutoff)
    assert merged.exceptAll(current.latest_day_per_key(raw)).count() == 0
    assert merged.count() == current.latest_day_per_key(raw).count()


def test_catalog_dedupe_matches_plain_python(spark, medium_dir):
    locs = read_table(spark, medium_dir, "locations").collect()

    def r2(x):
        return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    places = defaultdict(list)
    for r in locs:
        if r.name is not None:
            places[(normalize_name_text(r.name), r2(r.lat), r2(r.lon))].append(r.location_id)
    want = {}
    for r in locs:
        key = (normalize_name_text(r.name), r2(r.lat), r2(r.lon)) if r.name is not None else None
        ids = places[key] if key else [r.location_id]
        want[r.location_id] = (key[0] if key else None, min(ids), len(ids))
    got = {r.location_id: (r.norm_name, r.canonical_id, r.n_registrations)
           for r in jobs.location_catalog_dedupe(spark, medium_dir).collect()}
    assert got == want
    assert any(v[2] > 1 for v in want.values())


def test_name_normalisation_laws(spark):
    # Made-up place names differing only in case, accents' encoding and blanks.
    names = ["  Galrav Rïdge ", "galrav rïdge", "GALRAV  RÏDGE", "Straße", "STRASSE", None]
    df = spark.createDataFrame([(i, n, 1.234, 5.675) for i, n in enumerate(names)],
                               "location_id long, name string, lat double, lon double")
    got = {r.location_id: (r.norm_name, r.canonical_id) for r in location_catalog_dedupe(df).collect()}
    assert got[0] == got[1] == got[2] == ("galrav rïdge", 0)
    assert unicodedata.is_normalized("NFC", got[0][0])
    assert got[3] == got[4] == ("strasse", 3)
    assert got[5] == (None, 5)


def test_request_url_writes_plain_shortest_decimals(spark):
    df = spark.createDataFrame([(55.75, -0.5, 2020), (12.0, 1e-05, 2021), (-28.17, -37.69, 2024)],
                               "lat double, lon double, year int")
    got = [r.url for r in df.select(request_url("https://archive.test/v1", "lat", "lon", "year")
                                    .alias("url")).collect()]
    tail = "&daily=temperature_2m_min,temperature_2m_max,precipitation_sum&timezone=auto"
    assert got == [
        "https://archive.test/v1?latitude=55.75&longitude=-0.5&start_date=2020-01-01&end_date=2020-12-31" + tail,
        "https://archive.test/v1?latitude=12.0&longitude=0.00001&start_date=2021-01-01&end_date=2021-12-31" + tail,
        "https://archive.test/v1?latitude=-28.17&longitude=-37.69&start_date=2024-01-01&end_date=2024-12-31"
        + tail,
    ]


def test_approximate_distinct_days_within_five_percent(spark, medium_dir):
    raw = read_table(spark, medium_dir, "daily_observations")
    exact = {r.location_id: (r.n, r.rows) for r in raw.where("date IS NOT NULL").groupBy("location_id")
             .agg(F.countDistinct("date").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    for r in daily.approx_distinct_days(raw).collect():
        n, rows = exact[r.location_id]
        assert abs(r.n_days_approx - n) <= 0.05 * n
        assert r.n_rows == rows


def test_approximate_percentiles_within_rank_error(spark, medium_dir):
    days = current.valid_current_rows(read_table(spark, medium_dir, "daily_observations"))
    values = defaultdict(list)
    for r in days.where("temperature_max IS NOT NULL").select(
            "location_id", F.month("date").alias("m"), "temperature_max").collect():
        values[(r.location_id, r.m)].append(r.temperature_max)
    for r in daily.approx_monthly_percentiles(days).collect():
        vals = values[(r.location_id, r.month)]
        n = len(vals)
        assert r.n_values == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert sum(x <= v for x in vals) >= math.floor((q - 0.01) * n)
            assert sum(x >= v for x in vals) >= math.floor((1 - q - 0.01) * n)


def test_anomalies_average_to_zero(spark, small_dir):
    sums = Counter()
    counts = Counter()
    for r in jobs.monthly_anomalies(spark, small_dir).where("anomaly_temp_max IS NOT NULL").collect():
        sums[(r.location_id, r.month)] += r.anomaly_temp_max
        counts[(r.location_id, r.month)] += 1
    assert all(abs(sums[k] / counts[k]) < 1e-9 for k in sums)


def test_averages_use_the_stored_32_bit_values(spark):
    from meteolake.operators import monthly
    from meteolake.schemas import RAW_DAILY
    t = dt.datetime(2024, 1, 1)
    raw = spark.createDataFrame([(1, 0, dt.date(2020, 6, 1), 0.1, 0.1, 0.1, 2020, "f", t)], RAW_DAILY)
    row = monthly.monthly_stats(raw).first()
    assert row.avg_temp_min == 0.10000000149011612
    assert row.min_temp == pytest.approx(0.1, abs=1e-7)


def test_pooled_climatology_counts_a_twice_registered_place_once(spark):
    from meteolake.operators import monthly
    from meteolake.operators.locations import with_canonical_location
    from meteolake.schemas import RAW_DAILY
    t = dt.datetime(2024, 1, 1)
    # Made-up place registered twice, with one year of rows under each id.
    locs = spark.createDataFrame([(1, "Elm Bay", 10.004, 20.0), (2, " elm  bay", 10.0, 20.001)],
                                 "location_id long, name string, lat double, lon double")
    raw = spark.createDataFrame([(1, 0, dt.date(2020, 1, 1), 1.0, 3.0, 0.0, 2020, "a", t),
                                 (2, 0, dt.date(2021, 1, 1), 3.0, 5.0, 2.0, 2021, "b", t)], RAW_DAILY)
    mapping = location_catalog_dedupe(locs)
    clim = monthly.climatology(monthly.monthly_stats(with_canonical_location(raw, mapping))).collect()
    assert [(r.location_id, r.month, r.avg_temp_min, r.avg_temp_max) for r in clim] == [(1, 1, 2.0, 4.0)]
