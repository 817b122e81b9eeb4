"""Archive responses: classification, rows per day and latest answers."""

import datetime as dt

from meteolake.sources import archive
from tests.brute import classify_body


def responses_df(spark, items):
    rows = [(i + 1, 100 + i, 7, 2020, dt.datetime(2025, 1, 1, 0, 0, i), status, body)
            for i, (status, body) in enumerate(items)]
    return spark.createDataFrame(
        rows, "response_id long, request_id long, location_id long, year int, "
              "fetched_at timestamp, http_status int, body string")


# Made-up payloads covering each way a response can be unusable.
BODIES = [
    (200, '{"latitude":1.0,"daily":{"time":["2020-01-01","2020-01-02"],'
          '"temperature_2m_min":[-1.5,null],"temperature_2m_max":[3,4.25],"precipitation_sum":[0.0,1.2]}}'),
    (429, '{"error":true,"reason":"limit"}'),
    (200, None),
    (200, '{"daily":{"time":["2020-01-01"'),
    (200, '[1,2]'),
    (200, '{"latitude":1.0}'),
    (200, '{"daily":"x"}'),
    (200, '{"daily":{"time":["2020-01-01"],"temperature_2m_min":[1.0]}}'),
    (200, '{"daily":{"time":["2020-01-01","2020-01-02"],"temperature_2m_min":[1.0],'
          '"temperature_2m_max":[1.0,2.0],"precipitation_sum":[0.0,0.0]}}'),
    (200, '{"daily":{"time":["2020-01-01"],"temperature_2m_min":["1.0"],'
          '"temperature_2m_max":[1.0],"precipitation_sum":[0.0]}}'),
    (200, '{"daily":{"time":[null],"temperature_2m_min":[1.0],'
          '"temperature_2m_max":[1.0],"precipitation_sum":[0.0]}}'),
    (200, '{"daily":{"time":["2020-13-01"],"temperature_2m_min":[1.0],'
          '"temperature_2m_max":[1.0],"precipitation_sum":[0.0]}}'),
    (200, '{"daily":{"time":[],"temperature_2m_min":[],"temperature_2m_max":[],"precipitation_sum":[]}}'),
]


def test_status_of_each_kind_of_body(spark):
    got = [(r.status, r.n_days) for r in
           archive.parse_daily_json(responses_df(spark, BODIES)).orderBy("response_id").collect()]
    assert got == [
        ("ok", 2), ("http_error", None), ("no_body", None), ("invalid_json", None),
        ("invalid_json", None), ("no_daily", None), ("no_daily", None), ("no_daily", None),
        ("uneven_arrays", None), ("bad_value", None), ("bad_value", None), ("bad_value", None),
        ("ok", 0),
    ]
    assert got == [classify_body(s, b) for s, b in BODIES]


def test_rows_of_ok_payloads(spark):
    rows = archive.arrays_to_rows(responses_df(spark, BODIES[:1])).collect()
    assert [(r.day_index, r.time, r.temperature_2m_min, r.temperature_2m_max, r.precipitation_sum)
            for r in rows] == [
        (0, dt.date(2020, 1, 1), -1.5, 3.0, 0.0),
        (1, dt.date(2020, 1, 2), None, 4.25, 1.2),
    ]


def test_status_matches_plain_python_on_stored_responses(spark, medium_dir):
    df = spark.read.parquet(f"{medium_dir}/archive_responses.parquet")
    want = {r.response_id: classify_body(r.http_status, r.body) for r in df.collect()}
    got = {r.response_id: (r.status, r.n_days) for r in archive.parse_daily_json(df).collect()}
    assert got == want


def test_latest_response_ties_break_on_id(spark):
    t = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame(
        [(1, 10, 500, t), (2, 10, 200, t), (3, 11, 504, t), (4, 11, 200, t - dt.timedelta(days=1))],
        "response_id long, request_id long, http_status int, fetched_at timestamp")
    got = {r.request_id: (r.response_id, r.http_status, r.n_responses)
           for r in archive.latest_response_per_request(df).collect()}
    assert got == {10: (2, 200, 2), 11: (3, 504, 2)}


def test_long_payloads_are_classified(spark):
    # A made-up ten-year answer with one malformed date near the end.
    days = [dt.date(2010, 1, 1) + dt.timedelta(days=i) for i in range(3653)]
    times = [d.isoformat() for d in days]
    values = ",".join("1.5" for _ in days)

    def body(ts):
        return ('{"daily":{"time":[' + ",".join(f'"{t}"' for t in ts) + '],"temperature_2m_min":['
                + values + '],"temperature_2m_max":[' + values + '],"precipitation_sum":[' + values + ']}}')

    bad = times[:-2] + ["2019-12-3x", times[-1]]
    got = [(r.status, r.n_days) for r in archive.parse_daily_json(
        responses_df(spark, [(200, body(times)), (200, body(bad))])).orderBy("response_id").collect()]
    assert got == [("ok", 3653), ("bad_value", None)]
