"""Reports over files and responses against plain-Python versions."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict

from meteolake import jobs
from meteolake.sources.tables import read_table
from tests.brute import classify_body, parse_files, yearly_pattern

LANDED = re.compile(r"^landing/loc=([0-9]+)/weather_([0-9]+)\.csv$")


def file_year(path):
    token = path.rsplit("/", 1)[-1].rsplit("_", 1)[-1].split(".", 1)[0]
    return int(token) if re.fullmatch(r"[0-9]+", token) and int(token) < 2**31 else None


def test_archive_vs_landed_diff(spark, medium_dir):
    responses = read_table(spark, medium_dir, "archive_responses").collect()
    best = {}
    for r in responses:
        if classify_body(r.http_status, r.body)[0] != "ok":
            continue
        key = (r.location_id, r.year)
        if key not in best or (r.fetched_at, r.response_id) > (best[key].fetched_at, best[key].response_id):
            best[key] = r
    archive = defaultdict(dict)
    for key, r in best.items():
        d = json.loads(r.body)["daily"]
        for i, t in enumerate(d["time"]):
            day = dt.date.fromisoformat(t)
            if day not in archive[key]:
                archive[key][day] = tuple(None if d[m][i] is None else float(d[m][i]) for m in
                                          ("temperature_2m_min", "temperature_2m_max", "precipitation_sum"))
    lines = read_table(spark, medium_dir, "landed_csv_lines").collect()
    rows, _ = parse_files([tuple(r) for r in lines])
    files = defaultdict(dict)
    for path, no, t, lo, hi, pr in sorted(rows, key=lambda x: (x[0], x[1])):
        m = LANDED.match(path)
        if m and t not in files[(int(m.group(1)), int(m.group(2)))]:
            files[(int(m.group(1)), int(m.group(2)))][t] = (lo, hi, pr)
    want = set()
    for key in set(archive) & {k for k, v in files.items() if v}:
        a, f = archive[key], files[key]
        for day in set(a) | set(f):
            if day not in f:
                want.add((*key, day, "archive_only"))
            elif day not in a:
                want.add((*key, day, "file_only"))
            elif a[day] != f[day]:
                want.add((*key, day, "different"))
    got = {tuple(r) for r in jobs.archive_vs_landed_diff(spark, medium_dir).collect()}
    assert got == want and want


def test_request_status_report(spark, medium_dir):
    responses = read_table(spark, medium_dir, "archive_responses").collect()
    by_request = defaultdict(list)
    for r in responses:
        by_request[r.request_id].append(r)
    paths = {r.file_path for r in read_table(spark, medium_dir, "landed_csv_lines").select("file_path").collect()}
    want = {}
    for q in read_table(spark, medium_dir, "fetch_requests").collect():
        rs = by_request.get(q.request_id, [])
        latest = max(rs, key=lambda r: (r.fetched_at, r.response_id)) if rs else None
        want[q.request_id] = (
            q.location_id, q.year, len(rs), latest.http_status if latest else None,
            bool(latest) and classify_body(latest.http_status, latest.body)[0] == "ok",
            f"landing/loc={q.location_id}/weather_{q.year}.csv" in paths,
        )
    got = {r.request_id: tuple(r)[1:] for r in jobs.request_status_report(spark, medium_dir).collect()}
    assert got == want


def test_load_reconciliation(spark, medium_dir):
    lines = [tuple(r) for r in read_table(spark, medium_dir, "landed_csv_lines").collect()]
    rows, verdicts = parse_files(lines)
    n_rows = Counter(r[0] for r in rows)
    files = {p for p in {x[0] for x in lines} if yearly_pattern(p) and file_year(p) is not None}
    stored = Counter(r.source_file for r in
                     read_table(spark, medium_dir, "daily_observations").select("source_file").collect())
    want = {}
    for path in files | set(stored):
        landed = path in files
        n_file = n_rows.get(path, 0) if landed and verdicts.get(path) is None else None
        n_stored = stored.get(path, 0)
        if not landed:
            status = "not_landed"
        elif verdicts.get(path) is not None:
            status = "rejected"
        elif n_stored == 0:
            status = "not_loaded"
        elif n_file == n_stored:
            status = "match"
        else:
            status = "mismatch"
        want[path] = (n_file, n_stored, status)
    got = {r.file_path: (r.n_file_rows, r.n_stored_rows, r.status)
           for r in jobs.load_reconciliation(spark, medium_dir).collect()}
    assert got == want
