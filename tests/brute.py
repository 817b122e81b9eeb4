"""Plain-Python versions of the parsers, for brute-force comparison."""

from __future__ import annotations

import datetime as dt
import json
import re

HEADER = ["time", "temperature_2m_min", "temperature_2m_max", "precipitation_sum"]
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def is_date(s: str) -> bool:
    if not ISO.match(s):
        return False
    try:
        dt.date.fromisoformat(s)
        return True
    except ValueError:
        return False


def yearly_pattern(path: str) -> bool:
    name = path.rsplit("/", 1)[-1]
    return name.startswith("weather_") and name.endswith(".csv")


def parse_files(lines: list[tuple[str, int, str]]):
    """(rows, verdicts) from (file_path, line_no, line) triples."""
    files: dict[str, list[tuple[int, str]]] = {}
    for path, no, text in lines:
        if not yearly_pattern(path):
            continue
        files.setdefault(path, [])
        if text.endswith("\r"):
            text = text[:-1]
        if text != "":
            files[path].append((no, text))
    rows, verdicts = [], {}
    for path, items in files.items():
        items.sort()
        if not items:
            continue
        names = items[0][1].split(",")
        if not all(h in names for h in HEADER):
            verdicts[path] = "missing_columns"
            continue
        pos = {h: names.index(h) for h in HEADER}
        out, reason = [], None
        for no, text in items[1:]:
            fields = text.split(",")
            if len(fields) != len(names):
                reason = reason or "field_count"
                continue
            t = fields[pos["time"]]
            ms = [fields[pos[h]] for h in HEADER[1:]]
            if (t and not is_date(t)) or any(m and not DECIMAL.match(m) for m in ms):
                reason = reason or "bad_value"
                continue
            out.append((path, no, dt.date.fromisoformat(t) if t else None,
                        *[float(m) if m else None for m in ms]))
        if reason is None:
            rows.extend(out)
        verdicts[path] = reason
    return rows, verdicts


def classify_body(http_status, body):
    if http_status != 200:
        return "http_error", None
    if body is None:
        return "no_body", None
    try:
        doc = json.loads(body)
    except ValueError:
        return "invalid_json", None
    if not isinstance(doc, dict):
        return "invalid_json", None
    daily = doc.get("daily")
    if not isinstance(daily, dict) or not all(isinstance(daily.get(h), list) for h in HEADER):
        return "no_daily", None
    sizes = {len(daily[h]) for h in HEADER}
    if len(sizes) != 1:
        return "uneven_arrays", None
    if not all(isinstance(t, str) and is_date(t) for t in daily["time"]):
        return "bad_value", None
    for h in HEADER[1:]:
        if not all(v is None or (isinstance(v, (int, float)) and not isinstance(v, bool)) for v in daily[h]):
            return "bad_value", None
    return "ok", len(daily["time"])
