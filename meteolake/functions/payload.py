"""Expressions over archive response bodies (JSON text).

Two parsers, both JVM-side.  The typed parse (``from_json`` into the daily
arrays, strict JSON, corrupt records kept aside) settles almost every body
and yields the day arrays directly.  Bodies it cannot take (invalid JSON,
members of the wrong type, quoted numbers, ...) are parsed again into
VARIANT, whose value types tell exactly what is wrong.  No Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake.schemas import SOURCE_MEASURES

DAILY_MEMBERS = ("time",) + SOURCE_MEASURES
# Variant schema of an array whose items are all numbers or null.
NUMERIC_ARRAY = r"^ARRAY<(VOID|TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))>$"
# One ISO date of a comma-joined list, with its separator.  Removing every
# match must leave nothing (a repeated group in one pattern would recurse
# once per item in Java's regex engine and overflow on long arrays).
ISO_DATE_ITEM = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(,|$)"
DAILY_ARRAYS = "struct<" + ", ".join(f"{m}: array<variant>" for m in DAILY_MEMBERS) + ">"
# The body stands in an array of its own, so that anything after its first
# object makes the whole text invalid or the array longer.
TYPED_BODY = (
    "body array<struct<daily: struct<time: array<string>, "
    + ", ".join(f"{m}: array<double>" for m in SOURCE_MEASURES)
    + ">>>, _corrupt string"
)
# Strict JSON: no NaN/Infinity tokens, no single-quoted strings.
TYPED_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def typed_body(body: str | Column = "body") -> Column:
    """``body``, an array of the one object with its ``daily`` arrays (time as
    text, measures as double), plus ``_corrupt``, which holds the text when it
    does not fit."""
    return F.from_json(_in_array(body), TYPED_BODY, TYPED_OPTIONS)


def _in_array(body: str | Column) -> Column:
    b = F.col(body) if isinstance(body, str) else body
    return F.concat(F.lit('{"body":['), b, F.lit("]}"))


def _daily(j: Column) -> Column:
    return F.get(j.getField("body"), F.lit(0)).getField("daily")


def looks_like_object(body: str | Column = "body") -> Column:
    b = F.col(body) if isinstance(body, str) else body
    b = F.btrim(b, F.lit(" \t\r\n"))
    return b.startswith("{") & b.endswith("}")


def _iso_dates_ok(texts: Column, dates: Column, n: Column) -> Column:
    return (
        (F.regexp_replace(F.array_join(texts, ",", "?"), ISO_DATE_ITEM, "") == "")
        & (F.size(F.array_compact(dates)) == n)
    )


def typed_status(j: str | Column) -> Column:
    """Status from a typed parse that did not fail: no_daily,
    uneven_arrays, bad_value (a time item is not an ISO date) or ok."""
    j = F.col(j) if isinstance(j, str) else j
    d = _daily(j)
    members = [d.getField(m) for m in DAILY_MEMBERS]
    has_daily = d.isNotNull()
    for m in members:
        has_daily = has_daily & m.isNotNull()
    even = F.lit(True)
    for m in members[1:]:
        even = even & (F.size(m) == F.size(members[0]))
    time_ok = _iso_dates_ok(members[0], members[0].try_cast("array<date>"), F.size(members[0]))
    return (
        F.when(~has_daily, "no_daily")
        .when(~even, "uneven_arrays")
        .when(~F.coalesce(time_ok, F.lit(False)), "bad_value")
        .otherwise("ok")
    )


def parsed_body(body: str | Column = "body") -> Column:
    """The body as a VARIANT; null unless it is one complete JSON object
    (text from ``{`` to ``}`` that parses)."""
    b = F.col(body) if isinstance(body, str) else body
    v = F.try_parse_json(_in_array(b))
    alone = F.try_variant_get(v, "$.body[1]", "variant").isNull()
    return F.when(looks_like_object(b) & alone, F.try_variant_get(v, "$.body[0]", "variant"))


def daily_arrays(v: str | Column) -> Column:
    """The four daily members as arrays of variants; a member that is
    missing or not an array is null, and so is the whole struct when
    ``daily`` is not an object."""
    v = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(v, "$.daily", DAILY_ARRAYS)


def payload_status(http_status: str | Column, body: str | Column, v: str | Column,
                   arrays: str | Column) -> Column:
    """The first problem of a response: http_error, no_body, invalid_json,
    no_daily, uneven_arrays, bad_value; else ok.  ``v`` is the parsed body
    and ``arrays`` its :func:`daily_arrays`.

    Item checks avoid per-item lambdas: a measure array's variant schema
    names one numeric type (or VOID) exactly when every item is a number or
    null, and the time items are checked as one joined text plus a date cast.
    """
    hs = F.col(http_status) if isinstance(http_status, str) else http_status
    b = F.col(body) if isinstance(body, str) else body
    v = F.col(v) if isinstance(v, str) else v
    a = F.col(arrays) if isinstance(arrays, str) else arrays
    members = [a.getField(m) for m in DAILY_MEMBERS]
    has_daily = a.isNotNull()
    for m in members:
        has_daily = has_daily & m.isNotNull()
    even = F.lit(True)
    for m in members[1:]:
        even = even & (F.size(m) == F.size(members[0]))

    times = F.try_variant_get(v, "$.daily.time", "array<string>")
    dates = F.try_variant_get(v, "$.daily.time", "array<date>")
    time_kind = F.schema_of_variant(F.variant_get(v, "$.daily.time", "variant"))
    time_ok = (
        ((time_kind == "ARRAY<STRING>") | (F.size(members[0]) == 0))
        & _iso_dates_ok(times, dates, F.size(members[0]))
    )
    values_ok = time_ok
    for m in SOURCE_MEASURES:
        kind = F.schema_of_variant(F.variant_get(v, f"$.daily.{m}", "variant"))
        values_ok = values_ok & kind.rlike(NUMERIC_ARRAY)
    return (
        F.when(hs != 200, "http_error")
        .when(b.isNull(), "no_body")
        .when(v.isNull(), "invalid_json")
        .when(~has_daily, "no_daily")
        .when(~even, "uneven_arrays")
        .when(~F.coalesce(values_ok, F.lit(False)), "bad_value")
        .otherwise("ok")
    )


def typed_day_items(j: str | Column) -> Column:
    """The typed daily arrays zipped into one array of structs."""
    j = F.col(j) if isinstance(j, str) else j
    d = _daily(j)
    return F.arrays_zip(*[d.getField(m).alias(m) for m in DAILY_MEMBERS])


def day_items(v: str | Column) -> Column:
    """The daily arrays of an ok payload zipped into one array of structs
    (time as ISO text, three measures as double), each array extracted once."""
    v = F.col(v) if isinstance(v, str) else v
    return F.arrays_zip(
        F.try_variant_get(v, "$.daily.time", "array<string>").alias("time"),
        *[F.try_variant_get(v, f"$.daily.{m}", "array<double>").alias(m) for m in SOURCE_MEASURES],
    )


def day_columns(day: str = "_d") -> list[Column]:
    """Columns of one exploded day item: time as DATE and the measures."""
    return [F.to_date(F.col(f"{day}.time")).alias("time"),
            *[F.col(f"{day}.{m}").alias(m) for m in SOURCE_MEASURES]]
