"""Archive responses: classification, daily rows, and the latest answer.

Every body is parsed where it is stored (no shuffle of bodies); only small
per-response facts, or the parsed day arrays of the winning answer, cross a
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.functions.names import request_url
from meteolake.functions.payload import (
    daily_arrays,
    day_columns,
    day_items,
    looks_like_object,
    parsed_body,
    payload_status,
    typed_body,
    typed_day_items,
    typed_status,
)


def classify_responses(responses: DataFrame) -> DataFrame:
    """The responses with ``status`` (http_error, no_body, invalid_json,
    no_daily, uneven_arrays, bad_value or ok), ``n_days`` and, for ok
    payloads, ``_items``: the zipped day arrays.

    The typed parse decides every body it can read; only the bodies it
    rejects are parsed again as VARIANT to name the problem.
    """
    j = responses.withColumn("_j", F.when(
        (F.col("http_status") == 200) & looks_like_object("body"), typed_body("body")))
    needs_variant = (F.col("http_status") == 200) & F.col("body").isNotNull() & (
        F.col("_j").isNull() | F.col("_j._corrupt").isNotNull() | (F.size("_j.body") != 1))
    v = j.withColumn("_v", F.when(needs_variant, parsed_body("body")))
    a = v.withColumn("_a", daily_arrays("_v"))
    status = (
        F.when(F.col("http_status") != 200, "http_error")
        .when(F.col("body").isNull(), "no_body")
        .when(~needs_variant, typed_status("_j"))
        .otherwise(payload_status("http_status", "body", "_v", "_a"))
    )
    items = (
        F.when(~needs_variant, typed_day_items("_j"))
        .otherwise(day_items("_v"))
    )
    with_items = a.withColumn("status", status).select(
        *responses.columns, "status", F.when(F.col("status") == "ok", items).alias("_items"))
    return with_items.select(
        *responses.columns, "status",
        F.when(F.col("_items").isNotNull(), F.size("_items")).cast("int").alias("n_days"), "_items")


def parse_daily_json(responses: DataFrame) -> DataFrame:
    """One row per response: response_id, status and n_days."""
    return classify_responses(responses).select("response_id", "status", "n_days")


def arrays_to_rows(responses: DataFrame) -> DataFrame:
    """One row per array position of every ok response."""
    # Non-ok responses carry no items, and the explode is an outer one: a
    # filter on status, or the filter Spark infers from a plain explode,
    # would be pushed below the classification and compute it twice.
    exploded = classify_responses(responses).select(
        "response_id", "request_id", "location_id", "year",
        F.posexplode_outer("_items").alias("day_index", "_d"),
    )
    return exploded.where(F.col("_d").isNotNull()).select(
        "response_id", F.col("day_index").cast("int"), "request_id", "location_id", "year",
        *day_columns("_d"))


def _newest():
    """Ordering of responses: later fetch first, then the greater id."""
    return F.struct(F.col("fetched_at"), F.col("response_id"))


def latest_response_per_request(responses: DataFrame) -> DataFrame:
    """Per answered request: its latest response (greatest fetched_at, then
    response_id) and how many responses it got."""
    facts = responses.select("request_id", "response_id", "http_status", "fetched_at")
    best = F.max_by(F.struct("response_id", "http_status", "fetched_at"), _newest()).alias("_b")
    return facts.groupBy("request_id").agg(best, F.count(F.lit(1)).alias("n_responses")).select(
        "request_id", "_b.response_id", "_b.http_status", "_b.fetched_at", "n_responses"
    )


def best_ok_answers(classified: DataFrame, keys=("location_id", "year")) -> DataFrame:
    """Per key, among classified responses, the ok one with the greatest
    fetched_at (then response_id), with its day items.

    The winner is chosen by a partially aggregated ``max_by`` that carries the
    parsed arrays, so at most one candidate per key leaves each map task.
    """
    # max_by skips rows whose ordering is null: only ok responses compete
    # (filtering on status instead would copy the whole classification into
    # the pushed-down filter).
    newest_ok = F.when(F.col("status") == "ok", _newest())
    best = F.max_by(F.struct("response_id", "request_id", "fetched_at", F.col("_items").alias("items")),
                    newest_ok)
    return (
        classified.groupBy(*keys).agg(best.alias("_b"))
        .where(F.col("_b").isNotNull())
        .select(*keys, "_b.response_id", "_b.request_id", "_b.fetched_at", "_b.items")
    )


def latest_ok_answers(responses: DataFrame, keys=("location_id", "year")) -> DataFrame:
    """Per key, the latest ok response with its parsed day items."""
    return best_ok_answers(classify_responses(responses), keys)


def latest_answers(responses: DataFrame, keys=("location_id", "year")) -> DataFrame:
    """Per key, the latest response whatever its status, with its status and
    (for ok payloads) its day items."""
    c = classify_responses(responses)
    best = F.max_by(F.struct("response_id", "status", F.col("_items").alias("items")), _newest())
    return c.groupBy(*keys).agg(best.alias("_b")).select(*keys, "_b.response_id", "_b.status", "_b.items")


def explode_items(answers: DataFrame, keys=("location_id", "year")) -> DataFrame:
    """One row per day item of each answer, with its 0-based ``day_index``."""
    return answers.select(
        *keys, "response_id", F.posexplode("items").alias("day_index", "_d")
    ).select(*keys, "response_id", F.col("day_index").cast("int"), *day_columns("_d"))


# --- Fetching ---------------------------------------------------------------

FETCHED = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def http_transport(timeout_s: float = 60.0) -> Callable:
    """A transport for :func:`archive_fetch` that sends a GET per request
    from the executors (Arrow batches in, Arrow batches out)."""

    def fetch(batches):
        import urllib.error
        import urllib.request

        import pandas as pd

        for pdf in batches:
            statuses, bodies = [], []
            for url in pdf["url"]:
                try:
                    with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                        statuses.append(resp.status)
                        bodies.append(resp.read().decode("utf-8"))
                except urllib.error.HTTPError as err:
                    statuses.append(err.code)
                    bodies.append(err.read().decode("utf-8", "replace"))
                except OSError:
                    statuses.append(None)
                    bodies.append(None)
            yield pd.DataFrame({"request_id": pdf["request_id"], "url": pdf["url"],
                                "http_status": statuses, "body": bodies})

    return lambda requests: requests.mapInPandas(fetch, FETCHED)


def recorded_transport(responses: DataFrame) -> Callable:
    """A transport that answers each request with the latest response the
    archive gave it (from a table of recorded responses); a request without
    one gets no status and no body."""

    def fetch(requests: DataFrame) -> DataFrame:
        latest = responses.groupBy("request_id").agg(
            F.max_by(F.struct("http_status", "body"), _newest()).alias("_b")
        )
        return requests.join(latest, "request_id", "left").select(
            "request_id", "url", F.col("_b.http_status").alias("http_status"),
            F.col("_b.body").alias("body"),
        )

    return fetch


def archive_fetch(requests: DataFrame, base: str, transport: Callable,
                  fail_on_error: bool = True, parallelism: int | None = None) -> DataFrame:
    """Send each request (location_id, year, lat, lon) to the archive and keep
    the raw response.

    The job fails on the first error, as a scheduler task would.  Without
    ``fail_on_error``, ``error`` names what went wrong instead (``http_<status>``
    or ``no_response``).  ``parallelism`` bounds concurrent connections; by
    default the requests are spread over all of the session's cores.
    """
    reqs = requests.select("request_id", "location_id", "year",
                           request_url(base, "lat", "lon", "year").alias("url"))
    reqs = reqs.repartition(parallelism or requests.sparkSession.sparkContext.defaultParallelism)
    got = transport(reqs.select("request_id", "url"))
    out = reqs.join(got.drop("url"), "request_id", "left")
    error = (F.when(F.col("http_status").isNull(), "no_response")
             .when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string"))))
    out = out.withColumn("error", error)
    if fail_on_error:
        out = out.withColumn(
            "error",
            F.when(F.col("error").isNotNull(),
                   F.raise_error(F.concat(F.lit("archive request failed: "), F.col("url"),
                                          F.lit(" "), F.col("error")))).otherwise(F.col("error")),
        )
    return out.select("request_id", "location_id", "year", "url", "http_status", "body", "error")
