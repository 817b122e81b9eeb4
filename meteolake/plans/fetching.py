"""Asking the archive again and again until every location-year has a usable answer.

Each run asks once for every location-year that has none, and stores what it received as one table.  A
run counts once its table is complete.  So a job that was stopped goes on from the stored answers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.schemas import ARCHIVE_RESPONSES
from meteolake.sinks.files import Folder
from meteolake.sources import archive

KEYS = ["location_id", "year"]
ANSWER = [f.name for f in ARCHIVE_RESPONSES.fields]


def stored_answers(requests: DataFrame, store: str) -> DataFrame:
    """All answers of complete runs: the responses as received, their ``status`` and the ``run`` that got them."""
    spark, folder = requests.sparkSession, Folder(requests.sparkSession, store)
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in ARCHIVE_RESPONSES.fields)}, status string, run int"
    found = folder.files.listStatus(folder.path(store)) if folder.files.exists(folder.path(store)) else []
    runs = [x.getPath().toString() for x in found if folder.files.exists(folder.path(f"{x.getPath()}/_SUCCESS"))]
    return spark.read.schema(schema).parquet(*runs) if runs else spark.createDataFrame([], schema)


def progress(requests: DataFrame, store: str) -> DataFrame:
    """Per requested location-year: answers received, the last one's status, and the usable response."""
    last = F.max_by("status", "run").alias("status")
    usable = F.max(F.when(F.col("status") == "ok", F.col("response_id"))).alias("response_id")
    facts = stored_answers(requests, store).groupBy(*KEYS).agg(F.count("*").alias("n_answers"), last, usable)
    return requests.select(*KEYS).distinct().join(facts, KEYS, "left").select(
        *KEYS, F.coalesce("n_answers", F.lit(0)).cast("long").alias("n_answers"), F.coalesce("status", F.lit("no_response")).alias("status"),
        "response_id")


def fetch_until_answered(requests: DataFrame, ask: Callable[[DataFrame], DataFrame], store: str) -> DataFrame:
    """Run until each requested location-year has a usable answer or the archive gives no more answers.

    ``ask`` takes location_id, year and n_answers (those received so far) and returns a response for each
    that is answered.  Answers are kept below ``store``; starting again with the same folder goes on there.
    """
    while True:
        state = progress(requests, store)
        run = 1 + (stored_answers(requests, store).agg(F.max("run")).first()[0] or 0)
        missing = state.where("status != 'ok'").select(*KEYS, "n_answers")
        place = f"{store}/run-{run}-{uuid.uuid4().hex}"
        answers = archive.classify_responses(ask(missing).select(*ANSWER)).select(*ANSWER, "status", F.lit(run).alias("run"))
        answers.write.parquet(place)
        if requests.sparkSession.read.parquet(place).isEmpty():
            return state


def recorded_answers(requests: DataFrame, responses: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """An archive that gives each location-year its recorded responses one after the other, the earliest first.

    Only the responses' ids are put in order; a body is read when its turn comes.
    """
    turn = F.row_number().over(Window.partitionBy(*KEYS).orderBy("fetched_at", "response_id")) - 1
    order = (responses.select("request_id", "response_id", "fetched_at").join(requests.select("request_id", *KEYS), "request_id")
             .select("response_id", *KEYS, turn.cast("long").alias("n_answers")))

    def ask(missing: DataFrame) -> DataFrame:
        due = missing.join(order, [*KEYS, "n_answers"]).select("response_id", *KEYS)
        return responses.drop(*KEYS).join(due, "response_id")

    return ask
