"""Ingestion as files and responses arrive.

Landed files: each micro-batch of complete files runs the incremental load,
whose whole-year skip makes a replayed batch add nothing, and whose per-file
atomic write means a stop never leaves part of a file.

Archive responses: each micro-batch quarantines responses that are not ok
and records, per location-year, its best ok answer (greatest fetched_at,
then response_id); the current rows are those of the best answer recorded
so far, so a later answer replaces every row of an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteolake.plans.loading import incremental_load
from meteolake.schemas import SOURCE_MEASURES
from meteolake.sources import archive
from meteolake.streaming.versions import append_part

ANSWER_KEY = ("location_id", "year")


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_csv_ingest(lines_stream: DataFrame, raw_table: str, report_root: str, checkpoint: str,
                     available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Load landed files into ``raw_table`` as they arrive; each batch's
    decisions (loaded, skipped, rejected) are written below ``report_root``."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        report = f"{report_root}/batch={int(batch_id)}/attempt={uuid.uuid4().hex[:12]}"
        batch = batch.persist()
        try:
            incremental_load(spark, batch, raw_table, report)
        finally:
            batch.unpersist()

    writer = (lines_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(load_batch))
    return _trigger(writer, available_now, processing_time).start()


def start_archive_ingest(responses_stream: DataFrame, answers_path: str, quarantine_path: str,
                         checkpoint: str, available_now: bool = False,
                         processing_time: str | None = None) -> StreamingQuery:
    """Record the best ok answer per location-year and quarantine the rest."""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        classified = archive.classify_responses(batch).persist()
        try:
            bad = classified.where(F.col("status") != "ok").drop("_items")
            append_part(bad, batch_id, quarantine_path)
            append_part(archive.best_ok_answers(classified, ANSWER_KEY), batch_id, answers_path)
        finally:
            classified.unpersist()

    writer = (responses_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(ingest_batch))
    return _trigger(writer, available_now, processing_time).start()


def read_kept_rows(spark: SparkSession, answers_path: str) -> DataFrame:
    """Rows of the best answer recorded for each location-year."""
    versions = spark.read.option("basePath", answers_path).parquet(answers_path)
    order = F.struct("fetched_at", "response_id")
    best = versions.groupBy(*ANSWER_KEY).agg(
        F.max_by(F.struct("response_id", "items"), order).alias("_b"))
    kept = best.select(*ANSWER_KEY, "_b.response_id", "_b.items")
    return archive.explode_items(kept, ANSWER_KEY).select(
        *ANSWER_KEY, "response_id", "time", *SOURCE_MEASURES)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Responses set aside as not ok, each once (a replayed micro-batch
    writes its rows again under a new attempt)."""
    versions = spark.read.option("basePath", quarantine_path).parquet(quarantine_path)
    return versions.drop("batch", "attempt").dropDuplicates(["response_id"])
