"""Removal of boilerplate lines that many sites share.

Each line's sites are counted with HyperLogLog sketches, which map tasks build and the
shuffle merges, so a line on every page costs one small sketch per task.  Only lines whose
estimate lies near the limit get an exact distinct count.  A line on at least the limit's
number of sites stays where it first appears (smallest doc_id, then place) and is removed
everywhere else, so no content is lost altogether.

A null text has no lines.  A null source counts as one site.  Null ids come last.  Rows
that repeat both id and text are treated alike.  Texts keep their other lines unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.expressions import keyed_rows, lines, stored, without_lines

LEAST_SITES = 10
#: Estimates within this share of the limit are counted exactly; six standard errors of a 2^12 sketch.
NEAR = 0.1
SKETCH_BITS = 12


def boilerplate(found: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """Lines on at least `least_sites` sites, each with the place where it stays."""
    first = F.min(F.struct(F.col("key.doc_id").isNull().alias("no_id"), "key", "place")).alias("first")
    spread = (found.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"), first)
              .select("line", "first", F.hll_sketch_estimate("sketch").alias("sites"))
              .where(F.col("sites") >= (1 - NEAR) * least_sites - 1))
    near = spread.where(F.col("sites") <= (1 + NEAR) * least_sites + 1)
    exact = (found.join(near.select("line"), "line", "left_semi").groupBy("line")
             .agg(F.count_distinct("site").alias("counted")))
    return (spread.join(exact, "line", "left").where(F.coalesce("counted", "sites") >= least_sites)
            .select("line", "first"))


def removed_lines(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """Per document that loses lines: its key and their places."""
    found = stored(lines(docs, F.coalesce(F.col("source").cast("string"), F.lit("")).alias("site")).drop("chars"), "lines")
    stays = (F.col("key") == F.col("first.key")) & (F.col("place") == F.col("first.place"))
    return (found.join(boilerplate(found, least_sites), "line").where(~stays)
            .groupBy("key").agg(F.collect_set("place").alias("places")))


def without_boilerplate(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """Every document's text without the removed lines, and how many were removed."""
    return (keyed_rows(docs).join(removed_lines(docs, least_sites), "key", "left")
            .select("key.doc_id", F.coalesce(F.size("places"), F.lit(0)).alias("n_removed"),
                    without_lines(F.col("row.text"), F.col("places")).alias("text")))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that at least ten sites share."""
    return without_boilerplate(spark.read.parquet(f"{sf_dir}/documents.parquet"))
