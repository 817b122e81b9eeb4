"""Quality rules with the frequency of lines across a host's documents.

Base rules look at one text: too few words, or mostly repeated word sequences.  The
second rule removes boilerplate: lines are hashed after normalising, the distinct
documents that hold each hash are counted per host, and lines in more than a fixed number of
them are removed, however large the host is.  A document that loses most of its text that way is rejected.

A frequent line stays in the first document (smallest doc_id) that holds it and passes the base
rules.  So of many copies or near copies, the one that comes first keeps its text and is left for
later steps to keep.

A null text has no words and fails the base rules.  A null source is a host of its own.
Rows that repeat both id and text get the same verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.expressions import bind, document_key, keyed_rows, lines, stored, without_lines, words

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Limits:
    """A line in more than `documents` of a host's documents is boilerplate; see the module's text for the rest."""

    documents: int = 20
    removed_share: float = 0.5
    least_words: int = 50
    repeated_percent: int = 50


def repeated_words(tokens: Column) -> Column:
    """How many words lie in three-word windows that the text holds at least twice."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.when(i == 0, 3).otherwise(F.least(F.lit(3), p - F.get(places, i - 1))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def repeats(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["h"] == x["h"], F.lit(False))
        return F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))

    def places(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.sort_array(F.transform(bind(ordered, repeats), lambda x: x["i"]))

    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
                           lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(bind(places(found), covered))

    return bind(bind(F.transform(tokens, lambda w: F.xxhash64(w)), windows), count)


def base_statistics(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Word, symbol and repetition counts of every text, with the base rules' verdict."""
    text = F.coalesce(F.col("text"), F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    counts = (docs.select(document_key(), text.alias("text"), words(text).alias("words"))
              .select("key", F.size("words").cast("long").alias("n_words"),
                      F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                      (F.char_length("text") - F.char_length(F.regexp_replace("text", f"[{SYMBOLS}]", ""))).cast("long").alias("n_symbols"),
                      bind(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                      repeated_words(F.col("words")).cast("long").alias("n_repeat_words")))
    failed = (F.col("n_words") < limits.least_words) | (
        100 * F.col("n_repeat_words") > limits.repeated_percent * F.col("n_words"))
    return counts.withColumn("base_failed", failed)


def frequent_lines(docs: DataFrame, passing: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Per passing document that loses frequent lines: their places and characters."""
    host = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host")
    found = stored(lines(docs, host), "lines")
    frequent = (found.groupBy("host", "line").agg(F.count_distinct("key").alias("documents"))
                .where(F.col("documents") > limits.documents).select("host", "line"))
    held = found.join(frequent, ["host", "line"]).join(passing, "key", "left_semi")
    rank = F.struct(F.col("key.doc_id").isNull().alias("no_id"), "key")
    first = held.groupBy("host", "line").agg(F.min(rank).alias("first"))
    return (held.join(first, ["host", "line"]).where(F.col("key") != F.col("first.key")).groupBy("key")
            .agg(F.collect_set(F.struct("place", "chars")).alias("found"))
            .select("key", F.col("found.place").alias("places"),
                    F.aggregate("found", F.lit(0).cast("long"), lambda n, x: n + x["chars"]).alias("removed_chars")))


def judge(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Key, counts and verdict of every document, and the places of the lines to remove."""
    counts = stored(base_statistics(docs, limits), "statistics")
    depleted = F.coalesce(F.col("removed_chars") > limits.removed_share * F.col("word_chars"), F.lit(False))
    return (counts.join(frequent_lines(docs, counts.where("not base_failed").select("key"), limits), "key", "left")
            .withColumn("kept", ~F.col("base_failed") & ~depleted).drop("removed_chars"))


def clean_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass, without boilerplate lines; other columns stay as they are.

    Rows that repeat both id and text stay as often as they came.
    """
    passed = judge(docs, limits).where("kept").select("key", "places").dropDuplicates(["key"])
    text = without_lines(F.col("row.text"), F.col("places"))
    return keyed_rows(docs).join(passed, "key").select(F.col("row").withField("text", text).alias("row")).select("row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document of the table."""
    return judge(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("key.doc_id", "*").drop("key", "places")
