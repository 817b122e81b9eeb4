"""Exact deduplication that a very large group of copies cannot slow down.

Two texts are copies when they are identical without white space ([\\x20\\x09-\\x0D]).
Copies are combined three times, each time by digest and full content: within each map
task, then per digest and salt, and last over the salts' winners.  So no task ever
receives a whole group.  The longest original text wins, then the smallest doc_id, then
the original text's hash.

A null text counts as empty, and all empty texts are copies of each other.  A null doc_id
comes after all others.  Of rows that repeat both id and text, one is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.expressions import document_key, keyed_rows, one_of_each

SALTS = 64


def without_white_space(text: Column) -> Column:
    for x in (" ", "\t", "\n", "\x0b", "\x0c", "\r"):
        text = F.replace(text, F.lit(x), F.lit(""))
    return text


def contents(docs: DataFrame) -> DataFrame:
    """Each document's key, content without white space, digests of it, and rank among copies."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select(document_key(), F.char_length(text).alias("chars"), without_white_space(text).alias("content"))
            .select("key", "content", F.sha2("content", 256).alias("digest"), F.xxhash64("content").alias("check"),
                    F.struct((-F.col("chars")).alias("shorter"), F.col("key.doc_id").isNull().alias("no_id"),
                             F.col("key")).alias("rank")))


def winners(rows: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct content: its digests, the rank of the row that stays, and the group's size."""
    salt = F.pmod(F.xxhash64("rank"), F.lit(salts)).alias("salt")
    salted = (rows.groupBy("digest", "check", salt, "content")
              .agg(F.min("rank").alias("best"), F.count("*").alias("size")))
    return (salted.groupBy("digest", "check", "content")
            .agg(F.min("best").alias("best"), F.sum("size").alias("group_size"))
            .select("digest", "check", "best", "group_size"))


def mark_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Every document with the id of the row that stays for it; dropped ones too."""
    rows = contents(docs)
    repeat = F.row_number().over(Window.partitionBy("key").orderBy("rank"))
    members = rows.select("key", "rank", "digest", "check").withColumn("repeat", repeat)
    return (members.join(winners(rows, salts), ["digest", "check"])
            .select("key.doc_id", F.col("best.key.doc_id").alias("keep_id"), "group_size",
                    ((F.col("rank") == F.col("best")) & (F.col("repeat") == 1)).alias("kept"),
                    F.col("digest").alias("text_sha256"), "key"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns and original texts."""
    best = winners(contents(docs)).select(F.col("best.key").alias("key"))
    return one_of_each(keyed_rows(docs).join(best, "key", "left_semi")).select("row.*")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are copies of which, over the whole table."""
    return mark_copies(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("key")
