"""How document filters overlap, for every order in which they could be applied.

Five filters are judged: too few words (A), few distinct words (B), many capitals (C), symbols (D) and
copies of another document (E).  The audit tells for each source how many documents a filter removes
at its place in an order, how many were already gone, and what good or toxic documents it costs.

Filters A and B read a sparse document-term matrix: its row sums are the documents' words, its
nonzero counts their distinct words.  Words are numbered by one dictionary for the whole table.  Each
task counts with numbers of its own first, so that only its distinct words are looked up.

A null text or source counts as empty.  Null ids come last, and a row never copies one with its own
id.  Rows that repeat count each time.  If several labels share an id, any of them can mark it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.expressions import KEY, document_key, stored
from meteolake.llm.pair_index_bpe import slices
from meteolake.llm.word_counts import count_words

FILTERS = "ABCDE"
#: A shard is one row of some megabytes, so few of them share a file.
SHARDS_A_FILE = 4
KEYS = f"keys array<{KEY}>"
COUNTED = f"shard long, {KEYS}, row_ends array<int>, columns array<int>, counts array<int>, words array<string>"
MATRIX = f"{KEYS}, row_ends array<int>, columns array<long>, counts array<int>"
ROWS = f"key {KEY}, n_words long, n_distinct long"


def count_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One shard per slice of documents; its columns are places in the shard's own list of words."""
    task = TaskContext.get().partitionId()
    for number, batch in enumerate(slices(batches, most=6_000_000)):
        found = count_words(batch["text"])
        numbers = [one_list(pa.array(x, pa.int32())) for x in (found.row_ends, found.columns, found.counts)]
        yield pa.RecordBatch.from_arrays([pa.array([(task << 32) + number]), one_list(batch["key"]), *numbers, one_list(found.words)],
                                         ["shard", "keys", "row_ends", "columns", "counts", "words"])


def one_list(values: pa.Array) -> pa.Array:
    """An array whose only item is the list of the values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct words of a task, whose rows arrive ordered by word; only a word's first row keeps it."""
    number, last = TaskContext.get().partitionId() << 32, None
    for batch in batches:
        if not len(batch):
            continue
        words = batch["word"]
        new = np.append(words[0].as_py() != last, pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False))
        numbers = number + np.cumsum(new)
        number, last = int(numbers[-1]), words[-1].as_py()
        named = pc.if_else(pa.array(new.astype(bool)), words, pa.scalar(None, words.type))
        yield pa.RecordBatch.from_arrays([batch["shard"], batch["place"], named, pa.array(numbers)], ["shard", "place", "word", "number"])


def number_columns(shards: pa.Table, words: pa.Table) -> pa.Table:
    """One shard with the dictionary's column numbers in place of its own."""
    numbers = np.empty(len(words), np.int64)
    numbers[words["place"].to_numpy()] = words["number"].to_numpy()
    columns = one_list(pa.array(numbers[shards["columns"][0].values.to_numpy()]))
    return pa.table([shards["keys"], shards["row_ends"], columns, shards["counts"]], ["keys", "row_ends", "columns", "counts"])


def document_terms(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sparse document-term matrix, and the dictionary (word, number) that its columns refer to.

    A row of the matrix is a shard in compressed sparse row form: its documents' keys, where each
    document's entries end, and the entries' columns and counts.
    """
    texts = docs.select(document_key(), F.coalesce("text", F.lit("")).alias("text"))
    shards = stored(texts.mapInArrow(count_shards, COUNTED), "word-counts", SHARDS_A_FILE)
    words = shards.select("shard", F.posexplode("words").alias("place", "word")).repartition("word").sortWithinPartitions("word")
    numbered = stored(words.mapInArrow(number_words, "shard long, place int, word string, number long"), "numbered-words")
    matrix = (shards.drop("words").groupBy("shard").cogroup(numbered.drop("word").groupBy("shard")).applyInArrow(number_columns, MATRIX))
    return matrix, numbered.where("word IS NOT NULL").select("word", "number")


def row_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum and number of nonzero columns of each row of the matrix."""
    for batch in batches:
        for i in range(len(batch)):
            ends, columns, counts = (batch[x][i].values.to_numpy() for x in ("row_ends", "columns", "counts"))
            before = np.append(0, np.cumsum(counts, dtype=np.int64))
            filled = np.append(0, np.cumsum((counts > 0) & (columns >= 0)))
            starts = np.append(0, ends[:-1])
            yield pa.RecordBatch.from_arrays([batch["keys"][i].values, pa.array(before[ends] - before[starts]), pa.array(filled[ends] - filled[starts])],
                                             ["key", "n_words", "n_distinct"])


def failed_filters(docs: DataFrame) -> DataFrame:
    """Each document's key and source, and the letters of the filters it fails."""
    text = F.coalesce("text", F.lit(""))
    matrix, _ = document_terms(docs)
    totals = matrix.mapInArrow(row_totals, ROWS).dropDuplicates(["key"])
    rank = F.struct(F.col("key.doc_id").isNull().alias("no_id"), "key")
    flags = docs.select(document_key(), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.sha2(text, 256).alias("digest"),
                       (100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text)).alias("C"), text.rlike("[#$%&*|]").alias("D"))
    rows = stored(flags, "text-flags")
    firsts = rows.groupBy("digest").agg(F.min(rank).alias("first")).select("first.key", F.lit(False).alias("E"))
    verdicts = {"A": F.col("n_words") < 200, "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"), "C": F.col("C"), "D": F.col("D"),
                "E": F.coalesce("E", F.lit(True))}
    letters = [F.when(verdicts[x], x).otherwise("") for x in FILTERS]
    return rows.join(totals, "key").join(firsts, "key", "left").select("key", "source", F.concat(*letters).alias("failed"))


def every_order(groups: DataFrame) -> DataFrame:
    """What each filter does at each place of each order, from counts per source and failed filters."""
    orders = F.array(*(F.lit("".join(x)) for x in permutations(FILTERS)))
    steps = (groups.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("letter", F.substring("filter_order", F.col("step"), F.lit(1))))
    earlier = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    there = F.char_length(F.call_function("translate", earlier, "failed", F.lit(""))) == F.col("step") - 1
    fails = F.contains("failed", "letter")

    def total(condition: Column, value: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")

    counts = steps.groupBy("source", "filter_order", "step", "letter").agg(
        total(there & ~fails).alias("kept"), total(there & fails).alias("removed"), total(~there & fails).alias("redundant"),
        total(F.col("failed") == F.col("letter")).alias("unique_fails"), total(there & fails, "good").alias("good_lost"),
        total(there & fails, "toxic").alias("toxic_lost"))
    overall = F.sum("removed").over(Window.partitionBy("source", "letter")).alias("shapley")
    return counts.select(F.col("source").alias("part"), "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                         "toxic_lost", overall)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source, order of the five filters, and step in it."""
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = failed_filters(docs).select(F.col("key.doc_id").alias("doc_id"), "source", "failed").join(marked, "doc_id", "left")
    return every_order(rows.groupBy("source", "failed").agg(
        F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit over all documents and labels."""
    return audit_filters(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
