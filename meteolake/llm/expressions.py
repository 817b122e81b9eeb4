"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.session import new_workspace

#: Nullable fields, as in stored tables, so that joins need no cast and keep their partitioning.
KEY = "struct<doc_id:bigint,text_hash:bigint>"
WHITE_SPACE = r"[ \t-\r]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text: maximal runs without ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


def document_key() -> Column:
    """Tells documents apart by doc_id and text, where ids may be null or repeat."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"),
                    F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_hash")).cast(KEY).alias("key")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Each document as one struct `row` beside its `key`, so that no other column's name can clash."""
    return docs.select(F.struct("*").alias("row"), document_key())


def one_of_each(rows: DataFrame) -> DataFrame:
    """One row per key; needs no shuffle after a join on the key."""
    number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.withColumn("number", number).where("number = 1").drop("number")


def lines(docs: DataFrame, *others: Column) -> DataFrame:
    """The lines that hold a word: key, the other columns, place, hash and characters without blanks.

    Lines are hashed in lower case, with white space as single blanks.
    """
    text = F.regexp_replace(F.lower(F.coalesce(F.col("text"), F.lit(""))), r"[ \t\x0B-\r]{2,}|[\t\x0B-\r]", " ")
    return (docs.select(document_key(), *others, F.posexplode(F.split(text, "\n")).alias("place", "line"))
            .withColumn("line", F.trim("line")).where("line != ''")
            .withColumn("chars", F.char_length(F.replace("line", F.lit(" "), F.lit(""))))
            .withColumn("line", F.xxhash64("line")))


def without_lines(text: Column, places: Column) -> Column:
    """The text without the lines at the places given; null places leave it as it is."""
    rest = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(places, i))
    return F.when(places.isNull(), text).otherwise(F.array_join(rest, "\n"))


def stored(rows: DataFrame, name: str, rows_a_file: int = 0) -> DataFrame:
    """The rows written to the shared working folder and read back, for steps that need them more than once.

    A file is held in memory in part while it is written, and its rows are read many at a time.  So rows
    of several megabytes need a limit on how many share a file; 0 means none.
    """
    folder = new_workspace(rows.sparkSession, name)
    rows.write.option("maxRecordsPerFile", rows_a_file).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
