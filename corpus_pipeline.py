"""From raw documents to packed training sequences, in five stored steps.

Each step works on all that the step before it kept, and its result is written to the shared
working folder, so a lost executor costs at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.llm import exact_copies, path_join, quality_rules, suffix_dedup, vector_packing
from meteolake.llm.expressions import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return quality_rules.clean_documents(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that differ in white space at most."""
    return exact_copies.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that share 80% of their word sequences."""
    return path_join.drop_near_duplicates(docs, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that already stand earlier in the corpus."""
    return suffix_dedup.remove_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into training sequences."""
    return vector_packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_near_copy),
    ("passage dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps over the table of documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stored(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
