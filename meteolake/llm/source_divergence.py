"""How the words of a language's sources diverge from each other and from the whole language.

A source's probability of a term is taken from its smoothed count.  A term's divergence between two
distributions p and q is (p - q)^2 / q, in billionths and rounded down.  Two lists result: for each
source every other source of the language by summed divergence, and its most overused terms.

Most terms are rare, so a source has few distinct pairs of (count in the source, count in the
language).  Terms are grouped into these cells, and each cell's divergence is computed once.  Cells of
equal value are merged and ranked by how many terms they hold; only those that reach the list are
expanded into terms.

Sources are compared within blocks of terms.  The work there grows with terms times sources squared,
as the comparison of all sources needs.  A null text, language or source counts as ''.  Rows that
repeat count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.expressions import stored
from meteolake.llm.pair_index_bpe import slices
from meteolake.llm.word_counts import count_words, translated

LEAST_DOCUMENTS = 3
LISTED_TERMS = 200
#: Probabilities are counted in this fraction.
UNIT = 1_000_000_000
#: Terms times sources in the block that one task compares.
BLOCK = 500_000
#: Letters in lower case; every other ASCII character separates terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
COUNTS = "lang string, source string, term string, count long, documents long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source, summed within slices of a task's documents."""
    for batch in slices(batches, most=24_000_000):
        found = count_words(translated(batch["text"], TERM_BYTES))
        places: dict[tuple[str, str], int] = {}
        group = np.array([places.setdefault(x, len(places)) for x in zip(batch["lang"].to_pylist(), batch["source"].to_pylist())])
        width = max(1, len(found.words))
        keys = np.repeat(group, np.diff(found.row_ends, prepend=0)) * width + found.columns
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        cells = keys[order][starts]
        counts = np.add.reduceat(found.counts[order], starts) if len(starts) else starts
        documents = np.diff(starts, append=len(order))
        own = pa.array(cells // width)
        columns = [*(pa.array(x, pa.string()).take(own) for x in zip(*places)), found.words.take(pa.array(cells % width)), pa.array(counts), pa.array(documents)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "documents"])


def share(count: Column, total: Column) -> Column:
    """The smoothed probability of a count, in units; decimals keep large products exact."""
    scaled = (F.lit(UNIT).cast("decimal(10,0)") * (count + 1).cast("decimal(18,0)")).cast("decimal(38,0)")
    return (1 + F.call_function("div", scaled, total.cast("decimal(38,0)"))).cast("long")


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def kept_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Count per language, source and term, with the term's count in the language; rare terms are left out."""
    counted = docs.select("lang", "source", "text").mapInArrow(count_terms, COUNTS)
    term = Window.partitionBy("lang", "term")
    return (counted.repartition("lang", "term").groupBy("lang", "source", "term")
            .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
            .withColumn("lang_count", F.sum("count").over(term)).withColumn("documents", F.sum("documents").over(term))
            .where(F.col("documents") >= least_documents).drop("documents"))


def totals(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Per language and source, even without terms: `total` and `lang_total`, which divide smoothed counts, and the language's `terms`."""
    kept = terms.groupBy("lang", "term").agg(F.sum("count").alias("count")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("count").alias("lang_count"))
    own = terms.groupBy("lang", "source").agg(F.sum("count").alias("count"))
    zero = lambda name: F.coalesce(name, F.lit(0))
    return (docs.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(kept, "lang", "left")
            .select("lang", "source", (zero("count") + zero("terms")).alias("total"), (zero("lang_count") + zero("terms")).alias("lang_total"),
                    zero("terms").alias("terms")))


def overused_terms(terms: DataFrame, groups: DataFrame, listed: int = LISTED_TERMS) -> DataFrame:
    """Each source's terms that are more frequent than in the language, the first `listed` of them."""
    group = ["lang", "source"]
    p, q = share(F.col("count"), F.col("total")), share(F.col("lang_count"), F.col("lang_total"))
    cells = (terms.groupBy(*group, "count", "lang_count").agg(F.count("*").alias("size")).join(groups, group)
             .select(*group, "count", "lang_count", "size", p.alias("p"), q.alias("q")).where("p > q")
             .withColumn("value", divergence(F.col("p"), F.col("q"))))
    by_value = Window.partitionBy(*group).orderBy(F.desc("value"))
    reached = (cells.groupBy(*group, "value").agg(F.sum("size").alias("size"))
               .withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= listed)
               .withColumn("before", F.sum("size").over(by_value.rowsBetween(Window.unboundedPreceding, -1)))
               .select(*group, "value", F.coalesce("before", F.lit(0)).alias("before")).where(F.col("before") < listed))
    chosen = cells.join(reached, [*group, "value"]).select(*group, "count", "lang_count", "value", "before")
    by_name = Window.partitionBy(*group, "value").orderBy("term")
    return (terms.join(chosen, [*group, "count", "lang_count"])
            .withColumn("place", F.row_number().over(by_name)).where(F.col("place") <= listed)
            .withColumn("rank", (F.col("before") + F.col("place")).cast("int")).where(F.col("rank") <= listed)
            .select(*group, F.col("term").alias("item"), "value", "rank"))


def compare_sources(key: tuple, sources: pa.Table, terms: pa.Table) -> pa.Table:
    """Divergence of each source from each other, summed over one block's terms."""
    names, absent = sources["source"].to_pylist(), sources["absent"].to_numpy()
    coded = terms["term"].combine_chunks().dictionary_encode()
    shares = np.tile(absent, (len(coded.dictionary), 1))
    shares[coded.indices.to_numpy(), pc.index_in(terms["source"], sources["source"].combine_chunks()).to_numpy()] = terms["p"].to_numpy()
    cells, sizes = np.unique(shares, axis=0, return_counts=True) if len(shares) else (shares, np.empty(0, np.int64))
    sums = np.zeros((len(names), len(names)), np.int64)
    step = max(1, 1_000_000 // len(names))
    for start in range(0, len(cells), step):
        part, weight = cells[start : start + step], sizes[start : start + step]
        for i in range(len(names)):
            sums[i] += weight @ ((part[:, i : i + 1] - part) ** 2 // part)
    own, other = np.nonzero(~np.eye(len(names), dtype=bool))
    pick = lambda at: pa.array([names[i] for i in at], pa.string())
    return pa.table({"lang": pa.array([key[0].as_py()] * len(own), pa.string()), "source": pick(own), "item": pick(other), "value": sums[own, other]})


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Every other source of the language for each source, the most different first."""
    blocks = groups.groupBy("lang").agg(F.greatest(F.lit(1), F.ceil(F.count("*") * F.max("terms") / BLOCK)).alias("blocks"))
    sources = (groups.join(blocks, "lang").select("lang", "source", share(F.lit(0), F.greatest("total", F.lit(1))).alias("absent"),
                                                  F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")))
    dealt = terms.join(groups, ["lang", "source"]).join(blocks, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", share(F.col("count"), F.col("total")).alias("p"))
    sums = (sources.groupBy("lang", "block").cogroup(dealt.groupBy("lang", "block"))
            .applyInArrow(compare_sources, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return sums.withColumn("rank", F.row_number().over(order))


def audit_sources(docs: DataFrame) -> DataFrame:
    """Both lists of every source: part 'pair' (other sources) and part 'term' (overused terms)."""
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    docs = docs.select(blank("lang"), blank("source"), blank("text"))
    terms = stored(kept_terms(docs), "term-counts")
    groups = stored(totals(docs, terms), "term-totals")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (source_distances(terms, groups).withColumn("part", F.lit("pair")).select(*columns)
            .union(overused_terms(terms, groups).withColumn("part", F.lit("term")).select(*columns)))


def diverging_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit over all documents."""
    return audit_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
