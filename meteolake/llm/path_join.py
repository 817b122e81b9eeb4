"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its five-word sequences (shingles).  In each of several independent
trees, documents branch by a minwise token of their set: those with the same token meet in a
node.  Members of a small node are compared with each other.

Large nodes mostly hold one group of many near copies.  So each member is first compared with a block
of others and with a few members that all blocks share, and groups are formed.  Members of one group
need not meet again.  The rest of a node, if small, is compared with everything in it.  Otherwise the
node branches by the token of every later tree; what is still large then is dealt out in blocks, and
every pair of blocks is compared.  So any two documents of different groups whose tokens agree in two
trees meet, however large the node is.  They are compared on their full sets, in the first node that
holds both, so every reported link is exact.  Two documents that share 85% of their shingles miss each
other about three times in 10^7, at 80% about four times in 10^6.

Documents with equal sets are compared once.  A node passes on only as many links as hold its
groups together.

Words are runs without ASCII white space, with A-Z in lower case.  With fewer than five words
the whole sequence is the only shingle.  Null and empty texts have no shingles and no links.
Null ids come last.  Rows that repeat both id and text get the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.components import connected
from meteolake.llm.expressions import document_key, keyed_rows, one_of_each, stored
from meteolake.llm.pair_index_bpe import slices

WORDS, TREES = 5, 10
#: Documents of a node that one task compares.
SMALL = 1500
#: Members of a large node that all of its members are compared with.
SHARED = 16
#: What is known of a set where it meets others.
PLACE = ("shingle_set", "group", "tokens", "tree", "branch", "node")
SIGNED = "key struct<doc_id:long,text_hash:long>, n_shingles long, shingle_set binary, tokens array<long>"
BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
TREE_FACTORS = np.random.default_rng(21).integers(0, 2**63, TREES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xE7037ED1A0B428DB)
    return x ^ (x >> np.uint64(29))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64, n of them at least."""
    if len(_powers.get("up", ())) < n:
        _powers["up"] = np.cumprod(np.full(n, np.uint64(BASE)))
        _powers["down"] = np.cumprod(np.full(n, np.uint64(pow(BASE, -1, 2**64))))
    return _powers["up"], _powers["down"]


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts in one array, repeats included, and each text's count."""
    words = [text.encode().lower().split() for text in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    counts = np.where(lengths > 0, np.maximum(lengths - WORDS + 1, 1), 0)
    data = np.frombuffer(b" ".join([w for own in words for w in own]), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64), counts
    up, down = powers(len(data))
    sums = np.append(np.uint64(0), np.cumsum(LETTERS[data] * up[: len(data)]))
    spaces = np.flatnonzero(data == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(data))
    first = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(np.cumsum(lengths) - lengths, counts)
    last = first + np.repeat(np.minimum(lengths, WORDS) - 1, counts)
    return mix((sums[ends[last]] - sums[starts[first]]) * down[starts[first]]), counts


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    found, counts = shingles(texts)
    return [np.unique(x) for x in np.split(found, np.cumsum(counts)[:-1])]


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and digest of each document's set, and its minwise token in every tree."""
    for batch in slices(batches, most=4_000_000):
        found, counts = shingles(batch["text"].to_pylist())
        tokens = np.zeros((len(counts), TREES), np.uint64)
        filled = np.flatnonzero(counts)
        starts = (np.cumsum(counts) - counts)[filled]
        for tree, factor in enumerate(TREE_FACTORS if len(filled) else ()):
            tokens[filled, tree] = np.minimum.reduceat(mix(found * factor), starts)
        sets = [np.unique(x) for x in np.split(found, np.cumsum(counts)[:-1])]
        columns = [batch["key"], pa.array([len(x) for x in sets], pa.int64()),
                   pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets], pa.binary()),
                   pa.array(list(tokens.view(np.int64)), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["key", "n_shingles", "shingle_set", "tokens"])


class Groups:
    """Which members of a node are already linked, directly or through others."""

    def __init__(self, n: int) -> None:
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, x: int, y: int) -> bool:
        x, y = self.find(x), self.find(y)
        self.parent[max(x, y)] = min(x, y)
        return x != y


def similar_pairs(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Every pair of sets that reaches the similarity, from the counts of all shared shingles."""
    sizes = np.array([len(x) for x in sets])
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    again = values[1:] == values[:-1]
    shared = np.append(again, False) | np.append(False, again)
    column = np.cumsum(np.append(True, ~again))[shared]
    owners, common = owners[shared], np.zeros((len(sets), len(sets)), np.float32)
    column = np.cumsum(np.append(True, column[1:] != column[:-1]))[: len(column)] - 1
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 1024):
        a, b = np.searchsorted(column, [start, start + 1024])
        present = np.zeros((len(sets), 1024), np.float32)
        present[owners[a:b], column[a:b] - start] = 1
        common += present @ present.T
    for x in range(len(sets) - 1):
        inter = common[x, x + 1 :].astype(np.int64)
        yield from ((x, x + 1 + int(y)) for y in np.flatnonzero(100 * inter >= percent * (sizes[x] + sizes[x + 1 :] - inter)))


def link_node(names: list[bytes], sets: list[np.ndarray], percent: int) -> Iterator[tuple[bytes, bytes]]:
    """Enough exact links to hold each group of similar documents in the node together."""
    groups = Groups(len(sets))
    if len(sets) > 12:
        yield from ((names[x], names[y]) for x, y in similar_pairs(sets, percent) if groups.join(x, y))
        return
    for x, own in enumerate(sets):
        for y in range(x):
            small, large = sorted((len(own), len(sets[y])))
            if 100 * small >= percent * large and groups.find(x) != groups.find(y):
                inter = len(np.intersect1d(own, sets[y], assume_unique=True))
                if 100 * inter >= percent * (small + large - inter):
                    groups.join(x, y)
                    yield names[x], names[y]


def keep_promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each node that must be compared there with another member; rows arrive ordered by node.

    Two members are compared where the first tree in which they agree keeps them together: in its
    own node, or in the branch of the second tree in which they agree.  Members of one group are not.
    """

    def promising(names: list[bytes], groups: list[bytes], tokens: list[list[int]], tree: int, branch: int | None) -> list[bytes]:
        known, numbers = np.array(tokens), {}
        group = np.array([numbers.setdefault(x, len(numbers)) for x in groups])
        alike = lambda i: known[:, None, i] == known[None, :, i]
        if branch is None:
            wanted = np.logical_or.reduce([alike(i) for i in range(tree + 1, TREES)])
        else:
            wanted = np.ones((len(names), len(names)), bool)
        for earlier in range(branch or tree):
            if earlier != tree:
                wanted &= ~alike(earlier)
        wanted &= group[:, None] != group[None, :]
        return [names[x] for x in np.flatnonzero(wanted.any(axis=1))]

    node, place, names, groups, tokens = None, (0, None), [], [], []
    for batch in batches:
        found: list[tuple[bytes, int]] = []
        for own, tree, branch, name, group, known in zip(*(batch[x].to_pylist() for x in ("node", "tree", "branch", "shingle_set", "group", "tokens"))):
            if own != node:
                found += [(x, node) for x in promising(names, groups, tokens, *place)] if len(names) > 1 else []
                node, place, names, groups, tokens = own, (tree, branch), [], [], []
            names.append(name)
            groups.append(group)
            tokens.append(known)
        yield member_rows(found)
    yield member_rows([(x, node) for x in promising(names, groups, tokens, *place)] if len(names) > 1 else [])


def member_rows(found: list[tuple[bytes, int]]) -> pa.RecordBatch:
    columns = [pa.array([x[0] for x in found], pa.binary()), pa.array([x[1] for x in found], pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["shingle_set", "node"])


def compare_nodes(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each node; rows arrive ordered by node."""
    node, names, sets = None, [], []
    for batch in slices(batches, most=4_000_000):
        links: list[tuple[bytes, bytes]] = []
        for own, name, found in zip(batch["node"].to_pylist(), batch["shingle_set"].to_pylist(), shingle_sets(batch["text"].to_pylist())):
            if own != node:
                links += link_node(names, sets, percent)
                node, names, sets = own, [], []
            names.append(name)
            sets.append(found)
        yield pair_rows(links)
    yield pair_rows(list(link_node(names, sets, percent)))


def pair_rows(links: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.binary()) for i in (0, 1)], ["a", "b"])


def sized(rows: DataFrame) -> DataFrame:
    """The rows of nodes with several members, with their number as `size`."""
    return rows.join(rows.groupBy("node").agg(F.count("*").alias("size")).where("size > 1"), "node")


def tree_nodes(sets: DataFrame) -> DataFrame:
    """Where each set stands in every tree: shingle_set, tree, node and the node's size."""
    return sized(sets.select("shingle_set", F.posexplode(F.slice("tokens", 1, TREES - 1)).alias("tree", "token"))
                 .select("shingle_set", "tree", F.xxhash64("tree", "token").alias("node")))


def dealt(size: Column, small: int) -> tuple[Column, Column]:
    """How many blocks of half a small node so many members need, and the block of each."""
    blocks = F.greatest(F.lit(1), F.ceil(size / (small / 2)))
    return blocks, F.pmod(F.xxhash64("shingle_set"), blocks)


def all_of(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))


def first_meetings(crowded: DataFrame, small: int = SMALL) -> DataFrame:
    """Every member of large nodes in one block of its first such node, and the node's shared members in all blocks."""
    blocks, block = dealt(F.col("size"), small)
    own = (crowded.groupBy("shingle_set").agg(F.min(F.struct("tree", "node", "size")).alias("first"))
           .select("shingle_set", "first.node", "first.size").select("shingle_set", "node", block.alias("block")))
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.xxhash64("shingle_set"), "shingle_set"))
    shared = crowded.withColumn("place", place).where(F.col("place") <= SHARED).select("shingle_set", "node", all_of(blocks).alias("block"))
    return own.union(shared).select("shingle_set", F.xxhash64("node", "block").alias("node")).distinct()


def later_meetings(mixed: DataFrame, small: int = SMALL) -> DataFrame:
    """Where members of large nodes meet those of other groups: the columns of PLACE.

    `mixed` has the members of nodes with several groups, and each node's largest group as `main`.
    """
    members = mixed.select(*PLACE[:4], "size", "node", (F.col("size") - F.col("main.members")).alias("rest"),
                           (F.col("group") == F.col("main.group")).alias("in_main"))
    few, many = members.where(F.col("rest") <= small / 2), members.where(F.col("rest") > small / 2)
    blocks, block = dealt(F.col("size") - F.col("rest"), small)
    whole = F.lit(None).cast("int").alias("branch")
    beside = few.where("in_main").select(*PLACE[:4], whole, F.xxhash64("node", block).alias("node")).union(
        few.where("not in_main").select(*PLACE[:4], "node", all_of(blocks).alias("block"))
        .select(*PLACE[:4], whole, F.xxhash64("node", "block").alias("node")))
    later = F.filter(F.transform("tokens", lambda token, i: F.struct(i.alias("branch"), token.alias("token"))),
                     lambda x: x["branch"] > F.col("tree"))
    # Dealt by set, as one node's members would otherwise all branch in one task.
    branches = sized(many.repartition("shingle_set").select(*PLACE[:4], "node", F.inline(later)).select(*PLACE[:5], F.xxhash64("node", "branch", "token").alias("node")))
    blocks, block = dealt(F.col("size"), small)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.xxhash64("node", F.least(block, other), F.greatest(block, other)))
    return (beside.union(branches.where(F.col("size") <= small).select(*PLACE))
            .union(branches.where(F.col("size") > small).select(*PLACE[:5], F.explode(pairs).alias("node"))))


def compared(sets: DataFrame, small: int = SMALL, groups: DataFrame | None = None) -> DataFrame:
    """Which sets to compare in which node: shingle_set and node.

    `groups` names the group of sets already linked (shingle_set, group); the others are alone.  A node
    whose members are all in one group has nothing left to compare.
    """
    grouped = sets.select("shingle_set", "tokens", F.col("shingle_set").alias("group")) if groups is None else (
        sets.select("shingle_set", "tokens").join(groups, "shingle_set", "left").withColumn("group", F.coalesce("group", "shingle_set")))
    placed = tree_nodes(sets).join(grouped, "shingle_set")
    largest = placed.groupBy("node", "group").agg(F.count("*").alias("members")).groupBy("node").agg(
        F.max(F.struct("members", "group")).alias("main"))
    mixed = placed.join(largest, "node").where(F.col("size") > F.col("main.members"))
    places = (mixed.where(F.col("size") <= small).select(*PLACE[:4], F.lit(None).cast("int").alias("branch"), "node")
              .union(later_meetings(mixed.where(F.col("size") > small), small)))
    return places.repartition("node").sortWithinPartitions("node").mapInArrow(keep_promising, "shingle_set binary, node long")


def links(docs: DataFrame, sets: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the sets that stand in the same node, from whole texts."""
    wanted = places.groupBy("shingle_set").agg(F.collect_list("node").alias("nodes")).join(sets.select("shingle_set", "best.key"), "shingle_set")
    texts = docs.select(document_key(), "text")
    return (texts.join(wanted, "key").select(F.explode("nodes").alias("node"), "shingle_set", "text").repartition("node")
            .sortWithinPartitions("node").mapInArrow(lambda batches: compare_nodes(batches, percent), "a binary, b binary"))


def signatures(docs: DataFrame) -> DataFrame:
    """Key, set size, set digest and minwise tokens of every document, stored once for all later steps."""
    texts = docs.select(document_key(), F.coalesce("text", F.lit("")).alias("text"))
    return stored(texts.mapInArrow(sign, SIGNED), "shingle-sets")


def near_duplicates(docs: DataFrame, percent: int = 85, small: int = SMALL) -> DataFrame:
    """Every document's group of near duplicates, named by the smallest doc_id in it.

    Documents are linked if they share at least `percent` of their shingles.  `small` is the number of
    members from which a node counts as large.
    """
    signed = signatures(docs)
    rank = F.struct(F.col("key.doc_id").isNull().alias("no_id"), "key")
    sets = stored(signed.where("n_shingles > 0").groupBy("shingle_set")
                  .agg(F.min(rank).alias("best"), F.min("tokens").alias("tokens")), "distinct-sets")
    crowded = tree_nodes(sets).where(F.col("size") > small)
    first = stored(links(docs, sets, first_meetings(crowded, small), percent), "links-in-crowds")
    known = stored(connected(first).select(F.col("vertex").alias("shingle_set"), F.col("component").alias("group")), "crowds")
    groups = connected(first.union(links(docs, sets, compared(sets, small, known), percent)))
    smallest = (sets.select("shingle_set", "best").join(groups, F.col("shingle_set") == F.col("vertex"))
                .groupBy("component").agg(F.min("best").alias("best")))
    named = groups.join(smallest, "component").select(F.col("vertex").alias("shingle_set"), F.col("best").alias("group_best"))
    alone = sets.select("shingle_set", "best").join(named, "shingle_set", "left").select(
        "shingle_set", F.coalesce("group_best", "best").alias("best"))
    own = F.when(F.col("n_shingles") == 0, rank).otherwise(F.col("best"))
    return (signed.join(alone, "shingle_set", "left").withColumn("best", own)
            .select("key.doc_id", "n_shingles", F.col("best.key.doc_id").alias("component_id"),
                    F.col("key.doc_id").eqNullSafe(F.col("best.key.doc_id")).alias("kept"),
                    "key", (F.col("best.key") == F.col("key")).alias("stays")))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest doc_id."""
    staying = near_duplicates(docs, percent).where("stays").select("key").distinct()
    return one_of_each(keyed_rows(docs).join(staying, "key", "left_semi")).select("row.*")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their groups of texts that share 85% of their shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), percent=85).drop("key", "stays")
