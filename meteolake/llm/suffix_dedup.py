"""Removal of passages that already stand earlier in the corpus, found by sorting suffixes.

A byte is removed when a string of `length` bytes that covers it also starts earlier: in a
document before it, or further up in the same one.  Sorting every suffix of a corpus would
move each byte many times, so only places where a repeat is possible are sorted:

1. Every string of `length` bytes is led by its anchor, the 32 bytes in it with the least
   hash.  Strings with the same anchor form a block.  Equal strings have equal anchors, so a
   block whose anchor is unique repeats nowhere.
2. Blocks that are equal as a whole are resolved at once, within each batch and then by anchor.
3. Suffixes of the blocks left share an anchor but differ somewhere.  They are ordered by
   deep-shallow sorting, and equal neighbours are the remaining repeats.

Anchors in very many different blocks (a common phrase) are dealt out string by string, so
no task receives all blocks of such a phrase.

Documents are ordered by doc_id, null last, then by text hash.  A null text counts as empty.
Rows that repeat both id and text are one document and get the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.expressions import stored
from meteolake.llm.pair_index_bpe import slices
from meteolake.llm.suffix_order import sort_suffixes

LENGTH, ANCHOR = 100, 32
#: Different blocks of one anchor that a single task may receive.
CROWDED = 2000
NO_ID = 2**63 - 1
#: Strings looked at together; a longer text is taken in parts that overlap by one string.
PART = 1 << 20
SORTED_TOGETHER = 1 << 19
MULTIPLIERS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB,
                                      0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]
SPAN = "array<struct<start:int,stop:int>>"


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MULTIPLIERS[5]
    return x ^ (x >> np.uint64(29))


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ANCHOR bytes at each place."""
    found, size = data.astype(np.uint64) + np.uint64(1), 1
    for multiplier in MULTIPLIERS[:5]:
        found = found[:-size] * multiplier + (found[size:] ^ (found[size:] >> np.uint64(31)))
        size *= 2
    return mix(found)


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        x, size = np.minimum(x[:-size], x[size:]), size * 2
    return np.minimum(x[: len(x) - (width - size)], x[width - size :]) if width > size else x


def stretch_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of all bytes from string `first` to string `last`, out of the anchor hashes that cover them."""
    found = mix((last - first).astype(np.uint64) + np.uint64(1))
    ends = last + LENGTH - ANCHOR
    for i, place in enumerate((first, first + ANCHOR, first + 2 * ANCHOR, ends - 2 * ANCHOR, ends - ANCHOR, ends)):
        found = mix(found * MULTIPLIERS[i] + hashes[place])
    return found | np.uint64(1)


def blocks(hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Blocks of texts that lie end to end: first and last string, anchor hash and content hash."""
    low = np.uint64((1 << 31) - 1)
    anchors = sliding_least((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), LENGTH - ANCHOR + 1) & low
    whole = np.ones(len(anchors), bool)
    for end in ends[:-1].tolist():
        whole[end - LENGTH + 1 : end] = False
    at = np.flatnonzero(whole)
    anchors = anchors[at].astype(np.int64)
    new = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (np.diff(at) > 1)))
    first, last = at[new], at[np.append(new[1:], len(at)) - 1]
    return first, last, hashes[anchors[new]], stretch_hashes(hashes, first, last)


def parts(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The long enough texts end to end: bytes, ends, each one's number and how much of it lies before."""
    own: list[bytes] = []
    numbers: list[int] = []
    before: list[int] = []
    size = 0
    for number, text in enumerate(texts):
        for start in range(0, len(text) - LENGTH + 1, PART):
            own.append(text[start : start + PART + LENGTH - 1])
            numbers.append(number)
            before.append(start)
            size += len(own[-1])
            if size >= PART:
                yield np.frombuffer(b"".join(own), np.uint8), np.cumsum([*map(len, own)]), np.array(numbers), np.array(before)
                own, numbers, before, size = [], [], [], 0
    if own:
        yield np.frombuffer(b"".join(own), np.uint8), np.cumsum([*map(len, own)]), np.array(numbers), np.array(before)


def later(groups: list[np.ndarray], ranks: list[np.ndarray]) -> np.ndarray:
    """Which rows have a row of lower rank in their group."""
    order = np.lexsort((*ranks[::-1], *groups))
    changed = lambda columns: np.append(True, np.any([x[order][1:] != x[order][:-1] for x in columns], axis=0))[: len(order)]
    new_group = changed(groups)
    leader = np.maximum.accumulate(np.where(new_group, np.arange(len(order)), 0))
    step = np.cumsum(changed([*groups, *ranks]))
    found = np.empty(len(order), bool)
    found[order] = step != step[leader]
    return found


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per block; `content` is 0 where an equal block stands earlier in the same batch."""
    for batch in slices(batches, most=4_000_000):
        ids, ties = batch["id"].to_numpy(), batch["tie"].to_numpy().astype(np.int64)
        found = []
        for data, ends, numbers, before in parts([x.encode() for x in batch["text"].to_pylist()]):
            first, last, anchor, content = blocks(anchor_hashes(data), ends)
            part = np.searchsorted(ends, first, side="right")
            start = first - np.append(0, ends[:-1])[part] + before[part]
            found.append((anchor, content, numbers[part], start * 128 + last - first))
        if not found:
            continue
        anchor, content, number, place = map(np.concatenate, zip(*found))
        known = later([anchor, content], [ids[number], ties[number], place])
        anchor = np.where(known, mix(anchor + place.astype(np.uint64)), anchor)
        content = np.where(known, np.uint64(0), content)
        yield pa.RecordBatch.from_arrays([signed(anchor), signed(content), pa.array(ids[number]), pa.array(ties[number]), pa.array(place)],
                                         ["anchor", "content", "id", "tie", "place"])


def emit_contested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each contested block; of crowded ones, each string by its own hash."""
    for batch in slices(batches, most=4_000_000):
        rows, single = [], []
        for own, tie, text, contested in zip(*(batch[x].to_pylist() for x in ("id", "tie", "text", "contested"))):
            text = text.encode()
            for block in contested:
                start, more = divmod(block["place"], 128)
                if block["crowded"]:
                    data = np.frombuffer(text[start : start + more + LENGTH], np.uint8)
                    at = np.arange(more + 1)
                    single += zip(stretch_hashes(anchor_hashes(data), at, at).view(np.int64).tolist(), [own] * len(at), [tie] * len(at),
                                  (start + at).tolist(), [text[start + x : start + x + LENGTH] for x in range(more + 1)])
                else:
                    rows.append((block["anchor"], own, tie, start, text[start : start + more + LENGTH]))
        if single:
            key, *rank = (np.array(x) for x in zip(*(x[:4] for x in single)))
            for x, known in zip(single, later([key], rank).tolist()):
                rows.append((x[0] ^ hash(x[1:4]), *x[1:4], b"") if known else x)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), CONTESTED.types)], CONTESTED.names)


CONTESTED = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("tie", pa.int64()), ("start", pa.int64()), ("bytes", pa.binary())])


def repeated_stretches(table: pa.Table) -> pa.RecordBatch:
    """Stretches of the blocks that are covered by strings which stand earlier among them."""
    ids, ties, starts = (table[x].to_numpy() for x in ("id", "tie", "start"))
    contents = table["bytes"].to_pylist()
    sizes = np.fromiter(map(len, contents), np.int64, len(contents))
    known = np.flatnonzero(sizes == 0)  # a lone string that stands earlier in its batch
    counts = np.maximum(sizes - LENGTH + 1, 0)
    block = np.repeat(np.arange(len(contents)), counts)
    within = np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
    order, same = sort_suffixes(np.frombuffer(b"".join(contents), np.uint8), (np.cumsum(sizes) - sizes)[block] + within, LENGTH)
    group = np.cumsum(~same)
    shared = np.append(same[1:], False)[: len(same)] | same
    order, group = order[shared], group[shared]
    block, within = block[order], within[order]
    gone = later([group], [ids[block], ties[block], starts[block] + within])
    block, within = block[gone], within[gone]
    order = np.lexsort((within, block))
    block, within = block[order], within[order]
    new = np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (within[1:] != within[:-1] + 1))[: len(block)])
    last = (np.append(new[1:], len(block)) - 1)[: len(new)]
    owner = np.append(block[new], known)
    begin = np.append(starts[block[new]] + within[new], starts[known])
    end = np.append(starts[block[new]] + within[last], starts[known]) + LENGTH
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[owner], ties[owner], begin, end)], ["id", "tie", "start", "stop"])


def sort_contested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of rows that arrive ordered by key, some whole keys at a time."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        keys = batch["key"].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if size + batch.nbytes > 4 * SORTED_TOGETHER and (cut or held and held[-1]["key"][-1].as_py() != keys[0]):
            yield repeated_stretches(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += batch.nbytes
    if held:
        yield repeated_stretches(pa.Table.from_batches(held))


def identity() -> list[Column]:
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.hash("text").cast("long").alias("tie")]


def repeats(docs: DataFrame) -> DataFrame:
    """id, tie and the removed stretches (bytes) of every document that has some."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(*identity(), "text")
    found = texts.mapInArrow(emit_blocks, "anchor long, content long, id long, tie long, place long")
    rank = F.struct("id", "tie", "place")
    equal = Window.partitionBy("anchor", "content").orderBy("id", "tie", "place")
    group = Window.partitionBy("anchor")
    known = (F.col("content") == 0) | (F.first(rank).over(equal) != rank)
    marked = (found.withColumn("known", known)
              .withColumn("contested", ~F.col("known") & (F.min("content").over(group) != F.max("content").over(group)))
              .withColumn("crowded", F.sum((~F.col("known")).cast("int")).over(group) > CROWDED)
              .where("known or contested"))
    marks = stored(marked.groupBy("id", "tie").agg(
        F.collect_list(F.when(F.col("known"), F.col("place"))).alias("known"),
        F.collect_list(F.when(F.col("contested"), F.struct("anchor", "place", "crowded"))).alias("contested")), "repeated-blocks")
    contested = (texts.join(marks.where(F.size("contested") > 0).select("id", "tie", "contested"), ["id", "tie"])
                 .mapInArrow(emit_contested, "key long, id long, tie long, start long, bytes binary"))
    sorted_out = (contested.repartition("key").sortWithinPartitions("key")
                  .mapInArrow(sort_contested, "id long, tie long, start long, stop long")
                  .groupBy("id", "tie").agg(F.collect_list(F.struct(F.col("start").cast("int"), F.col("stop").cast("int"))).alias("stretches")))
    whole = F.transform("known", lambda p: F.struct(F.shiftright(p, 7).cast("int").alias("start"),
                                                    (F.shiftright(p, 7) + p.bitwiseAND(F.lit(127)) + LENGTH).cast("int").alias("stop")))
    none = F.array().cast(SPAN)
    return (marks.select("id", "tie", whole.alias("whole")).join(sorted_out, ["id", "tie"], "left")
            .select("id", "tie", F.concat("whole", F.coalesce(F.col("stretches").cast(SPAN), none)).alias("removed")))


def merge(stretches: list[dict] | None) -> list[list[int]]:
    """Stretches in order, with those that overlap or touch joined."""
    merged: list[list[int]] = []
    for start, stop in sorted((x["start"], x["stop"]) for x in stretches or ()):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def kept_bytes(text: bytes, removed: list[list[int]]) -> bytes:
    stops = [0, *(stop for _, stop in removed)]
    return b"".join(text[a:b] for a, b in zip(stops, [*(start for start, _ in removed), len(text)]))


def removal_digests(docs: DataFrame) -> DataFrame:
    """How much of each document is removed, and the digest of the bytes that stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text, stretches in zip(*(batch[x].to_pylist() for x in ("doc_id", "text", "removed"))):
                text, removed = text.encode(), merge(stretches)
                rows.append((doc_id, len(text), sum(b - a for a, b in removed), len(removed),
                             hashlib.sha256(kept_bytes(text, removed)).hexdigest()))
            kinds = [pa.int64()] * 4 + [pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).select("doc_id", "text", *identity())
    return (texts.join(repeats(docs), ["id", "tie"], "left").select("doc_id", "text", "removed")
            .mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from their texts; all other columns stay.

    A character that a cut splits is dropped, and a null text becomes empty.
    """

    @F.udf("string", useArrow=True)
    def cut(text: str | None, stretches: list | None) -> str:
        removed = merge([x if isinstance(x, dict) else x.asDict() for x in stretches or ()])
        return kept_bytes((text or "").encode(), removed).decode(errors="ignore")

    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (rows.select("row", *identity()).join(repeats(docs), ["id", "tie"], "left")
            .select(F.col("row").withField("text", cut("row.text", "removed")).alias("row")).select("row.*"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, judged on passages of 100 bytes that stand earlier in the table."""
    return removal_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"))
