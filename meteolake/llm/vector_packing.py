"""Packing of documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of its
pieces' squared lengths).  Pieces are placed from the longest to the shortest.  Each goes
to the open sequence that fits under all three capacities and scores best, either by the
weighted norm of what would be left or by the weighted dot product of need and room.

Only documents longer than a sequence are cut.  A null text counts as empty: it is one
piece that holds just the closing id.  Rows that repeat are packed once each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.expressions import stored
from meteolake.llm.pair_index_bpe import encoder, forget_after, slices, vocabulary_path

#: Pieces packed together by one task; the last few sequences of each such share stay part-filled.
PIECES_PER_SHARE = 20_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Distinct strings an encoder remembers where no ids fill the memory.
REMEMBERED = 900_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each of the three counts when bins are compared."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.0001, 0.0001)
    rule: str = "norm"


def choose_sequences(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths must fall and fit a sequence."""
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)[:, None]
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]) / full[:, None]
    if len(lengths) and needs.max() > 1:
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    room, number = np.empty((3, len(lengths))), np.empty(len(lengths), np.int64)
    chosen, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    n_open = made = 0
    least = lengths[-1] / capacity.tokens if len(lengths) else 0
    for i, length in enumerate(lengths.tolist()):
        need = needs[:, i : i + 1]
        left = room[:, :n_open] - need
        fits = np.flatnonzero(left.min(axis=0) >= -1e-12) if n_open else ()
        if len(fits):
            if capacity.rule == "norm":
                best = fits[np.argmin((weights * left[:, fits] ** 2).sum(axis=0))]
            else:
                best = fits[np.argmax((weights * need * room[:, fits]).sum(axis=0))]
        else:
            best, n_open = n_open, n_open + 1
            room[:, best], number[best], made = 1, made, made + 1
        chosen[i] = number[best]
        offsets[i] = round((1 - room[0, best]) * capacity.tokens)
        room[:, best] -= need[:, 0]
        if room[:, best].min() < 1e-12 or room[0, best] < least - 1e-12:
            n_open -= 1
            room[:, best], number[best] = room[:, n_open], number[n_open]
    return chosen, offsets


def cut_documents(docs: DataFrame, longest: int, path: str | None = None, with_ids: bool = True) -> DataFrame:
    """Encode every text, close it with id 0 and cut only what is longer than `longest`.

    Columns: doc_id, piece, start, length, ids_crc32 and, if wanted, ids.
    """
    file = vocabulary_path(path)
    schema = f"{PIECES}, ids array<int>" if with_ids else PIECES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(file)
        codec.remembered = codec.remembered if with_ids else REMEMBERED
        for batch in slices(forget_after(batches) if with_ids else batches):
            rows = []
            for doc_id, data in zip(batch["doc_id"].to_pylist(), codec.encode_batch(batch["text"].to_pylist())):
                data += bytes(4)
                for piece, at in enumerate(range(0, len(data), 4 * longest)):
                    own = data[at : at + 4 * longest]
                    ids = (np.frombuffer(own, "<i4"),) if with_ids else ()
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own), *ids))
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def place_pieces(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Add sequence_id and offset to stored pieces (columns of cut_documents).

    Pieces are dealt evenly into shares of about PIECES_PER_SHARE, and each share is packed
    by one task, so a task's work stays the same at any size.
    """
    shares = max(1, -(-pieces.count() // PIECES_PER_SHARE))

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        order = pc.sort_indices(rows, [("length", "descending"), *((x, "ascending") for x in ("doc_id", "piece", "ids_crc32"))]).to_numpy()
        places = np.empty((2, len(order)), np.int64)
        places[:, order] = choose_sequences(rows["length"].to_numpy()[order], capacity)
        return (rows.drop_columns("share").append_column("sequence_id", pa.array(places[0] * shares + key[0].as_py()))
                .append_column("offset", pa.array(places[1])))

    share = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares))
    schema = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in pieces.schema)
    return pieces.withColumn("share", share).groupBy("share").applyInArrow(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, capacity: Capacity = Capacity(), path: str | None = None, with_ids: bool = True) -> DataFrame:
    """One row per piece of every document, with its token ids, its sequence and its place there.

    A sequence is the ids of its pieces in order of offset.  The cut pieces are stored first, so
    that texts are encoded once.  Without ids, a checksum stands for them and little is shuffled.
    """
    longest = min(capacity.tokens, int(capacity.attention**0.5))
    return place_pieces(stored(cut_documents(docs, longest, path, with_ids), "pieces"), capacity)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens; a digest stands for each piece's ids."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), with_ids=False)
