"""Byte-pair encoding of whole texts with an index of pair occurrences.

A text is cut at white space, and each batch encodes only the strings it has not
met yet.  Their symbols lie in one array.  An index maps each mergeable pair to all
its positions; the ranks in use are taken in ascending order, each merge is applied
to all positions of its pair at once, and only the neighbours' entries change.

A null text counts as empty and has no ids.  Strings of special tokens inside a text
become their ids, as the vocabulary file's own library treats them.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: str.split() also cuts at these control characters, which are not white space in Unicode.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Distinct strings an encoder remembers between batches (about 200 bytes each).
REMEMBERED = 300_000


def vocabulary_path(path: str | None = None) -> str:
    """The vocabulary file: the path given, or the default file in TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class PairIndexEncoder:
    """Encodes and decodes texts with one vocabulary file."""

    def __init__(self, path: str, remembered: int = REMEMBERED) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary, merges = stored["model"]["vocab"], stored["model"]["merges"]
        self.specials = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.names = {i: name for name, i in (vocabulary | self.specials).items()}
        letters = byte_letters()
        self.inner = np.array([vocabulary[x] for x in letters], np.int64)
        self.final = np.array([vocabulary[x + WORD_END] for x in letters], np.int64)
        self.width = max(self.names) + 1
        pairs = [x.split(" ") if isinstance(x, str) else x for x in merges]
        self.left = np.array([vocabulary[a] for a, _ in pairs], np.int64)
        self.right = np.array([vocabulary[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        keys = self.left * self.width + self.right
        self.rank_order = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_order]
        self.remembered = remembered
        self.forget()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, -1 where the pair never merges."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.rank_order[at], -1)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all non-empty pieces in one array, and where each piece ends in it."""
        data = np.frombuffer("\n".join([*pieces, ""]).encode(), np.uint8)
        breaks = np.flatnonzero(data == 10)
        ends, data = breaks - np.arange(len(breaks)), data[data != 10]
        n = len(data)
        if not n:
            return np.empty(0, "<u4"), ends
        symbols = np.append(self.inner[data], -1)
        symbols[ends - 1] = self.final[data[ends - 1]]
        following, previous = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        following[ends - 1] = n
        previous[np.append(0, ends[:-1])] = n
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            ranks = self.ranks(symbols[at], symbols[following[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
            for start, end in zip(cuts, cuts[1:]):
                rank = int(ranks[start])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(at[start:end])

        enter(np.arange(n, dtype=np.int32))
        while active:
            rank = heapq.heappop(active)
            left, right = self.left[rank], self.right[rank]
            at = np.concatenate(index.pop(rank))
            at = np.sort(at[(symbols[at] == left) & (symbols[following[at]] == right)])
            at = at[np.append(True, at[1:] != at[:-1])[: len(at)]]
            if left == right:
                at = self._apart(at, following)
            if not len(at):
                continue
            gone = following[at]
            symbols[at], symbols[gone] = self.merged[rank], -2
            following[at] = following[gone]
            previous[following[at]] = at
            before = previous[at]
            enter(np.concatenate([before[before < n], at]))
        alive = symbols[:n] >= 0
        return symbols[:n][alive].astype("<u4"), np.cumsum(alive)[ends - 1]

    @staticmethod
    def _apart(at: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Of overlapping occurrences of a doubled symbol, every one that a merge from the left takes."""
        taken, used = [], -1
        for x in at.tolist():
            if x != used:
                taken.append(x)
                used = following[x]
        return np.array(taken, np.int64)

    def strings(self, text: str | None) -> list[str]:
        """The text cut at white space and around special tokens."""
        if not text:
            return []
        for special in self.specials:
            if special in text:
                text = text.replace(special, f" {special} ")
        return [x for x in WHITE_SPACE.split(text) if x] if SEPARATORS.search(text) else text.split()

    def forget(self) -> None:
        self.pieces: dict[str, bytes] = {}
        self.known = {x: np.array([i], "<u4").tobytes() for x, i in self.specials.items()}

    def learn(self, strings: Iterable[str]) -> None:
        """Encode the strings not met before and remember their ids."""
        if len(self.known) > self.remembered:
            self.forget()
        new = [x for x in strings if x not in self.known]
        if not new:
            return
        plain = unicodedata.normalize("NFC", "\n".join(new)).replace("Σ", "σ").lower().split("\n")
        cut = {x: PIECES.findall(x) for x in plain if not x.isalpha()}
        pieces = set(plain).difference(cut).union(*cut.values()).difference(self.pieces)
        ids, ends = self.encode_pieces(list(pieces))
        data, stops = ids.tobytes(), (ends * 4).tolist()
        self.pieces.update({x: data[a:b] for x, a, b in zip(pieces, [0, *stops], stops)})
        known = self.pieces
        self.known.update({x: b"".join([known[p] for p in cut[y]]) if y in cut else known[y] for x, y in zip(new, plain)})

    def encode_batch(self, texts: list[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        strings = [self.strings(text) for text in texts]
        self.learn(set().union(*strings))
        for own in strings:
            yield b"".join(map(self.known.__getitem__, own))

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' strings, joined by one space; special tokens included."""
        return " ".join(map(self.names.__getitem__, ids))


_encoders: dict[str, PairIndexEncoder] = {}


def forget_after(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches of a task; after the last one, the process's encoders free what they remember."""
    yield from batches
    for codec in _encoders.values():
        codec.forget()


def encoder(path: str) -> PairIndexEncoder:
    """This process's encoder for the file; what it remembers serves a task's later batches too."""
    if path not in _encoders:
        _encoders[path] = PairIndexEncoder(path)
    return _encoders[path]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that a slice holds about `most` bytes of the column, or one longer text."""
    for batch in batches:
        start = size = 0
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        for i, length in enumerate(lengths):
            if size and size + length > most:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += length
        if start < len(lengths):
            yield batch.slice(start)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id and ids (array of int) of every whole text; other columns are ignored."""
    file = vocabulary_path(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = [np.frombuffer(x, "<u4").astype(np.int32) for x in encoder(file).encode_batch(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id and text of rows with doc_id and ids; null ids decode to an empty text."""
    file = vocabulary_path(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [encoder(file).decode(x or ()) for x in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode every text; one row per document with the digests of both results.

    The ids and decoded texts are hashed where they are made, so that neither is stored.
    """
    file = vocabulary_path(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(file)
        numerals = {i: str(i) for i in codec.names}
        for batch in slices(batches):
            counts, of_ids, of_text = [], [], []
            for data in codec.encode_batch(batch["text"].to_pylist()):
                ids = np.frombuffer(data, "<u4").tolist()
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(" ".join(map(numerals.__getitem__, ids)).encode()).hexdigest())
                of_text.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoding_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    return round_trip_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"))
