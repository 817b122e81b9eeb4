"""Encoding and decoding with a merge-type SentencePiece vocabulary.

A text's characters are its first symbols.  An agenda holds every pair of adjacent symbols that
spell a piece; the pair with the best score is merged first, the leftmost of equal ones, and its
new neighbours join the agenda.  Characters outside the vocabulary become their bytes' ids.

A text is cut where no piece can reach across, and strings met before are remembered.  Within each
Arrow batch, the ids of all new strings are compared with those of the sentencepiece library.

A null text counts as empty and has no ids.  Rows that repeat are encoded once each, null ids stay.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meteolake.llm.pair_index_bpe import slices

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
#: Distinct strings a codec remembers between batches (about 250 bytes each).
REMEMBERED = 600_000
#: Characters from which a string's agenda is a heap instead of a list.
LONG = 80
NEVER = 2**31


def model_path(path: str | None = None) -> str:
    """The model file: the path given, or the default file in TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class PieceCodec:
    """Encodes and decodes texts with one model file."""

    def __init__(self, path: str, remembered: int = REMEMBERED) -> None:
        self.library = SentencePieceProcessor(model_file=path)
        ids = range(self.library.vocab_size())
        pieces = [self.library.id_to_piece(i) for i in ids]
        self.byte_ids = [i for i in ids if self.library.is_byte(i)]
        if len(self.byte_ids) != 256 or any(map(self.library.is_unused, ids)) or self.library.normalize("Ａ \n") != f"{SPACE}Ａ{SPACE}\n":
            raise ValueError(f"{path} must spell unknown characters in bytes and leave texts as they are")
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i)}
        self.ids = {pieces[i]: i for i in ids if i not in special and i not in set(self.byte_ids)}
        scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        places = {score: place for place, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.places = {piece: places[score] for piece, score in scores.items() if len(piece) > 1}
        self.spelled = [b"" if i in special else pieces[i].replace(SPACE, " ").encode() for i in ids]
        for value, i in enumerate(self.byte_ids):
            self.spelled[i] = bytes([value])
        self.spelled[self.library.unk_id()] = self.library.decode([self.library.unk_id()]).encode()
        self.bytes = set(self.byte_ids)
        self.special = special - {self.library.unk_id()}
        self.fronted = {i for piece, i in self.ids.items() if piece.startswith(SPACE)}
        self.whole = any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.places)
        self.strings = self._cutter()
        self.remembered = remembered
        self.known: dict[str, tuple[int, ...]] = {}

    def _cutter(self) -> re.Pattern:
        """Finds the strings of a text that no piece reaches across."""
        inner = "".join(self.places)
        if self.whole:
            return re.compile(r"(?s).+")
        alone = "".join(x for x in "\n\t\r" if x not in inner)
        return re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]+")

    def merge(self, string: str) -> list[str]:
        """The pieces of one string, by the agenda of its adjacent symbols."""
        if len(string) > LONG:
            return self._merge_long(string)
        symbols, place = list(string), self.places.get
        agenda = [place(pair, NEVER) for pair in map(str.__add__, symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < NEVER:
            i = agenda.index(best)
            joined = symbols[i] + symbols.pop(i + 1)
            symbols[i] = joined
            del agenda[i]
            if i < len(agenda):
                agenda[i] = place(joined + symbols[i + 1], NEVER)
            if i:
                agenda[i - 1] = place(symbols[i - 1] + joined, NEVER)
        return symbols

    def _merge_long(self, string: str) -> list[str]:
        """The same with a heap, whose steps stay short however long the string is."""
        symbols, n, places = list(string), len(string), self.places
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [places[pair] * n + i for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in places]
        heapify(agenda)
        while agenda:
            place, i = divmod(heappop(agenda), n)
            j = following[i]
            if not symbols[i] or j == n or places.get(joined := symbols[i] + symbols[j]) != place:
                continue
            symbols[i], symbols[j] = joined, ""
            following[i] = after = following[j]
            if after < n:
                previous[after] = i
            for left, right in ((previous[i], i), (i, after)):
                if left >= 0 and right < n and (pair := symbols[left] + symbols[right]) in places:
                    heappush(agenda, places[pair] * n + left)
        return list(filter(None, symbols))

    def string_ids(self, string: str) -> tuple[int, ...]:
        found: list[int] = []
        for symbol in self.merge(string):
            found += (self.ids[symbol],) if symbol in self.ids else [self.byte_ids[x] for x in symbol.encode()]
        return tuple(found)

    def learn(self, strings: Iterable[str]) -> None:
        """Encode strings not met before, and compare their ids with those of the library."""
        if len(self.known) > self.remembered:
            self.known.clear()
        new = [x for x in strings if x not in self.known]
        self.known.update((x, self.string_ids(x)) for x in new)
        if self.whole:
            own, theirs = [list(self.known[x]) for x in new], self.library.encode([x[1:] for x in new], num_threads=1)
        else:
            line_end = self.string_ids("\n")
            own = [*self.string_ids(SPACE), *chain.from_iterable(chain(line_end, self.known[x]) for x in new)]
            theirs = self.library.encode("\n" + "\n".join(new)) if new else own
        if own != theirs:
            raise ValueError("the agenda's ids differ from those of the sentencepiece library")

    def encode_batch(self, texts: list[str | None]) -> Iterator[list[int]]:
        """Each text's ids."""
        strings = [self.strings.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        self.learn(set().union(*strings))
        for own in strings:
            yield list(chain.from_iterable(map(self.known.__getitem__, own)))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        ids = list(ids)
        data = b"".join(map(self.spelled.__getitem__, ids))
        first = next((i for i in ids if i not in self.special), None)
        start = int(first in self.fronted)
        try:
            return data[start:].decode()
        except UnicodeDecodeError:
            return self._decode_broken(ids)[start:]

    def _decode_broken(self, ids: list[int]) -> str:
        """For ids that no text encodes to: each byte that belongs to no character is shown as U+FFFD."""
        text, run = [], b""
        for i in [*ids, None]:
            if i in self.bytes:
                run += self.spelled[i]
                continue
            while run:
                size = next((n for n in range(1, 5) if _is_character(run[:n])), 0)
                text.append(run[:size].decode() if size else "�")
                run = run[size or 1 :]
            text.append("" if i is None else self.spelled[i].decode())
        return "".join(text)


def _is_character(data: bytes) -> bool:
    try:
        return len(data.decode()) == 1
    except UnicodeDecodeError:
        return False


_codecs: dict[str, PieceCodec] = {}


def codec(path: str) -> PieceCodec:
    """This process's codec for the file; what it remembers serves later batches too."""
    if path not in _codecs:
        _codecs[path] = PieceCodec(path)
    return _codecs[path]


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id and ids (array of int) of every whole text; other columns are ignored."""
    file = model_path(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = list(codec(file).encode_batch(batch["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id and text of rows with doc_id and ids; null ids decode to an empty text."""
    file = model_path(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [codec(file).decode(ids or ()) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode every text; one row per document with the digests of both results.

    The ids and decoded texts are hashed where they are made, so that neither is stored.
    """
    file = model_path(path)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(file)
        numerals = list(map(str, range(len(own.spelled))))
        for batch in slices(batches, most=4_000_000):
            counts, of_ids, of_text = [], [], []
            for ids in own.encode_batch(batch["text"].to_pylist()):
                counts.append(len(ids))
                of_ids.append(digest(",".join(map(numerals.__getitem__, ids))))
                of_text.append(digest(own.decode(ids)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    return round_trip_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"))
