"""Token counts that follow edits without encoding the whole text again.

A document's text is held in segments of whole pre-tokens below a tree that sums
characters and tokens.  An edit rewrites the segments it touches, together with the
segment before when the words at the border would join.  Only those are encoded again,
and only the sums above them change.  A segment that grows to more than twice the usual
length is split, so text added bit by bit is not encoded again and again.

Edits of a document apply in order; `start` counts characters of the text as earlier
edits left it.  Places outside the text are moved to its nearest end.  A null text counts
as empty, null edits as none, and a null inserted text as a plain deletion.  Repeated rows
are counted one by one.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.pair_index_bpe import WHITE_SPACE, PairIndexEncoder, encoder, slices, vocabulary_path

SEGMENT_CHARS = 512
COUNTED = "doc_id long, n_tokens long, n_edits int, edited_n_tokens long, edited_n_chars long, reencoded_chars long"


def cut(text: str, segment_chars: int) -> Iterator[str]:
    """Segments of at least so many characters; each but the first starts with white space."""
    start = 0
    while start < len(text):
        space = WHITE_SPACE.search(text, start + segment_chars)
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end


class CountTree:
    """Segments of one text, with sums of characters and tokens over every subtree."""

    def __init__(self, text: str, segment_chars: int = SEGMENT_CHARS) -> None:
        self.segment_chars = segment_chars
        self._build([(x, 0, True) for x in cut(text, segment_chars)])

    def _build(self, rows: list[tuple[str, int, bool]]) -> None:
        """Lay the tree over segments, each with its token count and whether that is out of date."""
        rows = rows or [("", 0, False)]
        self.segments = [x for x, _, _ in rows]
        self.stale = {i for i, (_, _, stale) in enumerate(rows) if stale}
        self.leaves = 1 << (len(rows) - 1).bit_length()
        rest = [0] * (self.leaves - len(rows))
        self.chars = [0] * self.leaves + [len(x) for x in self.segments] + rest
        self.tokens = [0] * self.leaves + [n for _, n, _ in rows] + rest
        for sums in (self.chars, self.tokens):
            for node in range(self.leaves - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _split(self, segment: int) -> None:
        """Cut a segment that has grown, so that the next edit there encodes little; empty segments go."""
        pieces = list(cut(self.segments[segment], self.segment_chars))
        if len(pieces) > 1:
            rows = [(x, self.tokens[i + self.leaves], i in self.stale) for i, x in enumerate(self.segments)]
            rows[segment : segment + 1] = [(x, 0, True) for x in pieces]
            self._build([row for row in rows if row[0]])

    def find(self, place: int) -> tuple[int, int]:
        """The segment that holds the character at `place`, and the place within it."""
        node = 1
        while node < self.leaves:
            node *= 2
            if place >= self.chars[node] and self.chars[node + 1]:
                place -= self.chars[node]
                node += 1
        return node - self.leaves, place

    def _write(self, segment: int, text: str) -> None:
        node, more = segment + self.leaves, len(text) - len(self.segments[segment])
        self.segments[segment] = text
        self.stale.add(segment)
        while node:
            self.chars[node] += more
            node //= 2

    def replace(self, start: int, length: int, inserted: str) -> None:
        """Put `inserted` in the place of `length` characters from `start` on."""
        start = min(max(start, 0), self.chars[1])
        end = min(start + max(length, 0), self.chars[1])
        (first, at), (last, stop) = self.find(start), self.find(end)
        text = self.segments[first][:at] + inserted + self.segments[last][stop:]
        for segment in range(first + 1, last + 1):
            self._write(segment, "")
        while text and first and not WHITE_SPACE.match(text):
            self._write(first, "")
            first -= 1
            text = self.segments[first] + text
        self._write(first, text)
        if len(text) > 2 * self.segment_chars:
            self._split(first)

    def count(self, codec: PairIndexEncoder) -> int:
        """Tokens of the whole text; encodes what changed since the last count."""
        for segment in self.stale:
            node = segment + self.leaves
            own = sum(len(codec.known[x]) for x in codec.strings(self.segments[segment])) // 4
            more = own - self.tokens[node]
            while node and more:
                self.tokens[node] += more
                node //= 2
        self.stale = set()
        return self.tokens[1]

    def changed(self) -> list[str]:
        """Texts of the segments that the next count encodes."""
        return [self.segments[x] for x in self.stale]


def count_edited(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token counts before and after each document's edits, one row per document.

    Needs doc_id, text and edits (array of struct<start: int, length: int, inserted: string>);
    other columns are ignored.  reencoded_chars tells how much text the edits made it encode again.
    """
    file = vocabulary_path(path)

    def learn(codec: PairIndexEncoder, trees: list[CountTree]) -> None:
        codec.learn({x for tree in trees for text in tree.changed() for x in codec.strings(text)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(file)
        for batch in slices(batches):
            trees = [CountTree(text or "") for text in batch["text"].to_pylist()]
            edits = [[e for e in x or () if e] for x in batch["edits"].to_pylist()]
            learn(codec, trees)
            before = [tree.count(codec) for tree in trees]
            for tree, own in zip(trees, edits):
                for edit in own:
                    tree.replace(edit["start"] or 0, edit["length"] or 0, edit["inserted"] or "")
            again = [sum(map(len, tree.changed())) for tree in trees]
            learn(codec, trees)
            after = [tree.count(codec) for tree in trees]
            columns = [before, list(map(len, edits)), after, [tree.chars[1] for tree in trees], again]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, kinds)],
                                             [x.split()[0] for x in COUNTED.split(", ")])

    edits = F.col("edits").cast("array<struct<start:int,length:int,inserted:string>>")
    return docs.select(F.col("doc_id").cast("long"), "text", edits.alias("edits")).mapInArrow(run, COUNTED)
