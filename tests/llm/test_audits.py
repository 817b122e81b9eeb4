"""Piece encoding and both corpus audits against plain versions, on small rows made up for the test."""

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from sentencepiece import SentencePieceProcessor

from meteolake.llm import filter_interactions, piece_agenda, source_divergence

DOCUMENTS = "doc_id long, text string, lang string, source string, term string, key int"


@pytest.fixture(scope="module")
def rows():
    """Invented texts in several groups: shared and rare words, copies, nulls, one repeated row."""
    pick = random.Random(8)
    words = [f"{a}{b}" for a in ("Ba", "ko", "Té", "xy", "日本", "#a1b") for b in "abcdefghij"]
    texts = [" ".join(pick.choices(words[: pick.choice([5, 20, 60])], k=pick.choice([3, 80, 250, 400]))) for _ in range(120)]
    texts += [None, "", " \n\t", "X1Y2", "a\x00b\x7fc", texts[3], texts[3], "word " * 300, "ÀÉ àé K"]
    groups = [("en", "a"), ("en", "b"), ("en", None), (None, "a"), ("fr", "é"), ("fr", "z")]
    made = [(i, t, *pick.choice(groups), "extra", 1) for i, t in enumerate(texts)]
    return [*made, (400, None, "xx", "only empty", None, None), (401, "", "xx", "too", None, None), made[5]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(4)


def test_pieces_equal_the_library(docs, rows):
    library = SentencePieceProcessor(model_file=piece_agenda.model_path())
    codec = piece_agenda.PieceCodec(piece_agenda.model_path(), remembered=500)
    pick = random.Random(2)
    pool = "abz'sStT éÉ́ñΣσς \n\t\x00\x1c\x85\xa0 　 123½٣ <|>.,!-_日本한ᄀİıßẞ😀‍▁▁  the"
    texts = [r[1] for r in rows] + ["".join(pick.choices(pool, k=pick.randint(0, 40))) for _ in range(4000)]
    texts += [" " * n + "the" * (n % 90) for n in range(200)] + ["<s> <unk> <0x0A>", "the" + " " * 3000 + "other" * 900]
    for start in range(0, len(texts), 700):
        part = texts[start : start + 700]
        for text, ids in zip(part, codec.encode_batch(part)):
            assert ids == library.encode(text or "") and codec.decode(ids) == library.decode(ids)
    for _ in range(4000):
        ids = [pick.choice([pick.randrange(300), pick.randrange(32000)]) for _ in range(pick.randint(0, 8))]
        assert codec.decode(ids) == library.decode(ids)
    text_of = lambda ids: library.decode(ids) if ids else ""
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    encoded = {r[0]: library.encode(r[1] or "") for r in rows}
    assert {r.doc_id: r.ids for r in piece_agenda.encode_documents(docs).collect()} == encoded
    assert {r.doc_id: tuple(r)[1:] for r in piece_agenda.round_trip_digests(docs).collect()} == {
        i: (len(ids), digest(",".join(map(str, ids))), digest(text_of(ids))) for i, ids in encoded.items()}
    back = piece_agenda.decode_documents(piece_agenda.encode_documents(docs))
    assert {r.doc_id: r.text for r in back.collect()} == {r[0]: r[1] or "" for r in rows}


def plain_divergence(rows):
    """Both parts of the audit, by going over every term of every group."""
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {ord(x): x.lower() for x in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    counts, documents = {}, {}
    for _, text, lang, source, *_ in rows:
        found = Counter(x.translate(lower) for x in term.findall(text or ""))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(found)
        documents.setdefault(lang or "", Counter()).update(set(found))
    for lang, sources in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        chance = {}
        for name, own in [*sources.items(), (None, sum(sources.values(), Counter()))]:
            total = sum(own[t] for t in kept) + len(kept)
            chance[name] = {t: 1 + 1_000_000_000 * (own[t] + 1) // total for t in kept}
        f = lambda p, q: (p - q) ** 2 // q
        for name, own in sources.items():
            p = chance[name]
            pairs = [(-sum(f(p[t], chance[other][t]) for t in kept), other.encode()) for other in sources if other != name]
            terms = [(-f(p[t], chance[None][t]), t.encode()) for t in kept if own[t] and p[t] > chance[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                yield from ((lang, name, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found))


@pytest.mark.parametrize("block", [source_divergence.BLOCK, 40])
def test_source_divergence(docs, rows, block, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK", block)
    assert sorted(map(tuple, source_divergence.audit_sources(docs).collect())) == sorted(plain_divergence(rows))


def test_terms_of_equal_value_are_cut_at_the_limit(spark):
    made = [(i, " ".join(f"w{chr(97 + j // 26)}{chr(97 + j % 26)}" for j in range(i % 2 * 300, 300 + i % 2 * 300)), "en", f"s{i % 2}") for i in range(6)]
    got = source_divergence.audit_sources(spark.createDataFrame(made, "doc_id long, text string, lang string, source string"))
    assert sorted(map(tuple, got.collect())) == sorted(plain_divergence(made))


def test_filter_interactions(spark, docs, rows):
    marks = [(i, int(i % 3 == 0), int(i % 7 == 0)) for i in range(0, 125, 2)] + [(0, 0, 0), (None, 1, 1), (4, None, None)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    good, toxic = ({r[0] for r in marks if r[at] == 1} for at in (1, 2))
    wanted = Counter()
    columns = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    for doc_id, text, _, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                  "D": bool(re.search("[#$%&*|]", text)), "E": any(r[0] < doc_id and (r[1] or "") == text for r in rows)}
        for order in permutations("ABCDE"):
            there = True
            for step, letter in enumerate(order, 1):
                fails, place = failed[letter], (source or "", "".join(order), step)
                found = (there and not fails, there and fails, not there and fails, fails and sum(failed.values()) == 1,
                         there and fails and doc_id in good, there and fails and doc_id in toxic)
                wanted.update({(*place, column): int(x) for column, x in zip(columns, found)})
                wanted[place[0], letter, "shapley"] += found[1]
                there = there and not fails
    got = filter_interactions.audit_filters(docs, labels).collect()
    assert len(got) == 600 * len({r[3] or "" for r in rows})
    for r in got:
        place = (r.part, r.filter_order, r.step)
        assert {c: r[c] for c in columns} == {c: wanted[*place, c] for c in columns}
        assert r.shapley == wanted[r.part, r.filter_order[r.step - 1], "shapley"]


def test_matrix_holds_every_word(spark, docs, rows):
    matrix, dictionary = filter_interactions.document_terms(docs)
    names = {r.number: r.word for r in dictionary.collect()}
    found = {}
    for shard in matrix.collect():
        start = 0
        for key, end in zip(shard["keys"], shard.row_ends):
            found[key.doc_id] = {names[c]: n for c, n in zip(shard.columns[start:end], shard.counts[start:end])}
            start = end
    assert found == {r[0]: Counter(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}


def test_empty_tables_and_nulls(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    none, odd = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([(None,) * 6] * 3, DOCUMENTS)
    assert [f(none).count() for f in (piece_agenda.round_trip_digests, source_divergence.audit_sources)] == [0, 0]
    assert filter_interactions.audit_filters(none, labels).count() == 0
    assert piece_agenda.round_trip_digests(odd).count() == 3 and source_divergence.audit_sources(odd).count() == 0
    last = filter_interactions.audit_filters(odd, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (last.part, last.kept, last.removed) == ("", 3, 0)
