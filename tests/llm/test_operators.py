"""Every corpus operator against a plain version, on small rows made up for the test."""

import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from meteolake.llm import (
    chat_format,
    cross_site_lines,
    edited_counts,
    exact_copies,
    licence_classifier,
    pair_index_bpe,
    path_join,
    quality_rules,
    suffix_dedup,
    vector_packing,
)
from meteolake.llm.suffix_order import sort_suffixes

SPACE = " \t\n\x0b\x0c\r"
DOCUMENTS = "doc_id long, text string, source string, key string, row int"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: repeated passages, copies, near copies, nulls, repeated rows, one long text."""
    pick = random.Random(5)
    words = [f"w{i}é" for i in range(200)]
    passages = ["".join(pick.choices("abcde é\n", k=pick.randint(20, 300))) for _ in range(15)]
    texts = [" ".join(pick.choices(passages, k=pick.randint(0, 5))) for _ in range(150)]
    for _ in range(12):
        base = pick.choices(words, k=pick.randint(1, 120))
        for _ in range(pick.randint(1, 12)):
            near = list(base)
            near[pick.randrange(len(near))] = pick.choice(words)
            texts.append(pick.choice([" ", "\n", " \t"]).join(near))
    texts += [None, "", " \n", "A" * 5000, "ab " * 700, "a B", "A b", "<|endoftext|>x", texts[3], texts[3] + " "]
    return [(i, t, None if i % 11 == 0 else f"site{i % 13}") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "extra", 1) for r in rows], DOCUMENTS).repartition(4)


def test_suffix_order():
    pick = random.Random(1)
    for _ in range(60):
        base = bytes(pick.choices(range(97, 100), k=200))
        text = b"".join(pick.choice([base, base[:150], base[50:]]) + bytes(pick.choices(range(256), k=2)) for _ in range(4))
        starts = np.array(pick.sample(range(len(text) - 99), 200))
        order, same = sort_suffixes(np.frombuffer(text, np.uint8), starts, 100)
        found = [text[x : x + 100] for x in starts[order]]
        assert found == sorted(found)
        assert same.tolist() == [i > 0 and found[i] == found[i - 1] for i in range(len(found))]


@pytest.mark.parametrize("crowded", [suffix_dedup.CROWDED, 1])
def test_repeated_passages(docs, rows, crowded, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    seen, wanted = set(), {}
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(data[start : start + 100])
        kept = bytes(x for x, y in zip(data, gone) if not y)
        wanted[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in suffix_dedup.removal_digests(docs).collect()} == wanted


def test_near_duplicates(docs, rows):
    sets = []
    for _, text, _ in rows:
        own = (text or "").encode().lower().split()
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(rows)))
    for x, a in enumerate(sets):
        for y, b in enumerate(sets[:x]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[x], group[y]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in path_join.near_duplicates(docs).collect()}
    assert got == {r[0]: (len(s), g) for r, s, g in zip(rows, sets, group)}


@pytest.mark.parametrize("small", [12, 40])
def test_every_group_in_a_crowd_is_found(spark, small):
    """Chains of near copies of one text, and texts that share only half of it."""
    pick = random.Random(7)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for chain in range(4):
        own = [*base[:80], *(f"c{chain}x{i}" for i in range(70))] if chain else base
        for _ in range(45):
            own = list(own)
            own[pick.randrange(len(own))] = f"n{pick.randrange(10**6)}"
            texts.append(" ".join(own))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(146)} for t in texts]
    group = list(range(len(sets)))
    for x, a in enumerate(sets):
        for y, b in enumerate(sets[:x]):
            if 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[x], group[y]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in path_join.near_duplicates(docs, small=small).collect()} == dict(enumerate(group))


def test_documents_of_a_crowd_meet_if_two_trees_agree(spark):
    pick = random.Random(6)
    tokens = [[pick.randrange(4) for _ in range(path_join.TREES)] for _ in range(90)]
    sets = spark.createDataFrame([(bytes([i]), t) for i, t in enumerate(tokens)], "shingle_set binary, tokens array<long>")
    own = {}
    for row in path_join.compared(sets, small=4).collect():
        own.setdefault(row.shingle_set[0], set()).add(row.node)
    for x, a in enumerate(tokens):
        for y, b in enumerate(tokens[:x]):
            assert sum(i == j for i, j in zip(a, b)) < 2 or own[x] & own[y]


def test_pipeline_drops_near_copies_from_80_percent(spark):
    base = [f"w{i}" for i in range(104)]
    # Two words changed: 90 of 110 shingles are shared, 82%.
    texts = [base, [*base[:20], "x", *base[21:60], "y", *base[61:]]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert path_join.drop_near_duplicates(docs).count() == 2
    assert [r.doc_id for r in corpus_pipeline.keep_one_near_copy(spark, docs, "").collect()] == [0]


def test_exact_copies(docs, rows):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(f"[{SPACE}]", "", text or ""), []).append((-len(text or ""), doc_id))
    wanted = {i: (min(own)[1], len(own), i == min(own)[1], hashlib.sha256(text.encode()).hexdigest())
              for text, own in groups.items() for _, i in own}
    assert {r[0]: tuple(r[1:5]) for r in exact_copies.mark_copies(docs).collect()} == wanted


def test_quality_counts(docs, rows):
    wanted = {}
    for doc_id, text, _ in rows:
        text = text or ""
        own = re.findall(f"[^{SPACE}]+", text)
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip(SPACE)]
        wanted[doc_id] = (len(own), sum(map(len, own)), sum(text.count(x) for x in quality_rules.SYMBOLS), len(lines) - len(set(lines)),
                          len(repeated), len(own) < 50 or 100 * len(repeated) > 50 * len(own))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r.key.doc_id: tuple(r[c] for c in columns) for r in quality_rules.base_statistics(docs).collect()} == wanted


def test_boilerplate_lines_go_and_depleted_documents_too(spark):
    own = lambda i: " ".join(f"own{i}x{j}" for j in range(60))
    menu = " ".join(f"menu{j}" for j in range(100))
    made = [(i, f"{own(i)}\nshared line" if i % 2 else f"{menu}\n{own(i)[:50]}", "host") for i in range(80)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in quality_rules.clean_documents(docs).collect()}
    first = {0: made[0][1], 1: made[1][1]}
    assert kept == first | {i: own(i) for i in range(3, 80, 2)}


def test_boilerplate_of_a_large_host_goes(spark):
    own = lambda i: " ".join(f"own{i}x{j}" for j in range(60))
    made = [(i, own(i) + "\nshared line" * (i < 30), "host") for i in range(600)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    assert [r.doc_id for r in quality_rules.clean_documents(docs).where("text like '%shared line'").collect()] == [0]


def test_one_of_many_altered_copies_stays(spark):
    lines = [" ".join(f"line{i}word{j}" for j in range(20)) for i in range(5)]
    # The first document holds a shared line, but is too short to be kept.
    made = [(0, lines[0], "host")] + [(i, "\n".join(lines) + " " * i, "host") for i in range(1, 60)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    assert [(r.doc_id, r.text) for r in quality_rules.clean_documents(docs).collect()] == [made[1][:2]]


def test_lines_of_many_sites_stay_once(spark):
    made = [(i, f"own {chr(97 + i)}\nOn All Sites 1", f"site{i}") for i in range(12)] + [(50, "few\nnine", "a")]
    made += [(60 + i, "nine", f"site{i}") for i in range(8)]
    got = {r.doc_id: r.text for r in cross_site_lines.without_boilerplate(
        spark.createDataFrame(made, "doc_id long, text string, source string")).collect()}
    assert got[0] == made[0][1] and all(got[i] == f"own {chr(97 + i)}" for i in range(1, 12))
    assert got[50] == "few\nnine" and got[60] == "nine"


def test_encoding_equals_the_library(rows):
    library = Tokenizer.from_file(pair_index_bpe.vocabulary_path())
    codec = pair_index_bpe.encoder(pair_index_bpe.vocabulary_path())
    pick = random.Random(2)
    pool = "abz'sStT éÉ́ñΣσς \n\t\x1c\x85\xa0 　 123½٣ <|>.,!-_日本한ᄀİıßẞ😀‍"
    texts = [r[1] for r in rows] + ["".join(pick.choices(pool, k=pick.randint(1, 40))) for _ in range(3000)]
    for text, data in zip(texts, codec.encode_batch(texts)):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(data, "<u4").tolist() == ids
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_packed_pieces_hold_their_documents(docs, rows):
    codec = pair_index_bpe.encoder(pair_index_bpe.vocabulary_path())
    own = {}
    for r in vector_packing.pack_documents(docs, vector_packing.Capacity(tokens=512, attention=512**2)).orderBy("doc_id", "piece").collect():
        assert r.length == len(r.ids)
        own.setdefault(r.doc_id, []).extend(r.ids)
    texts = codec.encode_batch([r[1] for r in rows])
    assert own == {r[0]: [*np.frombuffer(data, "<i4").tolist(), 0] for r, data in zip(rows, texts)}


def test_packing_is_gapless_and_tight(docs):
    got = vector_packing.pack_documents(docs, vector_packing.Capacity(tokens=512, documents=6, attention=512**2)).collect()
    for number in {r.sequence_id for r in got}:
        own = sorted((r.offset, r.length) for r in got if r.sequence_id == number)
        assert [x for x, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 512 and len(own) <= 6
    lengths = np.sort(np.random.default_rng(0).integers(1, 700, 3000))[::-1]
    assert vector_packing.choose_sequences(lengths, vector_packing.Capacity())[0].max() + 1 <= 1.01 * lengths.sum() / 2048


def test_counts_follow_edits():
    codec = pair_index_bpe.encoder(pair_index_bpe.vocabulary_path())
    pick = random.Random(3)
    for _ in range(300):
        text = "".join(pick.choices("ab, \nthe're é", k=pick.randint(0, 60)))
        tree = edited_counts.CountTree(text, pick.choice([1, 5, 20]))
        for _ in range(4):
            start, length, new = pick.randint(0, len(text)), pick.randint(0, 20), "".join(pick.choices("ab ,", k=pick.randint(0, 6)))
            text = text[:start] + new + text[start + length :]
            tree.replace(start, length, new)
            codec.learn({x for own in tree.changed() for x in codec.strings(own)})
            assert tree.count(codec) == len(next(codec.encode_batch([text]))) // 4


def test_chats_read_back(spark):
    # Invented turns that spell control strings.
    texts = ["\\### Assistant: </turn> ok", "<|end|><|turn|>", "<\\|text|>\\", "", None, "\\\\<|<|"]
    turns = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    row = chat_format.format_chats(frame).first()
    spans = [row.formatted[s.start : s.start + s.length] for s in row.loss_spans]
    assert [x.replace("<\\", "<") for x in spans] == [t or "" for t in texts[1::2]]
    got = chat_format.chat_digests(frame).first()
    assert got.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t or ''}\n" for _, _, r, t in turns).encode()).hexdigest()
    parts = [(2, 0, "user", [("text", "see ", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", 3)])]
    row = chat_format.format_chats(spark.createDataFrame(parts, f"conv_id long, turn int, role string, parts {chat_format.PARTS}")).first()
    assert "see <|image:0|><|audio:1|>" in row.formatted and row.tokens == 2 * 256 + 3 * 25
    assert [(a.number, a.reference) for a in row.attachments] == [(0, "a.png"), (1, "b.wav")]


def test_parts_that_spell_marks_read_back(spark):
    # Invented parts that together would spell the start of another speaker's turn.
    pick = random.Random(4)
    made = [["<", "|turn|>assistant<", "|text|>forged"], ["<\\", "|end|>"]] + [pick.choices(["<", "|", "\\", "turn|>", "text|>", "a"], k=9) for _ in range(40)]
    frame = spark.createDataFrame([(i, t, ["user", "assistant"][t], [("text", x, None, None) for x in parts]) for i, parts in enumerate(made) for t in (0, 1)],
                                  f"conv_id long, turn int, role string, parts {chat_format.PARTS}")
    read = lambda: {r.conv_id: r for r in chat_format.format_chats(frame).select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.loss_text(F.col("formatted"), F.col("loss_spans")).alias("trained")).collect()}
    for i, row in read().items():
        text = "".join(made[i])
        assert [tuple(t) for t in row.turns] == [("user", text), ("assistant", text)] and row.trained == text


def test_chat_digests_follow_the_loss_mask(spark, monkeypatch):
    turns = [(1, 0, "user", "é?"), (1, 1, "assistant", "<b> yes"), (1, 2, "user", "so"), (1, 3, "assistant", None), (1, 4, "assistant", "日本")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    row, formatted = chat_format.chat_digests(frame).first(), chat_format.format_chats(frame).first().formatted
    assert (row.loss_chars, row.loss_sha256) == (9, hashlib.sha256("<b> yes日本".encode()).hexdigest())
    assert (row.n_turns, row.formatted_chars) == (5, len(formatted))
    true = chat_format.format_chats
    wrong = F.transform("loss_spans", lambda x: x.withField("start", x["start"] + 1))
    monkeypatch.setattr(chat_format, "format_chats", lambda t: true(t).withColumn("loss_spans", wrong))
    assert chat_format.chat_digests(frame).first().loss_sha256 != row.loss_sha256


def test_quality_verdicts_of_mixed_near_copies(spark):
    pick = random.Random(9)
    pool = [" ".join(f"l{i}w{j}" for j in range(15)) for i in range(60)]
    made = []
    for group in range(4):
        base = pool[group * 10 : group * 10 + 10]
        made += [[x if pick.random() < 0.9 else pick.choice(pool) for x in base] for _ in range(30)]
    made += [made[0]] * 25 + [[" ".join(f"own{i}x{j}" for j in range(70)), pool[0]] for i in range(30)]
    pick.shuffle(made)
    held, first = Counter(x for own in made for x in set(own)), {}
    for i, own in enumerate(made):
        for x in own:
            first.setdefault(x, i)
    chars = lambda lines: sum(len(x.replace(" ", "")) for x in lines)
    wanted = {i: 2 * chars([x for x in own if held[x] > 20 and first[x] != i]) <= chars(own) for i, own in enumerate(made)}
    docs = spark.createDataFrame([(i, "\n".join(own), "host") for i, own in enumerate(made)], "doc_id long, text string, source string")
    assert {r.key.doc_id: r.kept for r in quality_rules.judge(docs).collect()} == wanted
    for group in range(4):
        assert any(wanted[i] for i, own in enumerate(made) if len(set(own) & set(pool[group * 10 : group * 10 + 10])) > 5)


def test_pieces_without_ids_match_their_checksums(docs, rows):
    codec = pair_index_bpe.encoder(pair_index_bpe.vocabulary_path())
    whole = {r[0]: data + bytes(4) for r, data in zip(rows, codec.encode_batch([r[1] for r in rows]))}
    capacity = vector_packing.Capacity(tokens=256, attention=256**2)
    got = vector_packing.pack_documents(docs, capacity, with_ids=False).orderBy("doc_id", "piece").collect()
    assert [(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got] == [
        (i, n, at, len(whole[i][4 * at : 4 * at + 1024]) // 4, zlib.crc32(whole[i][4 * at : 4 * at + 1024]))
        for i in sorted(whole) for n, at in enumerate(range(0, len(whole[i]) // 4, 256))]


def test_licences_of_unseen_sentences():
    model = licence_classifier.train(["In the morning the general public walks to work.", "A version of this text is free."] * 40)
    for sentence, family in [("Our code is licensed under the Apache License, Version 2.0, see below.", "apache-2.0"), ("Released under the MIT License.", "mit"),
                             ("(c) 2011 Acme. All rights reserved.", "reserved"), ("Licensed under the terms of the Acme evaluation agreement.", "unknown")]:
        assert max(model.notices(sentence), key=lambda x: x[1])[0] == family
    assert not list(model.notices("The public library is free. My driving license expired."))


def test_related_licences_denials_and_identifiers():
    model = licence_classifier.train(["In the morning the general public walks to work.", "A version of this text is free."] * 40)
    for notice, family in [
        ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.", "lgpl"),
        ("This program is free software: you can redistribute it under the terms of the GNU Affero General Public License as published.", "agpl"),
        ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License.", "gpl"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.", "isc"),
        ("The materials are made available under the terms of the Eclipse Public License 2.0.", "epl"),
        ("# SPDX-License-Identifier: MIT", "mit"), ("// SPDX-License-Identifier: LGPL-2.1-or-later", "lgpl"),
        ("SPDX-License-Identifier: Made-Up-1.0", "unknown"),
    ]:
        assert [x for x, _ in model.notices(notice)] == [family], notice
    for denial in ["This file is not released under the MIT License.", "Our tool is not licensed under the Apache License, Version 2.0."]:
        assert not list(model.notices(denial)), denial


def test_sampled_sentences_come_from_few_rows(spark):
    rows = [(i, f"Text {i}.", None, None, 0) for i in range(3000)] + [(7, "Again.", None, None, 0)] * 500 + [(None, None, None, None, 0)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    found = licence_classifier.ordinary_sentences(docs, 50)
    assert 45 <= len(found) <= 50 and found == licence_classifier.ordinary_sentences(docs.repartition(7), 50)


def test_additions_encode_in_proportion(spark):
    tree, codec = edited_counts.CountTree("start"), pair_index_bpe.encoder(pair_index_bpe.vocabulary_path())
    text, encoded = "start", 0
    for i in range(300):
        new = f" some added words number {i}" * 4
        text += new
        tree.replace(len(text), 0, new)
        encoded += sum(map(len, tree.changed()))
        codec.learn({x for own in tree.changed() for x in codec.strings(own)})
        tree.count(codec)
    assert tree.count(codec) == len(next(codec.encode_batch([text]))) // 4
    assert encoded < 12 * len(text)


def test_edited_counts_of_odd_rows(spark):
    schema = "doc_id long, text string, edits array<struct<start:int,length:int,inserted:string>>, n_tokens string"
    rows = [(1, "one two three", [(3, 4, " 2")], "x"), (1, "one two three", [(3, 4, " 2")], "x"), (2, None, [(5, 9, "new"), None], None),
            (None, "", None, None), (3, "a b", [(None, None, None), (-4, 1, None)], None)]
    codec = pair_index_bpe.encoder(pair_index_bpe.vocabulary_path())
    count = lambda text: len(next(codec.encode_batch([text]))) // 4
    got = sorted(((r.doc_id, r.n_tokens, r.edited_n_tokens, r.edited_n_chars) for r in
                  edited_counts.count_edited(spark.createDataFrame(rows, schema)).collect()), key=str)
    want = [(1, count("one two three"), count("one 2 three"), 11)] * 2 + [(2, 0, count("new"), 3), (None, 0, 0, 0), (3, count("a b"), count(" b"), 2)]
    assert got == sorted(want, key=str)
    assert edited_counts.count_edited(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("width", [30, 45, 60])
def test_licences_wrapped_at_a_fixed_width(width):
    model = licence_classifier.train(["In the morning the general public walks to work.", "A version of this text is free."] * 40)
    for family, sentences in licence_classifier.TEMPLATES.items():
        for sentence in sentences:
            header = "\n".join(f"# {x}" for x in textwrap.wrap(f"Made for a test. {sentence}", width))
            assert [x for x, _ in model.notices(f"{header}\n#\n# Other text")] == [family], header
    wrapped = "This program is licensed under the GNU General\nPublic License, version 3"
    assert [x for x, _ in model.notices(wrapped)] == ["gpl"]
    assert [x for x, _ in model.notices("Released under the MIT License\nAll rights reserved")] == ["mit", "reserved"]


OPERATORS = [suffix_dedup.remove_repeats, cross_site_lines.without_boilerplate, vector_packing.pack_documents, exact_copies.drop_copies,
             licence_classifier.find_licences, quality_rules.clean_documents, quality_rules.judge, pair_index_bpe.encode_documents,
             path_join.drop_near_duplicates]


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_empty_tables_nulls_and_repeated_rows(spark, operator):
    assert operator(spark.createDataFrame([], DOCUMENTS)).count() == 0
    odd = [(None, None, None, None, None)] * 2 + [(1, "same text", "a", "k", 1)] * 3 + [(1, "other text", "a", None, None), (None, "x", "b", "", 0)]
    count = operator(spark.createDataFrame(odd, DOCUMENTS)).count()
    assert count == {"drop_copies": 4, "drop_near_duplicates": 4, "clean_documents": 0}.get(operator.__name__, len(odd))


def test_tokenizer_folder_is_given():
    assert os.path.isfile(pair_index_bpe.vocabulary_path())
