"""Licence notices found by a trained classifier and confirmed against templates.

Every sentence of every text is scored by a logistic regression over word n-grams.  The model
is trained on variants of the templates below and on sentences of a bounded sample of the
corpus.  Its probabilities are calibrated on held-out examples.  A sentence that reads like a
licence but like no single family, or whose words do not match the family's templates, counts
as 'unknown'.

A sentence may be wrapped over several lines of a paragraph; blank lines, and lines of marks only,
end it.  Lines are read together where each end adds to the wording of one family, so notices on
lines of their own stay apart.

A sentence that says a work is not under a licence is no notice.

Only n-grams of the templates carry weight, so a sentence without any of them needs no scoring.
A null or empty text has no notices.  Repeated rows are read one by one.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.pair_index_bpe import slices

#: Typical wording of each family's notices.
TEMPLATES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0", "Distributed under the Apache 2.0 license",
                   "You may not use this file except in compliance with the Apache License"],
    "bsd": ["Licensed under the BSD 3-Clause License", "Released under the BSD license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "cc-by": ["Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GPL version 2 or later",
            "You can redistribute it under the terms of the GNU General Public License"],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1", "Licensed under the LGPL version 3 or later",
             "You can redistribute it under the terms of the GNU Lesser General Public License"],
    "agpl": ["Licensed under the GNU Affero General Public License, version 3", "Licensed under the AGPL version 3 or later",
             "You can redistribute it under the terms of the GNU Affero General Public License"],
    "isc": ["Released under the ISC License",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"],
    "epl": ["Made available under the terms of the Eclipse Public License 2.0"],
    "mit": ["Released under the MIT License", "Licensed under the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0"],
    "public-domain": ["Released into the public domain", "Dedicated to the public domain under CC0 1.0"],
    "reserved": ["All rights reserved", "Copyright 2024 by the authors, all rights reserved"],
}
#: Identifiers that stand for a family after `SPDX-License-Identifier:`.
IDENTIFIERS = {
    "apache-2.0": ["Apache-2.0"], "bsd": ["BSD-2-Clause", "BSD-3-Clause"], "cc-by": ["CC-BY-4.0"], "cc-by-nc": ["CC-BY-NC-4.0"],
    "cc-by-sa": ["CC-BY-SA-4.0"], "gpl": ["GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"],
    "lgpl": ["LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "agpl": ["AGPL-3.0-only", "AGPL-3.0-or-later"], "isc": ["ISC"], "epl": ["EPL-2.0"], "mit": ["MIT"], "mpl-2.0": ["MPL-2.0"],
    "public-domain": ["CC0-1.0", "Unlicense"],
}
for _family, _names in IDENTIFIERS.items():
    TEMPLATES[_family] += [f"SPDX-License-Identifier: {x}" for x in _names]
#: Words that "not" before them turns into the opposite.
GRANTED = re.compile(r"\b(licensed|released|distributed|dedicated|subject|made available)\b", re.IGNORECASE)
#: Wording that shares words with licences; the first group is a licence of no listed family.
UNLISTED = ["Licensed under the terms of the vendor evaluation agreement", "Distributed under a custom research license",
            "Use is permitted under the terms of the supplier contract", "Licensed for internal use only"]
ORDINARY = ["The driver lost his license in May", "The public was free to use the general room", "A copy of the work is in the library",
            "All seats were reserved", "The version was released under pressure", "He reserved all rights to complain"]
NONE, UNKNOWN = "none", "unknown"
FAMILIES = [NONE, UNKNOWN, *TEMPLATES]
SENTENCE = re.compile(r"(?<=[.!?;])\s+|\n+")
#: Ends of sentences and paragraphs; a word that was split at its hyphen.
PASSAGE = re.compile(r"(?<=[.!?;])\s+|\n(?:[^\w\n]*\n)+")
HYPHEN = re.compile(r"(?<=\w-)\n[^\w\n]*(?=\w)")
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
#: Documents whose sentences serve as examples of ordinary text.
SAMPLED_DOCUMENTS = 300


def grams(sentence: str) -> set[str]:
    words = WORD.findall(sentence.lower())
    return {" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


@dataclass
class Model:
    """Weights of each n-gram per family, the temperature of its probabilities, and when to trust them."""

    place: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_probability: float = 0.6
    least_match: float = 0.6

    def __post_init__(self) -> None:
        self.first_words = {g for g in self.place if " " not in g}
        self.templates = {family: [grams(x) for x in own] for family, own in TEMPLATES.items()}
        self.longest = max(len(x.split()) for own in TEMPLATES.values() for x in own)

    def probabilities(self, sentences: list[set[str]]) -> np.ndarray:
        scores = np.array([self.bias + self.weights[[self.place[g] for g in x if g in self.place]].sum(axis=0) for x in sentences])
        scores = np.exp((scores - scores.max(axis=1, keepdims=True)) / self.temperature)
        return scores / scores.sum(axis=1, keepdims=True)

    def classify(self, sentence: str) -> tuple[str, float]:
        """The family, 'unknown' or 'none', and the probability of that answer."""
        own = grams(sentence)
        chances = self.probabilities([own])[0]
        if chances[0] >= 0.5:
            return NONE, float(chances[0])
        best = int(np.argmax(chances[1:])) + 1
        family = FAMILIES[best]
        if family != UNKNOWN and chances[best] >= self.least_probability:
            match, common = self.match(own, family), {x: max(len(own & t) for t in known) for x, known in self.templates.items()}
            # Unless a template is complete, the wording must share more with this family than with any other.
            if match >= self.least_match and (match == 1 or common.pop(family) > max(common.values())):
                return family, float(chances[best])
        return UNKNOWN, float(1 - chances[0])

    def match(self, own: set[str], family: str) -> float:
        """The largest share of one of the family's templates that the n-grams hold."""
        return max((len(own & t) / len(t) for t in self.templates.get(family, ())), default=0)

    def notices(self, text: str) -> Iterator[tuple[str, float]]:
        for passage in PASSAGE.split(HYPHEN.sub("", text)):
            if not self.first_words.isdisjoint(WORD.findall(passage.lower())):
                yield from self.wrapped_notices([x for x in passage.split("\n") if x])

    def wrapped_notices(self, lines: list[str]) -> Iterator[tuple[str, float]]:
        """Notices in the lines of one passage, each read over as many lines as add to its wording."""
        touched = [not self.first_words.isdisjoint(WORD.findall(x.lower())) for x in lines]
        at = 0
        while at < len(lines):
            (family, chance), end = self.classify(lines[at]) if touched[at] else (NONE, 1.0), at + 1
            between = 0
            for stop in range(at + 2, len(lines) + 1):
                if between > self.longest:
                    break
                between += max(1, len(WORD.findall(lines[stop - 1])))
                if touched[stop - 1] or touched[at]:
                    longer, surer = self.classify(" ".join(lines[at:stop]))
                    whole, *parts = (self.match(grams(" ".join(x)), longer) for x in (lines[at:stop], lines[at + 1 : stop], lines[at : stop - 1]))
                    if whole > max(parts) and family in (NONE, UNKNOWN, longer):
                        family, chance, end = longer, surer, stop
            if family != NONE:
                yield family, chance
            at = end


def denials() -> list[str]:
    """Sentences that deny what a template grants, which are no notices."""
    found = [(x, GRANTED.search(x)) for own in TEMPLATES.values() for x in own]
    return [f"This file is not {x[0].lower()}{x[1:]}" if not at.start() else f"{x[: at.start()]}not {x[at.start() :]}" for x, at in found if at]


def examples(ordinary: list[str], seed: int = 0) -> tuple[list[set[str]], np.ndarray]:
    """Varied template sentences and ordinary ones, with the place of their family in FAMILIES."""
    rng = np.random.default_rng(seed)
    listed = [(family, x) for family, own in TEMPLATES.items() for x in own] + [(NONE, x) for x in denials()]
    rows = [(NONE, x) for x in ordinary]
    for family, sentence in listed + [(UNKNOWN, x) for x in UNLISTED] + [(NONE, x) for x in ORDINARY]:
        for _ in range(24):
            words = sentence.split()
            if len(words) > 5 and rng.random() < 0.3:
                del words[rng.integers(len(words))]
            around = ordinary[rng.integers(len(ordinary))].split() if ordinary else []
            if rng.random() < 0.4:
                words = around[: rng.integers(1, 6)] + words
            if rng.random() < 0.4:
                words += around[-rng.integers(1, 12) :]
            rows.append((family, " ".join(words)))
    return [grams(x) for _, x in rows], np.array([FAMILIES.index(f) for f, _ in rows])


def train(ordinary: list[str], rounds: int = 400) -> Model:
    """Fit the regression on most examples and its temperature on the rest.

    N-grams that more than one in a hundred ordinary sentences hold get no weight.
    """
    known = set().union(*(grams(x) for own in [*TEMPLATES.values(), UNLISTED, ORDINARY] for x in own))
    known |= {g for x in denials() for g in grams(x) if "not " in g}
    ordinary = [x for x in ordinary if not any(len(grams(x) & grams(t)) > 0.5 * len(grams(t)) for own in TEMPLATES.values() for t in own)]
    common: dict[str, int] = {}
    for x in ordinary:
        for g in grams(x) & known:
            common[g] = common.get(g, 0) + 1
    place = {g: i for i, g in enumerate(sorted(g for g in known if common.get(g, 0) <= 0.01 * len(ordinary)))}
    rows, labels = examples(ordinary)
    features = np.zeros((len(rows), len(place)))
    for i, row in enumerate(rows):
        features[i, [place[g] for g in row if g in place]] = 1
    held = np.arange(len(rows)) % 5 == 0
    wanted = np.eye(len(FAMILIES))[labels]
    weight = 1 / np.bincount(labels, minlength=len(FAMILIES))[labels]
    weight[labels == 0] *= 4
    weight = (weight / weight[~held].sum())[:, None]
    model = Model(place, np.zeros((len(place), len(FAMILIES))), np.zeros(len(FAMILIES)))
    for _ in range(rounds):
        scores = features[~held] @ model.weights + model.bias
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (chances / chances.sum(axis=1, keepdims=True) - wanted[~held]) * weight[~held]
        model.weights -= 8 * (features[~held].T @ error + 1e-5 * model.weights)
        model.bias -= 8 * error.sum(axis=0)
    scores = features[held] @ model.weights + model.bias

    def loss(temperature: float) -> float:
        own = scores / temperature
        own = own - own.max(axis=1, keepdims=True)
        return float(-(weight[held, 0] * (own - np.log(np.exp(own).sum(axis=1, keepdims=True)))[np.arange(held.sum()), labels[held]]).sum())

    model.temperature = min(np.linspace(1, 5, 41).tolist(), key=loss)
    return model


def ordinary_sentences(docs: DataFrame, documents: int = SAMPLED_DOCUMENTS) -> list[str]:
    """Sentences of a fixed sample of documents, ten from each at most, 400 characters each at most.

    Ids are hashed into as many groups as documents are wanted, and the smallest hash of each group is
    picked.  So only one number per group and the picked texts reach the driver, however large the table.
    """
    number = F.xxhash64("doc_id")
    texts = docs.where("text is not null")
    picked = [r[1] for r in texts.groupBy(F.pmod(number, F.lit(documents))).agg(F.min(number)).collect()]
    sample = (texts.where(number.isin(picked)).groupBy("doc_id").agg(F.min(F.substring("text", 1, 4000)).alias("text"))
              .orderBy("doc_id").collect())
    return [x[:400] for row in sample for x in SENTENCE.split(row["text"])[:10] if x]


def find_licences(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """One row per document: its notices' families, the surest one and its probability.

    `licence` is null without a notice; `licences` lists each family once, in order of the alphabet.
    """
    model = model or train(ordinary_sentences(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch["text"].to_pylist():
                found = list(model.notices(text or ""))
                family, chance = max(found, key=lambda x: (x[0] != UNKNOWN, x[1], x[0]), default=(None, None))
                rows.append((family, chance, len(found), sorted({x for x, _ in found})))
            kinds = [pa.string(), pa.float64(), pa.int32(), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(x, k) for x, k in zip(zip(*rows), kinds))],
                                             ["doc_id", "licence", "probability", "n_notices", "licences"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, licence string, probability double, n_notices int, licences array<string>")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return find_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
