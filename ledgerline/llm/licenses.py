"""Licence notices in documents, found through a positional index of rare words.

Every notice is a sequence of words.  The index holds, for each licence word,
the notices and the places where it stands.  A document is looked up by the
rarest words only, by their frequency over all documents; the places of the
others must agree with the start that a rare word implies, and the notice's key
phrases must stand there word for word.  The full text of a licence consists of
several passages, which are looked up alike and must all stand there in order;
names and years may come between them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import ALPHANUMERIC_LOWER, Words, word_runs

#: Phrases that name a licence family; each place counts.
FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Short notices by licence: the wording, and the key phrase that must stand in it unchanged.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "public license version 3"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-nd-4.0", "licensed under cc by nd 4 0", "cc by nd 4 0"),
]
#: Passages of full licence texts and file headers: the wording, and the key phrase that must stand in it unchanged.
PASSAGES = {
    "mit grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
        "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense "
        "and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
        "deal in the software without restriction"),
    "mit condition": (
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
        "all copies or substantial portions"),
    "mit disclaimer": (
        "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability "
        "fitness for a particular purpose and noninfringement",
        "without warranty of any kind"),
    "isc grant": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies",
        "with or without fee"),
    "isc disclaimer": (
        "the software is provided as is and the author disclaims all warranties with regard to this software "
        "including all implied warranties of merchantability and fitness",
        "disclaims all warranties"),
    "bsd source": (
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
        "redistributions of source code must retain"),
    "bsd binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
        "in the documentation and or other materials provided with the distribution",
        "redistributions in binary form must reproduce"),
    "bsd names": (
        "may be used to endorse or promote products derived from this software without specific prior written permission",
        "endorse or promote products"),
    "bsd disclaimer": (
        "as is and any express or implied warranties including but not limited to the implied warranties of merchantability "
        "and fitness for a particular purpose are disclaimed",
        "any express or implied warranties"),
    "apache grant": (
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
        "except in compliance with the license"),
    "apache disclaimer": (
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis "
        "without warranties or conditions of any kind either express or implied",
        "required by applicable law or agreed to in writing"),
    "gpl 2 grant": (
        "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license "
        "or at your option any later version",
        "either version 2 of the license"),
    "gpl 3 grant": (
        "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license "
        "or at your option any later version",
        "either version 3 of the license"),
    "gpl disclaimer": (
        "is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability "
        "or fitness for a particular purpose",
        "in the hope that it will be useful"),
}
#: Full texts by licence: their passages in order.  Where all passages of one text are among another's, the longer text counts alone.
FULL_TEXTS = {
    "mit-text": ("mit grant", "mit condition", "mit disclaimer"),
    "isc-text": ("isc grant", "isc disclaimer"),
    "bsd-2-clause-text": ("bsd source", "bsd binary", "bsd disclaimer"),
    "bsd-3-clause-text": ("bsd source", "bsd binary", "bsd names", "bsd disclaimer"),
    "apache-2.0-text": ("apache grant", "apache disclaimer"),
    "gpl-2.0-or-later-text": ("gpl 2 grant", "gpl disclaimer"),
    "gpl-3.0-or-later-text": ("gpl 3 grant", "gpl disclaimer"),
}
#: The rarest words of a notice by which it is looked up, and the share of its words that must agree.
LOOKED_UP = 3
LEAST_SHARE = 0.7


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[str, ...]
    key: tuple[str, ...]
    family: bool


TEMPLATES = [Template(label, tuple(phrase.split()), tuple(phrase.split()), True) for phrase, label in FAMILIES.items()] + [
    Template(label, tuple(text.split()), tuple(key.split()), False) for label, text, key in [*NOTICES, *((name, *passage) for name, passage in PASSAGES.items())]]
#: Names of the templates that make up each notice.
PARTS = {label: (label,) for label, _, _ in NOTICES} | FULL_TEXTS
VOCABULARY = sorted({w for t in TEMPLATES for w in t.words})


class Vocabulary:
    """Numbers of the licence words in texts; -1 for all others."""

    def __init__(self) -> None:
        [(_, words)] = word_runs(pa.array([" ".join(VOCABULARY)]), ALPHANUMERIC_LOWER)
        hashes = words.hashes()
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]

    def numbers(self, words: Words) -> np.ndarray:
        hashes = words.hashes()
        short = words.ends - words.starts <= max(map(len, VOCABULARY))
        found = np.full(len(hashes), -1, np.int16)
        at = np.minimum(np.searchsorted(self._sorted, hashes[short]), len(self._sorted) - 1)
        found[short] = np.where(self._sorted[at] == hashes[short], self._order[at], -1)
        return found


def whole_notices(found: dict[str, list[tuple[int, float]]]) -> dict[str, float]:
    """Of the places (start, share of agreeing words) of each template: the notices whose parts all stand in order, and their mean share."""
    whole = {}
    for label, parts in PARTS.items():
        after, shares = -math.inf, []
        for part in parts:
            after, share = min((x for x in found.get(part, ()) if x[0] > after), default=(math.inf, 0.0))
            shares.append(share)
        if all(shares):
            whole[label] = sum(shares) / len(shares)
    return {x: share for x, share in whole.items() if not any(set(PARTS[x]) < set(PARTS[y]) for y in whole)}


class RareWordIndex:
    """Postings (template, place) of each template's rarest words."""

    def __init__(self, rarity: dict[str, float]):
        number = {w: i for i, w in enumerate(VOCABULARY)}
        self.templates = [np.array([number[w] for w in t.words], np.int16) for t in TEMPLATES]
        self.keys = [np.array([number[w] for w in t.key], np.int16) for t in TEMPLATES]
        self.postings: dict[int, list[tuple[int, int]]] = {}
        for k, t in enumerate(TEMPLATES):
            places = sorted(range(len(t.words)), key=lambda i, t=t: (-rarity[t.words[i]], i))
            for i in places[:1 if t.family else LOOKED_UP]:
                self.postings.setdefault(number[t.words[i]], []).append((k, i))
        self.wanted = np.zeros(len(VOCABULARY) + 1, dtype=bool)  # the last one stands for all other words
        self.wanted[list(self.postings)] = True

    def scan(self, numbers: np.ndarray, rare: np.ndarray) -> tuple[list[int], set[str], set[str], float]:
        """Of one document: starts of family phrases, family labels, labels of whole notices, best share of agreeing words."""
        tried, places, families, found = set(), [], set(), {}
        for at in rare.tolist():
            for k, i in self.postings[int(numbers[at])]:
                start = at - i
                if (k, start) in tried:
                    continue
                tried.add((k, start))
                template, key = self.templates[k], self.keys[k]
                low, high = max(0, start), min(len(numbers), start + len(template))
                share = np.count_nonzero(numbers[low:high] == template[low - start:high - start]) / len(template)
                if TEMPLATES[k].family:
                    if share == 1:
                        places.append(start)
                        families.add(TEMPLATES[k].label)
                elif share >= LEAST_SHARE and any(np.array_equal(numbers[j:j + len(key)], key) for j in range(low, high - len(key) + 1)):
                    found.setdefault(TEMPLATES[k].label, []).append((start, share))
        notices = whole_notices(found) if found else {}
        return places, families, set(notices), max([*notices.values(), float(bool(families))])


def word_rarity(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency of each licence word over all of docs (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, held, n = Vocabulary(), np.zeros(len(VOCABULARY), np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for _, words in word_runs(batch.column(0), ALPHANUMERIC_LOWER):
                numbers = vocabulary.numbers(words)
                at = np.flatnonzero(numbers >= 0)
                text = np.searchsorted(words.first, at, side="right") - 1
                pairs = np.unique(text * len(VOCABULARY) + numbers[at])
                held += np.bincount(pairs % len(VOCABULARY), minlength=len(VOCABULARY))
        yield pa.RecordBatch.from_arrays([pa.array([*VOCABULARY, ""]), pa.array([*held.tolist(), n], pa.int64())], names=["word", "n"])

    found = {r.word: r.n for r in docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: math.log((1 + found.get("", 0)) / (1 + found.get(w, 0))) for w in VOCABULARY}


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in
    lower case.  n_base counts the places of family phrases, first_word and
    last_word are the smallest and largest start (from 0; null without one).
    Labels are distinct, sorted and joined by commas; `labels` adds the licences
    whose notices were found; those that end in -text stand there in full.  The
    score is the best share of a notice's words in place.  Null and empty texts have no words and no labels.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    index = RareWordIndex(word_rarity(docs))
    kind = docs.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary()
        for batch in batches:
            for at, words in word_runs(batch.column(1), ALPHANUMERIC_LOWER):
                n = len(words.first) - 1
                numbers = vocabulary.numbers(words)
                rare = np.flatnonzero(index.wanted[numbers])
                bounds = np.searchsorted(rare, words.first)
                rows = []
                for d in range(n):
                    own = rare[bounds[d]:bounds[d + 1]]
                    first = words.first[d]
                    places, families, labels, score = index.scan(numbers[first:words.first[d + 1]], own - first) if len(own) else ([], set(), set(), 0.0)
                    rows.append((len(places), min(places, default=None), max(places, default=None), ",".join(sorted(families)), ",".join(sorted(families | labels)), score))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, n), pa.array(np.diff(words.first)), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))],
                                                 names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.mapInArrow(scan, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
