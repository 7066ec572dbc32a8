"""Removal of passages that repeat across documents, located with Aho-Corasick automata.

1. From every document a few phrases of half a window are picked so that each
   window holds one, whatever surrounds it; phrases picked in two or more
   documents mark recurring passages.
2. Documents with such phrases are streamed through automata, one for each run
   of texts, compiled from the phrases that recur there.  They locate every
   occurrence, and with it every window that can recur.
3. Equal windows meet by hash; all but those of the smallest document id go.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.scratch import durable
from ledgerline.llm.words import SPACED, Phrases, Ranges, Words, lists, word_runs


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def picked_phrases(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of phrases of window // 2 words of which every window of a text holds one; their offsets by text."""
    length = window // 2
    width = window - length + 1
    phrases = Phrases(words, length)
    counts = np.diff(phrases.offsets)
    if len(phrases.values) < width:
        return phrases.values[:0], np.zeros(len(counts) + 1, np.int64)
    least = _sliding_minima(phrases.values, width)
    text = np.repeat(np.arange(len(counts)), counts)
    inside = text[:len(least)] == text[width - 1:]
    least, text = least[inside], text[:len(inside)][inside]
    new = np.ones(len(least), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    return least[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _survey(docs: DataFrame, window: int) -> DataFrame:
    """Of docs (id, text): number of words, hash of the whole word sequence, picked phrases."""

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in word_runs(batch.column(1), SPACED):
                picked, offsets = picked_phrases(words, window)
                whole = Ranges(words.hashes(), 0x9FB21C651E98DF25).hashes(words.first[:-1], words.first[1:])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(whole)), pa.array(np.diff(words.first)), pa.array(whole.view(np.int64)), lists(picked.view(np.int64), offsets)], names=["id", "n_words", "whole", "phrases"])

    return docs.mapInArrow(survey, "id long, n_words long, whole long, phrases array<long>")


class PhraseAutomaton:
    """Finds given runs of words in texts; words and phrases are bytes joined by one space."""

    def __init__(self, phrases: set[bytes]):
        self._automaton = ahocorasick.Automaton()
        for phrase in phrases:
            self._automaton.add_word(f" {phrase.decode('latin-1')} ", phrase.count(b" ") + 1)
        if phrases:
            self._automaton.make_automaton()

    def first_words(self, words: list[bytes]) -> np.ndarray:
        """Number of the first word of every occurrence, in order."""
        if not len(self._automaton):
            return np.zeros(0, np.int64)
        found = list(self._automaton.iter(f" {b' '.join(words).decode('latin-1')} "))
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        last = np.searchsorted(ends, np.fromiter((x[0] for x in found), np.int64, len(found)))
        return np.unique(last - np.fromiter((x[1] for x in found), np.int64, len(found)) + 1)


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """Of docs (id, text, phrases): first word and hash of each window around an occurrence of a recurring phrase."""
    length = window // 2

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            recurring = batch.column(2)
            for at, words in word_runs(batch.column(1), SPACED):
                n = len(words.first) - 1
                hashes = words.hashes()
                phrases = Phrases(words, length, hashes)
                data = words.text.tobytes()
                texts = [data[a:b].split() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
                wanted = np.asarray(recurring.slice(at, n).flatten()).view(np.uint64)
                hits = phrases.at[np.isin(phrases.values, wanted)]
                owner = np.searchsorted(words.first, hits, side="right") - 1
                automaton = PhraseAutomaton({b" ".join(texts[d][i - words.first[d]:i - words.first[d] + length]) for d, i in zip(owner, hits, strict=True)})
                starts, sizes = [], []
                for d, text in enumerate(texts):
                    reach = np.zeros(max(0, len(text) - window + 1) + 1, np.int64)
                    if len(reach) > 1:
                        found = automaton.first_words(text)
                        np.add.at(reach, np.clip(found - (window - length), 0, len(reach) - 1), 1)
                        np.add.at(reach, np.clip(found + 1, 0, len(reach) - 1), -1)
                    own = np.flatnonzero(np.cumsum(reach[:-1]) > 0)
                    starts.append(own + words.first[d])
                    sizes.append(len(own))
                at_word = np.concatenate(starts)
                values = phrases.ranges.hashes(at_word, at_word + window)
                offsets = np.concatenate(([0], np.cumsum(sizes)))
                local = (at_word - np.repeat(words.first[:-1], sizes)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, n), lists(local, offsets), lists(values.view(np.int64), offsets)], names=["id", "starts", "windows"])

    return docs.mapInArrow(locate, "id long, starts array<int>, windows array<long>")


def _without(docs: DataFrame, window: int) -> DataFrame:
    """Of docs (id, text, copy, starts): what is left when the windows at `starts`, or a whole copy, are removed."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            for text, copy, starts in zip(*batch.columns[1:], strict=True):
                words = (text.as_py() or "").encode().split()
                keep = np.full(len(words), not copy.as_py())
                for start in starts.as_py() or ():
                    keep[start:start + window] = False
                kept.append(b" ".join([w for w, k in zip(words, keep.tolist(), strict=True) if k]).decode() if not keep.all() else b" ".join(words).decode())
                counts.append(len(words))
                removed.append(int(len(words) - keep.sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    return docs.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """One row per input row: doc_id, n_words, n_removed and kept_text, the words left joined by one space.

    A window is `window` consecutive words (between white space, as written) of
    one document.  Words covered by a window that also occurs in a document
    with a smaller id are removed; all windows are judged on the input.  Null
    and empty texts have no words.  Rows without an id neither lose words nor
    count as an earlier document; rows that share an id are one document.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    named = docs.where("id is not null")
    surveyed = durable(_survey(named, window).where(F.col("n_words") >= window))
    # what is joined is stored first: Spark splits a passage that very many documents hold only beside a plain table
    firsts = durable(surveyed.groupBy("whole").agg(F.min("id").alias("first_id")))
    placed = surveyed.join(firsts, "whole")
    copies = placed.where("id > first_id").select("id").distinct()
    picked = placed.where("id = first_id").select("id", F.explode("phrases").alias("phrase"))
    recurring = durable(picked.groupBy("phrase").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("phrase"))
    marked = picked.join(recurring, "phrase").groupBy("id").agg(F.collect_set("phrase").alias("phrases"))

    # one plan from here on, so that all its parts share a single shuffle of the texts
    windows = _windows(named.join(marked, "id").select("id", "text", "phrases"), window)
    windows = windows.select("id", F.explode(F.arrays_zip("starts", "windows")).alias("w")).select("id", F.col("w.starts").alias("start"), F.col("w.windows").alias("window"))
    owners = windows.groupBy("window").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("window", "low")
    repeated = windows.join(owners, "window").where("id > low").groupBy("id").agg(F.collect_set("start").alias("starts"))
    marks = repeated.withColumn("copy", F.lit(False)).unionByName(copies.select("id", F.lit(None).cast("array<int>").alias("starts"), F.lit(True).alias("copy")))
    marks = marks.groupBy("id").agg(F.max("copy").alias("copy"), F.first("starts", ignorenulls=True).alias("starts"))
    known = named.join(marks, "id", "left").select("id", "text", F.coalesce("copy", F.lit(False)).alias("copy"), "starts")
    nameless = docs.where("id is null").select("id", "text", F.lit(False).alias("copy"), F.lit(None).cast("array<int>").alias("starts"))
    return _without(nameless.union(known), window)


def passage_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of every document once repeated passages of 50 words are removed."""
    left = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "utf-8"), 256).alias("kept_sha256"))
