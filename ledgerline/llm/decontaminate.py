"""Finds benchmark items in documents: SimHash of item-sized windows, then exact similarity.

Each item has a 64-bit SimHash of its word shingles.  Windows as long as an item
slide over every document; those that share no shingle with any item cannot be
similar and are passed over.  Fingerprints are cut into more blocks than the
radius has bits.  Each differing bit spoils one block, so two fingerprints
within the radius agree in all the others: looking blocks up and counting finds
all of them, and few others.  What is found is confirmed by the exact similarity
of the shingles, each weighted by how often it occurs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import ALPHANUMERIC_LOWER, shingles, word_runs

BITS = 64
#: At a similarity of 0.8 fingerprints differ in about 10 bits, and in more than 20 less than once in a thousand.
RADIUS = 20
#: Blocks of two bits; chance makes 8 of them agree, the radius asks for 12.
BLOCKS = 32
#: Words whose windows are compared at a time.
SPAN = 1 << 16
#: Items are compared in groups of about so many characters, which bounds what is sent to each task.
GROUP_CHARS = 16_000_000
_TABLE_BITS = 22


def _signs(values: np.ndarray) -> np.ndarray:
    """A row of +1 and -1 for the bits of each hash."""
    bits = np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def _blocks(bits: np.ndarray) -> list[np.ndarray]:
    """The value of each block of fingerprints given as rows of booleans."""
    return [part @ (1 << np.arange(part.shape[1])) for part in np.array_split(bits, BLOCKS, axis=1)]


class ItemIndex:
    """Items of a benchmark by shingle, by size and by fingerprint block."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int):
        self.shingle_words = shingle_words
        self.ids: list[int] = []
        self.counts: list[Counter] = []
        by_size: dict[int, list[int]] = {}
        by_shingle: dict[int, set[int]] = {}
        for at, words in word_runs(pa.array([x[1] for x in items], pa.string()), ALPHANUMERIC_LOWER):
            values, offsets = shingles(words, shingle_words)
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                if a < b:
                    number = len(self.ids)
                    self.ids.append(items[at + i][0])
                    self.counts.append(Counter(values[a:b].tolist()))
                    by_size.setdefault(int(b - a), []).append(number)
                    for v in values[a:b].tolist():
                        by_shingle.setdefault(v, set()).add(int(b - a))
        self.sizes_of = by_shingle
        self.known = np.array(sorted(by_shingle), dtype=np.uint64)
        self.table = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.table[self.known >> np.uint64(64 - _TABLE_BITS)] = True
        self.members: dict[int, np.ndarray] = {}
        self.bits: dict[int, np.ndarray] = {}
        self.postings: dict[int, list[dict[int, np.ndarray]]] = {}
        for size, members in by_size.items():
            sums = np.stack([sum(_signs(np.array([v], np.uint64))[0] * n for v, n in self.counts[m].items()) for m in members])
            bits = self.bits[size] = sums > 0
            self.members[size] = np.array(members)
            self.postings[size] = [{int(x): np.flatnonzero(values == x) for x in np.unique(values)} for values in _blocks(bits)]

    def shared(self, values: np.ndarray) -> np.ndarray:
        """Positions of the shingles that some item has."""
        maybe = np.flatnonzero(self.table[values >> np.uint64(64 - _TABLE_BITS)])
        return maybe[np.isin(values[maybe], self.known)]

    def candidates(self, size: int, bits: np.ndarray) -> np.ndarray:
        """For each window (row) and item of this size (column) whether enough blocks agree for the radius."""
        agree = np.zeros((len(bits), len(self.members[size])), dtype=np.int8)
        for values, posting in zip(_blocks(bits), self.postings[size], strict=True):
            for x, items in posting.items():
                agree[np.ix_(values == x, items)] += 1
        return agree >= BLOCKS - RADIUS

    def within_radius(self, size: int, bits: np.ndarray) -> Iterator[tuple[int, int]]:
        """All pairs of a window's row and an item of this size whose fingerprints differ in at most RADIUS bits."""
        for row, item in zip(*np.nonzero(self.candidates(size, bits)), strict=True):
            if np.count_nonzero(bits[row] != self.bits[size][item]) <= RADIUS:
                yield int(row), int(self.members[size][item])

    def matches(self, values: np.ndarray, hits: np.ndarray, percent: int) -> dict[int, tuple[float, int, int]]:
        """Of one document's shingles, with those that items share: by item the best similarity, its first word and size."""
        best: dict[int, tuple[float, int, int]] = {}
        around: dict[int, list[int]] = {}
        for h in hits.tolist():
            for size in self.sizes_of[int(values[h])]:
                around.setdefault(size, []).append(h)
        for size, near in around.items():
            width = min(size, len(values))
            if 100 * width < percent * size:
                continue
            reach = np.zeros(len(values) - width + 2, np.int64)
            np.add.at(reach, np.clip(np.array(near) - width + 1, 0, len(reach) - 1), 1)
            np.add.at(reach, np.clip(np.array(near) + 1, 0, len(reach) - 1), -1)
            # as many shared shingles as the similarity needs at the least
            starts = np.flatnonzero((100 + percent) * np.cumsum(reach[:-1]) >= percent * (width + size))
            for at in np.split(starts, np.flatnonzero(np.diff(starts // SPAN)) + 1) if len(starts) else ():
                part = values[at[0]:at[-1] + width]
                sums = np.zeros((len(part) + 1, BITS), np.int32)
                np.cumsum(_signs(part), axis=0, out=sums[1:])
                for row, item in self.within_radius(size, sums[at - at[0] + width] - sums[at - at[0]] > 0):
                    first = int(at[row])
                    window, wanted = Counter(values[first:first + width].tolist()), self.counts[item]
                    both = sum((window & wanted).values())
                    either = width + size - both
                    if 100 * both >= percent * either and both / either > best.get(item, (0.0,))[0]:
                        best[item] = (both / either, first, width)
        return best


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """A row for each document and benchmark item that it holds: doc_id, item_id, first_word, n_words, similarity.

    Words are runs of letters and digits, without regard to case.  The window of
    the highest similarity (100 * shared >= percent * either, counted with
    repeats) is named, the first of equals.  Items with fewer words than a
    shingle match only documents that hold nothing else; items and documents
    without text match nothing, and rows without an id are left out.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = benchmark.where(F.col(item_col).isNotNull() & F.col(item_text).isNotNull()).select(F.col(item_col).cast("long").alias("id"), F.col(item_text).alias("text")).distinct()
    groups = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_CHARS
    found = None
    for group in range(groups):
        own = items.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).collect()  # about GROUP_CHARS characters
        part = _matches_of_group(docs, ItemIndex([(r.id, r.text) for r in own], shingle_words), percent)
        found = part if found is None else found.union(part)
    return found


def _matches_of_group(docs: DataFrame, index: ItemIndex, percent: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            rows: list[tuple] = []
            for at, words in word_runs(batch.column(1), ALPHANUMERIC_LOWER):
                values, offsets = shingles(words, index.shingle_words)
                hits = index.shared(values)
                owner = np.searchsorted(offsets, hits, side="right") - 1
                for d in np.unique(owner):
                    own = slice(offsets[d], offsets[d + 1])
                    found = index.matches(values[own], hits[owner == d] - offsets[d], percent)
                    rows += [(batch.column(0)[at + int(d)].as_py(), index.ids[item], first, width + index.shingle_words - 1, similarity) for item, (similarity, first, width) in found.items()]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
            columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "item_id", "first_word", "n_words", "similarity"])

    return docs.mapInArrow(search, "doc_id long, item_id long, first_word long, n_words long, similarity double")


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return benchmark_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
