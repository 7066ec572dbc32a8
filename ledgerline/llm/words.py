"""Vectorised words, word hashes and phrase hashes of Arrow text batches.

Texts are read as UTF-8 bytes.  A word rule maps every byte to the byte that is
hashed and says which bytes belong to words; everything else separates words.
All work is done by numpy over runs of texts of about a megabyte, so memory
stays bounded by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordRule:
    """fold: the byte that stands for each byte; inside: whether that byte belongs to a word."""

    fold: np.ndarray
    inside: np.ndarray


def word_rule(separators: bytes, lower: bool) -> WordRule:
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[ord("A"):ord("Z") + 1] += 32
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    return WordRule(fold, inside)


WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
ASCII_OTHER = bytes(c for c in range(128) if not chr(c).isalnum())
#: Words between white space, as written and with A-Z in lower case.
SPACED = word_rule(WHITE_SPACE, lower=False)
SPACED_LOWER = word_rule(WHITE_SPACE, lower=True)
#: Runs of ASCII letters, digits and all non-ASCII characters, A-Z in lower case.
ALPHANUMERIC_LOWER = word_rule(ASCII_OTHER, lower=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _GOLDEN)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, RUN_BYTES + 1)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, dtype=np.uint64)
            p[0] = 1
            both.append(np.cumprod(p))
        have = _POWERS[base] = (both[0], both[1])
        if size > 4 * RUN_BYTES:  # of one very long text; not worth keeping
            del _POWERS[base]
    return have


class Ranges:
    """Hashes of ranges of a sequence of 64-bit values, by prefix sums."""

    def __init__(self, values: np.ndarray, base: int):
        powers, self._inverse = _powers(base, len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers[:len(values)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


class Words:
    """The words of consecutive texts.

    text: their folded bytes; starts, ends: byte range of each word; first: for
    each text the number of its first word, then the number of words in all.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, rule: WordRule):
        self.bounds = bounds
        self.text = rule.fold[data]
        inside = rule.inside[self.text]
        edges = np.unique(bounds)
        edges = edges[(edges > 0) & (edges < len(data))]
        new = inside.copy()
        new[1:] &= ~inside[:-1]
        new[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        last[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(new)
        self.ends = np.flatnonzero(last) + 1
        self.first = np.searchsorted(self.starts, bounds)

    def hashes(self) -> np.ndarray:
        return Ranges(_BYTE_VALUES[self.text], 0xD1342543DE82EF95).hashes(self.starts, self.ends)


class Phrases:
    """Hashes of all runs of `length` words that lie within one text.

    at: number of each run's first word; offsets: for each text its first run,
    then the number of runs in all.
    """

    def __init__(self, words: Words, length: int, hashes: np.ndarray | None = None):
        self.ranges = Ranges(words.hashes() if hashes is None else hashes, 0xA0761D6478BD642F)
        counts = np.diff(words.first)
        ends = np.repeat(words.first[1:], counts)
        self.at = np.flatnonzero(np.arange(length, len(ends) + length) <= ends)
        self.values = self.ranges.hashes(self.at, self.at + length)
        self.offsets = np.concatenate(([0], np.cumsum(np.maximum(counts - length + 1, 0))))


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word runs and their offsets; a text with fewer words has one, of all its words."""
    phrases = Phrases(words, length)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < length))
    whole = phrases.ranges.hashes(words.first[short], words.first[short + 1])
    values = np.insert(phrases.values, phrases.offsets[short], whole)
    sizes = np.diff(phrases.offsets)
    sizes[short] = 1
    return values, np.concatenate(([0], np.cumsum(sizes)))


def text_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string array into runs: number of the first text, bytes, byte bounds of the texts.  Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + RUN_BYTES, side="right")) - 1)
        yield at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def word_runs(texts: pa.Array, rule: WordRule) -> Iterator[tuple[int, Words]]:
    for at, data, bounds in text_runs(texts):
        yield at, Words(data, bounds, rule)


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow list column from flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
