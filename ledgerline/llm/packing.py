"""Packs documents into training sequences without padding and without mixing documents.

A document's token ids are cut into pieces whose lengths are powers of two, the
binary digits of its length: 4096, 4096, 512, 8, 1.  Every piece is a sequence
of its own.  Sequences of one length are numbered next to each other, so a
batch takes consecutive sequences of equal length and needs no padding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerline.llm.scratch import durable

TOKENIZER_FILE = "word_bpe_49k.json"
#: Closes every document.
END_ID = 2
#: Long texts are encoded in parts of about so many characters.
PART_CHARS = 1 << 20
#: Words whose ids are remembered: how many, and up to what length.
KNOWN_WORDS, KNOWN_CHARS = 1 << 19, 32
#: Tokens that go back to Spark together.
BATCH_TOKENS = 1 << 20
#: A word whose units are known without the tokenizer's own patterns: western European letters, then ASCII marks but for the apostrophe.
PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")



class WordEncoder:
    """Ids of whole texts for a tokenizer that splits at blanks and drops them.

    The text between two blanks always gets the same ids, so those of frequent
    words are remembered.  Ids are little-endian unsigned 32-bit numbers.
    Special tokens are ordinary text when they are spelt out in a document.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        spelling = ByteLevel(add_prefix_space=False, use_regex=False)  # of letters that take several bytes
        self.letters = {c: spelling.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        others = []
        for word in words:
            plain = PLAIN_WORD.fullmatch(word.lower())
            if plain:
                letters, marks = plain.groups()
                found = self.model.tokenize(letters if letters.isascii() else letters.translate(self.letters))
                self.known[word] = np.array([x.id for x in (found + self.model.tokenize(marks) if marks else found)], "<u4").tobytes()
            else:
                others.append(word)
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def _part(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        new = {w for w in words if w not in self.known}
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {}, set(words)
        self._learn(new)
        ids = b"".join(map(self.known.__getitem__, words))
        for w in new:
            if len(w) > KNOWN_CHARS:
                del self.known[w]
        return ids

    def ids(self, text: str) -> np.ndarray:
        parts, at = [], 0
        while at < len(text):
            to = text.find(" ", at + PART_CHARS)
            to = len(text) if to < 0 else to
            parts.append(self._part(text[at:to]))
            at = to
        return np.frombuffer(b"".join(parts), "<u4")


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, which executors may hold as a file sent to them."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        _encoders[path] = WordEncoder(path if os.path.exists(path) else SparkFiles.get(os.path.basename(path)))
    return _encoders[path]


def binary_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that add up to n, the largest first; none exceeds `longest`, itself a power of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def decompose(docs: DataFrame, tokenizer_file: str, longest: int = 4096, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of all documents: id, start (its document's tokens before it), length, doc_tokens, ids_crc32, token_ids.

    A document is its ids and END_ID, so a null or empty text is one piece of
    one token.  Rows with a null or repeated id are documents of their own.
    """
    if os.path.exists(tokenizer_file):
        docs.sparkSession.sparkContext.addFile(tokenizer_file)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)]).add("start", "long").add("length", "long").add(
        "doc_tokens", "long").add("ids_crc32", "long").add("token_ids", T.ArrayType(T.IntegerType()))

    def table(documents: pa.RecordBatch, rows: list[int], numbers: list[tuple[int, int, int, int]], ids: list[np.ndarray]) -> pa.RecordBatch:
        start, length, total, crc = np.array(numbers, np.int64).reshape(-1, 4).T
        flat = np.concatenate([*ids, np.zeros(0, "<u4")])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(length))), pa.int32()), pa.array(flat.astype(np.int32)))
        return pa.RecordBatch.from_arrays([documents.column(0).take(pa.array(rows, pa.int64())), pa.array(start), pa.array(length),
                                           pa.array(total), pa.array(crc), lists], schema.names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            rows, numbers, ids, held = [], [], [], 0
            for row, words in enumerate(batch.column(1)):
                found = np.append(encoder.ids(words.as_py() or ""), np.array([END_ID], "<u4"))
                start = 0
                for length in binary_lengths(len(found), longest):
                    rows.append(row)
                    ids.append(found[start:start + length])
                    numbers.append((start, length, len(found), crc32(ids[-1])))
                    start, held = start + length, held + length
                    if held >= BATCH_TOKENS:
                        yield table(batch, rows, numbers, ids)
                        rows, numbers, ids, held = [], [], [], 0
            yield table(batch, rows, numbers, ids)

    return docs.select(id_col, text).mapInArrow(cut, schema)


def in_sequences(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """pieces with the number of the sequence that each one fills, and its offset there, always 0.

    Numbers rise with the length, and within a length with document and start;
    they are unique, but not without gaps.
    """
    order = ["length", id_col, "start", "ids_crc32"]
    stored = durable(pieces)  # or sampling the range bounds would encode all texts a second time
    sorted_pieces = durable(stored.repartitionByRange(*order).sortWithinPartitions(*order))
    return sorted_pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies among the training sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = decompose(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).drop("token_ids")
    return in_sequences(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
