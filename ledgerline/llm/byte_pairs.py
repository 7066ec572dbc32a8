"""Byte-level BPE: texts to token ids and ids back to bytes, with the tiktoken library.

The vocabulary is a local rank file (one base64 token and its rank a line).
Nothing is trained and no special tokens exist: their spelling is plain text.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe

#: How texts are cut before merging; merges never cross a match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Texts are encoded in pieces of about so many characters.
PIECE_CHARS = 1 << 16
_BOUNDARY = re.compile(r"(?<=\S)[ \n]")
#: White space as the split pattern sees it, in runs too long for that pattern's look-ahead.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{50000,}")
_ANYTHING = r"[\s\S]+"


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text where no match of the split pattern can cross.

    Every match takes white space only at its start or consists of it, so a
    space or line feed after a visible character always begins a new match.
    """
    at = 0
    while len(text) - at > size:
        cut = _BOUNDARY.search(text, at + size)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:] if at else text


@functools.lru_cache(maxsize=4)
def load_encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    path = rank_file if os.path.exists(rank_file) else SparkFiles.get(os.path.basename(rank_file))
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={}, mergeable_ranks=load_tiktoken_bpe(path))


def encode_text(rank_file: str, text: str) -> np.ndarray:
    """Token ids of a whole text.

    A very long run of white space is one match of the split pattern, without
    its last character where visible text follows, and is encoded as such.
    """
    encoding, parts, at = load_encoding(rank_file), [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_ordinary(x) for x in safe_pieces(text[at:run.start()])]
        parts.append(load_encoding(rank_file, _ANYTHING).encode_ordinary(text[run.start():end]))
        at = end
    parts += [encoding.encode_ordinary(x) for x in safe_pieces(text[at:] if at else text)]
    return np.concatenate([np.asarray(x, dtype=np.int32) for x in parts])


def _ship(rank_file: str) -> None:
    """Send the rank file to executors that do not see the path themselves."""
    spark = SparkSession.getActiveSession()
    if spark is not None and os.path.exists(rank_file):
        spark.sparkContext.addFile(rank_file)


def encode(text: Column, rank_file: str) -> Column:
    """Token ids (array of int) of each whole text; null and empty texts give an empty array."""
    _ship(rank_file)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        found = [encode_text(rank_file, x) if x else np.zeros(0, np.int32) for x in texts.to_pylist()]
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))

    return ids(text)


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that token ids stand for (binary: a token may end within a character); null gives empty bytes."""
    _ship(rank_file)

    @F.arrow_udf("binary")
    def decoded(batch: pa.Array) -> pa.Array:
        encoding = load_encoding(rank_file)
        values = np.asarray(batch.flatten())
        ends = np.cumsum(batch.value_lengths().fill_null(0), dtype=np.int64)
        # one text's ids at a time become Python numbers, which take far more memory
        return pa.array([encoding.decode_bytes(x.tolist()) for x in np.split(values, ends[:-1])][:len(batch)], pa.binary())

    return decoded(ids)


def with_token_ids(docs: DataFrame, rank_file: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """docs with the token ids of a text column in the new (or replaced) column `to`."""
    return docs.withColumn(to, encode(F.col(text), rank_file))


def default_rank_file() -> str:
    """The English rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again; counts and digests of both, and whether the round trip is exact.

    A null text counts as empty: no tokens, digests of the empty string.
    """
    rank_file = default_rank_file()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = docs.select("doc_id", F.sha2(F.encode("text", "utf-8"), 256).alias("text_sha256"), encode(F.col("text"), rank_file).alias("ids"))
    digests = encoded.select("doc_id", "text_sha256", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                             F.sha2(decode(F.col("ids"), rank_file), 256).alias("decoded_sha256"))
    return digests.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256",
                          (F.col("decoded_sha256") == F.col("text_sha256")).alias("lossless"))
