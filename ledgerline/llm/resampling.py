"""Importance resampling: draws the documents that read most like a target collection.

Texts become counts of hashed word runs.  A run's gain is the logarithm of how
much more often its bucket occurs in the target than in the documents; a
document's weight is the mean gain of its runs.  Adding Gumbel noise to the
weights and taking the best is the same as drawing by weight without
replacement, so the drawn documents follow the target and still vary.

Words are found without a regular expression: one 256-byte table lower-cases
A-Z and blanks ASCII separators in the UTF-8 bytes, and bytes.split does the
rest.  The crc32 of a run is the seed for the run that is one word longer.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.scratch import durable

#: Stands for every byte: ASCII letters in lower case, digits and non-ASCII bytes as they are, a blank for the rest.
WORD_BYTES = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
#: Long texts are split in slices of about so many bytes.
SLICE_BYTES = 1 << 20


def word_slices(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, slice by slice; a slice ends between two words."""
    text = text.translate(WORD_BYTES)
    at = 0
    while at < len(text):
        to = text.find(b" ", at + SLICE_BYTES)
        to = len(text) if to < 0 else to
        yield text[at:to].split()
        at = to


def hashed_runs(text: bytes, longest: int) -> Iterator[list[int]]:
    """crc32 of every run of 1 to `longest` words joined by one blank.  Single words come first in each slice's first list."""
    held: list[bytes] = []
    slices = word_slices(text)
    words = next(slices, None)
    while words is not None:
        following = next(slices, None)
        held += words
        # runs that begin among the last words may reach into the next slice
        begin = len(held) if following is None else max(0, len(held) - longest + 1)
        runs = list(map(crc32, held[:begin]))
        yield runs
        if longest > 1:
            joined = [b" " + w for w in held]
            for more in range(1, longest):
                runs = list(map(crc32, joined[more:], runs))
                yield runs
        held = held[begin:]
        words = following


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of all texts (the only column) fall into each bucket.

    Every task reduces its texts to one count a bucket, so that is all that
    is shuffled and all that reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for runs in hashed_runs(text.as_py() or b"", longest):
                    found.update(map(buckets.__rmod__, runs))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int32()), pa.array(found.values(), pa.int64())], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select(F.col(texts.columns[0]).cast("binary")).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def run_gains(docs: np.ndarray, target: np.ndarray) -> list[int]:
    """A thousand times the logarithm of how much likelier each bucket is in the target, one added to every count; rounded down."""
    n, s_all, t_all = len(docs), float(docs.sum()), float(target.sum())
    return [math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n)))) for s, t in zip(docs.tolist(), target.tolist(), strict=True)]


def weigh(text: Column, gains: list[int], longest: int) -> Column:
    """Struct of n_words, n_features (word runs) and weight, the mean gain of the runs, rounded down; 0 without words."""
    buckets = len(gains)

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weighed(texts: pa.Array) -> pa.Array:
        found = np.zeros((3, len(texts)), np.int64)
        for i, text in enumerate(texts):
            features = total = words = 0
            for number, runs in enumerate(hashed_runs(text.as_py() or b"", longest)):
                features += len(runs)
                words += len(runs) if number % longest == 0 else 0
                total += sum(map(gains.__getitem__, map(buckets.__rmod__, runs)))
            found[:, i] = words, features, total // features if features else 0
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["n_words", "n_features", "weight"])

    return weighed(text.cast("binary"))


def gumbel_noise(key: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate that only depends on seed and key, rounded down; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 2,
                     buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's id, n_words, n_features, weight, score and rank; rank is null for documents that are not drawn.

    Of the documents with at least `least_words` words, `percent` in a hundred
    (rounded down) are drawn, by score, ties to the smaller id.  `target` has a
    column of the same name as the texts.  Null texts count as empty.  Rows
    that repeat are documents of their own.

    Scores are whole numbers from a range that the logarithms bound (about a
    hundred thousand values), and the noise spreads even equal texts over them.
    So the table of scores that precede a rank is small at every size, and rows
    of one score are few enough to be sorted together.
    """
    gains = run_gains(bucket_counts(docs.select(text), longest, buckets), bucket_counts(target.select(text), longest, buckets))
    found = docs.select(F.col(id_col).alias("id"), weigh(F.col(text), gains, longest).alias("w")).select("id", "w.*")
    scored = durable(found.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)))
    entitled = scored.withColumn("entitled", F.col("n_words") >= least_words)
    levels = entitled.where("entitled").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    draws = percent * (levels.agg(F.sum("n")).first()[0] or 0) // 100
    better = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = levels.select("score", F.lit(True).alias("entitled"), F.coalesce(F.sum("n").over(better), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("entitled", "score").orderBy("id", "n_features"))
    placed = entitled.withColumn("place", place).join(F.broadcast(before), ["entitled", "score"], "left")
    rank = (F.col("before") + F.col("place")).cast("long")
    return placed.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", F.when(rank <= draws, rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The drawn documents, with all their columns; `options` are those of importance_ranks.  Ids must be unique."""
    ranks = importance_ranks(docs, target, id_col=id_col, **options)
    return docs.join(ranks.where(F.col("rank").isNotNull()).select(id_col), id_col, "left_semi")


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight, score and rank of every document when a tenth is drawn to resemble the benchmark, by single words."""
    docs, target = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return importance_ranks(docs, target, longest=1).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
