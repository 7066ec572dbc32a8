"""Near-duplicate documents: MinHash with tensored banding, links confirmed on full shingle sets.

A table key needs several minhashes to agree.  Instead of computing fresh
minhashes for each table, two small collections are computed and every pair of
one entry from each makes a table: 12 + 12 entries of 3 minhashes serve 144
tables with 72 minhashes where separate tables would need 864.  Two documents
with a similarity of 0.8 share a table with a probability above 0.999.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.graph import components
from ledgerline.llm.scratch import durable
from ledgerline.llm.words import SPACED_LOWER, lists, mix, shingles, word_runs

ENTRIES = 12
HASHES_PER_ENTRY = 3
#: Sets that are compared with others in one block, and those others.
BLOCK_ASKED = 256
BLOCK_SETS = 1024
_SEEDS = mix(np.arange(1, 4 * ENTRIES * HASHES_PER_ENTRY + 1, dtype=np.uint64))
_XOR, _TIMES = np.split(_SEEDS, 2)
_TIMES = _TIMES | np.uint64(1)


def _entries(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Both collections: a row for each entry, a column for each shingle set."""
    least = np.stack([np.minimum.reduceat((values ^ x) * t, starts) for x, t in zip(_XOR, _TIMES, strict=True)])
    out = mix(least[::HASHES_PER_ENTRY])
    for k in range(1, HASHES_PER_ENTRY):
        out = mix(out * np.uint64(3) + least[k::HASHES_PER_ENTRY])
    return out


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Of docs (id, text): set size, a digest of the set and the two collections of minhash entries."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in word_runs(batch.column(1), SPACED_LOWER):
                values, offsets = shingles(words, shingle_words)
                n = len(offsets) - 1
                sets = [np.unique(values[offsets[i]:offsets[i + 1]]) for i in range(n)]
                full = np.flatnonzero(np.diff(offsets))
                entries = np.zeros((n, 2 * ENTRIES), np.int64)
                if len(full):
                    entries[full] = _entries(values, offsets[full]).T.view(np.int64)
                each = np.arange(n + 1) * ENTRIES
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, n), pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
                    lists(entries[:, :ENTRIES].ravel(), each), lists(entries[:, ENTRIES:].ravel(), each),
                ], names=["id", "n_shingles", "content", "left", "right"])

    return docs.mapInArrow(sign, "id long, n_shingles long, content binary, left array<long>, right array<long>")


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """The distinct shingle hashes of docs (id, text)."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in word_runs(batch.column(1), SPACED_LOWER):
                values, offsets = shingles(words, shingle_words)
                sets = [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                ends = np.concatenate(([0], np.cumsum([len(x) for x in sets])))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(sets)), lists(np.concatenate(sets).view(np.int64), ends)], names=["id", "shingles"])

    return docs.mapInArrow(gather, "id long, shingles array<long>")


def _similarities(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Whether the full sets (id, shingles) of each pair (a, b) are similar enough: a, b, linked."""
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - shared
    return durable(pairs.join(second, "b").join(first, "a").select("a", "b", (shared * 100 >= either * percent).alias("linked")))


def links_in_block(asked: list[np.ndarray], others: list[np.ndarray], percent: int) -> np.ndarray:
    """Compare each asked set with all sets, asked ones first; for every set the first one that links lead to."""
    sets = asked + others
    sizes = np.array([len(x) for x in sets])
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    label = np.arange(len(sets))
    for i, own in enumerate(asked):
        low, high = np.searchsorted(values, own, side="left"), np.searchsorted(values, own, side="right")
        counts = high - low
        at = np.arange(counts.sum()) + np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
        shared = np.bincount(owners[at], minlength=len(sets))
        near = np.unique(label[shared * 100 >= (sizes + len(own) - shared) * percent])
        if len(near) > 1:
            label[np.isin(label, near)] = near[0]
    return label


def _links_among_rest(sets: DataFrame, stars: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links of sets that are too far from their top, with all others that met the same top: a, b.

    They are compared in blocks of bounded size, which return a link for each
    set at most: neither all pairs nor a whole group ever come together.
    """
    of_a, of_b = (groups.select(F.col("node").alias(x), F.col("component").alias(f"group_{x}")) for x in ("a", "b"))
    placed = stars.join(of_a, "a", "left").join(of_b, "b", "left")
    placed = placed.select("a", "b", (~F.col("linked") & (F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))).alias("asks"))
    counts = placed.groupBy("a").agg(F.sum(F.col("asks").cast("long")).alias("n_asked"), F.count("*").alias("n")).where("n_asked > 0 and n > 1")
    placed = placed.join(counts, "a").withColumn("asked_blocks", F.ceil(F.col("n_asked") / BLOCK_ASKED)).withColumn("blocks", F.ceil(F.col("n") / BLOCK_SETS))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    asked = placed.where("asks").select("a", "b", F.lit(True).alias("asked"), F.pmod(F.xxhash64("b"), "asked_blocks").alias("x"), every("blocks").alias("y"))
    others = placed.select("a", "b", F.lit(False).alias("asked"), every("asked_blocks").alias("x"), F.pmod(F.xxhash64("b"), "blocks").alias("y"))
    rows = asked.union(others).join(sets.withColumnRenamed("id", "b"), "b")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["asked", "b"], ascending=[False, True])
        asks = block.asked.to_numpy()
        ids, found = block.b.to_numpy(), list(block.shingles)
        label = links_in_block(found[:asks.sum()], found[asks.sum():], percent)
        moved = ids[label] != ids
        return pd.DataFrame({"a": ids[label][moved], "b": ids[moved]})

    return durable(rows.groupBy("a", "x", "y").applyInPandas(compare, "a long, b long").distinct())


def _buckets(sets: DataFrame) -> DataFrame:
    """Buckets of two or more sets (node, left, right): key, node and the bucket's top.

    Only entries that another set shares are paired to table keys; most sets
    have none.  The top is the set that meets the most others over all tables,
    the likely original of its copies, so most copies are linked to it directly.
    """
    sides = [sets.select("node", F.lit(side).alias("side"), F.posexplode(side).alias("i", "x")) for side in ("left", "right")]
    entries = sides[0].union(sides[1]).select("node", "side", F.xxhash64("side", "i", "x").alias("entry"))
    # what is joined is stored first: Spark splits a key that very many sets share only beside a plain table
    common = durable(entries.groupBy("entry").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("entry"))
    live = entries.join(common, "entry").groupBy("node").agg(*(F.collect_list(F.when(F.col("side") == s, F.col("entry"))).alias(s) for s in ("left", "right")))
    keys = live.select("node", F.explode("left").alias("x"), "right").select("node", "x", F.explode("right").alias("y")).select("node", F.xxhash64("x", "y").alias("key"))
    sizes = durable(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    members = durable(keys.join(sizes, "key"))
    met = members.groupBy("node").agg(F.sum("n").alias("met"))
    tops = durable(members.join(met, "node").groupBy("key").agg(F.max(F.struct("met", -F.col("node"))).alias("best")).select("key", (-F.col("best.col2")).alias("top")))
    return members.select("key", "node").join(tops, "key")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id, kept.

    Words lie between white space, A-Z in lower case.  Documents are linked when
    100 * shared shingles >= percent * shingles in either; component_id is the
    smallest id that links reach, and only that document is kept.  Texts with
    fewer words than a shingle count as one shingle; null and empty texts are
    linked with nothing.  Rows that share an id count as one document.  Rows
    without an id are linked with nothing, have no component and are kept.

    Equal shingle sets are folded into one before any comparison.  In a bucket
    of the tables, every set is compared with the bucket's top.  Only sets that
    this leaves apart are compared with all others that met the same top.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = durable(signatures(docs, shingle_words))
    sets = signed.where("content is not null and id is not null").groupBy("content").agg(
        F.min("id").alias("node"), F.first("left").alias("left"), F.first("right").alias("right"))
    members = _buckets(sets)
    pairs = durable(members.where("node <> top").select(F.col("top").alias("a"), F.col("node").alias("b")).distinct())
    met = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    full = durable(shingle_sets(docs.join(met, "id", "left_semi"), shingle_words))
    stars = _similarities(full, pairs, percent)
    links = stars.where("linked").select("a", "b")
    groups = components(links)
    more = _links_among_rest(full, stars, groups, percent)
    if not more.isEmpty():
        groups = components(links.union(more))

    of_set = durable(sets.select("content", "node").join(groups, "node", "left").select("content", F.coalesce("component", "node").alias("component_id")))
    found = signed.where("content is not null and id is not null").join(of_set, "content").select("id", "n_shingles", "component_id")
    alone = signed.where("content is null or id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.union(alone).select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by shingles of four words at a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=4, percent=80)
