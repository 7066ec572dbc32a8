"""Compresses vectors to one byte a part: codebooks learnt by a dual-tree Lloyd iteration.

Vectors become whole numbers and are cut into parts; every part position has a
codebook, and a part is stored as the number of its nearest entry.  Blocks of
vectors are arranged once as trees, one a part position, and kept in the shared
folder.  In each round the entries form a tree too.  Descending both trees,
distance bounds between boxes rule out combinations.  Where one entry is left,
its whole node is assigned by its stored sum; only in leaves where several are
left are distances of single parts computed.  All arithmetic is on integers, so
the result doesn't depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.scratch import durable

#: Numbers in the vectors of one block, and about how many points a leaf holds.
BLOCK_NUMBERS = 1 << 20
LEAF = 32


def _bounds(n: int, depth: int) -> np.ndarray:
    """Where the nodes of a level begin in tree order, and the end; halves differ by one point at most."""
    return (np.arange((1 << depth) + 1) * n) >> depth


def _tree_order(points: np.ndarray, depth: int) -> np.ndarray:
    """Order of the points in which each node of each level is a range: halves split at the median of the widest dimension."""
    order = np.arange(len(points))
    if not points.shape[1]:
        return order
    for level in range(depth):
        bounds = _bounds(len(points), level)
        held = points[order]
        widest = np.argmax(np.maximum.reduceat(held, bounds[:-1]) - np.minimum.reduceat(held, bounds[:-1]), axis=1)
        node = np.repeat(np.arange(1 << level), np.diff(bounds))
        order = order[np.lexsort((held[np.arange(len(held)), widest[node]], node))]
    return order


@dataclass
class Level:
    """Boxes of one level's nodes, and for each node the number of the one above it."""

    low: np.ndarray
    high: np.ndarray
    above: np.ndarray


def _levels(low: np.ndarray, high: np.ndarray) -> list[Level]:
    """From the root to the given boxes of 2**depth leaves."""
    levels = [Level(low, high, np.arange(len(low)) >> 1)]
    while len(levels[0].low) > 1:
        low, high = np.minimum(levels[0].low[::2], levels[0].low[1::2]), np.maximum(levels[0].high[::2], levels[0].high[1::2])
        levels.insert(0, Level(low, high, np.arange(len(low)) >> 1))
    return levels


class Entries:
    """A codebook and its tree, whose last level holds the single entries in the order `order`."""

    def __init__(self, entries: np.ndarray):
        depth = len(entries).bit_length() - 1
        bounds = _bounds(len(entries), depth)
        self.entries, self.order = entries, _tree_order(entries, depth)
        held = entries[self.order]
        self.levels = _levels(np.minimum.reduceat(held, bounds[:-1]), np.maximum.reduceat(held, bounds[:-1]))
        self.levels.append(Level(held, held, np.repeat(np.arange(1 << depth), np.diff(bounds))))


class PartTree:
    """The parts of one position in a block, in tree order, with the box and sum of every leaf."""

    def __init__(self, points: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray):
        self.points, self.low, self.high, self.sums = points, low, high, sums
        self.depth = len(low).bit_length() - 1
        self.bounds = _bounds(len(points), self.depth)

    @staticmethod
    def build(points: np.ndarray) -> tuple[np.ndarray, PartTree]:
        """The tree, and the row of each of its points."""
        depth = max(0, (len(points) // LEAF).bit_length() - 1)
        order, starts = _tree_order(points, depth), _bounds(len(points), depth)[:-1]
        held = points[order]
        return order, PartTree(held, np.minimum.reduceat(held, starts), np.maximum.reduceat(held, starts), np.add.reduceat(held, starts))

    def nearest(self, book: Entries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of each point's nearest entry (ties to the lower), and each entry's points: their sum and count."""
        k = len(book.entries)
        sums, counts = np.zeros_like(book.entries), np.zeros(k, np.int64)
        nearest = np.full(len(self.points), -1, np.int64)
        mine, theirs = _levels(self.low, self.high), book.levels
        leaf_sums = np.concatenate((np.zeros_like(self.sums[:1]), np.cumsum(self.sums, axis=0)))
        open_pairs = np.ones((1, 1), bool)
        for step in range(max(len(mine), len(theirs))):
            if 0 < step < len(mine):
                open_pairs = open_pairs[mine[step].above]
            if 0 < step < len(theirs):
                open_pairs = open_pairs[:, theirs[step].above]
            level = min(step, len(mine) - 1)
            a, b = mine[level], theirs[min(step, len(theirs) - 1)]
            i, j = np.nonzero(open_pairs)
            apart = np.maximum(0, np.maximum(a.low[i] - b.high[j], b.low[j] - a.high[i]))
            reach = np.maximum(a.high[i] - b.low[j], b.high[j] - a.low[i])
            farthest = np.full(len(open_pairs), np.iinfo(np.int64).max)
            np.minimum.at(farthest, i, (reach * reach).sum(axis=1))
            open_pairs[i, j] = (apart * apart).sum(axis=1) <= farthest[i]
            if step >= len(theirs) - 1:
                sole = np.flatnonzero(open_pairs.sum(axis=1) == 1)
                entry = book.order[open_pairs[sole].argmax(axis=1)]
                first, last = sole << (self.depth - level), (sole + 1) << (self.depth - level)
                np.add.at(sums, entry, leaf_sums[last] - leaf_sums[first])
                np.add.at(counts, entry, self.bounds[last] - self.bounds[first])
                for begin, end, e in zip(self.bounds[first], self.bounds[last], entry, strict=True):
                    nearest[begin:end] = e
                open_pairs[sole] = False
        unsure = np.flatnonzero(nearest < 0)
        leaf = np.repeat(np.arange(len(self.low)), np.diff(self.bounds))[unsure]
        points, least = self.points[unsure], np.full(len(unsure), np.iinfo(np.int64).max)
        for e, column in enumerate(np.argsort(book.order)):
            rows = np.flatnonzero(open_pairs[leaf, column])
            distance = ((points[rows] - book.entries[e]) ** 2).sum(axis=1)
            closer = distance < least[rows]
            least[rows[closer]] = distance[closer]
            nearest[unsure[rows[closer]]] = e
        np.add.at(sums, nearest[unsure], points)
        return nearest, sums, counts + np.bincount(nearest[unsure], minlength=k)


def _whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component; raises an error when distances would not fit 64 bits."""
    scaled = np.floor(vectors * scale)
    if scaled.size and 4.0 * scaled.shape[1] * np.abs(scaled).max() ** 2 >= 2.0**63:
        raise OverflowError(f"components of vectors are too large for whole-number distances at scale {scale}")
    return scaled.astype(np.int64)


def usable(vector: Column) -> Column:
    """Whether a vector is there, and all its components are there and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


@dataclass
class Codebooks:
    """Entries by part position (entries x components), the scale of their numbers, and the vectors' dimension."""

    books: list[np.ndarray]
    scale: int
    dimension: int

    def part(self, number: int) -> slice:
        return slice(number * self.dimension // len(self.books), (number + 1) * self.dimension // len(self.books))

    def sha256(self) -> str:
        """Digest of all numbers by part position, entry and component, joined by commas."""
        return hashlib.sha256(",".join(str(x) for book in self.books for x in book.ravel().tolist()).encode()).hexdigest()


def _blocks(vectors: DataFrame, start: Codebooks, keep: Sequence[str]) -> DataFrame:
    """Rows of one block each: its vectors' part trees, and the columns `keep` as arrays."""
    schema = T.StructType([T.StructField(f"_{i}", T.ArrayType(vectors.schema[c].dataType)) for i, c in enumerate(keep)])
    for name in ("rows", "points", "leaves"):
        schema = schema.add(name, T.ArrayType(T.BinaryType()))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, BLOCK_NUMBERS // max(1, start.dimension))
        for batch in batches:
            for at in range(0, len(batch), step):
                block = batch.slice(at, step)
                held = _whole(np.asarray(block.column(0).flatten(), np.float64).reshape(len(block), start.dimension), start.scale)
                trees = [PartTree.build(np.ascontiguousarray(held[:, start.part(p)])) for p in range(len(start.books))]
                whole = pa.array([0, len(block)], pa.int32())
                columns = [pa.ListArray.from_arrays(whole, block.column(i + 1)) for i in range(len(keep))]
                parts = [[order.astype("<i4").tobytes() for order, _ in trees], [t.points.astype("<i4").tobytes() for _, t in trees],
                         [np.stack((t.low, t.high, t.sums)).astype("<i8").tobytes() for _, t in trees]]
                yield pa.RecordBatch.from_arrays(columns + [pa.array([x], pa.list_(pa.binary())) for x in parts], schema.names)

    return vectors.mapInArrow(build, schema)


def _trees(block: dict, books: Codebooks) -> Iterator[tuple[np.ndarray, PartTree]]:
    """What _blocks stored of one block: for each part position the row of each point, and the tree."""
    for p, (rows, points, leaves) in enumerate(zip(block["rows"], block["points"], block["leaves"], strict=True)):
        rows, width = np.frombuffer(rows, "<i4"), books.part(p).stop - books.part(p).start
        depth = max(0, (len(rows) // LEAF).bit_length() - 1)
        low, high, sums = np.frombuffer(leaves, "<i8").reshape(3, 1 << depth, width)
        yield rows, PartTree(np.frombuffer(points, "<i4").astype(np.int64).reshape(len(rows), width), low, high, sums)


def _next_round(blocks: DataFrame, now: Codebooks) -> Codebooks:
    """Every entry replaced by the mean of its parts, rounded down; entries without parts stay.

    Tasks send one sum for each component of the codebooks, whatever the number of their vectors.
    """
    books = now.books

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Entries(book) for book in books]
        total = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in books]
        for batch in batches:
            for block in batch.to_pylist():
                for p, (_, tree) in enumerate(_trees(block, now)):
                    _, sums, counts = tree.nearest(trees[p])
                    total[p] += np.column_stack((sums, counts))
        flat = np.concatenate([x.ravel() for x in total])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["cell", "n"])

    cells = blocks.select("rows", "points", "leaves").mapInArrow(add, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    flat = np.zeros(sum(len(book) * (book.shape[1] + 1) for book in books), np.int64)
    for cell, n in cells.collect():
        flat[cell] = n
    new = []
    for book in books:
        size = len(book) * (book.shape[1] + 1)
        sums, flat = flat[:size].reshape(len(book), -1), flat[size:]
        counts = sums[:, -1:]
        new.append(np.where(counts > 0, sums[:, :-1] // np.maximum(1, counts), book))
    return Codebooks(new, now.scale, now.dimension)


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: Sequence[str] = (), parts: int = 8,
             entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks.  Columns: the id, those of `keep`, code (binary, a byte a part), error.

    error is the squared distance to what the code stands for, in whole
    numbers.  Codebooks start as the vectors of the smallest ids (at most 256
    entries).  Vectors that are null or hold null or non-finite components
    are left out, and so are those of another dimension than the vector of the
    smallest id.  Rows that repeat are vectors of their own.  A dimension that
    `parts` doesn't divide gives parts whose lengths differ by one.
    """
    names = [id_col, *keep]
    usable_rows = vectors.where(usable(F.col(vector_col))).select(F.col(vector_col).cast("array<double>").alias("_v"), *names)
    seeds = [r[0] for r in usable_rows.orderBy(F.asc_nulls_last(id_col), "_v").select("_v").limit(entries).collect()]
    dimension = len(seeds[0]) if seeds else 0
    while any(len(x) != dimension for x in seeds):
        usable_rows = usable_rows.where(F.size("_v") == dimension)
        seeds = [r[0] for r in usable_rows.orderBy(F.asc_nulls_last(id_col), "_v").select("_v").limit(entries).collect()]
    first = _whole(np.array(seeds, np.float64).reshape(len(seeds), dimension), scale)
    books = Codebooks([np.zeros((0, 0), np.int64)] * parts, scale, dimension)
    books.books = [first[:, books.part(p)] for p in range(parts)]
    blocks = durable(_blocks(usable_rows.where(F.size("_v") == dimension), books, names))
    for _ in range(rounds if seeds else 0):
        books = _next_round(blocks, books)
    schema = T.StructType([vectors.schema[c] for c in names]).add("code", "binary").add("error", "long")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Entries(book) for book in books.books if len(book)]
        for batch in batches:
            for i, block in enumerate(batch.select(["rows", "points", "leaves"]).to_pylist()):
                kept = [batch.column(c).slice(i, 1).flatten() for c in range(len(names))]
                codes, errors = np.zeros((len(kept[0]), parts), np.uint8), np.zeros(len(kept[0]), np.int64)
                for p, (rows, tree) in enumerate(_trees(block, books)):
                    nearest, _, _ = tree.nearest(trees[p])
                    codes[rows, p] = nearest
                    errors[rows] += ((tree.points - books.books[p][nearest]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([*kept, pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(errors)], schema.names)

    return blocks.mapInArrow(encode, schema), books


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The code of every embedding, its error, and the error of all embeddings that share its label."""
    codes, books = compress(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), keep=["label"])
    stored = durable(codes.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"))
    # stored as a plain table, so that Spark can split a label that most embeddings share
    by_label = durable(stored.groupBy("label").agg(F.sum("error").alias("label_error"))).withColumnRenamed("label", "of_label")
    return stored.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
