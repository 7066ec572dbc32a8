"""Exact top-k inner products by the threshold algorithm.

For each dimension the vectors are listed by their value.  A query walks down
all lists at once, from the end that its sign favours, and scores what it meets.
No vector further down can exceed the sum of the values reached, so the walk
ends when that bound falls below the kth best score.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors whose lists are made together, and queries that walk them.  Each vector is sent once for every block of queries.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 16384
#: Components that either block holds at most, so that long vectors come in smaller blocks.
BLOCK_COMPONENTS = 1 << 21
#: Positions by which a walk advances in all lists before the bound is checked again; doubled each time.
FIRST_STEP = 16


class SortedLists:
    """Vectors (rows, in the order of their ids) and for each dimension their order by value."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def best(self, query: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the k best, ties to the smaller row; rows in `own` never count."""
        n = len(self.vectors)
        down = query >= 0  # these lists are read from their largest values
        seen = np.zeros(n, dtype=bool)
        seen[own] = True
        rows, scores = np.zeros(0, np.int64), np.zeros(0, query.dtype)
        depth, step = 0, FIRST_STEP
        while depth < n:
            to = min(n, depth + step)
            met = np.concatenate((self.order[n - to:n - depth, down].ravel(), self.order[depth:to, ~down].ravel()))
            fresh = np.zeros(n, dtype=bool)
            fresh[met] = True
            new = np.flatnonzero(fresh & ~seen)
            seen[new] = True
            rows = np.concatenate((rows, new))
            scores = np.concatenate((scores, self.vectors[new] @ query))
            best = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[best], scores[best]
            reached = np.where(down, self.values[n - to], self.values[to - 1])
            if seen.all() or len(rows) == k and reached @ query < scores[-1]:
                break
            depth, step = to, step * 2
        return rows, scores


def _numbers(vectors: pd.Series) -> np.ndarray:
    """Whole numbers as floats when every product sum is then exact, else as integers."""
    found = np.stack(vectors.to_numpy()).astype(np.int64)
    return found.astype(np.float64) if found.shape[1] * float(np.abs(found).max(initial=0)) ** 2 < 2**52 else found


def _blocks(rows: DataFrame, most: int) -> int:
    """Number of blocks of which each holds `most` rows and BLOCK_COMPONENTS components, or fewer."""
    n, longest = rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    return max(1, math.ceil(n / max(1, min(most, BLOCK_COMPONENTS // longest))))


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k largest inner products of each query: query_id, rank, vec_id, score.

    Both tables hold vec_id and v, an array of longs without nulls.  Only
    vectors of the query's dimension are compared; those that share its id are
    the query's own and never candidates.  Ties go to the smaller id.  Every
    block of queries meets every block of vectors, whatever their number, so
    neither table is gathered or broadcast.
    """
    query_blocks, vector_blocks = _blocks(queries, BLOCK_QUERIES), _blocks(vectors, BLOCK_VECTORS)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.select("vec_id", "v", F.size("v").alias("d"), F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("q"), every(vector_blocks).alias("c"))
    right = vectors.select("vec_id", "v", F.size("v").alias("d"), every(query_blocks).alias("q"), F.pmod(F.xxhash64("vec_id"), F.lit(vector_blocks)).cast("int").alias("c"))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found: list[pd.DataFrame] = []
        if len(asked) and len(block):
            block = block.sort_values("vec_id", kind="stable")
            ids = block.vec_id.to_numpy()
            both = _numbers(pd.concat([block.v, asked.v]))
            listed = SortedLists(both[:len(block)])
            for query_id, query in zip(asked.vec_id, both[len(block):], strict=True):
                own = np.arange(*np.searchsorted(ids, [query_id, query_id + 1]))
                rows, scores = listed.best(query, k, own)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows], "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["d", "q", "c"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """vec_id and v, each component x turned into floor(scale * x); rows with a null id, vector or component, or one that is not finite, are left out."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & v.isNotNull() & (F.size(v) > 0)).where(finite)
    return usable.select(F.col(id_col).cast("long").alias("vec_id"), F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))


def best_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding among all others."""
    vectors = whole_numbers(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding")
    return top_products(vectors.where("vec_id % 100 = 0").distinct(), vectors, 10)
