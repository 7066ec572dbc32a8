"""Projection, filtering, joins, grouping and sorting used by the warehouse.

Joins are plain equi-joins on normalised keys; Spark picks broadcast or
sort-merge from runtime sizes.  :func:`enrich` has a variant for lookups
whose keys may repeat heavily: the keys that the lookup lacks are added to it,
so that one inner join, which adaptive execution may split on either side,
keeps every base row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project_rename(df: DataFrame, mapping: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select and order columns under new names: ``{new_name: source}``."""
    return df.select(*[_col(src).alias(new) for new, src in mapping.items()])


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Three-valued filter: rows where the predicate is NULL are dropped."""
    return df.filter(predicate)


def group_count(df: DataFrame, keys: Sequence[ColumnOrName], name: str = "row_count",
                having: Column | None = None) -> DataFrame:
    """``GROUP BY keys`` with a row count; NULL keys form one group."""
    counted = df.groupBy(*[_col(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))
    return counted.filter(having) if having is not None else counted


def distinct_values(df: DataFrame, cols: Sequence[ColumnOrName]) -> DataFrame:
    """Distinct values or combinations of ``cols`` (NULLs equal)."""
    return df.select(*[_col(c) for c in cols]).distinct()


def sort_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending sort with NULLs first."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in cols])


def enrich(base: DataFrame, lookup: DataFrame, base_key: Column, lookup_key: Column,
           lookup_cols: Sequence[str], repeated_keys: bool | DataFrame = False) -> DataFrame:
    """Left join ``lookup_cols`` of ``lookup`` onto every row of ``base``.

    Unmatched rows keep NULL attributes; a repeated lookup key multiplies
    the base row.  With ``repeated_keys=True`` every key of ``base`` that the
    lookup lacks is added to it with NULL attributes, and the two are inner
    joined, so a lookup key repeated very often can be split across tasks by
    adaptive execution, which an outer join does not allow on its
    non-preserved side.  Only keys are compared to find the missing ones; the
    rows of ``base`` are shuffled once.  Instead of ``True``, give a table that
    holds all keys of ``base`` where one is cheaper to read.
    """
    key = "_enrich_key"
    left = base.withColumn(key, base_key)
    right = lookup.select(lookup_key.alias(key), *[F.col(c) for c in lookup_cols])
    if repeated_keys is False:
        return left.join(right, key, "left").drop(key)
    nulls = [F.lit(None).cast(lookup.schema[c].dataType).alias(c) for c in lookup_cols]
    wanted = (base if repeated_keys is True else repeated_keys).select(base_key.alias(key)).filter(F.col(key).isNotNull()).distinct()
    missing = wanted.join(right.select(key).distinct(), key, "left_anti").select(key, *nulls)
    matched = left.join(right.unionByName(missing), key, "inner")
    without_key = left.filter(F.col(key).isNull()).select("*", *nulls)
    return matched.unionByName(without_key).drop(key)


def resolve_dimension_keys(fact: DataFrame, dim: DataFrame, fact_key: Column,
                           dim_key: Column, surrogate: str) -> DataFrame:
    """Attach ``surrogate`` of the dimension row whose natural key matches.

    Unmatched facts stay, with a NULL surrogate key; several matches repeat
    the fact row.
    """
    return enrich(fact, dim, fact_key, dim_key, [surrogate])


def unmatched_keys(df: DataFrame, key: Column, parent: DataFrame, parent_key: Column,
                   null_aware: bool = False) -> DataFrame:
    """Rows of ``df`` whose non-NULL ``key`` equals no ``parent_key``.

    NULL parent keys are ignored, so they never hide orphans.  With
    ``null_aware`` the result follows ``NOT IN`` instead: no rows at all
    once the parent holds a NULL key.
    """
    k = "_unmatched_key"
    child = df.withColumn(k, key).filter(F.col(k).isNotNull())
    parents = parent.select(parent_key.alias(k)).filter(F.col(k).isNotNull()).distinct()
    orphans = child.join(parents, k, "left_anti").drop(k)
    if null_aware:
        # At most one row: whether the parent holds a NULL key at all.
        has_null = (parent.select(parent_key.alias(k)).filter(F.col(k).isNull()).limit(1)
                    .select(F.lit(1).alias("_flag")))
        orphans = (orphans.withColumn("_flag", F.lit(1))
                   .join(F.broadcast(has_null), "_flag", "left_anti").drop("_flag"))
    return orphans
