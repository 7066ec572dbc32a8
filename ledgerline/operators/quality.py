"""Generic data-quality checks and profiles.

Each returns a DataFrame.  Violation checks return the offending rows, so
an empty result means the check passed; profiles and previews return value
distributions for a person to inspect.  Checks over a whole table are
single filters or partially aggregated group-bys, so they scale with the
table like any scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cleanse as C
from .ordering import scratch_path
from .relational import distinct_values, group_count, unmatched_keys

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _any(conditions: Sequence[Column]) -> Column:
    """OR of conditions where an unknown comparison counts as false."""
    result = F.lit(False)
    for cond in conditions:
        result = result | F.coalesce(cond, F.lit(False))
    return result


def check_primary_key(df: DataFrame, key: str, name: str = "row_count") -> DataFrame:
    """Key values that repeat, and the NULL key if present, with their row counts."""
    return group_count(df, [key], name,
                       having=(F.col(name) > 1) | F.col(key).isNull())


def check_whitespace(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` has a leading or trailing space."""
    return df.filter(_any([C.differs_from_trimmed(c) for c in cols]))


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is negative or NULL; zero passes."""
    return df.filter((F.col(col) < 0) | F.col(col).isNull())


def check_int_dates(df: DataFrame, col: str, lo: int = 19000101, hi: int = 20500101,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Integer dates that are not plausible ``yyyymmdd`` values; 0 is shown as NULL.

    ``keep`` lists columns to return beside the value (an order number, say).
    """
    c = F.col(col)
    bad = _any([c <= 0, F.length(c.cast("string")) != 8, c > hi, c < lo])
    return df.filter(bad).select(*keep, F.nullif(c, F.lit(0)).alias(col))


def check_date_order(df: DataFrame, first: str, later: Sequence[str]) -> DataFrame:
    """Rows whose ``first`` date falls after any of the ``later`` dates."""
    return df.filter(_any([F.col(first) > F.col(c) for c in later]))


def measure_fault(amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Amount differs from quantity times price, or any of the three is NULL or not positive."""
    s, q, p = _col(amount), _col(quantity), _col(price)
    missing = s.isNull() | q.isNull() | p.isNull()
    return missing | _any([s != q.cast("long") * p, s <= 0, q <= 0, p <= 0])


def check_measure_consistency(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Distinct (amount, quantity, price) combinations that fail :func:`measure_fault`."""
    return distinct_values(df.filter(measure_fault(amount, quantity, price)),
                           [amount, quantity, price])


def preview_measure_repair(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Each distinct faulty raw triple next to the amount and price the repair gives.

    Distinct triples are taken first, so the repair runs once per triple.
    """
    faulty = check_measure_consistency(df, amount, quantity, price)
    new_amount, new_price = C.repair_measures(amount, quantity, price)
    return faulty.select(F.col(amount).alias(f"old_{amount}"), F.col(quantity),
                         F.col(price).alias(f"old_{price}"),
                         new_amount.alias(amount), new_price.alias(price))


def check_date_range(df: DataFrame, col: str, lo: date, as_of: datetime | date) -> DataFrame:
    """Distinct non-NULL dates before ``lo`` or after ``as_of``'s day."""
    day = as_of.date() if isinstance(as_of, datetime) else as_of
    c = F.col(col)
    return df.filter((c < F.lit(lo)) | (c > F.lit(day))).select(col).distinct()


def check_hidden_characters(df: DataFrame, col: str) -> DataFrame:
    """Distinct values whose length changes once line breaks and padding are removed.

    ``original_length`` ignores trailing spaces; ``cleaned_length`` counts
    after deleting CR and LF and trimming spaces.
    """
    values = df.select(col).distinct().filter(F.col(col).isNotNull())
    measured = values.select(col, C.padded_length(col).alias("original_length"),
                             F.length(C.strip_line_breaks(col)).alias("cleaned_length"))
    return measured.filter(F.col("original_length") != F.col("cleaned_length"))


def profile_lengths(df: DataFrame, col: str) -> DataFrame:
    """Distinct values (NULL included) with their length and trimmed length."""
    return (df.select(col).distinct()
            .select(col, C.padded_length(col).alias("length"),
                    F.length(F.trim(F.col(col))).alias("trimmed_length")))


def preview_mapping(df: DataFrame, col: str, rule: Callable[[Column], Column],
                    old_name: str, new_name: str) -> DataFrame:
    """Distinct raw values (NULL included) next to what ``rule`` makes of them."""
    return (df.select(col).distinct()
            .select(F.col(col).alias(old_name), rule(F.col(col)).alias(new_name)))


def profile_values(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Row count of every distinct raw value of each column, compared exactly.

    One pass over the table: each row is unpivoted into (column, value)
    pairs, then counted with a partial aggregate.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols]))
    unpivoted = df.select(pairs.alias("_p")).select(
        F.lit(table).alias("table_name"), "_p.column_name", "_p.value")
    return group_count(unpivoted, ["table_name", "column_name", "value"])


def check_join_fanout(base: DataFrame, key: str, lookups: Sequence[tuple[Column, DataFrame, Column]],
                      name: str = "row_count") -> DataFrame:
    """Values of ``key`` that occur in more than one row once ``base`` is left-joined to all lookups.

    ``lookups`` holds ``(key of base, lookup, its key)``.  The joined rows are
    never built: a base row has as many as the product of its matches, counted
    per lookup key, one where there are none.
    """
    rows = base.select(key, F.lit(1).cast("long").alias("_rows"), *[k.alias(f"_key{i}") for i, (k, _, _) in enumerate(lookups)])
    for i, (_, lookup, lookup_key) in enumerate(lookups):
        rows = rows.join(group_count(lookup, [lookup_key.alias(f"_key{i}")], "_found"), f"_key{i}", "left")
        rows = rows.withColumn("_rows", F.col("_rows") * F.coalesce("_found", F.lit(1))).drop("_found")
    return rows.groupBy(key).agg(F.sum("_rows").alias(name)).where(F.col(name) > 1)


def check_fact_orphans(fact: DataFrame,
                       dims: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Fact rows whose key is NULL or absent from its dimension, for each dimension.

    ``dims`` holds ``(fact_key, dimension, flag_name)``; the dimension's key
    column has the same name as ``fact_key`` and never repeats.  Every fact column is kept and
    a boolean flag per dimension tells which side failed.

    The different keys of the fact are looked up first.  Those that a
    dimension lacks, few if any, are stored, so that Spark knows their size
    when it joins them to the fact and need not shuffle its rows.
    """
    flagged = fact
    flags = []
    for key, dim, flag in dims:
        found = f"_found_{flag}"
        path = scratch_path(fact.sparkSession, "unknown-keys")
        unknown = unmatched_keys(fact.select(key).distinct(), F.col(key), dim, F.col(key))
        unknown.write.parquet(path)
        unknown = fact.sparkSession.read.schema(unknown.schema).parquet(path).withColumn(found, F.lit(True))
        flagged = flagged.join(unknown, key, "left").withColumn(flag, F.col(key).isNull() | F.col(found).isNotNull()).drop(found)
        flags.append(flag)
    return flagged.filter(_any([F.col(f) for f in flags])).select(*fact.columns, *flags)


def reconcile_sources(df: DataFrame, primary: str, secondary: str, resolved: str,
                      sentinel: str = C.UNKNOWN) -> DataFrame:
    """Distinct (primary, secondary, resolved) combinations of a survivorship rule."""
    return (df.select(primary, secondary,
                      C.prefer_source(primary, secondary, sentinel=sentinel).alias(resolved))
            .distinct())
