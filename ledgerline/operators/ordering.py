"""Order-dependent operators that stay parallel on skewed data.

* :func:`dedup_latest` keeps the best row per key with a partial aggregate,
  so a key holding a large share of the rows is reduced on the map side.
* :func:`number_rows` assigns gap-free positions 1..N in a total order
  without a single-partition window: rows are range-partitioned on the
  order, written once with their partition and index, and positions are
  partition offsets plus the row index inside the partition.  Exact copies may
  be cut between ranges, so a large group of copies never sits in one task.
* :func:`assign_surrogate_key` and :func:`derive_validity` are built on it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_dir

ColumnOrName = Column | str

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
_INDEX_MASK = (1 << _INDEX_BITS) - 1


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _descending_value(c: Column, dtype: T.DataType) -> Column:
    """A value whose ascending order is ``c``'s descending order."""
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, T.TimestampNTZType):
        # Microseconds since the epoch from the wall-clock parts, so no
        # session time zone (and no daylight-saving gap) is involved.
        micros = (F.unix_date(c.cast("date")).cast("long") * 86_400_000_000
                  + F.hour(c).cast("long") * 3_600_000_000 + F.minute(c).cast("long") * 60_000_000
                  + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long"))
        return -micros
    if isinstance(dtype, T.NumericType):
        return -c
    raise TypeError(f"descending order is not supported for {dtype.simpleString()}")


def dedup_latest(df: DataFrame, key: str, latest: str,
                 tiebreak: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a NULL ``key`` and keep one row per key.

    The kept row has the greatest ``latest`` value, NULLs ranking last; the
    remaining ties go to the smallest ``tiebreak`` columns, NULL first.  The
    choice is a ``min`` over one struct per row, an aggregate that Spark
    combines map-side, so a hot key costs one row per map task in the shuffle.
    The struct holds each column once: ``tiebreak`` columns are read back from
    the order.
    """
    dtype = df.schema[latest].dataType
    order = [F.isnull(F.col(latest)).alias("_o_null"),
             _descending_value(F.col(latest), dtype).alias("_o_latest")]
    order += [F.col(c).alias(f"_o_{i}") for i, c in enumerate(tiebreak)]
    held = {c: f"_o_{i}" for i, c in enumerate(tiebreak)}
    payload = [F.col(c).alias(c) for c in df.columns if c not in held]
    best = (df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min(F.struct(*order, *payload)).alias("_best")))
    return best.select(*[F.col(f"_best.{held.get(c, c)}").alias(c) for c in df.columns])


def _sort_orders(order: Sequence[ColumnOrName]) -> list[Column]:
    """Sort orders with NULLs first for plain columns; sort orders pass through."""
    result = []
    for o in order:
        if isinstance(o, str):
            result.append(F.asc_nulls_first(o))
        else:
            result.append(o)
    return result


def range_partitions(spark) -> int | None:
    """Range partitions used for numbering: ``spark.ledgerline.rangePartitions`` if set.

    Unset (the default), the range shuffle starts from
    ``spark.sql.shuffle.partitions`` and adaptive execution merges adjacent
    small partitions, which keeps each merged partition a contiguous range.
    Either way, size it so that one partition of the numbered table fits a
    task; numbering never holds more than one partition in a task.
    """
    configured = spark.conf.get("spark.ledgerline.rangePartitions", None)
    return int(configured) if configured else None


_made: ContextVar[list[str] | None] = ContextVar("_made", default=None)


def scratch_path(spark, purpose: str) -> str:
    """A fresh folder for an intermediate table below the shared checkpoint folder."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/ledgerline-{purpose}/{uuid.uuid4().hex}"
    if _made.get() is not None:
        _made.get().append(path)
    return path


@contextmanager
def without_scratch(spark):
    """Removes the intermediate tables that numbering makes inside the block, at its end.

    Store the numbered rows before leaving the block; they cannot be read afterwards.
    """
    token = _made.set([])
    try:
        yield
    finally:
        for path in _made.get():
            target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
        _made.reset(token)


def number_rows(df: DataFrame, order: Sequence[ColumnOrName], name: str = "row_number",
                *, partitions: int | None = None, chunk_rows: int = 1 << 20) -> DataFrame:
    """Add ``name``: positions 1..N without gaps in the given order.

    ``order`` holds column names (ascending, NULLs first) or sort orders.
    Rows equal in ``order`` are ordered by their remaining columns, so the
    result is deterministic; exact copies receive consecutive positions.

    The plan: range-partition the rows on the full order, sort them inside
    each range partition, and tag every row with its (partition, index) pair
    (adaptive execution may merge adjacent range partitions; each task still
    holds one contiguous range).  Exact copies are told apart by the chunk of
    at most ``chunk_rows`` rows that they arrive in, so that a range may end
    between them.  Rows are shuffled once and never gathered in a hash table.  That
    table is written once below the shared checkpoint folder, which cuts the
    lineage.  Positions are then the number of rows in earlier partitions
    (one small count per partition, collected once) plus the index.  No
    stage holds more than one range partition's rows in a task, whatever
    the key distribution, and re-reading the table in any split gives the
    same positions.
    """
    spark = df.sparkSession
    cols = df.columns
    n = partitions or range_partitions(spark)
    row_id = F.monotonically_increasing_id()
    chunked = df.withColumn("_chunk", F.floor(row_id / F.lit(chunk_rows)))
    keys = [*_sort_orders(order), *[F.asc_nulls_first(c) for c in cols], F.col("_chunk")]
    ranged = (chunked.repartitionByRange(n, *keys) if n else chunked.repartitionByRange(*keys))
    ranged = (ranged
              .sortWithinPartitions(*keys)
              .select(*cols, F.shiftrightunsigned(row_id, _INDEX_BITS).alias("_part"),
                      row_id.bitwiseAND(F.lit(_INDEX_MASK)).alias("_index")))
    path = scratch_path(spark, "numbering")
    ranged.write.option("compression", "zstd").parquet(path)
    tagged = spark.read.parquet(path)

    sizes = dict(tagged.groupBy("_part").count().collect())
    if not sizes:
        return tagged.select(*cols, F.lit(None).cast("long").alias(name))
    offsets, running = [], 0
    for part in range(max(sizes) + 1):
        offsets.append(running)
        running += sizes.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]),
                          (F.col("_part") + 1).cast("int"))
    return tagged.select(*cols, (offset + F.col("_index") + 1).alias(name))


def assign_surrogate_key(df: DataFrame, order: Sequence[ColumnOrName], name: str,
                         **kwargs) -> DataFrame:
    """Gap-free surrogate keys 1..N in ``order``, placed as the first column."""
    numbered = number_rows(df, order, name, **kwargs)
    return numbered.select(name, *df.columns)


def derive_validity(df: DataFrame, key: str, start: str, end: str,
                    tiebreak: Sequence[str] = ()) -> DataFrame:
    """Replace ``end`` by the next version's start date minus one day.

    Versions are grouped by ``key`` (NULL keys form one group) and ordered
    by ``start`` (NULL first) and ``tiebreak``.  ``start`` becomes a date;
    the last version of a key, or one followed by a NULL start, gets a NULL
    end.  The next version is found by numbering all rows in (key, start,
    tiebreak) order and joining each position to the following one, an
    equi-join on a unique number, so one key with many versions is spread
    over many tasks like any other.
    """
    order = [key, start, *tiebreak]
    numbered = number_rows(df, order, "_pos")
    following = numbered.select((F.col("_pos") - 1).alias("_pos"),
                                F.col(key).alias("_next_key"),
                                F.col(start).alias("_next_start"))
    joined = numbered.join(following, "_pos", "left")
    same_key = F.col(key).eqNullSafe(F.col("_next_key"))
    next_end = F.when(same_key, F.date_sub(F.col("_next_start").cast("date"), 1))
    out = []
    for c in df.columns:
        if c == start:
            out.append(F.col(c).cast("date").alias(c))
        elif c == end:
            out.append(next_end.alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
