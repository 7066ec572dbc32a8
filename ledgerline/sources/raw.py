"""Reading the raw CRM and ERP extracts with their declared schemas.

An extract is stored either as a table file (``<dir>/<name>.parquet``) or
as delivered CSV files (``<dir>/<name>/*.csv``).  Either way the result has
exactly the declared column names and types, so downstream code never
depends on what a source inferred.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import RAW


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored extract with the declared schema; columns bind by name."""
    return conform(spark.read.parquet(path), schema)


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
               header: bool = True, drop_malformed: bool = False) -> DataFrame:
    """Typed, positional bulk load of delimited files.

    Fields bind to the declared columns by position and the first line of
    each file is skipped when ``header`` is set.  Empty fields become NULL.
    A line that does not fit the schema fails the load, or, with
    ``drop_malformed``, is left out (use :mod:`ledgerline.sources.delivery`
    to keep such lines in a quarantine instead).  Every declared column is
    part of the result, so each line is fully parsed and checked whatever a
    later query selects.
    """
    corrupt = "_malformed_line"
    reader = (spark.read
              .option("header", header)
              .option("sep", sep)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("dateFormat", "yyyy-MM-dd")
              .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss"))
    if not drop_malformed:
        return reader.schema(schema).option("mode", "FAILFAST").csv(path)
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(corrupt, T.StringType())])
    rows = (reader.schema(with_corrupt).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", corrupt).csv(path))
    # The filter also reads every declared column (any 64-bit hash is at least
    # the smallest long), so column pruning cannot skip the parsing that
    # detects a malformed line, even when a later query only counts rows.
    parsed = F.xxhash64(*[F.col(c) for c in schema.fieldNames()]) >= F.lit(-(2 ** 63))
    return rows.filter(F.col(corrupt).isNull() & parsed).select(*schema.fieldNames())


@dataclass
class RawSources:
    """The six extracts of one delivery, read lazily by table name."""

    spark: SparkSession
    location: str
    format: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        base = self.location.rstrip("/")
        return f"{base}/{name}.parquet" if self.format == "parquet" else f"{base}/{name}"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            schema = RAW[name]
            if self.format == "parquet":
                df = read_parquet_table(self.spark, self.path(name), schema)
            elif self.format == "csv":
                df = ingest_csv(self.spark, self.path(name), schema)
            else:
                raise ValueError(f"unsupported extract format {self.format!r}")
            self._cache[name] = df
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW:
            return self.table(name)
        raise AttributeError(name)


def raw_sources(spark: SparkSession, location: str, format: str = "parquet") -> RawSources:
    """The extracts stored under ``location``."""
    return RawSources(spark, location, format)
