"""Jobs over delivered CSV lines: ingest, quarantine, typed rows and a per-file report."""

from __future__ import annotations

import functools
import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..schemas import DELIVERY_EXTRACTS, DELIVERY_LINES, RAW, SOURCE_TABLES
from ..sources import delivery as D
from ..sources.raw import conform, raw_sources, read_parquet_table
from ..sources.store import Warehouse
from . import loads as L

#: Tables of staged delivery lines inside a source directory; the second holds the other three extracts.
LINES_TABLE = "extract_lines"
OTHER_LINES_TABLE = "delivery_lines"
#: Layer of the rows that a delivery would add to the raw tables or remove from them.
CHANGES_LAYER = "changes"
COMPARISON = "table_name string, current_rows long, delivered_rows long, unchanged long, removed long, added long"


def delivery_lines(spark: SparkSession, source_dir: str, table: str = LINES_TABLE) -> DataFrame:
    """The staged lines of every delivered file under ``source_dir``."""
    return read_parquet_table(spark, f"{source_dir.rstrip('/')}/{table}.parquet", DELIVERY_LINES)


def ingested(spark: SparkSession, source_dir: str, tables: list[str]) -> Warehouse:
    """A warehouse of its own for the lines of these tables, with every file ingested.

    Warehouses loaded from the raw extracts are not touched.
    """
    warehouse = L.warehouse_for(spark, source_dir, "|".join(tables))
    signature = "|".join(warehouse.source_signature(f"{source_dir.rstrip('/')}/{t}.parquet") for t in tables)
    lines = [delivery_lines(spark, source_dir, t) for t in tables]
    L.ingest_deliveries(warehouse, functools.reduce(DataFrame.unionByName, lines),
                        hashlib.sha256(signature.encode()).hexdigest()[:32])
    return warehouse


def ingest_delivery_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every delivered line as a typed bronze row or in quarantine; status and extract of each.

    Files ingested earlier add nothing.
    """
    warehouse = ingested(spark, source_dir, [LINES_TABLE])
    stored = [warehouse.read("bronze", table).select("file_name", "line_no", F.lit(extract).alias("extract"),
                                                     F.lit(D.LOADED).alias("status"))
              for extract, table in DELIVERY_EXTRACTS.items()]
    rejected = warehouse.read("quality", L.QUARANTINE).select("file_name", "line_no", "extract",
                                                              F.lit(D.REJECTED).alias("status"))
    return functools.reduce(DataFrame.unionByName, [*stored, rejected])


def delivery_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of a whole delivery that could not be loaded, as delivered, to be corrected and sent again."""
    return ingested(spark, source_dir, [LINES_TABLE, OTHER_LINES_TABLE]).read("quality", L.QUARANTINE)


def refresh_from_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact of a warehouse built from the delivered lines of all six extracts alone."""
    warehouse = ingested(spark, source_dir, [LINES_TABLE, OTHER_LINES_TABLE])
    L.load_silver(warehouse, resume=True)
    L.publish_gold(warehouse, resume=True)
    return warehouse.read("gold", "fact_sales")


def compare_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a delivery would change in each raw table: the numbers of rows it adds, removes and leaves as they are.

    Every added or removed row is stored beside the delivery, with its number
    of copies.  Rows are counted by all their columns over both sides at
    once, so each table is shuffled once and copies are counted map-side.
    """
    warehouse = ingested(spark, source_dir, [LINES_TABLE, OTHER_LINES_TABLE])
    sources = raw_sources(spark, source_dir)

    def compare(name: str) -> tuple:
        columns = RAW[name].names
        current = conform(sources.table(name), RAW[name]).withColumn("_now", F.lit(1))
        delivered = warehouse.read("bronze", name).select(*columns, F.lit(0).alias("_now"))
        rows = current.unionByName(delivered).groupBy(*columns).agg(F.sum("_now").alias("_now"), F.sum(1 - F.col("_now")).alias("_then"))
        totals = Observation()
        seen = rows.observe(totals, *[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in {
            "current": F.col("_now"), "delivered": F.col("_then"), "unchanged": F.least("_now", "_then")}.items()])
        change = F.when(F.col("_then") > F.col("_now"), "added").otherwise("removed")
        warehouse.replace(CHANGES_LAYER, name, seen.where("_now <> _then").select(
            *columns, change.alias("change"), F.abs(F.col("_then") - F.col("_now")).alias("copies")))
        now, then, same = (totals.get[n] for n in ("current", "delivered", "unchanged"))
        return name, now, then, same, now - same, then - same

    return spark.createDataFrame([compare(name) for name in SOURCE_TABLES], COMPARISON)


def parse_customer_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed customer rows from the delivered customer lines that pass validation."""
    return D.loaded_rows(D.classify_lines(delivery_lines(spark, source_dir)), "cust_info")


def parse_location_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed location rows from the delivered location lines that pass validation."""
    return D.loaded_rows(D.classify_lines(delivery_lines(spark, source_dir)), "loc_a101")


def delivery_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: data lines, lines loaded and lines quarantined."""
    return D.load_report(delivery_lines(spark, source_dir))
