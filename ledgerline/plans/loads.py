"""Layer loads of the stored warehouse, the quality suite and the full refresh.

Each load replaces whole tables, one atomic commit per table (see
:mod:`ledgerline.sources.store`), and returns a report DataFrame with one
row per table.  A failure is recorded under the warehouse's ``_errors``
folder and raised; every table then keeps its previous or its complete new
contents.  Commits carry a fingerprint of their inputs, so a refresh that
stopped partway can be resumed: tables whose fingerprint already matches
are kept, the rest are rebuilt in dependency order.
"""

from __future__ import annotations

import functools
import hashlib
import os
import time
from concurrent.futures import ThreadPoolExecutor, wait
from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import DEFAULT_AS_OF
from ..operators.ordering import scratch_path, without_scratch
from ..operators.relational import sort_rows
from ..schemas import DELIVERY_EXTRACTS, DELIVERY_LINES, GOLD, RAW, SILVER, SOURCE_TABLES
from ..session import warehouse_root
from ..sources import delivery as D
from ..sources.raw import RawSources, conform, raw_sources
from ..sources.store import Warehouse, WriteResult
from . import gold as G
from .checks import SUITE
from .layers import Layers
from .silver import SILVER_BUILDERS

LAYERS = ["bronze", "silver", "gold", "quality"]
#: Table of delivered lines that could not be loaded.
QUARANTINE = "delivery_quarantine"
#: Table of the delivered files whose lines are loaded.
DELIVERED_FILES = "delivered_files"
GOLD_TABLES = ["dim_customers", "dim_products", "fact_sales"]

LOAD_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_loaded", T.LongType()),
    T.StructField("seconds", T.DoubleType())])
SIZE_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
SUITE_REPORT = T.StructType([
    T.StructField("check_name", T.StringType()), T.StructField("violations", T.LongType()),
    T.StructField("passed", T.BooleanType())])
LOAD_RECORD = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("finished_at", T.StringType()),
    T.StructField("succeeded", T.BooleanType()), T.StructField("error", T.StringType()),
    T.StructField("tables_loaded", T.IntegerType()), T.StructField("rows_loaded", T.LongType()),
    T.StructField("slowest_seconds", T.DoubleType()), T.StructField("total_seconds", T.DoubleType())])
REFRESH_REPORT = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType())])


#: Numbers of the rules by which each table is made.  Raise a table's number when its
#: rules change: it and the tables made from it are then built anew on the next run.
RULE_VERSIONS = {
    "bronze": {"crm_cust_info": 1, "crm_prd_info": 1, "crm_sales_details": 1,
               "erp_cust_az12": 1, "erp_loc_a101": 1, "erp_px_cat_g1v2": 1},
    "silver": {"crm_cust_info": 1, "crm_prd_info": 1, "crm_sales_details": 1,
               "erp_cust_az12": 1, "erp_loc_a101": 1, "erp_px_cat_g1v2": 1},
    "gold": {"dim_customers": 1, "dim_products": 1, "fact_sales": 1},
    "quality": {name: 1 for name in SUITE},
}


def _fingerprint(layer: str, name: str, *inputs) -> str:
    """What a stored table was made from: its rules and its inputs."""
    text = "|".join(str(p) for p in (layer, name, RULE_VERSIONS[layer][name], *inputs))
    return hashlib.sha256(text.encode()).hexdigest()[:32]


def _as_of_text(as_of: datetime) -> str:
    return as_of.strftime("%Y-%m-%d %H:%M:%S")


def _write(warehouse: Warehouse, layer: str, name: str, build: Callable[[], DataFrame],
           fingerprint: str, resume: bool) -> WriteResult:
    """Replace one table, or keep it when resuming and its inputs are unchanged.

    The reported seconds cover building the DataFrame (some operators run
    jobs while planning) and writing it.
    """
    if resume:
        current = warehouse.current(layer, name)
        if current is not None and current.fingerprint == fingerprint:
            return WriteResult(layer, name, current, 0.0, skipped=True)
    start = time.perf_counter()
    # Jobs of this load carry the table's name in event logs (a per-thread setting).
    warehouse.spark.sparkContext.setJobDescription(f"load {layer}.{name}")
    try:
        with without_scratch(warehouse.spark):
            result = warehouse.replace(layer, name, build(), fingerprint)
    except Exception as error:
        warehouse.record_error(layer, name, error)
        raise
    finally:
        warehouse.spark.sparkContext.setJobDescription(None)
    return WriteResult(layer, name, result.commit, time.perf_counter() - start)


#: Independent table loads that may run at the same time (Spark schedules
#: their jobs side by side).
PARALLEL_LOADS = 6


def _all(tasks: list[Callable[[], WriteResult]], workers: int = PARALLEL_LOADS) -> list:
    """Run independent loads concurrently; results keep the tasks' order.

    Every task runs to its end even when another fails, so each table is
    left with its previous or its complete new contents; the first failure
    is then raised.
    """
    if len(tasks) <= 1 or workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        wait(futures)
    for f in futures:
        if f.exception() is not None:
            raise f.exception()
    return [f.result() for f in futures]


def _report(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def define_warehouse_layers(warehouse: Warehouse, typed_tables: bool = False) -> None:
    """Create the bronze, silver, gold and quality layers (safe to rerun).

    With ``typed_tables`` every bronze, silver and gold table that does not
    exist yet is created empty with its declared schema, so readers find
    the whole layout before the first load.
    """
    warehouse.make_layers(LAYERS)
    if typed_tables:
        warehouse.define_tables("bronze", RAW)
        warehouse.define_tables("silver", SILVER)
        warehouse.define_tables("gold", GOLD)


def full_refresh(warehouse: Warehouse, layer: str, name: str, df: DataFrame,
                 schema: T.StructType | None = None) -> WriteResult:
    """Replace a table with ``df``, converted to the declared schema when one is given."""
    return warehouse.replace(layer, name, conform(df, schema) if schema is not None else df)


def publish_views(warehouse: Warehouse, layers=("bronze", "silver", "gold")) -> list[str]:
    """Register every stored table of the given layers as a ``<layer>_<table>`` view."""
    tables = {"bronze": SOURCE_TABLES, "silver": SOURCE_TABLES, "gold": GOLD_TABLES}
    return [warehouse.publish_view(layer, name) for layer in layers for name in tables[layer]
            if warehouse.exists(layer, name)]


def bronze_fingerprint(warehouse: Warehouse, sources: RawSources, name: str) -> str:
    return _fingerprint("bronze", name, sources.format,
                        warehouse.source_signature(sources.path(name)))


def _recorded(warehouse: Warehouse, layer: str, load: Callable[[], list[WriteResult]]) -> list[WriteResult]:
    """Run one load of a layer and keep a record of its total time, also when it fails."""
    start = time.perf_counter()
    try:
        results = load()
    except Exception as error:
        warehouse.record_load(layer, {"succeeded": False, "error": str(error),
                                      "total_seconds": time.perf_counter() - start})
        raise
    written = [r for r in results if not r.skipped]
    if written:
        warehouse.record_load(layer, {
            "succeeded": True, "tables_loaded": len(written), "rows_loaded": sum(r.commit.rows for r in written),
            "slowest_seconds": max(r.seconds for r in written), "total_seconds": time.perf_counter() - start})
    return results


def load_bronze(warehouse: Warehouse, sources: RawSources, resume: bool = False,
                names: Iterable[str] = SOURCE_TABLES) -> list[WriteResult]:
    """Replace each bronze table (or the named ones) by an exact typed copy of its extract.

    The CRM tables load (side by side) before the ERP tables.
    """
    def task(name):
        return lambda: _write(warehouse, "bronze", name,
                              lambda: conform(sources.table(name), RAW[name]),
                              bronze_fingerprint(warehouse, sources, name), resume)

    crm = [n for n in names if n.startswith("crm_")]
    erp = [n for n in names if not n.startswith("crm_")]
    return _recorded(warehouse, "bronze", lambda: _all([task(n) for n in crm]) + _all([task(n) for n in erp]))


def load_silver(warehouse: Warehouse, as_of: datetime = DEFAULT_AS_OF,
                resume: bool = False,
                names: Iterable[str] = SOURCE_TABLES) -> list[WriteResult]:
    """Rebuild the six silver tables (or the named ones) from stored bronze with one load time.

    The loads read only bronze and run side by side.
    """
    tasks = []
    for name in names:
        build = SILVER_BUILDERS[name]
        bronze = warehouse.current("bronze", name)
        if bronze is None:
            raise FileNotFoundError(f"bronze.{name} has not been loaded")
        fp = _fingerprint("silver", name, _as_of_text(as_of), bronze.version, bronze.fingerprint)
        tasks.append(lambda n=name, b=build, f=fp: _write(
            warehouse, "silver", n,
            lambda: conform(b(conform(warehouse.read("bronze", n), RAW[n]), as_of), SILVER[n]), f, resume))
    return _recorded(warehouse, "silver", lambda: _all(tasks))


#: The silver tables that each dimension is made of.
DIMENSION_TABLES = {"dim_customers": ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"],
                    "dim_products": ["crm_prd_info", "erp_px_cat_g1v2"]}


def _stage_gold(warehouse: Warehouse, name: str, build: Callable[[], DataFrame], resume: bool, *inputs) -> WriteResult:
    """Write a gold table's new rows; when resuming, published or staged rows of the same inputs are kept."""
    fingerprint = _fingerprint("gold", name, *inputs)
    if resume:
        current = warehouse.current("gold", name)
        kept = current if current and current.fingerprint == fingerprint else warehouse.staged("gold", name, fingerprint)
        if kept is not None:
            return WriteResult("gold", name, kept, 0.0, skipped=True)
    start = time.perf_counter()
    try:
        with without_scratch(warehouse.spark):
            staged = warehouse.stage("gold", name, conform(build(), GOLD[name]), fingerprint)
    except Exception as error:
        warehouse.record_error("gold", name, error)
        raise
    return WriteResult("gold", name, staged, time.perf_counter() - start)


def _silver_version(warehouse: Warehouse, name: str) -> tuple[int, str | None]:
    commit = warehouse.current("silver", name)
    return commit.version, commit.fingerprint


def stage_dimension(warehouse: Warehouse, name: str, resume: bool = True) -> WriteResult:
    """Number a dimension from stored silver, without publishing it."""
    tables = DIMENSION_TABLES[name]
    return _stage_gold(warehouse, name, lambda: getattr(G, name)(*[warehouse.read("silver", t) for t in tables]),
                       resume, *[_silver_version(warehouse, t) for t in tables])


def publish_gold(warehouse: Warehouse, as_of: datetime = DEFAULT_AS_OF,
                 resume: bool = False) -> list[WriteResult]:
    """Replace both dimensions and the fact that refers to their keys, all three by one record.

    A load that fails or stops, at whatever point, leaves the previous three.
    """
    dimensions = _all([lambda n=name: stage_dimension(warehouse, n, resume) for name in DIMENSION_TABLES])
    customers, products = (warehouse.read_version("gold", d.name, d.commit) for d in dimensions)
    fact = _stage_gold(
        warehouse, "fact_sales", lambda: G.fact_sales(warehouse.read("silver", "crm_sales_details"), products, customers),
        resume, _silver_version(warehouse, "crm_sales_details"), *[d.commit.fingerprint for d in dimensions])
    staged = [*dimensions, fact]
    if any(r.commit != warehouse.current("gold", r.name) for r in staged):
        warehouse.publish({("gold", r.name): r.commit for r in staged})
    return [WriteResult("gold", r.name, warehouse.current("gold", r.name), r.seconds, r.skipped) for r in staged]


def stored_layers(warehouse: Warehouse, as_of: datetime = DEFAULT_AS_OF) -> Layers:
    """Layers read from the stored tables of a warehouse."""
    return Layers(lambda n: warehouse.read("bronze", n), as_of,
                  silver=lambda n: warehouse.read("silver", n),
                  gold=lambda n: warehouse.read("gold", n))


def run_quality_suite(warehouse: Warehouse, as_of: datetime = DEFAULT_AS_OF,
                      resume: bool = False) -> list[tuple[str, int]]:
    """Run every check on the stored layers; keep each check's offending rows.

    Offending rows go to the ``quality`` layer, one table per check; the
    count comes from that write.  A check that finds rows never stops the
    suite.
    """
    layers = stored_layers(warehouse, as_of)
    inputs = [(l, n, warehouse.current(l, n)) for l in ["bronze", "silver", "gold"]
              for n in (SOURCE_TABLES if l != "gold" else GOLD_TABLES)]
    versions = [(l, n, c.version if c else None) for l, n, c in inputs]
    results = _all([
        lambda n=name, c=check: _write(warehouse, "quality", n, lambda: c.over(layers),
                                       _fingerprint("quality", n, _as_of_text(as_of), *versions), resume)
        for name, check in SUITE.items()], workers=2 * PARALLEL_LOADS)
    return [(r.name, r.commit.rows) for r in results]


def warehouse_for(spark: SparkSession, source_dir: str, edition: str = "") -> Warehouse:
    """The warehouse of one source directory, or of one edition of it, below the session's warehouse root."""
    path = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    name = f"{os.path.basename(path.rstrip('/'))}-{hashlib.sha256((path + edition).encode()).hexdigest()[:10]}"
    return Warehouse(spark, f"{warehouse_root(spark)}/{name}")


def prepared_warehouse(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       typed_tables: bool = False) -> Warehouse:
    """The warehouse of a source directory with every layer loaded; tables that are still right are kept."""
    warehouse = warehouse_for(spark, source_dir)
    define_warehouse_layers(warehouse, typed_tables)
    load_bronze(warehouse, raw_sources(spark, source_dir), resume=True)
    load_silver(warehouse, as_of, resume=True)
    publish_gold(warehouse, as_of, resume=True)
    return warehouse


def prepared_layers(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                    upto: str = "gold") -> Layers:
    """Layers over a source directory's warehouse; stale or missing tables are built first.

    Tables whose commit fingerprint matches their inputs (the source files,
    ``as_of`` and the versions of the tables they read) are kept.  Up to
    ``"silver"``, a table is built when the job first asks for it, so a job
    only pays for what it reads, and gold tables are computed from silver;
    up to ``"gold"`` the whole star schema is published.
    """
    if upto == "gold":
        return stored_layers(prepared_warehouse(spark, source_dir, as_of), as_of)
    warehouse = warehouse_for(spark, source_dir)
    define_warehouse_layers(warehouse)
    sources = raw_sources(spark, source_dir)

    def bronze(name: str) -> DataFrame:
        load_bronze(warehouse, sources, resume=True, names=[name])
        return warehouse.read("bronze", name)

    def silver(name: str) -> DataFrame:
        load_bronze(warehouse, sources, resume=True, names=[name])
        load_silver(warehouse, as_of, resume=True, names=[name])
        return warehouse.read("silver", name)

    return Layers(bronze, as_of, silver=silver)


def prepared_dimension(spark: SparkSession, source_dir: str, name: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """A dimension of a source directory's warehouse, numbered only when its inputs have changed.

    No other tables than the dimension's own are loaded.  The next load of the star schema publishes what was
    numbered here.
    """
    warehouse = warehouse_for(spark, source_dir)
    define_warehouse_layers(warehouse)
    load_bronze(warehouse, raw_sources(spark, source_dir), resume=True, names=DIMENSION_TABLES[name])
    load_silver(warehouse, as_of, resume=True, names=DIMENSION_TABLES[name])
    return warehouse.read_version("gold", name, stage_dimension(warehouse, name).commit)


def refresh(warehouse: Warehouse, sources: RawSources, as_of: datetime = DEFAULT_AS_OF,
            resume: bool = False) -> list[tuple[str, str, int]]:
    """Define layers, load bronze, load silver, publish gold, run the checks, in order.

    Each step starts only after the previous one succeeded.  With
    ``resume`` the tables an earlier, interrupted run completed with the
    same inputs are kept and only the rest are rebuilt.
    """
    define_warehouse_layers(warehouse)
    bronze = load_bronze(warehouse, sources, resume)
    silver = load_silver(warehouse, as_of, resume)
    gold = publish_gold(warehouse, as_of, resume)
    run_quality_suite(warehouse, as_of, resume)
    return [(r.layer, r.name, r.commit.rows) for r in bronze + silver + gold]


def define_delivery_tables(warehouse: Warehouse) -> None:
    """Create the layers of a warehouse that is loaded from delivered lines, with typed, empty tables.

    Its bronze tables also say which line of which file each row came from.
    """
    define_warehouse_layers(warehouse)
    place = DELIVERY_LINES.fields[:2]
    warehouse.define_tables("bronze", {t: T.StructType(RAW[t].fields + place) for t in SOURCE_TABLES})
    warehouse.define_tables("bronze", {DELIVERED_FILES: D.FILE_DIGESTS})
    warehouse.define_tables("silver", SILVER)
    warehouse.define_tables("quality", {QUARANTINE: D.QUARANTINED_LINES})


def ingest_deliveries(warehouse: Warehouse, lines: DataFrame, signature: str | None = None) -> None:
    """Bring the bronze tables of all extracts, and the quarantine of lines that cannot be loaded, up to delivered lines.

    Only the lines of new and changed files are parsed, once, into a table laid out by extract and status, from which
    every bronze table reads its part.  Rows of files that changed or left the delivery are dropped.  All tables are
    published by one record, so an ingest that stops changes nothing.  ``signature`` tells one state of the delivery
    from another; when it is that of the last ingest, the lines are not read at all.
    """
    define_delivery_tables(warehouse)
    before = warehouse.current("bronze", DELIVERED_FILES)
    if signature is not None and before.fingerprint == signature:
        return
    key, known = ["file_name", "digest"], warehouse.read("bronze", DELIVERED_FILES)
    if before.rows:
        files = D.file_digests(D.data_lines(lines))
        lines = lines.join(files.join(known, key, "left_anti").select("file_name"), "file_name", "left_semi")
        gone = known.join(files, key, "left_anti").select("file_name")
        replaced = not gone.isEmpty()
    else:
        replaced = False

    def load() -> list[WriteResult]:
        parsed = scratch_path(warehouse.spark, "parsed-delivery")
        D.classify_lines(lines).write.partitionBy("extract", "status").parquet(parsed)
        classified = warehouse.spark.read.schema(D.CLASSIFIED_LINES).parquet(parsed)

        def stage(layer: str, table: str, new: DataFrame) -> WriteResult:
            start, current = time.perf_counter(), warehouse.current(layer, table)
            if replaced:
                new = warehouse.read(layer, table).join(gone, "file_name", "left_anti").unionByName(new)
            staged = warehouse.stage(layer, table, new, signature or "unsigned")
            if not replaced:
                staged = replace(staged, parts=current.parts + staged.parts * (staged.rows > 0), rows=current.rows + staged.rows)
            return WriteResult(layer, table, staged, time.perf_counter() - start)

        results = _all([
            *(lambda e=extract, t=table: stage("bronze", t, D.loaded_rows(classified, e).select(*RAW[t].names, "file_name", "line_no"))
              for extract, table in DELIVERY_EXTRACTS.items()),
            lambda: stage("quality", QUARANTINE, D.quarantine(classified)),
            lambda: stage("bronze", DELIVERED_FILES, D.file_digests(classified))])
        warehouse.publish({(r.layer, r.name): r.commit for r in results})
        return results[:-1]

    with without_scratch(warehouse.spark):
        _recorded(warehouse, "bronze", load)


# Jobs over a directory of raw extracts, storing into the session's warehouse.

def load_bronze_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh bronze from the extracts; rows and seconds per table."""
    warehouse = warehouse_for(spark, source_dir)
    define_warehouse_layers(warehouse)
    results = load_bronze(warehouse, raw_sources(spark, source_dir))
    return _report(spark, [(r.name, r.commit.rows, r.seconds) for r in results], LOAD_REPORT)


def load_silver_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild silver from bronze (loading bronze first if it is missing); rows and seconds."""
    warehouse = warehouse_for(spark, source_dir)
    define_warehouse_layers(warehouse)
    load_bronze(warehouse, raw_sources(spark, source_dir), resume=True)
    results = load_silver(warehouse)
    return _report(spark, [(r.name, r.commit.rows, r.seconds) for r in results], LOAD_REPORT)


def publish_gold_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star schema from silver (building missing layers first); sizes."""
    warehouse = warehouse_for(spark, source_dir)
    define_warehouse_layers(warehouse)
    load_bronze(warehouse, raw_sources(spark, source_dir), resume=True)
    load_silver(warehouse, resume=True)
    results = publish_gold(warehouse)
    return _report(spark, [(r.name, r.commit.rows) for r in results], SIZE_REPORT)


def run_quality_suite_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every check over the stored layers (building missing layers first)."""
    counts = run_quality_suite(prepared_warehouse(spark, source_dir))
    return _report(spark, [(n, c, c == 0) for n, c in counts], SUITE_REPORT)


def warehouse_full_refresh_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of every layer; one row per stored table with its size."""
    warehouse = warehouse_for(spark, source_dir)
    return _report(spark, refresh(warehouse, raw_sources(spark, source_dir)), REFRESH_REPORT)


def resume_interrupted_refresh_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finish a refresh that stopped partway; same tables as an uninterrupted run."""
    warehouse = warehouse_for(spark, source_dir)
    return _report(spark, refresh(warehouse, raw_sources(spark, source_dir), resume=True),
                   REFRESH_REPORT)


def load_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load bronze and silver, then report the total time of each layer's latest complete load."""
    load_bronze_query(spark, source_dir)
    warehouse = warehouse_for(spark, source_dir)
    load_silver(warehouse)
    complete = warehouse.load_records(LOAD_RECORD).where(
        F.col("succeeded") & (F.col("tables_loaded") == len(SOURCE_TABLES)))
    figures = ["tables_loaded", "rows_loaded", "slowest_seconds", "total_seconds"]
    return complete.groupBy("layer").agg(F.max_by(F.struct(*figures), "finished_at").alias("_latest")).select(
        "layer", *[f"_latest.{c}" for c in figures])


def quality_check_rows(spark: SparkSession, source_dir: str, check_name: str | None = None) -> DataFrame:
    """The offending rows that the quality suite kept, of one check or all, with their values as text.

    The suite runs only when it has not yet run over the present tables.
    """
    warehouse = prepared_warehouse(spark, source_dir)
    run_quality_suite(warehouse, resume=True)

    def kept(name: str) -> DataFrame:
        rows = warehouse.read("quality", name)
        if name == "check_sales_measure_consistency":
            rows = sort_rows(rows, ["sls_sales", "sls_quantity", "sls_price"])
        return rows.select(F.lit(name).alias("check_name"),
                           F.array(*[F.col(c).cast("string") for c in rows.columns]).alias("offending_row"))

    return functools.reduce(DataFrame.unionByName, map(kept, [check_name] if check_name else SUITE))


def catalogue_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of every stored table with its type, the table's rows and how many of them lack a value."""
    warehouse = prepared_warehouse(spark, source_dir, typed_tables=True)
    views = publish_views(warehouse, ["gold"])

    def columns(layer: str, name: str, df: DataFrame) -> DataFrame:
        """One pass over a table: its counts as one row, then a row for each column."""
        counts = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*[F.count(c) for c in df.columns]).alias("filled"))
        facts = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name.lower()).alias("column_name"),
                                   F.lit(f.dataType.simpleString()).alias("data_type"),
                                   (F.col("row_count") - F.col("filled")[i]).alias("null_count"))
                          for i, f in enumerate(df.schema)])
        return counts.select("row_count", F.explode(facts).alias("c")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "c.position", "c.column_name",
            "c.data_type", "row_count", "c.null_count")

    stored = [columns(layer, n, warehouse.read(layer, n)) for layer in ("bronze", "silver") for n in SOURCE_TABLES]
    shown = [columns("gold", n, spark.table(v)) for n, v in zip(GOLD_TABLES, views, strict=True)]
    return functools.reduce(DataFrame.unionByName, stored + shown)
