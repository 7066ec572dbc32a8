"""Structured Streaming versions of the sales and customer loads.

Extract files are picked up as they arrive; each micro-batch is cleansed
with the same expressions as the batch silver load and written through
:class:`~ledgerline.sources.store.Warehouse`, so every table update is an
atomic commit that also records the batch.  A restart that replays a batch
neither loses nor duplicates rows.  No stream keeps rows in a state store:
the target table is the state.  All files that wait are one batch, so a run
writes its table once.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..operators.ordering import dedup_latest
from ..plans.silver import silver_customers, silver_sales
from ..schemas import RAW
from ..sources.store import Warehouse

#: Data folders that a table fed by appended batches may have.
PARTS_KEPT = 100
CUSTOMER_TIEBREAK = ["cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr"]


def run_extract_stream(warehouse: Warehouse, landing_dir: str, extract: str, table: str,
                       sink: Callable[[DataFrame, int, str], object], files_per_batch: int | None = None,
                       available_now: bool = True):
    """Feed the rows of an extract to ``sink(batch, batch_id, stream)``, from where the last run stopped.

    The extract is every Parquet file or folder named ``<extract>*.parquet``
    in ``landing_dir``.  Files may be added at any time.  When an earlier
    file was replaced or removed, the whole extract is streamed afresh under
    another ``stream`` name and the target table starts anew.  With
    ``available_now`` the call returns once all present rows are consumed,
    else the query keeps running.
    """
    source = f"{landing_dir.rstrip('/')}/{extract}*.parquet"
    progress = warehouse.stream_folder(table, source)
    reader = warehouse.spark.readStream.schema(RAW[extract])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = progress.rpartition("/")[2]
    writer = (reader.parquet(source).writeStream.option("checkpointLocation", progress)
              .foreachBatch(lambda batch, batch_id: sink(batch, batch_id, stream)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_silver_sales(warehouse: Warehouse, landing_dir: str, as_of: datetime = DEFAULT_AS_OF,
                        table: str = "crm_sales_details_stream", **options):
    """Append cleansed order lines to a silver table as they arrive, exactly once per batch.

    Each batch adds a data folder; once there are more than PARTS_KEPT, they are folded into one.
    """
    def sink(batch: DataFrame, batch_id: int, stream: str) -> None:
        warehouse.append_batch("silver", table, silver_sales(batch, as_of), batch_id, stream)
        if len(warehouse.current("silver", table).parts) > PARTS_KEPT:
            warehouse.compact("silver", table)

    return run_extract_stream(warehouse, landing_dir, "crm_sales_details", table, sink, **options)


def stream_daily_sales(warehouse: Warehouse, landing_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       table: str = "daily_sales", **options):
    """Keep per-day line counts and revenue current as order lines arrive.

    Each batch is reduced to one row per order date and added to the stored
    totals of those dates.  Late lines count in their own day, however old.
    """
    def totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_date").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))

    def sink(batch: DataFrame, batch_id: int, stream: str) -> None:
        lines = silver_sales(batch, as_of).where("sls_order_dt is not null").select(
            F.col("sls_order_dt").alias("order_date"), F.lit(1).cast("long").alias("lines"),
            F.coalesce("sls_sales", F.lit(0)).cast("long").alias("revenue"))
        warehouse.merge_batch("gold", table, totals(lines), totals, batch_id, stream)

    return run_extract_stream(warehouse, landing_dir, "crm_sales_details", table, sink, **options)


def stream_latest_customers(warehouse: Warehouse, landing_dir: str,
                            table: str = "crm_cust_info_latest", **options):
    """Keep the winning raw row of each customer id as customer rows arrive, one stored row per id.

    A row wins under the silver rule (latest create date, NULL dates last,
    then the smallest key, names and codes).  The rule is a total order, so
    arrival order and batch boundaries do not change the result.
    """
    def winners(rows: DataFrame) -> DataFrame:
        return dedup_latest(rows, "cst_id", "cst_create_date", CUSTOMER_TIEBREAK)

    def sink(batch: DataFrame, batch_id: int, stream: str) -> None:
        warehouse.merge_batch("silver", table, winners(batch), winners, batch_id, stream)

    return run_extract_stream(warehouse, landing_dir, "crm_cust_info", table, sink, **options)


def latest_customers(warehouse: Warehouse, as_of: datetime = DEFAULT_AS_OF,
                     table: str = "crm_cust_info_latest") -> DataFrame:
    """The streamed customer table in its cleansed silver form."""
    return silver_customers(warehouse.read("silver", table), as_of)
