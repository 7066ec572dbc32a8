"""Streaming jobs over a directory of raw extracts, run until all present rows are consumed.

Each job streams the extract files of its directory into the session's
warehouse for that directory and returns the resulting table.  Running a
job again resumes from its saved progress, so rows already consumed are
neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..streaming import jobs as S
from .loads import define_warehouse_layers, warehouse_for
from .silver import SILVER_CUSTOMERS_SQL, SILVER_SALES_SQL


def stream_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed order lines appended by a stream over the sales extract."""
    warehouse = warehouse_for(spark, source_dir)
    define_warehouse_layers(warehouse)
    S.stream_silver_sales(warehouse, source_dir)
    return warehouse.read("silver", "crm_sales_details_stream")


def stream_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily line counts and revenue maintained by a stream over the sales extract."""
    warehouse = warehouse_for(spark, source_dir)
    define_warehouse_layers(warehouse)
    S.stream_daily_sales(warehouse, source_dir)
    return warehouse.read("gold", "daily_sales")


def stream_latest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of each customer maintained by a stream over the customer extract."""
    warehouse = warehouse_for(spark, source_dir)
    define_warehouse_layers(warehouse)
    S.stream_latest_customers(warehouse, source_dir)
    return S.latest_customers(warehouse)


# Reference SQL (DuckDB dialect) over the raw tables: the state each stream
# reaches once it has consumed the whole extract.

STREAM_SILVER_SALES_SQL = SILVER_SALES_SQL
STREAM_LATEST_CUSTOMERS_SQL = SILVER_CUSTOMERS_SQL
STREAM_DAILY_SALES_SQL = f"""
WITH silver_sales AS ({SILVER_SALES_SQL})
SELECT sls_order_dt AS order_date, count(*) AS lines,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
"""
