"""Gold layer: the star schema of two dimensions and one sales fact.

Dimensions are numbered with gap-free surrogate keys in a documented total
order (see :func:`ledgerline.operators.ordering.assign_surrogate_key`), once
per build; the fact resolves its natural keys against those numbered
dimensions.  Text keys compare ignoring case and trailing spaces.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..functions import cleanse as C
from ..operators.ordering import assign_surrogate_key
from ..operators.relational import enrich, filter_rows, project_rename, resolve_dimension_keys
from ..sources.raw import raw_sources
from .silver import SILVER_CTES, build_silver

#: Order in which customer surrogate keys are assigned (NULL first).
CUSTOMER_KEY_ORDER = ["customer_id", "country", "birthdate", "gender"]
#: Order in which product surrogate keys are assigned (NULL first).
PRODUCT_KEY_ORDER = ["start_date", "product_number", "product_id", "sub_category"]


def customers_enriched(customers: DataFrame, demographics: DataFrame,
                       locations: DataFrame) -> DataFrame:
    """CRM customers paired with every matching ERP demographic and location row.

    A customer with k demographic and m location matches yields
    max(1, k) * max(1, m) rows.  ERP keys may repeat heavily, so the joins
    use the form of :func:`enrich` that can split such a key across tasks.
    """
    key = C.match_key("cst_key")
    with_demo = enrich(customers, demographics, key, C.match_key("cid"),
                       ["bdate", "gen"], repeated_keys=True)
    return enrich(with_demo, locations, key, C.match_key("cid"), ["cntry"],
                  repeated_keys=customers)


def dim_customers_rows(customers: DataFrame, demographics: DataFrame,
                       locations: DataFrame) -> DataFrame:
    """Customer dimension rows before numbering.

    Gender is the CRM value unless it is unknown, then the ERP value, then
    ``n/a``.  ``country`` is NULL without a location row.
    """
    joined = customers_enriched(customers, demographics, locations)
    return project_rename(joined, {
        "customer_id": "cst_id",
        "customer_number": "cst_key",
        "first_name": "cst_firstname",
        "last_name": "cst_lastname",
        "country": "cntry",
        "marital_status": "cst_material_status",
        "gender": C.prefer_source("cst_gndr", "gen"),
        "birthdate": "bdate",
        "create_date": "cst_create_date",
    })


def dim_customers(customers: DataFrame, demographics: DataFrame,
                  locations: DataFrame) -> DataFrame:
    """Customer dimension with ``customer_key`` 1..N in :data:`CUSTOMER_KEY_ORDER`."""
    rows = dim_customers_rows(customers, demographics, locations)
    return assign_surrogate_key(rows, CUSTOMER_KEY_ORDER, "customer_key")


def dim_products_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (open validity) with their ERP category, before numbering."""
    current = filter_rows(products, F.col("prd_end_dt").isNull())
    joined = enrich(current, categories, C.match_key("cat_id"), C.match_key("id"),
                    ["cat", "subcat", "maintenance"])
    return project_rename(joined, {
        "product_id": "prd_id",
        "product_number": "prd_key",
        "product_name": "prd_nm",
        "category_id": "cat_id",
        "category": "cat",
        "sub_category": "subcat",
        "maintenance": "maintenance",
        "product_cost": "prd_cost",
        "product_line": "prd_line",
        "start_date": "prd_start_dt",
    })


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension with ``product_key`` 1..N in :data:`PRODUCT_KEY_ORDER`."""
    return assign_surrogate_key(dim_products_rows(products, categories),
                                PRODUCT_KEY_ORDER, "product_key")


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines with the surrogate keys of the current dimension rows.

    A sale links to the current product version whatever its order date.
    Unmatched keys stay NULL; several matches repeat the sale.  The customer
    dimension grows with the sales, so it is never sent whole to every task;
    each task hashes its share of it and streams the sales, unsorted.
    """
    with_product = resolve_dimension_keys(sales, products, C.match_key("sls_prd_key"),
                                          C.match_key("product_number"), "product_key")
    with_customer = resolve_dimension_keys(with_product, customers.hint("shuffle_hash"), F.col("sls_cust_id"),
                                           F.col("customer_id"), "customer_key")
    return project_rename(with_customer, {
        "order_number": "sls_ord_num",
        "product_key": "product_key",
        "customer_key": "customer_key",
        "order_date": "sls_order_dt",
        "shipping_date": "sls_ship_dt",
        "due_date": "sls_due_dt",
        "sales_amount": "sls_sales",
        "sales_quantity": "sls_quantity",
        "sales_price": "sls_price",
    })


def build_gold(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three gold tables from the six silver tables; the fact uses these dimensions."""
    customers = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"],
                              silver["erp_loc_a101"])
    products = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    fact = fact_sales(silver["crm_sales_details"], products, customers)
    return {"dim_customers": customers, "dim_products": products, "fact_sales": fact}


def gold_from_sources(spark: SparkSession, source_dir: str,
                      as_of: datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Silver and gold tables computed from the raw extracts under ``source_dir``."""
    silver = build_silver(raw_sources(spark, source_dir), as_of)
    return {**{f"silver.{k}": v for k, v in silver.items()}, **build_gold(silver)}


# Jobs over a directory of raw extracts: the published gold table of that
# directory's warehouse, with missing or stale layers built first.

def dim_customers_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with gap-free surrogate keys, enriched from both ERP tables."""
    from .loads import prepared_dimension
    return prepared_dimension(spark, source_dir, "dim_customers")


def dim_products_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: current versions with their category and surrogate keys."""
    from .loads import prepared_dimension
    return prepared_dimension(spark, source_dir, "dim_products")


def fact_sales_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact: order lines with the product and customer surrogate keys."""
    from .loads import prepared_layers
    return prepared_layers(spark, source_dir).gold("fact_sales")


# Reference SQL (DuckDB dialect) over the raw tables, as_of 2026-01-01.

DIM_CUSTOMERS_ROWS_SQL = """
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number,
       c.cst_firstname AS first_name, c.cst_lastname AS last_name,
       l.cntry AS country, c.cst_material_status AS marital_status,
       coalesce(nullif(c.cst_gndr, 'n/a'), a.gen, 'n/a') AS gender,
       a.bdate AS birthdate, c.cst_create_date AS create_date
FROM silver_customers c
LEFT JOIN silver_demographics a ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(a.cid, ' '))
LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
"""

DIM_PRODUCTS_ROWS_SQL = """
SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
       p.cat_id AS category_id, g.cat AS category, g.subcat AS sub_category,
       g.maintenance, p.prd_cost AS product_cost, p.prd_line AS product_line,
       p.prd_start_dt AS start_date
FROM silver_products p
LEFT JOIN silver_categories g ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(g.id, ' '))
WHERE p.prd_end_dt IS NULL
"""

#: Gold tables as DuckDB common table expressions (use after SILVER_CTES).
GOLD_CTES = f"""
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, country NULLS FIRST,
             birthdate NULLS FIRST, gender NULLS FIRST, customer_number NULLS FIRST,
             first_name NULLS FIRST, last_name NULLS FIRST, marital_status NULLS FIRST,
             create_date NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM ({DIM_CUSTOMERS_ROWS_SQL}) r),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
             product_id NULLS FIRST, sub_category NULLS FIRST, product_name NULLS FIRST,
             category_id NULLS FIRST, category NULLS FIRST, maintenance NULLS FIRST,
             product_cost NULLS FIRST, product_line NULLS FIRST) AS BIGINT) AS product_key, *
  FROM ({DIM_PRODUCTS_ROWS_SQL}) r),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
         s.sls_sales AS sales_amount, s.sls_quantity AS sales_quantity, s.sls_price AS sales_price
  FROM silver_sales s
  LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id)
"""

#: Prefix that makes silver and gold tables visible to a DuckDB query.
WAREHOUSE_WITH = f"WITH {SILVER_CTES}, {GOLD_CTES}"

DIM_CUSTOMERS_SQL = f"{WAREHOUSE_WITH} SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"{WAREHOUSE_WITH} SELECT * FROM dim_products"
FACT_SALES_SQL = f"{WAREHOUSE_WITH} SELECT * FROM fact_sales"
