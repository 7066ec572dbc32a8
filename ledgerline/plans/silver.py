"""Silver layer: each raw extract cleansed into an analysis-ready table.

Every function takes the raw extract as a DataFrame and ``as_of``, the run's
single "now", which is also stamped on each row as ``dwh_create_date``.
The six loads read only their own extract and do not depend on each other.
Only the customer load shuffles (latest row per id); the others are
row-local projections that keep the scan's partitioning.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..functions import cleanse as C
from ..operators.ordering import dedup_latest, derive_validity


def load_time(as_of: datetime) -> Column:
    """The load stamp ``dwh_create_date`` as a literal without time zone."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def stamp_load_time(df: DataFrame, as_of: datetime, name: str = "dwh_create_date") -> DataFrame:
    """Add the load stamp as the last column."""
    return df.withColumn(name, load_time(as_of))


def silver_customers(crm_cust_info: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Latest row per customer id, trimmed names, decoded marital status and gender.

    Rows without an id are dropped.  The latest ``cst_create_date`` wins
    (NULL dates lose); remaining ties go to the smallest key, names and
    codes.  ``cst_key`` is kept untrimmed.
    """
    latest = dedup_latest(
        crm_cust_info, "cst_id", "cst_create_date",
        tiebreak=["cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr"])
    return latest.select(
        "cst_id", "cst_key",
        C.trim_text("cst_firstname").alias("cst_firstname"),
        C.trim_text("cst_lastname").alias("cst_lastname"),
        C.decode_values("cst_material_status", C.MARITAL_STATUS).alias("cst_material_status"),
        C.decode_values("cst_gndr", C.CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
        load_time(as_of).alias("dwh_create_date"))


def silver_products(crm_prd_info: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Product versions with validity ranges, split keys, default cost and decoded line.

    Validity is derived on the raw, unsplit key before splitting it, so two
    category codes sharing a product number keep separate histories.  The
    delivered end date is discarded.  All versions, repeated rows included,
    are kept.
    """
    ranged = derive_validity(crm_prd_info, "prd_key", "prd_start_dt", "prd_end_dt",
                             tiebreak=["prd_id"])
    cat_id, product_number = C.split_composite_key("prd_key")
    return ranged.select(
        "prd_id",
        cat_id.alias("cat_id"),
        product_number.alias("prd_key"),
        "prd_nm",
        C.fill_missing("prd_cost", 0).alias("prd_cost"),
        C.decode_values("prd_line", C.PRODUCT_LINE).alias("prd_line"),
        "prd_start_dt", "prd_end_dt",
        load_time(as_of).alias("dwh_create_date"))


def silver_sales(crm_sales_details: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Order lines with parsed dates and repaired amount and price; nothing dropped."""
    amount, price = C.repair_measures("sls_sales", "sls_quantity", "sls_price")
    return crm_sales_details.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        C.parse_int_date("sls_order_dt").alias("sls_order_dt"),
        C.parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        C.parse_int_date("sls_due_dt").alias("sls_due_dt"),
        amount.alias("sls_sales"),
        "sls_quantity",
        price.alias("sls_price"),
        load_time(as_of).alias("dwh_create_date"))


def silver_demographics(erp_cust_az12: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """ERP demographics: NAS prefix removed, future birth dates nulled, gender standardised."""
    return erp_cust_az12.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_future_dates("bdate", as_of).alias("bdate"),
        C.standardize_values("gen", C.ERP_GENDER).alias("gen"),
        load_time(as_of).alias("dwh_create_date"))


def silver_locations(erp_loc_a101: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """ERP locations: hyphens removed from ids, countries standardised (others kept raw)."""
    return erp_loc_a101.select(
        C.remove_separators("cid", "-").alias("cid"),
        C.standardize_values("cntry", C.COUNTRY, keep_unmatched=True).alias("cntry"),
        load_time(as_of).alias("dwh_create_date"))


def silver_categories(erp_px_cat_g1v2: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """ERP categories copied as delivered, the maintenance flag restricted to Yes or No."""
    return erp_px_cat_g1v2.select(
        "id", "cat", "subcat",
        C.restrict_domain("maintenance", C.MAINTENANCE).alias("maintenance"),
        load_time(as_of).alias("dwh_create_date"))


#: Silver transformation of each source table.
SILVER_BUILDERS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


def build_silver(sources, as_of: datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """All six silver tables from raw sources (anything with ``table(name)``)."""
    return {name: build(sources.table(name), as_of) for name, build in SILVER_BUILDERS.items()}


# Jobs over a directory of raw extracts: the stored silver table of that
# directory's warehouse, rebuilt first when missing or stale.

def _stored_silver(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    from .loads import prepared_layers
    return prepared_layers(spark, source_dir, upto="silver").silver(name)


def silver_customers_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed CRM customers: the latest row per id, trimmed names, decoded codes."""
    return _stored_silver(spark, source_dir, "crm_cust_info")


def silver_products_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed product versions with validity ranges, split keys, default cost and line."""
    return _stored_silver(spark, source_dir, "crm_prd_info")


def silver_sales_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed order lines: parsed dates and repaired amount and price."""
    return _stored_silver(spark, source_dir, "crm_sales_details")


def silver_demographics_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed ERP demographics: NAS prefix removed, future birth dates nulled."""
    return _stored_silver(spark, source_dir, "erp_cust_az12")


def silver_locations_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed ERP locations: hyphen-free ids and standardised countries."""
    return _stored_silver(spark, source_dir, "erp_loc_a101")


def silver_categories_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP categories with the maintenance flag restricted to Yes or No."""
    return _stored_silver(spark, source_dir, "erp_px_cat_g1v2")


# Reference SQL (DuckDB dialect) over the raw tables, as_of 2026-01-01.  Tests
# compare each job with it.

SILVER_CUSTOMERS_SQL = """
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_material_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
            ELSE 'n/a' END AS cst_material_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
            ELSE 'n/a' END AS cst_gndr,
       cst_create_date,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
               cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
               cst_material_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL) t
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = """
SELECT prd_id,
       replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       substr(prd_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(prd_start_dt) OVER (
           PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST)
            AS DATE) - 1 AS prd_end_dt,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM crm_prd_info
"""


def _int_date_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} = 0 OR length(CAST({c} AS VARCHAR)) <> 8 THEN NULL "
            f"ELSE CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_int_date_sql('sls_order_dt')} AS sls_order_dt,
       {_int_date_sql('sls_ship_dt')} AS sls_ship_dt,
       {_int_date_sql('sls_due_dt')} AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR sls_sales <> sls_quantity * abs(sls_price)
                 THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN sls_sales // nullif(sls_quantity, 0) ELSE sls_price END AS INTEGER) AS sls_price,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM crm_sales_details
"""


def _clean_sql(c: str) -> str:
    return f"trim(replace(replace({c}, chr(13), ''), chr(10), ''), ' ')"


SILVER_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN starts_with(upper(cid), 'NAS') THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > DATE '2026-01-01' THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper({_clean_sql('gen')}) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper({_clean_sql('gen')}) IN ('M', 'MALE') THEN 'Male'
            ELSE 'n/a' END AS gen,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM erp_cust_az12
"""

COUNTRY_SQL = f"""CASE
            WHEN upper({_clean_sql('cntry')}) IN ('DE', 'GERMANY') THEN 'Germany'
            WHEN upper({_clean_sql('cntry')}) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
            WHEN upper({_clean_sql('cntry')}) = 'AUSTRALIA' THEN 'Australia'
            WHEN upper({_clean_sql('cntry')}) = 'CANADA' THEN 'Canada'
            WHEN upper({_clean_sql('cntry')}) = 'FRANCE' THEN 'France'
            WHEN upper({_clean_sql('cntry')}) = 'UNITED KINGDOM' THEN 'United Kingdom'
            WHEN cntry IS NULL OR {_clean_sql('cntry')} = '' THEN 'n/a'
            ELSE cntry END"""

SILVER_LOCATIONS_SQL = f"""
SELECT replace(cid, '-', '') AS cid,
       {COUNTRY_SQL} AS cntry,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM erp_loc_a101
"""

MAINTENANCE_SQL = f"""CASE
            WHEN upper({_clean_sql('maintenance')}) = 'YES' THEN 'Yes'
            WHEN upper({_clean_sql('maintenance')}) = 'NO' THEN 'No' END"""

SILVER_CATEGORIES_SQL = f"""
SELECT id, cat, subcat, {MAINTENANCE_SQL} AS maintenance,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM erp_px_cat_g1v2
"""

#: The silver tables as DuckDB common table expressions, for composed checks.
SILVER_CTES = f"""
silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_products AS ({SILVER_PRODUCTS_SQL}),
silver_sales AS ({SILVER_SALES_SQL}),
silver_demographics AS ({SILVER_DEMOGRAPHICS_SQL}),
silver_locations AS ({SILVER_LOCATIONS_SQL}),
silver_categories AS ({SILVER_CATEGORIES_SQL})
"""
