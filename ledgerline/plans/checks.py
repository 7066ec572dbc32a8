"""Named data-quality checks, profiles and previews over the warehouse layers.

Violation checks return offending rows (empty means pass).  Some checks
legitimately return rows on silver because a repair is partial by design
(measure consistency, very old birth dates); they are warnings.  Each job is
a function of :class:`~ledgerline.plans.layers.Layers`, wrapped so that it
also runs directly on a directory of raw extracts.
"""

from __future__ import annotations

import functools
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cleanse as C
from ..operators import quality as Q
from ..operators.relational import enrich, group_count, unmatched_keys
from ..schemas import SOURCE_TABLES
from .gold import DIM_CUSTOMERS_ROWS_SQL, DIM_PRODUCTS_ROWS_SQL, WAREHOUSE_WITH
from .silver import COUNTRY_SQL, MAINTENANCE_SQL
from .layers import Layers, on_sources

#: Birth dates before this day are implausibly old.
OLDEST_BIRTHDATE = date(1925, 1, 1)
#: Plausible range of yyyymmdd integer dates.
INT_DATE_BOUNDS = (19000101, 20500101)
#: Code columns of the delivered extracts, profiled value by value.
CODE_COLUMNS = {
    "crm_cust_info": ["cst_material_status", "cst_gndr"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}


def _stacked(parts: list[DataFrame]) -> DataFrame:
    """All rows of the parts; a column that a part lacks is NULL."""
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


@on_sources(needs="raw")
def check_customer_id_duplicates(layers: Layers) -> DataFrame:
    """Customer ids of the raw extract that repeat or are NULL, with row counts."""
    return Q.check_primary_key(layers.bronze("crm_cust_info"), "cst_id")


@on_sources(needs="raw")
def check_product_id_duplicates(layers: Layers) -> DataFrame:
    """Product version ids that repeat or are NULL, with row counts."""
    return Q.check_primary_key(layers.bronze("crm_prd_info"), "prd_id")


@on_sources(needs="silver")
def check_customer_text_whitespace(layers: Layers) -> DataFrame:
    """Silver customers whose key or names still have leading or trailing spaces."""
    cols = ["cst_key", "cst_firstname", "cst_lastname"]
    return Q.check_whitespace(layers.silver("crm_cust_info"), cols).select("cst_id", *cols)


@on_sources(needs="silver")
def check_product_name_whitespace(layers: Layers) -> DataFrame:
    """Silver product versions whose (untrimmed) name has leading or trailing spaces."""
    return Q.check_whitespace(layers.silver("crm_prd_info"), ["prd_nm"]).select("prd_id", "prd_nm")


@on_sources(needs="raw")
def check_category_whitespace(layers: Layers) -> DataFrame:
    """Delivered category rows with padded category, subcategory or maintenance text."""
    return Q.check_whitespace(layers.bronze("erp_px_cat_g1v2"), ["cat", "subcat", "maintenance"])


@on_sources(needs="silver")
def check_product_cost(layers: Layers) -> DataFrame:
    """Silver product versions with a negative or missing cost."""
    return Q.check_non_negative(layers.silver("crm_prd_info"), "prd_cost").select("prd_id", "prd_cost")


@on_sources(needs="raw")
def check_due_date_integers(layers: Layers) -> DataFrame:
    """Raw due dates that are not plausible yyyymmdd integers."""
    lo, hi = INT_DATE_BOUNDS
    return Q.check_int_dates(layers.bronze("crm_sales_details"), "sls_due_dt", lo, hi)


#: The raw integer date columns of the sales extract.
SALES_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


@on_sources(needs="raw")
def check_sales_date_integers(layers: Layers) -> DataFrame:
    """Every raw order, ship and due date that is not a plausible yyyymmdd integer.

    One row per offending (order line, column), repeated lines included:
    the order number, the column name and the value (0 shown as NULL).  One
    pass over the extract: each line is unpivoted into its three dates.
    """
    lo, hi = INT_DATE_BOUNDS
    sales = layers.bronze("crm_sales_details")
    dates = F.explode(F.array(*[F.struct(F.lit(c).alias("date_column"), F.col(c).alias("value"))
                                for c in SALES_DATE_COLUMNS]))
    unpivoted = sales.select("sls_ord_num", dates.alias("_d")).select(
        "sls_ord_num", "_d.date_column", "_d.value")
    return Q.check_int_dates(unpivoted, "value", lo, hi, keep=["sls_ord_num", "date_column"])


@on_sources(needs="silver")
def check_sales_date_order(layers: Layers) -> DataFrame:
    """Silver order lines ordered after they were shipped or due."""
    rows = Q.check_date_order(layers.silver("crm_sales_details"), "sls_order_dt",
                              ["sls_ship_dt", "sls_due_dt"])
    return rows.select("sls_ord_num", "sls_prd_key", "sls_cust_id",
                       "sls_order_dt", "sls_ship_dt", "sls_due_dt")


@on_sources(needs="raw")
def check_birthdate_range(layers: Layers) -> DataFrame:
    """Distinct delivered birth dates that are implausibly old or in the future."""
    return Q.check_date_range(layers.bronze("erp_cust_az12"), "bdate", OLDEST_BIRTHDATE,
                              layers.as_of)


@on_sources(needs="silver")
def check_single_open_version(layers: Layers) -> DataFrame:
    """Product numbers with more than one current version after validity is derived."""
    current = (layers.silver("crm_prd_info")
               .filter(F.col("prd_end_dt").isNull() & F.col("prd_key").isNotNull()))
    return group_count(current, [F.col("prd_key").alias("product_number")], "open_versions",
                       having=F.col("open_versions") > 1)


@on_sources(needs="silver")
def check_customer_fanout(layers: Layers) -> DataFrame:
    """Customer ids occurring in more than one customer dimension row."""
    found = [(C.match_key("cst_key"), layers.silver(name), C.match_key("cid")) for name in ("erp_cust_az12", "erp_loc_a101")]
    return Q.check_join_fanout(layers.silver("crm_cust_info"), "cst_id", found).withColumnRenamed("cst_id", "customer_id")


@on_sources(needs="silver")
def check_product_fanout(layers: Layers) -> DataFrame:
    """Product numbers occurring in more than one product dimension row."""
    current = layers.silver("crm_prd_info").where("prd_end_dt is null")
    categories = [(C.match_key("cat_id"), layers.silver("erp_px_cat_g1v2"), C.match_key("id"))]
    return Q.check_join_fanout(current, "prd_key", categories).withColumnRenamed("prd_key", "product_number")


@on_sources(needs="gold")
def check_fact_orphans(layers: Layers) -> DataFrame:
    """Fact rows whose product or customer key is missing or unknown to its dimension."""
    return Q.check_fact_orphans(layers.gold("fact_sales"), [
        ("product_key", layers.gold("dim_products"), "missing_product"),
        ("customer_key", layers.gold("dim_customers"), "missing_customer"),
    ])


@on_sources(needs="raw")
def profile_code_domains(layers: Layers) -> DataFrame:
    """Row count of every distinct raw value of each code column of the extracts."""
    profiles = [Q.profile_values(layers.bronze(t), t, cols) for t, cols in CODE_COLUMNS.items()]
    result = profiles[0]
    for p in profiles[1:]:
        result = result.unionByName(p)
    return result


@on_sources(needs="silver")
def check_product_date_order(layers: Layers) -> DataFrame:
    """Silver product versions whose derived end lies before their start."""
    p = layers.silver("crm_prd_info")
    return (p.filter(F.col("prd_end_dt") < F.col("prd_start_dt"))
            .select("prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_end_dt"))


@on_sources(needs="silver")
def reconcile_layer_counts(layers: Layers) -> DataFrame:
    """Row counts of each source table in bronze and in silver, and the difference."""
    columns = ["bronze_rows", "silver_rows"]
    counts = [df.agg(F.count(F.lit(1)).alias(c)).withColumn("table_name", F.lit(name))
              for name in SOURCE_TABLES for c, df in zip(columns, (layers.bronze(name), layers.silver(name)), strict=True)]
    totals = _stacked(counts).groupBy("table_name").agg(*[F.sum(c).alias(c) for c in columns])
    return totals.withColumn("dropped", F.col("bronze_rows") - F.col("silver_rows"))


@on_sources(needs="silver")
def sales_quality_scorecard(layers: Layers) -> DataFrame:
    """One row counting silver order lines that fail each row-level sales rule.

    Lines with unknown keys are counted per key before the keys are looked
    up; the three one-row results are then added up.
    """
    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    def unknown(keys: DataFrame, name: str) -> DataFrame:
        return keys.agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias(name))

    rules = layers.silver("crm_sales_details").agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_if(F.col("sls_order_dt").isNull()).alias("null_order_date"),
        count_if(F.col("sls_ship_dt").isNull()).alias("null_ship_date"),
        count_if(F.col("sls_due_dt").isNull()).alias("null_due_date"),
        count_if(Q._any([F.col("sls_order_dt") > F.col("sls_ship_dt"),
                         F.col("sls_order_dt") > F.col("sls_due_dt")])).alias("bad_date_order"),
        count_if(Q.measure_fault("sls_sales", "sls_quantity", "sls_price")).alias("bad_measures"))
    counts = _stacked([rules, unknown(sales_unknown_products.over(layers), "unknown_product"),
                       unknown(sales_unknown_customers.over(layers), "unknown_customer")])
    return counts.agg(*[F.sum(c).alias(c) for c in counts.columns])


@on_sources(needs="silver")
def sales_unknown_products(layers: Layers) -> DataFrame:
    """Product keys of order lines that match no silver product number, with row counts.

    Lines are counted per key first, so the anti join sees one row per key.
    """
    counted = group_count(layers.silver("crm_sales_details").filter(F.col("sls_prd_key").isNotNull()),
                          ["sls_prd_key"])
    unknown = unmatched_keys(counted, C.match_key("sls_prd_key"),
                             layers.silver("crm_prd_info"), C.match_key("prd_key"))
    return unknown.select("sls_prd_key", "row_count")


@on_sources(needs="silver")
def sales_unknown_customers(layers: Layers) -> DataFrame:
    """Customer ids of order lines that match no silver customer, with row counts."""
    counted = group_count(layers.bronze("crm_sales_details").filter(F.col("sls_cust_id").isNotNull()),
                          ["sls_cust_id"])
    unknown = unmatched_keys(counted, F.col("sls_cust_id"),
                             layers.silver("crm_cust_info"), F.col("cst_id"))
    return unknown.select("sls_cust_id", "row_count")


@on_sources(needs="silver")
def check_sales_measure_consistency(layers: Layers) -> DataFrame:
    """Distinct silver (amount, quantity, price) combinations that are missing or inconsistent."""
    return Q.check_measure_consistency(layers.silver("crm_sales_details"),
                                       "sls_sales", "sls_quantity", "sls_price")


@on_sources(needs="raw")
def preview_measure_repair(layers: Layers) -> DataFrame:
    """Each distinct faulty raw measure triple with the amount and price the repair gives."""
    return Q.preview_measure_repair(layers.bronze("crm_sales_details"),
                                    "sls_sales", "sls_quantity", "sls_price")


@on_sources(needs="silver")
def unmatched_demographic_keys(layers: Layers) -> DataFrame:
    """Delivered demographic rows whose customer number (NAS removed) matches no customer."""
    demo = layers.bronze("erp_cust_az12").withColumn("cid_clean", C.strip_prefix("cid", "NAS"))
    orphans = unmatched_keys(demo, C.match_key("cid_clean"), layers.silver("crm_cust_info"),
                             C.match_key("cst_key"))
    return orphans.select("cid", "cid_clean", "bdate", "gen")


@on_sources(needs="silver")
def unmatched_location_keys(layers: Layers) -> DataFrame:
    """Delivered location rows whose customer number (hyphens removed) matches no customer."""
    loc = layers.bronze("erp_loc_a101").withColumn("cid_clean", C.remove_separators("cid", "-"))
    orphans = unmatched_keys(loc, C.match_key("cid_clean"), layers.silver("crm_cust_info"),
                             C.match_key("cst_key"))
    return orphans.select("cid_clean", "cntry")


@on_sources(needs="raw")
def check_country_hidden_characters(layers: Layers) -> DataFrame:
    """Distinct delivered countries carrying line breaks or padding, with both lengths."""
    return Q.check_hidden_characters(layers.bronze("erp_loc_a101"), "cntry")


@on_sources(needs="raw")
def check_maintenance_hidden_characters(layers: Layers) -> DataFrame:
    """Distinct delivered maintenance flags carrying line breaks or padding, with both lengths."""
    return Q.check_hidden_characters(layers.bronze("erp_px_cat_g1v2"), "maintenance")


@on_sources(needs="raw")
def profile_gender_lengths(layers: Layers) -> DataFrame:
    """Distinct delivered ERP gender values with their length and trimmed length."""
    return Q.profile_lengths(layers.bronze("erp_cust_az12"), "gen")


def standard_country(c):
    """The silver country rule, as used by the location load."""
    return C.standardize_values(c, C.COUNTRY, keep_unmatched=True)


def restricted_maintenance(c):
    """The silver maintenance rule, as used by the category load."""
    return C.restrict_domain(c, C.MAINTENANCE)


@on_sources(needs="raw")
def preview_country_mapping(layers: Layers) -> DataFrame:
    """Each distinct delivered country next to its standardised form."""
    return Q.preview_mapping(layers.bronze("erp_loc_a101"), "cntry", standard_country,
                             "old_cntry", "cleaned_cntry")


@on_sources(needs="raw")
def preview_maintenance_mapping(layers: Layers) -> DataFrame:
    """Each distinct delivered maintenance flag next to its restricted Yes/No value."""
    return Q.preview_mapping(layers.bronze("erp_px_cat_g1v2"), "maintenance",
                             restricted_maintenance, "old_maintenance", "maintenance")


@on_sources(needs="silver")
def reconcile_gender_sources(layers: Layers) -> DataFrame:
    """Distinct CRM gender, ERP gender and chosen gender combinations of customers."""
    joined = enrich(layers.silver("crm_cust_info"), layers.silver("erp_cust_az12"),
                    C.match_key("cst_key"), C.match_key("cid"), ["gen"], repeated_keys=True)
    return Q.reconcile_sources(joined, "cst_gndr", "gen", "new_gen")


@on_sources(needs="silver")
def profile_customer_code_pairs(layers: Layers) -> DataFrame:
    """Distinct marital status and gender pairs of silver customers, with counts."""
    return group_count(layers.silver("crm_cust_info"), ["cst_material_status", "cst_gndr"],
                       "customers")


@on_sources(needs="silver")
def check_erp_key_duplicates(layers: Layers) -> DataFrame:
    """Normalised ERP customer numbers delivered more than once, per ERP table."""
    parts = []
    for name in ["erp_cust_az12", "erp_loc_a101"]:
        keyed = layers.silver(name).select(F.lit(name).alias("source"),
                                           C.match_key("cid").alias("cid"))
        parts.append(group_count(keyed, ["source", "cid"], having=F.col("row_count") > 1))
    return parts[0].unionByName(parts[1])


#: Checks whose offending rows the quality suite counts, in suite order.
SUITE = {
    "check_customer_id_duplicates": check_customer_id_duplicates,
    "check_product_id_duplicates": check_product_id_duplicates,
    "check_customer_text_whitespace": check_customer_text_whitespace,
    "check_product_name_whitespace": check_product_name_whitespace,
    "check_category_whitespace": check_category_whitespace,
    "check_product_cost": check_product_cost,
    "check_due_date_integers": check_due_date_integers,
    "check_sales_date_order": check_sales_date_order,
    "check_birthdate_range": check_birthdate_range,
    "check_sales_measure_consistency": check_sales_measure_consistency,
    "unmatched_demographic_keys": unmatched_demographic_keys,
    "unmatched_location_keys": unmatched_location_keys,
    "check_country_hidden_characters": check_country_hidden_characters,
    "check_maintenance_hidden_characters": check_maintenance_hidden_characters,
    "check_customer_fanout": check_customer_fanout,
    "check_product_fanout": check_product_fanout,
    "check_fact_orphans": check_fact_orphans,
    "check_product_date_order": check_product_date_order,
    "check_single_open_version": check_single_open_version,
    "sales_unknown_products": sales_unknown_products,
    "sales_unknown_customers": sales_unknown_customers,
}


# Reference SQL (DuckDB dialect) over the raw tables, as_of 2026-01-01.  Tests
# compare each check with it.

def _sql(select: str) -> str:
    return f"{WAREHOUSE_WITH} {select}"


def _trim_differs(c: str) -> str:
    return f"coalesce({c} <> trim({c}, ' '), false)"


def _clean(c: str) -> str:
    return f"trim(replace(replace({c}, chr(13), ''), chr(10), ''), ' ')"


CHECK_CUSTOMER_ID_DUPLICATES_SQL = _sql("""
SELECT cst_id, count(*) AS row_count FROM crm_cust_info GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL""")

CHECK_PRODUCT_ID_DUPLICATES_SQL = _sql("""
SELECT prd_id, count(*) AS row_count FROM crm_prd_info GROUP BY prd_id
HAVING count(*) > 1 OR prd_id IS NULL""")

CHECK_CUSTOMER_TEXT_WHITESPACE_SQL = _sql(f"""
SELECT cst_id, cst_key, cst_firstname, cst_lastname FROM silver_customers
WHERE {_trim_differs('cst_key')} OR {_trim_differs('cst_firstname')}
   OR {_trim_differs('cst_lastname')}""")

CHECK_PRODUCT_NAME_WHITESPACE_SQL = _sql(f"""
SELECT prd_id, prd_nm FROM silver_products WHERE {_trim_differs('prd_nm')}""")

CHECK_CATEGORY_WHITESPACE_SQL = _sql(f"""
SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
WHERE {_trim_differs('cat')} OR {_trim_differs('subcat')} OR {_trim_differs('maintenance')}""")

CHECK_PRODUCT_COST_SQL = _sql("""
SELECT prd_id, prd_cost FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL""")

CHECK_DUE_DATE_INTEGERS_SQL = _sql("""
SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8
   OR sls_due_dt > 20500101 OR sls_due_dt < 19000101""")

CHECK_SALES_DATE_INTEGERS_SQL = _sql(" UNION ALL ".join(
    f"""SELECT sls_ord_num, '{c}' AS date_column, nullif({c}, 0) AS value FROM crm_sales_details
WHERE {c} <= 0 OR length(CAST({c} AS VARCHAR)) <> 8 OR {c} > 20500101 OR {c} < 19000101"""
    for c in SALES_DATE_COLUMNS))

CHECK_SALES_DATE_ORDER_SQL = _sql("""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt
FROM silver_sales
WHERE coalesce(sls_order_dt > sls_ship_dt, false) OR coalesce(sls_order_dt > sls_due_dt, false)""")

CHECK_BIRTHDATE_RANGE_SQL = _sql("""
SELECT DISTINCT bdate FROM erp_cust_az12
WHERE bdate < DATE '1925-01-01' OR bdate > DATE '2026-01-01'""")

CHECK_SINGLE_OPEN_VERSION_SQL = _sql("""
SELECT prd_key AS product_number, count(*) AS open_versions FROM silver_products
WHERE prd_end_dt IS NULL AND prd_key IS NOT NULL GROUP BY prd_key HAVING count(*) > 1""")

CHECK_CUSTOMER_FANOUT_SQL = _sql(f"""
SELECT customer_id, count(*) AS row_count FROM ({DIM_CUSTOMERS_ROWS_SQL}) r
GROUP BY customer_id HAVING count(*) > 1""")

CHECK_PRODUCT_FANOUT_SQL = _sql(f"""
SELECT product_number, count(*) AS row_count FROM ({DIM_PRODUCTS_ROWS_SQL}) r
GROUP BY product_number HAVING count(*) > 1""")

CHECK_FACT_ORPHANS_SQL = _sql("""
SELECT f.*,
       f.product_key IS NULL OR f.product_key NOT IN (SELECT product_key FROM dim_products)
         AS missing_product,
       f.customer_key IS NULL OR f.customer_key NOT IN (SELECT customer_key FROM dim_customers)
         AS missing_customer
FROM fact_sales f
WHERE f.product_key IS NULL OR f.product_key NOT IN (SELECT product_key FROM dim_products)
   OR f.customer_key IS NULL OR f.customer_key NOT IN (SELECT customer_key FROM dim_customers)""")

PROFILE_CODE_DOMAINS_SQL = _sql(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"count(*) AS row_count FROM {t} GROUP BY {c}"
    for t, cols in CODE_COLUMNS.items() for c in cols))

CHECK_PRODUCT_DATE_ORDER_SQL = _sql("""
SELECT prd_id, cat_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products
WHERE prd_end_dt < prd_start_dt""")

RECONCILE_LAYER_COUNTS_SQL = _sql(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS bronze_rows, "
    f"(SELECT count(*) FROM {s}) AS silver_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM {s}) AS dropped"
    for t, s in [("crm_cust_info", "silver_customers"), ("crm_prd_info", "silver_products"),
                 ("crm_sales_details", "silver_sales"), ("erp_cust_az12", "silver_demographics"),
                 ("erp_loc_a101", "silver_locations"), ("erp_px_cat_g1v2", "silver_categories")]))

_MEASURE_FAULT_SQL = """(sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <> sls_quantity * sls_price OR sls_sales <= 0 OR sls_quantity <= 0
   OR sls_price <= 0)"""

SALES_QUALITY_SCORECARD_SQL = _sql(f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE sls_order_dt IS NULL) AS null_order_date,
       count(*) FILTER (WHERE sls_ship_dt IS NULL) AS null_ship_date,
       count(*) FILTER (WHERE sls_due_dt IS NULL) AS null_due_date,
       count(*) FILTER (WHERE coalesce(sls_order_dt > sls_ship_dt, false)
                           OR coalesce(sls_order_dt > sls_due_dt, false)) AS bad_date_order,
       count(*) FILTER (WHERE {_MEASURE_FAULT_SQL}) AS bad_measures,
       count(*) FILTER (WHERE sls_prd_key IS NOT NULL AND upper(rtrim(sls_prd_key, ' ')) NOT IN
           (SELECT upper(rtrim(prd_key, ' ')) FROM silver_products WHERE prd_key IS NOT NULL))
         AS unknown_product,
       count(*) FILTER (WHERE sls_cust_id IS NOT NULL AND sls_cust_id NOT IN
           (SELECT cst_id FROM silver_customers)) AS unknown_customer
FROM silver_sales""")

SALES_UNKNOWN_PRODUCTS_SQL = _sql("""
SELECT sls_prd_key, count(*) AS row_count FROM silver_sales
WHERE sls_prd_key IS NOT NULL AND upper(rtrim(sls_prd_key, ' ')) NOT IN
      (SELECT upper(rtrim(prd_key, ' ')) FROM silver_products WHERE prd_key IS NOT NULL)
GROUP BY sls_prd_key""")

SALES_UNKNOWN_CUSTOMERS_SQL = _sql("""
SELECT sls_cust_id, count(*) AS row_count FROM crm_sales_details
WHERE sls_cust_id IS NOT NULL AND sls_cust_id NOT IN (SELECT cst_id FROM silver_customers)
GROUP BY sls_cust_id""")

CHECK_SALES_MEASURE_CONSISTENCY_SQL = _sql(f"""
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales WHERE {_MEASURE_FAULT_SQL}""")

PREVIEW_MEASURE_REPAIR_SQL = _sql(f"""
SELECT DISTINCT sls_sales AS old_sls_sales, sls_quantity, sls_price AS old_sls_price,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR sls_sales <> sls_quantity * abs(sls_price)
                 THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN sls_sales // nullif(sls_quantity, 0) ELSE sls_price END AS INTEGER) AS sls_price
FROM crm_sales_details WHERE {_MEASURE_FAULT_SQL}""")

UNMATCHED_DEMOGRAPHIC_KEYS_SQL = _sql("""
SELECT cid, cid_clean, bdate, gen FROM (
  SELECT *, CASE WHEN starts_with(upper(cid), 'NAS') THEN substr(cid, 4) ELSE cid END AS cid_clean
  FROM erp_cust_az12) d
WHERE cid_clean IS NOT NULL AND upper(rtrim(cid_clean, ' ')) NOT IN
      (SELECT upper(rtrim(cst_key, ' ')) FROM silver_customers WHERE cst_key IS NOT NULL)""")

UNMATCHED_LOCATION_KEYS_SQL = _sql("""
SELECT cid_clean, cntry FROM (SELECT replace(cid, '-', '') AS cid_clean, cntry FROM erp_loc_a101) l
WHERE cid_clean IS NOT NULL AND upper(rtrim(cid_clean, ' ')) NOT IN
      (SELECT upper(rtrim(cst_key, ' ')) FROM silver_customers WHERE cst_key IS NOT NULL)""")


def _hidden_sql(table: str, c: str) -> str:
    return _sql(f"""
SELECT {c}, original_length, cleaned_length FROM (
  SELECT DISTINCT {c}, CAST(length(rtrim({c}, ' ')) AS INTEGER) AS original_length,
         CAST(length({_clean(c)}) AS INTEGER) AS cleaned_length
  FROM {table} WHERE {c} IS NOT NULL) v
WHERE original_length <> cleaned_length""")


CHECK_COUNTRY_HIDDEN_CHARACTERS_SQL = _hidden_sql("erp_loc_a101", "cntry")
CHECK_MAINTENANCE_HIDDEN_CHARACTERS_SQL = _hidden_sql("erp_px_cat_g1v2", "maintenance")

PROFILE_GENDER_LENGTHS_SQL = _sql("""
SELECT DISTINCT gen, CAST(length(rtrim(gen, ' ')) AS INTEGER) AS length,
       CAST(length(trim(gen, ' ')) AS INTEGER) AS trimmed_length
FROM erp_cust_az12""")

PREVIEW_COUNTRY_MAPPING_SQL = _sql(f"""
SELECT DISTINCT cntry AS old_cntry, {COUNTRY_SQL} AS cleaned_cntry FROM erp_loc_a101""")

PREVIEW_MAINTENANCE_MAPPING_SQL = _sql(f"""
SELECT DISTINCT maintenance AS old_maintenance, {MAINTENANCE_SQL} AS maintenance
FROM erp_px_cat_g1v2""")

RECONCILE_GENDER_SOURCES_SQL = _sql("""
SELECT DISTINCT c.cst_gndr, a.gen, coalesce(nullif(c.cst_gndr, 'n/a'), a.gen, 'n/a') AS new_gen
FROM silver_customers c
LEFT JOIN silver_demographics a ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(a.cid, ' '))""")

PROFILE_CUSTOMER_CODE_PAIRS_SQL = _sql("""
SELECT cst_material_status, cst_gndr, count(*) AS customers FROM silver_customers
GROUP BY cst_material_status, cst_gndr""")

CHECK_ERP_KEY_DUPLICATES_SQL = _sql("""
SELECT 'erp_cust_az12' AS source, upper(rtrim(cid, ' ')) AS cid, count(*) AS row_count
FROM silver_demographics GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'erp_loc_a101' AS source, upper(rtrim(cid, ' ')) AS cid, count(*) AS row_count
FROM silver_locations GROUP BY 2 HAVING count(*) > 1""")
