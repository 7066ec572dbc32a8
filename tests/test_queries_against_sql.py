"""Every job that has reference SQL returns exactly the SQL's rows (DuckDB over the same tables)."""

import pytest

from ledgerline.plans import analyses, checks, gold, reports, silver, streams

from tables import data_dir
from oracle import assert_same_rows

CASES = [
    (silver.silver_customers_query, silver.SILVER_CUSTOMERS_SQL),
    (silver.silver_products_query, silver.SILVER_PRODUCTS_SQL),
    (silver.silver_sales_query, silver.SILVER_SALES_SQL),
    (silver.silver_demographics_query, silver.SILVER_DEMOGRAPHICS_SQL),
    (silver.silver_locations_query, silver.SILVER_LOCATIONS_SQL),
    (silver.silver_categories_query, silver.SILVER_CATEGORIES_SQL),
    (gold.dim_customers_query, gold.DIM_CUSTOMERS_SQL),
    (gold.dim_products_query, gold.DIM_PRODUCTS_SQL),
    (gold.fact_sales_query, gold.FACT_SALES_SQL),
]
for module in (analyses, checks, reports):
    for attr in dir(module):
        sql = getattr(module, attr.upper() + "_SQL", None)
        if attr.islower() and isinstance(sql, str) and callable(getattr(module, attr)):
            CASES.append((getattr(module, attr), sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql):
    assert_same_rows(job(spark, data_dir("sf0.01")), sql, data_dir("sf0.01"))


ODD_CASES = [c for c in CASES if c[0].__name__ in {
    "silver_customers_query", "silver_products_query", "silver_sales_query",
    "dim_customers_query", "dim_products_query", "fact_sales_query",
    "check_customer_fanout", "check_product_fanout", "reconcile_gender_sources",
    "sales_quality_scorecard", "top_products_by_revenue", "product_yearly_performance",
    "customer_retention", "customer_segments", "product_segments", "product_margin_by_year",
    "products_bought_together", "sales_cube", "reconcile_revenue", "sales_by_country", "check_fact_orphans", "reconcile_layer_counts"}]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, job, sql):
    """The same, on tables with NULLs, repeated rows and repeated keys."""
    assert_same_rows(job(spark, data_dir("odd")), sql, data_dir("odd"))


def test_streams_reach_the_batch_result(spark):
    source = data_dir("sf0.001")
    assert_same_rows(streams.stream_silver_sales(spark, source), streams.STREAM_SILVER_SALES_SQL, source)
    assert_same_rows(streams.stream_daily_sales(spark, source), streams.STREAM_DAILY_SALES_SQL, source)
    assert_same_rows(streams.stream_latest_customers(spark, source),
                     streams.STREAM_LATEST_CUSTOMERS_SQL, source)
