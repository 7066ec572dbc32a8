"""Approximate aggregates stay within their stated error of the exact values."""

from collections import Counter, defaultdict

from ledgerline.plans import gold as G
from ledgerline.plans import reports

from tables import data_dir
from oracle import duckdb_rows


def test_distinct_customers_within_five_percent(spark):
    source = data_dir("sf0.01")
    got = {r["order_month"]: r["approx_customers"]
           for r in reports.approx_distinct_customers_by_month(spark, source).collect()}
    _, exact = duckdb_rows(reports.MONTHLY_SALES_TREND_SQL, source)
    exact = {r[0]: r[3] for r in exact}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_quantiles_within_one_percent_rank(spark):
    source = data_dir("sf0.01")
    _, rows = duckdb_rows(f"""{G.WAREHOUSE_WITH}
        SELECT p.category, f.sales_amount FROM fact_sales f
        LEFT JOIN dim_products p ON f.product_key = p.product_key
        WHERE f.sales_amount IS NOT NULL""", source)
    groups = defaultdict(list)
    for category, amount in rows:
        groups[category].append(amount)
    got = {r["category"]: r for r in reports.approx_sales_amount_quantiles(spark, source).collect()}
    assert set(got) == set(groups)
    for category, amounts in groups.items():
        amounts.sort()
        n = len(amounts)
        values = []
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact_rank = next(i for i, v in enumerate(amounts) if (i + 1) >= q * n)
            v = got[category][name]
            assert v in amounts
            lo = amounts.index(v)
            hi = n - 1 - amounts[::-1].index(v)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n, (category, name, v)
            values.append(v)
        assert values == sorted(values)


def test_heavy_hitters(spark):
    source = data_dir("sf0.01")
    _, rows = duckdb_rows(f"{G.WAREHOUSE_WITH} SELECT product_key FROM fact_sales "
                          "WHERE product_key IS NOT NULL", source)
    counts = Counter(r[0] for r in rows)
    n = sum(counts.values())
    got = {r["product_key"]: r["approx_lines"] for r in reports.approx_top_products(spark, source).collect()}
    for key, c in counts.items():
        if c > 0.01 * n:
            assert key in got and abs(got[key] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert key not in got
    assert counts.most_common(1)[0][0] in got
