"""Business reports over the star schema.

Reports aggregate the sales fact first and join dimensions afterwards, so
the joins see one row per key instead of one row per order line; all sums
and counts are partial aggregates that Spark combines map-side, so a hot
product or customer adds one row per task to a shuffle, not all its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cleanse as C
from .gold import WAREHOUSE_WITH
from .layers import Layers, on_sources


def _sum_or_zero(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast("long")).cast("long")


def _month(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def _with_total(df: DataFrame, value: str, total: str) -> DataFrame:
    """Attach the grand total of ``value`` to every row (a one-row broadcast join)."""
    grand = df.agg(F.sum(value).alias(total)).withColumn("_all", F.lit(1))
    return df.withColumn("_all", F.lit(1)).join(F.broadcast(grand), "_all").drop("_all")


@on_sources(needs="gold")
def monthly_sales_trend(layers: Layers) -> DataFrame:
    """Revenue, quantity, distinct customers and lines per order month."""
    fact = layers.gold("fact_sales").filter(F.col("order_date").isNotNull())
    return (fact.groupBy(_month("order_date").alias("order_month"))
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.sum("sales_quantity").cast("long").alias("total_quantity"),
                 F.countDistinct("customer_key").alias("total_customers"),
                 F.count(F.lit(1)).alias("lines")))


@on_sources(needs="gold")
def running_monthly_revenue(layers: Layers) -> DataFrame:
    """Monthly revenue and its running total within each calendar year.

    The window runs over the monthly totals, at most twelve rows per year.
    """
    fact = layers.gold("fact_sales").filter(F.col("order_date").isNotNull())
    monthly = fact.groupBy(_month("order_date").alias("order_month")).agg(
        _sum_or_zero("sales_amount").alias("revenue"))
    year = Window.partitionBy(F.year("order_month")).orderBy("order_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_revenue", F.sum("revenue").over(year).cast("long"))


def _product_categories(layers: Layers) -> DataFrame:
    return layers.gold("dim_products").select("product_key", "category")


@on_sources(needs="gold")
def yearly_category_sales(layers: Layers) -> DataFrame:
    """Revenue, quantity and lines per order year and product category."""
    fact = layers.gold("fact_sales").filter(F.col("order_date").isNotNull())
    per_product = fact.groupBy(F.year("order_date").alias("order_year"), "product_key").agg(
        F.sum("sales_amount").alias("_revenue"), F.sum("sales_quantity").alias("_quantity"),
        F.count(F.lit(1)).alias("_lines"))
    joined = per_product.join(_product_categories(layers), "product_key", "left")
    return joined.groupBy("order_year", "category").agg(
        _sum_or_zero("_revenue").alias("revenue"), _sum_or_zero("_quantity").alias("quantity"),
        F.sum("_lines").cast("long").alias("lines"))


@on_sources(needs="gold")
def category_revenue_share(layers: Layers) -> DataFrame:
    """Each category's revenue and share of the total revenue of all sales."""
    per_product = layers.gold("fact_sales").groupBy("product_key").agg(
        F.sum("sales_amount").alias("_revenue"))
    joined = per_product.join(_product_categories(layers), "product_key", "left")
    per_category = joined.groupBy("category").agg(_sum_or_zero("_revenue").alias("revenue"))
    with_total = _with_total(per_category, "revenue", "_total")
    share = F.when(F.col("_total") != 0, F.col("revenue") / F.col("_total"))
    return with_total.select("category", "revenue", share.cast("double").alias("share"))


@on_sources(needs="gold")
def sales_by_country(layers: Layers) -> DataFrame:
    """Revenue, distinct orders and distinct customers per customer country.

    A customer has one country, so customers are counted from one row per key;
    only orders, which may span countries, are made distinct within each.
    """
    fact = layers.gold("fact_sales")
    countries = layers.gold("dim_customers").select("customer_key", "country")
    per_order = fact.groupBy("customer_key", "order_number").agg(F.sum("sales_amount").alias("_revenue"))
    orders = per_order.join(countries, "customer_key", "left").groupBy("country", "order_number").agg(
        F.sum("_revenue").alias("_revenue")).select(
        "country", "_revenue", F.col("order_number").isNotNull().cast("long").alias("_orders"), F.lit(0).alias("_customers"))
    customers = fact.filter(F.col("customer_key").isNotNull()).select("customer_key").distinct().join(
        countries, "customer_key", "left").select(
        "country", F.lit(None).cast("long").alias("_revenue"), F.lit(0).alias("_orders"), F.lit(1).alias("_customers"))
    return orders.unionByName(customers).groupBy("country").agg(
        _sum_or_zero("_revenue").alias("revenue"),
        F.sum("_orders").alias("orders"),
        F.sum("_customers").alias("customers"))


def top_by(df: DataFrame, value: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose competition rank on ``value`` (descending) is at most ``k``.

    Rank is 1 plus the number of rows with a strictly higher value, so ties
    at the cut are all kept.  The k best rows are found with a per-partition
    top-k; every row whose value equals one of theirs is selected with a
    join against those at most k values.
    """
    best = df.select(value).orderBy(F.desc(value)).limit(k)
    values = best.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select(value, (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1)
                          .cast("int").alias(rank_name))
    return df.join(F.broadcast(ranks), value)


@on_sources(needs="gold")
def top_products_by_revenue(layers: Layers) -> DataFrame:
    """The ten products with the highest revenue, ties at the cut kept."""
    revenue = (layers.gold("fact_sales").filter(F.col("product_key").isNotNull())
               .groupBy("product_key").agg(_sum_or_zero("sales_amount").alias("revenue")))
    top = top_by(revenue, "revenue", 10)
    names = layers.gold("dim_products").select("product_key", F.col("product_name"))
    return top.join(names, "product_key", "left").select(
        "product_key", "product_name", "revenue", "rank")


def _totals(fact: DataFrame, key: str, other: str, others: str) -> DataFrame:
    """Orders, revenue, quantity, first and last day of each value of ``key``, and its number of different ``other`` keys.

    Sums need one row per key.  Pairs that are counted once each hardly repeat
    within a task, so they are dealt out before they are made distinct: no
    task holds more of them than its share.
    """
    totals = fact.groupBy(key).agg(
        _sum_or_zero("sales_amount").alias("total_sales"), _sum_or_zero("sales_quantity").alias("total_quantity"),
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    for counted, name in (("order_number", "total_orders"), (other, others)):
        pairs = fact.select(key, counted).where(F.col(counted).isNotNull()).repartition(key, counted).distinct()
        totals = totals.join(pairs.groupBy(key).agg(F.count(F.lit(1)).alias(name)), key, "left").fillna(0, [name])
    return totals


@on_sources(needs="gold")
def customer_report(layers: Layers) -> DataFrame:
    """Per-customer orders, revenue, quantity, distinct products and order date span."""
    fact = layers.gold("fact_sales").filter(F.col("customer_key").isNotNull())
    numbers = layers.gold("dim_customers").select("customer_key", "customer_number")
    return _totals(fact, "customer_key", "product_key", "total_products").join(numbers, "customer_key", "left").select(
        "customer_key", "customer_number", "total_orders", "total_sales", "total_quantity",
        "total_products", F.col("_first").alias("first_order"), F.col("_last").alias("last_order"))


@on_sources(needs="gold")
def product_report(layers: Layers) -> DataFrame:
    """Per-product orders, customers, revenue, quantity, average price and sale date span."""
    fact = layers.gold("fact_sales").filter(F.col("product_key").isNotNull())
    avg_price = F.when(F.col("total_quantity") != 0,
                       F.col("total_sales").cast("double") / F.col("total_quantity"))
    return _totals(fact, "product_key", "customer_key", "total_customers").select(
        "product_key", "total_orders", "total_customers", "total_sales", "total_quantity", avg_price.alias("avg_price"),
        F.col("_first").alias("first_sale"), F.col("_last").alias("last_sale"))


@on_sources(needs="gold")
def product_yearly_performance(layers: Layers) -> DataFrame:
    """Product revenue per year beside the previous year's and the product's yearly mean.

    Windows run over the per-year totals, one row per product and year.
    """
    fact = layers.gold("fact_sales").filter(
        F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
    yearly = fact.groupBy("product_key", F.year("order_date").alias("order_year")).agg(
        _sum_or_zero("sales_amount").alias("revenue"))
    by_year = Window.partitionBy("product_key").orderBy("order_year")
    product = Window.partitionBy("product_key")
    prev_year = F.lag("order_year").over(by_year)
    prev = F.when(prev_year == F.col("order_year") - 1, F.lag("revenue").over(by_year))
    return yearly.select("product_key", "order_year", "revenue",
                         prev.cast("long").alias("prev_revenue"),
                         F.avg("revenue").over(product).cast("double").alias("avg_revenue"))


@on_sources(needs="silver")
def order_lead_times(layers: Layers) -> DataFrame:
    """Lines, mean, min and max days from order to shipment, and early shipments, per year."""
    sales = layers.silver("crm_sales_details").filter(
        F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    return (sales.select(F.year("sls_order_dt").alias("order_year"), days.alias("_days"))
            .groupBy("order_year").agg(
                F.count(F.lit(1)).alias("lines"),
                F.avg("_days").cast("double").alias("avg_days"),
                F.min("_days").cast("int").alias("min_days"),
                F.max("_days").cast("int").alias("max_days"),
                F.count(F.when(F.col("_days") < 0, F.lit(1))).alias("early_shipments")))


@on_sources(needs="gold")
def new_customers_by_month(layers: Layers) -> DataFrame:
    """Number of customers whose first order falls in each month."""
    fact = layers.gold("fact_sales").filter(
        F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    first = fact.groupBy("customer_key").agg(F.min("order_date").alias("_first"))
    return first.groupBy(_month("_first").alias("first_order_month")).agg(
        F.count(F.lit(1)).alias("new_customers"))


@on_sources(needs="gold")
def approx_distinct_customers_by_month(layers: Layers) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++, 1 % error)."""
    fact = layers.gold("fact_sales").filter(F.col("order_date").isNotNull())
    return fact.groupBy(_month("order_date").alias("order_month")).agg(
        F.approx_count_distinct("customer_key", rsd=0.01).cast("double").alias("approx_customers"))


#: Rank accuracy of the quantile sketch: rank error at most 1/accuracy of a group.
QUANTILE_ACCURACY = 10000


@on_sources(needs="gold")
def approx_sales_amount_quantiles(layers: Layers) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per category.

    ``percentile_approx`` keeps a mergeable summary per group, combined
    map-side like any partial aggregate.
    """
    fact = layers.gold("fact_sales").filter(F.col("sales_amount").isNotNull())
    joined = fact.select("product_key", "sales_amount").join(
        _product_categories(layers), "product_key", "left")
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_category = joined.groupBy("category").agg(q.alias("_q"))
    return per_category.select(
        "category", *[F.col("_q")[i].cast("double").alias(n)
                      for i, n in enumerate(["p50", "p90", "p99"])])


#: Share of all lines above which a product is a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


@on_sources(needs="gold")
def approx_top_products(layers: Layers) -> DataFrame:
    """Products holding more than 1 % of all sales lines, with their line counts.

    Counting per product is a partial aggregate (each task emits at most one
    row per product), so the counts are exact at the cost of a sketch.
    """
    fact = layers.gold("fact_sales").filter(F.col("product_key").isNotNull())
    counts = fact.groupBy("product_key").agg(F.count(F.lit(1)).alias("_lines"))
    with_total = _with_total(counts, "_lines", "_total")
    return (with_total.filter(F.col("_lines") > F.col("_total") * F.lit(HEAVY_HITTER_SHARE))
            .select("product_key", F.col("_lines").cast("double").alias("approx_lines")))


def _months_between(later: Column, earlier: Column) -> Column:
    """Number of month boundaries from one date to another."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


@on_sources(needs="gold")
def customer_retention(layers: Layers) -> DataFrame:
    """How many customers of each starting month ordered again, by months since that start.

    The fact is reduced to one row per customer with the months in which
    they ordered; everything after works on those.
    """
    fact = layers.gold("fact_sales").where("customer_key is not null and order_date is not null")
    months = fact.groupBy("customer_key").agg(F.collect_set(_month("order_date")).alias("_months"))
    active = months.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("_month"))
    counted = active.groupBy("cohort_month", _months_between(F.col("_month"), F.col("cohort_month")).alias(
        "months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size"))


@on_sources(needs="gold")
def customer_segments(layers: Layers) -> DataFrame:
    """Customers, orders and revenue by what customers spent and how long they have been buying."""
    spent, months = F.col("total_sales"), _months_between(F.col("last_order"), F.col("first_order"))
    band = F.when(spent > 5000, "high").when(spent >= 1000, "medium").otherwise("low")
    tenure = F.when(months >= 12, "established").when(months < 12, "new").otherwise("unknown")
    segments = customer_report.over(layers).groupBy(band.alias("spending_band"), tenure.alias("tenure")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_orders").alias("total_orders"),
        F.sum("total_sales").alias("total_sales"))
    return segments.withColumn("avg_sales", F.col("total_sales") / F.col("customers"))


@on_sources(needs="gold")
def product_segments(layers: Layers) -> DataFrame:
    """Products, sold or not, by unit cost and by the revenue that they brought in."""
    fact = layers.gold("fact_sales").where("product_key is not null")
    sold = fact.groupBy("product_key").agg(_sum_or_zero("sales_amount").alias("_sales"),
                                           _sum_or_zero("sales_quantity").alias("_quantity"))
    products = layers.gold("dim_products").select("product_key", "product_cost").join(sold, "product_key", "left")
    cost, sales = F.col("product_cost"), F.coalesce("_sales", F.lit(0))
    band = F.when(cost < 100, "below 100").when(cost < 500, "100-499").when(cost < 1000, "500-999").otherwise("1000 and more")
    tier = F.when(sales > 50000, "high").when(sales >= 10000, "medium").otherwise("low")
    return products.groupBy(band.alias("cost_band"), tier.alias("revenue_tier")).agg(
        F.count(F.lit(1)).alias("products"), F.count(F.when(F.col("_sales").isNull(), 1)).alias("unsold_products"),
        _sum_or_zero("_sales").alias("total_sales"), _sum_or_zero("_quantity").alias("total_quantity"))


@on_sources(needs="silver")
def product_margin_by_year(layers: Layers) -> DataFrame:
    """Revenue, cost and margin per product and year, at the unit cost valid on each order date.

    Lines are added up per product and day first, so the search for the valid
    version sees one row per day.  Of several valid versions the latest
    start counts, then the largest id and cost.  Lines without a valid
    version, amount or quantity only count as lines.
    """
    whole = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    daily = layers.silver("crm_sales_details").where("sls_prd_key is not null and sls_order_dt is not null").groupBy(
        C.match_key("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("_day")).agg(
        F.count(F.lit(1)).alias("_lines"), F.count(F.when(whole, 1)).alias("_whole"),
        F.sum(F.when(whole, F.col("sls_sales"))).alias("_sales"), F.sum(F.when(whole, F.col("sls_quantity"))).alias("_quantity"))
    versions = layers.silver("crm_prd_info").where("prd_start_dt is not null").select(
        C.match_key("prd_key").alias("product_number"), "prd_start_dt", "prd_end_dt", "prd_id", "prd_cost").distinct()
    valid = (F.col("prd_start_dt") <= F.col("_day")) & (F.col("prd_end_dt").isNull() | (F.col("prd_end_dt") >= F.col("_day")))
    costs = (daily.select("product_number", "_day").join(versions, "product_number").where(valid)
             .groupBy("product_number", "_day").agg(F.max(F.struct("prd_start_dt", "prd_id", "prd_cost")).alias("_version")))
    priced = daily.join(costs, ["product_number", "_day"], "left")
    costed = F.col("_version").isNotNull()
    yearly = priced.groupBy("product_number", F.year("_day").alias("order_year")).agg(
        F.sum("_lines").alias("lines"), F.coalesce(F.sum(F.when(costed, F.col("_whole"))), F.lit(0)).alias("costed_lines"),
        F.coalesce(F.sum(F.when(costed, F.col("_sales"))), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum(F.when(costed, F.col("_quantity") * F.col("_version.prd_cost"))), F.lit(0)).alias("cost"))
    return yearly.withColumn("margin", F.col("revenue") - F.col("cost"))


@on_sources(needs="raw")
def products_bought_together(layers: Layers) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance (lift).

    Orders are reduced to their distinct products before these are paired.
    """
    items = layers.bronze("crm_sales_details").where("sls_ord_num is not null and sls_prd_key is not null").select(
        F.col("sls_ord_num").alias("_order"), C.match_key("sls_prd_key").alias("_product")).distinct()
    pairs = (items.withColumnRenamed("_product", "first_product")
             .join(items.withColumnRenamed("_product", "second_product"), "_order")
             .where("first_product < second_product")
             .groupBy("first_product", "second_product").agg(F.count(F.lit(1)).alias("orders_together")))
    orders = items.groupBy("_product").agg(F.count(F.lit(1)).alias("_orders"))
    total = items.agg(F.countDistinct("_order").alias("_n")).withColumn("_all", F.lit(1))  # one row
    for side in ("first", "second"):
        pairs = pairs.join(orders.select(F.col("_product").alias(f"{side}_product"), F.col("_orders").alias(f"_{side}")),
                           f"{side}_product")
    lift = F.col("orders_together") * F.col("_n") / (F.col("_first").cast("double") * F.col("_second"))
    return pairs.withColumn("_all", F.lit(1)).join(F.broadcast(total), "_all").select(
        "first_product", "second_product", "orders_together", lift.alias("lift"))


# Reference SQL (DuckDB dialect) over the raw tables, as_of 2026-01-01.

def _sql(select: str) -> str:
    return f"{WAREHOUSE_WITH} {select}"


MONTHLY_SALES_TREND_SQL = _sql("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(sales_quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT customer_key) AS total_customers, count(*) AS lines
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1""")

RUNNING_MONTHLY_REVENUE_SQL = _sql("""
SELECT order_month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(order_month) ORDER BY order_month) AS BIGINT)
         AS running_revenue
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1) m""")

YEARLY_CATEGORY_SALES_SQL = _sql("""
SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.category,
       CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(f.sales_quantity), 0) AS BIGINT) AS quantity, count(*) AS lines
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL GROUP BY 1, 2""")

CATEGORY_REVENUE_SHARE_SQL = _sql("""
SELECT category, revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN revenue / sum(revenue) OVER () END AS share
FROM (SELECT p.category, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
      GROUP BY 1) c""")

SALES_BY_COUNTRY_SQL = _sql("""
SELECT c.country, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue,
       count(DISTINCT f.order_number) AS orders, count(DISTINCT f.customer_key) AS customers
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1""")

TOP_PRODUCTS_BY_REVENUE_SQL = _sql("""
SELECT r.product_key, p.product_name, r.revenue, r.rank FROM (
  SELECT product_key, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM (SELECT product_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
        FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1) t) r
LEFT JOIN dim_products p ON r.product_key = p.product_key
WHERE r.rank <= 10""")

CUSTOMER_REPORT_SQL = _sql("""
SELECT f.customer_key, c.customer_number, count(DISTINCT f.order_number) AS total_orders,
       CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
       CAST(coalesce(sum(f.sales_quantity), 0) AS BIGINT) AS total_quantity,
       count(DISTINCT f.product_key) AS total_products,
       min(f.order_date) AS first_order, max(f.order_date) AS last_order
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.customer_key IS NOT NULL GROUP BY 1, 2""")

PRODUCT_REPORT_SQL = _sql("""
SELECT product_key, count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_key) AS total_customers,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
       CAST(coalesce(sum(sales_quantity), 0) AS BIGINT) AS total_quantity,
       CASE WHEN coalesce(sum(sales_quantity), 0) <> 0
            THEN coalesce(sum(sales_amount), 0) / coalesce(sum(sales_quantity), 0) END AS avg_price,
       min(order_date) AS first_sale, max(order_date) AS last_sale
FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1""")

PRODUCT_YEARLY_PERFORMANCE_SQL = _sql("""
SELECT y.product_key, y.order_year, y.revenue, p.revenue AS prev_revenue,
       avg(y.revenue) OVER (PARTITION BY y.product_key) AS avg_revenue
FROM (SELECT product_key, CAST(year(order_date) AS INTEGER) AS order_year,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
      FROM fact_sales WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2) y
LEFT JOIN (SELECT product_key, CAST(year(order_date) AS INTEGER) AS order_year,
                  CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
           FROM fact_sales WHERE product_key IS NOT NULL AND order_date IS NOT NULL
           GROUP BY 1, 2) p
  ON p.product_key = y.product_key AND p.order_year = y.order_year - 1""")

ORDER_LEAD_TIMES_SQL = _sql("""
SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, count(*) AS lines,
       avg(sls_ship_dt - sls_order_dt) AS avg_days,
       CAST(min(sls_ship_dt - sls_order_dt) AS INTEGER) AS min_days,
       CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS early_shipments
FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL GROUP BY 1""")

NEW_CUSTOMERS_BY_MONTH_SQL = _sql("""
SELECT CAST(date_trunc('month', first_order) AS DATE) AS first_order_month, count(*) AS new_customers
FROM (SELECT customer_key, min(order_date) AS first_order FROM fact_sales
      WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1) f
GROUP BY 1""")

CUSTOMER_RETENTION_SQL = _sql("""
, months AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS m
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
starts AS (SELECT customer_key, min(m) AS cohort_month FROM months GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM starts GROUP BY 1)
SELECT cohort_month, CAST(datediff('month', cohort_month, m) AS INTEGER) AS months_since,
       count(*) AS active_customers, cohort_size, count(*) / cohort_size AS retention
FROM months JOIN starts USING (customer_key) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size""")

CUSTOMER_SEGMENTS_SQL = f"""
SELECT CASE WHEN total_sales > 5000 THEN 'high' WHEN total_sales >= 1000 THEN 'medium' ELSE 'low' END AS spending_band,
       CASE WHEN first_order IS NULL THEN 'unknown'
            WHEN datediff('month', first_order, last_order) >= 12 THEN 'established' ELSE 'new' END AS tenure,
       count(*) AS customers, CAST(sum(total_orders) AS BIGINT) AS total_orders,
       CAST(sum(total_sales) AS BIGINT) AS total_sales, sum(total_sales) / count(*) AS avg_sales
FROM ({CUSTOMER_REPORT_SQL}) r GROUP BY 1, 2"""

PRODUCT_SEGMENTS_SQL = _sql("""
SELECT CASE WHEN product_cost < 100 THEN 'below 100' WHEN product_cost < 500 THEN '100-499'
            WHEN product_cost < 1000 THEN '500-999' ELSE '1000 and more' END AS cost_band,
       CASE WHEN coalesce(s, 0) > 50000 THEN 'high' WHEN coalesce(s, 0) >= 10000 THEN 'medium' ELSE 'low' END AS revenue_tier,
       count(*) AS products, count(*) FILTER (WHERE n IS NULL) AS unsold_products,
       CAST(coalesce(sum(s), 0) AS BIGINT) AS total_sales, CAST(coalesce(sum(q), 0) AS BIGINT) AS total_quantity
FROM dim_products LEFT JOIN (
  SELECT product_key, count(*) AS n, sum(sales_amount) AS s, sum(sales_quantity) AS q FROM fact_sales GROUP BY 1) f
  USING (product_key)
GROUP BY 1, 2""")

PRODUCT_MARGIN_BY_YEAR_SQL = _sql("""
, lines AS (SELECT row_number() OVER () AS line, upper(rtrim(sls_prd_key, ' ')) AS product_number, *
  FROM silver_sales WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL),
costs AS (
  SELECT line, prd_cost FROM lines JOIN silver_products
    ON product_number = upper(rtrim(prd_key, ' ')) AND prd_start_dt <= sls_order_dt
   AND (prd_end_dt IS NULL OR prd_end_dt >= sls_order_dt)
  QUALIFY row_number() OVER (PARTITION BY line ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC) = 1),
costed AS (SELECT l.*, prd_cost, prd_cost IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AS ok
  FROM lines l LEFT JOIN costs USING (line))
SELECT product_number, CAST(year(sls_order_dt) AS INTEGER) AS order_year, count(*) AS lines,
       count(*) FILTER (WHERE ok) AS costed_lines,
       CAST(coalesce(sum(sls_sales) FILTER (WHERE ok), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(sls_quantity * prd_cost) FILTER (WHERE ok), 0) AS BIGINT) AS cost,
       CAST(coalesce(sum(sls_sales - sls_quantity * prd_cost) FILTER (WHERE ok), 0) AS BIGINT) AS margin
FROM costed GROUP BY 1, 2""")

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key, ' ')) AS p FROM crm_sales_details
  WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
held AS (SELECT p, count(*) AS n FROM items GROUP BY 1)
SELECT x.p AS first_product, y.p AS second_product, count(*) AS orders_together,
       count(*) * (SELECT count(DISTINCT o) FROM items) / (any_value(a.n) * any_value(b.n)) AS lift
FROM items x JOIN items y ON x.o = y.o AND x.p < y.p JOIN held a ON a.p = x.p JOIN held b ON b.p = y.p
GROUP BY 1, 2"""
