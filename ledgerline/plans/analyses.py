"""Analyses that combine several layers: sales cube, revenue reconciliation, duplicate persons and demand forecasts."""

from __future__ import annotations

import functools
from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import cleanse as C
from ..operators.graph import connected_groups
from .gold import WAREHOUSE_WITH
from .layers import Layers, on_sources
from .reports import _sum_or_zero
from .silver import SILVER_SALES_SQL

CUBE_COLUMNS = ["order_year", "country", "category"]


@on_sources(needs="gold")
def sales_cube(layers: Layers) -> DataFrame:
    """Revenue, lines, orders and customers for every combination of year, country and category, with all subtotals.

    Revenue and lines are added up per combination before the subtotals.
    Orders and customers are each brought together with the combinations in
    which they occur, and count once for every value of every subtotal; sales
    are never multiplied before a shuffle.
    """
    sales = (layers.gold("fact_sales")
             .join(layers.gold("dim_customers").select("customer_key", "country").hint("shuffle_hash"), "customer_key", "left")
             .join(layers.gold("dim_products").select("product_key", "category"), "product_key", "left")
             .withColumn("order_year", F.year("order_date")))
    subsets = [list(s) for n in range(len(CUBE_COLUMNS) + 1) for s in combinations(CUBE_COLUMNS, n)]
    flags = {f"by_{c.removeprefix('order_')}": c for c in CUBE_COLUMNS}

    def only(subset: list[str]) -> Callable[[Column], Column]:
        """A combination with the columns outside the subset emptied."""
        return lambda x: F.struct(*[F.lit(c in subset).alias(f) for f, c in flags.items()],
                                  *[F.when(F.lit(c in subset), x[c]).alias(c) for c in CUBE_COLUMNS])

    def once_each(key: str, count: str) -> DataFrame:
        found = sales.where(F.col(key).isNotNull()).select(key, *CUBE_COLUMNS).repartition(key).groupBy(key).agg(
            F.collect_set(F.struct(*CUBE_COLUMNS)).alias("_in"))
        counted = F.concat(*[F.array_distinct(F.transform("_in", only(s))) for s in subsets])
        return found.select(F.explode(counted).alias("_c")).groupBy("_c").agg(F.count(F.lit(1)).alias(count)).select("_c.*", count)

    sums = sales.groupBy(*CUBE_COLUMNS).agg(F.sum("sales_amount").alias("_revenue"), F.count(F.lit(1)).alias("_lines"))
    totals = sums.cube(*CUBE_COLUMNS).agg(*[(F.grouping(c) == 0).alias(f) for f, c in flags.items()],
                                          F.sum("_revenue").alias("_revenue"), F.sum("_lines").alias("_lines"))
    parts = [totals, once_each("order_number", "orders"), once_each("customer_key", "customers")]
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*flags, *CUBE_COLUMNS).agg(
        _sum_or_zero("_revenue").alias("revenue"), F.sum("_lines").alias("lines"),
        _sum_or_zero("orders").alias("orders"), _sum_or_zero("customers").alias("customers"))


@on_sources(needs="gold")
def reconcile_revenue(layers: Layers) -> DataFrame:
    """Revenue per order year from the delivered lines to the fact, and what changes it on the way.

    Delivered lines are counted per different line first: that shows repeated
    ones, and each different line is repaired once.
    """
    raw = layers.bronze("crm_sales_details")
    amount, _ = C.repair_measures("sls_sales", "sls_quantity", "sls_price")
    lines = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n")).select(
        F.year(C.parse_int_date("sls_order_dt")).alias("order_year"), (F.col("sls_sales") * F.col("_n")).alias("delivered"),
        (amount * F.col("_n")).alias("_cleansed"), (amount * (F.col("_n") - 1)).alias("repeated_lines"))
    sold = F.col("sales_amount").cast("long")
    fact = layers.gold("fact_sales").select(
        F.year("order_date").alias("order_year"), sold.alias("reported"), F.when(F.col("product_key").isNull(), sold).alias("no_product"),
        F.when(F.col("customer_key").isNull(), sold).alias("no_customer"))
    names = ["delivered", "_cleansed", "reported", "no_product", "no_customer", "repeated_lines"]
    years = lines.unionByName(fact, allowMissingColumns=True).groupBy("order_year").agg(*[_sum_or_zero(c).alias(c) for c in names])
    return years.select("order_year", "delivered", (F.col("_cleansed") - F.col("delivered")).alias("repair_effect"),
                        (F.col("reported") - F.col("_cleansed")).alias("fanout_effect"), *names[2:])


def _one_letter_less(name: Column) -> Column:
    """All texts that remain when one character goes, each with the place of that character."""
    return F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.struct(
        i.alias("place"), F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))).alias("rest")))


def persons(customers: DataFrame) -> DataFrame:
    """Each customer id of the customer dimension with the person it belongs to, and that person's number of ids.

    Ids belong together when they have the same birth date and names that are
    equal or one typing error apart (a character too many, missing or
    wrong), also through a chain of others.  No pairs of names are compared:
    names with a wrong character at one place are equal without it, and a
    name with one character too many becomes the other without that one.
    """
    space = "[ \t\r\n]+"
    parts = [F.trim(F.regexp_replace(F.lower(c), space, " ")) for c in ("first_name", "last_name")]
    named = customers.where("customer_id is not null and birthdate is not null").where((parts[0] != "") & (parts[1] != "")).select(
        "customer_id", "birthdate", F.concat_ws(" ", *parts).alias("name"))
    people = named.groupBy("birthdate", "name").agg(F.min("customer_id").alias("person"))
    shorter = people.select("birthdate", "person", F.explode(_one_letter_less(F.col("name"))).alias("_s")).select("birthdate", "person", "_s.*")
    # place 0: the whole name, which comes first among the equal texts of a birth date
    texts = shorter.unionByName(people.select("birthdate", "person", F.lit(0).alias("place"), F.col("name").alias("rest")))
    text = Window.partitionBy("birthdate", "rest").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = F.first(F.when(F.col("place") == 0, F.col("person")), ignorenulls=True).over(text)
    least = F.min("person").over(Window.partitionBy("birthdate", "rest", "place"))
    met = texts.select("person", F.array(whole, least).alias("_met")).select("person", F.explode("_met").alias("other")).where("person <> other")
    links = [named.join(people, ["birthdate", "name"]).select("customer_id", F.col("person").alias("other")), met]
    groups = connected_groups(functools.reduce(DataFrame.union, links), "customer_id", "other")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("ids_of_person"))
    ids = customers.select("customer_id").distinct()
    return ids.join(groups.join(sizes, "group_id"), ids.customer_id == F.col("node"), "left").select(
        "customer_id", F.coalesce("group_id", "customer_id").alias("person_id"), F.coalesce("ids_of_person", F.lit(1)).cast("long").alias("ids_of_person"))


def resolve_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """People who are registered under several customer ids."""
    from .loads import prepared_dimension
    return persons(prepared_dimension(spark, source_dir, "dim_customers"))


#: After so many months a month counts half as much for a forecast.
HALF_LIFE_MONTHS = 24


def _months(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


@on_sources(needs="silver")
def forecast_product_demand(layers: Layers) -> DataFrame:
    """Monthly units of every product for the year that begins with as_of's, and for the year before as a test.

    A forecast only learns from earlier rows.  It is the product's weighted
    mean of monthly units since its first sale (months without sales count as
    0, older ones less), times what the calendar month usually has more or
    less than others.  These factors come from all products together and are
    drawn towards 1 by as much as they vary from year to year by chance.
    """
    sales = layers.silver("crm_sales_details").where("sls_prd_key is not null and sls_order_dt is not null")
    monthly = sales.groupBy(C.match_key("sls_prd_key").alias("product_number"), _months(F.col("sls_order_dt")).alias("_month")).agg(
        _sum_or_zero("sls_quantity").alias("_units"))
    last = layers.as_of.year * 12
    learnt = monthly.withColumn("_start", F.explode(F.array(F.lit(last - 12), F.lit(last)))).where("_month < _start")
    decay = 0.5 ** (1 / HALF_LIFE_MONTHS)
    weights = (1 - F.pow(F.lit(decay), F.col("_start") - F.min("_month"))) / (1 - decay)
    level = F.sum(F.col("_units") * F.pow(F.lit(decay), F.col("_start") - 1 - F.col("_month"))) / weights
    levels = learnt.groupBy("_start", "product_number").agg(level.alias("_level"))
    # one row a month from here on; whole years before the start
    totals = learnt.groupBy("_start", "_month").agg(F.sum("_units").alias("_all"))
    year = totals.groupBy("_start", F.floor(F.col("_month") / 12).alias("_year")).agg(
        F.avg("_all").alias("_mean"), F.count(F.lit(1)).alias("_n"), F.collect_list(F.struct("_month", "_all")).alias("_m")).where("_n = 12 and _mean > 0")
    shares = year.select("_start", F.explode("_m").alias("_m"), "_mean").select(
        "_start", (F.col("_m._month") % 12).alias("_of_year"), (F.col("_m._all") / F.col("_mean")).alias("_share"))
    months = shares.groupBy("_start", "_of_year").agg(F.avg("_share").alias("_usual"), (F.var_samp("_share") / F.count(F.lit(1))).alias("_chance"))
    trust = months.groupBy("_start").agg(F.greatest(F.lit(0.0), F.coalesce(1 - F.try_divide(F.avg("_chance"), F.var_samp("_usual")), F.lit(0.0))).alias("_trust"))
    factors = months.join(trust, "_start").select("_start", "_of_year", (1 + F.col("_trust") * (F.col("_usual") - 1)).alias("_factor"))
    ahead = levels.withColumn("_of_year", F.explode(F.sequence(F.lit(0), F.lit(11))))
    units = F.greatest(F.lit(0.0), F.col("_level") * F.coalesce("_factor", F.lit(1.0)))
    return ahead.join(F.broadcast(factors), ["_start", "_of_year"], "left").select(  # 24 rows at most
        "product_number", F.make_date((F.col("_start") / 12).cast("int"), F.col("_of_year") + 1, F.lit(1)).alias("month"), units.alias("forecast_units"))


# Reference SQL (DuckDB dialect) over the raw tables, as_of 2026-01-01.

SALES_CUBE_SQL = f"""{WAREHOUSE_WITH}
SELECT grouping(order_year) = 0 AS by_year, grouping(country) = 0 AS by_country, grouping(category) = 0 AS by_category,
       order_year, country, category, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue, count(*) AS lines,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers
FROM (SELECT f.*, CAST(year(order_date) AS INTEGER) AS order_year, country, category
      FROM fact_sales f LEFT JOIN dim_customers USING (customer_key) LEFT JOIN dim_products USING (product_key)) s
GROUP BY CUBE (order_year, country, category)"""

RECONCILE_REVENUE_SQL = f"""{WAREHOUSE_WITH}
, cleansed AS (SELECT year(sls_order_dt) AS y, coalesce(sum(sls_sales), 0) AS s FROM silver_sales GROUP BY 1),
delivered AS (SELECT year(d) AS y, coalesce(sum(s), 0) AS s FROM (
    SELECT sls_sales AS s, CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8
      THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS d FROM crm_sales_details) r GROUP BY 1),
numbered AS (SELECT *, row_number() OVER (PARTITION BY sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt,
    sls_due_dt, sls_sales, sls_quantity, sls_price) AS copy FROM crm_sales_details),
surplus AS (SELECT year(sls_order_dt) AS y, sum(sls_sales) AS s
  FROM ({SILVER_SALES_SQL.replace("crm_sales_details", "(SELECT * FROM numbered WHERE copy > 1)")}) r GROUP BY 1),
reported AS (SELECT year(order_date) AS y, coalesce(sum(sales_amount), 0) AS s,
    coalesce(sum(sales_amount) FILTER (WHERE product_key IS NULL), 0) AS no_product,
    coalesce(sum(sales_amount) FILTER (WHERE customer_key IS NULL), 0) AS no_customer FROM fact_sales GROUP BY 1)
SELECT CAST(r.y AS INTEGER) AS order_year, CAST(d.s AS BIGINT) AS delivered, CAST(c.s - d.s AS BIGINT) AS repair_effect,
       CAST(r.s - c.s AS BIGINT) AS fanout_effect, CAST(r.s AS BIGINT) AS reported, CAST(r.no_product AS BIGINT) AS no_product,
       CAST(r.no_customer AS BIGINT) AS no_customer, CAST(coalesce(u.s, 0) AS BIGINT) AS repeated_lines
FROM reported r JOIN cleansed c ON c.y IS NOT DISTINCT FROM r.y JOIN delivered d ON d.y IS NOT DISTINCT FROM r.y
LEFT JOIN surplus u ON u.y IS NOT DISTINCT FROM r.y"""
