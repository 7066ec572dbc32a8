"""Invariants of the warehouse that hold for any input."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions import cleanse as C
from ledgerline.operators.ordering import derive_validity
from ledgerline.plans import gold as G
from ledgerline.plans.layers import Layers

from tables import data_dir
from oracle import duckdb_rows


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_ignore_input_partitioning(spark):
    layers = Layers.from_sources(spark, data_dir("sf0.01"))
    silver = layers.silver_tables()
    shuffled = {k: v.repartition(7, F.rand(11)) for k, v in silver.items()}
    for build in (lambda s: G.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
                  lambda s: G.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])):
        assert sorted_rows(build(silver)) == sorted_rows(build(shuffled))


def test_surrogate_keys_are_one_to_n(spark):
    layers = Layers.from_sources(spark, data_dir("odd"))
    for name, key in [("dim_customers", "customer_key"), ("dim_products", "product_key")]:
        df = layers.gold(name)
        stats = df.agg(F.min(key), F.max(key), F.countDistinct(key), F.count(F.lit(1))).first()
        assert tuple(stats) == (1, stats[3], stats[3], stats[3])


def test_fact_rows_follow_dimension_fan_out(spark):
    source = data_dir("odd")
    fact = Layers.from_sources(spark, source).gold("fact_sales")
    _, [(expected,)] = duckdb_rows(f"""{G.WAREHOUSE_WITH}
        SELECT sum(greatest(1, coalesce(p.n, 0)) * greatest(1, coalesce(c.n, 0)))
        FROM silver_sales s
        LEFT JOIN (SELECT upper(rtrim(product_number, ' ')) AS k, count(*) AS n FROM dim_products
                   GROUP BY 1) p ON upper(rtrim(s.sls_prd_key, ' ')) = p.k
        LEFT JOIN (SELECT customer_id AS k, count(*) AS n FROM dim_customers GROUP BY 1) c
               ON s.sls_cust_id = c.k""", source)
    assert fact.count() == expected


def test_one_open_version_per_raw_key(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/crm_prd_info.parquet")
    dated = raw.filter(F.col("prd_start_dt").isNotNull() & F.col("prd_key").isNotNull())
    ranged = derive_validity(dated, "prd_key", "prd_start_dt", "prd_end_dt", ["prd_id"])
    open_versions = (ranged.filter(F.col("prd_end_dt").isNull()).groupBy("prd_key").count()
                     .filter(F.col("count") != 1))
    assert open_versions.count() == 0
    assert ranged.select("prd_key").distinct().count() == dated.select("prd_key").distinct().count()


def python_int_date(v):
    if v is None or v == 0 or len(str(v)) != 8:
        return None
    try:
        return dt.datetime.strptime(str(v), "%Y%m%d").date()
    except ValueError:
        return None


def python_repair(s, q, p):
    expected = None if q is None or p is None else q * abs(p)
    amount = expected if (s is None or s <= 0 or (expected is not None and s != expected)) else s
    if p is None or p <= 0:
        price = None if (s is None or q in (None, 0)) else int(s / q)
    else:
        price = p
    return amount, price


ints = st.one_of(st.none(), st.integers(min_value=-2000, max_value=2000))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-99999999, max_value=999999999),
                          st.dates(dt.date(1000, 1, 1), dt.date(9999, 12, 31)).map(
                              lambda d: int(d.strftime("%Y%m%d"))),
                          st.integers(min_value=10000000, max_value=99999999)),
                min_size=1, max_size=40))
def test_parse_int_date_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r[0] for r in df.select(C.parse_int_date("v")).collect()]
    assert got == [python_int_date(v) for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(ints, ints, ints), min_size=1, max_size=40))
def test_repair_matches_python(spark, triples):
    df = spark.createDataFrame(triples, "s int, q int, p int")
    amount, price = C.repair_measures("s", "q", "p")
    got = [tuple(r) for r in df.select(amount, price).collect()]
    assert got == [python_repair(*t) for t in triples]


texts = st.text(alphabet=st.sampled_from(list("deDEusUSAa \r\n\tFfMmx")), max_size=8)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=30))
def test_country_rule_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    once = df.select(C.standardize_values("c", C.COUNTRY, keep_unmatched=True).alias("c"))
    twice = once.select(C.standardize_values("c", C.COUNTRY, keep_unmatched=True).alias("c"))
    assert [r[0] for r in twice.collect()] == [r[0] for r in once.collect()]
