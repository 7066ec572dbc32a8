"""Golden multi-row cases for the relational operators and generic checks."""

from pyspark.sql import functions as F
from ledgerline.operators import quality as Q
from ledgerline.operators.relational import (distinct_values, enrich, filter_rows, group_count,
                                             project_rename, sort_rows, unmatched_keys)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_unmatched_keys_ignore_null_parents(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (None,)], "k int")
    assert rows(unmatched_keys(child, F.col("k"), parent, F.col("k"))) == [(2,)]
    assert rows(unmatched_keys(child, F.col("k"), parent, F.col("k"), null_aware=True)) == []


def test_primary_key_check(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    assert rows(Q.check_primary_key(df, "k")) == sorted([(1, 2), (None, 1)], key=repr)


def test_whitespace_check_both_ends(spark):
    df = spark.createDataFrame([(" a",), ("a ",), ("a",), (None,), ("a\t",)], "x string")
    assert rows(Q.check_whitespace(df, ["x"])) == [(" a",), ("a ",)]


def test_hidden_characters(spark):
    df = spark.createDataFrame([("DE\r",), ("DE ",), (" DE",), (None,)], "c string")
    assert rows(Q.check_hidden_characters(df, "c")) == [(" DE", 3, 2), ("DE\r", 3, 2)]


def test_int_date_check_shows_zero_as_null(spark):
    df = spark.createDataFrame([(0,), (20240101,), (1234,), (20600101,), (None,), (-5,)], "d int")
    assert rows(Q.check_int_dates(df, "d")) == sorted([(None,), (1234,), (20600101,), (-5,)], key=repr)


def test_small_relational_helpers(spark):
    df = spark.createDataFrame([(2, "b"), (None, "a"), (1, "a"), (1, "a")], "n int, s string")
    assert [tuple(r) for r in sort_rows(df, ["n", "s"]).collect()] == [
        (None, "a"), (1, "a"), (1, "a"), (2, "b")]
    assert rows(distinct_values(df, ["s"])) == [("a",), ("b",)]
    assert rows(group_count(df, ["s"], having=F.col("row_count") > 1)) == [("a", 3)]
    assert rows(filter_rows(df, F.col("n") > 1)) == [(2, "b")]
    assert project_rename(df, {"label": "s", "number": "n"}).columns == ["label", "number"]


def test_fact_orphans_flag_each_side(spark):
    fact = spark.createDataFrame([(1, 10), (2, None), (None, 10), (9, 11)], "p bigint, c bigint")
    products = spark.createDataFrame([(1,), (2,)], "p bigint")
    customers = spark.createDataFrame([(10,), (11,)], "c bigint")
    out = Q.check_fact_orphans(fact, [("p", products, "missing_product"),
                                      ("c", customers, "missing_customer")])
    assert rows(out) == sorted([(2, None, False, True), (None, 10, True, False),
                                (9, 11, True, False)], key=repr)


def test_top_by_keeps_ties_at_the_cut(spark):
    from ledgerline.plans.reports import top_by
    df = spark.createDataFrame([(1, 10), (2, 9), (3, 9), (4, 8), (5, 1)], "k int, v bigint")
    assert rows(top_by(df, "v", 2)) == sorted([(9, 2, 2), (9, 3, 2), (10, 1, 1)], key=repr)
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 3)], "k int, v bigint")
    assert rows(top_by(df, "v", 1)) == sorted([(5, 1, 1), (5, 2, 1)], key=repr)
    assert rows(top_by(df, "v", 10)) == sorted([(3, 3, 3), (5, 1, 1), (5, 2, 1)], key=repr)


def test_customer_dimension_same_with_plain_joins(spark, monkeypatch):
    from tables import data_dir
    from ledgerline.operators import relational
    from ledgerline.plans import gold
    from ledgerline.plans.layers import Layers

    layers = Layers.from_sources(spark, data_dir("odd"))
    split = rows(gold.dim_customers_rows(*layers.customer_rows_inputs()))
    monkeypatch.setattr(gold, "enrich", lambda *args, repeated_keys=False: relational.enrich(*args))
    assert rows(gold.dim_customers_rows(*layers.customer_rows_inputs())) == split
