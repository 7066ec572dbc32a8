"""Golden cases for the row-local cleansing expressions."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions import cleanse as C


def values(spark, col_type, items, expr):
    df = spark.createDataFrame([(v,) for v in items], f"x {col_type}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_trim_keeps_tabs(spark):
    assert values(spark, "string", ["  Ann ", "Ann\t", None], C.trim_text) == ["Ann", "Ann\t", None]


def test_strip_line_breaks(spark):
    assert values(spark, "string", [" a\r\nb \r"], C.strip_line_breaks) == ["ab"]


def test_decode_marital_and_gender(spark):
    marital = values(spark, "string", [" s ", "M", "X", "M\r", None],
                     lambda c: C.decode_values(c, C.MARITAL_STATUS))
    assert marital == ["Single", "Married", "n/a", "n/a", "n/a"]
    gender = values(spark, "string", ["f", "M", "Male", ""], lambda c: C.decode_values(c, C.CRM_GENDER))
    assert gender == ["Female", "Male", "n/a", "n/a"]
    line = values(spark, "string", ["M ", "R", "s", "T", None],
                  lambda c: C.decode_values(c, C.PRODUCT_LINE))
    assert line == ["Mountain", "Road", "Other Sales", "Touring", "n/a"]


def test_standardize_gender_and_country(spark):
    gen = values(spark, "string", [" female ", "M\r\n", "U", "", None],
                 lambda c: C.standardize_values(c, C.ERP_GENDER))
    assert gen == ["Female", "Male", "n/a", "n/a", "n/a"]
    country = values(spark, "string", ["DE\r", "de", "USA", " \r", None, "Spain\r", "united kingdom"],
                     lambda c: C.standardize_values(c, C.COUNTRY, keep_unmatched=True))
    assert country == ["Germany", "Germany", "United States", "n/a", "n/a", "Spain\r",
                       "United Kingdom"]


def test_restrict_domain(spark):
    got = values(spark, "string", ["Yes\r", "no", "?", None],
                 lambda c: C.restrict_domain(c, C.MAINTENANCE))
    assert got == ["Yes", "No", None, None]


def test_split_composite_key(spark):
    df = spark.createDataFrame([("AB-CD-XY-100",), ("AB-C",), (None,)], "k string")
    cat, rest = C.split_composite_key("k")
    assert [tuple(r) for r in df.select(cat, rest).collect()] == [
        ("AB_CD", "XY-100"), ("AB_C", ""), (None, None)]


def test_strip_prefix_and_separators(spark):
    got = values(spark, "string", ["NASCU01", "nasCU01", "CU01", "NASNAS1"],
                 lambda c: C.strip_prefix(c, "NAS"))
    assert got == ["CU01", "CU01", "CU01", "NAS1"]
    assert values(spark, "string", ["CU-00-01"], C.remove_separators) == ["CU0001"]


def test_fill_missing(spark):
    assert values(spark, "int", [None, -3], lambda c: C.fill_missing(c, 0)) == [0, -3]


def test_parse_int_date(spark):
    got = values(spark, "int", [20240229, 0, 1234, 202402291, None, 20240230, -1],
                 C.parse_int_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_null_future_dates(spark):
    as_of = dt.datetime(2026, 1, 1)
    got = values(spark, "date", [dt.date(2999, 1, 1), dt.date(2026, 1, 1), dt.date(1916, 1, 1)],
                 lambda c: C.null_future_dates(c, as_of))
    assert got == [None, dt.date(2026, 1, 1), dt.date(1916, 1, 1)]


def test_repair_measures(spark):
    cases = [  # (sales, quantity, price) -> (new sales, new price)
        ((10, 2, 5), (10, 5)), ((None, 2, 5), (10, 5)), ((-10, 2, 5), (10, 5)),
        ((11, 2, 5), (10, 5)), ((10, 2, -5), (10, 5)), ((7, 2, None), (7, 3)),
        ((-7, 2, None), (None, -3)), ((30, 2, -5), (10, 15)), ((None, 2, -5), (10, None)),
        ((10, 2, 0), (0, 5)), ((10, 0, None), (10, None)), ((10, None, 5), (10, 5)),
        ((-2**31, -1, None), (None, None)), ((1, 2**31 - 1, 2), (None, 2)),
    ]
    df = spark.createDataFrame([c[0] for c in cases], "s int, q int, p int")
    amount, price = C.repair_measures("s", "q", "p")
    got = [tuple(r) for r in df.select(amount, price).collect()]
    assert got == [c[1] for c in cases]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Female", "Male"), ("n/a", "Male"), ("n/a", None)], "a string, b string")
    got = [r[0] for r in df.select(C.prefer_source("a", "b")).collect()]
    assert got == ["Female", "Male", "n/a"]


def test_parse_int_date_strict_raises_on_impossible_day(spark):
    import pytest
    ok = spark.createDataFrame([(20240229,), (0,), (1234,)], "v int")
    assert [r[0] for r in ok.select(C.parse_int_date("v", strict=True)).collect()] == [
        dt.date(2024, 2, 29), None, None]
    bad = spark.createDataFrame([(20240230,)], "v int")
    with pytest.raises(Exception):
        bad.select(C.parse_int_date("v", strict=True)).collect()
