"""Delivery parsing against a brute-force reading of the same lines with Python's csv module."""

import csv
import datetime as dt
import re

from ledgerline.plans import deliveries
from ledgerline.schemas import DELIVERY_EXTRACTS, RAW

from tables import data_dir


def brute_force(lines):
    """(file, line) -> (extract, status, typed fields) following the delivery rules."""
    result = {}
    for file_name, line_no, line in lines:
        body = line[:-1] if line.endswith("\r") else line
        if line_no == 1 or body == "":
            continue
        m = re.search(r"([^/]+)_[0-9]+\.csv$", file_name)
        extract = m.group(1) if m else None
        fields = [f if f != "" else None for f in next(csv.reader([body]))]
        schema = RAW.get(DELIVERY_EXTRACTS.get(extract, ""), None)
        ok = schema is not None and len(fields) == len(schema)
        typed = []
        if ok:
            for value, field in zip(fields, schema):
                t = field.dataType.simpleString()
                if value is None:
                    typed.append(None)
                elif t in ("bigint", "int"):
                    bound = 2 ** 63 if t == "bigint" else 2 ** 31
                    good = re.fullmatch(r"-?[0-9]+", value) and -bound <= int(value) < bound
                    ok = ok and bool(good)
                    typed.append(int(value) if good else None)
                elif t == "date":
                    try:
                        good = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value)
                        typed.append(dt.date.fromisoformat(value) if good else None)
                        ok = ok and bool(good)
                    except ValueError:
                        ok = False
                else:
                    ok = ok and len(value) <= 50
                    typed.append(value)
        result[(file_name, line_no)] = (extract, "loaded" if ok else "rejected", tuple(typed))
    return result


def test_classification_and_typed_rows(spark):
    source = data_dir("sf0.01")
    lines = [tuple(r) for r in deliveries.delivery_lines(spark, source).collect()]
    expected = brute_force(lines)
    status = {(r["file_name"], r["line_no"]): (r["extract"], r["status"])
              for r in deliveries.ingest_delivery_files(spark, source).collect()}
    assert status == {k: v[:2] for k, v in expected.items()}
    customers = {(r[0], r[1]): tuple(r[2:]) for r in deliveries.parse_customer_delivery(spark, source).collect()}
    assert customers == {k: v[2] for k, v in expected.items()
                         if v[0] == "cust_info" and v[1] == "loaded"}
    locations = {(r[0], r[1]): tuple(r[2:]) for r in deliveries.parse_location_delivery(spark, source).collect()}
    assert locations == {k: v[2] for k, v in expected.items()
                         if v[0] == "loc_a101" and v[1] == "loaded"}
    for r in deliveries.delivery_load_report(spark, source).collect():
        assert r["loaded"] + r["rejected"] == r["data_lines"]


def test_odd_lines(spark):
    # Made-up delivery lines for the test: quoting, CR endings, bad ids and dates.
    lines = spark.createDataFrame([
        ("in/cust_info_0001.csv", 1, "cst_id,cst_key,a,b,c,d,e\r"),
        ("in/cust_info_0001.csv", 2, '7,CU1,"Ann, Jr", Lee ,S,F,2020-02-29\r'),
        ("in/cust_info_0001.csv", 3, "8x,CU2,A,B,S,F,2020-01-01\r"),
        ("in/cust_info_0001.csv", 4, "\r"),
        ("in/cust_info_0001.csv", 5, "9,CU3,A,B,S,F,2021-02-29\r"),
        ("in/cust_info_0001.csv", 6, ",CU4,,,,,\r"),
        ("in/cust_info_0001.csv", 7, '9,CU5,27" wheel,B" C,S,F,2021-02-01\r'),
        ("in/loc_a101_0001.csv", 2, "CU-1,DE,extra\r"),
        ("in/loc_a101_0001.csv", 3, "CU-2," + "x" * 51),
        ("in/unknown_0001.csv", 2, "a,b"),
    ], "file_name string, line_no bigint, line string")
    from ledgerline.sources import delivery as D
    classified = D.classify_lines(lines)
    status = {(r["file_name"], r["line_no"]): r["status"] for r in classified.collect()}
    assert status == {
        ("in/cust_info_0001.csv", 2): "loaded", ("in/cust_info_0001.csv", 3): "rejected",
        ("in/cust_info_0001.csv", 5): "rejected", ("in/cust_info_0001.csv", 6): "loaded",
        ("in/cust_info_0001.csv", 7): "loaded",
        ("in/loc_a101_0001.csv", 2): "rejected", ("in/loc_a101_0001.csv", 3): "rejected",
        ("in/unknown_0001.csv", 2): "rejected"}
    report = {r["file_name"]: tuple(r)[1:] for r in D.load_report(lines.unionByName(
        spark.createDataFrame([("in/px_cat_g1v2_0002.csv", 1, "id,cat,subcat,maintenance\r")],
                              "file_name string, line_no bigint, line string"))).collect()}
    assert report["in/cust_info_0001.csv"] == ("cust_info", 5, 3, 2)
    assert report["in/px_cat_g1v2_0002.csv"] == ("px_cat_g1v2", 0, 0, 0)
    rows = {r["line_no"]: r for r in D.loaded_rows(classified, "cust_info").collect()}
    assert rows[2]["cst_lastname"] == " Lee " and rows[2]["cst_firstname"] == "Ann, Jr"
    assert rows[2]["cst_create_date"] == dt.date(2020, 2, 29)
    assert (rows[7]["cst_firstname"], rows[7]["cst_lastname"]) == ('27" wheel', 'B" C')
    assert rows[6]["cst_id"] is None and rows[6]["cst_firstname"] is None
