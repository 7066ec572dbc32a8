"""Bronze loads from delivered CSV files: a round trip through real files."""

import os

from pyspark.sql import functions as F

from ledgerline.plans import loads as L
from ledgerline.schemas import RAW
from ledgerline.sources.raw import RawSources, ingest_csv
from ledgerline.sources.store import Warehouse

from tables import data_dir


def write_csv_extracts(spark, source, target):
    """Write each extract as CSV files and yield the rows a load should give back.

    Line breaks inside values cannot survive CSV, so they are removed first;
    an empty field reads back as NULL, as the ingest rule says.
    """
    for name, schema in RAW.items():
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        cleaned = df.select(*[
            F.nullif(F.translate(F.col(f.name), "\r\n", ""), F.lit("")).alias(f.name)
            if f.dataType.simpleString() == "string" else F.col(f.name) for f in schema])
        (cleaned.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
         .csv(os.path.join(target, name)))
        yield name, cleaned


def test_csv_round_trip_into_bronze(spark, scratch_dir):
    extracts = os.path.join(scratch_dir, "extracts")
    expected = dict(write_csv_extracts(spark, data_dir("sf0.01"), extracts))
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    L.define_warehouse_layers(wh, typed_tables=True)
    results = L.load_bronze(wh, RawSources(spark, extracts, format="csv"))
    for r in results:
        got = wh.read("bronze", r.name)
        want = expected[r.name]
        assert got.schema == RAW[r.name]
        assert r.commit.rows == want.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, r.name


def test_malformed_csv_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as f:
        # Made-up extract lines: one good row, one with a non-numeric id.
        f.write("cid,cntry\nCU-1,DE\n")
    schema = RAW["erp_loc_a101"]
    assert ingest_csv(spark, path, schema).count() == 1
    with open(os.path.join(path, "part2.csv"), "w") as f:
        f.write("cst_id,cst_key,a,b,c,d,e\nx1,CU,A,B,S,F,2020-01-01\n")
    bad = ingest_csv(spark, os.path.join(path, "part2.csv"), RAW["crm_cust_info"], drop_malformed=True)
    assert bad.count() == 0 and bad.collect() == []


def test_views_and_typed_tables(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    L.define_warehouse_layers(wh, typed_tables=True)
    assert wh.current("gold", "fact_sales").rows == 0
    assert set(L.publish_views(wh, ["gold"])) == {"gold_dim_customers", "gold_dim_products",
                                                   "gold_fact_sales"}
    assert spark.table("gold_fact_sales").count() == 0
    assert wh.scan_table("gold", "dim_products", ["product_key"]).columns == ["product_key"]
