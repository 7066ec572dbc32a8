"""Atomic table replacement, failure handling, resumable refresh and stream restarts."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import loads as L
from ledgerline.sources.raw import RawSources
from ledgerline.sources.store import Warehouse
from ledgerline.streaming import jobs as S

from tables import data_dir


def test_failed_replace_keeps_previous_contents(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.replace("bronze", "t", spark.range(5))
    failing = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        wh.replace("bronze", "t", failing)
    assert sorted(r.id for r in wh.read("bronze", "t").collect()) == list(range(5))
    assert wh.current("bronze", "t").rows == 5


def test_tables_are_stored_compactly(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.replace("bronze", "t", spark.range(5))
    assert all(".zstd." in f for f in wh.read("bronze", "t").inputFiles())


class FailingSources(RawSources):
    """Sources whose sales extract fails while it is being written."""

    def table(self, name):
        df = super().table(name)
        if name == "crm_sales_details":
            return df.withColumn("sls_quantity", F.when(
                F.col("sls_ord_num").isNotNull(), F.raise_error(F.lit("lost"))
            ).otherwise(F.col("sls_quantity")))
        return df


def snapshot(wh):
    tables = {}
    for layer in ["bronze", "silver", "gold"]:
        for name in os.listdir(os.path.join(wh.root, layer)):
            df = wh.read(layer, name)
            tables[(layer, name)] = sorted(map(tuple, df.collect()), key=repr)
    return tables


def test_interrupted_refresh_resumes_to_the_same_tables(spark, scratch_dir):
    source = data_dir("sf0.001")
    whole = Warehouse(spark, os.path.join(scratch_dir, "whole"))
    report = L.refresh(whole, RawSources(spark, source))
    assert len(report) == 15

    broken = Warehouse(spark, os.path.join(scratch_dir, "broken"))
    with pytest.raises(Exception):
        L.refresh(broken, FailingSources(spark, source))
    assert broken.exists("bronze", "crm_prd_info")
    assert not broken.exists("bronze", "crm_sales_details")
    assert os.listdir(os.path.join(broken.root, "_errors"))

    resumed = L.refresh(broken, RawSources(spark, source), resume=True)
    assert sorted(resumed) == sorted(report)
    assert snapshot(broken) == snapshot(whole)


def test_rerun_gives_same_tables(spark, scratch_dir):
    source = data_dir("sf0.001")
    wh = Warehouse(spark, scratch_dir)
    first = L.refresh(wh, RawSources(spark, source))
    before = snapshot(wh)
    second = L.refresh(wh, RawSources(spark, source))
    assert first == second and snapshot(wh) == before


def test_stream_restart_neither_loses_nor_duplicates(spark, scratch_dir):
    source = data_dir("sf0.01")
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch_dir)
    sales = spark.read.parquet(os.path.join(source, "crm_sales_details.parquet"))
    # Stage the extract as several files that arrive in two deliveries.
    staged = os.path.join(scratch_dir, "staged")
    sales.repartition(6).write.parquet(staged)
    parts = sorted(p for p in os.listdir(staged) if p.endswith(".parquet"))
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    for i, p in enumerate(parts[:3]):
        shutil.copy(os.path.join(staged, p), os.path.join(landing, f"crm_sales_details_{i}.parquet"))
    S.stream_silver_sales(wh, landing, files_per_batch=1)
    S.stream_daily_sales(wh, landing, files_per_batch=1)
    for i, p in enumerate(parts[3:], start=3):
        shutil.copy(os.path.join(staged, p), os.path.join(landing, f"crm_sales_details_{i}.parquet"))
    S.stream_silver_sales(wh, landing, files_per_batch=1)
    S.stream_daily_sales(wh, landing, files_per_batch=1)

    from ledgerline.plans.silver import silver_sales
    expected = silver_sales(sales)
    got = wh.read("silver", "crm_sales_details_stream")
    assert got.count() == sales.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    daily = expected.filter(F.col("sls_order_dt").isNotNull()).groupBy(
        F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("long").alias("revenue"))
    stored = wh.read("gold", "daily_sales")
    assert stored.exceptAll(daily).count() == 0 and daily.exceptAll(stored).count() == 0

    # A replayed batch id is skipped.
    before = wh.current("silver", "crm_sales_details_stream").rows
    assert not wh.append_batch("silver", "crm_sales_details_stream", expected.limit(3), 0, "0")
    assert wh.current("silver", "crm_sales_details_stream").rows == before


def test_latest_customers_independent_of_batches(spark, scratch_dir):
    source = data_dir("sf0.01")
    customers = spark.read.parquet(os.path.join(source, "crm_cust_info.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    # Stage the extract as several files in shuffled order.
    staged = os.path.join(scratch_dir, "staged")
    customers.orderBy(F.rand(3)).repartition(4).write.parquet(staged)
    for i, p in enumerate(sorted(p for p in os.listdir(staged) if p.endswith(".parquet"))):
        shutil.copy(os.path.join(staged, p), os.path.join(landing, f"crm_cust_info_{i}.parquet"))
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    S.stream_latest_customers(wh, landing, files_per_batch=1)
    from ledgerline.plans.silver import silver_customers
    expected = silver_customers(customers)
    got = S.latest_customers(wh)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert wh.current("silver", "crm_cust_info_latest").rows == wh.read("silver", "crm_cust_info_latest").count() == expected.count()


def test_streams_read_folders_and_notice_a_replaced_extract(spark, scratch_dir):
    from ledgerline.plans.silver import silver_customers, silver_sales
    source, extract = data_dir("sf0.001"), os.path.join(scratch_dir, "landing", "crm_sales_details.parquet")
    sales = spark.read.parquet(os.path.join(source, "crm_sales_details.parquet"))
    customers = spark.read.parquet(os.path.join(source, "crm_cust_info.parquet"))
    landing, wh = os.path.dirname(extract), Warehouse(spark, os.path.join(scratch_dir, "wh"))

    def check(rows, people):
        for _ in range(2):  # the second run finds nothing new
            S.stream_silver_sales(wh, landing)
            S.stream_daily_sales(wh, landing)
            S.stream_latest_customers(wh, landing)
        got, expected = wh.read("silver", "crm_sales_details_stream"), silver_sales(rows)
        assert got.exceptAll(expected).count() == 0 == expected.exceptAll(got).count()
        assert wh.read("gold", "daily_sales").agg(F.sum("lines")).first()[0] == expected.where("sls_order_dt is not null").count()
        got, expected = S.latest_customers(wh), silver_customers(people)
        assert got.exceptAll(expected).count() == 0 == expected.exceptAll(got).count()

    sales.limit(1000).repartition(3).write.parquet(extract)
    people = os.path.join(landing, "crm_cust_info.parquet")
    customers.limit(50).write.parquet(people)
    check(spark.read.parquet(extract), spark.read.parquet(people))
    sales.write.mode("append").parquet(extract)
    check(spark.read.parquet(extract), spark.read.parquet(people))
    sales.repartition(2).write.mode("overwrite").parquet(extract)
    customers.write.mode("overwrite").parquet(people)
    check(sales, customers)


def test_batches_are_merged_exactly_once(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)

    def merge(ids, batch, stream="s"):
        rows = spark.createDataFrame([(i, batch) for i in ids], "id long, batch long")
        return wh.merge_batch("silver", "t", rows, lambda df: df.groupBy("id").agg(F.max("batch").alias("batch")), batch, stream)

    assert merge(range(100), 0)
    assert merge([7], 1) and not merge([8], 1)
    assert merge([], 2)
    assert {r.id: r.batch for r in wh.read("silver", "t").collect()} == {i: int(i == 7) for i in range(100)}
    assert wh.current("silver", "t").rows == 100
    assert merge([1], 0, "another") and wh.read("silver", "t").count() == 1


def test_a_stream_folds_its_many_small_parts(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(S, "PARTS_KEPT", 2)
    sales = spark.read.parquet(f"{data_dir('sf0.001')}/crm_sales_details.parquet")
    wh, rows = Warehouse(spark, f"{scratch_dir}/wh"), 0
    for i in range(4):
        sales.limit(10 + i).coalesce(1).write.parquet(f"{scratch_dir}/landing/crm_sales_details_{i}.parquet")
        rows += 10 + i
        S.stream_silver_sales(wh, f"{scratch_dir}/landing")
        commit = wh.current("silver", "crm_sales_details_stream", refresh=True)
        assert commit.rows == wh.read("silver", "crm_sales_details_stream").count() == rows
        assert len(commit.parts) <= 2


def test_delivery_ingest_stores_each_line_once(spark, scratch_dir):
    from ledgerline.plans.deliveries import delivery_lines
    from ledgerline.sources import delivery as D
    lines = delivery_lines(spark, data_dir("sf0.01"))
    first = lines.select(F.min("file_name")).first()[0]
    wh = Warehouse(spark, scratch_dir)
    L.ingest_deliveries(wh, lines.where(F.col("file_name") == first))
    for _ in range(2):
        L.ingest_deliveries(wh, lines)
    loaded, rejected = D.load_report(lines).agg(F.sum("loaded"), F.sum("rejected")).first()
    assert sum(wh.current("bronze", t).rows for t in L.SOURCE_TABLES) == loaded
    assert wh.current("quality", L.QUARANTINE).rows == rejected
    stored = wh.read("quality", L.QUARANTINE)
    assert stored.join(lines, ["file_name", "line_no", "line"]).count() == rejected  # kept as delivered


def test_only_new_and_changed_files_are_parsed(spark, scratch_dir, monkeypatch):
    from ledgerline.sources import delivery as D
    # Made-up lines of two customer files and one of locations.
    head = [("in/cust_info_0000.csv", 1, "header"), ("in/cust_info_0001.csv", 1, "header"), ("in/loc_a101_0000.csv", 1, "header")]
    first = [("in/cust_info_0000.csv", 2, "1,CU1,A,B,S,F,2020-01-01"), ("in/loc_a101_0000.csv", 2, "CU-1,DE")]
    more = [("in/cust_info_0001.csv", 2, "2,CU2,A,B,S,F,2020-01-01"), ("in/cust_info_0001.csv", 3, "x,CU2,A,B,S,F,2020-01-01")]
    changed = [("in/cust_info_0000.csv", 2, "3,CU3,A,B,S,F,2020-01-01"), *more]  # and no locations any more
    parsed, classify = [], D.classify_lines

    def counted(lines):
        parsed.append({r.file_name for r in lines.collect()})
        return classify(lines)

    monkeypatch.setattr(D, "classify_lines", counted)
    wh = Warehouse(spark, scratch_dir)
    for state, (rows, customers, places, rejected) in enumerate([
            (first, [1], 1, 0), (first, [1], 1, 0), (first + more, [1, 2], 1, 1), (changed, [2, 3], 0, 1)]):
        L.ingest_deliveries(wh, spark.createDataFrame(head + rows, "file_name string, line_no long, line string"), str(max(1, state)))
        assert sorted(r.cst_id for r in wh.read("bronze", "crm_cust_info").collect()) == customers
        assert wh.read("bronze", "erp_loc_a101").count() == wh.current("bronze", "erp_loc_a101").rows == places
        assert wh.read("quality", L.QUARANTINE).count() == rejected
    names = {r[0] for r in head}
    assert parsed == [names, {"in/cust_info_0001.csv"}, {"in/cust_info_0000.csv"}]


def test_an_ingest_that_fails_changes_no_table(spark, scratch_dir, monkeypatch):
    from ledgerline.sources import delivery as D
    kind = "file_name string, line_no long, line string"
    wh = Warehouse(spark, scratch_dir)
    L.ingest_deliveries(wh, spark.createDataFrame([("loc_a101_0000.csv", 2, "CU-1,DE")], kind))
    both = spark.createDataFrame([("loc_a101_0000.csv", 2, "CU-1,DE"), ("loc_a101_0001.csv", 2, "CU-2,DE"), ("loc_a101_0001.csv", 3, "x")], kind)
    with monkeypatch.context() as patch:
        patch.setattr(D, "quarantine", lambda classified: classified.select(F.raise_error(F.lit("made up for the test"))))
        with pytest.raises(Exception, match="made up"):
            L.ingest_deliveries(wh, both)
    assert Warehouse(spark, scratch_dir).read("bronze", "erp_loc_a101").count() == 1
    L.ingest_deliveries(wh, both)
    assert Warehouse(spark, scratch_dir).read("bronze", "erp_loc_a101").count() == 2


def test_warehouse_from_a_whole_delivery(spark):
    from ledgerline.plans import deliveries, gold
    source = data_dir("sf0.01")
    own = L.warehouse_for(spark, source)
    before = gold.fact_sales_query(spark, source).count()
    fact = deliveries.refresh_from_delivery(spark, source)
    again = deliveries.refresh_from_delivery(spark, source)
    assert fact.count() > 0 and fact.exceptAll(again).count() == 0 == again.exceptAll(fact).count()
    sales = deliveries.delivery_lines(spark, source, deliveries.OTHER_LINES_TABLE).where("file_name like '%sales_details%'")
    assert fact.select("order_number").distinct().join(
        sales.select(F.split("line", ",")[0].alias("order_number")), "order_number", "left_anti").count() == 0
    assert own.read("gold", "fact_sales").count() == before


def test_load_records_keep_total_times_and_whole_errors(spark, scratch_dir):
    shutil.copytree(data_dir("sf0.001"), os.path.join(scratch_dir, "source"))
    source = os.path.join(scratch_dir, "source")
    report = {r.layer: r for r in L.load_durations(spark, source).collect()}
    rows = sum(r.rows_loaded for r in L.load_bronze_query(spark, source).collect())
    assert set(report) == {"bronze", "silver"} and report["bronze"].rows_loaded == rows
    assert all(r.tables_loaded == 6 and r.total_seconds >= r.slowest_seconds >= 0 for r in report.values())
    warehouse = L.warehouse_for(spark, source)
    with pytest.raises(Exception):
        L.load_bronze(warehouse, FailingSources(spark, source))
    failed = warehouse.load_records(L.LOAD_RECORD).where("not succeeded").collect()
    assert len(failed) == 1 and "lost" in failed[0].error


def test_a_raised_rule_version_rebuilds_the_table_and_what_it_feeds(spark, scratch_dir, monkeypatch):
    warehouse = Warehouse(spark, scratch_dir)
    sources = RawSources(spark, data_dir("sf0.001"))
    L.refresh(warehouse, sources)

    def versions():
        return {(layer, n): warehouse.current(layer, n, refresh=True).version
                for layer, names in (("silver", L.SOURCE_TABLES), ("gold", L.GOLD_TABLES)) for n in names}

    before = versions()
    monkeypatch.setitem(L.RULE_VERSIONS["silver"], "erp_px_cat_g1v2", 2)
    L.refresh(warehouse, sources, resume=True)
    after = versions()
    assert {k for k in before if after[k] != before[k]} == {
        ("silver", "erp_px_cat_g1v2"), ("gold", "dim_products"), ("gold", "fact_sales")}


def test_refresh_leaves_no_intermediate_tables(spark, scratch_dir):
    from ledgerline.session import checkpoint_dir

    def left():
        folder = checkpoint_dir(spark).removeprefix("file:") + "/ledgerline-numbering"
        return set(os.listdir(folder)) if os.path.exists(folder) else set()

    before = left()
    L.refresh(Warehouse(spark, scratch_dir), RawSources(spark, data_dir("sf0.001")))
    assert left() == before


def test_quality_suite_counts_violations(spark, scratch_dir):
    # Made-up extracts for the test: few rows, with known faults.
    import datetime as dt
    from ledgerline.schemas import RAW
    day = dt.datetime(2020, 1, 1)
    rows = {
        "crm_cust_info": [(1, "CU1", "Ann", "Lee", "S", "F", day.date()), (1, "CU1", "Ann", "Lee", "S", "F", day.date()),
                          (None, "CU2", "Bo", "Ray", "M", "M", day.date())],
        "crm_prd_info": [(1, "AA-BB-P1", " padded", -5, "M", day, None)],
        "crm_sales_details": [("SO1", "P1", 1, 20200105, 20200101, 20200110, 10, 1, 10),
                              ("SO2", "P9", 7, 20200101, 20200105, 0, 10, 1, 10),
                              ("SO3", "P1", 1, 20200101, 20200105, 20200110, 5, 2_000_000_000, 2_000_000_000)],
        "erp_cust_az12": [("NASCU1", dt.date(1900, 1, 1), "F"), ("CU1", dt.date(1990, 1, 1), "F"), ("CU8", None, "M")],
        "erp_loc_a101": [("CU-1", "DE\r"), ("CU-9", "US")],
        "erp_px_cat_g1v2": [("AA_BB", "Bikes", "Road ", "Yes")],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, RAW[name]).write.parquet(f"{scratch_dir}/{name}.parquet")
    report = {r.check_name: (r.violations, r.passed) for r in L.run_quality_suite_query(spark, scratch_dir).collect()}
    faults = {"check_customer_id_duplicates": 2, "check_product_name_whitespace": 1, "check_category_whitespace": 1,
              "check_product_cost": 1, "check_due_date_integers": 1, "check_sales_date_order": 1, "check_birthdate_range": 1,
              "check_sales_measure_consistency": 1, "unmatched_demographic_keys": 1, "unmatched_location_keys": 1,
              "check_country_hidden_characters": 1, "check_customer_fanout": 1, "check_fact_orphans": 1,
              "sales_unknown_products": 1, "sales_unknown_customers": 1}
    assert report == {name: (faults.get(name, 0), name not in faults) for name in report} and len(report) == 21
    kept = L.quality_check_rows(spark, scratch_dir).collect()
    assert {n: sum(r.check_name == n for r in kept) for n in faults} == faults and len(kept) == sum(faults.values())
    assert [r.offending_row for r in L.quality_check_rows(spark, scratch_dir, "check_product_cost").collect()] == [["1", "-5"]]


def test_catalogue_counts_missing_values(spark):
    catalogue = L.catalogue_warehouse(spark, data_dir("sf0.001")).collect()
    assert len(catalogue) == 101
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "crm_cust_info.parquet"))
    found = next(r for r in catalogue if (r.layer, r.column_name) == ("bronze", "cst_id"))
    assert (found.position, found.data_type, found.row_count) == (1, "bigint", raw.count())
    assert found.null_count == raw.where("cst_id is null").count()
    assert all(r.null_count == 0 for r in catalogue if r.column_name == "dwh_create_date")


def test_fanout_of_a_hot_key_is_counted_without_joining_its_rows(spark):
    from ledgerline.plans.checks import check_customer_fanout
    from ledgerline.plans.layers import Layers
    tables = {"crm_cust_info": spark.createDataFrame([(1, "CU1")], "cst_id long, cst_key string"),
              **{n: spark.range(100_000).select(F.lit("CU1").alias("cid")) for n in ("erp_cust_az12", "erp_loc_a101")}}
    fanout = check_customer_fanout.over(Layers(tables.get, silver=tables.get)).collect()
    assert [tuple(r) for r in fanout] == [(1, 10_000_000_000)]


def test_no_shared_folder_is_an_error():
    from ledgerline.session import warehouse_root

    class Unset:
        """A session without settings."""
        conf = type("", (), {"get": staticmethod(lambda key, default=None: default)})
        sparkContext = type("", (), {"getCheckpointDir": staticmethod(lambda: None)})

    with pytest.raises(RuntimeError, match="spark.ledgerline.warehouse"):
        warehouse_root(Unset)


def test_concurrent_appends_keep_every_part(spark, scratch_dir):
    from concurrent.futures import ThreadPoolExecutor
    wh = Warehouse(spark, scratch_dir)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: Warehouse(spark, scratch_dir).append("bronze", "t", spark.range(i * 10, i * 10 + 10)),
                      range(8)))
    assert wh.current("bronze", "t", refresh=True).rows == 80
    assert sorted(r.id for r in wh.read("bronze", "t").collect()) == list(range(80))


def test_compaction_keeps_rows_and_consumed_batches(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    for b in range(4):
        assert wh.append_batch("silver", "s", spark.range(b * 5, b * 5 + 5), b)
    assert len(wh.current("silver", "s").parts) == 4
    result = wh.compact("silver", "s", files=1)
    assert len(result.commit.parts) == 1 and result.commit.rows == 20
    assert sorted(r.id for r in wh.read("silver", "s").collect()) == list(range(20))
    assert not wh.append_batch("silver", "s", spark.range(3), 2)
    assert wh.append_batch("silver", "s", spark.range(100, 101), 4)
    assert wh.current("silver", "s").rows == 21


def test_refresh_interrupted_in_gold_resumes(spark, scratch_dir, monkeypatch):
    from ledgerline.plans import gold as G
    source = data_dir("sf0.001")
    whole = Warehouse(spark, os.path.join(scratch_dir, "whole"))
    report = L.refresh(whole, RawSources(spark, source))

    real_fact = G.fact_sales

    def failing_fact(*args):
        return real_fact(*args).withColumn(
            "sales_amount", F.raise_error(F.lit("stopped while writing the fact")).cast("int"))

    broken = Warehouse(spark, os.path.join(scratch_dir, "broken"))
    monkeypatch.setattr(G, "fact_sales", failing_fact)
    with pytest.raises(Exception):
        L.refresh(broken, RawSources(spark, source))
    assert not any(broken.exists("gold", n) for n in L.GOLD_TABLES)
    monkeypatch.setattr(G, "fact_sales", real_fact)

    silver_versions = {n: broken.current("silver", n).version for n in L.SOURCE_TABLES}
    resumed = L.refresh(Warehouse(spark, broken.root), RawSources(spark, source), resume=True)
    assert sorted(resumed) == sorted(report)
    assert {n: broken.current("silver", n, refresh=True).version for n in L.SOURCE_TABLES} \
        == silver_versions  # finished layers were kept, not rebuilt
    assert snapshot(broken) == snapshot(whole)


def test_failed_fact_load_keeps_the_previous_star_schema(spark, scratch_dir, monkeypatch):
    from ledgerline.plans import gold as G
    warehouse = Warehouse(spark, os.path.join(scratch_dir, "star"))
    L.refresh(warehouse, RawSources(spark, data_dir("sf0.001")))

    def stored():
        return {n: sorted(map(str, warehouse.read("gold", n).collect())) for n in L.GOLD_TABLES}

    before = stored()
    first = warehouse.read("silver", "crm_cust_info")
    added = first.filter("cst_id is not null").limit(1).withColumn("cst_id", F.lit(-5).cast("long"))
    warehouse.append("silver", "crm_cust_info", added)  # renumbers every customer

    def failing(*args):
        raise RuntimeError("made up for the test " + "x" * 5000)

    with monkeypatch.context() as patch:
        patch.setattr(G, "fact_sales", failing)
        with pytest.raises(RuntimeError):
            L.publish_gold(warehouse)
    assert stored() == before
    L.publish_gold(warehouse)
    after = stored()
    assert len(after["dim_customers"]) == len(before["dim_customers"]) + 1
    assert len(after["fact_sales"]) == len(before["fact_sales"])


def test_a_stop_while_publishing_keeps_three_matching_tables(spark, scratch_dir, monkeypatch):
    warehouse = Warehouse(spark, scratch_dir)
    L.refresh(warehouse, RawSources(spark, data_dir("sf0.001")))

    def versions():
        return {n: Warehouse(spark, scratch_dir).current("gold", n) for n in L.GOLD_TABLES}

    before, write, stops = versions(), Warehouse._write_new_file, []
    added = warehouse.read("silver", "crm_cust_info").where("cst_id is not null").limit(1).withColumn("cst_id", F.lit(-5).cast("long"))
    warehouse.append("silver", "crm_cust_info", added)  # renumbers every customer

    def stopping(self, path, text):
        """Made up for the test: the process ends at the nth small file that it writes."""
        if len(stops) > 0 and stops[-1] == 0:
            raise KeyboardInterrupt
        stops.append(stops.pop() - 1)
        write(self, path, text)

    for files in range(20):
        stops[:] = [files]
        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, "_write_new_file", stopping)
            try:
                L.publish_gold(Warehouse(spark, scratch_dir), resume=True)
                break
            except KeyboardInterrupt:
                assert versions() == before
    after = versions()
    assert files > 1 and all(after[n].parts != before[n].parts for n in ("dim_customers", "fact_sales"))
    assert after["dim_products"] == before["dim_products"]


def test_a_dimension_is_numbered_once(spark, scratch_dir, monkeypatch):
    from ledgerline.operators import ordering
    from ledgerline.plans import gold
    source, made = os.path.join(scratch_dir, "source"), []
    shutil.copytree(data_dir("sf0.001"), source)
    number = ordering.number_rows
    monkeypatch.setattr(ordering, "number_rows", lambda *args, **options: made.append(args) or number(*args, **options))
    first = gold.dim_customers_query(spark, source).collect()
    assert len(made) == 1
    assert sorted(gold.dim_customers_query(spark, source).collect(), key=str) == sorted(first, key=str)
    L.prepared_warehouse(spark, source)
    assert sorted(gold.dim_customers_query(spark, source).collect(), key=str) == sorted(first, key=str)
    assert sum("customer_id" in args[0].columns for args in made) == 1


def test_a_query_builds_only_the_tables_it_reads(spark, scratch_dir):
    from ledgerline.plans import gold, silver
    source = os.path.join(scratch_dir, "source")
    shutil.copytree(data_dir("sf0.001"), source)
    warehouse = L.warehouse_for(spark, source)
    assert silver.silver_categories_query(spark, source).count() > 0
    assert gold.dim_products_query(spark, source).count() > 0
    built = {(layer, n) for layer in ("bronze", "silver") for n in L.SOURCE_TABLES if warehouse.exists(layer, n)}
    assert built == {(layer, n) for layer in ("bronze", "silver") for n in ("crm_prd_info", "erp_px_cat_g1v2")}
    assert not any(warehouse.exists("gold", n) for n in L.GOLD_TABLES)
