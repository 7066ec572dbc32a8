"""Physical plans stay on the JVM and never funnel data-sized inputs into one task."""

import re
from itertools import takewhile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledgerline.plans import analyses, checks, reports
from ledgerline.plans.layers import Layers

from tables import data_dir

JOBS = [getattr(m, a) for m in (analyses, checks, reports) for a in dir(m)
        if callable(getattr(getattr(m, a), "over", None)) and hasattr(getattr(m, a), "needs")]
PYTHON_NODES = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                "FlatMapGroupsInPandas", "PythonMapInArrow"]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def layers(spark):
    return Layers.from_sources(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_single_partition(layers, job):
    plan = executed_plan(job.over(layers))
    for node in PYTHON_NODES:
        assert node not in plan, node
    # A global window or sort over a data-sized input would show a single partition exchange.
    assert "Exchange SinglePartition" not in plan or "Window" not in plan


def test_scans_prune_columns_and_push_filters(spark):
    layers = Layers.from_sources(spark, data_dir("sf0.001"))
    plan = executed_plan(checks.check_due_date_integers.over(layers))
    assert "ReadSchema: struct<sls_due_dt:int>" in plan
    plan = executed_plan(checks.check_birthdate_range.over(layers))
    assert "ReadSchema: struct<bdate:date>" in plan and "PushedFilters" in plan


def test_hot_keys_are_combined_before_the_shuffle(spark):
    from ledgerline.operators.ordering import dedup_latest, number_rows
    # Made-up rows: one key and one group of exact copies hold most of the data.
    df = spark.createDataFrame([(1, None, "x")] * 300 + [(k, None, "y") for k in range(50)],
                               "id int, d date, v string")
    plan = executed_plan(dedup_latest(df, "id", "d", ["v"]))
    assert "partial_min" in plan
    plan = executed_plan(number_rows(df, ["id"], "pos", chunk_rows=16))
    assert "Window" not in plan and "Exchange SinglePartition" not in plan
    numbered = number_rows(df, ["id"], "pos", chunk_rows=16)
    assert sorted(r.pos for r in numbered.collect()) == list(range(1, 351))


def test_latest_row_is_shuffled_with_each_column_once(spark):
    from ledgerline.operators.ordering import dedup_latest
    df = spark.createDataFrame([(1, None, "x", "y")], "id int, d date, name string, code string")
    latest = dedup_latest(df, "id", "d", ["name", "code"])
    struct = latest._jdf.queryExecution().optimizedPlan().toString().split("min(struct(")[1].split("))")[0]
    assert struct.count("name#") == 1 and struct.count("code#") == 1
    assert [tuple(r) for r in latest.collect()] == [(1, None, "x", "y")]


def test_numbering_shuffles_rows_once_and_hashes_none(spark, monkeypatch):
    from ledgerline.operators.ordering import number_rows
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (
        plans.append(self._df._jdf.queryExecution().executedPlan().toString()), write(self, path)))
    number_rows(spark.range(100).selectExpr("id % 7 as k", "id"), ["k"], "pos")
    assert plans[0].count("Exchange ") == 1 and "Aggregate" not in plans[0]


def test_numbered_rows_are_stored_compactly(spark):
    from ledgerline.operators.ordering import number_rows
    assert all(".zstd." in f for f in number_rows(spark.range(100), ["id"], "pos").inputFiles())


def test_missing_keys_are_found_without_the_rows_that_hold_them(spark):
    from ledgerline.operators.relational import enrich
    base = spark.range(20).selectExpr("nullif(id % 10, 9) as k", "id * 2 as amount")
    lookup = spark.range(12).selectExpr("nullif(id % 4, 3) as code", "id as found")
    joined = enrich(base, lookup, F.col("k"), F.col("code"), ["found"], repeated_keys=True)
    plan = joined._jdf.queryExecution().optimizedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(plan) if "Join LeftAnti" in line)
    below = takewhile(lambda line: re.search(r"\w", line).start() > plan[at].index("Join"), plan[at + 1:])
    assert not any("amount" in line for line in below)
    expected = base.join(lookup, F.col("k") == F.col("code"), "left").select("k", "amount", "found")
    assert sorted(map(repr, joined.collect())) == sorted(map(repr, expected.collect()))


def test_customers_are_not_sent_whole_to_every_task(layers):
    plan = layers.gold("fact_sales")._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan


def test_cube_does_not_multiply_orders_or_customers_before_a_shuffle(layers):
    plan = analyses.sales_cube.over(layers)._jdf.queryExecution().optimizedPlan().toString()
    expanded = [line for line in plan.splitlines() if "Expand [" in line]
    assert expanded and not any("order_number" in line or "customer_key" in line for line in expanded)


def test_reports_deal_out_pairs_before_making_them_distinct(layers):
    plan = reports.product_report.over(layers)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 2


def test_orphan_check_does_not_shuffle_the_fact(spark):
    from ledgerline.operators.quality import check_fact_orphans
    fact = spark.range(20_000).selectExpr("id as product_key", "id as amount")
    dimension = spark.range(19_999).withColumnRenamed("id", "product_key")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        found = check_fact_orphans(fact, [("product_key", dimension, "missing_product")])
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in found.collect()] == [(19_999, 19_999, True)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_names_with_a_letter_less_are_made_once(spark, monkeypatch):
    class Seen(Exception):
        pass

    def seen(links, *_):
        raise Seen(links._jdf.queryExecution().optimizedPlan().toString())

    monkeypatch.setattr(analyses, "connected_groups", seen)
    customers = spark.createDataFrame([(1, "Ann", "Lee", "2000-01-01")], "customer_id long, first_name string, last_name string, birthdate string")
    with pytest.raises(Seen) as plan:
        analyses.persons(customers)
    assert str(plan.value).count("Generate explode(transform(") == 1
