"""Order-dependent operators against brute-force results on small, odd inputs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerline.operators.ordering import (assign_surrogate_key, dedup_latest, derive_validity,
                                           number_rows)


def test_number_rows_matches_sorted_positions(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "b"]), rng.randint(0, 3))
            for _ in range(300)]
    rows += [(2, "b", 9)] * 50  # a large group of exact copies
    df = spark.createDataFrame(rows, "k int, s string, v int").repartition(5)
    out = number_rows(df, ["k", "s"], "pos", partitions=7, chunk_rows=8).collect()
    positions = sorted(r["pos"] for r in out)
    assert positions == list(range(1, len(rows) + 1))

    def key(r):
        return tuple((x is not None, x) for x in r)

    expected = sorted(rows, key=key)
    got = [(r["k"], r["s"], r["v"]) for r in sorted(out, key=lambda r: r["pos"])]
    assert got == expected


def test_number_rows_empty(spark):
    df = spark.createDataFrame([], "k int")
    assert number_rows(df, ["k"], "pos").collect() == []


def test_surrogate_keys_follow_order(spark):
    df = spark.createDataFrame([(30,), (10,), (20,)], "id int")
    got = {r["id"]: r["key"] for r in assign_surrogate_key(df, ["id"], "key").collect()}
    assert got == {10: 1, 20: 2, 30: 3}


def test_dedup_latest(spark):
    d = dt.date
    df = spark.createDataFrame([
        (1, d(2024, 1, 1), "x"), (1, d(2024, 3, 1), "y"), (1, None, "z"),
        (2, None, "b"), (2, None, "a"), (None, d(2025, 1, 1), "n")], "id int, dt date, t string")
    got = sorted(tuple(r) for r in dedup_latest(df, "id", "dt", ["t"]).collect())
    assert got == [(1, d(2024, 3, 1), "y"), (2, None, "a")]


def test_derive_validity(spark):
    ts = dt.datetime
    df = spark.createDataFrame([
        ("K", ts(2011, 7, 1), 1, None), ("K", ts(2012, 7, 1), 2, None), ("K", ts(2013, 7, 1), 3, None),
        ("D", ts(2011, 7, 1), 5, None), ("D", ts(2011, 7, 1), 4, None),
        (None, ts(2011, 1, 1), 6, None), (None, ts(2011, 2, 1, 12, 30), 7, None),
        ("N", None, 8, None), ("N", ts(2012, 1, 1), 9, None)],
        "key string, start timestamp_ntz, id int, finish timestamp_ntz")
    out = {r["id"]: (r["start"], r["finish"]) for r in
           derive_validity(df, "key", "start", "finish", ["id"]).collect()}
    d = dt.date
    assert out[1] == (d(2011, 7, 1), d(2012, 6, 30))
    assert out[2] == (d(2012, 7, 1), d(2013, 6, 30))
    assert out[3] == (d(2013, 7, 1), None)
    assert out[4] == (d(2011, 7, 1), d(2011, 6, 30))  # same start: ends before it starts
    assert out[5] == (d(2011, 7, 1), None)
    assert out[6] == (d(2011, 1, 1), d(2011, 1, 31))  # NULL keys form one group
    assert out[7] == (d(2011, 2, 1), None)
    assert out[8] == (None, d(2011, 12, 31))  # NULL start sorts first
    assert out[9] == (d(2012, 1, 1), None)


def test_numbering_plan_has_no_single_partition_window(spark):
    df = spark.range(1000).withColumn("g", F.col("id") % 3)
    plan = number_rows(df, ["g", "id"], "pos")._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "Window" not in plan


def test_dedup_latest_on_timestamps_without_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist on this day in New York; without a zone it is just a later time.
        df = spark.createDataFrame([(1, "2024-03-10 02:30:00", "a"), (1, "2024-03-10 03:15:00", "b"),
                                    (1, None, "c")], "id int, t string, v string")
        df = df.withColumn("t", F.col("t").cast("timestamp_ntz"))
        assert [r.v for r in dedup_latest(df, "id", "t").collect()] == ["b"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_number_rows_with_merged_range_partitions(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 50), rng.choice(["x", "y", None])) for _ in range(500)]
    df = spark.createDataFrame(rows, "k int, s string").repartition(3)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        out = number_rows(df, ["k", "s"], "pos").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    expected = sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))
    assert [(r["k"], r["s"]) for r in sorted(out, key=lambda r: r["pos"])] == expected
    assert sorted(r["pos"] for r in out) == list(range(1, 501))
