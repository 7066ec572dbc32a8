"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
          "erp_loc_a101", "erp_px_cat_g1v2", "extract_lines"]


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, places=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, places=9):
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_rows(df, sql: str, source_dir: str, places: int = 9):
    """The Spark DataFrame and the SQL return the same multiset of rows."""
    expected_cols, expected = duckdb_rows(sql, source_dir)
    assert df.columns == expected_cols, (df.columns, expected_cols)
    got = normalise([tuple(r) for r in df.collect()], places)
    want = normalise(expected, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return sum(got.values())
