"""Multiset comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "job_app_extract", "job_app", "lookup_member", "src_sys", "sub_src_sys", "src_sys_sub_src_sys",
    "etl_control", "etl_execution_log", "employee_directory",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows(values) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in values)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    got = rows(spark_df.collect())
    rel = con.sql(sql)
    want = rows(rel.fetchall())
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in rel.columns]:
        return False, f"columns differ: {spark_df.columns} vs {rel.columns}"
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, f"spark {sum(got.values())} rows, sql {sum(want.values())}; only spark: {extra}; only sql: {missing}"
