"""Comparing a Spark result with a DuckDB statement over the same tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["err_messages", "status_updates", "count_snapshots", "count_archive", "busi_catalog",
          "sys_roster", "keyword_rules", "scrub_rules"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def assert_same_rows(spark_rows, duck_rows, label=""):
    a = normalize(spark_rows)
    b = normalize(duck_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{label}: {len(a)} spark rows vs {len(b)} sql rows\n"
            f"only in spark: {only_a}\nonly in sql: {only_b}")
