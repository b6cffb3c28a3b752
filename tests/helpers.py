"""Comparison helpers shared by the tests."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["export_rows", "export_files", "manifest_lines", "channels", "channel_list", "keyword_rules"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(sql, data_dir, columns):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    out = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return Counter(tuple(norm(x) for x in r) for r in out)


def diff(a, b, n=5):
    return {"only_spark": list((a - b).items())[:n], "only_duckdb": list((b - a).items())[:n]}
