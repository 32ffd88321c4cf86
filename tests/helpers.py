"""Comparison helpers shared by the tests."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("ports", "verifier_lists", "listings", "detail_pages", "fact_exports", "ship_exports")


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(root, sql):
    con = duck(root)
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_bag(spark_df, root, sql):
    got, want = rows_of(spark_df), sql_rows(root, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
