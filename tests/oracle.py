"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "categories", "shops", "amount_bands", "members", "member_history", "goods",
    "goods_prices", "purchases", "purchase_lines", "purchase_changes",
]


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    return ("s", str(v))


def rows_of(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def spark_rows(df):
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(base: str, sql: str):
    return rows_of(duck(base).execute(sql).fetchall())


def assert_same(df, base: str, sql: str):
    got = spark_rows(df)
    want = duck_rows(base, sql)
    assert len(got) == len(want), f"rows: spark {len(got)} duckdb {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i}: spark {a} != duckdb {b}"
    return len(got)
