"""Helpers to compare Spark results with DuckDB reference results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["card_accounts", "loan_accounts", "card_stmts", "loan_pays", "card_stmts_next", "loan_pays_next",
          "card_msgs", "loan_msgs"]


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalise(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return normalise(float(v)) if v != v.to_integral_value() else int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(normalise(r[c]) for c in cols) for r in df.collect())


def duckdb_rows(con, sql: str, cols: list[str]) -> Counter:
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    idx = [names.index(c.lower()) for c in cols]
    return Counter(tuple(normalise(row[i]) for i in idx) for row in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in spark: {only_a}\nonly in reference: {only_b}"
