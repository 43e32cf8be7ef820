"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "carrier_claims_a",
    "carrier_claims_b",
    "processing_codes",
    "recovery_outcomes",
    "queue_volume",
    "beneficiary_summary",
]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~null",)
        return ("f", round(v, digits) + 0.0)
    if isinstance(v, Decimal):
        return ("f", round(float(v), digits) + 0.0)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        return ("d", v.date().isoformat() if v.time() == dt.time(0) else v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def rows_of_sql(con, sql: str, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    got = res.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in got]


def assert_same_rows(spark_df, con, sql: str, columns=None, digits: int = 6):
    """Both sides hold the same multiset of rows (floats compared at ``digits`` places)."""
    cols = columns or spark_df.columns
    a = sorted(tuple(_norm(v, digits) for v in r) for r in rows_of_spark(spark_df, cols))
    b = sorted(tuple(_norm(v, digits) for v in r) for r in rows_of_sql(con, sql, cols))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\n spark {x}\n sql   {y}"
