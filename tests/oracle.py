"""Compare a Spark result with the same query stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from tradeflow.sources.tables import TABLE_NAMES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*TABLE_NAMES, "role_grant"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.6g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in (_norm(v) for v in row))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def rows_equal(spark_rows, duck_rows) -> tuple[bool, str]:
    if len(spark_rows) != len(duck_rows):
        return False, f"row count {len(spark_rows)} != {len(duck_rows)}"
    a = sorted((tuple(r) for r in spark_rows), key=_key)
    b = sorted((tuple(r) for r in duck_rows), key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y)):
            return False, f"first difference: spark {x} vs sql {y}"
    return True, ""


def assert_matches_sql(df, sql: str, folder: str, ordered: bool = False):
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    assert df.columns == names, f"columns {df.columns} != {names}"
    spark_rows = [tuple(r) for r in df.collect()]
    if ordered:
        assert len(spark_rows) == len(duck_rows)
        for x, y in zip(spark_rows, duck_rows):
            assert all(_same(p, q) for p, q in zip(x, y)), f"spark {x} vs sql {y}"
        return
    ok, why = rows_equal(spark_rows, duck_rows)
    assert ok, why
