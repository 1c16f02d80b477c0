"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in ("raw_filings", "search_pages", "issuer_docs"):
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("", "")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan", 0)
        return ("n", float(v))
    if isinstance(v, (dt.date, dt.datetime)):
        return ("d", v.isoformat())
    return ("s", str(v))


def normalised(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def same_rows(left, right, rel: float = 1e-9) -> tuple[bool, str]:
    a, b = normalised(left), normalised(right)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if u[0] == "n" and v[0] == "n":
                if not math.isclose(u[1], v[1], rel_tol=rel, abs_tol=1e-12):
                    return False, f"value differs: {x} vs {y}"
            elif u != v:
                return False, f"value differs: {x} vs {y}"
    return True, ""
