"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("prospects", "prospects_later", "upi_txns", "page_events", "pitch_replies", "loan_products")

SPARK_TO_DUCK = {
    "string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE",
    "boolean": "BOOLEAN", "timestamp_ntz": "TIMESTAMP",
}


def duck_rows(base: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    *setup, query = [q for q in sql.split(";") if q.strip()] if ";" in sql else [sql]
    for statement in setup:
        con.execute(statement)
    rel = con.sql(query)
    return rel.columns, [str(t) for t in rel.types], rel.fetchall()


def _norm(v):
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return a == b or abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def compare(df, base: str, sql: str, tol: float = 1e-9, exact: bool = True):
    """Return a list of problems (empty when the results agree). Doubles
    agree within ``tol``; with ``exact`` the number of inexact rows is a problem too."""
    problems = []
    d_cols, d_types, d_rows = duck_rows(base, sql)
    s_cols = df.columns
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: spark {s_cols} duckdb {d_cols}")
        return problems
    s_types = [SPARK_TO_DUCK.get(f.dataType.simpleString(), f.dataType.simpleString())
               for f in df.schema.fields]
    for c, st, dtp in zip(s_cols, s_types, d_types):
        if st in SPARK_TO_DUCK.values() and st != dtp:
            problems.append(f"type of {c}: spark {st} duckdb {dtp}")
    s_rows = sorted((_norm(tuple(r)) for r in df.collect()), key=_key)
    d_rows = sorted((_norm(tuple(r)) for r in d_rows), key=_key)
    if len(s_rows) != len(d_rows):
        problems.append(f"row count: spark {len(s_rows)} duckdb {len(d_rows)}")
        return problems
    inexact = 0
    for a, b in zip(s_rows, d_rows):
        if a != b:
            inexact += 1
            if not _close(a, b, tol):
                problems.append(f"row differs:\n spark  {a}\n duckdb {b}")
                if len(problems) > 5:
                    break
    if exact and inexact and not problems:
        problems.append(f"EXACT: {inexact} rows equal only within tolerance")
    return problems
