"""Compare a Spark result with the DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb

TABLES = [
    "startup_logs",
    "event_logs",
    "collector_lines",
    "change_log",
    "sales_daycount",
    "provinces",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, json_cols=(), name=None):
    if v is None:
        return None
    if name in json_cols:
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows, columns, json_cols=()):
    out = [tuple(_norm(v, json_cols, c) for v, c in zip(r, columns)) for r in rows]
    return sorted(out, key=lambda r: json.dumps(r, default=str))


def compare(spark_df, con, sql: str, json_cols=()) -> tuple[list, list]:
    """Return both results as sorted, normalised row lists, Spark first."""
    cols = spark_df.columns
    got = normalise([tuple(r) for r in spark_df.collect()], cols, json_cols)
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in cols], (rel.columns, cols)
    want = normalise(rel.fetchall(), cols, json_cols)
    return got, want
