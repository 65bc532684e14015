"""Helpers that run the reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("export_documents", "export_snapshots", "change_notices")


def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, sql: str, tables_dir: str, ordered: bool = False):
    got_rows = [tuple(r) for r in spark_df.collect()]
    con = duck(tables_dir)
    exp = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got_rows] == [tuple(_norm(v) for v in r) for r in exp]
    else:
        g, e = rows_of(got_rows), rows_of(exp)
        assert len(g) == len(e), (len(g), len(e))
        assert g == e, [x for x in zip(g, e) if x[0] != x[1]][:5]
