"""Run a query and its SQL statement (DuckDB) over the same table folder and compare."""

from __future__ import annotations

import datetime
import decimal

import duckdb

TABLES = ["detections", "locations", "detection_stubs", "mobile_detections", "lineitem", "supplier"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows(values) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=_key)


def assert_same(df, con, sql: str) -> None:
    got = rows(df.collect())
    want = rows(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
