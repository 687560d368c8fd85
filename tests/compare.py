"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

PROJECT_TABLES = ("users", "movies", "genres", "hasagenre", "taginfo", "ratings", "tags",
                  "rating_log", "trips", "zones", "businesses")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 5)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 5)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalize(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return normalize(con.execute(sql).fetchall())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    return (f"rows {len(a)} vs {len(b)}; only spark: {sorted(sa - sb, key=_key)[:limit]}; "
            f"only reference: {sorted(sb - sa, key=_key)[:limit]}")
