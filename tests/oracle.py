"""Compare a job's DataFrame with its DuckDB statement, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["news_pages", "news_messages", "prediction_log", "section_codes", "lemma_lexicon", "documents"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(), digits)
    return value


def rows_of_spark(df, digits=6):
    return sorted((tuple(_norm(v, digits) for v in row) for row in df.collect()), key=repr)


def rows_of_duck(con, sql, digits=6):
    return sorted((tuple(_norm(v, digits) for v in row) for row in con.execute(sql).fetchall()), key=repr)


def assert_same(df, folder, sql, digits=6):
    con = duck(folder)
    expected = rows_of_duck(con, sql, digits)
    got = rows_of_spark(df, digits)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for a, b in zip(got, expected):
        assert a == b, f"\n got: {a!r:.600}\n want: {b!r:.600}"
