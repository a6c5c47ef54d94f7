"""Shared test helpers: table folders, DuckDB views and order-insensitive comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

TABLES = ["ratings", "movies", "raters", "review_lines", "mail_lines", "posts", "accounts",
          "follows", "patrons", "lexicon"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def scale_dir(name: str) -> str:
    return str(data_root() / name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalise(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df, digits: int = 6):
    return normalise([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql: str, digits: int = 6):
    return normalise(con.execute(sql).fetchall(), digits)


def assert_same_rows(df, con, sql: str, digits: int = 6):
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i} differs:\n spark {a}\n duckdb {b}"
