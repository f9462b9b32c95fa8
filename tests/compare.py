"""Compare a Spark result with SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = [
    "listings", "daily_bars", "trade_ticks", "depth_quotes", "quote_messages", "board_rows",
    "subscribers", "subscriptions", "watchlists", "depth_feed_log", "quote_landings", "alert_outbox", "alert_sends",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(spark_df, con, sql: str, rel: float = 1e-9, key_cols: int | None = None):
    """The Spark result and the SQL result hold the same rows (floats within rel)."""
    cols, expected = rows_of_duck(con, sql)
    got = rows_of_spark(spark_df)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    k = key_cols or len(cols)
    # Sort on the leading key columns when given, else on every column.
    sk = (lambda r: _key(r[:k]))
    got, expected = sorted(got, key=sk), sorted(expected, key=sk)
    for g, e in zip(got, expected):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
