"""Row comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("retail_feed", "weather_feed", "story_lines", "price_lines", "report_requests")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (str(type(x)), x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def mismatches(actual, expected, limit: int = 5, digits: int | None = None) -> list[str]:
    """Differences between two row lists (order ignored), as readable lines.

    ``digits`` compares floats to so many significant digits only, for averages
    that are summed as doubles.
    """
    if digits is not None:
        short = lambda rows: [tuple(float(f"{v:.{digits}g}") if isinstance(v, float) else v for v in r) for r in rows]
        actual, expected = short(actual), short(expected)
    a, e = normalised(actual), normalised(expected)
    out = []
    if len(a) != len(e):
        out.append(f"row count {len(a)} != {len(e)}")
    sa, se = set(a), set(e)
    for r in sorted(sa - se, key=_key)[:limit]:
        out.append(f"only in Spark: {r}")
    for r in sorted(se - sa, key=_key)[:limit]:
        out.append(f"only in SQL:   {r}")
    return out
