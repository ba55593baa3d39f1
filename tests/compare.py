"""Order-insensitive comparison of Spark and DuckDB results, with a tolerance for floats."""

from __future__ import annotations

import datetime as dt
import math


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(row) -> str:
    def coarse(v):
        if isinstance(v, float):
            return round(v, 4)
        if isinstance(v, tuple):
            return tuple(coarse(x) for x in v)
        return v
    return repr(coarse(row))


def close(a, b, rel: float = 1e-9, abs_: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list:
    return sorted((norm(tuple(r)) for r in df.collect()), key=_sort_key)


def duck_rows(con, sql: str) -> tuple[list, list]:
    rel = con.sql(sql)
    return sorted((norm(tuple(r)) for r in rel.fetchall()), key=_sort_key), list(rel.columns)


def assert_same(df, con, sql: str, rel: float = 1e-6) -> None:
    want, cols = duck_rows(con, sql)
    assert list(df.columns) == cols
    got = spark_rows(df)
    assert len(got) == len(want)
    mismatched = [(g, w) for g, w in zip(got, want) if not close(g, w, rel, 1e-9)]
    assert not mismatched, mismatched[:3]
