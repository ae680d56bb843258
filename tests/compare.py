"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6e}") if isinstance(v, float) else (1, repr(v)) for v in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


SOURCE_TABLES = ("retail_lines", "workbook_lines", "line_arrivals", "report_requests")


def duck_for(folder: str):
    """A DuckDB connection with the source tables of `folder` as views under their names."""
    import duckdb

    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same(df, con, sql, ordered: bool = False, rel: float = 1e-9):
    cols, expected = duck_rows(con, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e, rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
