"""Comparing a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ["freight_loads", "lane_rates", "price_payloads", "fsc_scenarios", "fsc_schedules"]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(base_dir) / f"{t}.parquet"
        con.execute(f"create view {t} as select * from read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-12):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if a == "nan" or b == "nan":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, base_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Rows of ``spark_df`` equal DuckDB's rows of ``sql`` as multisets, floats within ``rel``."""
    cols, expected = duckdb_rows(base_dir, sql)
    got_df = spark_df.select(*cols) if set(cols) <= set(spark_df.columns) else spark_df
    got = [tuple(_norm(v) for v in r) for r in got_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        assert all(_close(x, y, rel) for x, y in zip(g, e)), f"{g} != {e}"
    return len(got)
